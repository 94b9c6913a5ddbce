"""Tests for nearest-neighbour search run in batches (waves). All frames are synthetic."""

from pathlib import Path

from idlewatch.models import neighbours
from idlewatch.models.lof import LocalOutlierFactor
from idlewatch.models.neighbours import NeighbourIndex
from idlewatch.models.training_set import TrainingSet
from idlewatch.session import shared_folder
from tests.test_models import (
    FEATURES,
    TINY_CELLS,
    make_clustered_points,
    make_points_df,
)


def test_batched_search_matches_unbatched_and_deletes_intermediate_data(
    spark, monkeypatch
):
    training = TrainingSet.of(
        make_points_df(spark, make_clustered_points(1500, seed=1)), FEATURES
    )
    index = NeighbourIndex.build(training, sizes=TINY_CELLS)
    points = make_clustered_points(1800, seed=2)
    points[::2] = points[0]
    query_df = make_points_df(spark, points, log_id=2)
    scratch_dir = Path(shared_folder(spark))
    expected = sorted(index.search(query_df).collect())
    dirs_before = set(scratch_dir.glob("spool-*"))

    monkeypatch.setattr(neighbours, "FRAMES_PER_WAVE", 600)
    monkeypatch.setattr(neighbours, "ROWS_PER_TASK", 700)
    result = index.search(query_df)
    assert sorted(result.collect()) == expected
    batch_dirs = {Path(file).parents[1].name for file in result.inputFiles()}
    assert (
        len(batch_dirs) > 1
        and {path.name for path in set(scratch_dir.glob("spool-*")) - dirs_before}
        == batch_dirs
    )


def test_batched_lof_fit_matches_unbatched(spark, monkeypatch):
    training = TrainingSet.of(
        make_points_df(spark, make_clustered_points(600, seed=3)), FEATURES
    )
    expected = sorted(
        LocalOutlierFactor.fit(training, sizes=TINY_CELLS).profile.collect()
    )
    monkeypatch.setattr(neighbours, "FRAMES_PER_WAVE", 300)
    assert (
        sorted(LocalOutlierFactor.fit(training, sizes=TINY_CELLS).profile.collect())
        == expected
    )

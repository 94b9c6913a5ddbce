"""Tests for the shuffle and scratch disk usage of model jobs. All frames are synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from idlewatch.models import neighbours
from idlewatch.models.lof import LocalOutlierFactor
from idlewatch.models.neighbours import CellSizes, NeighbourIndex
from idlewatch.models.training_set import TrainingSet
from idlewatch.session import shared_folder
from idlewatch.sources.scratch import ScratchTable
from tests import brute_force
from tests.compare import to_pandas
from tests.costs import measured

FEATURE_NAMES = [f"x{i}" for i in range(24)]
POINTS = np.random.default_rng(7).normal(size=(4300, len(FEATURE_NAMES))).round(1)
KNOWN, ASKED = POINTS[:4000], POINTS[4000:]
SMALL_CELLS = CellSizes(typical=60, largest=200, fan=8)


@pytest.fixture(scope="module")
def frames(spark):
    points_pdf = pd.DataFrame(POINTS, columns=FEATURE_NAMES)
    return spark.createDataFrame(
        points_pdf.assign(log_id=1, frame_idx=points_pdf.index)
    )


@pytest.fixture(scope="module")
def training(frames):
    return TrainingSet.of(frames.where(f"frame_idx < {len(KNOWN)}"), FEATURE_NAMES)


@pytest.fixture(scope="module")
def asked(frames):
    return frames.where(f"frame_idx >= {len(KNOWN)}")


@pytest.fixture(scope="module")
def index(training):
    return NeighbourIndex.build(training, sizes=SMALL_CELLS)


def list_scratch_folders(spark) -> set[Path]:
    return set(Path(shared_folder(spark)).glob("spool-*"))


def test_exact_search_does_not_replicate_frames_per_cell(spark, index, asked):
    with measured(spark) as metrics:
        result = to_pandas(index.search(asked, reach=1)).sort_values("frame_idx")
    _, expected = brute_force.nearest(
        *map(index.scaler.apply, (ASKED, KNOWN)), neighbours.DEFAULT_NUM_NEIGHBOURS
    )
    np.testing.assert_allclose(
        [[neighbour["distance"] for neighbour in row] for row in result.neighbours],
        expected,
    )
    assert result.candidates.min() > len(KNOWN) / 2
    assert metrics.shuffled_bytes < 2 * POINTS.nbytes


def test_scratch_table_deletes_its_directory_and_restores_session_conf(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = list_scratch_folders(spark), spark.conf.get(conf_key)
    with ScratchTable(spark.range(100).repartition(3)) as df:
        assert df.count() == 100 and len(list_scratch_folders(spark) - before[0]) == 1
    assert (list_scratch_folders(spark), spark.conf.get(conf_key)) == before


def test_lof_scoring_does_not_shuffle_one_row_per_neighbour(
    spark, training, frames, monkeypatch, no_automatic_broadcasts
):
    model = LocalOutlierFactor.fit(training)
    monkeypatch.setattr("idlewatch.operators.joins.BROADCAST_VALUES", 1000)
    with measured(spark) as metrics:
        scores = to_pandas(model.score(frames).select("score")).score
    assert len(scores) == len(POINTS) and scores.between(0.5, 2).all()
    assert metrics.shuffled_rows < len(POINTS) * neighbours.DEFAULT_NUM_NEIGHBOURS


def test_lof_fit_does_not_shuffle_neighbour_edges(spark, training):
    tables_before, k = spark.catalog.listTables(), 150
    with measured(spark) as metrics:
        model = LocalOutlierFactor.fit(training, k, sizes=CellSizes(typical=len(KNOWN)))
    radii = to_pandas(model.profile).sort_values("frame_idx").radius
    scaled = training.scaler.apply(KNOWN)
    _, expected = brute_force.nearest(scaled[:50], scaled, k + 1)
    np.testing.assert_allclose(radii[:50], expected[:, -1])
    assert metrics.shuffled_bytes < len(KNOWN) * k * 4
    assert spark.catalog.listTables() == tables_before

"""Test the model jobs' shared scratch space usage and shuffle volume."""

from pathlib import Path
from idlewatch.operators import joins
from idlewatch.operators.percentiles import exact_quantiles
from idlewatch.plans import upkeep
from idlewatch.sources.tables import read_table
from tests.costs import measured
from tests.test_scratch_space import list_scratch_folders


def get_scratch_columns(spark, folders: set[Path]) -> set[str]:
    return {
        name
        for folder in folders
        for name in spark.read.parquet(f"{folder}/rows").columns
    }


def test_exact_quantiles_leaves_no_checkpoints_or_scratch_data(spark, checkpointed):
    folders_before = list_scratch_folders(spark)
    scores_df = spark.range(10_001).selectExpr("double(id) AS score")
    assert exact_quantiles(scores_df, "score", [0.5, 0.75]) == [5000, 7500]
    assert not checkpointed and list_scratch_folders(spark) == folders_before


def test_semi_join_does_not_shuffle_frames(spark, no_automatic_broadcasts):
    frames_df = spark.range(20_000).selectExpr(
        "id % 2 log_id", "id DIV 2 - 100 frame_idx", "id"
    )
    with measured(spark) as metrics:
        matched_rows = joins.semi_join_frames(
            frames_df, frames_df.where("id % 3 = 0")
        ).collect()
    assert sorted(row.id for row in matched_rows) == list(range(0, 20_000, 3))
    assert metrics.shuffled_rows < 1000


def test_calibration_needs_no_extra_shuffle_for_labels(spark, medium_tables, tmp_path):
    fitted = upkeep.calibrate_fault_probability(
        spark, medium_tables, str(tmp_path)
    ).collect()
    with measured(spark) as metrics:
        reapplied_df = upkeep.calibrate_fault_probability(
            spark, medium_tables, calibration=str(tmp_path)
        )
        assert sorted(reapplied_df.collect()) == sorted(fitted)
    assert (
        metrics.shuffled_rows
        < 1.5 * read_table(spark, medium_tables, "sensor_frames").count()
    )

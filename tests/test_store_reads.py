"""Tests for reading a table written by multiple runs. All rows are synthetic."""

from idlewatch.sources.store import Store
from idlewatch.streaming.incremental import FEATURE_ROWS
from tests.costs import measured


def test_read_shuffles_only_potentially_updated_features(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for run, frames in enumerate((spark.range(20_000), spark.range(19_990, 20_010))):
        store.commit(
            {FEATURE_ROWS: frames.selectExpr("1L log_id", "id frame_idx", f"{run} run")}
        )
    with measured(spark) as metrics:
        rows = store.read(FEATURE_ROWS).collect()
    assert sorted(rows) == [
        (1, frame_idx, int(frame_idx >= 19_990)) for frame_idx in range(20_010)
    ]
    assert metrics.shuffled_rows < 2000

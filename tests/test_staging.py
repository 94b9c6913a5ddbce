"""Tests for splitting a stored table into replay batches. All rows are synthetic."""

from idlewatch.streaming.runner import stage_batches
from tests.costs import measured


def test_stage_batches_avoids_sort_and_skips_empty_batches(spark, tmp_path):
    expr = "timestampadd(DAY, int(id % 2 * 9), TIMESTAMP_NTZ '2026-01-05 00:00:00') AS received_at"
    with measured(spark) as metrics:
        batch_paths = stage_batches(
            spark.range(1000).selectExpr("id", expr), str(tmp_path), 3
        )
    ids = [
        sorted(row.id for row in spark.read.parquet(path).collect())
        for path in batch_paths
    ]
    assert ids == [list(range(start, 1000, 2)) for start in (0, 1)]
    assert metrics.memory_bytes == 0

"""Tests that tasks are sized by their in-memory row count rather than by session config."""

from pyspark.sql.functions import spark_partition_id

from idlewatch.operators import fleet
from idlewatch.plans import replays, rules
from idlewatch.sources.tables import read_table
from idlewatch.streaming import runner


def test_backfill_sizes_state_partitions_by_largest_batch(
    spark, small_tables, tmp_path, monkeypatch
):
    frames = read_table(spark, small_tables, "sensor_frames")
    monkeypatch.setattr(runner, "ROWS_PER_TASK", frames.count() // 20, raising=False)
    result = replays.stream_rule_detection(
        spark, small_tables, str(tmp_path), batches=1
    )
    expected = rules.rule_detection(spark, small_tables).join(
        frames, "log_id", "left_semi"
    )
    assert sorted(result.collect()) == sorted(expected.select(result.columns).collect())
    assert len(list(tmp_path.glob("_progress/state/0/[0-9]*"))) >= 20


def test_micro_batch_is_sorted_in_bounded_tasks(
    spark, medium_tables, checkpointed, monkeypatch
):
    monkeypatch.setattr(fleet, "FRAMES_PER_TASK", 1000)
    replays.stream_frame_features(spark, medium_tables, batches=1)
    (flagged_df,) = (df for df in checkpointed if "is_late" in df.columns)
    sizes = dict(flagged_df.groupBy(spark_partition_id()).count().collect())
    assert sum(sizes.values()) / len(sizes) <= 1100

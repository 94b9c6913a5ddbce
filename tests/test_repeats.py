"""Tests that frame deduplication keeps task sizes bounded. All frames are synthetic."""

from pyspark.sql.functions import spark_partition_id

from idlewatch.operators import fleet
from idlewatch.sensors import NUMERIC_SENSORS
from tests.costs import measured


def test_deduplication_sizes_partitions_by_frame_count(spark, monkeypatch):
    monkeypatch.setattr(fleet, "FRAMES_PER_TASK", 1000, raising=False)
    frames = spark.range(0, 40_000, 1, 1).selectExpr(
        "id % 2000 log_id", "id DIV 4000 frame_idx"
    )
    sizes = dict(
        fleet.deduplicate_frames(frames).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(sizes.values()) == 20_000 and max(sizes.values()) <= 1000


def test_duplicates_are_combined_before_shuffle(spark):
    frames = spark.range(0, 100_000, 1, 4).selectExpr(
        "1L log_id", "least(id, 3000) frame_idx"
    )
    with measured(spark) as metrics:
        deduped_rows = fleet.deduplicate_frames(frames).collect()
    assert sorted(deduped_rows) == [(1, frame_idx) for frame_idx in range(3001)]
    assert metrics.shuffled_rows < 5000


def test_repartition_to_many_partitions_does_not_buffer_input(spark, monkeypatch):
    monkeypatch.setattr(fleet, "FRAMES_PER_TASK", 100)
    frames = spark.range(0, 40_000, 1, 1).selectExpr(
        "id DIV 10 log_id", "id % 10 frame_idx"
    )
    repartitioned_df = fleet.repartition_by_block(frames)
    with measured(spark) as metrics:
        rows = repartitioned_df.collect()
    assert sorted(rows) == [divmod(i, 10) for i in range(40_000)]
    assert metrics.memory_bytes == 0


def test_partition_count_scales_to_keep_task_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(fleet, "FRAMES_PER_TASK", 10)
    frames = spark.range(0, 40_000, 1, 1).selectExpr(
        "id DIV 10 log_id", "id % 10 frame_idx"
    )
    assert fleet.repartition_by_block(frames).rdd.getNumPartitions() == 4000


def test_deduplication_buffers_each_frame_only_once(spark):
    num_rows = 1_600_000
    sensor_exprs = [f"double(id) AS {sensor}" for sensor in NUMERIC_SENSORS]
    frames = spark.range(num_rows).selectExpr(
        "id DIV 100 log_id", "id % 100 frame_idx", *sensor_exprs
    )
    deduped_df = fleet.deduplicate_frames(frames)
    with measured(spark) as metrics:
        deduped_df.write.format("noop").mode("overwrite").save()
    assert 0 < metrics.memory_bytes < 3 * num_rows * 8 * len(frames.columns)


def test_deduplication_handles_null_and_boundary_keys(spark):
    keys = [
        (1, None),
        (None, None),
        (None, 0),
        (1, -1),
        (1, 0),
        (1, 1023),
        (1, 1024),
        (2, 0),
    ]
    rows = [(*key, None if i % 2 else 12.0) for i, key in enumerate(keys)]
    frames = spark.createDataFrame(
        rows * 3, "log_id bigint, frame_idx bigint, voltage double"
    )
    deduped_rows = fleet.deduplicate_frames(frames).collect()
    assert len(deduped_rows) == len(rows) and set(deduped_rows) == set(rows)

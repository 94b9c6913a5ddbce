"""Test joining frames to log metadata with bounded partition sizes, using synthetic logs."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from idlewatch.models import matrix
from idlewatch.operators import fleet
from idlewatch.plans import profiles
from idlewatch.sensors import NUMERIC_SENSORS, SENSORS
from idlewatch.sources.logs import read_fleet
from tests.costs import measured

FRAME_COUNT = 40_000


@pytest.fixture
def tables(spark, tmp_path, monkeypatch, no_automatic_broadcasts) -> str:
    """Write enough healthy 50-frame logs for 40 tasks and return the table directory."""
    monkeypatch.setattr(fleet, "FRAMES_PER_TASK", 1000)
    sensor_exprs = (f"double(id % 5) AS {sensor}" for sensor in NUMERIC_SENSORS)
    frames_df = spark.range(FRAME_COUNT).selectExpr(
        "id DIV 50 log_id", "id % 50 frame_idx", *sensor_exprs
    )
    frames_df.write.parquet(f"{tmp_path}/sensor_frames.parquet")
    logs_df = spark.range(FRAME_COUNT // 50).selectExpr(
        "id log_id", "'reference' collection"
    )
    logs_df.withColumn("sensors", lit(list(SENSORS))).write.parquet(
        f"{tmp_path}/scan_logs.parquet"
    )
    return str(tmp_path)


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("copies", [1, 3])
def test_frames_are_deduplicated_and_joined_to_logs(
    spark, no_automatic_broadcasts, copies
):
    first_log_keys = [(1, frame_idx) for frame_idx in (None, -1, 0, 1023, 1024, 2**40)]
    frame_rows = [*first_log_keys, (2, 0), (3, 0), (None, 0)] * copies
    frames_df = spark.createDataFrame(frame_rows, "log_id bigint, frame_idx bigint")
    log_rows = [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (None, "e")]
    logs_df = spark.createDataFrame(log_rows, "log_id bigint, mark string")
    joined_df = fleet.Fleet(logs_df, frames_df, has_repeats=copies > 1).frames_of(
        logs_df
    )
    expected = [*((*key, "a") for key in first_log_keys), (2, 0, "b"), (2, 0, "c")]
    assert Counter(joined_df.collect()) == Counter(expected)


def test_fleet_summary_has_bounded_partition_sizes(spark, tables, checkpointed):
    summary = (
        profiles.fleet_sensor_summary(spark, tables).select("readings", "p50").collect()
    )
    assert summary == [(FRAME_COUNT, 2)] * len(NUMERIC_SENSORS)
    (frames_df,) = (df for df in checkpointed if "frame_idx" in df.columns)
    assert max(get_partition_sizes(frames_df)) <= 2000


def test_labelled_frames_are_shuffled_once_into_bounded_partitions(spark, tables):
    with measured(spark) as metrics:
        sizes = get_partition_sizes(matrix.labelled_readings(read_fleet(spark, tables)))
    assert sum(sizes) == FRAME_COUNT and max(sizes) <= 2000
    assert metrics.shuffled_rows < 1.5 * FRAME_COUNT

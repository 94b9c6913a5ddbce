"""Schemas and readers for the input Parquet tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from idlewatch.sensors import SENSORS, TEXT_SENSOR
from idlewatch.sources import paths

TYPED_SENSORS_DDL = ", ".join(
    f"{s} {'string' if s == TEXT_SENSOR else 'double'}" for s in SENSORS
)
TEXT_SENSORS_DDL = ", ".join(f"{sensor} string" for sensor in SENSORS)

SCHEMAS = {
    "scan_files": "file_id bigint, path string, received_at timestamp_ntz, content binary",
    "raw_frames": (
        "message_id bigint, session_id bigint, frame_idx bigint, ts_text string,"
        f" received_at timestamp_ntz, {TEXT_SENSORS_DDL}"
    ),
    "scan_logs": "log_id bigint, file_name string, collection string, sensors array<string>",
    "sensor_frames": (
        "log_id bigint, frame_idx bigint, ts timestamp_ntz, received_at timestamp_ntz,"
        f" {TYPED_SENSORS_DDL}"
    ),
    "detector_calls": (
        "call_id bigint, instance_id bigint, log_id bigint, called_at timestamp_ntz,"
        " received_at timestamp_ntz, outcome string, latency_ms double, message string"
    ),
    "forest_trees": (
        "tree_id bigint, nodes array<struct<sensor: string, threshold: double,"
        " left_pos: int, right_pos: int, sample_count: int>>"
    ),
    "forest_cutoffs": "model string, contamination double, cutoff double",
}


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table exists in the folder."""
    return paths.exists(spark, f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table with its declared schema, which avoids schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")

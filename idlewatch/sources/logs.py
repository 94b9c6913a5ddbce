"""Read scanner logs from a folder of tables or a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from idlewatch.operators import log_files
from idlewatch.operators.fleet import Fleet, nullify_non_finite
from idlewatch.sources.folders import read_folder
from idlewatch.sources.tables import has_table, read_table


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read all deliveries from the ``scan_files`` table, falling back to the folder's files."""
    if has_table(spark, source, "scan_files"):
        return read_table(spark, source, "scan_files")
    return read_folder(spark, source)


def read_current_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest delivery of each CSV file. A folder of files needs no deduplication."""
    if has_table(spark, source, "scan_files"):
        return log_files.current_files(read_table(spark, source, "scan_files"))
    return read_folder(spark, source)


def read_fleet(spark: SparkSession, source: str) -> Fleet:
    """Read typed logs from ``scan_logs`` and ``sensor_frames``, falling back to parsing files."""
    if has_table(spark, source, "sensor_frames"):
        logs, frames = (
            read_table(spark, source, name) for name in ("scan_logs", "sensor_frames")
        )
        return Fleet.of(logs, frames)
    return log_files.parse_fleet(read_current_files(spark, source))


def read_received_frames(spark: SparkSession, source: str) -> DataFrame:
    """Read only ``Fleet.received``, for jobs that do not need the logs table."""
    if has_table(spark, source, "sensor_frames"):
        return nullify_non_finite(read_table(spark, source, "sensor_frames"))
    return read_fleet(spark, source).received

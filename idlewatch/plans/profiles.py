"""Jobs that validate and profile typed logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, asc_nulls_last, col, lit

from idlewatch import limits
from idlewatch.operators import drift, profiling, quality
from idlewatch.operators.fleet import deduplicate_frames
from idlewatch.operators.joins import join_logs
from idlewatch.sensors import FRAME_KEY, NUMERIC_SENSORS, SENSORS
from idlewatch.session import materialize
from idlewatch.sources.logs import read_fleet, read_received_frames


def log_quality_gate(
    spark: SparkSession, source: str, min_coverage: float = limits.MIN_COVERAGE
) -> DataFrame:
    """Validate each log's mandatory sensors and their coverage, and report its trouble codes."""
    return quality.assess_quality(
        read_fleet(spark, source), min_coverage=min_coverage
    ).select(
        "log_id", "frames", "status", "bad_sensors", "min_coverage", "trouble_fraction"
    )


def select_training_logs(
    spark: SparkSession, source: str, trouble_free_only: bool = False
) -> DataFrame:
    """Select accepted reference logs with at least ten frames as the training baseline."""
    return quality.baseline_metrics(read_fleet(spark, source), trouble_free_only)


def first_reference_logs(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Select the first reference logs by file name and report which pass validation.

    Only the frames of the selected logs are read.
    """
    fleet = read_fleet(spark, source)
    reference_logs = fleet.logs.where("collection = 'reference'")
    first_logs = reference_logs.orderBy(asc_nulls_last("file_name"), "log_id").limit(
        count
    )
    log_ids = [row.log_id for row in first_logs.select("log_id").collect()]
    position = array_position(lit(log_ids).cast("array<bigint>"), col("log_id"))
    return quality.assess_quality(fleet.only(col("log_id").isin(log_ids))).select(
        position.cast("int").alias("place"),
        "log_id",
        "file_name",
        "frames",
        quality.is_training_log().alias("is_usable"),
    )


def sensor_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the coverage of each declared sensor in each log."""
    return profiling.coverage(read_fleet(spark, source))


def log_sensor_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics, including exact percentiles, per log and numeric sensor."""
    received = read_received_frames(spark, source)
    statistics = profiling.sensor_statistics(
        deduplicate_frames(received), "log_id", received
    )
    return statistics.drop("entries")


def fleet_sensor_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each sensor's distribution per collection, pooling its accepted logs."""
    fleet = read_fleet(spark, source)
    accepted_logs = quality.assess_quality(fleet).where(quality.is_accepted())
    frames = fleet.frames_of(accepted_logs.select("log_id", quality.collection_name()))
    readings = frames.selectExpr(*FRAME_KEY, *NUMERIC_SENSORS, "collection")
    return profiling.pooled_statistics(materialize(readings), "collection")


def approx_sensor_percentiles(
    spark: SparkSession,
    source: str,
    percents: tuple[int, ...] = (5, 10, 50, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate fleet-wide percentiles for every sensor using quantile sketches, avoiding a sort."""
    frames = deduplicate_frames(read_received_frames(spark, source))
    return profiling.sketched_percentiles(frames, percents, rank_error)


def monitor_sensor_drift(spark: SparkSession, source: str, bins: int = 10) -> DataFrame:
    """Measure each sensor's weekly drift from the training baseline.

    Accepted logs outside the training set are monitored, binned by the baseline's deciles. A rising
    ``psi`` or ``kl_divergence`` indicates that the models need retraining.
    """
    fleet = read_fleet(spark, source)
    accepted_logs = quality.assess_quality(fleet).where(quality.is_accepted())
    baseline_flags = accepted_logs.select(
        "log_id", quality.is_training_log().alias("is_baseline")
    )
    readings = fleet.frames.selectExpr(*FRAME_KEY, "received_at", *NUMERIC_SENSORS)
    frames = materialize(join_logs(readings, baseline_flags))
    return drift.weekly_drift(
        frames.where("NOT is_baseline"), frames.where("is_baseline"), bins
    )


def sensor_histograms(spark: SparkSession, source: str, bins: int = 30) -> DataFrame:
    """Build equal-width histograms of fuel trim and probe voltage per log, including empty bins."""
    return profiling.histograms(
        deduplicate_frames(read_received_frames(spark, source)), bins=bins
    )


def log_previews(spark: SparkSession, source: str, count: int = 50) -> DataFrame:
    """Preview the first frames of every log."""
    frames = read_received_frames(spark, source).selectExpr(*FRAME_KEY, "ts", *SENSORS)
    return profiling.first_frames(frames.distinct(), count)

"""Jobs that apply the fault rule to whole typed logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idlewatch.functions import sentences, signs
from idlewatch.operators import features, quality, rules
from idlewatch.sensors import RULE_SENSORS
from idlewatch.sources.logs import read_fleet, read_received_frames


def rule_detection(spark: SparkSession, source: str) -> DataFrame:
    """Decide for each log whether it shows a rich mixture at idle plus low battery voltage.

    It does if at least 5% of its frames are rich and its voltage falls to 12.0 V or less.
    """
    return rules.decide(quality.assess_quality(read_fleet(spark, source)), "log_id")


def detection_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Generate a human-readable explanation of each rule decision for mechanics."""
    return rules.decided_logs(quality.assess_quality(read_fleet(spark, source))).select(
        "log_id",
        col("rule_fault").alias("fault_detected"),
        sentences.rule_reasons().alias("reasons"),
    )


def indicator_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the frames per log with rich idle, with low battery, and with both."""
    fleet = read_fleet(spark, source)
    logs = fleet.logs.where(signs.has_sensors(*RULE_SENSORS)).select(
        "log_id", "sensors"
    )
    return rules.count_overlap(features.threshold_flags(fleet.received, logs))


def fault_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return the score and voltage series, with their thresholds, for a timeline chart."""
    fleet = read_fleet(spark, source)
    scorable_logs = quality.assess_quality(fleet).where(quality.is_scorable())
    return rules.build_timeline(fleet.received, scorable_logs.select("log_id"))


def fault_segments(spark: SparkSession, source: str) -> DataFrame:
    """Find contiguous runs of rich idle and of low voltage in each log."""
    return rules.indicator_runs(read_received_frames(spark, source))

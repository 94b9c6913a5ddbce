"""The rule for "rich mixture at idle plus low battery voltage", and where its signs occur."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from idlewatch import limits
from idlewatch.functions import sentences, signs
from idlewatch.operators import blocks, quality
from idlewatch.sensors import FRAME_KEY, RULE_SENSORS

METRICS = (
    "frames",
    "rich_idle_count",
    "rich_idle_ratio",
    "low_voltage_ratio",
    "low_voltage_min",
)
DECISION_COLUMNS = ("status", *METRICS, "fault_detected")


def with_metrics(assessed_logs: DataFrame) -> DataFrame:
    """Add the rule metrics and ``rule_fault`` to assessed logs, regardless of status."""
    return assessed_logs.withColumns(
        {
            "rich_idle_ratio": try_divide("rich_idle_count", "frames"),
            "low_voltage_ratio": try_divide("low_voltage_count", "frames"),
            "low_voltage_min": col("voltage_min"),
        }
    ).withColumn("rule_fault", signs.is_fault("rich_idle_ratio", "low_voltage_min"))


def decided_logs(assessed_logs: DataFrame) -> DataFrame:
    """Filter to scorable logs and add the rule metrics and ``rule_fault``."""
    return with_metrics(assessed_logs.where(quality.is_scorable()))


def decide(assessed_logs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the rule decision for each log.

    The metrics and decision are null unless ``status`` is ``ok``. An accepted log that is missing
    a sensor required for the rich-idle score gets the status ``not_scorable``.
    """
    is_unscorable = quality.is_accepted() & ~quality.is_scorable()
    return (
        with_metrics(assessed_logs)
        .withColumn(
            "status", when(is_unscorable, "not_scorable").otherwise(col("status"))
        )
        .selectExpr(
            *passthrough_cols,
            "status",
            *(f"if(status = 'ok', {metric}, null) AS {metric}" for metric in METRICS),
            "if(status = 'ok', rule_fault, null) AS fault_detected",
        )
    )


def decision_records(decisions: DataFrame) -> DataFrame:
    """Format per-file decisions as nested records with human-readable reasons."""
    is_accepted = quality.is_accepted()
    return decisions.select(
        col("path").alias("source"),
        "status",
        "fault_detected",
        when(is_accepted, sentences.rule_reasons()).alias("reasons"),
        when(is_accepted, struct(*METRICS)).alias("metrics"),
    )


def count_overlap(flags: DataFrame) -> DataFrame:
    """Count the frames in each log that are flagged as rich, as low battery, and as both."""
    is_rich = col("rich_idle_score") >= limits.MIN_RICH_INDICATORS
    is_low_battery = col("low_battery_score") >= 1
    return flags.groupBy("log_id").agg(
        count("*").alias("frames"),
        count_if(is_rich).alias("rich_frames"),
        count_if(is_low_battery).alias("battery_frames"),
        count_if(is_rich & is_low_battery).alias("overlap_frames"),
    )


def build_timeline(frames: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each frame's rich-idle score, voltage and threshold breach flags for ``logs``."""
    return blocks.with_position(frames, RULE_SENSORS, logs).select(
        *FRAME_KEY,
        "frame_pos",
        signs.rich_idle_score().alias("rich_idle_score"),
        "voltage",
        signs.is_rich().alias("rich_breach"),
        signs.is_low_voltage().alias("voltage_breach"),
        *logs.drop("log_id").columns,
    )


def indicator_runs(frames: DataFrame) -> DataFrame:
    """Find runs of consecutive ``rich`` or ``low_voltage`` frames, including across blocks.

    Uses gaps and islands: two flagged frames belong to the same run if and only if they are
    preceded by the same number of unflagged frames.
    """
    indicators = {"rich": signs.is_rich(), "low_voltage": signs.is_low_voltage()}
    packed = blocks.pack_blocks(
        frames.withColumns(indicators), [*indicators, "voltage"]
    )
    gap_aggregator = blocks.combine_aggregators(
        **{name: blocks.frame_count(f"NOT frame.{name}") for name in indicators}
    )
    running_window = blocks.block_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_structs = [
        struct(
            lit(name).alias("indicator"),
            col(name).alias("shown"),
            (col(f"before.{name}") + count_if(~col(name)).over(running_window)).alias(
                "run"
            ),
        )
        for name in indicators
    ]
    return (
        blocks.with_prefix_state(
            packed, gap_aggregator, blocks.max_blocks_per_log(frames)
        )
        .select(*blocks.BLOCK_KEY, "before", inline("rows"))
        .withColumn("runs", array(*run_structs))
        .select(*FRAME_KEY, "voltage", inline("runs"))
        .where("shown")
        .groupBy("log_id", "indicator", "run")
        .agg(
            F.min("frame_idx").alias("first_frame_idx"),
            F.max("frame_idx").alias("last_frame_idx"),
            count("*").alias("frames"),
            F.min("voltage").alias("voltage_min"),
        )
        .drop("run")
    )

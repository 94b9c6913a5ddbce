"""Sessionization: split logs into drive sessions at long gaps in the scanner's timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, inline, last

from idlewatch.functions import clock, signs
from idlewatch.functions.arrays import fold
from idlewatch.operators import blocks, rules

PAUSE_SECONDS = 300


def evaluate_sessions(
    frames: DataFrame, logs: DataFrame, pause_seconds: float = PAUSE_SECONDS
) -> DataFrame:
    """Split the given logs into sessions, numbered from 0, and evaluate the rule on each.

    A new session starts when a timestamp is more than ``pause_seconds`` after the previous non-null
    one in frame order, so null timestamps and backward jumps never start a session. The input may
    contain duplicate frames.

    Spark's ``session_window`` orders by time and processes a whole log in one task. Instead, each
    block of frames receives the last timestamp and the pause count of the preceding blocks.
    """
    if pause_seconds < 0:
        raise ValueError("a pause cannot be negative")
    pause_micros = round(pause_seconds * clock.MICROS_PER_SECOND)
    enriched = frames.withColumns(
        {"taken": clock.to_micros(col("ts")), "rich": signs.is_rich()}
    )
    packed = blocks.pack_blocks(enriched, ["taken", "rich", "voltage"])

    block_window = blocks.block_window()
    prev_ts = last("taken", True).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_stats = (
        blocks.with_prefix_state(
            packed,
            _pause_aggregator(pause_micros),
            blocks.max_blocks_per_log(frames),
            logs.select("log_id"),
        )
        .select(*blocks.BLOCK_KEY, "before", inline("rows"))
        .withColumn(
            "resumes", col("taken") - coalesce(prev_ts, "before.last") > pause_micros
        )
        .withColumn(
            "session_no",
            col("before.pauses") + count_if("resumes").over(running_window),
        )
        .groupBy("log_id", "session_no")
        .agg(
            F.min("frame_idx").alias("first_frame_idx"),
            F.max("frame_idx").alias("last_frame_idx"),
            clock.from_micros(F.min("taken")).alias("started_at"),
            clock.from_micros(F.max("taken")).alias("ended_at"),
            count("*").alias("frames"),
            count_if("rich").alias("rich_idle_count"),
            count_if(signs.is_low_voltage()).alias("low_voltage_count"),
            F.min("voltage").alias("voltage_min"),
        )
    )
    decisions = rules.with_metrics(session_stats).withColumnRenamed(
        "rule_fault", "fault_detected"
    )
    return decisions.drop("low_voltage_count", "voltage_min")


def _pause_aggregator(pause_micros: int) -> blocks.BlockAggregator:
    """Build an aggregator that tracks the first and last timestamps and the number of pauses."""

    def combine(left: str, right: str) -> str:
        boundary_pause = f"int(({right}.first - {left}.last > {pause_micros}L) IS TRUE)"
        return (
            f"struct(nvl({left}.first, {right}.first) AS first, nvl({right}.last, {left}.last) AS last,"
            f" {left}.pauses + {boundary_pause} + {right}.pauses AS pauses)"
        )

    init_state = "struct({0} AS first, {0} AS last, 0L AS pauses)".format
    empty_state = init_state("bigint(null)")
    block_state = fold(
        f"transform(rows, frame -> {init_state('frame.taken')})", empty_state, combine
    )
    return blocks.BlockAggregator(block_state, empty_state, combine)

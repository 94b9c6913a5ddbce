"""Sliding-window evaluation of the fault rule, to separate sustained from transient faults."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    format_string,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from idlewatch import limits
from idlewatch.functions import clock, sentences, signs
from idlewatch.functions.grid import Grid
from idlewatch.operators import blocks
from idlewatch.operators.fleet import Fleet
from idlewatch.operators.percentiles import describe_columns
from idlewatch.operators.ranking import top_k
from idlewatch.sensors import RICH_SENSORS

# Fallback sampling rate in Hz for logs without usable timestamps, based on frame count.
_RATE_BY_LENGTH = (
    "CASE WHEN frames > 300 THEN 3.0D WHEN frames > 100 THEN 1.5D ELSE 1.0D END"
)


@dataclass(frozen=True)
class WindowSetting:
    """Window duration in ``seconds`` and the ``overlap`` fraction between consecutive windows."""

    seconds: float = 30
    overlap: float = 0.5

    def __post_init__(self):
        if self.seconds <= 0 or not 0 <= self.overlap < 1:
            raise ValueError(
                f"windows need a positive length and an overlap in [0, 1): {self}"
            )

    def fractions(self) -> tuple[int, int, int, int]:
        """Return the numerator and denominator of the duration, then of the slide fraction."""
        duration = Fraction(self.seconds).limit_denominator(1000)
        slide_fraction = 1 - Fraction(self.overlap).limit_denominator(10_000)
        return (*duration.as_integer_ratio(), *slide_fraction.as_integer_ratio())


def sampling_rates(frames: DataFrame) -> DataFrame:
    """Estimate each log's sampling rate from its median time delta, falling back to frame count.

    ``rate_frames / rate_seconds`` is the same rate as an integer ratio. Window sizes use this ratio
    because floating-point error could make a window one frame too short.
    """
    with_micros = frames.withColumn("micros", clock.to_micros(col("ts")))
    packed = blocks.pack_blocks(with_micros, ["micros"])
    with_prefix = blocks.with_prefix_state(
        packed, blocks.last_rows(packed, 1), blocks.max_blocks_per_log(frames)
    )
    # Frames are already sorted within a block; a window function would re-sort the whole partition.
    prev_micros = "if(i = 0, get(before, 0), get(rows, i - 1)).micros"
    time_deltas = with_prefix.selectExpr(
        "log_id",
        f"explode(transform(rows, (frame, i) -> frame.micros - {prev_micros})) AS step",
    )
    return (
        describe_columns(
            time_deltas, "log_id", ["step"], {"median": 0.5}, sized_by=frames
        )
        .selectExpr("log_id", "entries AS frames", "median")
        .selectExpr(
            "log_id",
            "frames",
            f"median / {clock.MICROS_PER_SECOND} AS median_step_sec",
            "if(median > 0, 'timestamps', 'length') AS rate_source",
            f"bigint(2 * if(median > 0, {clock.MICROS_PER_SECOND}, {_RATE_BY_LENGTH})) rate_frames",
            "bigint(2 * if(median > 0, median, 1)) AS rate_seconds",
        )
        .withColumn("rate_hz", expr("rate_frames / rate_seconds"))
    )


def window_shapes(fleet: Fleet, settings: Sequence[WindowSetting]) -> DataFrame:
    """Compute the window width and step, in frames, per log and zero-based ``setting`` index.

    Only includes logs that list the sensors required for the rich-idle score. No quality gate
    is applied.
    """
    logs = fleet.logs.where(signs.has_sensors(*RICH_SENSORS))
    rates = sampling_rates(fleet.received).join(
        logs.hint("shuffle_hash"), "log_id", "left_semi"
    )
    grid = Grid(
        "setting int, length_top bigint, length_low bigint, advance_top bigint, advance_low bigint",
        [(index, *setting.fractions()) for index, setting in enumerate(settings)],
    )
    return (
        rates.select("*", grid.each())
        .withColumn(
            "width", expr("length_top * rate_frames DIV length_low DIV rate_seconds")
        )
        .withColumn("step", expr("width * advance_top DIV advance_low"))
        .select("log_id", "setting", "frames", "rate_hz", "width", "step")
    )


def evaluate_windows(frames: DataFrame, shapes: DataFrame) -> DataFrame:
    """Evaluate the rule on every window defined by ``shapes``. A step of 0 produces no windows.

    Frames are assigned to windows by position, which avoids a range join. No further windows are
    generated after the first one that reaches the end of the log.
    """
    shapes_by_log = (
        shapes.where("step > 0")
        .withColumn("last", expr("(greatest(frames - width, 0) + step - 1) DIV step"))
        .groupBy("log_id")
        .agg(
            expr("collect_list(struct(setting, rate_hz, width, step, last)) AS shapes")
        )
    )
    window_assignment_sql = """explode(sequence(
        greatest(frame_pos - width + step, 0) DIV step, least(frame_pos DIV step, last)
    )) AS window_no"""
    return (
        blocks.with_position(
            frames.withColumn("rich", signs.is_rich()),
            ["rich", "voltage"],
            shapes_by_log,
        )
        .selectExpr("log_id", "frame_pos", "rich", "voltage", "inline(shapes)")
        .selectExpr("*", window_assignment_sql)
        .groupBy("log_id", "setting", "window_no")
        .agg(
            expr("min(frame_pos) AS start_pos"),
            expr("max(frame_pos) + 1 AS end_pos"),
            expr("count(*) / max(rate_hz) AS duration_sec"),
            expr("count_if(rich) / count(*) AS rich_ratio"),
            expr("min(voltage) AS voltage_min"),
        )
        .select("*", *signs.window_verdict_columns())
    )


def sustained_faults(windows: DataFrame, min_windows: int = 2) -> DataFrame:
    """Flag logs with at least ``min_windows`` fault windows, which need not be consecutive."""
    is_sustained = col("fault_windows") >= min_windows
    count_cols = ["fault_windows", "total_windows"]
    reason = when(
        is_sustained, format_string(sentences.SUSTAINED, *count_cols)
    ).otherwise(format_string(sentences.NOT_SUSTAINED, *count_cols, lit(min_windows)))
    return (
        windows.groupBy("log_id")
        .agg(
            expr("count(*) AS total_windows"),
            expr("count_if(fault_detected) AS fault_windows"),
            expr(
                "coalesce(avg(rich_ratio) FILTER (WHERE fault_detected), 0) AS avg_rich_ratio"
            ),
            expr("min(voltage_min) FILTER (WHERE fault_detected) AS min_voltage"),
        )
        .select(
            "log_id",
            "total_windows",
            "fault_windows",
            expr("fault_windows / total_windows AS fault_window_ratio"),
            is_sustained.alias("fault_detected"),
            "avg_rich_ratio",
            "min_voltage",
            reason.alias("reason"),
        )
    )


def strongest_windows(
    windows: DataFrame, count: int = 3, min_windows: int = 2
) -> DataFrame:
    """Return each log's top ``count`` fault windows, ranked by ``strength``.

    Logs with fewer than ``min_windows`` fault windows are excluded.
    """
    strength = col("rich_ratio") + signs.to_flag(f"voltage_min < {limits.LOW_VOLTS}")
    fault_windows = windows.where("fault_detected").withColumn("strength", strength)
    top_windows = top_k(
        fault_windows,
        ["log_id"],
        [desc("strength"), "window_no"],
        max(count, min_windows),
    )
    window_struct = "struct(place, window_no, start_pos, end_pos, rich_ratio, voltage_min, strength)"
    return (
        top_windows.groupBy("log_id")
        .agg(expr(f"sort_array(collect_list({window_struct})) AS windows"))
        .where(size("windows") >= min_windows)
        .select("log_id", inline(F.slice("windows", 1, count)))
    )


def sustained_reasons(decisions: DataFrame, top_windows: DataFrame) -> DataFrame:
    """Build each decision's ``reasons`` array: its ``reason``, then one line per top window."""
    voltage_text = sentences.decimals(col("voltage_min"), 1)
    line = format_string(
        sentences.WINDOW,
        "place",
        "start_pos",
        "end_pos",
        sentences.percent("rich_ratio"),
        voltage_text,
    )
    lines_by_log = top_windows.groupBy("log_id").agg(
        sort_array(collect_list(struct("place", line.alias("text"))))["text"].alias(
            "lines"
        )
    )
    return decisions.join(lines_by_log, "log_id", "left").selectExpr(
        "log_id",
        "fault_detected",
        "array_prepend(coalesce(lines, array()), reason) AS reasons",
    )

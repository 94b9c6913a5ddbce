"""Jobs that apply the fault rule to overlapping windows and drive sessions within a log."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from idlewatch.functions import signs
from idlewatch.functions.arrays import array_of
from idlewatch.functions.grid import Grid
from idlewatch.operators import evaluation, quality, sessions, temporal
from idlewatch.operators.temporal import WindowSetting
from idlewatch.sensors import RICH_SENSORS
from idlewatch.session import materialize, output_folder
from idlewatch.sources.logs import read_fleet, read_received_frames
from idlewatch.sources.sinks import write_tables


def sampling_rates(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each log's sampling rate from its timestamps, falling back to its frame count."""
    rates = temporal.sampling_rates(read_received_frames(spark, source))
    return rates.select("log_id", "frames", "median_step_sec", "rate_hz", "rate_source")


def drive_sessions(
    spark: SparkSession, source: str, pause_seconds: float = sessions.PAUSE_SECONDS
) -> DataFrame:
    """Sessionise each log on gaps in scanner timestamps and apply the rule to each session.

    Includes every log that declares the rich-mixture sensors; no quality gate is applied.
    """
    fleet = read_fleet(spark, source)
    logs = fleet.logs.where(signs.has_sensors(*RICH_SENSORS))
    return sessions.evaluate_sessions(fleet.received, logs, pause_seconds)


def window_detection(
    spark: SparkSession,
    source: str,
    seconds: float = WindowSetting.seconds,
    overlap: float = WindowSetting.overlap,
) -> DataFrame:
    """Apply the rule to overlapping windows of frames and compute each window's confidence."""
    fleet = read_fleet(spark, source)
    shapes = temporal.window_shapes(fleet, [WindowSetting(seconds, overlap)])
    return temporal.evaluate_windows(fleet.received, shapes).drop("setting")


def detect_sustained_faults(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seconds: float = WindowSetting.seconds,
    overlap: float = WindowSetting.overlap,
    min_windows: int = 2,
) -> DataFrame:
    """Report a fault only if it is detected in at least ``min_windows`` windows of a log.

    Writes ``decisions``, the underlying ``windows``, and ``too_slow``, which lists logs whose
    sampling rate is too low to form windows.
    """
    output = output_folder(spark, output)
    fleet = read_fleet(spark, source)
    shapes = materialize(
        temporal.window_shapes(fleet, [WindowSetting(seconds, overlap)])
    )
    windows = materialize(
        temporal.evaluate_windows(fleet.received, shapes).drop("setting")
    )
    return write_tables(
        output,
        decisions=temporal.sustained_faults(windows, min_windows),
        windows=windows,
        too_slow=shapes.where("step = 0").select("log_id", "frames", "rate_hz"),
    )[0]


def strongest_fault_windows(
    spark: SparkSession, source: str, count: int = 3
) -> DataFrame:
    """Return the top fault windows by strength for each log with a sustained fault.

    A window's strength is its rich-idle ratio, plus 1 if its voltage falls below 12.0 V.
    """
    return temporal.strongest_windows(window_detection(spark, source), count)


def sustained_fault_reasons(
    spark: SparkSession, source: str, min_windows: int = 2
) -> DataFrame:
    """Generate an explanation of each sustained-fault decision, citing its strongest windows."""
    windows = materialize(window_detection(spark, source))
    return temporal.sustained_reasons(
        temporal.sustained_faults(windows, min_windows),
        temporal.strongest_windows(windows, min_windows=min_windows),
    )


def window_setting_sweep(
    spark: SparkSession,
    source: str,
    seconds: tuple[int, ...] = (10, 30),
    overlap_percents: tuple[int, ...] = (0, 50),
    min_windows: tuple[int, ...] = (1, 2, 3),
) -> DataFrame:
    """Evaluate precision and recall over a grid of window length, overlap and ``min_windows``.

    All settings are evaluated in a single pass over the induced-fault and reference logs.
    """
    fleet = read_fleet(spark, source)
    layouts = list(product(seconds, overlap_percents))
    shapes = temporal.window_shapes(
        fleet, [WindowSetting(s, pct / 100) for s, pct in layouts]
    )
    counts_expr = array_of(
        f"count_if(fault_detected AND setting = {i})" for i in range(len(layouts))
    )
    fault_counts = (
        temporal.evaluate_windows(fleet.received, shapes)
        .groupBy("log_id")
        .agg(expr(counts_expr).alias("faulty"))
    )
    logs = (
        quality.assess_quality(fleet)
        .where(quality.is_evaluation_log())
        .join(fault_counts, "log_id", "left")
    )
    settings = Grid(
        "window_sec int, overlap_pct int, min_windows int, layout int",
        [
            (*layout, min_count, i)
            for i, layout in enumerate(layouts)
            for min_count in min_windows
        ],
    )
    is_flagged = signs.null_as_false("faulty[layout] >= min_windows")
    return evaluation.confusion_by_setting(
        logs, settings, is_flagged, quality.is_fault_log()
    ).select(
        *settings.columns[:-1], "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )

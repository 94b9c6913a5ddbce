"""The data quality gate, and log eligibility rules for scoring, training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    when,
)

from idlewatch import limits
from idlewatch.functions import signs
from idlewatch.operators.fleet import Fleet, count_frames
from idlewatch.sensors import MANDATORY_SENSORS, RICH_SENSORS, SENSORS


def aggregate_frame_stats(
    raw_frames: DataFrame, **extra_conditions: Column
) -> DataFrame:
    """Aggregate the per-log statistics needed by the quality gate and the detection rule.

    Adds a count for each extra condition. The input may contain duplicate frames. Spark prunes
    unused aggregates all the way down to the scan.
    """
    return count_frames(
        raw_frames, {**_count_conditions(), **extra_conditions}, minima=["voltage"]
    )


def aggregate_stream_stats(frames: DataFrame) -> DataFrame:
    """Compute ``aggregate_frame_stats`` for deduplicated frames.

    Uses a single aggregation, as required for streaming.
    """
    counts = (
        count_if(condition).alias(name)
        for name, condition in _count_conditions().items()
    )
    return frames.groupBy("log_id").agg(*counts, F.min("voltage").alias("voltage_min"))


def apply_quality_gate(
    logs: DataFrame, frame_stats: DataFrame, min_coverage: float = limits.MIN_COVERAGE
) -> DataFrame:
    """Add frame statistics, ``status``, ``bad_sensors``, coverage and ``trouble_fraction`` to logs.

    The status is the first match among the source file's ``defect`` (if any),
    ``missing_columns``, ``no_frames``, ``low_coverage`` and ``ok``.
    """
    mandatory_sql = ", ".join(f"'{sensor}'" for sensor in MANDATORY_SENSORS)
    low_coverage_sql = ", ".join(
        f"if({sensor}_count / frames < {float(min_coverage)!r}D, '{sensor}', null)"
        for sensor in MANDATORY_SENSORS
    )
    missing_sensors = expr(f"array_except(array({mandatory_sql}), sensors)")
    coverage = least(*(f"{sensor}_count" for sensor in MANDATORY_SENSORS)) / col(
        "frames"
    )
    status = (
        when(~signs.has_sensors(*MANDATORY_SENSORS), "missing_columns")
        .when(col("frames").isNull(), "no_frames")
        .when(coverage < min_coverage, "low_coverage")
        .otherwise("ok")
    )
    if "defect" in logs.columns:
        status = coalesce("defect", status)
    bad_sensors = when(status == "missing_columns", missing_sensors).otherwise(
        expr(f"array_compact(array({low_coverage_sql}))")
    )
    return logs.join(frame_stats.hint("shuffle_hash"), "log_id", "left").withColumns(
        {
            "frames": expr("coalesce(frames, 0)"),
            "status": status,
            "bad_sensors": bad_sensors,
            "min_coverage": coverage,
            "trouble_fraction": expr("trouble_count / frames"),
        }
    )


def assess_quality(
    fleet: Fleet, min_coverage: float = limits.MIN_COVERAGE, **extra_conditions: Column
) -> DataFrame:
    """Apply the quality gate to a fleet, counting ``extra_conditions`` in the same pass."""
    return apply_quality_gate(
        fleet.logs,
        aggregate_frame_stats(fleet.received, **extra_conditions),
        min_coverage,
    )


def is_accepted() -> Column:
    """Return whether the log passed the quality gate."""
    return col("status") == "ok"


def is_scorable() -> Column:
    """Return whether the log is accepted and lists the sensors for the rich-mixture indicators."""
    return is_accepted() & signs.has_sensors(*RICH_SENSORS)


def is_training_log(trouble_free_only: bool = False) -> Column:
    """Return whether the log is an accepted reference log long enough to serve as a baseline."""
    is_eligible = is_accepted() & _is_long_reference()
    return (
        is_eligible & (col("trouble_fraction") == 0)
        if trouble_free_only
        else is_eligible
    )


def is_evaluation_log() -> Column:
    """Return whether the log is accepted, labelled and has the sensors for both fault symptoms."""
    return (
        is_scorable()
        & signs.has_sensors("voltage")
        & (is_fault_log() | _is_long_reference())
    )


def is_fault_log() -> Column:
    """Return whether the log was recorded with a deliberately induced fault."""
    return col("collection").eqNullSafe("fault")


def collection_name() -> Column:
    """Return the log's collection, defaulting to ``unknown``."""
    return coalesce("collection", lit("unknown")).alias("collection")


def baseline_metrics(fleet: Fleet, trouble_free_only: bool = False) -> DataFrame:
    """Return each training log's voltage stats and fraction of frames with any rich indicator."""
    mean_voltages = fleet.frames.groupBy("log_id").agg(
        avg("voltage").alias("voltage_mean")
    )
    training_logs = assess_quality(fleet).where(is_training_log(trouble_free_only))
    return training_logs.join(mean_voltages.hint("shuffle_hash"), "log_id").select(
        "log_id",
        "frames",
        expr("trouble_fraction = 0 AS trouble_free"),
        when(signs.has_sensors(*RICH_SENSORS), expr("any_sign_count / frames")).alias(
            "rich_share"
        ),
        "voltage_min",
        "voltage_mean",
    )


def skipped_references(assessed: DataFrame) -> DataFrame:
    """Return the reference logs excluded from training, each with the ``reason``."""
    reason = when(is_accepted(), "too_short").otherwise(col("status"))
    return assessed.where(
        (col("collection") == "reference") & ~is_training_log()
    ).select("log_id", "file_name", reason.alias("reason"), "bad_sensors", "frames")


def has_reading() -> Column:
    """Return whether the frame has at least one non-null sensor reading.

    ``input_rejection_reason`` expects the count of these frames as ``filled_frames``.
    """
    return expr(" OR ".join(f"{sensor} IS NOT NULL" for sensor in SENSORS))


def input_rejection_reason() -> Column:
    """Return the reason the detection service would reject a log, or null if there is none.

    The service is less strict than the quality gate.
    """
    return (
        when(col("frames") == 0, "empty")
        .when(col("frames") < limits.MIN_DETECTION_FRAMES, "too_short")
        .when(col("filled_frames") == 0, "all_missing")
        .when(~signs.has_sensors(*RICH_SENSORS), "not_scorable")
    )


def _count_conditions() -> dict[str, Column]:
    score = signs.rich_idle_score()
    return {
        "frames": lit(True),
        **{f"{sensor}_count": isnotnull(sensor) for sensor in MANDATORY_SENSORS},
        "trouble_count": expr("dtc_count != 0"),
        "any_sign_count": score > 0,
        "rich_idle_count": score >= limits.MIN_RICH_INDICATORS,
        "low_voltage_count": signs.is_low_voltage(),
    }


def _is_long_reference() -> Column:
    has_min_frames = col("frames") >= limits.MIN_TRAINING_FRAMES
    return col("collection").eqNullSafe("reference") & has_min_frames

"""Per-frame fault indicators and the detection rules built on them.

A missing reading does not trigger an indicator, so these expressions never return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from idlewatch import limits


def null_as_false(condition: str) -> Column:
    """Evaluate a SQL condition, treating null as false."""
    return expr(f"({condition}) IS TRUE")


def to_flag(condition: str) -> Column:
    """Return 1 if the SQL condition is true, otherwise 0."""
    return expr(f"int(({condition}) IS TRUE)")


def has_sensors(*sensors: str) -> Column:
    """Check whether the log's ``sensors`` column contains all of the given sensors."""
    return null_as_false(
        " AND ".join(f"array_contains(sensors, '{sensor}')" for sensor in sensors)
    )


def low_trim_flag(trim_col: str = "stft_b1") -> Column:
    """Flag low fuel trim, where the engine reduces fuel to correct a rich mixture."""
    return to_flag(f"{trim_col} <= {limits.LOW_TRIM_PCT}")


def rich_probe_flag() -> Column:
    """Flag a rich reading from the upstream oxygen sensor."""
    return to_flag(f"lambda_b1s1 >= {limits.RICH_PROBE_VOLTS}")


def idle_flag() -> Column:
    """Flag frames where the engine is at idle speed."""
    return to_flag(f"rpm_raw <= {limits.IDLE_RPM}")


def weak_battery_flag(voltage_col: str = "voltage") -> Column:
    """Flag a weak battery, an early warning set slightly above the low-voltage threshold."""
    return to_flag(f"{voltage_col} < {limits.WEAK_BATTERY_VOLTS}")


def rich_idle_score() -> Column:
    """Count how many of the three rich-idle indicators are set for the frame."""
    return low_trim_flag() + rich_probe_flag() + idle_flag()


def is_rich() -> Column:
    """Check for at least two rich-idle indicators; a frame can be rich without being at idle."""
    return rich_idle_score() >= limits.MIN_RICH_INDICATORS


def is_low_voltage(voltage_col: str = "voltage") -> Column:
    """Check whether the voltage is at or below the low-voltage threshold."""
    return null_as_false(f"{voltage_col} <= {limits.LOW_VOLTS}")


def frame_label() -> Column:
    """Return 1 if the frame is rich or has low voltage, otherwise 0."""
    return (is_rich() | is_low_voltage()).cast("int")


def is_fault(rich_ratio: str, voltage_min: str) -> Column:
    """Apply the fault rule: enough rich frames and low voltage, not necessarily in one frame."""
    return null_as_false(
        f"{rich_ratio} >= {limits.RICH_RATIO_THRESHOLD}"
    ) & is_low_voltage(voltage_min)


def window_verdict_columns() -> list[Column]:
    """Derive ``fault_detected`` and ``confidence`` from ``rich_ratio`` and ``voltage_min``."""
    rich_ratio = col("rich_ratio")
    voltage_min = col("voltage_min")
    confidence = (
        when(
            (rich_ratio > limits.STRONG_RICH_RATIO_THRESHOLD)
            & (voltage_min < limits.VERY_LOW_VOLTS),
            "high",
        )
        .when(
            (rich_ratio > limits.RICH_RATIO_THRESHOLD)
            | (voltage_min < limits.LOW_VOLTS),
            "medium",
        )
        .otherwise("low")
    )
    fault_detected = is_fault("rich_ratio", "voltage_min")
    return [fault_detected.alias("fault_detected"), confidence.alias("confidence")]


def combined_verdict_columns(
    rule_fault: Column, anomaly_ratio: Column
) -> dict[str, Column]:
    """Derive ``confidence`` and ``fault_detected`` from the rule and a model's anomaly ratio."""
    model_fault = anomaly_ratio > limits.ANOMALY_RATIO_THRESHOLD
    confidence = (
        when(rule_fault & model_fault, "high")
        .when(rule_fault, "medium")
        .when(model_fault, "low")
        .otherwise("none")
    )
    return {"confidence": confidence, "fault_detected": rule_fault | model_fault}

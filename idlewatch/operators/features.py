"""Engineered features: flags, rolling statistics, a moving average and differences."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lag,
    lit,
    stddev_pop,
    struct,
    when,
)

from idlewatch.functions import signs
from idlewatch.operators import blocks
from idlewatch.operators.smoothing import MovingAverage
from idlewatch.sensors import FEATURES, FRAME_KEY, RULE_SENSORS, SENSORS

# The sensors that features are derived from.
SOURCE_SENSORS = (*RULE_SENSORS, "map_raw", "calc_load", "stft_b1s1")

# Non-flag features, mapped to their source sensors.
_PASSTHROUGH_FEATURES = {
    "stft_pct": "stft_b1",
    "lambda_v": "lambda_b1s1",
    "map_mbar": "map_raw",
    "rpm": "rpm_raw",
    "module_voltage": "voltage",
    "calc_load_pct": "calc_load",
}
_ROLLING_FEATURES = {
    "stft_rolling_mean": (avg, "stft_b1"),
    "stft_rolling_std": (stddev_pop, "stft_b1"),
    "lambda_rolling_mean": (avg, "lambda_b1s1"),
    "map_rolling_mean": (avg, "map_raw"),
    "map_rolling_std": (stddev_pop, "map_raw"),
    "calc_load_rolling_mean": (avg, "calc_load"),
    "voltage_rolling_min": (F.min, "voltage"),
}
_SENSOR_BY_FEATURE = {
    **_PASSTHROUGH_FEATURES,
    **{name: sensor for name, (_, sensor) in _ROLLING_FEATURES.items()},
    "stft_ema": "stft_b1",
    "rpm_delta": "rpm_raw",
    "rpm_jerk": "rpm_raw",
}
_DIFFERENCE_DEPTH = 2


@dataclass(frozen=True)
class FeatureSettings:
    """The rolling ``window`` size in frames and the ``span`` of the exponential moving average."""

    window: int = 5
    span: float = 15

    def __post_init__(self):
        if self.window < 1 or self.span < 1:
            raise ValueError(f"window and span must be at least 1: {self}")

    @property
    def trim_average(self) -> MovingAverage:
        """The moving average of the short-term fuel trim."""
        return MovingAverage("stft_b1", self.span)


DEFAULTS = FeatureSettings()


def derive_features(
    frames: DataFrame,
    logs: DataFrame,
    settings: FeatureSettings = DEFAULTS,
    columns: Sequence[str] = SENSORS,
) -> DataFrame:
    """Return the deduplicated frames of ``logs`` with their ``columns`` and all 24 features.

    A feature is null for a whole log if the log does not list its sensor. A listed sensor with no
    readings yields flags and differences of 0. Other columns of ``logs`` are passed through.
    """
    blocks_with_state = with_block_state(
        blocks.pack_blocks(frames, columns),
        logs,
        blocks.max_blocks_per_log(frames),
        settings,
    )
    return unpack_features(blocks_with_state, settings)


def with_block_state(
    blocks_df: DataFrame,
    logs: DataFrame,
    max_blocks: int,
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Add the log's feature state ``before`` and ``after`` each block.

    To resume a log incrementally, pass its saved ``after`` as the ``before`` column of ``logs``.
    """
    aggregator = blocks.combine_aggregators(
        recent=blocks.last_rows(blocks_df, max(settings.window - 1, _DIFFERENCE_DEPTH)),
        average=settings.trim_average.summary(),
    )
    return blocks.with_prefix_state(
        blocks_df, aggregator, max_blocks, _with_sensor_flags(logs)
    )


def unpack_features(
    blocks_with_state: DataFrame, settings: FeatureSettings = DEFAULTS
) -> DataFrame:
    """Explode the output of ``with_block_state`` into frames and compute their features."""
    columns = blocks_with_state.schema["rows"].dataType.elementType.names
    frames_with_ema = arrays_zip(
        concat("rows", "before.recent").alias("frame"),
        expr(settings.trim_average.values("before.average")).alias("stft_ema"),
    )
    masked_features = {
        name: expr(
            f"if(listed.{sensor}, {_PASSTHROUGH_FEATURES.get(name, name)}, null)"
        )
        for name, sensor in _SENSOR_BY_FEATURE.items()
    }
    exploded = (
        blocks_with_state.select("*", inline(frames_with_ema))
        .select("*", "frame.*")
        .drop("frame")
    )
    windowed = blocks.derive_and_drop_overlap(
        exploded, {**_rolling_columns(settings.window), **_difference_columns()}
    )
    output_columns = ["log_id", *columns, *FEATURES]
    extra_columns = [
        name for name in windowed.columns if name not in (*output_columns, "listed")
    ]
    return windowed.withColumns({**masked_features, **_flag_columns()}).selectExpr(
        *output_columns, *extra_columns
    )


def threshold_flags(
    frames: DataFrame, logs: DataFrame, settings: FeatureSettings = DEFAULTS
) -> DataFrame:
    """Compute only the threshold flags and the two scores for each distinct frame."""
    rolling_min = {
        "voltage_rolling_min": _rolling_columns(settings.window)["voltage_rolling_min"]
    }
    windowed = blocks.with_lookback_columns(
        frames,
        (*RULE_SENSORS, "stft_b1s1"),
        settings.window - 1,
        rolling_min,
        _with_sensor_flags(logs),
    )
    flags = _flag_columns()
    return windowed.withColumns(flags).select(*FRAME_KEY, *flags)


def rolling_features(
    frames: DataFrame, settings: FeatureSettings = DEFAULTS
) -> DataFrame:
    """Compute only the rolling statistics. Nulls are ignored but count toward the window size."""
    sensors = list(dict.fromkeys(sensor for _, sensor in _ROLLING_FEATURES.values()))
    windowed = blocks.with_lookback_columns(
        frames, sensors, settings.window - 1, _rolling_columns(settings.window)
    )
    return windowed.select(*FRAME_KEY, *_ROLLING_FEATURES)


def speed_differences(frames: DataFrame) -> DataFrame:
    """Compute only the first and second differences of engine speed."""
    differences = _difference_columns()
    windowed = blocks.with_lookback_columns(
        frames, ["rpm_raw"], _DIFFERENCE_DEPTH, differences
    )
    return windowed.select(*FRAME_KEY, *differences)


def smoothed_trim(frames: DataFrame, settings: FeatureSettings = DEFAULTS) -> DataFrame:
    """Compute only the exponential moving average of the short-term fuel trim."""
    ema = settings.trim_average
    blocks_df = blocks.pack_blocks(frames, ["stft_b1"])
    frames_with_ema = arrays_zip(
        col("rows.frame_idx").alias("frame_idx"),
        expr(ema.values("before")).alias("stft_ema"),
    )
    blocks_with_state = blocks.with_prefix_state(
        blocks_df, ema.summary(), blocks.max_blocks_per_log(frames)
    )
    return blocks_with_state.select("log_id", inline(frames_with_ema))


def _with_sensor_flags(logs: DataFrame) -> DataFrame:
    """Replace the ``sensors`` array with a struct of booleans, which is cheap to copy per frame."""
    sensor_flags = struct(
        *(signs.has_sensors(sensor).alias(sensor) for sensor in SOURCE_SENSORS)
    )
    return logs.withColumn("listed", sensor_flags).drop("sensors")


def _rolling_columns(window_size: int) -> dict[str, Column]:
    window = blocks.block_window().rowsBetween(1 - window_size, 0)
    return {
        name: agg_func(sensor).over(window)
        for name, (agg_func, sensor) in _ROLLING_FEATURES.items()
    }


def _difference_columns() -> dict[str, Column]:
    """Build the RPM differences. A delta is 0 if either reading is null; gaps are not filled."""
    lag_1, lag_2 = (
        lag("rpm_raw", offset).over(blocks.block_window()) for offset in (1, 2)
    )
    delta = coalesce(col("rpm_raw") - lag_1, lit(0.0))
    return {"rpm_delta": delta, "rpm_jerk": delta - coalesce(lag_1 - lag_2, lit(0.0))}


def _flag_columns() -> dict[str, Column]:
    sensor_flags = col("listed")
    low_trim = when(sensor_flags.stft_b1, signs.low_trim_flag())
    rich_probe = when(sensor_flags.lambda_b1s1, signs.rich_probe_flag())
    idle = when(sensor_flags.rpm_raw, signs.idle_flag())
    weak_battery = when(sensor_flags.voltage, signs.weak_battery_flag())
    use_fallback_trim = sensor_flags.stft_b1s1 & ~sensor_flags.stft_b1
    return {
        "stft_low_flag": low_trim,
        "lambda_rich_flag": rich_probe,
        "is_idle": idle,
        "voltage_low_flag": weak_battery,
        "rich_idle_score": low_trim + rich_probe + idle,
        "low_battery_score": weak_battery
        + signs.weak_battery_flag("voltage_rolling_min"),
        "stft_sensor_pct": when(use_fallback_trim, col("stft_b1s1")),
        "stft_sensor_low_flag": when(
            use_fallback_trim, signs.low_trim_flag("stft_b1s1")
        ),
    }

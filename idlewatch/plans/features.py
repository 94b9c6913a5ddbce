"""Jobs that derive features from typed logs, ordered by ``frame_idx``."""

from pyspark.sql import DataFrame, SparkSession

from idlewatch.operators import features, profiling
from idlewatch.operators.features import FeatureSettings
from idlewatch.sensors import FEATURES, FRAME_KEY
from idlewatch.session import materialize, output_folder
from idlewatch.sources.logs import read_fleet, read_received_frames
from idlewatch.sources.sinks import write_table


def frame_flags(spark: SparkSession, source: str) -> DataFrame:
    """Compute the threshold flags and the rich-idle and low-battery scores for each frame."""
    fleet = read_fleet(spark, source)
    return features.threshold_flags(
        fleet.received, fleet.logs.select("log_id", "sensors")
    )


def rolling_statistics(
    spark: SparkSession, source: str, window: int = FeatureSettings.window
) -> DataFrame:
    """Compute the rolling means, standard deviations and minimum of the main sensors per frame."""
    return features.rolling_features(
        read_received_frames(spark, source), FeatureSettings(window)
    )


def fuel_trim_ema(
    spark: SparkSession, source: str, span: float = FeatureSettings.span
) -> DataFrame:
    """Compute the EMA of short-term fuel trim. Weights keep decaying across missing readings."""
    return features.smoothed_trim(
        read_received_frames(spark, source), FeatureSettings(span=span)
    )


def rpm_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the first and second differences of engine speed for each frame."""
    return features.speed_differences(read_received_frames(spark, source))


def frame_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window: int = FeatureSettings.window,
    span: float = FeatureSettings.span,
) -> DataFrame:
    """Build the feature table: one row per frame with 20 sensors and 24 features.

    Writes the result to the ``features`` table. No quality gate is applied.
    """
    fleet = read_fleet(spark, source)
    logs = fleet.logs.select("log_id", "sensors")
    feature_table = features.derive_features(
        fleet.received, logs, FeatureSettings(window, span)
    )
    return write_table(feature_table, output_folder(spark, output), "features")


def feature_previews(spark: SparkSession, source: str, count: int = 50) -> DataFrame:
    """Preview the features for the first ``count`` frames of each log.

    No feature depends on later frames, so only the previewed frames are processed.
    """
    fleet = read_fleet(spark, source)
    readings = fleet.frames.select(*FRAME_KEY, *features.SOURCE_SENSORS)
    preview_frames = materialize(profiling.first_frames(readings, count))
    logs = fleet.logs.select("log_id", "sensors")
    columns = ["frame_pos", *features.SOURCE_SENSORS]
    preview_features = features.derive_features(preview_frames, logs, columns=columns)
    return preview_features.selectExpr(*FRAME_KEY, "frame_pos", *FEATURES)

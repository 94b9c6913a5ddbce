"""Batch jobs for the live text feed stored in the ``raw_frames`` table."""

from pyspark.sql import DataFrame, SparkSession

from idlewatch.operators import feed
from idlewatch.sensors import SENSORS
from idlewatch.sources.tables import read_table


def clean_raw_frames(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate messages and parse their sensor values as numbers.

    Handles decimal commas, units and null tokens, so ``13,7 V`` parses to 13.7. Values that are
    still not numeric after cleaning, such as ``90°C`` or ``1.234,5``, become null.
    """
    key_cols = ["message_id", *feed.SESSION_FRAME_KEY]
    messages = read_table(spark, source, "raw_frames").selectExpr(*key_cols, *SENSORS)
    return feed.parse_sensors(messages.distinct(), keep=key_cols)


def cleaning_loss_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the parsed, missing and unparseable values for each sensor."""
    return feed.cleaning_losses(read_table(spark, source, "raw_frames"))


def frame_time_steps(spark: SparkSession, source: str) -> DataFrame:
    """Parse scanner timestamps and compute the seconds between consecutive frames per session."""
    return feed.time_steps(read_table(spark, source, "raw_frames"))

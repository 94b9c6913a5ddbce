"""Jobs that analyse the detection service's call journal, the ``detector_calls`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from idlewatch import limits
from idlewatch.operators import health
from idlewatch.session import materialize, output_folder
from idlewatch.sources.sinks import write_json
from idlewatch.sources.tables import read_table


def export_detector_health(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report call count, error rate, recent latency and circuit breaker state per running detector.

    Writes the report to ``health`` as JSON, with an export timestamp.
    """
    report = materialize(health.current_health(_read_journal_entries(spark, source)))
    timestamped_report = report.withColumn("exported_at", current_timestamp())
    write_json(timestamped_report, output_folder(spark, output), "health")
    return report


def breaker_states(spark: SparkSession, source: str) -> DataFrame:
    """Replay the circuit breaker, which triggers the fallback once over half of ten calls fail."""
    return health.replay_breaker(_read_journal_entries(spark, source))


def rolling_call_latency(
    spark: SparkSession, source: str, history: int = limits.LATENCY_HISTORY
) -> DataFrame:
    """Compute each detector's rolling mean latency over its latest successful calls, per call."""
    return health.rolling_latency(_read_journal_entries(spark, source), history)


def _read_journal_entries(spark: SparkSession, source: str) -> DataFrame:
    return health.journal_entries(read_table(spark, source, "detector_calls"))

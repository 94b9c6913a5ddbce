"""Jobs that analyse the rule's thresholds using reference and induced-fault logs."""

from pyspark.sql import DataFrame, SparkSession

from idlewatch.operators import quality, thresholds
from idlewatch.session import materialize, output_folder, run_concurrently
from idlewatch.sources.logs import read_fleet
from idlewatch.sources.sinks import write_json


def threshold_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise rich-idle ratio, voltage, fuel trim and probe voltage across valid reference logs.

    Writes ``study`` as a single JSON document, and the excluded reference logs to ``skipped``.
    """
    output, fleet = output_folder(spark, output), read_fleet(spark, source)
    skipped_logs = quality.skipped_references(quality.assess_quality(fleet))
    study, _ = run_concurrently(
        spark,
        lambda: materialize(thresholds.baseline_study(fleet)),
        lambda: write_json(skipped_logs, output, "skipped"),
    )
    write_json(thresholds.study_document(study), output, "study")
    return study


def threshold_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend thresholds from the baseline study and evaluate the current ones."""
    return thresholds.recommend_thresholds(
        thresholds.baseline_study(read_fleet(spark, source))
    )


def tune_rich_threshold(
    spark: SparkSession,
    source: str,
    percents: tuple[int, ...] = thresholds.RICH_PERCENTS,
) -> DataFrame:
    """Sweep candidate rich-idle ratio thresholds and select the best by F1 score."""
    return thresholds.sweep_rich_threshold(
        quality.assess_quality(read_fleet(spark, source)), percents
    )


def log_threshold_grid(
    spark: SparkSession,
    source: str,
    percents: tuple[int, ...] = thresholds.RICH_PERCENTS,
    voltage_limits: tuple[float, ...] = thresholds.VOLTAGE_LIMITS,
) -> DataFrame:
    """Compute each log's decision over a grid of rich-idle and voltage thresholds."""
    return thresholds.decision_grid(read_fleet(spark, source), percents, voltage_limits)

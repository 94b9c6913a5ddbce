"""Jobs that apply, recalibrate and evaluate the deployed forest. None of them fits a model.

The forest's tables are loaded from ``models``, which defaults to ``source``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from idlewatch import limits
from idlewatch.models import matrix, voting
from idlewatch.models.deployed import (
    Deployment,
    numeric_frames,
    scorable_frames,
    find_unscorable_logs,
)
from idlewatch.operators import evaluation, quality
from idlewatch.session import materialize, output_folder
from idlewatch.sources.logs import read_fleet, read_received_frames
from idlewatch.sources.sinks import write_json


def deployed_forest_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score every frame with the deployed forest, imputing missing values with per-log means.

    Logs in which a sensor has no readings cannot be scored and are written to ``unscorable``.
    """
    frames = numeric_frames(read_received_frames(spark, source))
    write_json(find_unscorable_logs(frames), output_folder(spark, output), "unscorable")
    scored = Deployment.load(spark, models or source).score(scorable_frames(frames))
    return scored.select("log_id", "frame_idx", "mean_path_length", "score")


def log_anomaly_ratios(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute the anomalous frame ratio and mean decision value per log and model setting."""
    deployment = Deployment.load(spark, models or source)
    frames = numeric_frames(read_received_frames(spark, source))
    scored = deployment.score(scorable_frames(frames)).select(
        "*", deployment.grid().each()
    )
    return (
        frames.groupBy("log_id")
        .agg(count("*").alias("frames"))
        .select("*", deployment.grid().each())
        .join(voting.log_anomalies(scored, "model"), ["log_id", "model"], "left")
        .selectExpr(
            "log_id",
            "model",
            "frames",
            "anomalous_frames IS NOT NULL AS is_scored",
            "anomalous_frames",
            "anomaly_ratio",
            "mean_decision",
        )
        .fillna(0)
        .withColumn("is_flagged", col("anomaly_ratio") > limits.ANOMALY_RATIO_THRESHOLD)
    )


def approx_score_cutoffs(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the score thresholds that flag the target fraction of current healthy frames."""
    deployment = Deployment.load(spark, models or source)
    fleet = read_fleet(spark, source)
    training_logs = quality.assess_quality(fleet).where(quality.is_training_log())
    scored = deployment.score(
        scorable_frames(numeric_frames(fleet.received), among=training_logs)
    )
    return deployment.recalibrate(scored, rank_error)


def forest_confusion(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute the confusion matrix and metrics for each forest setting against the frame labels."""
    deployment = Deployment.load(spark, models or source)
    return evaluation.confusion_by_setting(
        deployment.score(matrix.labelled_readings(read_fleet(spark, source))),
        deployment.grid(),
        flagged=expr("score > threshold"),
        positive=expr("label = 1"),
    ).select("model", *evaluation.COUNTS, *evaluation.METRICS)


def forest_roc_curve(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute the forest's full ROC curve and exact AUC against the frame labels."""
    curve = _curves(spark, source, models)
    return curve.select("point_no", "threshold", "tp", "fp", "tpr", "fpr", "roc_auc")


def forest_pr_curve(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute the forest's full precision-recall curve and exact AUC."""
    curve = _curves(spark, source, models)
    return curve.select("point_no", "threshold", "precision", "recall", "pr_auc")


def approx_roc_auc(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    roc_error: float = 0.002,
    pr_error: float = 0.01,
) -> DataFrame:
    """Estimate ROC and PR AUC with bounded error, using a histogram to avoid sorting the frames."""
    return evaluation.estimate_areas(
        _labelled_scores(spark, source, models), roc_error, pr_error
    )


def _labelled_scores(spark: SparkSession, source: str, models: str | None) -> DataFrame:
    labelled = matrix.labelled_readings(read_fleet(spark, source))
    return (
        Deployment.load(spark, models or source)
        .score(labelled)
        .select("label", "score")
    )


def _curves(spark: SparkSession, source: str, models: str | None) -> DataFrame:
    points = materialize(
        evaluation.curve_points(_labelled_scores(spark, source, models))
    )
    auc_metrics = evaluation.curve_areas(points).first().asDict()
    return evaluation.with_origin(points).withColumns(
        {name: lit(auc).cast("double") for name, auc in auc_metrics.items()}
    )

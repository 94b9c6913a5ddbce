"""Jobs that prepare the 41 model features, along with labels, samples and folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from idlewatch import limits
from idlewatch.functions.grid import Grid
from idlewatch.models import matrix
from idlewatch.models.matrix import ModelInput
from idlewatch.operators import quality, sampling
from idlewatch.sensors import FRAME_KEY, MODEL_FEATURES
from idlewatch.session import output_folder
from idlewatch.sources.logs import read_fleet
from idlewatch.sources.sinks import write_json


def training_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the feature matrix from the training logs, imputing missing values with their means."""
    return ModelInput.of(
        read_fleet(spark, source), quality.is_training_log()
    ).training.rows


def scoring_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Prepare every accepted log for scoring, imputing missing values with per-log means."""
    return ModelInput.of(read_fleet(spark, source)).scoring()


def labelled_frames(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the evaluation set: reference and induced-fault frames, labelled by their indicators.

    Missing values are filled with 0. Writes the count and proportion of each label to ``labels``.
    """
    labelled = ModelInput.of(
        read_fleet(spark, source), quality.is_evaluation_log()
    ).labelled()
    write_json(sampling.label_shares(labelled), output_folder(spark, output), "labels")
    return labelled.drop("log_label")


def label_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count the evaluation frames per label to measure class imbalance."""
    return sampling.label_shares(matrix.labelled_readings(read_fleet(spark, source)))


def balanced_sample(
    spark: SparkSession, source: str, per_fault: int = 10, seed: int = limits.SEED
) -> DataFrame:
    """Keep every induced-fault frame and sample at most ``per_fault`` reference frames for each."""
    frames = matrix.labelled_readings(read_fleet(spark, source))
    return sampling.balance(
        frames.selectExpr(*FRAME_KEY, "log_label AS label"), per_fault, seed
    )


def stratified_folds(
    spark: SparkSession, source: str, folds: int = 5, seed: int = limits.SEED
) -> DataFrame:
    """Split the evaluation frames into shuffled folds, stratified by label."""
    frames = matrix.labelled_readings(read_fleet(spark, source))
    return sampling.assign_folds(frames.select(*FRAME_KEY, "label"), folds, seed)


def log_folds(
    spark: SparkSession, source: str, folds: int = 5, seed: int = limits.SEED
) -> DataFrame:
    """Assign whole evaluation logs to folds, stratified by whether they have an induced fault.

    Adjacent frames are nearly identical, so frame-level folds leak data and inflate model metrics.
    """
    logs = quality.assess_quality(read_fleet(spark, source)).where(
        quality.is_evaluation_log()
    )
    labelled = logs.select(
        "log_id", "frames", quality.is_fault_log().cast("int").alias("label")
    )
    return sampling.assign_folds(labelled, folds, seed, key=["log_id"])


def scaled_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Standardise every accepted frame using statistics from the training frames only.

    Writes each feature's mean and standard deviation to ``scaler`` for later scoring.
    """
    model_input = ModelInput.of(read_fleet(spark, source))
    frames = model_input.all_frames().selectExpr(
        *FRAME_KEY, "is_training", *MODEL_FEATURES
    )
    if not model_input.training.size:
        return frames.where("false")
    scaler = model_input.training.scaler
    statistics = Grid(
        "feature string, mean double, deviation double",
        list(zip(scaler.features, scaler.means, scaler.deviations)),
    )
    write_json(statistics.table(spark), output_folder(spark, output), "scaler")
    return frames.withColumns(
        dict(zip(scaler.features, map(expr, scaler.expressions())))
    )


def feature_covariance(spark: SparkSession, source: str) -> DataFrame:
    """Return the means and population covariance for every pair of training features."""
    training = ModelInput.of(
        read_fleet(spark, source), quality.is_training_log()
    ).training
    feature_means = (
        list(zip(training.features, training.means)) if training.size else []
    )
    pairs = Grid(
        "feature_a string, feature_b string, n_samples bigint,"
        " mean_a double, mean_b double, covariance double",
        [
            (a, b, training.size, mean_a, mean_b, training.covariance[i, j])
            for i, (a, mean_a) in enumerate(feature_means)
            for j, (b, mean_b) in enumerate(feature_means)
        ],
    )
    return pairs.table(spark)

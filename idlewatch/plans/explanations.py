"""Jobs that attribute anomalies to features or sensors."""

from pyspark.sql import DataFrame, SparkSession

from idlewatch.functions import signs
from idlewatch.models import attribution, voting
from idlewatch.models.catalog import load_detectors, saved_detectors
from idlewatch.models.deployed import Deployment, numeric_frames, scorable_frames
from idlewatch.models.forest import Forest, Node
from idlewatch.models.matrix import ModelInput
from idlewatch.operators import quality
from idlewatch.sensors import FRAME_KEY, NUMERIC_SENSORS
from idlewatch.sources.logs import read_fleet, read_received_frames


def zscore_top_features(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the features with the most extreme z-scores in each accepted log, without a model."""
    model_input = ModelInput.of(read_fleet(spark, source))
    return attribution.zscore_importance(model_input.features, count=count)


def zscore_frame_explanations(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return the top features by per-log z-score for each frame with a fault indicator."""
    features = ModelInput.of(read_fleet(spark, source), quality.is_scorable()).features
    flagged_frames = features.where(signs.frame_label() == 1)
    return attribution.zscore_explanations(features, flagged_frames, count=count)


def explain_ensemble_decisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
    count: int = 5,
) -> DataFrame:
    """Return each log's top features by Shapley importance in the ensemble's forest.

    Falls back to z-scores if ``models`` is provided but contains no forest.
    """
    model_input = ModelInput.of(read_fleet(spark, source))
    detectors = saved_detectors(model_input, [voting.MEMBERS["forest"]], output, models)
    importances = voting.top_features(
        detectors, model_input.all_frames, model_input.features, count
    )
    if not detectors:
        return importances if models else importances.where("false")
    return importances.join(
        model_input.assessed.where(quality.is_scorable()), "log_id", "left_semi"
    )


def shapley_frame_explanations(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    frames: str | None = None,
    fitted: bool = False,
    count: int = 10,
) -> DataFrame:
    """Attribute each frame's path length in a saved forest to sensors and list the top ones.

    Negative contributions make a frame more anomalous. ``frames`` is an optional path to a Parquet
    table of the ``log_id`` and ``frame_idx`` keys to explain; missing values are still imputed from
    the full logs. If ``fitted`` is set, uses the forest that the training job saved in ``models``,
    with all 41 features.
    """
    forest, input_frames = (
        _load_fitted_forest(spark, source, models)
        if fitted
        else _load_deployed_forest(spark, source, models)
    )
    if frames is not None:
        input_frames = input_frames.join(
            spark.read.parquet(frames).select(*FRAME_KEY).distinct(), list(FRAME_KEY)
        )
    contributions = attribution.frame_contributions(input_frames, forest, count)
    return contributions.withColumnRenamed("top_features", "top_sensors")


def shapley_worst_frames(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute sensor contributions in the deployed forest for each log's most anomalous frame.

    The result is the data for a waterfall chart from ``base_value`` to the frame's mean path length.
    """
    forest, frames = _load_deployed_forest(spark, source, models)
    return attribution.worst_frame_contributions(
        forest.score(frames), forest
    ).selectExpr(
        "log_id",
        "feature AS sensor",
        "frame_idx",
        "reading",
        "contribution",
        "base_value",
    )


def shapley_log_features(
    spark: SparkSession, source: str, models: str | None = None, count: int = 10
) -> DataFrame:
    """Return each log's top sensors by Shapley importance in the deployed forest."""
    forest, frames = _load_deployed_forest(spark, source, models)
    importances = attribution.shapley_importance(frames, forest, count)
    return importances.withColumnRenamed("feature", "sensor")


def approx_shapley_importance(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    relative_error: float = 0.03,
    absolute_error: float = 0.0005,
) -> DataFrame:
    """Estimate each sensor's fleet-wide Shapley importance in the deployed forest."""
    forest, frames = _load_deployed_forest(spark, source, models)
    importances = attribution.estimate_importance(
        frames, forest, relative_error, absolute_error
    )
    return importances.selectExpr("feature AS sensor", "frames", "importance", "place")


def _load_deployed_forest(
    spark: SparkSession, source: str, models: str | None
) -> tuple[Forest, DataFrame]:
    """Load the deployed forest and its scorable frames.

    If no forest is deployed, return a single-leaf placeholder and an empty DataFrame.
    """
    forest = Deployment.load(spark, models or source).forest
    frames = scorable_frames(numeric_frames(read_received_frames(spark, source)))
    if forest is None:
        return Forest(
            NUMERIC_SENSORS, [[Node(None, None, None, None, 1)]]
        ), frames.where("false")
    return forest, frames


def _load_fitted_forest(
    spark: SparkSession, source: str, models: str | None
) -> tuple[Forest, DataFrame]:
    detector_spec = voting.MEMBERS["forest"]
    for detector in load_detectors(spark, models or source, [detector_spec]):
        model_input = ModelInput.of(read_fleet(spark, source))
        return detector.model, model_input.all_frames(detector.training_means)
    raise FileNotFoundError(
        f"no usable detector {detector_spec.name} in {models or source}"
    )

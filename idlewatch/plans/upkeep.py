"""Model maintenance jobs: weekly retraining and score calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from idlewatch.functions import signs
from idlewatch.functions.metrics import fast_round
from idlewatch.models import forest, versions
from idlewatch.models.calibration import Calibration
from idlewatch.models.deployed import Deployment, numeric_frames, scorable_frames
from idlewatch.models.detectors import FOREST, DetectorSpec
from idlewatch.models.matrix import ModelInput
from idlewatch.operators import quality
from idlewatch.operators.blocks import block_number
from idlewatch.operators.evaluation import SCORE_DECIMALS
from idlewatch.operators.joins import sized_join
from idlewatch.sensors import FRAME_KEY
from idlewatch.session import materialize, output_folder
from idlewatch.sources.logs import read_fleet
from idlewatch.sources.scratch import materialize_to_scratch
from idlewatch.sources.sinks import write_table


def retrain_weekly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    contamination_pct: int = 5,
    trees: int = forest.DEFAULT_NUM_TREES,
) -> DataFrame:
    """Retrain the isolation forest weekly and compare each version with the previous one.

    A log is assigned to the week its last frame arrived. Each week with a training log produces a
    version fitted on all training logs to date. Each week's labelled logs are used to evaluate the
    two latest versions from earlier weeks.

    Writes ``comparison`` and ``models/<week>``, which other jobs accept as ``models``. Rerunning
    with the same ``output`` fits only the versions that are new or whose logs have changed.
    """
    output = output_folder(spark, output)
    fleet = read_fleet(spark, source)
    model_input = ModelInput.of(
        fleet, quality.is_training_log() | quality.is_evaluation_log()
    )
    features = versions.with_weeks(model_input.features, fleet.received)
    detector_spec = DetectorSpec(FOREST, contamination_pct, {"trees": trees})
    model_versions = versions.update_versions(
        features, f"{output}/models", detector_spec
    )
    return write_table(
        versions.compare_versions(features, model_versions), output, "comparison"
    )


def calibrate_fault_probability(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
    calibration: str | None = None,
) -> DataFrame:
    """Estimate the probability of a fault indicator for each frame scored by the deployed forest.

    Fits a score-to-probability calibration on the labelled frames and saves it. If ``calibration``
    is an earlier run's ``output``, loads the saved calibration instead and needs no labelled frames.
    """
    fleet = read_fleet(spark, source)
    deployment = Deployment.load(spark, models or source)
    labelled_frames = numeric_frames(fleet.received).withColumn(
        "label", signs.frame_label()
    )
    scored_frames = deployment.score(scorable_frames(labelled_frames, keep=["label"]))
    rounded_score = fast_round(col("score"), SCORE_DECIMALS).alias("score")
    scores = materialize_to_scratch(
        scored_frames.select(*FRAME_KEY, "label", rounded_score)
    )
    evaluation_logs = quality.assess_quality(fleet).where(quality.is_evaluation_log())
    labelled_logs = materialize(
        evaluation_logs.selectExpr("log_id", "true AS is_labelled")
    )
    labelled_scores = sized_join(
        scores, labelled_logs, ["log_id"], block_number(), "left"
    )
    labelled_scores = labelled_scores.withColumn(
        "label", expr("if(is_labelled, label, null)")
    )
    if calibration is None:
        calibration = output_folder(spark, output)
        Calibration.fit(labelled_scores).save(calibration)
    calibrated = Calibration.load(spark, calibration).apply(labelled_scores)
    return calibrated.select(*FRAME_KEY, "label", "score", "probability")

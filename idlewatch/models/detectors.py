"""Detectors: a fitted model and the score threshold above which a frame is flagged as anomalous."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from idlewatch.functions.grid import Grid
from idlewatch.models.forest import Forest
from idlewatch.models.lof import LocalOutlierFactor
from idlewatch.models.mahalanobis import Mahalanobis
from idlewatch.models.svm import OneClassSvm
from idlewatch.models.training_set import TrainingSet
from idlewatch.operators.percentiles import exact_quantiles
from idlewatch.session import run_concurrently

FOREST = "IsolationForest"
SVM = "OneClassSVM"
LOF = "LocalOutlierFactor"
MAHALANOBIS = "Mahalanobis"
MODEL_TYPES = {
    FOREST: Forest,
    SVM: OneClassSvm,
    LOF: LocalOutlierFactor,
    MAHALANOBIS: Mahalanobis,
}

Model = Forest | OneClassSvm | LocalOutlierFactor | Mahalanobis


@dataclass(frozen=True)
class DetectorSpec:
    """An algorithm and the percentage of training frames it should flag as anomalous.

    ``options`` are passed to the algorithm's ``fit``. They are not part of the detector's name.
    """

    algorithm: str
    contamination_pct: int = 5
    options: Mapping[str, float] = field(default_factory=dict, compare=False)

    def __post_init__(self):
        if self.algorithm not in MODEL_TYPES:
            raise ValueError(
                f"unknown algorithm {self.algorithm!r}; use one of {[*MODEL_TYPES]}"
            )
        if not 0 < self.contamination_pct < 100:
            raise ValueError(
                f"contamination must lie between 0 and 100 percent: {self}"
            )

    @property
    def name(self) -> str:
        """The name under which the detector is saved."""
        return f"{self.algorithm}_{self.contamination_pct:02}"


@dataclass(frozen=True)
class Detector:
    """A fitted model and threshold. ``training_means`` impute features entirely null in a log."""

    recipe: DetectorSpec
    model: Model
    threshold: float
    training_means: Sequence[float]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``threshold`` and ``is_anomaly``."""
        return self.model.score(df).withColumns(
            {
                "threshold": lit(self.threshold),
                "is_anomaly": col("score") > self.threshold,
            }
        )


def fit_algorithm(
    training: TrainingSet, specs: Sequence[DetectorSpec]
) -> list[Detector]:
    """Fit specs that differ only in contamination, sharing one model if only the threshold varies.

    An SVM is fitted per spec, and its offset is then set by the same quantile rule as the
    thresholds, which is also the optimality condition of the unsmoothed problem.
    """
    quantiles = [(100 - spec.contamination_pct) / 100 for spec in specs]

    def get_thresholds(model: Model, levels: Sequence[float]) -> list[float]:
        return exact_quantiles(
            _training_scores(model, training), "score", levels, training.size
        )

    algorithm = specs[0].algorithm
    options = specs[0].options
    if algorithm == SVM:
        svms = OneClassSvm.fit(
            training, [1 - quantile for quantile in quantiles], **options
        )
        return [
            Detector(
                spec, svm.shifted(*get_thresholds(svm, [quantile])), 0.0, training.means
            )
            for spec, svm, quantile in zip(specs, svms, quantiles)
        ]
    model = MODEL_TYPES[algorithm].fit(training, **options)
    return [
        Detector(spec, model, threshold, training.means)
        for spec, threshold in zip(specs, get_thresholds(model, quantiles))
    ]


def group_by_algorithm(specs: Sequence[DetectorSpec]) -> list[list[DetectorSpec]]:
    """Group specs by algorithm, as ``fit_algorithm`` expects."""
    algorithms = dict.fromkeys(spec.algorithm for spec in specs)
    return [[spec for spec in specs if spec.algorithm == name] for name in algorithms]


def fit_detectors(
    training: TrainingSet, specs: Sequence[DetectorSpec]
) -> list[Detector]:
    """Fit the algorithms concurrently. Returns no detectors for an empty training set."""
    if not training.size:
        return []
    jobs = (
        lambda group=group: fit_algorithm(training, group)
        for group in group_by_algorithm(specs)
    )
    return [
        detector
        for group in run_concurrently(training.rows.sparkSession, *jobs)
        for detector in group
    ]


def release_scratch_space(detectors: Iterable[Detector]) -> None:
    """Free scratch space of newly fitted models, which then cannot score. Saved copies are kept."""
    lof_models = [d.model for d in detectors if isinstance(d.model, LocalOutlierFactor)]
    for scratch_table in {
        scratch_table for model in lof_models for scratch_table in model.scratch
    }:
        scratch_table.discard()


def empty_scores(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the scored schema, for use when a detector is missing."""
    return df.where("false").selectExpr(
        "*", "0D AS score", "0D AS threshold", "true is_anomaly"
    )


def score_with_detectors(
    detectors: Mapping[str, Detector], df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, the ``model`` name, ``score`` and ``is_anomaly`` per row and detector."""
    scored = empty_scores(df).select(
        *keep, "score", lit("").alias("model"), "threshold"
    )
    for model, thresholds in _group_by_model(detectors):
        scored = scored.unionByName(
            model.score(df).select(*keep, "score", thresholds.each())
        )
    return scored.selectExpr(*keep, "model", "score", "score > threshold AS is_anomaly")


def training_report(
    detectors: Mapping[str, Detector], training: TrainingSet
) -> DataFrame:
    """Compute the ``mean_score`` and ``flagged_share`` of the training frames per ``model``."""
    scores_by_model = (
        _training_scores(model, training).select("score", thresholds.each())
        for model, thresholds in _group_by_model(detectors)
    )
    flagged_share = expr("avg(int(score > threshold)) AS flagged_share")
    scored = reduce(DataFrame.unionByName, scores_by_model)
    return scored.groupBy("model").agg(avg("score").alias("mean_score"), flagged_share)


def _group_by_model(detectors: Mapping[str, Detector]) -> Iterator[tuple[Model, Grid]]:
    """Yield each distinct model with its detectors' thresholds, so they can share its scores."""
    for model in {
        id(detector.model): detector.model for detector in detectors.values()
    }.values():
        thresholds = [
            (name, d.threshold) for name, d in detectors.items() if d.model is model
        ]
        yield model, Grid("model string, threshold double", thresholds)


def _training_scores(model: Model, training: TrainingSet) -> DataFrame:
    scored = (
        model.profile
        if isinstance(model, LocalOutlierFactor)
        else model.score(training.rows)
    )
    return scored.select("score")

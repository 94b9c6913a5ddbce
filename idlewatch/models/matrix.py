"""Imputed feature matrices for model training, scoring and evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from idlewatch.functions import signs
from idlewatch.models.training_set import TrainingSet, impute_features
from idlewatch.operators import quality
from idlewatch.operators.features import derive_features
from idlewatch.operators.fleet import Fleet
from idlewatch.operators.joins import fits_broadcast, join_logs, sized_join
from idlewatch.sensors import FRAME_KEY, MODEL_FEATURES, NUMERIC_SENSORS
from idlewatch.session import materialize
from idlewatch.sources.scratch import ScratchTable


@dataclass(frozen=True)
class ModelInput:
    """A fleet's ``assessed`` logs and the materialized, unimputed ``features`` of selected logs."""

    assessed: DataFrame
    features: DataFrame
    scratch: Sequence[ScratchTable] = ()

    @classmethod
    def of(cls, fleet: Fleet, log_filter: Column | None = None) -> "ModelInput":
        """Derive features for the logs matching ``log_filter``, by default all accepted logs."""
        assessed = quality.assess_quality(fleet)
        flag_cols = {
            "is_training": quality.is_training_log(),
            "is_evaluation": quality.is_evaluation_log(),
            "log_label": quality.is_fault_log().cast("int"),
        }
        selected_logs = assessed.where(
            quality.is_accepted() if log_filter is None else log_filter
        )
        logs = selected_logs.withColumns(flag_cols).select(
            "log_id", "sensors", *flag_cols
        )
        frames = fleet.received
        if log_filter is not None:
            logs = materialize(logs)
            # Filter early, or frames of unselected logs are shuffled before being dropped.
            if fits_broadcast(log_ids := logs.select("log_id")):
                frames = frames.join(broadcast(log_ids), "log_id", "left_semi")
        features = derive_features(frames, logs, columns=NUMERIC_SENSORS)
        feature_table = ScratchTable(
            features.selectExpr(*FRAME_KEY, *flag_cols, *MODEL_FEATURES)
        )
        return cls(assessed, feature_table.rows, [feature_table])

    def release(self) -> None:
        """Delete the scratch tables. ``features`` cannot be read afterwards."""
        for table in self.scratch:
            table.discard()

    def where(self, condition: Column | str) -> "ModelInput":
        """Return a copy with ``features`` filtered by ``condition``."""
        return ModelInput(self.assessed, self.features.where(condition))

    @cached_property
    def training(self) -> TrainingSet:
        """The frames of the training logs, with nulls imputed from the overall training means."""
        return TrainingSet.of(self.features.where("is_training"))

    def scoring(self, means: Sequence[float] | None = None) -> DataFrame:
        """Return all frames imputed with per-log means, falling back to the training ``means``.

        A saved detector supplies its own ``means``; the default is this fleet's training means.
        """
        return impute_per_log(
            self.features, MODEL_FEATURES, means or self.training.means
        )

    def all_frames(self, means: Sequence[float] | None = None) -> DataFrame:
        """Return the training frames imputed as for fitting, and the rest as in ``scoring``."""
        means = means or self.training.means
        training_df = impute_features(
            self.features.where("is_training"), MODEL_FEATURES, means
        )
        other_df = impute_per_log(
            self.features.where("NOT is_training"), MODEL_FEATURES, means
        )
        return training_df.withColumn("is_training", lit(True)).unionByName(
            other_df.withColumn("is_training", lit(False))
        )

    def labelled(self) -> DataFrame:
        """Return the evaluation frames with ``label``, ``log_label`` and nulls filled with 0."""
        return label_and_zero_fill(self.features.where("is_evaluation"), MODEL_FEATURES)


def log_means(frames: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the per-log mean of each column as ``<column>_mean``."""
    return frames.groupBy("log_id").agg(
        *(expr(f"avg({c}) AS {c}_mean") for c in columns)
    )


def impute_with_means(
    frames: DataFrame, means: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return the frames of the logs in ``means``, with each null replaced by its log's mean.

    If ``means`` is too large to broadcast, only frames with nulls are shuffled to join with it.
    """
    passthrough_cols = [*FRAME_KEY, *extra_cols]
    select_exprs = [
        *passthrough_cols,
        *(f"coalesce({name}, {name}_mean) AS {name}" for name in columns),
    ]
    means = materialize(means)
    if fits_broadcast(means):
        return frames.join(broadcast(means), "log_id").selectExpr(*select_exprs)
    frames = join_logs(
        frames.select(*passthrough_cols, *columns), means.select("log_id"), sized_join
    )
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in columns))
    imputed_df = join_logs(frames.where(has_null), means, sized_join).selectExpr(
        *select_exprs
    )
    return imputed_df.unionByName(frames.where(~has_null))


def impute_per_log(
    frames: DataFrame, columns: Sequence[str], defaults: Sequence[float]
) -> DataFrame:
    """Apply ``impute_with_means`` to all logs, using ``defaults`` for a log's all-null columns."""
    fallback = {f"{name}_mean": default for name, default in zip(columns, defaults)}
    return impute_with_means(
        frames, log_means(frames, columns).fillna(fallback), columns
    )


def label_and_zero_fill(
    frames: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Label each frame from its own fault indicators before filling nulls with 0."""
    fill_exprs = (f"coalesce({name}, 0D) AS {name}" for name in columns)
    labelled_df = frames.withColumn("label", signs.frame_label())
    return labelled_df.selectExpr(
        *FRAME_KEY, *extra_cols, "label", "log_label", *fill_exprs
    )


def labelled_readings(fleet: Fleet) -> DataFrame:
    """Return a sensor-only version of ``ModelInput.labelled``, skipping feature derivation."""
    logs = quality.assess_quality(fleet).where(quality.is_evaluation_log())
    labels = logs.select(
        "log_id", quality.is_fault_log().cast("int").alias("log_label")
    )
    return label_and_zero_fill(fleet.frames_of(labels), NUMERIC_SENSORS)

"""Imputed training features and the summary statistics shared across models."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from idlewatch import limits
from idlewatch.functions.lots import lot
from idlewatch.models import vectors
from idlewatch.sensors import FRAME_KEY, MODEL_FEATURES


@dataclass(frozen=True)
class Scaler:
    """Standardises features using the training mean and population standard deviation."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Scale the rows of a matrix."""
        return (matrix - self.means) / self.deviations

    def expressions(self) -> list[str]:
        """Return a SQL expression for each scaled feature."""
        return [
            f"({name} - {mean!r}D) / {stddev!r}D"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]


@dataclass(frozen=True)
class TrainingSet:
    """Training data whose ``rows`` have a unique frame key and non-null ``features``."""

    rows: DataFrame
    features: Sequence[str]
    size: int
    means: Sequence[float]
    _summing: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> "TrainingSet":
        """Build a training set, imputing nulls with the feature mean (0 if all values are null).

        Models scan ``df`` several times, so it should be cheap to re-read.
        """
        row_count, *means = df.selectExpr(
            "count(*)", *(f"avg({name})" for name in features)
        ).first()
        # Round off the last digits, which depend on row order, to keep the models deterministic.
        means = [float(f"{mean or 0:.12g}") for mean in means]
        return cls(
            impute_features(df, features, means), list(features), row_count, means
        )

    @property
    def vectors(self) -> DataFrame:
        """The frame key and the features assembled into one ``vector`` column."""
        return self.rows.select(*FRAME_KEY, vectors.vector(self.features))

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix, computed in one pass even with concurrent fits."""
        with self._summing:
            return self._covariance

    @cached_property
    def _covariance(self) -> np.ndarray:
        means = self.means

        def compute_scatter_matrix(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - means
            return centred.T @ centred

        return (
            vectors.sum_batches(self.vectors, compute_scatter_matrix).reshape(
                len(means), -1
            )
            / self.size
        )

    @property
    def scaler(self) -> Scaler:
        """The fitted scaler. Constant features are centred but not scaled."""
        stddevs = np.sqrt(self.covariance.diagonal())
        scales = np.where(stddevs < limits.MIN_DEVIATION, 1.0, stddevs)
        return Scaler(self.features, self.means, scales.tolist())

    def sample(self, max_rows: int, seed: int) -> np.ndarray:
        """Return a uniform sample of at most ``max_rows`` rows for model initialisation."""
        random_value = lot("starting point", seed, *FRAME_KEY)
        candidates_df = self.vectors.where(random_value < 2 * max_rows / self.size)
        return vectors.to_matrix(
            candidates_df.orderBy(random_value).limit(max_rows).toArrow()["vector"]
        )


def fingerprint(features: Sequence[str]) -> Column:
    """Hash the features at single precision to ignore differences caused by summation order."""
    return xxhash64(*(col(name).cast("float") for name in features)).alias(
        "fingerprint"
    )


def impute_features(
    df: DataFrame, features: Sequence[str], means: Sequence[float]
) -> DataFrame:
    """Select the frame key and the features, replacing nulls with the given means."""
    imputed_exprs = (
        f"coalesce({name}, {mean!r}D) AS {name}" for name, mean in zip(features, means)
    )
    return df.selectExpr(*FRAME_KEY, *imputed_exprs)

"""The squared Mahalanobis distance from the mean of the training frames."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from idlewatch.models import vectors
from idlewatch.models.training_set import TrainingSet

# Some features duplicate others, so the covariance is singular. Eigenvalues up to this fraction of
# the largest are treated as zero, which gives the Moore-Penrose pseudo-inverse.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Mahalanobis:
    """A Mahalanobis distance model. ``whitening`` has shape (features, retained components)."""

    features: Sequence[str]
    means: Sequence[float]
    whitening: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, training: TrainingSet) -> "Mahalanobis":
        """Fit the model. Spark aggregates the small covariance matrix; the driver decomposes it."""
        eigenvalues, eigenvectors = np.linalg.eigh(training.covariance)
        is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max()
        whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
        return cls(training.features, training.means, whitening.tolist())

    @classmethod
    def from_parameters(cls, **parameters) -> "Mahalanobis":
        """Rebuild the model from its saved fields."""
        return cls(**parameters)

    def summary(self) -> dict:
        """Return the model settings to record with a training run."""
        return {"rank": len(self.whitening[0])}

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``. Its mean over the training frames is the rank of their covariance."""
        means = np.array(self.means)
        whitening = np.array(self.whitening)

        def compute_squared_distances(matrix: np.ndarray) -> np.ndarray:
            # Unlike a BLAS product, einsum's rounding is independent of a row's position in a batch.
            return (np.einsum("nf,fd->nd", matrix - means, whitening) ** 2).sum(axis=1)

        scores = vectors.map_vectors(compute_squared_distances)(
            vectors.vector(self.features)
        )
        return df.withColumn("score", scores)

"""A one-class support vector machine (Schoelkopf et al., 2001) with a Gaussian (RBF) kernel.

The kernel matrix is quadratic in the number of frames, so it is approximated from a small set of
landmark frames (the Nystroem method). With ``phi`` as the resulting features, training minimises

    |w|^2 / 2 - rho + mean(hinge(rho - dot(w, phi))) / nu

over all training frames using Newton's method and a slightly smoothed hinge loss (Chapelle, 2007).
Each iteration is one Spark pass that sums the gradients and Hessians for all requested values of
``nu``. The solver is warm-started from a fit on a bounded sample.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from idlewatch import limits
from idlewatch.models import vectors
from idlewatch.models.training_set import Scaler, TrainingSet

DEFAULT_NUM_LANDMARKS = 160
SAMPLE_ROWS = 8192
# The hinge loss is quadratic within a band of width SMOOTHING * nu.
SMOOTHING = 0.05
# A fit has converged when the predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-4
MAX_PASSES = 200

# Line search step sizes evaluated in each pass, as fractions of the Newton step.
_STEP_SIZES = 0.5 ** np.arange(12)


@dataclass(frozen=True)
class OneClassSvm:
    """One-class SVM whose score is ``offset`` minus the weighted kernel sum over ``landmarks``."""

    scaler: Scaler
    gamma: float
    landmarks: Sequence[Sequence[float]]
    weights: Sequence[float]
    offset: float

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        nus: Sequence[float],
        num_landmarks: int = DEFAULT_NUM_LANDMARKS,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = limits.SEED,
    ) -> list["OneClassSvm"]:
        """Fit one model per ``nu``, the target fraction of outliers among the training frames.

        More landmarks approximate the kernel better. The landmarks and the warm start come from a
        sample of ``sample_rows`` rows. Raises ``ArithmeticError`` if a fit does not converge.
        """
        scaler = training.scaler
        total_variance = (
            training.covariance.diagonal() / np.square(scaler.deviations)
        ).sum()
        gamma = 1 / max(float(total_variance), 1.0)
        sample = scaler.apply(training.sample(sample_rows, seed))
        landmarks = _choose_landmarks(sample, num_landmarks, gamma, seed)
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        is_significant = eigenvalues > 1e-8 * eigenvalues.max()
        basis = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])

        fits = [_Fit.start(nu, basis) for nu in nus]
        sample_kernel = _rbf_kernel(sample, landmarks, gamma)
        fits = _minimise(fits, lambda evaluate: evaluate(sample_kernel) / len(sample))

        def compute_training_mean(evaluate: vectors.MatrixFunction) -> np.ndarray:
            def evaluate_batch(matrix: np.ndarray) -> np.ndarray:
                return evaluate(_rbf_kernel(scaler.apply(matrix), landmarks, gamma))

            return vectors.sum_batches(training.vectors, evaluate_batch) / training.size

        fits = _minimise(fits, compute_training_mean)
        if not all(fit.converged for fit in fits):
            raise ArithmeticError(
                f"the machine did not converge in {MAX_PASSES} passes"
            )
        return [
            cls(scaler, gamma, landmarks.tolist(), (basis @ w).tolist(), float(rho))
            for *w, rho in (fit.at for fit in fits)
        ]

    @classmethod
    def from_parameters(cls, scaler: dict, **parameters) -> "OneClassSvm":
        """Rebuild the model from its saved fields."""
        return cls(Scaler(**scaler), **parameters)

    def summary(self) -> dict:
        """Return the hyperparameters to log with a training run."""
        return {"kernel": "rbf", "gamma": self.gamma, "landmarks": len(self.landmarks)}

    def shifted(self, amount: float) -> "OneClassSvm":
        """Return a copy of the model with every score reduced by ``amount``."""
        return replace(self, offset=self.offset - amount)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column, which is positive outside the decision boundary."""
        landmarks = np.array(self.landmarks)

        def score_batch(matrix: np.ndarray) -> np.ndarray:
            kernel = _rbf_kernel(self.scaler.apply(matrix), landmarks, self.gamma)
            return self.offset - (kernel * self.weights).sum(axis=1)

        features = vectors.vector(self.scaler.features)
        return df.withColumn("score", vectors.map_vectors(score_batch)(features))


@dataclass(frozen=True)
class _Fit:
    """Newton solver state for one ``nu``: current iterate ``at`` = (w, rho) and next ``step``."""

    nu: float
    basis: np.ndarray
    at: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    converged: bool = False

    @classmethod
    def start(
        cls, nu: float, basis: np.ndarray, initial_params: np.ndarray | None = None
    ) -> "_Fit":
        zeros = np.zeros(basis.shape[1] + 1)
        return cls(
            nu, basis, zeros if initial_params is None else initial_params, zeros
        )

    @property
    def trials(self) -> np.ndarray:
        return self.at + np.outer(_STEP_SIZES, self.step)

    def measure(self, kernel: np.ndarray) -> np.ndarray:
        """Return batch sums of each trial's loss and of the full step's gradient and Hessian."""
        trials = self.trials
        smoothing_width = SMOOTHING * self.nu
        violations = trials[:, -1] - kernel @ (self.basis @ trials[:, :-1].T)
        hinge_grad = np.clip(violations / smoothing_width + 0.5, 0, 1)
        losses = np.where(
            hinge_grad == 1, violations, smoothing_width * hinge_grad**2 / 2
        ).sum(axis=0)
        gradient = np.append(
            -(hinge_grad[:, 0] @ kernel) @ self.basis, hinge_grad[:, 0].sum()
        )
        features_in_band = (
            kernel[np.abs(violations[:, 0]) < smoothing_width / 2] @ self.basis
        )
        jacobian = np.column_stack([-features_in_band, np.ones(len(features_in_band))])
        return (
            np.concatenate(
                [losses, gradient, (jacobian.T @ jacobian / smoothing_width).ravel()]
            )
            / self.nu
        )

    def advance(self, stats: np.ndarray) -> "_Fit":
        """Accept the full step and compute the next, or backtrack if the objective increased."""
        trials, num_params = self.trials, len(self.at)
        losses, gradient, hessian = np.split(
            stats, [len(trials), len(trials) + num_params]
        )
        objectives = (trials[:, :-1] ** 2).sum(axis=1) / 2 - trials[:, -1] + losses
        if objectives[0] > self.objective:
            return replace(
                self, step=self.step * _STEP_SIZES[1 + objectives[1:].argmin()]
            )
        gradient = gradient + np.append(trials[0, :-1], -1)
        ridge = np.append(np.ones(num_params - 1), 1e-3)
        step = -np.linalg.solve(
            hessian.reshape(num_params, -1) + np.diag(ridge), gradient
        )
        converged = -gradient @ step / 2 <= TOLERANCE * (
            abs(objectives[0]) + SMOOTHING * self.nu
        )
        return replace(
            self, at=trials[0], step=step, objective=objectives[0], converged=converged
        )


def _minimise(
    fits: Sequence[_Fit], compute_mean: Callable[[vectors.MatrixFunction], np.ndarray]
) -> list[_Fit]:
    """Optimise all fits from their current parameters; ``compute_mean`` makes one data pass."""
    fits = [_Fit.start(fit.nu, fit.basis, fit.at) for fit in fits]
    for _ in range(MAX_PASSES):
        active = [fit for fit in fits if not fit.converged]
        if not active:
            break
        stats = iter(compute_mean(_make_fit_evaluator(active)).reshape(len(active), -1))
        fits = [fit if fit.converged else fit.advance(next(stats)) for fit in fits]
    return fits


def _make_fit_evaluator(fits: Sequence[_Fit]) -> vectors.MatrixFunction:
    return lambda kernel: np.stack([fit.measure(kernel) for fit in fits])


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * vectors.squared_distances(points, landmarks).clip(min=0))


def _choose_landmarks(
    sample: np.ndarray, count: int, gamma: float, seed: int
) -> np.ndarray:
    """Sample distinct frames, favouring those far from the mean, where the support vectors lie."""
    distinct = np.unique(sample, axis=0)
    weights = (gamma * (distinct**2).sum(axis=1)).clip(0.1, 5) ** 2
    return np.random.default_rng(seed).choice(
        distinct, min(count, len(distinct)), replace=False, p=weights / weights.sum()
    )

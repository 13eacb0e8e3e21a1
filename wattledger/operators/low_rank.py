"""NumPy kernels for low-rank autoregressive imputation, run on one task's subset of the series.

Series are reshaped into a (series, cycle, hour of cycle) tensor. Because they share daily profiles and
weather, the tensor is approximately low rank, and its residuals are autocorrelated. The two rank
penalties are from Chen et al., arXiv:2006.10436 and 2008.03194.

A `Fit` never reads the series. It sends a `StepPlan` to each `Cohort` and updates from their summed statistics.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Singular value shrinkage threshold, as a fraction of the largest singular value of unit-variance noise.
PENALTY = 0.5
# Number of leading singular values that the truncated nuclear norm does not shrink.
UNPENALIZED_RANK = 2
# Damping factor for fitted values outside a series' time span. Undamped, they could drift indefinitely.
OUT_OF_SPAN_WEIGHT = 0.9
# Number of recent iterations that Anderson acceleration combines into the next iterate.
HISTORY_SIZE = 6
# Each gap fill reduces the error by this factor, within the step limit, and warm-starts the next one.
# The first must be nearly exact, because the model's axes are derived from it.
FIRST_BRIDGE_GAIN, BRIDGE_GAIN = 1e5, 30
MAX_GAP_FILL_STEPS = 500

# A `type` statement would be pickled by name, which executors without this package cannot resolve.
_ArrayTransform = Callable[[np.ndarray], np.ndarray]


def _shrinkage_matrices(
    grams: np.ndarray, num_columns: int, unpenalized_rank: int = 0
) -> np.ndarray:
    """Return singular value shrinkage operators for matrices with the given Gram matrices and column count."""
    eigenvalues, eigenvectors = np.linalg.eigh(grams)
    threshold = PENALTY * (math.sqrt(grams.shape[-1]) + math.sqrt(num_columns))
    factors = 1 - threshold / np.sqrt(np.maximum(eigenvalues, threshold**2))
    factors[..., factors.shape[-1] - unpenalized_rank :] = 1
    return (eigenvectors * factors[..., None, :]) @ eigenvectors.mT


def _cycle_gram(tensor: np.ndarray) -> np.ndarray:
    return np.tensordot(tensor, tensor, ([0, 2], [0, 2])).ravel()


class _TruncatedNuclear:
    """Truncated nuclear norm model: shrinks the singular values of the tensor's cycle and hour unfoldings."""

    def __init__(self, initial_cycle_gram: np.ndarray, shape: tuple[int, int, int]):
        self.shape = shape

    def grams(self, tensor: np.ndarray) -> np.ndarray:
        return np.append(
            _cycle_gram(tensor), np.tensordot(tensor, tensor, ([0, 1], [0, 1]))
        )

    def approximation(self, grams: np.ndarray) -> _ArrayTransform:
        cycle_shrinkage, hour_shrinkage = (
            _shrinkage_matrices(
                gram.reshape(dim, dim),
                math.prod(self.shape) // dim,
                min(UNPENALIZED_RANK, dim // 4),
            )
            for gram, dim in zip(np.split(grams, [self.shape[1] ** 2]), self.shape[1:])
        )
        return lambda tensor: cycle_shrinkage @ tensor @ hour_shrinkage


class _Tubal:
    """Low tubal rank model: rotates the cycles onto their principal axes and shrinks each series-by-hour slice."""

    def __init__(self, initial_cycle_gram: np.ndarray, shape: tuple[int, int, int]):
        self.series, num_cycles, self.hours = shape
        eigenvalues, eigenvectors = np.linalg.eigh(
            initial_cycle_gram.reshape(num_cycles, num_cycles)
        )
        # Zero-variance axes are arbitrary, so drop them.
        self.rotation = eigenvectors[:, eigenvalues > 1e-9 * eigenvalues.max()]

    def _slices(self, tensor: np.ndarray) -> np.ndarray:
        return np.tensordot(self.rotation, tensor, (0, 1))

    def grams(self, tensor: np.ndarray) -> np.ndarray:
        slices = self._slices(tensor)
        # Gram matrices are symmetric, so send only the lower triangles.
        return (slices.mT @ slices)[:, *np.tril_indices(self.hours)].ravel()

    def approximation(self, grams: np.ndarray) -> _ArrayTransform:
        rows, columns = np.tril_indices(self.hours)
        full_grams = np.empty((self.rotation.shape[1], self.hours, self.hours))
        full_grams[:, rows, columns] = full_grams[:, columns, rows] = grams.reshape(
            -1, len(rows)
        )
        shrinkage = _shrinkage_matrices(full_grams, self.series)
        return lambda tensor: np.tensordot(
            self.rotation, self._slices(tensor) @ shrinkage, 1
        ).swapaxes(0, 1)


LOW_RANK_METHODS = {"tnn": _TruncatedNuclear, "tubal": _Tubal}


def fill_gaps_autoregressive(
    residuals: np.ndarray, is_gap: np.ndarray, lags: Sequence[int], gain: float
) -> np.ndarray:
    """Return the approximate expected values of each row's gaps under an autoregressive model on `lags`.

    Each row's coefficients solve the Yule-Walker equations for its observed values. The expectation minimizes
    the squared innovations and is approximated by conjugate gradients, starting from the current gap values.
    """
    (num_rows, length), (row, hour) = residuals.shape, np.nonzero(is_gap)
    lag_diffs = np.subtract.outer([0, *lags], [0, *lags])
    known = np.where(is_gap, 0.0, residuals)
    offsets = np.unique(lag_diffs)
    lag_products = np.array(
        [
            np.vecdot(known[:, abs(n) :], known[:, : max(length - abs(n), 0)])
            for n in offsets
        ]
    )
    covariances = lag_products.T[:, np.searchsorted(offsets, lag_diffs)]
    coefficients = np.linalg.solve(
        covariances[:, 1:, 1:] + 1e-9 * np.eye(len(lags)), covariances[:, 1:, :1]
    )
    ar_filter = np.column_stack([np.ones(num_rows), -coefficients[..., 0]])
    precision = np.einsum(
        "ri,rj,nij->nr", ar_filter, ar_filter, lag_diffs == offsets[:, None, None]
    )[:, row]

    padded = np.pad(residuals, ((0, 0), (offsets[-1], offsets[-1]))).ravel()
    gap_idx = row * (length + 2 * offsets[-1]) + hour + offsets[-1]
    neighbour_idx = gap_idx + offsets[:, None]
    values = padded[gap_idx]
    neg_gradient = direction = -(precision * padded[neighbour_idx]).sum(axis=0)
    sq_norm = np.bincount(row, neg_gradient**2, num_rows)
    stop_threshold = np.maximum(sq_norm / gain**2, 1e-30)
    padded = np.zeros_like(padded)
    for _ in range(MAX_GAP_FILL_STEPS):
        if not (is_active := sq_norm > stop_threshold).any():
            break
        padded[gap_idx] = direction
        matvec = (precision * padded[neighbour_idx]).sum(axis=0)
        alpha = np.divide(
            sq_norm,
            np.bincount(row, direction * matvec, num_rows),
            np.zeros(num_rows),
            where=is_active,
        )[row]
        values = values + alpha * direction
        neg_gradient = neg_gradient - alpha * matvec
        prev_sq_norm = sq_norm
        sq_norm = np.bincount(row, neg_gradient**2, num_rows)
        direction = (
            neg_gradient
            + np.divide(sq_norm, prev_sq_norm, np.zeros(num_rows), where=is_active)[row]
            * direction
        )
    return values


@dataclass(frozen=True)
class StepPlan:
    """The next step for every cohort: combine recent steps by `weights`, then apply `approximate` and `measure`."""

    measure: _ArrayTransform
    weights: np.ndarray
    approximate: _ArrayTransform | None = None


class Cohort:
    """A subset of a block's series, as a tensor with NaN in gaps and infinity outside each series' time span.

    A step stores only the state that changes: the values of the unknown cells and their latest deltas.
    """

    def __init__(self, observed: np.ndarray, lags: Sequence[int]):
        self.observed, self.lags = observed, lags
        self.is_gap = np.isnan(observed)
        self.is_outside = np.isinf(observed)
        self.is_unknown = ~np.isfinite(observed)

    def completed(self, fill_values: np.ndarray) -> np.ndarray:
        tensor = self.observed.copy()
        tensor[self.is_unknown] = fill_values
        return tensor

    def advance(
        self, plan: StepPlan, steps: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next step and its statistics: its delta's dot products with recent deltas, then its `measure`."""
        history = (
            np.array(steps[-len(plan.weights) :])
            if steps
            else np.zeros((1, 2, self.is_unknown.sum()))
        )
        iterate = plan.weights @ history[:, 0]
        tensor = self.completed(iterate)
        fit, gain = (
            (plan.approximate(tensor), BRIDGE_GAIN)
            if plan.approximate
            else (0 * tensor, FIRST_BRIDGE_GAIN)
        )
        residuals = np.where(self.is_outside, 0.0, tensor - fit).reshape(
            len(tensor), -1
        )
        gap_residuals = fill_gaps_autoregressive(
            residuals, self.is_gap.reshape(len(tensor), -1), self.lags, gain
        )
        tensor[self.is_gap] = fit[self.is_gap] + gap_residuals
        tensor[self.is_outside] = OUT_OF_SPAN_WEIGHT * fit[self.is_outside]
        delta = tensor[self.is_unknown] - iterate
        stats = np.concatenate(
            [history[:, 1] @ delta, [delta @ delta], plan.measure(tensor)]
        )
        return np.stack([tensor[self.is_unknown], delta]), stats


class Fit:
    """Solver state for one block, which converges when the RMS change of its cells is at most `tolerance`.

    Uses Anderson acceleration (Anderson, 1965): each iterate combines recent results to minimize their combined
    delta. Their Gram matrices are combined with the same weights, so an iteration takes one pass over the cohorts.
    """

    def __init__(
        self,
        shape: tuple[int, int, int],
        method: str,
        tolerance: float,
        max_iterations: int,
    ):
        self.shape = shape
        self.method = method
        self.tolerance = tolerance
        self.max_iterations = max_iterations
        self.move = StepPlan(_cycle_gram, np.ones(1))
        self.model = None
        self.iterations = 0
        self.converged = False
        self.is_finished = False
        self._grams = []
        self._agreements = np.zeros((0, 0))

    def learn(self, stats: np.ndarray) -> None:
        """Update the solver from the cohorts' summed statistics for the last step, and plan the next step."""
        delta_products, grams = np.split(stats, [len(self.move.weights) + 1])
        if self.model is None:
            self.model = LOW_RANK_METHODS[self.method](grams, self.shape)
            self.move = StepPlan(self.model.grams, np.ones(1))
            return
        weights = np.ones(1)
        if self.move.approximate:
            self.iterations += 1
            self.converged = (
                math.sqrt(delta_products[-1] / math.prod(self.shape)) <= self.tolerance
            )
            self._grams = [*self._grams, grams][-HISTORY_SIZE:]
            self._agreements = np.pad(self._agreements, (0, 1))[
                -HISTORY_SIZE:, -HISTORY_SIZE:
            ]
            self._agreements[-1] = self._agreements[:, -1] = delta_products[
                -len(self._grams) :
            ]
            regularized = self._agreements + np.diag(
                1e-8 * self._agreements.diagonal() + 1e-100
            )
            weights = np.linalg.solve(regularized, np.ones(len(regularized)))
            weights /= weights.sum()
            grams = weights @ np.array(self._grams)
        self.is_finished = self.converged or self.iterations >= self.max_iterations
        self.move = StepPlan(self.model.grams, weights, self.model.approximation(grams))


class SeriesTensorizer:
    """Converts series rows to the tensor of a `Cohort`. Each series is standardized independently."""

    def __init__(self, pdf: pd.DataFrame, key: str, cycle_hours: int):
        self.rows = pdf = pdf.sort_values([key, "hour"], ignore_index=True)
        series, (cycle, hour) = pd.factorize(pdf[key])[0], np.divmod(
            pdf["local_hour"].to_numpy(), cycle_hours
        )
        self.cell = series, cycle - pdf["_first_cycle"].to_numpy(), hour

        # The log transform turns differences in scale into constant offsets and keeps every estimate positive.
        log_values = np.log(pdf["value"].astype(float))
        level = log_values.groupby(series).transform("mean").fillna(pdf["_level"])
        self.profile = (
            log_values.groupby([series, pdf["local_hour"] % 24])
            .transform("mean")
            .fillna(level)
        )
        self.scale = (
            (log_values - self.profile)
            .groupby(series)
            .transform("std")
            .fillna(0.0)
            .clip(lower=1e-9)
        )
        standardized = ((log_values - self.profile) / self.scale).to_numpy()
        is_known = log_values.notna().to_numpy()

        self.observed = np.full(
            (series.max() + 1, pdf["_cycles"][0], cycle_hours), np.inf
        )
        self.observed[self.cell] = np.nan
        self.observed[tuple(index[is_known] for index in self.cell)] = standardized[
            is_known
        ]

    def gaps(self) -> np.ndarray:
        """Return the flat tensor index, profile and scale of each row with a missing value, for `gap_estimates`."""
        flat_idx = np.ravel_multi_index(self.cell, self.observed.shape)
        return np.stack([flat_idx, self.profile, self.scale]).astype(float)[
            :, self.rows["value"].isna()
        ]

    def estimates(
        self, completed: np.ndarray, iterations: int, converged: bool
    ) -> pd.DataFrame:
        filled = self.rows["value"].fillna(
            np.exp(self.profile + self.scale * completed[self.cell])
        )
        return self.rows.assign(
            estimate=filled, iterations=iterations, converged=converged
        )


def gap_estimates(gaps: np.ndarray, completed: np.ndarray) -> np.ndarray:
    """Return the estimates for the `gaps` of a `SeriesTensorizer`, ordered by series and hour."""
    flat_idx, profile, scale = gaps
    return np.exp(profile + scale * completed.ravel()[flat_idx.astype(int)])

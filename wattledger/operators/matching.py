"""Train a classifier on labelled pairs to predict which candidate pairs are matches.

Cross-validation needs about a hundred logistic regressions on the same pairs. They are fitted
together by Newton's method: one pass aggregates every model's gradient and Hessian, whose size
depends only on the number of features.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    stddev_pop,
    try_divide,
)

from wattledger.functions import named
from wattledger.operators.dedupe import top_per_key
from wattledger.scratch import materialize

MATCH_THRESHOLD = 0.5
NUM_FOLDS = 5
TOLERANCE = 1e-8
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Hyperparameters:
    """Regularization strength, class weight of matches relative to non-matches, and elastic net L1 ratio."""

    penalty: float
    match_weight: float = 1.0
    l1_share: float = 0.0


PARAM_GRID = tuple(
    Hyperparameters(penalty, weight, l1_share)
    for penalty in (1e-2, 1e-3, 1e-4, 1e-5)
    for l1_share in (0.0, 0.5, 1.0)
    for weight in (1.0, 3.0)
)


@dataclass(frozen=True)
class Matcher:
    """A fitted logistic regression that scores pairs with a native column expression.

    `held_out_f1` is `None` if there were too few labels to cross-validate and the first grid entry was used.
    """

    settings: Hyperparameters
    intercept: float
    coefficients: dict[str, float]
    held_out_f1: float | None
    converged: bool

    def probability(self) -> Column:
        terms = " + ".join(
            f"{weight!r}D * {feature}" for feature, weight in self.coefficients.items()
        )
        return expr(f"round(1 / (1 + exp(-({self.intercept!r}D + {terms}))), 9)")


def match_metrics(is_predicted: Column, is_match: Column) -> dict[str, Column]:
    """Return aggregate expressions for the precision, recall and F1 of predictions."""
    true_pos, predicted, actual = (
        count_if(cond) for cond in (is_predicted & is_match, is_predicted, is_match)
    )
    return {
        "precision": try_divide(true_pos, predicted),
        "recall": try_divide(true_pos, actual),
        "f1": try_divide(true_pos * 2, predicted + actual),
    }


def _compute_loss_derivatives(
    examples: DataFrame,
    weights: np.ndarray,
    match_weights: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Return one row per model with its mean loss, gradient and Hessian, excluding its held-out fold."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = 0
        for batch in batches:
            x = np.stack(batch["x"])
            label = batch["label"].to_numpy()
            row_weights = np.where(label == 1, match_weights[:, None], 1) * (
                batch["fold"].to_numpy() != folds[:, None]
            )
            margins = weights @ x.T
            softplus = np.logaddexp(0, margins)
            probs = np.exp(margins - softplus)
            outer = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            loss = (row_weights * (softplus - label * margins)).sum(axis=1)
            grad = (row_weights * (probs - label)) @ x
            totals += np.column_stack(
                [
                    row_weights.sum(axis=1),
                    loss,
                    grad,
                    (row_weights * probs * (1 - probs)) @ outer,
                ]
            )
        if np.ndim(totals):
            yield pd.DataFrame(
                {"place": np.arange(totals.size), "part": totals.ravel()}
            )

    partial_sums = examples.select("x", "label", "fold").mapInPandas(
        sum_partition, "place bigint, part double"
    )
    totals = (
        partial_sums.groupBy("place")
        .sum("part")
        .toArrow()
        .sort_by("place")
        .column(1)
        .to_numpy()
    )
    totals = totals.reshape(len(weights), -1)
    return totals[:, 1:] / totals[:, :1]


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimizes a quadratic model plus L1 penalty, by feature-sign search (Lee et al., 2006)."""
    rhs = hessian @ weights - gradient
    current = weights.copy()
    signs = np.sign(weights)
    for _ in range(MAX_ITERATIONS):
        is_active = (signs != 0) | (l1 == 0)
        candidate = np.zeros_like(current)
        candidate[is_active] = np.linalg.solve(
            hessian[np.ix_(is_active, is_active)], (rhs - l1 * signs)[is_active]
        )
        if (sign_flips := np.flatnonzero((l1 > 0) & (candidate * signs < 0))).size:
            step_sizes = current[sign_flips] / (current - candidate)[sign_flips]
            current += step_sizes.min() * (candidate - current)
            current[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        current = candidate
        neg_gradient = rhs - hessian @ candidate
        violations = np.where(is_active, 0, np.abs(neg_gradient) - l1)
        if violations.max() <= TOLERANCE**1.5:
            break
        signs[violations.argmax()] = np.sign(neg_gradient[violations.argmax()])
    return current - weights


def _fit_all(
    examples: DataFrame, dim: int, models: Sequence[tuple[Hyperparameters, int]]
) -> tuple[np.ndarray, bool]:
    """Fit one model per (hyperparameters, held-out fold) pair, halving any step that fails to lower its objective."""
    is_penalized = np.arange(dim) > 0
    l1 = np.array(
        [params.penalty * params.l1_share * is_penalized for params, _ in models]
    )
    # A small minimum L2 penalty keeps the solution unique when features are collinear.
    l2 = np.array(
        [
            params.penalty * max(1 - params.l1_share, 1e-4) * is_penalized
            for params, _ in models
        ]
    )
    match_weights, folds = np.array(
        [(params.match_weight, fold) for params, fold in models]
    ).T
    weights = np.zeros_like(l1)
    steps = np.zeros_like(l1)
    best_objectives = np.full(len(models), np.inf)
    for _ in range(MAX_ITERATIONS):
        candidates = weights + steps
        derivatives = _compute_loss_derivatives(
            examples, candidates, match_weights, folds
        )
        losses, gradients, hessians = np.split(derivatives, [1, 1 + dim], axis=1)
        objectives = losses[:, 0] + (
            l1 * np.abs(candidates) + l2 * candidates**2 / 2
        ).sum(axis=1)
        steps /= 2
        for i in np.flatnonzero(objectives <= best_objectives + TOLERANCE**1.5):
            regularized_hessian = hessians[i].reshape(dim, dim) + np.diag(
                l2[i] + TOLERANCE**1.5
            )
            weights[i], best_objectives[i] = candidates[i], objectives[i]
            steps[i] = _newton_step(
                candidates[i],
                gradients[i] + l2[i] * candidates[i],
                regularized_hessian,
                l1[i],
            )
        if np.abs(steps).max() <= TOLERANCE**0.5:
            # Newton's method converges quadratically, so this final step brings the error within tolerance.
            return weights + steps, True
    return weights, False


def _held_out_f1(
    examples: DataFrame, fold_weights: dict[int, np.ndarray], num_matches: int
) -> np.ndarray:
    """Return the out-of-fold F1 of each grid entry, keeping only the most probable predicted match per record."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for fold, pairs in (
            group
            for batch in batches
            for group in batch.groupby("fold")
            if group[0] in fold_weights
        ):
            margins = (np.stack(pairs["x"]) @ fold_weights[fold].T).round(6)
            rows, grid_indices = np.nonzero(
                margins > np.log(MATCH_THRESHOLD / (1 - MATCH_THRESHOLD))
            )
            yield pairs[["record", "label"]].iloc[rows].assign(
                setting=grid_indices, margin=margins[rows, grid_indices]
            )

    schema = f"{examples.select('record', 'label').schema.toNullable().toDDL()}, setting int, margin double"
    best_pairs = top_per_key(
        examples.mapInPandas(predict, schema),
        ["record", "setting"],
        desc("margin"),
        "label",
    )
    scores = np.zeros(len(next(iter(fold_weights.values()))))
    for grid_idx, true_pos, num_predicted in (
        best_pairs.groupBy("setting").agg(F.sum("label"), count("*")).collect()
    ):
        scores[grid_idx] = 2 * true_pos / (num_predicted + num_matches)
    return scores


def train_matcher(
    pairs: DataFrame,
    features: Sequence[str],
    label_col: str,
    record_col: str,
    grid: Sequence[Hyperparameters] = PARAM_GRID,
) -> Matcher | None:
    """Fit a matcher on all labelled pairs. Return `None` unless there are both matches and non-matches.

    Records are hashed into `NUM_FOLDS` folds, and the grid entry with the best held-out F1 is selected,
    the earliest on ties. A fold is held out only if the remaining folds contain both classes. Features
    are standardized for the fit so that they are regularized equally.
    """
    training_cols = named(
        record=record_col,
        label=f"int({label_col})",
        fold=f"pmod(xxhash64({record_col}), {NUM_FOLDS})",
    )
    examples = materialize(pairs.select(*features, *training_cols), "training_pairs")
    counts = np.zeros((NUM_FOLDS, 2), np.int64)
    for fold, label, num_rows in examples.groupBy("fold", "label").count().collect():
        counts[fold, label] = num_rows
    if not counts.sum(axis=0).all():
        return None
    means, stddevs = np.array(
        examples.agg(*(array(avg(name), stddev_pop(name)) for name in features)).first()
    ).T
    scales = np.divide(
        1, stddevs, out=np.zeros_like(stddevs), where=stddevs > TOLERANCE
    )
    standardized = (
        (col(name) - float(mean)) * float(scale)
        for name, mean, scale in zip(features, means, scales)
    )
    examples = examples.select(
        "record", "label", "fold", array(lit(1.0), *standardized).alias("x")
    )

    held_out = [
        fold
        for fold in range(NUM_FOLDS)
        if counts[fold].any() and (counts.sum(axis=0) > counts[fold]).all()
    ]
    models = [(params, fold) for fold in (-1, *held_out) for params in grid]
    weights, converged = _fit_all(examples, 1 + len(features), models)
    full_data_weights, *fold_weights = weights.reshape(-1, len(grid), 1 + len(features))
    if held_out:
        scores = _held_out_f1(
            examples, dict(zip(held_out, fold_weights)), counts[held_out, 1].sum()
        )
        best_idx = int(scores.argmax())
        f1 = float(scores.max())
    else:
        warnings.warn(
            "Too few labelled records to compare the matcher's settings; taking the first",
            stacklevel=2,
        )
        best_idx, f1 = 0, None
    # Round away floating-point differences that depend on task completion order.
    coefficients = full_data_weights[best_idx, 1:] * scales
    intercept = round(float(full_data_weights[best_idx, 0] - coefficients @ means), 6)
    return Matcher(
        grid[best_idx],
        intercept,
        dict(zip(features, coefficients.round(6).tolist())),
        f1,
        converged,
    )

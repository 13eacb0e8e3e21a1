"""Minimum covariance determinant (MCD) estimation for many groups at once, using Spark aggregations.

Implements the concentration step (C-step) of Rousseeuw and Van Driessen (1999) from two deterministic initial
estimates, with ridge regularization of the covariance as in Boudt et al. (2020). Every iteration uses all
points in a group, but tasks only need the group's aggregated sums, never the whole group.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, least, lit

from wattledger.functions import named
from wattledger.llm.execution import broadcast_if_small, store
from wattledger.operators.joins import attach, stack

REWEIGHTING_QUANTILE = 0.975
# Squared distances are ranked in bins about 1% wide. The bin at a subset's boundary gets a fractional weight.
_BINS_PER_LOG = 100


def fit_mcd(
    points: DataFrame,
    ridge: Sequence[float],
    *,
    support: float = 0.75,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Estimate the `centre`, row-major `covariance` and its inverse, `precision`, for each `scope` in `points`.

    `points` has a long `scope` and a vector `x`, and should be materialized. Each iteration refits on the
    nearest `support` fraction of the points, until the log determinant decreases by less than
    `tolerance`. The better of the two initializations is then refitted on all of its inliers.
    `ridge` sets a minimum standard deviation per dimension, so a fit exists even when most points
    are identical. Each scope converges independently and reports its point count as `size`.
    """
    n_dims, fit_keys = len(ridge), ["scope", "start"]

    def materialize_fits(fits: DataFrame) -> tuple[DataFrame, int]:
        observation = Observation()
        observed = fits.drop("covariance").observe(
            observation, expr("count_if(NOT settled) AS moving")
        )
        return store(observed, "mcd_fits"), observation.get["moving"]

    def compute_distances(fits: DataFrame, n_fits: int) -> DataFrame:
        fits = broadcast_if_small(fits, n_fits * 8 * (n_dims + 2) ** 2)
        return attach(points, fits, ["scope"], "inner").withColumn(
            "distance", squared_mahalanobis_distance(n_dims)
        )

    fits, n_initial = materialize_fits(
        _with_precision_matrix(_starts(points, ridge), ridge, 1.0).withColumn(
            "settled", lit(False)
        )
    )
    n_active = n_initial
    converged = [fits.filter("settled")]
    while n_active:
        binned = compute_distances(fits.filter("NOT settled"), n_active).groupBy(
            *fit_keys,
            "size",
            "best",
            expr(f"floor(log1p(distance) * {_BINS_PER_LOG}) AS bin"),
        )
        preceding_weight = F.sum("weight").over(
            Window.partitionBy(*fit_keys).orderBy("bin")
        ) - col("weight")
        bin_fraction = least(
            (ceil(col("size") * support) - preceding_weight) / col("weight"), lit(1.0)
        )
        subset = (
            binned.agg(*named(**_moment_aggregates(n_dims)))
            .withColumn("share", bin_fraction)
            .filter("share > 0")
        )
        sums = subset.groupBy(*fit_keys, "size", "best").agg(
            *named(
                **{name: f"sum(share * {name})" for name in _moment_aggregates(n_dims)}
            )
        )
        updated = _with_precision_matrix(
            sums.select(*fit_keys, "size", "best", *_moments(n_dims)),
            ridge,
            _consistency_factor(support, n_dims),
        )
        convergence = {
            "settled": expr(f"NOT log_determinant < best - {tolerance}"),
            "best": col("log_determinant"),
        }
        fits, n_active = materialize_fits(updated.withColumns(convergence))
        converged.append(fits.filter("settled"))

    raw_fits = (
        stack(converged)
        .groupBy("scope")
        .agg(expr("min(struct(best, start, size, centre, precision)) AS fit"))
    )
    inliers = compute_distances(raw_fits.select("scope", "fit.*"), n_initial).filter(
        col("distance") <= chi_square_quantile(REWEIGHTING_QUANTILE, n_dims)
    )
    refitted = (
        inliers.groupBy("scope", "size")
        .agg(*named(**_moment_aggregates(n_dims)))
        .select("scope", "size", *_moments(n_dims))
    )
    final_fits = _with_precision_matrix(
        refitted, ridge, _consistency_factor(REWEIGHTING_QUANTILE, n_dims)
    ).drop("log_determinant")
    return broadcast_if_small(
        store(final_fits, "mcd_estimates"), n_initial * 8 * (n_dims + 2) ** 2
    )


def shrink_fits(
    fits: DataFrame,
    hierarchies: DataFrame,
    n_levels: int,
    n_dims: int,
    prior_size: float,
) -> DataFrame:
    """Estimate a `centre` and `precision` by hierarchical shrinkage for each `scopes` array, ordered narrowest first.

    Each fit is averaged with the shrunk fit of its parent scope, weighted by the fourth powers of its size
    and `prior_size` respectively. Small groups, which are sensitive to outliers, rely mostly on the parent,
    large groups rely on their own fit, and the transition is smooth.
    """
    weight_expr = f"1 / (1 + pow({prior_size}D / size, 4))"
    for level in reversed(range(n_levels)):
        scope_fits = fits.selectExpr(
            "scope", f"{weight_expr} AS say", "struct(centre, covariance) AS own"
        )
        joined = attach(
            hierarchies.withColumn("scope", col("scopes")[level]),
            scope_fits,
            ["scope"],
            "inner",
        )
        blend_expr = (
            "own.{0}"
            if level == n_levels - 1
            else "zip_with(own.{0}, {0}, (its, wide) -> wide + say * (its - wide))"
        )
        hierarchies = joined.select(
            "scopes",
            *named(
                **{name: blend_expr.format(name) for name in ("centre", "covariance")}
            ),
        )
    shrunk_fits = store(
        _with_precision_matrix(hierarchies, [0.0] * n_dims, 1.0).select(
            "scopes", "centre", "precision"
        ),
        "shrunk_fits",
    )
    return broadcast_if_small(shrunk_fits, shrunk_fits.count() * 8 * (n_dims + 2) ** 2)


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x` from `centre` under `precision`."""
    terms = (
        f"{1 + (i != j)} * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}]) * precision[{i * n_dims + j}]"
        for i in range(n_dims)
        for j in range(i + 1)
    )
    return expr(" + ".join(terms))


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF, using the series expansion of the incomplete gamma function."""
    half = value / 2
    shapes = (dof / 2 + term for term in range(int(value) + 100))
    return math.fsum(
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _consistency_factor(fraction: float, n_dims: int) -> float:
    """Return the factor by which the central `fraction` of a normal sample underestimates its covariance."""
    return fraction / chi_square_cdf(chi_square_quantile(fraction, n_dims), n_dims + 2)


def _moment_aggregates(n_dims: int) -> dict[str, str]:
    first_order = {f"sum_{i}": f"sum(x[{i}])" for i in range(n_dims)}
    second_order = {
        f"sum_{i}_{j}": f"sum(x[{i}] * x[{j}])"
        for i in range(n_dims)
        for j in range(i + 1)
    }
    return {"weight": "double(count(*))", **first_order, **second_order}


def _moments(n_dims: int) -> list[Column]:
    means = [f"sum_{i} / weight" for i in range(n_dims)]
    covariances = (
        f"(sum_{max(i, j)}_{min(i, j)} - sum_{i} * {means[j]}) / weight"
        for i, j in product(range(n_dims), repeat=2)
    )
    return named(
        centre=f"array({', '.join(means)})",
        covariance=f"array({', '.join(covariances)})",
    )


def _starts(points: DataFrame, ridge: Sequence[float]) -> DataFrame:
    """Return two initial estimates per scope: one from the mean and covariance, one from medians and IQRs."""
    n_dims = len(ridge)
    grid_steps = [min_std / 8 for min_std in ridge]
    # Rounding to a grid keeps cardinality low enough to compute exact quartiles for groups of any size.
    quartiles = {
        f"quartiles_{i}": f"percentile(rint(x[{i}] / {step}D) * {step}D, array(0.25, 0.5, 0.75))"
        for i, step in enumerate(grid_steps)
    }
    medians = ", ".join(f"{name}[1]" for name in quartiles)
    iqr_covariance = ", ".join(
        f"pow((quartiles_{i}[2] - quartiles_{i}[0]) / 1.349, 2)" if i == j else "0D"
        for i, j in product(range(n_dims), repeat=2)
    )
    summary = (
        points.groupBy("scope")
        .agg(*named(**_moment_aggregates(n_dims), **quartiles))
        .select("*", *_moments(n_dims))
    )
    stack_expr = f"stack(2, 0, array({medians}), array({iqr_covariance}), 1, centre, covariance) AS (start, centre, covariance)"
    return summary.selectExpr(
        "scope", "bigint(weight) AS size", "double('inf') AS best", stack_expr
    )


def _with_precision_matrix(
    fits: DataFrame, ridge: Sequence[float], factor: float
) -> DataFrame:
    """Scale and ridge-regularize `covariance`, then add the `precision` and `log_determinant` columns.

    The matrix is positive definite, so in-place Gauss-Jordan elimination needs no pivot search.
    """
    n_dims = len(ridge)
    diagonal = ", ".join(
        f"{ridge[i] ** 2 * (i == j)}D" for i, j in product(range(n_dims), repeat=2)
    )
    row = f"cell div {n_dims}"
    column = f"cell % {n_dims}"
    pivot = f"state.matrix[k * {n_dims + 1}]"
    elimination_expr = f"""aggregate(
        sequence(0, {n_dims - 1}),
        struct(covariance AS matrix, 0D AS logs),
        (state, k) -> struct(
            transform(state.matrix, (value, cell) -> CASE
                WHEN {row} = k THEN if({column} = k, 1, value) / {pivot}
                ELSE if({column} = k, 0, value) - state.matrix[int({row}) * {n_dims} + k]
                    * if({column} = k, 1, state.matrix[k * {n_dims} + {column}]) / {pivot}
            END) AS matrix,
            state.logs + ln({pivot}) AS logs))"""
    regularized = expr(
        f"zip_with(covariance, array({diagonal}), (own, least) -> own * {factor}D + least)"
    )
    inverted = fits.withColumn("covariance", regularized).withColumn(
        "eliminated", expr(elimination_expr)
    )
    return inverted.select(
        "*", *named(precision="eliminated.matrix", log_determinant="eliminated.logs")
    ).drop("eliminated")

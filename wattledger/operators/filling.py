"""Filling nulls from neighbouring periods, from group values, and from rolling averages."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    row_number,
    when,
)

from wattledger.functions import ColumnOrName, as_column
from wattledger.functions.aggregates import only_value
from wattledger.operators.joins import attach
from wattledger.operators.voting import aggregate_votes


def coalesce_with_source(
    df: DataFrame,
    value_col: str,
    source_col: str,
    candidates: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Set `value_col` to the first non-null candidate, and `source_col` to that candidate's name."""
    source_names = [
        when(isnotnull(candidate), name) for name, candidate in candidates.items()
    ]
    return df.withColumns(
        {value_col: coalesce(*candidates.values()), source_col: coalesce(*source_names)}
    )


def nearest_non_null(
    column: ColumnOrName, keys: Sequence[str], period: str, direction: str
) -> Column:
    """Return the row's value or, if it is null, the key's nearest non-null value in an `earlier` or `later` period."""
    order = {"earlier": asc, "later": desc}[direction](period)
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(column, ignorenulls=True).over(window)


def fill_directional(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    column: str,
    source_col: str,
    forward: bool = True,
) -> DataFrame:
    """Backfill nulls within each key, then optionally forward-fill, recording the fill method in `source_col`."""
    candidates = {
        "reported": column,
        "backfill": nearest_non_null(column, keys, period, "later"),
    }
    if forward:
        candidates["forward_fill"] = nearest_non_null(column, keys, period, "earlier")
    return coalesce_with_source(df, column, source_col, candidates)


def fill_from_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    voting_rule: Callable[[str], Column] = only_value,
    default=None,
) -> DataFrame:
    """Fill nulls with the value that `voting_rule` selects for the row's group, falling back to `default`."""
    joined = attach(
        df, aggregate_votes(df, keys, [column], _chosen=voting_rule(column)), keys
    )
    return joined.withColumn(column, coalesce(column, "_chosen", lit(default))).drop(
        "_chosen"
    )


def triangular_weights(width: int) -> list[int]:
    """Return the weights of a triangular window, such as 1, 3, 3, 1 or 1, 2, 3, 2, 1."""
    edge_distances = [min(position, width - 1 - position) for position in range(width)]
    return [
        distance + 1 if width % 2 else 2 * distance + 1 for distance in edge_distances
    ]


def rolling_average(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    column: str,
    weights: Sequence[float],
    min_values: int,
    output_col: str,
) -> DataFrame:
    """Add a centred, weighted rolling average for each key. Expects one row per key and period.

    An even-sized window extends one period further back than forward. Nulls are ignored, and the
    average is null if the window has fewer than `min_values` non-null values.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {period})"
    offsets = {
        f"_near_{index}": index - len(weights) // 2 for index in range(len(weights))
    }
    shifted = df.selectExpr(
        "*",
        *(
            f"lead({column}, {offset}) {window} AS {alias}"
            for alias, offset in offsets.items()
        ),
    )
    non_null_count = " + ".join(f"int({alias} IS NOT NULL)" for alias in offsets)
    weighted_sum = " + ".join(
        f"coalesce({alias} * {weight}, 0)" for alias, weight in zip(offsets, weights)
    )
    total_weight = " + ".join(
        f"IF({alias} IS NULL, 0, {weight})" for alias, weight in zip(offsets, weights)
    )
    mean = expr(
        f"IF({non_null_count} >= {min_values}, try_divide({weighted_sum}, {total_weight}), NULL)"
    )
    return shifted.withColumn(output_col, mean).drop(*offsets)


def detect_changes(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    column: ColumnOrName,
    previous_col: str,
) -> DataFrame:
    """Keep each key's first period and every period where the value changes. `previous_col` holds the prior value."""
    window = Window.partitionBy(*keys).orderBy(period)
    lagged = df.withColumns(
        {
            previous_col: lag(column).over(window),
            "_first": row_number().over(window) == 1,
        }
    )
    return lagged.filter(
        col("_first") | ~as_column(column).eqNullSafe(col(previous_col))
    ).drop("_first")

"""Deduplication by key, and set operations on keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, count, expr, lit, row_number, when

from wattledger.functions import ColumnOrName, as_column
from wattledger.operators.joins import stack


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    *order_by: ColumnOrName,
    ties: bool = False,
) -> DataFrame:
    """Keep the first row per key in the given order, or all rows ranked first if `ties` is set.

    Spark plans this filter as a window group limit on both sides of the shuffle. Each map task emits
    only its top row per key, so a heavily duplicated key cannot overload a task.
    """
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def priority_order(column: ColumnOrName, priorities: Sequence[str]) -> Column:
    """Return each value's 1-based position in `priorities`. Unlisted values sort last."""
    position = array_position(lit(list(priorities)), as_column(column))
    return when(position > 0, position).otherwise(len(priorities) + 1)


def completeness_order(columns: Sequence[str]) -> Column:
    """Return a sort expression that puts rows with the fewest nulls in `columns` first."""
    return expr(" + ".join(f"int(`{column}` IS NULL)" for column in columns)).asc()


def find_conflicting_duplicates(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows have conflicting values, with the min and max of each value column."""
    agg_exprs = [
        f"{func}(`{column}`) AS {func}_{column}"
        for column in value_columns
        for func in ("min", "max")
    ]
    ranges_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"), *map(expr, agg_exprs)
    )
    return ranges_df.filter(
        " OR ".join(f"min_{column} != max_{column}" for column in value_columns)
    )


def union_distinct(dfs: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union `columns` from every DataFrame that has them all, dropping duplicates and rows with nulls."""
    projected_dfs = (
        df.select(*columns) for df in dfs if set(columns) <= set(df.columns)
    )
    return stack(projected_dfs).dropna().distinct()


def intersect_keys(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in every DataFrame."""
    return reduce(DataFrame.intersect, (df.select(*keys).distinct() for df in dfs))

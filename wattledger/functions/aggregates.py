"""Aggregate functions with explicit null handling. All support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    collect_set,
    concat_ws,
    conv,
    count,
    covar_pop,
    expr,
    lit,
    nullif,
    sha2,
    sort_array,
    stddev_pop,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from wattledger.functions import ColumnOrName, as_column


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name and ignoring nulls. All-null groups return null."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in names]


def strict_sum(column: ColumnOrName) -> Column:
    """Return the sum, or null if any value is null, since the total is then unknown."""
    return when(count(column) == count("*"), F.sum(column))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Return the sum, or zero if the group has no non-null values."""
    return zeroifnull(F.sum(column))


def sum_with_min_count(column: ColumnOrName, min_count: int) -> Column:
    """Return the sum, or null if the group has fewer than `min_count` non-null values."""
    return when(count(column) >= min_count, F.sum(column))


def weighted_average(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of rows with a non-null value and weight, or null if their weights sum to zero."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def share_where(condition: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return the fraction of the total `amount` in rows matching `condition`, or null if the total is zero or null."""
    return try_divide(
        sum_or_zero(when(as_column(condition), as_column(amount))), F.sum(amount)
    )


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether a group has more than one distinct non-null value, avoiding a distinct count."""
    return coalesce(F.min(column) != F.max(column), lit(False))


def only_value(column: ColumnOrName) -> Column:
    """Return the group's distinct non-null value if there is exactly one, otherwise null."""
    return when(F.min(column) == F.max(column), F.min(column))


def unanimous_value(column: ColumnOrName) -> Column:
    """Like `only_value`, but also return null if the group contains any nulls."""
    return when(count(column) == count("*"), only_value(column))


def correlation(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the Pearson correlation of complete pairs, or null if either column is constant."""
    stddev_product = stddev_pop(first) * stddev_pop(second)
    return when(
        has_multiple_values(first) & has_multiple_values(second),
        try_divide(covar_pop(first, second), stddev_product),
    )


def set_signature(column: ColumnOrName) -> Column:
    """Compute an order-independent hash of a group of distinct values in constant space.

    Groups with the same values get the same signature, so they can be compared without being
    collected. The collision probability is one in 2**120.
    """
    digest = sha2(as_column(column).cast("string"), 256)
    hash_parts = (
        bit_xor(conv(substring(digest, start, 15), 16, 10).cast("bigint"))
        for start in (1, 16)
    )
    return concat_ws("-", count("*"), *hash_parts)


def concat_sorted_distinct(column: ColumnOrName, separator: str) -> Column:
    """Concatenate a group's distinct values in sorted order, or return null if there are none."""
    return nullif(array_join(sort_array(collect_set(column)), separator), lit(""))

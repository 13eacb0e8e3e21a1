"""Vote-based resolution of conflicting values reported for an entity.

Reports are first counted by value, so an entity reported a billion times reduces to one row per
distinct value. A rule is then an ordinary aggregate over those counts, built from a column name.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from wattledger.functions import named
from wattledger.functions.aggregates import only_value
from wattledger.operators.joins import with_group_values

MAJORITY_THRESHOLD = 0.7


def total_votes(column: str) -> Column:
    """Sum the votes for non-null values."""
    return expr(f"coalesce(sum(_votes) FILTER (WHERE {column} IS NOT NULL), 0)")


def top_vote_share(column: str) -> Column:
    """Return the vote share of the most frequent value."""
    return try_divide(
        expr(f"max(_votes) FILTER (WHERE {column} IS NOT NULL)"), total_votes(column)
    )


def most_frequent(column: str) -> Column:
    """Return the most frequent value, breaking ties by the smallest value."""
    return expr(
        f"min_by({column}, struct(-_votes, {column})) FILTER (WHERE {column} IS NOT NULL)"
    )


def sole_most_frequent(column: str) -> Column:
    """Return the most frequent value, or null if there is a tie."""
    largest_mode = expr(
        f"max_by({column}, struct(_votes, {column})) FILTER (WHERE {column} IS NOT NULL)"
    )
    return when(most_frequent(column) == largest_mode, largest_mode)


def majority(
    column: str, threshold: float = MAJORITY_THRESHOLD, *, inclusive: bool = False
) -> Column:
    """Return the most frequent value if its vote share exceeds `threshold` (or equals it, when `inclusive`)."""
    top_share = top_vote_share(column)
    return when(
        top_share >= threshold if inclusive else top_share > threshold,
        most_frequent(column),
    )


def tally_votes(
    reports: DataFrame,
    keys: Sequence[str],
    vote_columns: Sequence[str],
    weight: Column | None = None,
    **extra_aggs: Column | str,
) -> DataFrame:
    """Count `_votes` per key and value for each of `vote_columns`; the other vote columns are null in that row.

    Grouping sets count all the columns in one shuffle while preserving each column's type.
    """
    grouped = reports.groupingSets(
        [[*keys, column] for column in vote_columns], *keys, *vote_columns
    )
    return grouped.agg(
        *named(_votes=count("*") if weight is None else F.sum(weight), **extra_aggs)
    )


def aggregate_votes(
    reports: DataFrame,
    keys: Sequence[str],
    vote_columns: Sequence[str],
    **agg_exprs: Column | str,
) -> DataFrame:
    """Count votes separately for each of `vote_columns`, then apply `agg_exprs` to produce one row per key.

    Keys whose reported values are all null are retained.
    """
    return (
        tally_votes(reports, keys, vote_columns).groupBy(*keys).agg(*named(**agg_exprs))
    )


def value_consistency(
    reports: DataFrame,
    keys: Sequence[str],
    column: str,
    threshold: float = MAJORITY_THRESHOLD,
) -> DataFrame:
    """Return each entity's reported values with their `votes`, their `share` and whether it exceeds `threshold`."""
    vote_counts = (
        reports.dropna(subset=[column])
        .groupBy(*keys, column)
        .agg(count("*").alias("votes"))
    )
    shares = with_group_values(vote_counts, keys, _cast="sum(votes)").withColumn(
        "share", expr("votes / _cast")
    )
    return shares.withColumn("is_consistent", col("share") > threshold).drop("_cast")


def compute_resolution_rates(
    vote_results: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute, per attribute, the share of entities with `<attribute>_votes` that resolved to a value."""
    stack_args = ", ".join(
        f"'{name}', {name}_votes > 0, {name} IS NOT NULL" for name in attributes
    )
    counts = (
        vote_results.selectExpr(
            f"stack({len(attributes)}, {stack_args}) AS (attribute, voted, resolved)"
        )
        .groupBy("attribute")
        .agg(
            *named(
                entities="count(*)",
                with_votes="count_if(voted)",
                resolved="count_if(resolved)",
            )
        )
    )
    return counts.withColumn("resolved_share", try_divide("resolved", "with_votes"))


@dataclass(frozen=True)
class FieldRule:
    """A rule for resolving a field from its votes, and the error to record when the result is null."""

    choose: Callable[[str], Column]
    error: str


UNIQUE = FieldRule(only_value, "not_unique")
UNTIED_MODE = FieldRule(sole_most_frequent, "tied")
SUPERMAJORITY = FieldRule(
    lambda column: majority(column, inclusive=True), "no_majority"
)

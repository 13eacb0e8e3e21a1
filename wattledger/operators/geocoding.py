"""Normalizing state codes, names and FIPS codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, lpad

from wattledger.functions import ColumnOrName, as_column, named
from wattledger.functions.numbers import whole_number
from wattledger.functions.text import code, tidy
from wattledger.operators.joins import attach


def build_state_lookup(
    counties: DataFrame, state_names: DataFrame | None = None
) -> DataFrame:
    """Build a lookup from `state` code to `state_fips`, with one row per `state_name` alias.

    A state's FIPS code is the first two digits of its lowest `county_fips`. `state_names` needs `state` and
    `state_name` columns; an optional `state_fips` column supplies the code for states without counties.
    """
    states = counties.groupBy(code("state").alias("state")).agg(
        expr("left(min(county_fips), 2) AS state_fips")
    )
    if state_names is None:
        return states.filter("state IS NOT NULL").withColumn(
            "state_name", lit(None).cast("string")
        )
    raw_fips = col("state_fips") if "state_fips" in state_names.columns else lit(None)
    padded_fips = lpad(whole_number(raw_fips.cast("string")).cast("string"), 2, "0")
    joined = states.join(
        state_names.select(
            "state_name", *named(state=code("state"), _listed=padded_fips)
        ),
        "state",
        "full",
    )
    return (
        joined.filter("state IS NOT NULL")
        .withColumn("state_fips", coalesce("state_fips", "_listed"))
        .drop("_listed")
    )


def resolve_states(df: DataFrame, column: str, states: DataFrame) -> DataFrame:
    """Set `state` and `state_fips` by matching a column of any type against the output of `build_state_lookup`.

    Values match on state code, name or FIPS code, such as `6`, `06` or `6.0`, ignoring case and spacing.
    If several states match, the smallest state code is used. If none match, both columns are null.
    """
    aliases = explode(array(*map(_spelling, ("state", "state_name", "state_fips"))))
    by_alias = (
        states.withColumn("_spelling", aliases)
        .filter("_spelling IS NOT NULL")
        .groupBy("_spelling")
    )
    lookup = by_alias.agg(
        *named(
            state="min(state)",
            state_fips="min_by(state_fips, struct(state, state_fips))",
        )
    )
    normalized = df.withColumn("_spelling", _spelling(column)).drop(
        "state", "state_fips"
    )
    return attach(normalized, lookup, ["_spelling"]).drop("_spelling")


def _spelling(column: ColumnOrName) -> Column:
    text = as_column(column).cast("string")
    return coalesce(whole_number(text).cast("string"), tidy(code(text)))

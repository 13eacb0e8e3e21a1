"""Lookups, cardinality-checked joins and joins across reporting periods."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    pmod,
    trunc,
    when,
    xxhash64,
    year,
)

from wattledger.errors import require_empty
from wattledger.functions import named
from wattledger.functions.aggregates import only_value, has_multiple_values

# About 100 MB as a hash table of a few short columns.
MAX_BROADCAST_ROWS = 1_000_000


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def attach(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `other` on `keys` using null-safe equality.

    The null-safe condition also helps with skew. After an aggregation on the same keys, a plain join
    would reuse that shuffle, and Spark only splits a hot key when each side has its own shuffle.
    """
    renamed = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{other_key}`" for key, other_key in renamed.items())
    )
    return df.join(other.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow table and mark it for broadcast if it is small, to avoid shuffling the larger side of a join."""
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def with_group_values(
    df: DataFrame, keys: Sequence[str], **aggregates: Column | str
) -> DataFrame:
    """Add group-level aggregates to every row. Unlike a window, this does not need a whole group in one task."""
    return attach(df, df.groupBy(*keys).agg(*named(**aggregates)), keys)


def over_all_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores for a compute-heavy step that Spark would otherwise run in too few tasks."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_tile: int
) -> DataFrame:
    """Run a many-to-many join, salting skewed keys into tiles of `rows_per_tile` by `rows_per_tile` rows.

    Spark detects skew from the size of a join's input, so it misses keys where only the output is large.
    Here skew is measured by the product of a key's two row counts, regardless of which side is larger.
    Both sides are read more than once.
    """
    combined = stack(
        [
            left.selectExpr(*keys, "true AS _is_left"),
            right.selectExpr(*keys, "false AS _is_left"),
        ]
    )
    counts = combined.groupBy(*keys).agg(
        *named(_left="count_if(_is_left)", _right="count_if(NOT _is_left)")
    )
    skewed_keys = counts.filter(
        f"double(_left) * _right > {rows_per_tile**2}"
    ).selectExpr(
        *keys,
        f"ceil(_left / {rows_per_tile}) AS _left_tiles",
        f"ceil(_right / {rows_per_tile}) AS _right_tiles",
    )
    if skewed_keys.isEmpty():
        return over_all_cores(left, *keys).join(
            over_all_cores(right, *keys), list(keys)
        )
    salted_keys = [*keys, "_left_tile", "_right_tile"]

    def add_salt(df: DataFrame, salt_col: str, other: str) -> DataFrame:
        with_tile_counts = attach(df, skewed_keys, keys).fillna(
            {"_left_tiles": 1, "_right_tiles": 1}
        )
        salted = with_tile_counts.withColumn(
            salt_col, pmod(xxhash64(*df.columns), f"{salt_col}s")
        )
        replicated = salted.withColumn(
            other, expr(f"explode(sequence(0, {other}s - 1))")
        )
        return over_all_cores(
            replicated.drop("_left_tiles", "_right_tiles"), *salted_keys
        )

    joined = add_salt(left, "_left_tile", "_right_tile").join(
        add_salt(right, "_right_tile", "_left_tile"), salted_keys
    )
    return joined.drop("_left_tile", "_right_tile")


def checked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    relation: str = "1:1",
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Join after validating that the join keys are unique on each side that `relation` marks with a 1.

    The indicator column `matched` is `both`, or `<side>_only` for an unmatched row.
    """
    if relation not in ("1:1", "m:1", "1:m"):
        raise ValueError(f"Unknown relation {relation!r}")
    duplicate_keys = [
        df.groupBy(*keys).count().filter("count > 1").withColumn("side", lit(side))
        for df, side, cardinality in zip((left, right), sides, relation.split(":"))
        if cardinality == "1"
    ]
    require_empty(stack(duplicate_keys), f"The join is not {relation}")
    joined = left.selectExpr("*", "true AS _left").join(
        right.selectExpr("*", "true AS _right"), list(keys), how
    )
    matched = when(isnull("_right"), f"{sides[0]}_only").when(
        isnull("_left"), f"{sides[1]}_only"
    )
    return joined.withColumn("matched", matched.otherwise("both")).drop(
        "_left", "_right"
    )


def period_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grain: str = "year",
    how: str = "inner",
    *,
    date: str = "report_date",
    stamped_at_start: bool = True,
) -> DataFrame:
    """Join tables of different frequency within the same `year`, `quarter`, `month` or `day`.

    The result keeps the date of the finer-grained table: the later of the two dates, or the earlier
    one if periods are labelled by their last day.
    """
    if grain not in ("year", "quarter", "month", "day"):
        raise ValueError(f"Unknown grain {grain!r}")
    period = col(date) if grain == "day" else trunc(date, grain)
    right = right.withColumn("_period", period).withColumnRenamed(date, "_right_date")
    joined = left.withColumn("_period", period).join(right, [*keys, "_period"], how)
    pick_finer_date = greatest if stamped_at_start else least
    return joined.withColumn(date, pick_finer_date(date, "_right_date")).drop(
        "_period", "_right_date"
    )


def join_annual(
    df: DataFrame, annual: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add `report_year`, derived from `report_date`, and join an annual table on `keys` and that year."""
    return attach(
        df.withColumn("report_year", year("report_date")),
        annual,
        [*keys, "report_year"],
        how,
    )


def nearest_period_join(
    requested: DataFrame,
    available: DataFrame,
    keys: Sequence[str],
    period: str,
    source_period: str,
) -> DataFrame:
    """Return the rows of `available`, copied to each requested period from the nearest period that has data.

    Ties go to the earlier period. The `source_period` column records which period each row came from.
    """
    periods = stack(
        [
            available.selectExpr(*keys, period, f"{period} AS _known"),
            requested.select(*keys, period),
        ]
    )
    periods = periods.groupBy(*keys, period).agg(F.max("_known").alias("_known"))
    window = Window.partitionBy(*keys).orderBy(period)
    earlier = F.max("_known").over(window)
    later = F.min("_known").over(window.rowsBetween(0, Window.unboundedFollowing))
    nearest = when(later - col(period) < col(period) - earlier, later).otherwise(
        coalesce(earlier, later)
    )
    period_mapping = periods.select(*keys, period, nearest.alias(source_period))
    return available.withColumnRenamed(period, source_period).join(
        period_mapping, [*keys, source_period]
    )


def effective_dated_join(
    df: DataFrame, mapping: DataFrame, keys: Sequence[str], period: str, valid_from: str
) -> DataFrame:
    """Join the mapping in effect in each row's period. A mapping is valid until the next one for the same key."""
    valid_to = lead(valid_from).over(Window.partitionBy(*keys).orderBy(valid_from))
    renamed = {key: f"_mapped_{key}" for key in keys}
    ranges = mapping.withColumn("_replaced_in", valid_to).withColumnsRenamed(renamed)
    conditions = [
        *(f"`{key}` = `{mapped_key}`" for key, mapped_key in renamed.items()),
        f"{period} >= {valid_from} AND ({period} < _replaced_in OR _replaced_in IS NULL)",
    ]
    return df.join(ranges, expr(" AND ".join(conditions)), "left").drop(
        *renamed.values(), valid_from, "_replaced_in"
    )


def crosswalk_ids(
    df: DataFrame,
    crosswalk: DataFrame,
    keys: Sequence[str],
    target: str,
    fallback: str | None = None,
) -> DataFrame:
    """Map ids through a crosswalk, using the `fallback` column for unmapped ids.

    If an id maps to several values, `target` is null and `is_ambiguous` is true.
    """
    id_mapping = crosswalk.groupBy(*keys).agg(
        only_value(target).alias(target),
        has_multiple_values(target).alias("is_ambiguous"),
    )
    mapped = attach(df, id_mapping, keys).fillna({"is_ambiguous": False})
    if fallback is None:
        return mapped
    return mapped.withColumn(
        target, when(~col("is_ambiguous"), coalesce(target, fallback))
    )


def find_unmapped(df: DataFrame, mapping: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of `df` missing from `mapping`, each with its `row_count`. Keys containing nulls are ignored."""
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return key_counts.join(mapping.select(*keys).distinct(), list(keys), "left_anti")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs at least once in `other`. Keys containing nulls never match."""
    return attach(df, other.select(*keys).dropna().distinct(), keys, "left_semi")


def cross_join_periods(
    entities: DataFrame, periods: DataFrame, period: str
) -> DataFrame:
    """Cross join entities with the distinct periods. Calendar periods are few enough to collect into one array."""
    all_periods = periods.agg(collect_set(period)).scalar()
    return (
        entities.withColumn("_periods", all_periods)
        .withColumn(period, explode("_periods"))
        .drop("_periods")
    )


def classify_by_membership(
    df: DataFrame, column: str, categories: Mapping[str, DataFrame], label: str
) -> DataFrame:
    """Set `label` to the name of the first single-column DataFrame in `categories` that contains the row's value."""
    members = stack(
        category.toDF(column).dropna().withColumn("_place", lit(index))
        for index, category in enumerate(categories.values())
    )
    first_match = members.groupBy(column).agg(
        get(lit(list(categories)), F.min("_place")).alias(label)
    )
    return attach(df, first_match, [column])


def upsert(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update `base` with the non-null values of `updates`, inserting rows for new keys."""
    shared_cols = [
        column
        for column in updates.columns
        if column in base.columns and column not in keys
    ]
    renamed = {column: f"_new_{column}" for column in shared_cols}
    merged = base.join(updates.withColumnsRenamed(renamed), list(keys), "full")
    return merged.withColumns(
        {old: coalesce(new, old) for old, new in renamed.items()}
    ).drop(*renamed.values())


def build_wide_profile(
    tables: Mapping[str, DataFrame], keys: Sequence[str], **aggregates: Column | str
) -> DataFrame:
    """Return one row per key in any table, with `in_<table>` and `in_all` flags and aggregates across all tables."""
    combined = stack(
        table.withColumn("_table", lit(name)) for name, table in tables.items()
    ).dropna(subset=list(keys))
    presence_flags = {f"in_{name}": bool_or(col("_table") == name) for name in tables}
    profile = (
        combined.distinct().groupBy(*keys).agg(*named(**presence_flags, **aggregates))
    )
    return profile.withColumn("in_all", expr(" AND ".join(presence_flags)))

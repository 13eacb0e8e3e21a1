"""Weighted quantiles and histograms for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lead,
    lit,
    log2,
    row_number,
    signum,
)

from wattledger.functions import named
from wattledger.operators.joins import attach, stack
from wattledger.operators.ordered import prefix_scan
from wattledger.scratch import materialize

BUCKETS_PER_DOUBLING = 2048
BUCKETS_PER_ZOOM = 65536
BOUNDARY_TOLERANCE = 1e-9


def _valid_weighted_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    weighted_df = df.selectExpr(
        *keys, f"double({value_col}) AS _value", f"double({weight_col}) AS _weight"
    )
    return weighted_df.filter(
        "abs(_value) < double('Infinity') AND _weight > 0 AND _weight < double('Infinity')"
    )


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Sequence[float],
) -> DataFrame:
    """Compute the exact weighted `quantile_value` for each group and `percentile`.

    Rows with a finite value and a positive weight are sorted by value, then weight, and each is
    positioned at the midpoint of its cumulative weight interval. Quantiles are linearly interpolated
    between adjacent positions and clamped to the minimum or maximum value outside that range.
    """
    # Among rows with the same value, only the first and last can be adjacent to a different value.
    value_weights_df = (
        _valid_weighted_rows(df, keys, value_col, weight_col)
        .groupBy(*keys, "_value")
        .agg(
            *named(
                _sum="sum(_weight)", _lightest="min(_weight)", _heaviest="max(_weight)"
            )
        )
    )
    cumsum_df = prefix_scan(
        value_weights_df,
        keys,
        ["_value"],
        running={"_through": "_sum"},
        total={"_total": "_sum"},
    )
    positions_df = cumsum_df.selectExpr(
        *keys,
        "_value",
        "explode(array((_through - _sum + _lightest / 2) / _total, (_through - _heaviest / 2) / _total)) AS _place",
    ).withColumn("percentile", explode(lit(list(percentiles))))
    bounds_df = positions_df.groupBy(*keys, "percentile").agg(
        *named(
            low_place="max(_place) FILTER (WHERE _place <= percentile / 100)",
            low="max(_value) FILTER (WHERE _place <= percentile / 100)",
            high_place="min(_place) FILTER (WHERE _place > percentile / 100)",
            high="min(_value) FILTER (WHERE _place > percentile / 100)",
        )
    )
    interpolation_sql = (
        "low + (high - low) * (percentile / 100 - low_place) / (high_place - low_place)"
    )
    return bounds_df.selectExpr(
        *keys,
        "percentile",
        f"coalesce({interpolation_sql}, low, high) AS quantile_value",
    )


def approx_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Sequence[float],
    tolerance: float,
) -> DataFrame:
    """Compute each group's `row_count` and a `quantile_value` per `percentile`, with rank error within `tolerance`.

    The first pass sums weights into narrow logarithmic buckets, so only the buckets are shuffled. The
    minimum or maximum of the bucket containing a percentile is used if at most `tolerance` of the group's
    weight separates it from that percentile. Otherwise, only that bucket's rows are split into finer buckets.
    The error bound therefore holds for any distribution, and the result does not depend on row order.
    """
    valid_df = _valid_weighted_rows(df, keys, value_col, weight_col)
    aggs = named(
        _weight="sum(_weight)",
        _rows="count(*)",
        _low="min(_value)",
        _high="max(_value)",
    )
    target_keys = [*keys, "percentile"]

    def find_buckets(buckets_df: DataFrame) -> DataFrame:
        """Select the first bucket whose cumulative weight reaches each target percentile."""
        window = Window.partitionBy(*target_keys).orderBy("_low")
        cum_weight = col("_below") + F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        candidates_df = buckets_df.withColumns(
            {"_through": cum_weight, "_last": lead("_low").over(window).isNull()}
        )
        candidates_df = candidates_df.filter(
            "_through >= _total * percentile / 100 OR _last"
        )
        selected_df = candidates_df.withColumn(
            "_place", row_number().over(window)
        ).filter("_place = 1")
        quantile_sql = f"""CASE WHEN _low = _high THEN _low
            WHEN (_through - _weight) / _total >= percentile / 100 - {tolerance} THEN _low
            WHEN _through / _total <= percentile / 100 + {tolerance} THEN _high END"""
        state_cols = (
            "row_count",
            "_total",
            "_low AS _from",
            "_high AS _to",
            "_through - _weight AS _below",
        )
        return materialize(
            selected_df.selectExpr(
                *target_keys, *state_cols, f"{quantile_sql} AS quantile_value"
            ),
            "quantile_buckets",
        )

    log_bucket = floor(log2(F.abs("_value")) * BUCKETS_PER_DOUBLING).alias("_bucket")
    group_window = Window.partitionBy(*keys)
    coarse_buckets_df = (
        valid_df.groupBy(*keys, signum("_value").alias("_sign"), log_bucket)
        .agg(*aggs)
        .withColumns(
            {
                "row_count": F.sum("_rows").over(group_window),
                "_total": F.sum("_weight").over(group_window),
            }
        )
        .withColumn("_below", lit(0.0))
        .withColumn("percentile", explode(lit(list(percentiles))))
    )
    passes = [find_buckets(coarse_buckets_df)]
    while not (unresolved_df := passes[-1].filter("quantile_value IS NULL")).isEmpty():
        in_bucket_df = attach(valid_df, unresolved_df, keys, "inner").filter(
            "_value BETWEEN _from AND _to"
        )
        sub_bucket = expr(
            f"floor((_value - _from) / (_to - _from) * {BUCKETS_PER_ZOOM}) AS _bucket"
        )
        passes.append(
            find_buckets(
                in_bucket_df.groupBy(
                    *target_keys, "row_count", "_total", "_below", sub_bucket
                ).agg(*aggs)
            )
        )
    return (
        stack(passes)
        .filter("quantile_value IS NOT NULL")
        .select(*target_keys, "row_count", "quantile_value")
    )


def weighted_bins(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    num_bins: int,
    percentiles: tuple[float, float],
) -> DataFrame:
    """Build an equal-width histogram per group between two weighted percentiles, including empty bins.

    Returns `bin_no`, `bin_low`, `bin_high`, `row_count` and `weight`. Each bin includes its lower edge,
    and the last bin also includes its upper edge. Groups with a zero-width range produce no rows.
    """
    ranges_df = (
        weighted_quantiles(df, keys, value_col, weight_col, percentiles)
        .groupBy(*keys)
        .agg(
            *named(
                _low="round(min(quantile_value), 6)",
                _high="round(max(quantile_value), 6)",
            )
        )
        .filter("_low < _high")
        .withColumn("_width", expr(f"(_high - _low) / {num_bins}"))
    )
    ranges_df = materialize(ranges_df, "histogram_ranges")
    bin_no = expr(
        f"least(int(floor((_value - _low + {BOUNDARY_TOLERANCE}) / _width)) + 1, {num_bins}) AS bin_no"
    )
    bin_totals_df = (
        attach(
            _valid_weighted_rows(df, keys, value_col, weight_col),
            ranges_df,
            keys,
            "inner",
        )
        .filter("_value BETWEEN _low AND _high")
        .groupBy(*keys, bin_no)
        .agg(*named(row_count="count(*)", weight="sum(_weight)"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", expr(f"explode(sequence(1, {num_bins}))")
    ).selectExpr(
        *keys,
        "bin_no",
        "_low + (bin_no - 1) * _width AS bin_low",
        "_low + bin_no * _width AS bin_high",
    )
    return attach(all_bins_df, bin_totals_df, [*keys, "bin_no"]).fillna(
        0, ["row_count", "weight"]
    )

"""Anomaly detection for hourly demand. Each job runs the screening stages up to and including its own."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    regexp_extract_all,
    reverse,
    when,
)

from wattledger.functions import named
from wattledger.functions.dates import to_epoch_hour, from_epoch_hour
from wattledger.jobs import Source, job, saved, step
from wattledger.operators.anomalies import Flag
from wattledger.operators.ordered import run_length_encode
from wattledger.operators.quantiles import weighted_quantiles
from wattledger.operators.screening import screen_series
from wattledger.operators.validation import error_metrics
from wattledger.plans.demand.hourly import (
    RESPONDENT_HOUR,
    RESPONDENT_YEAR,
    load_hourly_demand,
)

HOURLY_SCHEMA = (
    "respondent_id bigint, utc_time timestamp_ntz, report_year int, demand_mwh double"
)
# Minimum coverage for a respondent-year to be eligible for imputation.
MIN_SPAN_HOURS = 100
MIN_VALID_FRACTION = 0.9
HOURS_PER_BLOCK = 16_384
HOUR_WORD_INDEX_EXPR = "shiftright(hour, 6)"


@step
def flagged_hours(
    spark: SparkSession, source: Source, *, through: str = "regions"
) -> DataFrame:
    """Screen all series through the given stage. Adds `hour` (epoch hour) and `clean_mwh` (unflagged demand)."""
    series = saved(spark, source, load_hourly_demand).select(
        *RESPONDENT_YEAR,
        "utc_offset",
        *named(hour=to_epoch_hour("utc_time"), value="demand_mwh"),
    )
    screened = screen_series(series, "respondent_id", through).withColumnRenamed(
        "value", "demand_mwh"
    )
    return screened.select(
        "*",
        *named(
            utc_time=from_epoch_hour("hour"),
            clean_mwh="IF(flag IS NULL, demand_mwh, NULL)",
        ),
    )


@job(f"{HOURLY_SCHEMA}, flag string", key=RESPONDENT_HOUR)
def flag_basic_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Reindex each series to a complete hourly grid and flag non-positive values, stuck meters and extreme outliers."""
    return flagged_hours(spark, source, through="basic")


@job(
    f"{HOURLY_SCHEMA}, prediction double, spread double, flag string",
    key=RESPONDENT_HOUR,
)
def flag_local_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each hour from rolling medians and the daily cycle, and flag values far from the prediction."""
    return flagged_hours(spark, source, through="local_outliers")


@job(f"{HOURLY_SCHEMA}, step_spread double, flag string", key=RESPONDENT_HOUR)
def flag_double_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Flag one-hour spikes and dips that differ sharply from both adjacent values."""
    return flagged_hours(spark, source, through="double_deltas")


@job(f"{HOURLY_SCHEMA}, flag string", key=RESPONDENT_HOUR)
def flag_single_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Flag values that differ sharply from the last valid value, scanning each series forward and then backward."""
    return flagged_hours(spark, source, through="single_deltas")


def summarize_flags(screened: DataFrame) -> DataFrame:
    """Compute the count and median of flagged values by respondent and flag."""
    group_keys = ["respondent_id", "flag"]
    flagged = screened.filter("flag IS NOT NULL")
    medians = weighted_quantiles(
        flagged, group_keys, "demand_mwh", "1", [50]
    ).selectExpr(*group_keys, "quantile_value AS median_mwh")
    return (
        flagged.groupBy(*group_keys)
        .agg(count("*").alias("hours"))
        .join(medians, group_keys)
    )


@job(
    f"{HOURLY_SCHEMA}, flag string, clean_mwh double",
    key=RESPONDENT_HOUR,
    also_stores=lambda _spark, _source, screened: {
        "demand_flag_summary": summarize_flags(screened)
    },
)
def screen_hourly_demand(
    spark: SparkSession, source: Source, *, undo: Collection[str] = ()
) -> DataFrame:
    """Run all anomaly checks, ending with the check for isolated values in heavily flagged regions.

    Flags listed in `undo` are cleared afterwards and their values are restored.
    """
    if unknown_flags := set(undo) - set(Flag.__members__):
        raise ValueError(f"There are no flags named {sorted(unknown_flags)}")
    should_clear = col("flag").isin(list(undo))
    return flagged_hours(spark, source).withColumns(
        {
            "flag": when(~should_clear, col("flag")),
            "clean_mwh": when(should_clear, col("demand_mwh")).otherwise(
                col("clean_mwh")
            ),
        }
    )


@job(
    "respondent_id bigint, flag string, hours bigint, median_mwh double",
    key=["respondent_id", "flag"],
)
def demand_flag_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of flagged hours and their median demand for each respondent and anomaly check."""
    return summarize_flags(saved(spark, source, screen_hourly_demand))


@job(
    "respondent_id bigint, start_time timestamp_ntz, hours bigint, problem string",
    key=["respondent_id", "start_time"],
)
def demand_outages(spark: SparkSession, source: Source) -> DataFrame:
    """List each run of consecutive hours that are `MISSING` or that failed the same basic check."""
    problem = expr("IF(demand_mwh IS NULL, 'MISSING', flag)")
    hours = saved(spark, source, flag_basic_anomalies).withColumn("problem", problem)
    runs = run_length_encode(hours, ["respondent_id"], "utc_time", "problem").filter(
        "problem IS NOT NULL"
    )
    return runs.withColumnsRenamed({"run_start": "start_time", "run_length": "hours"})


def build_hour_bitmap(
    hours: DataFrame, group_keys: Sequence[str], condition: str
) -> DataFrame:
    """Return one row per group and 64-hour `word`, with a `bits` bitmap of the hours that match `condition`."""
    bits = expr(f"bit_or(IF({condition}, shiftleft(1L, int(hour & 63)), 0L)) AS bits")
    return hours.groupBy(*group_keys, expr(f"{HOUR_WORD_INDEX_EXPR} AS word")).agg(bits)


def compute_coverage(hours: DataFrame) -> DataFrame:
    """Compute the span of valid hours and its gap statistics for each respondent-year of screened demand.

    A single mistyped date can make a respondent-year span centuries, so gaps are computed hierarchically:
    within 64-hour bitmap words, then within bounded-size blocks, then across the one-row block summaries.
    """

    def merge_intervals(intervals: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(*RESPONDENT_YEAR, *extra_keys).orderBy("first_hour")
        with_gaps = intervals.withColumn(
            "gap", col("first_hour") - lag("last_hour").over(window) - 1
        )
        return with_gaps.groupBy(*RESPONDENT_YEAR, *extra_keys).agg(
            *named(
                first_hour="min(first_hour)",
                last_hour="max(last_hour)",
                good_hours="sum(good_hours)",
                gaps="sum(gaps) + count_if(gap > 0)",
                longest_gap="greatest(max(longest_gap), max(gap))",
            )
        )

    bitmaps = build_hour_bitmap(
        hours, RESPONDENT_YEAR, "clean_mwh IS NOT NULL"
    ).withColumn("marks", reverse(F.bin("bits")))
    word_stats = named(
        first_hour="IF(bits = 0, NULL, word * 64 + instr(marks, '1') - 1)",
        last_hour="IF(bits = 0, NULL, word * 64 + length(marks) - 1)",
        good_hours="bit_count(bits)",
        gaps="size(holes)",
        longest_gap="coalesce(length(array_max(holes)), 0)",
        block=f"word * 64 DIV {HOURS_PER_BLOCK}",
    )
    zero_runs = regexp_extract_all("marks", lit("1(0+)"))
    intervals = bitmaps.withColumn("holes", zero_runs).select(
        *RESPONDENT_YEAR, *word_stats
    )
    coverage = merge_intervals(merge_intervals(intervals, "block"))
    coverage = coverage.withColumn(
        "span_hours", expr("coalesce(last_hour - first_hour + 1, 0)")
    )
    is_usable = f"span_hours >= {MIN_SPAN_HOURS} AND good_hours >= {MIN_VALID_FRACTION}BD * span_hours"
    return coverage.withColumn("is_usable", expr(is_usable))


@job(
    """respondent_id bigint, report_year int, first_time timestamp_ntz, last_time timestamp_ntz, span_hours bigint,
    good_hours bigint, gaps bigint, longest_gap bigint, is_usable boolean""",
    key=RESPONDENT_YEAR,
)
def demand_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each respondent-year's gaps and whether enough data passes screening for imputation."""
    coverage = compute_coverage(flagged_hours(spark, source))
    return coverage.withColumns(
        {
            "first_time": from_epoch_hour("first_hour"),
            "last_time": from_epoch_hour("last_hour"),
        }
    )


@job(
    """respondent_id bigint, report_year int, hours bigint, rmse double, mae double, mean_relative_error double,
    mean_abs_relative_error double""",
    key=RESPONDENT_YEAR,
)
def score_demand_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Compute error metrics for the screening prediction against unflagged demand."""
    unflagged = flag_local_outliers(spark, source).filter("flag IS NULL")
    return error_metrics(
        unflagged, RESPONDENT_YEAR, "prediction", "demand_mwh"
    ).withColumnRenamed("row_count", "hours")

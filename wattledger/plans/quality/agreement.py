"""Consistency checks that reconcile totals with their components and compare related fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, explode

from wattledger.functions import named
from wattledger.functions.aggregates import strict_sum
from wattledger.functions.text import UNKNOWN, code_or_unknown
from wattledger.jobs import Source, job, step
from wattledger.operators.joins import stack
from wattledger.operators.rules import decode, split_codes
from wattledger.plans import GENERATOR_YEAR
from wattledger.plans.registry.links import load_ownership
from wattledger.plans.utilities.sales import (
    UTILITY_STATE_YEAR_KEY,
    compare_sales_totals,
    read_utility_sheet,
)

# Allow for rounding in reported ownership shares.
FULL_OWNERSHIP_BOUNDS = (0.98, 1.02)


@step
def total_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each expected total with the sum of its components; `passed` is null if either is null."""
    owners_df = load_ownership(spark, source)
    ownership_df = owners_df.groupBy(*GENERATOR_YEAR).agg(
        strict_sum("fraction_owned").alias("parts_sum")
    )
    ownership_df = ownership_df.select(
        "parts_sum",
        *named(
            check_name="'ownership'",
            subject=concat_ws("|", *GENERATOR_YEAR),
            expected="1D",
            passed=F.round("parts_sum", 6).between(*FULL_OWNERSHIP_BOUNDS),
        ),
    )
    sales_df = compare_sales_totals(read_utility_sheet(spark, source, "sales"))
    sales_df = sales_df.selectExpr(
        "measure AS check_name",
        "string(row_id) AS subject",
        "parts_sum",
        "expected",
        "passed",
    )
    return stack([ownership_df, sales_df])


def _build_failure_rate_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    aggregations = named(
        checked="count(*)", failing_share="count_if(NOT passed) / count(*)"
    )
    return {
        "reported_total_failure_shares": total_checks(spark, source)
        .groupBy("check_name")
        .agg(*aggregations)
    }


@job(
    "check_name string, subject string, parts_sum double, expected double",
    key=["check_name", "subject"],
    also_stores=_build_failure_rate_report,
)
def check_reported_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Find generators whose ownership does not sum to 100%, and sales rows whose classes do not sum to the total."""
    return total_checks(spark, source).filter("NOT passed")


@job(
    "utility_id bigint, report_year int, state string, home_regions string, operating_regions string",
    key=["utility_id", "report_year", "state"],
)
def check_region_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Find utilities whose home regions do not overlap their reported operating regions."""
    sales_df = (
        read_utility_sheet(spark, source, "sales")
        .filter("utility_id IS NOT NULL")
        .withColumn("state", code_or_unknown("state"))
    )
    unpivoted_df = sales_df.selectExpr(
        *UTILITY_STATE_YEAR_KEY,
        "stack(2, true, home_region, false, operating_regions) AS (is_home, text)",
    )
    raw_codes_df = unpivoted_df.withColumn("region", explode(split_codes("text")))
    decoded_df = decode(
        raw_codes_df, source.rules(spark), "region", "region", region="clean_value"
    )
    regions_df = decoded_df.groupBy(*UTILITY_STATE_YEAR_KEY).agg(
        *named(
            home="sort_array(collect_set(region) FILTER (WHERE is_home))",
            operating="sort_array(collect_set(region) FILTER (WHERE NOT is_home))",
        )
    )
    return regions_df.filter(
        "size(home) > 0 AND NOT arrays_overlap(home, operating)"
    ).selectExpr(
        *UTILITY_STATE_YEAR_KEY,
        "array_join(home, '_') AS home_regions",
        f"IF(size(operating) = 0, '{UNKNOWN}', array_join(operating, '_')) AS operating_regions",
    )

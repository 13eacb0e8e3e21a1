"""Distribution checks on the physical properties and prices of delivered fuel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wattledger.functions.aggregates import sum_columns, weighted_average
from wattledger.jobs import Source, job, saved
from wattledger.operators.joins import join_annual, stack
from wattledger.operators.quantiles import weighted_bins
from wattledger.operators.validation import (
    QuantileExpectation,
    quantile_bounds,
    check_quantile_drift,
    require_passed,
)
from wattledger.plans import GENERATOR, GENERATOR_YEAR, PLANT_MONTH
from wattledger.plans.economics.costs import generator_marginal_cost
from wattledger.plans.operations.receipts import load_fuel_receipts
from wattledger.plans.registry.generators import load_generators


def _make_quantile_cases(
    group: str, p5_min: float, p50_min: float, p50_max: float, p95_max: float
) -> list[QuantileExpectation]:
    """Build expectations for a minimum 5th percentile, a median range and a maximum 95th percentile."""
    return [
        QuantileExpectation(group, 5, low=p5_min),
        QuantileExpectation(group, 50, p50_min, p50_max),
        QuantileExpectation(group, 95, high=p95_max),
    ]


# Limits on heat content, in MMBtu per ton of coal, barrel of oil and Mcf of gas.
HEAT_CONTENT_CASES = (
    *_make_quantile_cases("BIT", 18, 20.5, 26.5, 29),
    *_make_quantile_cases("SUB", 15, 16.5, 18, 20),
    *_make_quantile_cases("LIG", 10, 12, 14, 15),
    *_make_quantile_cases("DFO", 5.5, 5.75, 5.85, 6),
    QuantileExpectation("NG", 5, low=0.8),
    QuantileExpectation("NG", 95, high=1.2),
)
# Limits on generator measures by fuel type, keyed by (measure, weight column).
GENERATOR_CASES = {
    ("heat_rate", "net_mwh"): (
        *_make_quantile_cases("coal", 9.0, 10.0, 11.0, 12.5),
        *_make_quantile_cases("gas", 6.5, 7.0, 7.5, 13.0),
    ),
    ("cost_per_mwh", "net_mwh"): (
        *_make_quantile_cases("coal", 10.0, 18.0, 27.0, 50.0),
        *_make_quantile_cases("gas", 10.0, 20.0, 30.0, 55.0),
    ),
    ("cost_per_mmbtu", "total_mmbtu"): (
        *_make_quantile_cases("coal", 1.2, 1.5, 3.0, 4.5),
        *_make_quantile_cases("gas", 1.65, 2.0, 4.0, 6.7),
    ),
}


@job(
    "energy_source string, percentile int, quantile_value double, passed boolean",
    key=["energy_source", "percentile"],
)
def check_quantile_bounds(
    spark: SparkSession,
    source: Source,
    *,
    cases: Sequence[QuantileExpectation] = HEAT_CONTENT_CASES,
    value: str = "mmbtu_per_unit",
    strict: bool = False,
) -> DataFrame:
    """Check that quantity-weighted quantiles of a fuel receipt column are within physical limits."""
    results_df = quantile_bounds(
        load_fuel_receipts(spark, source), "energy_source", value, "fuel_units", cases
    )
    if strict:
        require_passed(results_df, f"Quantiles of {value} lie outside their limits")
    return results_df


@job(
    "measure string, fuel_type string, percentile int, quantile_value double, passed boolean",
    key=["measure", "fuel_type", "percentile"],
)
def check_cost_bounds(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Check that computed heat rates and fuel costs of coal and gas generators are within realistic limits."""
    costs_df = saved(spark, source, generator_marginal_cost)
    enriched_df = join_annual(
        costs_df,
        load_generators(spark, source).select(*GENERATOR_YEAR, "fuel_type"),
        GENERATOR,
    )
    results_df = stack(
        quantile_bounds(enriched_df, "fuel_type", measure, weight, cases).withColumn(
            "measure", lit(measure)
        )
        for (measure, weight), cases in GENERATOR_CASES.items()
    )
    if strict:
        require_passed(results_df, "Generator results lie outside their limits")
    return results_df


@job(
    "energy_source string, percentile int, yearly_min double, yearly_max double, test_value double, passed boolean",
    key=["energy_source", "percentile"],
)
def check_drift(
    spark: SparkSession,
    source: Source,
    *,
    value: str = "mmbtu_per_unit",
    strict: bool = False,
) -> DataFrame:
    """Check that quantiles of fuel receipts stay within their yearly range after aggregating by plant and month."""
    receipts_df = (
        load_fuel_receipts(spark, source)
        .dropna(subset=["energy_source", value])
        .filter("fuel_units > 0")
    )
    monthly_df = receipts_df.groupBy(*PLANT_MONTH, "energy_source").agg(
        F.round(weighted_average(value, "fuel_units"), 9).alias(value),
        *sum_columns("fuel_units"),
    )
    results_df = check_quantile_drift(
        receipts_df, monthly_df, ["energy_source"], value, "fuel_units"
    )
    if strict:
        require_passed(results_df, f"Monthly quantiles of {value} have drifted")
    return results_df


@job(
    "fuel_type string, bin_no int, bin_low double, bin_high double, deliveries bigint, weight double",
    key=["fuel_type", "bin_no"],
)
def weighted_histogram(
    spark: SparkSession,
    source: Source,
    *,
    value: str = "cost_per_mmbtu",
    bins: int = 50,
) -> DataFrame:
    """Build a quantity-weighted histogram of fuel prices between their 1st and 99th percentiles."""
    receipts_df = load_fuel_receipts(spark, source).filter("fuel_type IS NOT NULL")
    histogram_df = weighted_bins(
        receipts_df, ["fuel_type"], value, "fuel_units", bins, percentiles=(1, 99)
    )
    return histogram_df.withColumnRenamed("row_count", "deliveries")

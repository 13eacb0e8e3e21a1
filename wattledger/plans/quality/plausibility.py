"""Dataset-level checks against plausibility limits and historical yearly ranges.

Regardless of the number of cases in a job, each dataset is computed once and all quantiles share a single sort.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, split, try_divide

from wattledger.functions import named
from wattledger.functions.aggregates import weighted_average
from wattledger.functions.dates import year_start
from wattledger.functions.numbers import add_known
from wattledger.jobs import Source, job, saved
from wattledger.operators.joins import join_annual, stack
from wattledger.operators.periods import Period
from wattledger.operators.rules import decode
from wattledger.operators.validation import (
    QuantileExpectation,
    quantile_bounds,
    require_passed,
    within_yearly_range,
    yearly_quantile_ranges,
)
from wattledger.plans import GENERATOR, GENERATOR_YEAR
from wattledger.plans.economics.costs import generator_marginal_cost
from wattledger.plans.economics.performance import capacity_factors
from wattledger.plans.filings.eras import filing_facts
from wattledger.plans.filings.filers import with_plant_ratios
from wattledger.plans.filings.steam import load_steam_plants, repair_fuel_units
from wattledger.plans.operations.monthly import load_boiler_fuel, load_fuel_totals
from wattledger.plans.quality.cases import (
    FILED_PLANT_LIMITS,
    HISTORICAL_DRIFT_CHECKS,
    OPERATIONS_LIMITS,
    RESAMPLED_DRIFT_CHECKS,
    DriftCheck,
    PercentileLimit,
    Sample,
)
from wattledger.plans.registry.generators import load_generators
from wattledger.scratch import materialize, run_concurrently

_LIMIT_RESULT_SCHEMA = "subset string, percentile int, observations bigint, quantile_value double, passed boolean"


def _filings(spark: SparkSession, source: Source) -> DataFrame:
    saved(spark, source, filing_facts)
    total_capex = reduce(
        add_known, ("capex_land", "capex_structures", "capex_equipment")
    )
    plants_df = with_plant_ratios(load_steam_plants(spark, source))
    plants_df = plants_df.withColumn(
        "capex_per_mw", try_divide(total_capex, "capacity_mw")
    )
    fuel_df = repair_fuel_units(spark, source).withColumnRenamed(
        "fuel_kind", "fuel_type"
    )
    return stack([plants_df, fuel_df]).withColumn(
        "report_date", year_start("report_year")
    )


def _get_boiler_dataset(spark: SparkSession, source: Source) -> DataFrame:
    boiler_fuel_df = load_boiler_fuel(spark, source)
    return decode(
        boiler_fuel_df,
        source.rules(spark),
        "energy_source",
        "energy_source",
        fuel_type="label",
    )


def _get_generator_dataset(spark: SparkSession, source: Source) -> DataFrame:
    derived_cols = named(
        energy_source="energy_source_1", report_date=year_start("report_year")
    )
    return saved(spark, source, load_generators).select("*", *derived_cols)


def _with_registry(
    results: Callable[..., DataFrame], spark: SparkSession, source: Source
) -> DataFrame:
    attributes_df = saved(spark, source, load_generators).select(
        *GENERATOR_YEAR, "fuel_type", "capacity_mw"
    )
    return join_annual(
        results(spark, source).drop("capacity_mw"), attributes_df, GENERATOR
    )


# Dataset loaders keyed by `Sample.dataset`. Every dataset has a `report_date` column.
DATASETS = {
    "filings": _filings,
    "totals": load_fuel_totals,
    "boilers": _get_boiler_dataset,
    "generators": _get_generator_dataset,
    "utilization": partial(_with_registry, capacity_factors),
    "costs": partial(_with_registry, generator_marginal_cost),
}


def _materialize_observations(
    spark: SparkSession,
    source: Source,
    samples: Collection[Sample],
    preprocess: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Materialize (`report_date`, `sample`, `value`, `weight`) rows with a non-null value and a positive weight."""
    samples_by_name = {sample.name: sample for sample in samples}
    if (
        not samples
        or len(samples_by_name) < len(set(samples))
        or any(sample.dataset not in DATASETS for sample in samples)
    ):
        raise ValueError(
            f"Give samples with distinct names, of the datasets {list(DATASETS)}"
        )

    def load_observations(dataset: str) -> DataFrame:
        stack_args = [
            f"'{name}', IF({sample.where}, round(double({sample.measure}), 9), NULL), double({sample.weight})"
            for name, sample in samples_by_name.items()
            if sample.dataset == dataset
        ]
        df = preprocess(DATASETS[dataset](spark, source))
        return df.selectExpr(
            "report_date",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (sample, value, weight)",
        )

    datasets = sorted({sample.dataset for sample in samples})
    observations_df = stack(
        run_concurrently(
            spark, *(partial(load_observations, dataset) for dataset in datasets)
        )
    )
    return materialize(
        observations_df.filter("value IS NOT NULL AND weight > 0"), "observations"
    )


def _with_sample_names(
    results_df: DataFrame, strict: bool, error_message: str
) -> DataFrame:
    if strict:
        require_passed(results_df, error_message)
    name_parts = split("sample", r"\|", 3)
    return results_df.withColumns(
        {"dataset": name_parts[0], "measure": name_parts[1], "subset": name_parts[2]}
    )


def _check_limits(
    spark: SparkSession, source: Source, limits: Sequence[PercentileLimit], strict: bool
) -> DataFrame:
    observations_df = _materialize_observations(
        spark, source, [limit.sample for limit in limits]
    )
    expectations = [
        QuantileExpectation(limit.sample.name, limit.percentile, limit.low, limit.high)
        for limit in limits
    ]
    counts_df = observations_df.groupBy("sample").agg(count("*").alias("observations"))
    results_df = quantile_bounds(
        observations_df, "sample", "value", "weight", expectations
    ).join(counts_df, "sample", "left")
    return _with_sample_names(
        results_df.fillna({"observations": 0}),
        strict,
        "Quantiles lie outside their limits",
    )


@job(f"measure string, {_LIMIT_RESULT_SCHEMA}", key=["measure", "subset", "percentile"])
def validate_filed_plants(
    spark: SparkSession,
    source: Source,
    *,
    cases: Sequence[PercentileLimit] = FILED_PLANT_LIMITS,
    strict: bool = False,
) -> DataFrame:
    """Check plant and fuel filings against limits on capacity, cost, utilization, heat content and price.

    A case without observations neither passes nor fails.
    """
    return _check_limits(spark, source, cases, strict)


@job(f"dataset string, {_LIMIT_RESULT_SCHEMA}", key=["dataset", "subset", "percentile"])
def validate_plant_operations(
    spark: SparkSession,
    source: Source,
    *,
    cases: Sequence[PercentileLimit] = OPERATIONS_LIMITS,
    strict: bool = False,
) -> DataFrame:
    """Check heat content (fuel totals and boiler fuel), capacity factors and generator capacities against limits.

    A case without observations neither passes nor fails.
    """
    return _check_limits(spark, source, cases, strict)


def _aggregate_fuel_by_period(period: Period, rows: DataFrame) -> DataFrame:
    valid_df = rows.filter("mmbtu_per_unit IS NOT NULL AND fuel_units > 0")
    aggregations = {
        "mmbtu_per_unit": weighted_average("mmbtu_per_unit", "fuel_units"),
        "fuel_units": "sum(fuel_units)",
    }
    return period.resample(
        valid_df, ["plant_id", "energy_source", "fuel_type"], **aggregations
    )


@job(
    """dataset string, measure string, subset string, percentile int, yearly_min double, yearly_max double,
    test_value double, passed boolean""",
    key=["dataset", "measure", "subset", "percentile"],
)
def validate_against_history(
    spark: SparkSession,
    source: Source,
    *,
    cases: Sequence[DriftCheck] = HISTORICAL_DRIFT_CHECKS,
    resampled: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that quantiles of costs, generator capacities, and plant and fuel filings are within their yearly ranges.

    With `resampled` set to `monthly` or `annual`, also aggregate fuel totals and boiler fuel by plant at that
    frequency and check them against the yearly ranges of the unaggregated rows.
    """
    baseline_df = test_df = _materialize_observations(
        spark, source, [case.sample for case in cases]
    )
    if resampled:
        cases, fuel_samples = [*cases, *RESAMPLED_DRIFT_CHECKS], [
            case.sample for case in RESAMPLED_DRIFT_CHECKS
        ]
        baseline_df = stack(
            [baseline_df, _materialize_observations(spark, source, fuel_samples)]
        )
        test_df = stack(
            [
                test_df,
                _materialize_observations(
                    spark,
                    source,
                    fuel_samples,
                    partial(_aggregate_fuel_by_period, Period(resampled)),
                ),
            ]
        )
    case_rows = (
        f"('{case.sample.name}', {percentile}, {min(case.percentiles)}, {max(case.percentiles)})"
        for case in cases
        for percentile in case.percentiles
    )
    cases_df = spark.sql(
        f"VALUES {', '.join(case_rows)} AS cases(sample, percentile, lowest, highest)"
    )
    percentiles = sorted(
        {percentile for case in cases for percentile in case.percentiles}
    )
    ranges_df = yearly_quantile_ranges(
        baseline_df, test_df, ["sample"], "value", "weight", percentiles
    )
    joined_df = cases_df.join(ranges_df, ["sample", "percentile"], "left")
    results_df = joined_df.withColumn(
        "passed", within_yearly_range("lowest", "highest")
    )
    return _with_sample_names(
        results_df, strict, "Quantiles have drifted beyond their yearly range"
    )

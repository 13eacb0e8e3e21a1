"""Allocation of plant totals to generators.

Plants report complete generation and fuel totals by prime mover and fuel, but only some generators and
boilers report individually. The totals are authoritative, and the partial reports guide the allocation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, year

from wattledger.errors import require_empty, require_max_failure_rate
from wattledger.functions.aggregates import sum_columns
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.allocation import ReportedShareAllocator, scale_to_owners
from wattledger.operators.gathering import KeyPartitioner
from wattledger.operators.joins import join_annual
from wattledger.operators.periods import Period
from wattledger.operators.validation import compare_totals
from wattledger.plans import GENERATOR, GENERATOR_MONTH, GENERATOR_YEAR, PLANT_YEAR
from wattledger.plans.allocation.members import (
    ALLOCATED_MEASURES,
    GENERATOR_FUEL,
    active_generator_fuels,
    allocate_boiler_fuel,
    reallocate_orphan_totals,
)
from wattledger.plans.operations.monthly import FUEL_GROUP_KEY, load_fuel_totals
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.links import load_ownership
from wattledger.scratch import materialize

REPORTED_OUTPUT_ALLOCATOR = ReportedShareAllocator("reported_mwh", weight="capacity_mw")
BOILER_FUEL_ALLOCATOR = ReportedShareAllocator("boiler_mmbtu", weight="capacity_mw")
UNKNOWN_OWNER_ID = -1

# Bounds on the allocated-to-reported ratio, and the share of plant-years allowed outside the tighter bounds.
TOLERATED_RATIO_BOUNDS = (0.95, 1.05)
PLAUSIBLE_RATIO_BOUNDS = (-5, 10)
MAX_PLANT_YEAR_MISMATCH_RATE = 0.07


def _with_group_totals(
    generator_fuels: DataFrame,
    totals: DataFrame,
    *allocators: ReportedShareAllocator,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Join optional `reports` and group totals to each row, and add the group aggregates the allocators need."""
    agg_exprs = {
        name: expr
        for allocator in allocators
        for name, expr in allocator.group_values().items()
    }
    partitioner = KeyPartitioner(generator_fuels, "plant_id")
    report_joins = [] if reports is None else [(reports, GENERATOR_FUEL)]
    return partitioner.with_group_values(
        partitioner.gather_with(
            generator_fuels, *report_joins, (totals, FUEL_GROUP_KEY)
        ),
        FUEL_GROUP_KEY,
        **agg_exprs,
    )


@job(
    "plant_id bigint, generator_id string, report_date date, energy_source string, prime_mover string, net_mwh double",
    key=GENERATOR_FUEL,
)
def allocate_generation(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Allocate each plant's generation to its generators by prime mover and fuel, preserving every total."""
    generator_fuels = saved(spark, source, active_generator_fuels, period=period)
    with_totals = _with_group_totals(
        generator_fuels,
        reallocate_orphan_totals(spark, source, period=period),
        REPORTED_OUTPUT_ALLOCATOR,
    )
    return with_totals.withColumn(
        "net_mwh", REPORTED_OUTPUT_ALLOCATOR.exact_part("net_mwh")
    )


@job(
    """plant_id bigint, generator_id string, report_date date, energy_source string, prime_mover string,
    net_mwh double, fuel_mmbtu double, elec_mmbtu double""",
    key=GENERATOR_FUEL,
)
def allocate_by_generator_fuel(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Allocate generation and fuel to generators by energy source in a single pass."""
    generator_fuels, boiler_fuel = saved_together(
        spark, source, active_generator_fuels, allocate_boiler_fuel, period=period
    )
    boiler_reports = boiler_fuel.withColumnRenamed("fuel_mmbtu", "boiler_mmbtu")
    totals = reallocate_orphan_totals(spark, source, period=period)
    with_totals = _with_group_totals(
        generator_fuels,
        totals,
        REPORTED_OUTPUT_ALLOCATOR,
        BOILER_FUEL_ALLOCATOR,
        reports=boiler_reports,
    )
    return with_totals.withColumn(
        "fuel_share", BOILER_FUEL_ALLOCATOR.floored_share("fuel_mmbtu")
    ).withColumns(
        {
            "net_mwh": REPORTED_OUTPUT_ALLOCATOR.exact_part("net_mwh"),
            "fuel_mmbtu": F.expr("fuel_mmbtu * fuel_share"),
            "elec_mmbtu": F.expr("elec_mmbtu * fuel_share"),
        }
    )


@job(
    """plant_id bigint, generator_id string, report_date date, energy_source string, prime_mover string,
    fuel_mmbtu double, elec_mmbtu double""",
    key=GENERATOR_FUEL,
)
def allocate_fuel(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Allocate each plant's fuel consumption to its generators, using boiler reports where available."""
    return allocate_by_generator_fuel(spark, source, period=period)


@step
def generator_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the owners and ownership fractions per generator-year, defaulting to the operator as sole owner."""
    generators = load_generators(spark, source).select(*GENERATOR_YEAR, "utility_id")
    return generators.join(
        load_ownership(spark, source), GENERATOR_YEAR, "left"
    ).selectExpr(
        *GENERATOR_YEAR,
        f"coalesce(owner_id, utility_id, {UNKNOWN_OWNER_ID}) AS owner_id",
        "coalesce(fraction_owned, 1D) AS fraction_owned",
    )


@job(
    """plant_id bigint, generator_id string, report_date date, energy_source string, owner_id bigint,
    ownership_type string, fraction_owned double, net_mwh double, fuel_mmbtu double, elec_mmbtu double""",
    key=[*GENERATOR_FUEL, "owner_id", "ownership_type"],
)
def allocate_to_owners(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Return each owner's share of a generator's allocated generation and fuel, alongside the generator total."""
    allocated = allocate_by_generator_fuel(spark, source, period=period)
    return scale_to_owners(
        join_annual(allocated, generator_owners(spark, source), GENERATOR),
        ALLOCATED_MEASURES,
    )


@job(
    """plant_id bigint, report_year int, measure string, reported double, allocated double, ratio double,
    is_off boolean, is_extreme boolean""",
    key=[*PLANT_YEAR, "measure"],
)
def check_allocation_conservation(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = Period(),
    strict: bool = False,
) -> DataFrame:
    """Reconcile allocated totals against reported totals for each plant and year.

    With `strict`, raise if over 7% of plant-years differ by more than 5% in a measure, or any ratio is implausible.
    """
    allocated = allocate_by_generator_fuel(spark, source, period=period)
    reported = period.clip(load_fuel_totals(spark, source))
    dfs_with_year = (
        df.withColumn("report_year", year("report_date"))
        for df in (reported, allocated)
    )
    ratio = coalesce("ratio", lit(1.0))
    results = compare_totals(
        *dfs_with_year, PLANT_YEAR, ALLOCATED_MEASURES
    ).withColumns(
        {
            "is_off": ~ratio.between(*TOLERATED_RATIO_BOUNDS),
            "is_extreme": ~ratio.between(*PLAUSIBLE_RATIO_BOUNDS),
        }
    )
    if strict:
        results = materialize(results, "conservation")
        require_empty(
            results.filter("is_extreme"),
            "Allocated totals are far from the reported ones",
        )
        require_max_failure_rate(
            results,
            col("is_off"),
            MAX_PLANT_YEAR_MISMATCH_RATE,
            "Too many plant-years are off",
            by=("measure",),
        )
    return results


def _build_allocation_tables(
    spark: SparkSession, source: Source, _: DataFrame, period: Period = Period()
) -> dict:
    by_fuel = saved(spark, source, allocate_by_generator_fuel, period=period)
    return {
        allocate_by_generator_fuel.table: by_fuel,
        allocate_to_owners.table: allocate_to_owners(spark, source, period=period),
        check_allocation_conservation.table: check_allocation_conservation(
            spark, source, period=period
        ),
        "unallocated_totals": reallocate_orphan_totals(
            spark, source, period=period
        ).filter("is_residual"),
    }


@job(
    """plant_id bigint, generator_id string, report_date date, fuels bigint, net_mwh double, fuel_mmbtu double,
    elec_mmbtu double""",
    key=GENERATOR_MONTH,
    also_stores=_build_allocation_tables,
)
def allocate_to_generators(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Allocate plant generation and fuel to every active generator, by month or by year."""
    by_fuel = allocate_by_generator_fuel(spark, source, period=period)
    return by_fuel.groupBy(*GENERATOR_MONTH).agg(
        count("*").alias("fuels"), *sum_columns(*ALLOCATED_MEASURES)
    )

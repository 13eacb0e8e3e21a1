"""Annual capacity, generation, fuel consumption and fuel cost of generators and plant parts, by owner."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, try_divide, year

from wattledger.functions import named
from wattledger.functions.aggregates import sum_columns, weighted_average
from wattledger.functions.dates import calendar_hours, year_start
from wattledger.functions.numbers import is_close, null_out_of_range
from wattledger.jobs import Source, job, saved_together, step
from wattledger.operators.allocation import scale_to_owners
from wattledger.operators.gathering import KeyPartitioner
from wattledger.operators.joins import stack
from wattledger.plans import GENERATOR, GENERATOR_YEAR, PLANT_YEAR
from wattledger.plans.allocation.generators import (
    allocate_by_generator_fuel,
    generator_owners,
)
from wattledger.plans.economics.costs import generator_marginal_cost
from wattledger.plans.parts.hierarchy import (
    PART_LEVELS,
    classified_generators,
    described_parts,
    explode_to_parts,
)
from wattledger.plans.registry.generators import load_generators
from wattledger.scratch import run_concurrently

ADDITIVE_MEASURES = (
    "capacity_mw",
    "capacity_eoy_mw",
    "net_mwh",
    "fuel_mmbtu",
    "fuel_cost",
)
PART_MEASURES = (*ADDITIVE_MEASURES, "heat_rate")
MIN_OUTPUT_MWH = 0.001
# The lower bound is negative because an idle part can consume more power than it generates.
PART_CAPACITY_FACTOR_BOUNDS = (-0.5, 1.5)
FULL_OWNERSHIP_TOLERANCE = 1e-9


def _aggregate_by_year(monthly_df: DataFrame, **aggregations: str) -> DataFrame:
    return monthly_df.groupBy(*GENERATOR, year("report_date").alias("report_year")).agg(
        *named(**aggregations)
    )


@step
def allocated_years(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each generator's allocated generation and fuel by year."""
    return _aggregate_by_year(
        allocate_by_generator_fuel(spark, source),
        net_mwh="sum(net_mwh)",
        fuel_mmbtu="sum(fuel_mmbtu)",
    )


@step
def fuel_cost_years(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each generator's fuel cost by year."""
    return _aggregate_by_year(
        generator_marginal_cost(spark, source), fuel_cost="sum(total_fuel_cost)"
    )


@step
def generator_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute `PART_MEASURES` for each generator-year, before scaling by ownership."""
    allocated_df, costs_df = run_concurrently(
        spark,
        *(
            partial(step_fn, spark, source)
            for step_fn in (allocated_years, fuel_cost_years)
        ),
    )
    annual_df = (
        load_generators(spark, source)
        .join(allocated_df, GENERATOR_YEAR, "left")
        .join(costs_df, GENERATOR_YEAR, "left")
    )
    return annual_df.withColumns(
        {
            "capacity_eoy_mw": expr("IF(status = 'existing', capacity_mw, 0)"),
            "heat_rate": expr(
                f"IF(net_mwh > {MIN_OUTPUT_MWH}, try_divide(fuel_mmbtu, net_mwh), NULL)"
            ),
        }
    ).select(*GENERATOR_YEAR, *PART_MEASURES)


@job(
    """plant_id bigint, generator_id string, report_year int, owner_id bigint, ownership_type string,
    fraction_owned double, capacity_mw double, capacity_eoy_mw double, net_mwh double, fuel_mmbtu double,
    fuel_cost double, heat_rate double""",
    key=[*GENERATOR_YEAR, "owner_id", "ownership_type"],
)
def scale_by_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Return each owner's share of each generator's annual measures, along with the unscaled totals."""
    owner_measures_df = generator_measures(spark, source).join(
        generator_owners(spark, source), GENERATOR_YEAR
    )
    return scale_to_owners(owner_measures_df, ADDITIVE_MEASURES)


def _build_part_aggregates() -> list[Column]:
    return [
        *sum_columns(*ADDITIVE_MEASURES),
        weighted_average("heat_rate", "capacity_mw").alias("heat_rate"),
    ]


def _plan_plant_shuffle(generators_df: DataFrame) -> KeyPartitioner:
    return KeyPartitioner(generators_df, "plant_id", growth=len(PART_LEVELS))


def _explode_measures_to_parts(
    measures_df: DataFrame, generators_df: DataFrame, partitioner: KeyPartitioner
) -> DataFrame:
    return explode_to_parts(
        partitioner.gather(
            measures_df.join(generators_df.drop("capacity_mw"), GENERATOR_YEAR)
        )
    )


@step
def part_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate generator measures by `plant_id` and `part_id`, counting each generator once per part."""
    measures_df, generators_df = saved_together(
        spark, source, generator_measures, classified_generators
    )
    exploded_df = _explode_measures_to_parts(
        measures_df, generators_df, _plan_plant_shuffle(generators_df)
    )
    return exploded_df.groupBy("plant_id", "part_id").agg(*_build_part_aggregates())


def part_capacity_factor() -> Column:
    factor = try_divide(
        "net_mwh", col("capacity_mw") * calendar_hours(year_start("report_year"), 12)
    )
    return null_out_of_range(factor, *PART_CAPACITY_FACTOR_BOUNDS)


def _build_incomplete_ownership_report(
    _spark: SparkSession, _source: Source, parts: DataFrame
) -> dict[str, DataFrame]:
    ownership_df = (
        parts.filter("ownership_type = 'owned'")
        .groupBy("part_id")
        .agg(*sum_columns("fraction_owned"))
    )
    return {
        "parts_with_incomplete_ownership": ownership_df.filter(
            ~is_close("fraction_owned", lit(1.0))
        )
    }


@job(
    """part_id string, owner_id bigint, ownership_type string, plant_id bigint, report_year int, part_level string,
    fraction_owned double, capacity_mw double, capacity_eoy_mw double, net_mwh double, fuel_mmbtu double,
    fuel_cost double, heat_rate double, capacity_factor double, ownership_duplicate boolean""",
    key=["part_id", "owner_id", "ownership_type"],
    also_stores=_build_incomplete_ownership_report,
)
def plant_parts_list(
    spark: SparkSession, source: Source, *, distinct: bool = False
) -> DataFrame:
    """Return two rows per plant part, owner and year: the owner's share and the part total.

    With `distinct`, drop duplicates of a canonical part and `owned` rows that represent 100% ownership.
    """
    totals_df = part_totals(spark, source).select(
        "plant_id", "part_id", struct(*PART_MEASURES).alias("whole")
    )
    shares_df = scale_by_ownership(spark, source).filter("ownership_type = 'owned'")
    generators_df = classified_generators(spark, source)
    partitioner = _plan_plant_shuffle(generators_df)
    group_cols = ["part_id", *PLANT_YEAR, "part_level", "owner_id"]
    part_shares_df = (
        _explode_measures_to_parts(shares_df, generators_df, partitioner)
        .groupBy(*group_cols)
        .agg(struct(*_build_part_aggregates()).alias("owned"))
    )
    # Shares and totals are both aggregated after partitioning by plant, so combining them needs no extra shuffle.
    combined_df = partitioner.with_group_values(
        stack([part_shares_df, totals_df]),
        ["plant_id", "part_id"],
        total="first(whole, true)",
    )
    unpivot_expr = (
        "stack(2, 'owned', owned, 'total', total) AS (ownership_type, measures)"
    )
    parts_df = (
        combined_df.filter("owned IS NOT NULL")
        .selectExpr(*group_cols, "total.capacity_mw AS whole_mw", unpivot_expr)
        .selectExpr(
            *group_cols,
            "ownership_type",
            "measures.*",
            "try_divide(measures.capacity_mw, whole_mw) AS fraction_owned",
        )
    )
    is_fully_owned = f"ownership_type = 'owned' AND coalesce(abs(fraction_owned - 1) <= {FULL_OWNERSHIP_TOLERANCE}, false)"
    parts_df = parts_df.withColumns(
        {
            "capacity_factor": part_capacity_factor(),
            "ownership_duplicate": expr(is_fully_owned),
        }
    )
    if not distinct:
        return parts_df
    canonical_df = described_parts(spark, source).filter("is_canonical")
    return parts_df.filter("NOT ownership_duplicate").join(
        canonical_df, "part_id", "left_semi"
    )

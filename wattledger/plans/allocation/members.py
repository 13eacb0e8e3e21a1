"""Allocation inputs: active generators, the totals to allocate to them, and their boilers' fuel consumption."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    inline_outer,
    posexplode,
    try_divide,
    when,
    year,
)

from wattledger.functions import named
from wattledger.functions.aggregates import sum_columns
from wattledger.functions.numbers import add_known
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.allocation import share_by_weight, distribute_annual_to_months
from wattledger.operators.gathering import KeyPartitioner
from wattledger.operators.joins import semi_join, stack
from wattledger.operators.periods import Period
from wattledger.operators.reshape import slots_to_array
from wattledger.plans import (
    BOILER,
    GENERATOR,
    GENERATOR_MONTH,
    GENERATOR_YEAR,
    PLANT_MONTH,
)
from wattledger.plans.operations.monthly import (
    BOILER_FUEL_KEY,
    FUEL_GROUP_KEY,
    load_boiler_fuel,
    load_fuel_totals,
    spread_annual_output,
)
from wattledger.plans.registry.generators import ENERGY_SOURCE_COLUMNS, load_generators
from wattledger.plans.registry.units import infer_units

ALLOCATED_MEASURES = ("net_mwh", "fuel_mmbtu", "elec_mmbtu")
GENERATOR_FUEL = [*GENERATOR_MONTH, "energy_source"]
# Generators list municipal waste under one code; plant totals split it into biogenic and non-biogenic.
COMPOSITE_FUEL_CODES = {"MSW": ("MSB", "MSN")}


@job(
    """plant_id bigint, generator_id string, report_date date, energy_source string, slot int, prime_mover string,
    capacity_mw double, reported_mwh double""",
    key=GENERATOR_FUEL,
)
def active_generator_fuels(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Return one row per active generator, month and fuel that the generator can burn.

    A generator is active if its status is `existing`, it has not yet retired, or it reports output. If a plant
    has generation but no active generators, its statuses are assumed stale and all are treated as active.
    """
    generators, totals, output = saved_together(
        spark, source, load_generators, load_fuel_totals, spread_annual_output
    )
    years = totals.select(year("report_date").alias("report_year"))
    generator_months = period.spread(
        semi_join(generators.filter("prime_mover IS NOT NULL"), years, ["report_year"])
    )
    reported = period.totals(output, GENERATOR, "net_mwh").withColumnRenamed(
        "net_mwh", "reported_mwh"
    )
    is_active = """status = 'existing' OR (status = 'retired' AND report_date <= retirement_date)
        OR reported_mwh IS NOT NULL"""
    plant_activity = period.resample(
        totals, ["plant_id"], generates="bool_or(net_mwh != 0)"
    )
    partitioner = KeyPartitioner(generator_months, "plant_id")
    generator_months = partitioner.gather_with(
        generator_months, (reported, GENERATOR_MONTH), (plant_activity, PLANT_MONTH)
    )
    generator_months = generator_months.withColumn("is_active", expr(is_active))
    with_active_counts = partitioner.with_group_values(
        generator_months, PLANT_MONTH, active_generators="count_if(is_active)"
    )
    active = with_active_counts.filter(
        "is_active OR (generates AND active_generators = 0)"
    )
    fuels = posexplode(
        slots_to_array(ENERGY_SOURCE_COLUMNS, COMPOSITE_FUEL_CODES)
    ).alias("place", "energy_source")
    return active.select("*", fuels).withColumn("slot", col("place") + 1)


@job(
    """plant_id bigint, report_date date, prime_mover string, energy_source string, net_mwh double,
    fuel_mmbtu double, elec_mmbtu double, is_residual boolean""",
    key=FUEL_GROUP_KEY,
)
def reallocate_orphan_totals(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Reallocate totals with an unmatched prime mover to generators that use the fuel as their primary source.

    Totals with no eligible generator are left unchanged and flagged as residuals.
    """
    generator_fuels = saved(spark, source, active_generator_fuels, period=period)
    reactor_key = ["plant_id", "prime_mover", "energy_source", "nuclear_unit_id"]
    totals = period.totals(
        load_fuel_totals(spark, source), reactor_key, *ALLOCATED_MEASURES
    )
    combined = stack(
        [totals, generator_fuels.select(*FUEL_GROUP_KEY, "slot", "capacity_mw")]
    )
    groups = (
        KeyPartitioner(combined, "plant_id")
        .gather(combined)
        .groupBy(*FUEL_GROUP_KEY)
        .agg(
            *sum_columns(*ALLOCATED_MEASURES),
            *named(
                has_total="count_if(slot IS NULL) > 0",
                is_orphan="count(slot) = 0",
                takers="count_if(slot = 1)",
                taker_capacity="sum(capacity_mw) FILTER (WHERE slot = 1)",
            ),
        )
    )

    # After the aggregation, each window partition has one row per prime mover.
    fuel_window = Window.partitionBy(*PLANT_MONTH, "energy_source")
    is_orphan = col("is_orphan")
    has_recipients = col("takers") > 0
    total_recipients, total_capacity = (
        F.sum(column).over(fuel_window) for column in ("takers", "taker_capacity")
    )
    share = share_by_weight(
        "taker_capacity", total_capacity, try_divide("takers", total_recipients)
    )
    adjusted_measures = {
        measure: add_known(
            measure,
            when(
                has_recipients,
                F.sum(when(is_orphan, col(measure))).over(fuel_window) * share,
            ),
        )
        for measure in ALLOCATED_MEASURES
    }
    reallocated = groups.withColumns(
        {
            **adjusted_measures,
            "is_residual": is_orphan & (total_recipients == 0),
            "receives": has_recipients & bool_or(is_orphan).over(fuel_window),
        }
    )
    return reallocated.filter(
        "is_residual OR receives OR (has_total AND NOT is_orphan)"
    )


@step
def boiler_fuel_shares(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Join each boiler's fuel to its linked generators and their `share`; both are null for unlinked boilers."""
    units, fuel = saved_together(spark, source, infer_units, load_boiler_fuel)
    generators = load_generators(spark, source).select(
        *GENERATOR_YEAR, "prime_mover", "capacity_mw"
    )
    boiler_key = [*BOILER, "prime_mover"]
    boiler_window = Window.partitionBy(*boiler_key, "report_year")
    share = share_by_weight(
        "capacity_mw",
        F.sum("capacity_mw").over(boiler_window),
        1 / count("*").over(boiler_window),
    )
    shares = units.join(generators, GENERATOR_YEAR).select(
        *boiler_key, "report_year", "generator_id", share.alias("share")
    )
    # Collapse to one row per boiler and year so the monthly data needs only one shuffle for the remaining steps.
    boilers = shares.groupBy(*boiler_key, "report_year").agg(
        *named(takers="collect_list(struct(generator_id, share))")
    )
    monthly_fuel = fuel.select(
        *BOILER_FUEL_KEY,
        "report_date",
        "fuel_mmbtu",
        year("report_date").alias("report_year"),
    )
    monthly_fuel = KeyPartitioner(fuel, "plant_id").gather_with(
        monthly_fuel, (boilers, [*boiler_key, "report_year"])
    )
    distributed_fuel = distribute_annual_to_months(
        monthly_fuel, BOILER_FUEL_KEY, "fuel_mmbtu"
    )
    fuel_totals = period.totals(
        distributed_fuel, [*BOILER_FUEL_KEY, "report_year", "takers"], "fuel_mmbtu"
    )
    return (
        fuel_totals.filter("fuel_mmbtu IS NOT NULL")
        .select("*", inline_outer("takers"))
        .drop("takers")
    )


@job(
    "plant_id bigint, boiler_id string, prime_mover string, energy_source string, report_date date, fuel_mmbtu double",
    key=[*BOILER_FUEL_KEY, "report_date"],
)
def stranded_boiler_fuel(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Return boiler fuel with no matching generator, which indicates missing boiler-generator links."""
    return boiler_fuel_shares(spark, source, period=period).filter(
        "generator_id IS NULL"
    )


def _build_unmatched_fuel_report(
    spark: SparkSession, source: Source, _: DataFrame, period: Period = Period()
) -> dict:
    return {
        stranded_boiler_fuel.table: stranded_boiler_fuel(spark, source, period=period)
    }


@job(
    "plant_id bigint, generator_id string, report_date date, energy_source string, fuel_mmbtu double",
    key=GENERATOR_FUEL,
    also_stores=_build_unmatched_fuel_report,
)
def allocate_boiler_fuel(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Allocate each boiler's fuel to linked generators with the same prime mover, weighted by capacity."""
    shares = boiler_fuel_shares(spark, source, period=period).filter(
        "generator_id IS NOT NULL"
    )
    return shares.groupBy(*GENERATOR_FUEL).agg(
        *named(fuel_mmbtu="sum(fuel_mmbtu * share)")
    )

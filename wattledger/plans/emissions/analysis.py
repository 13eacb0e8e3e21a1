"""Rollups, ownership attribution and rate quantiles for hourly emissions."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    col,
    concat_ws,
    expr,
    trunc,
    try_divide,
    unix_date,
    when,
)

from wattledger.functions import named
from wattledger.functions.aggregates import sum_or_zero, sum_columns
from wattledger.functions.dates import add_hours, calendar_hours, to_epoch_hour
from wattledger.functions.text import code_or_unknown
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.joins import (
    attach,
    broadcast_if_small,
    stack,
    with_group_values,
)
from wattledger.operators.quantiles import approx_weighted_quantiles
from wattledger.plans import GENERATOR, GENERATOR_YEAR, PLANT_YEAR, STACK
from wattledger.plans.allocation.generators import (
    allocate_to_generators,
    generator_owners,
)
from wattledger.plans.emissions.hourly import chosen_readings
from wattledger.plans.emissions.partitions import POLLUTANTS
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.links import build_stack_crosswalk, subplant_ids
from wattledger.plans.registry.timezones import assign_plant_timezones
from wattledger.scratch import run_concurrently
from wattledger.sources.warehouse import Warehouse

# Maximum rank error of an approximate quantile, as a fraction of the group's heat input.
RANK_TOLERANCE = 0.009
SUBPLANT_MONTH_KEY = ["plant_id", "subplant_id", "report_date"]
NO_SUBPLANT = -1
# Per-MWh rates are not meaningful for output at or below this threshold.
MIN_OUTPUT_MWH = 0.001


@job(
    """group_level string, group_key string, period string, period_start date, readings bigint, operating_hours double,
    gross_mwh double, heat_mmbtu double, so2_lbs double, nox_lbs double, co2_tons double""",
    key=["group_level", "group_key", "period", "period_start"],
    reads_warehouse=True,
)
def emissions_rollup(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    states: Collection[str] | None = None,
    plants: Collection[int] | None = None,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Sum load, heat and emissions by stack, plant and state, for each UTC month and year.

    Readings are pre-aggregated once by stack and month, and all six groupings are derived from that result.
    If `warehouse` is given, readings come from the selected partitions of its hourly table.
    """
    month = expr("trunc(date(utc_time), 'month') AS month")
    readings = chosen_readings(spark, source, warehouse, years, states, plants)
    monthly_totals = readings.groupBy(*STACK, "plant_id", "state", month).agg(
        *named(
            readings="count(*)",
            operating_hours="sum(op_time)",
            gross_mwh="sum(gross_load_mw * op_time)",
        ),
        *sum_columns("heat_mmbtu", *POLLUTANTS),
    )
    levels_expr = """stack(3, 'stack', monitor_plant_id || '|' || stack_id, 'plant', string(plant_id), 'state', state)
        AS (group_level, group_key)"""
    periods_expr = "stack(2, 'month', month, 'year', trunc(month, 'year')) AS (period, period_start)"
    measures = ("readings", "operating_hours", "gross_mwh", "heat_mmbtu", *POLLUTANTS)
    return (
        monthly_totals.selectExpr("*", levels_expr)
        .selectExpr("*", periods_expr)
        .groupBy("group_level", "group_key", "period", "period_start")
        .agg(*(sum_or_zero(measure).alias(measure) for measure in measures))
    )


@step
def stack_owner_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each owner's `share` of generator capacity by plant, year and `pool`.

    A pool is a stack with mapped generators. The null pool covers the whole plant, as a fallback for unmapped stacks.
    """
    generators = (
        saved(spark, source, load_generators)
        .select(*GENERATOR_YEAR, "capacity_mw")
        .dropna()
    )
    crosswalk = build_stack_crosswalk(spark, source).select(
        *GENERATOR, concat_ws("|", *STACK).alias("pool")
    )
    pool_key = [*PLANT_YEAR, "pool"]
    pool_members = stack([generators, generators.join(crosswalk, GENERATOR)])
    pool_members = with_group_values(pool_members, pool_key, pool_mw="sum(capacity_mw)")
    with_owners = pool_members.join(generator_owners(spark, source), GENERATOR_YEAR)
    return with_owners.groupBy(*pool_key, "owner_id").agg(
        *named(share="sum(fraction_owned * capacity_mw) / max(pool_mw)")
    )


@job(
    "owner_id bigint, utc_time timestamp_ntz, stacks bigint, gross_load_mw double, co2_tons double",
    key=["owner_id", "utc_time"],
    reads_warehouse=True,
)
def attribute_emissions_to_owners(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    states: Collection[str] | None = None,
    plants: Collection[int] | None = None,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Attribute hourly load and CO2 to utilities by their ownership share of each stack's generator capacity.

    If `warehouse` is given, readings come from the selected partitions of its hourly table.
    """
    readings, shares = run_concurrently(
        spark,
        partial(chosen_readings, spark, source, warehouse, years, states, plants),
        partial(saved, spark, source, stack_owner_shares),
    )
    stack_pools = (
        shares.filter("pool IS NOT NULL")
        .selectExpr(*PLANT_YEAR, "pool AS stack", "pool")
        .distinct()
    )
    with_pool = attach(
        readings.withColumn("stack", concat_ws("|", *STACK)),
        stack_pools,
        [*PLANT_YEAR, "stack"],
    )
    return (
        attach(with_pool, shares, [*PLANT_YEAR, "pool"], "inner")
        .groupBy("owner_id", "utc_time")
        .agg(
            *named(
                stacks="count(*)",
                gross_load_mw="sum(gross_load_mw * share)",
                co2_tons="sum(co2_tons * share)",
            )
        )
    )


@job(
    """plant_id bigint, subplant_id bigint, report_date date, readings bigint, hour_coverage double, gross_mwh double,
    heat_mmbtu double, so2_lbs double, nox_lbs double, co2_tons double, net_mwh double, fuel_mmbtu double,
    co2_per_gross_mwh double, co2_per_net_mwh double""",
    key=SUBPLANT_MONTH_KEY,
    reads_warehouse=True,
)
def subplant_emission_rates(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    states: Collection[str] | None = None,
    plants: Collection[int] | None = None,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Compare each sub-plant's monitored emissions with its allocated generation and fuel, by local month.

    Readings come from the selected partitions of the stored hourly table, and each is counted once. Readings
    from unmapped stacks are grouped under sub-plant -1, which has no generation. Monthly totals are not
    scaled for missing hours; `hour_coverage` is the fraction of the month that was monitored.
    """
    readings, (subplant_mapping, allocations, timezones) = run_concurrently(
        spark,
        partial(
            chosen_readings,
            spark,
            source,
            Warehouse.of(spark, warehouse),
            years,
            states,
            plants,
        ),
        partial(
            saved_together,
            spark,
            source,
            subplant_ids,
            allocate_to_generators,
            assign_plant_timezones,
        ),
    )
    stack_key = ["plant_id", "stack_id"]
    measures = ("heat_mmbtu", *POLLUTANTS)
    stack_subplants = broadcast_if_small(
        subplant_mapping.select(*stack_key, "subplant_id").distinct()
    )
    utc_offsets = broadcast_if_small(timezones.select("plant_id", "utc_offset"))
    enriched = attach(readings, stack_subplants, stack_key)
    enriched = attach(
        enriched.fillna({"subplant_id": NO_SUBPLANT}), utc_offsets, ["plant_id"]
    )
    enriched = enriched.withColumn(
        "report_date",
        trunc(add_hours("utc_time", col("utc_offset")).cast("date"), "month"),
    )
    # A month's hours fit in one bitmap, so distinct hours can be counted without shuffling one row per hour.
    hour_of_month = (
        to_epoch_hour("utc_time") + col("utc_offset") - unix_date("report_date") * 24
    )
    monthly_emissions = enriched.groupBy(*SUBPLANT_MONTH_KEY).agg(
        *named(readings="count(*)", gross_mwh="sum(gross_load_mw * op_time)"),
        bitmap_count(bitmap_construct_agg(hour_of_month)).alias("hours"),
        *sum_columns(*measures),
    )
    generator_subplants = subplant_mapping.select(*GENERATOR, "subplant_id").distinct()
    grouped_generation = attach(
        allocations, generator_subplants, GENERATOR, "inner"
    ).groupBy(*SUBPLANT_MONTH_KEY)
    rates = {
        f"co2_per_{output_column}": when(
            col(output_column) > MIN_OUTPUT_MWH, try_divide("co2_tons", output_column)
        )
        for output_column in ("gross_mwh", "net_mwh")
    }
    monthly_totals = monthly_emissions.join(
        grouped_generation.agg(*sum_columns("net_mwh", "fuel_mmbtu")),
        SUBPLANT_MONTH_KEY,
        "left",
    )
    return monthly_totals.withColumns(
        {"hour_coverage": col("hours") / calendar_hours("report_date", 1), **rates}
    )


@job(
    "state string, pollutant string, percentile int, readings bigint, rate double",
    key=["state", "pollutant", "percentile"],
)
def approx_emission_quantiles(
    spark: SparkSession, source: Source, *, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate per-state quantiles of emissions per MMBtu over all raw readings, weighted by heat input."""
    unpivot_args = ", ".join(
        f"'{pollutant}', try_divide({pollutant}, heat_mmbtu)"
        for pollutant in POLLUTANTS
    )
    readings = (
        source.read(spark, "stack_hours")
        .filter("heat_mmbtu > 0")
        .withColumn("state", code_or_unknown("state"))
        .selectExpr(
            "state",
            "heat_mmbtu",
            f"stack({len(POLLUTANTS)}, {unpivot_args}) AS (pollutant, rate)",
        )
    )
    quantiles = approx_weighted_quantiles(
        readings,
        ["state", "pollutant"],
        "rate",
        "heat_mmbtu",
        percentiles,
        RANK_TOLERANCE,
    )
    return quantiles.withColumnsRenamed(
        {"row_count": "readings", "quantile_value": "rate"}
    )

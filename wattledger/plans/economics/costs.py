"""Cost per megawatt-hour, by generator and by plant."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, lit, try_divide

from wattledger.functions import named
from wattledger.functions.aggregates import strict_sum, sum_columns
from wattledger.functions.dates import year_start
from wattledger.functions.numbers import add_known, null_out_of_range
from wattledger.jobs import Source, job, saved, saved_together
from wattledger.operators.joins import attach, join_annual, stack
from wattledger.operators.periods import Period, period_join_filled
from wattledger.operators.validation import profile_missing_data
from wattledger.plans import (
    FILED_PLANT,
    GENERATOR,
    GENERATOR_MONTH,
    GENERATOR_YEAR,
    PLANT_MONTH,
    PLANT_YEAR,
)
from wattledger.plans.economics.performance import (
    UNIT_MONTH_KEY,
    capacity_factors,
    unit_heat_rates,
)
from wattledger.plans.filings.filers import plant_name_map
from wattledger.plans.filings.steam import load_steam_plants
from wattledger.plans.operations.monthly import load_boiler_fuel, load_generator_output
from wattledger.plans.operations.prices import monthly_fuel_costs
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.units import get_generator_units, infer_units
from wattledger.scratch import run_concurrently

# In MMBtu per MWh. No thermal plant is more efficient than this.
MIN_HEAT_RATE = 5.5


def _compute_fuel_prices(costs: DataFrame) -> DataFrame:
    """Return each plant's prices by `priced_fuel`: one row per fuel type, plus a null-keyed row for the overall price."""
    overall_prices = costs.groupBy(*PLANT_MONTH).agg(
        try_divide(strict_sum("total_cost"), strict_sum("fuel_mmbtu")).alias(
            "cost_per_mmbtu"
        )
    )
    return stack(
        [
            costs.selectExpr(
                *PLANT_MONTH, "fuel_type AS priced_fuel", "cost_per_mmbtu"
            ),
            overall_prices,
        ]
    )


def _select_priced_fuels(generators: DataFrame) -> DataFrame:
    """Return the `priced_fuel` join key into `_compute_fuel_prices` for each generator-year that can be priced.

    At a single-fuel plant, start-up and other auxiliary fuels are shared by all generators, so the
    overall price applies. At other plants, each generator uses the price of its own fuel type.
    """
    fuel_type_counts = generators.groupBy(*PLANT_YEAR).agg(
        count_distinct("fuel_type").alias("fuel_types")
    )
    priced_generators = attach(generators, fuel_type_counts, PLANT_YEAR).filter(
        "fuel_types = 1 OR fuel_type IS NOT NULL"
    )
    return priced_generators.selectExpr(
        *GENERATOR_YEAR,
        "IF(fuel_types > 1, fuel_type, NULL) AS priced_fuel",
        "true AS is_priced",
    )


def _build_missing_data_report(
    _spark: SparkSession, _source: Source, costs: DataFrame
) -> dict[str, DataFrame]:
    value_columns = [
        column for column in costs.columns if column not in GENERATOR_MONTH
    ]
    return {"marginal_cost_gaps": profile_missing_data(costs, [], value_columns)}


@job(
    """plant_id bigint, generator_id string, report_date date, unit_id bigint, net_mwh double, capacity_factor double,
    heat_rate double, cost_per_mmbtu double, cost_per_mwh double, total_mmbtu double, total_fuel_cost double""",
    key=GENERATOR_MONTH,
    also_stores=_build_missing_data_report,
)
def generator_marginal_cost(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = Period(),
    allocated: bool = False,
    all_generators: bool = False,
) -> DataFrame:
    """Compute each generator's heat rate, fuel cost per MWh and capacity factor, by month or by year.

    Totals are computed before implausible rates are set to null. `allocated` uses generation allocated
    from plant totals instead of generator-level reports, and `all_generators` also includes
    registry generators that have no results.
    """
    (generators, units, *_), costs = run_concurrently(
        spark,
        partial(
            saved_together,
            spark,
            source,
            load_generators,
            infer_units,
            load_generator_output,
            load_boiler_fuel,
        ),
        partial(saved, spark, source, monthly_fuel_costs, period=period),
    )
    heat_rates = unit_heat_rates(spark, source, period=period, allocated=allocated)
    annual_attributes = get_generator_units(units).join(
        _select_priced_fuels(generators), GENERATOR_YEAR, "left"
    )
    joined = join_annual(
        capacity_factors(spark, source, period=period, allocated=allocated),
        annual_attributes,
        GENERATOR,
    )
    joined = attach(
        joined,
        heat_rates.selectExpr(*UNIT_MONTH_KEY, "heat_rate", "true AS is_rated"),
        UNIT_MONTH_KEY,
    )
    joined = attach(joined, _compute_fuel_prices(costs), [*PLANT_MONTH, "priced_fuel"])
    results = joined.withColumn(
        "cost_per_mmbtu", expr("IF(is_priced AND is_rated, cost_per_mmbtu, NULL)")
    ).withColumns(
        {
            "cost_per_mwh": null_out_of_range(
                expr("cost_per_mmbtu * heat_rate"), low=0
            ),
            "total_mmbtu": expr("net_mwh * heat_rate"),
            "total_fuel_cost": expr("net_mwh * heat_rate * cost_per_mmbtu"),
            "heat_rate": null_out_of_range("heat_rate", low=MIN_HEAT_RATE),
        }
    )
    if all_generators:
        return results.join(
            period.spread(generators).select(*GENERATOR_MONTH), GENERATOR_MONTH, "full"
        )
    return results


@job(
    """plant_id bigint, generator_id string, report_date date, source_date date, has_cost_row boolean,
    utility_id bigint, status string, fuel_type string, capacity_mw double, unit_id bigint, net_mwh double,
    capacity_factor double, heat_rate double, cost_per_mmbtu double, cost_per_mwh double, total_mmbtu double,
    total_fuel_cost double""",
    key=GENERATOR_MONTH,
)
def generator_cost_calendar(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = Period(),
    allocated: bool = False,
) -> DataFrame:
    """Return each registered generator's attributes and marginal costs on a complete monthly or annual calendar.

    A registry year without costs is dated 1 January. Gaps are forward-filled with the generator's entire latest
    row, including totals, so only sum rows where `source_date` equals `report_date`.
    """
    costs = generator_marginal_cost(spark, source, period=period, allocated=allocated)
    annual_attributes = period.clip(load_generators(spark, source)).select(
        *GENERATOR,
        "utility_id",
        "status",
        "fuel_type",
        "capacity_mw",
        year_start("report_year").alias("report_date"),
    )
    step = "year" if period.frequency == "annual" else "month"
    filled = period_join_filled(
        annual_attributes,
        costs.withColumn("has_cost_row", lit(True)),
        GENERATOR,
        how="left",
        step=step,
    )
    return (filled if step == "year" else period.clip(filled)).fillna(
        {"has_cost_row": False}
    )


@job(
    """plant_id bigint, report_year int, matched string, fuel_cost double, nonfuel_cost double, total_cost double,
    net_mwh double, cost_per_mwh double""",
    key=PLANT_YEAR,
)
def combined_plant_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Add a plant's non-fuel cost from financial filings to its fuel cost from operating reports, by year."""
    monthly_costs, steam_plants = run_concurrently(
        spark,
        partial(generator_marginal_cost, spark, source),
        partial(saved, spark, source, load_steam_plants),
    )
    fuel_costs = monthly_costs.select(
        "plant_id",
        "net_mwh",
        *named(
            report_year="year(report_date)",
            fuel_cost="total_fuel_cost",
            is_operating="true",
        ),
    )
    nonfuel_costs = attach(
        steam_plants, plant_name_map(spark, source), FILED_PLANT, "inner"
    ).selectExpr(
        *PLANT_YEAR,
        "opex_total - coalesce(opex_fuel, 0) AS nonfuel_cost",
        "false AS is_operating",
    )
    match_status_expr = """CASE WHEN bool_and(is_operating) THEN 'operating_only'
        WHEN bool_or(is_operating) THEN 'both' ELSE 'financial_only' END"""
    annual_costs = stack([fuel_costs, nonfuel_costs]).groupBy(*PLANT_YEAR)
    annual_costs = annual_costs.agg(
        *sum_columns("fuel_cost", "nonfuel_cost", "net_mwh"),
        *named(matched=match_status_expr),
    )
    total_cost = add_known("fuel_cost", "nonfuel_cost")
    return annual_costs.withColumns(
        {"total_cost": total_cost, "cost_per_mwh": try_divide(total_cost, "net_mwh")}
    )

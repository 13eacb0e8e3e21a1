"""Demand by territory and by state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, try_divide

from wattledger.functions import named
from wattledger.functions.aggregates import sum_or_zero, sum_columns
from wattledger.jobs import Source, job, saved, saved_together
from wattledger.operators.joins import (
    attach,
    broadcast_if_small,
    over_all_cores,
    with_group_values,
)
from wattledger.plans.demand.hourly import RESPONDENT_YEAR, load_hourly_demand
from wattledger.plans.demand.imputation import (
    filled_hours,
    imputation_reports,
    impute_hourly_demand,
)
from wattledger.plans.territories.counties import respondent_counties
from wattledger.plans.utilities.sales import load_retail_sales
from wattledger.scratch import materialize
from wattledger.sources.warehouse import Warehouse

STATE_YEAR_KEY = ["state", "report_year"]


@job(
    """respondent_id bigint, report_year int, counties bigint, population bigint, area_km2 double, demand_mwh double,
    mwh_per_person double, mwh_per_km2 double, people_per_km2 double""",
    key=RESPONDENT_YEAR,
)
def summarize_respondent_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each respondent's annual demand per capita and per km2 served; outliers indicate incorrect territories."""
    territories = (
        respondent_counties(spark, source)
        .groupBy(*RESPONDENT_YEAR)
        .agg(
            *named(
                counties="count(*)",
                population=sum_or_zero("population"),
                area_km2=sum_or_zero("area_km2"),
            )
        )
    )
    demand = (
        load_hourly_demand(spark, source)
        .groupBy(*RESPONDENT_YEAR)
        .agg(*sum_columns("demand_mwh"))
    )
    return (
        territories.join(demand, RESPONDENT_YEAR, "left")
        .fillna({"demand_mwh": 0.0})
        .withColumns(
            {
                "mwh_per_person": try_divide("demand_mwh", "population"),
                "mwh_per_km2": try_divide("demand_mwh", "area_km2"),
                "people_per_km2": try_divide("population", "area_km2"),
            }
        )
    )


def _compute_state_weights(
    demand: DataFrame, counties: DataFrame, sales: DataFrame, divide_shared: bool
) -> DataFrame:
    """Compute the per-state `weight` of each respondent-year with demand, and the `scale` factor to match state sales.

    Both are derived from annual totals, so the hourly table is joined and shuffled only once.
    """
    annual_demand = (
        demand.groupBy(*RESPONDENT_YEAR)
        .agg(F.sum("demand_mwh").alias("annual_mwh"))
        .filter("annual_mwh > 0")
    )
    served_counties = attach(counties, annual_demand, RESPONDENT_YEAR, "inner")
    if divide_shared:
        served_counties = with_group_values(
            served_counties, ["report_year", "county_fips"], sharers="count(*)"
        )
        served_counties = served_counties.withColumn(
            "population", expr("population / sharers")
        )
    weights = (
        served_counties.groupBy(*RESPONDENT_YEAR, "state")
        .agg(*named(people=sum_or_zero("population"), annual_mwh="max(annual_mwh)"))
        .withColumn(
            "everyone", F.sum("people").over(Window.partitionBy(*RESPONDENT_YEAR))
        )
        .filter("people > 0 AND everyone > 0")
        .selectExpr(
            *RESPONDENT_YEAR, "state", "annual_mwh", "people / everyone AS weight"
        )
    )
    weights = materialize(weights, "state_weights")
    with_state_demand = with_group_values(
        weights, STATE_YEAR_KEY, state_mwh="sum(annual_mwh * weight)"
    )
    state_sales = sales.groupBy(*STATE_YEAR_KEY).agg(*sum_columns("sales_mwh"))
    scale_expr = "IF(sales_mwh > 0 AND state_mwh > 0, try_divide(sales_mwh, state_mwh), NULL) AS scale"
    return attach(with_state_demand, state_sales, STATE_YEAR_KEY).selectExpr(
        *RESPONDENT_YEAR, "state", "weight", scale_expr
    )


def apportion_demand(
    demand: DataFrame,
    counties: DataFrame,
    sales: DataFrame,
    divide_shared: bool = False,
    **aggregates: str
) -> DataFrame:
    """Apportion each respondent's hourly demand to states, weighted by the population served in each."""
    weights = materialize(
        _compute_state_weights(demand, counties, sales, divide_shared),
        "scaled_state_weights",
    )
    # Repartition by day before the join fans rows out to states, so each sum completes within one task.
    hourly_demand = over_all_cores(
        demand.filter("demand_mwh IS NOT NULL").withColumn("_day", to_date("utc_time")),
        "_day",
    )
    state_demand = (
        hourly_demand.join(broadcast_if_small(weights), RESPONDENT_YEAR)
        .groupBy("_day", "state", "utc_time")
        .agg(
            *named(
                respondents="count(*)",
                demand_mwh="sum(demand_mwh * weight)",
                scaled_demand_mwh="sum(demand_mwh * weight * scale)",
                **aggregates,
            )
        )
    )
    return state_demand.drop("_day")


@job(
    "state string, utc_time timestamp_ntz, respondents bigint, demand_mwh double, scaled_demand_mwh double",
    key=["state", "utc_time"],
)
def apportion_state_demand(
    spark: SparkSession, source: Source, *, divide_shared: bool = False
) -> DataFrame:
    """Apportion reported demand to states by population, and scale it to each state's annual sales.

    A county served by several respondents counts in full for each, unless `divide_shared` splits it evenly.
    """
    demand = saved(spark, source, load_hourly_demand)
    counties = respondent_counties(spark, source)
    return apportion_demand(
        demand, counties, load_retail_sales(spark, source), divide_shared
    )


@job(
    """state string, utc_time timestamp_ntz, respondents bigint, imputed_respondents bigint, demand_mwh double,
    scaled_demand_mwh double""",
    key=["state", "utc_time"],
)
def estimate_state_demand(
    spark: SparkSession,
    source: Source,
    *,
    divide_shared: bool = False,
    warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Estimate hourly demand by state: load, screen, impute, apportion by population and scale to sales.

    If `warehouse` is given, write the estimates, the dropped respondent-years, and a CSV export with
    timestamps formatted as YYYYMMDDTHH.
    """
    _, counties = saved_together(spark, source, filled_hours, respondent_counties)
    demand = impute_hourly_demand(spark, source)
    sales = load_retail_sales(spark, source)
    state_demand = apportion_demand(
        demand,
        counties,
        sales,
        divide_shared,
        imputed_respondents="count_if(is_imputed)",
    )
    if warehouse is None:
        return state_demand
    warehouse = Warehouse.of(spark, warehouse)
    stored = warehouse.replace(estimate_state_demand.table, state_demand)
    warehouse.replace_all(imputation_reports(spark, source, stored))
    export = stored.selectExpr(
        "state",
        "translate(left(string(utc_time), 13), ' -', 'T') AS utc_time",
        "try_cast(demand_mwh AS decimal(38, 1)) AS demand_mwh",
        "try_cast(scaled_demand_mwh AS decimal(38, 1)) AS scaled_demand_mwh",
    )
    warehouse.export_csv("state_demand_csv", export.orderBy("state", "utc_time"))
    return stored

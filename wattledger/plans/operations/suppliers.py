"""Fuel suppliers, contract terms and coal mine locations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, year

from wattledger.errors import require_empty
from wattledger.functions import named
from wattledger.jobs import Source, job, step
from wattledger.operators.geocoding import build_state_lookup, resolve_states
from wattledger.operators.joins import attach
from wattledger.operators.reducers import (
    MAX,
    ONLY_VALUE,
    UNIQUE_MODE,
    Reducer,
    GroupValues,
)
from wattledger.operators.reducing import (
    Rule,
    explode_errors,
    format_errors,
    reduce_groups,
)
from wattledger.plans.operations.receipts import load_fuel_receipts

SUPPLY_KEY = ["plant_id", "supplier_name", "energy_source", "report_year"]
# A price above this multiple of its contract year's median is treated as a data entry error.
PRICE_OUTLIER_RATIO = 10


def median_price(prices: GroupValues) -> float:
    """Return the median of the sorted prices, raising `ValueError` if the maximum is an outlier."""
    median = (prices[(len(prices) - 1) // 2] + prices[len(prices) // 2]) / 2
    if prices[-1] > PRICE_OUTLIER_RATIO * median:
        raise ValueError("outlier")
    return median


SUPPLY_RULES = {
    "fuel_units": MAX,
    "contract_type": ONLY_VALUE,
    "contract_end": UNIQUE_MODE,
    "cost_per_mmbtu": Reducer(median_price, quantiles=[0.5]),
}


@step
def supply_terms(
    spark: SparkSession,
    source: Source,
    *,
    rules: Mapping[str, Rule] | None = None,
    strict: bool = False
) -> DataFrame:
    """Aggregate deliveries by plant, supplier, energy source and year. `rules` can target any receipt column."""
    receipts = load_fuel_receipts(spark, source).dropna(
        subset=["supplier_name", "energy_source"]
    )
    receipts_with_year = receipts.withColumn("report_year", year("report_date"))
    return reduce_groups(
        receipts_with_year, SUPPLY_KEY, SUPPLY_RULES | dict(rules or {}), strict=strict
    )


def _build_supply_error_report(
    spark: SparkSession,
    source: Source,
    _: DataFrame,
    rules: Mapping[str, Rule] | None = None,
) -> dict[str, DataFrame]:
    return {
        "supply_term_errors": explode_errors(
            supply_terms(spark, source, rules=rules), SUPPLY_KEY
        )
    }


@job(
    """plant_id bigint, supplier_name string, energy_source string, report_year int, deliveries bigint,
    fuel_units double, contract_type string, contract_end date, cost_per_mmbtu double, errors string""",
    key=SUPPLY_KEY,
    also_stores=_build_supply_error_report,
)
def aggregate_with_errors(
    spark: SparkSession,
    source: Source,
    *,
    rules: Mapping[str, Rule] | None = None,
    strict: bool = False
) -> DataFrame:
    """Return the largest delivery, contract terms and median price per plant, supplier, energy source and year.

    Each column is aggregated by a Python reducer, which `rules` can override. If a reducer fails, its column
    is null and `errors` records the reason. With `strict`, the first error fails the job.
    """
    terms = supply_terms(spark, source, rules=rules, strict=strict).withColumnRenamed(
        "row_count", "deliveries"
    )
    return terms.withColumn("errors", format_errors())


def _count_unresolved_states(mines: DataFrame) -> DataFrame:
    counts = named(mines="count(*)", deliveries="sum(deliveries)")
    return mines.filter("state IS NULL").groupBy("mine_state").agg(*counts)


@job(
    """first_row_id bigint, mine_name string, mine_state string, mine_county string, deliveries bigint, state string,
    state_fips string, county_fips string, county_name string""",
    key=["first_row_id"],
    also_stores=lambda _spark, _source, mines: {
        "unresolved_mine_states": _count_unresolved_states(mines)
    },
)
def geocode_coal_mines(
    spark: SparkSession,
    source: Source,
    *,
    state_names: DataFrame | None = None,
    strict: bool = False
) -> DataFrame:
    """Resolve each coal mine's state and county, accepting state abbreviations or FIPS codes.

    Full names also resolve if `state_names`, a lookup table of `state` and `state_name`, is provided. Mines with
    an unresolved state are retained, or fail the job if `strict` is set.
    """
    receipts = load_fuel_receipts(spark, source).filter("mine_id IS NOT NULL")
    mines = receipts.groupBy("mine_id", "mine_name", "mine_state", "mine_county").agg(
        *named(first_row_id="min(row_id)", deliveries="count(*)")
    )
    counties = source.lookup(spark, "county_shapes")
    geocoded_mines = resolve_states(
        mines,
        "mine_state",
        build_state_lookup(source.read(spark, "county_shapes"), state_names),
    )
    if strict:
        require_empty(
            _count_unresolved_states(geocoded_mines), "Mines lie in unknown states"
        )
    mines_with_fips = geocoded_mines.withColumn(
        "county_fips", concat("state_fips", "mine_county")
    )
    return attach(
        mines_with_fips, counties.select("county_fips", "county_name"), ["county_fips"]
    )

"""Fuel prices: published averages, imputation of withheld prices, and monthly costs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    expr,
    regexp_extract,
    try_divide,
)

from wattledger.functions import named
from wattledger.functions.aggregates import strict_sum, weighted_average
from wattledger.jobs import Source, job, step
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.filling import (
    coalesce_with_source,
    rolling_average,
    triangular_weights,
)
from wattledger.operators.joins import attach, broadcast_if_small, period_join, stack
from wattledger.operators.periods import Period
from wattledger.operators.rules import decode
from wattledger.plans.operations.receipts import load_fuel_receipts
from wattledger.plans.registry.entities import harvest_plants
from wattledger.scratch import materialize
from wattledger.sources.series import read_json_series, explode_observations

SERIES_ID_PATTERN = (
    r"^ELEC\.(COST_BTU|RECEIPTS_BTU)\.([^-.]+)-([^-.]+)-([^-.]+)\.([MQA])\z"
)
SERIES_ID_PARTS = ("measure", "fuel", "area", "sector", "frequency")
SERIES_KEY = ["fuel", "area", "sector", "frequency", "report_date"]

PLANT_SOURCE_KEY = ["plant_id", "energy_source"]
FUEL_CONTENT_COLUMNS = ("mmbtu_per_unit", "sulfur_pct", "ash_pct", "mercury_ppm")
ROLLING_MONTHS = 12
MIN_PRICED_MONTHS = 6


def _read_series_files(spark: SparkSession, source: Source) -> DataFrame:
    return source.read(spark, "source_files").filter("kind = 'series'")


def _parse_fuel_series(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter to fuel receipt and cost series and parse their IDs into decoded columns."""
    id_parts = {
        name: regexp_extract("series_id", SERIES_ID_PATTERN, group)
        for group, name in enumerate(SERIES_ID_PARTS, start=1)
    }
    return (
        lines.filter(col("series_id").rlike(SERIES_ID_PATTERN))
        .withColumns(id_parts)
        .transform(
            decode, rules, "series_fuel", "fuel", fuel="clean_value", fuel_type="label"
        )
        .transform(decode, rules, "series_sector", "sector", sector="clean_value")
    )


def _build_series_quarantine(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    lines = read_json_series(_read_series_files(spark, source))
    rejected_by_reason = {
        "broken_line": lines.filter("is_broken"),
        "unknown_code": _parse_fuel_series(lines, source.rules(spark)).filter(
            "fuel IS NULL OR sector IS NULL"
        ),
    }
    columns = ("file_id", "line_no", "series_id", "line")
    quarantine_df = stack(
        df.selectExpr(*columns, f"'{reason}' AS reason")
        for reason, df in rejected_by_reason.items()
    )
    return {"quarantined_series": quarantine_df}


@job(
    """fuel string, area string, sector string, frequency string, report_date date, fuel_type string,
    cost_per_mmbtu double, received_mmbtu double""",
    key=SERIES_KEY,
    also_stores=_build_series_quarantine,
)
def load_bulk_fuel_series(spark: SparkSession, source: Source) -> DataFrame:
    """Load the latest revision of each published fuel receipt and cost series from the bulk series files."""
    lines = read_json_series(_read_series_files(spark, source), mentioning="_BTU")
    series = _parse_fuel_series(lines, source.rules(spark)).dropna(
        subset=["fuel", "sector"]
    )
    latest_series = top_per_key(
        series, ["series_id"], desc("last_updated"), desc("file_id"), desc("line_no")
    )
    frequency = expr(
        "CASE frequency WHEN 'M' THEN 'monthly' WHEN 'Q' THEN 'quarterly' ELSE 'annual' END"
    )
    return (
        explode_observations(latest_series.withColumn("frequency", frequency))
        .groupBy(*SERIES_KEY)
        .agg(
            *named(
                fuel_type="max(fuel_type)",
                cost_per_mmbtu="max(value) FILTER (WHERE measure = 'COST_BTU')",
                # Receipts are published in billions of Btu.
                received_mmbtu="max(value) FILTER (WHERE measure = 'RECEIPTS_BTU') * 1000",
            )
        )
    )


def _get_state_prices(spark: SparkSession, source: Source, frequency: str) -> DataFrame:
    return (
        load_bulk_fuel_series(spark, source)
        .filter(
            f"frequency = '{frequency}' AND sector = 'all_electric_power' AND fuel_type IS NOT NULL"
        )
        .groupBy(col("area").alias("state"), "fuel_type", "report_date")
        .agg(F.max("cost_per_mmbtu").alias("state_price"))
    )


def _with_state(spark: SparkSession, source: Source, df: DataFrame) -> DataFrame:
    return attach(
        df, harvest_plants(spark, source).select("plant_id", "state"), ["plant_id"]
    )


def with_state_prices(
    spark: SparkSession, source: Source, receipts: DataFrame
) -> DataFrame:
    """Join each delivery to the published `state_price` for its fuel type, state and month."""
    state_prices = broadcast_if_small(
        materialize(_get_state_prices(spark, source, "monthly"), "state_prices")
    )
    return attach(
        _with_state(spark, source, receipts),
        state_prices,
        ["state", "fuel_type", "report_date"],
    ).drop("state")


def fill_prices(receipts: DataFrame, *, from_own_history: bool = True) -> DataFrame:
    """Impute `cost_per_mmbtu` from `state_price`, if present, then optionally plant history; add `price_source`."""
    price_sources = {"reported": "cost_per_mmbtu"}
    if "state_price" in receipts.columns:
        price_sources["state"] = "state_price"
    if from_own_history:
        monthly_prices = (
            receipts.filter("energy_source IS NOT NULL")
            .groupBy(*PLANT_SOURCE_KEY, "report_date")
            .agg(avg(coalesce(*price_sources.values())).alias("month_price"))
        )
        weights = triangular_weights(ROLLING_MONTHS)
        monthly_prices = rolling_average(
            monthly_prices,
            PLANT_SOURCE_KEY,
            "report_date",
            "month_price",
            weights,
            MIN_PRICED_MONTHS,
            "rolling_price",
        )
        receipts = attach(receipts, monthly_prices, [*PLANT_SOURCE_KEY, "report_date"])
        price_sources |= {"month": "month_price", "rolling": "rolling_price"}
    filled_df = coalesce_with_source(
        receipts, "cost_per_mmbtu", "price_source", price_sources
    )
    return filled_df.drop("state_price", "month_price", "rolling_price")


@step
def priced_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivery quantities and fuel contents, with missing prices imputed."""
    receipts = load_fuel_receipts(spark, source).select(
        "row_id",
        *PLANT_SOURCE_KEY,
        "report_date",
        "fuel_type",
        "fuel_units",
        "cost_per_mmbtu",
        *FUEL_CONTENT_COLUMNS,
    )
    return fill_prices(
        materialize(with_state_prices(spark, source, receipts), "state_priced_receipts")
    )


@job(
    """row_id bigint, plant_id bigint, report_date date, energy_source string, fuel_type string,
    cost_per_mmbtu double, price_source string""",
    key=["row_id"],
)
def fill_fuel_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Impute withheld prices from the state average, then the plant's monthly mean, then its rolling mean."""
    return priced_receipts(spark, source)


def aggregate_fuel_costs(receipts: DataFrame, period: Period) -> DataFrame:
    """Aggregate priced deliveries by plant, fuel type and period. Rates are ratios of null-propagating sums."""

    def quantity_weighted_mean(column: str) -> Column:
        return try_divide(
            strict_sum(expr(f"{column} * fuel_units")), strict_sum("fuel_units")
        )

    total_mmbtu = strict_sum(expr("fuel_units * mmbtu_per_unit"))
    total_cost = strict_sum(expr("fuel_units * mmbtu_per_unit * cost_per_mmbtu"))
    return period.resample(
        receipts.filter("fuel_type IS NOT NULL"),
        ["plant_id", "fuel_type"],
        deliveries="count(*)",
        fuel_units=strict_sum("fuel_units"),
        fuel_mmbtu=total_mmbtu,
        total_cost=total_cost,
        cost_per_mmbtu=try_divide(total_cost, total_mmbtu),
        **{column: quantity_weighted_mean(column) for column in FUEL_CONTENT_COLUMNS},
        has_state_price="bool_or(price_source <=> 'state')",
    )


@job(
    """plant_id bigint, fuel_type string, report_date date, deliveries bigint, fuel_units double, fuel_mmbtu double,
    total_cost double, cost_per_mmbtu double, sulfur_pct double, ash_pct double, has_state_price boolean""",
    key=["plant_id", "fuel_type", "report_date"],
)
def monthly_fuel_costs(
    spark: SparkSession, source: Source, *, period: Period = Period()
) -> DataFrame:
    """Aggregate deliveries by plant, fuel type and `period` (monthly by default)."""
    return aggregate_fuel_costs(priced_receipts(spark, source), period)


@job(
    "plant_id bigint, fuel_type string, report_date date, cost_per_mmbtu double, state_price double, ratio double",
    key=["plant_id", "fuel_type", "report_date"],
)
def compare_published_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each plant's reported monthly prices with its state's published average for that year."""
    monthly_prices = Period().resample(
        load_fuel_receipts(spark, source),
        ["plant_id", "fuel_type"],
        cost_per_mmbtu=weighted_average(
            "cost_per_mmbtu", expr("fuel_units * mmbtu_per_unit")
        ),
    )
    state_prices = _get_state_prices(spark, source, "annual")
    joined_df = period_join(
        _with_state(spark, source, monthly_prices),
        state_prices,
        ["state", "fuel_type"],
        "year",
    ).dropna()
    return joined_df.withColumn("ratio", try_divide("cost_per_mmbtu", "state_price"))

"""Unpivot the wide annual sheets of plant, generator and boiler operations into monthly tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from wattledger.errors import require_empty
from wattledger.functions import named
from wattledger.functions.aggregates import correlation, sum_columns
from wattledger.functions.numbers import number
from wattledger.functions.text import UNKNOWN, clean_id, code
from wattledger.jobs import Source, job, step
from wattledger.operators.allocation import distribute_annual_to_months
from wattledger.operators.dedupe import find_conflicting_duplicates, top_per_key
from wattledger.operators.gathering import KeyPartitioner
from wattledger.operators.joins import stack
from wattledger.operators.reshape import unpivot_months
from wattledger.operators.rules import decode
from wattledger.plans import (
    BOILER,
    GENERATOR,
    GENERATOR_MONTH,
    PLANT_MONTH,
    STATE_REMAINDER_PLANT_ID,
)
from wattledger.sources.raw import MONTHLY_MEASURES

FUEL_GROUP_KEY = [*PLANT_MONTH, "prime_mover", "energy_source"]
BOILER_FUEL_KEY = [*BOILER, "prime_mover", "energy_source"]
NUCLEAR = "NUC"
STEAM_TURBINE = "ST"


def _read_monthly_sheet(spark: SparkSession, source: Source, sheet: str) -> DataFrame:
    return source.read(spark, "monthly_sheets").filter(
        f"sheet = '{sheet}' AND plant_id IS NOT NULL"
    )


def _plan_plant_shuffle(df: DataFrame) -> KeyPartitioner:
    """Return a partitioner that shuffles annual rows by plant before each is unpivoted into twelve monthly rows."""
    return KeyPartitioner(df, "plant_id", growth=12)


def _with_decoded_fuel(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Decode the energy source and prime mover, dropping rows with an unknown energy source."""
    df = decode(
        df,
        rules,
        "energy_source",
        code("energy_source"),
        energy_source="clean_value",
        fuel_type="label",
    )
    valid_df = df.filter("energy_source IS NOT NULL")
    return decode(
        valid_df, rules, "prime_mover", code("prime_mover"), prime_mover="clean_value"
    )


def _unpivot_monthly_measures(df: DataFrame, *measures: str) -> DataFrame:
    return unpivot_months(df, measures).withColumns(
        {measure: number(measure) for measure in measures}
    )


def _read_plant_totals(spark: SparkSession, source: Source) -> DataFrame:
    return _read_monthly_sheet(spark, source, "totals").filter(
        col("plant_id") != STATE_REMAINDER_PLANT_ID
    )


def _build_fuel_total_tables(
    spark: SparkSession, source: Source, totals: DataFrame
) -> dict:
    df = _read_plant_totals(spark, source)
    df = decode(
        df,
        source.rules(spark),
        "energy_source",
        code("energy_source"),
        known="clean_value",
    )
    is_nuclear = col("energy_source") == NUCLEAR
    return {
        load_fuel_totals.table.named("nuclear_fuel_totals"): totals.filter(is_nuclear),
        load_fuel_totals.table.named("non_nuclear_fuel_totals"): totals.filter(
            ~is_nuclear
        ),
        "quarantined_fuel_totals": df.filter("known IS NULL").drop("known"),
    }


@job(
    """plant_id bigint, report_date date, prime_mover string, energy_source string, nuclear_unit_id string,
    fuel_type string, fuel_units double, mmbtu_per_unit double, fuel_mmbtu double, elec_mmbtu double,
    net_mwh double""",
    key=[*FUEL_GROUP_KEY, "nuclear_unit_id"],
    also_stores=_build_fuel_total_tables,
)
def load_fuel_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's monthly fuel consumption and generation by prime mover, energy source and reactor.

    A missing prime mover or reactor ID is imputed if the plant reports only one distinct value. Rows that
    then share a key are partial totals and are summed.
    """
    is_nuclear = col("energy_source") == NUCLEAR

    def normalize_codes(df: DataFrame) -> DataFrame:
        df = _with_decoded_fuel(df, source.rules(spark))
        return df.withColumn(
            "nuclear_unit_id", when(is_nuclear, clean_id("nuclear_unit_id"))
        )

    raw_df = _read_plant_totals(spark, source).drop(
        "plant_name", "state", "generator_id", "boiler_id"
    )
    partitioner = _plan_plant_shuffle(raw_df)
    fill_cols = ("prime_mover", "nuclear_unit_id")
    bounds = {
        f"{agg}_{name}": f"{agg}({name})"
        for name in fill_cols
        for agg in ("min", "max")
    }
    df = partitioner.with_group_values(
        normalize_codes(partitioner.gather(raw_df).distinct()), ["plant_id"], **bounds
    )
    sole_prime_mover, sole_unit = (
        expr(f"IF(min_{name} = max_{name}, min_{name}, NULL)") for name in fill_cols
    )
    prime_mover = coalesce(
        "prime_mover", when(is_nuclear, STEAM_TURBINE), sole_prime_mover, lit(UNKNOWN)
    )
    nuclear_unit_id = when(
        is_nuclear, coalesce("nuclear_unit_id", sole_unit, lit(UNKNOWN))
    ).otherwise("none")
    filled_df = df.withColumns(
        {"prime_mover": prime_mover, "nuclear_unit_id": nuclear_unit_id}
    )
    monthly_df = _unpivot_monthly_measures(filled_df, *MONTHLY_MEASURES).dropna(
        how="all", subset=list(MONTHLY_MEASURES)
    )
    heat_content = "IF(count(*) = 1, max(mmbtu_per_unit), try_divide(sum(fuel_mmbtu), sum(fuel_units)))"
    return monthly_df.groupBy(*FUEL_GROUP_KEY, "nuclear_unit_id").agg(
        *sum_columns("fuel_units", "fuel_mmbtu", "elec_mmbtu", "net_mwh"),
        *named(fuel_type="max(fuel_type)", mmbtu_per_unit=heat_content),
    )


def _read_generator_months(spark: SparkSession, source: Source) -> DataFrame:
    df = _read_monthly_sheet(spark, source, "generator").withColumn(
        "generator_id", clean_id("generator_id")
    )
    return _unpivot_monthly_measures(
        _plan_plant_shuffle(df).gather(df.filter("generator_id IS NOT NULL")), "net_mwh"
    )


def _build_output_conflict_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    monthly_df = _read_generator_months(spark, source)
    return {
        "generator_output_conflicts": find_conflicting_duplicates(
            monthly_df, GENERATOR_MONTH, ["net_mwh"]
        )
    }


@job(
    "plant_id bigint, generator_id string, report_date date, net_mwh double",
    key=GENERATOR_MONTH,
    also_stores=_build_output_conflict_report,
)
def load_generator_output(spark: SparkSession, source: Source) -> DataFrame:
    """Return all twelve months for each reporting generator, using the latest non-null value per month."""
    latest_net_mwh = expr(
        "max_by(net_mwh, row_id) FILTER (WHERE net_mwh IS NOT NULL) AS net_mwh"
    )
    return (
        _read_generator_months(spark, source)
        .groupBy(*GENERATOR_MONTH)
        .agg(latest_net_mwh)
    )


@step
def annual_output(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each generator's reported output by year."""
    year = F.year("report_date").alias("report_year")
    return (
        load_generator_output(spark, source)
        .groupBy(*GENERATOR, year)
        .agg(*sum_columns("net_mwh"))
    )


@job(
    "plant_id bigint, generator_id string, report_date date, net_mwh double, was_spread boolean",
    key=GENERATOR_MONTH,
)
def spread_annual_output(spark: SparkSession, source: Source) -> DataFrame:
    """Distribute output across twelve months for generators that report their annual total in a single month."""
    return distribute_annual_to_months(
        load_generator_output(spark, source), GENERATOR, "net_mwh"
    )


@step
def boiler_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return the wide-format boiler rows that have a boiler ID and a known energy source."""
    df = (
        _read_monthly_sheet(spark, source, "boiler")
        .withColumn("boiler_id", clean_id("boiler_id"))
        .filter("boiler_id IS NOT NULL")
    )
    return _with_decoded_fuel(df, source.rules(spark)).fillna({"prime_mover": UNKNOWN})


def _read_boiler_months(spark: SparkSession, source: Source) -> DataFrame:
    df = _plan_plant_shuffle(_read_monthly_sheet(spark, source, "boiler")).gather(
        boiler_sheet(spark, source)
    )
    monthly_df = _unpivot_monthly_measures(df, "fuel_units", "mmbtu_per_unit")
    return monthly_df.withColumn(
        "has_data", expr("coalesce(fuel_units != 0 OR mmbtu_per_unit != 0, false)")
    )


def _build_boiler_conflict_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    monthly_df = _read_boiler_months(spark, source).filter("has_data")
    key = [*BOILER_FUEL_KEY, "report_date"]
    return {
        "boiler_fuel_conflicts": find_conflicting_duplicates(
            monthly_df, key, ["fuel_units", "mmbtu_per_unit"]
        )
    }


@job(
    """plant_id bigint, boiler_id string, prime_mover string, energy_source string, report_date date,
    fuel_units double, mmbtu_per_unit double, fuel_mmbtu double""",
    key=[*BOILER_FUEL_KEY, "report_date"],
    also_stores=_build_boiler_conflict_report,
)
def load_boiler_fuel(spark: SparkSession, source: Source) -> DataFrame:
    """Return each boiler's monthly fuel and heat input. Deduplication prefers rows with data, then the latest row."""
    key = [*BOILER_FUEL_KEY, "report_date"]
    monthly_df = top_per_key(
        _read_boiler_months(spark, source), key, desc("has_data"), desc("row_id")
    )
    return monthly_df.withColumn("fuel_mmbtu", expr("fuel_units * mmbtu_per_unit"))


@job("plant_id bigint, months bigint, correlation double", key=["plant_id"])
def fuel_output_correlation(
    spark: SparkSession, source: Source, *, floor: float | None = None
) -> DataFrame:
    """Compute the correlation of monthly boiler fuel and output per plant. Fail if any is below `floor`, when set."""
    combined_df = stack(
        [
            load_generator_output(spark, source).select(*PLANT_MONTH, "net_mwh"),
            load_boiler_fuel(spark, source).select(*PLANT_MONTH, "fuel_mmbtu"),
        ]
    )
    monthly_df = (
        combined_df.groupBy(*PLANT_MONTH)
        .agg(*sum_columns("net_mwh", "fuel_mmbtu"))
        .dropna()
    )
    plants = monthly_df.groupBy("plant_id").agg(
        *named(months="count(*)", correlation=correlation("net_mwh", "fuel_mmbtu"))
    )
    if floor is not None:
        require_empty(
            plants.filter(col("correlation") < floor),
            f"Fuel and output correlate by less than {floor}",
        )
    return plants

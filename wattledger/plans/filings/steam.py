"""Large plants and their fuel consumption, as reported in utility financial filings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    try_divide,
    zeroifnull,
)

from wattledger.functions import named
from wattledger.functions.aggregates import sum_or_zero
from wattledger.functions.dates import plausible_past_year
from wattledger.functions.numbers import null_out_of_range
from wattledger.functions.text import folded
from wattledger.functions.units import UnitRepair, repair_units
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.cleaning import DropInvalidRows, apply_patches
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import attach
from wattledger.operators.rules import compound_key, decode, count_unmapped_values
from wattledger.plans import FILED_PLANT
from wattledger.plans.filings.eras import (
    read_annual_legacy_rows,
    closes_report_year,
    pivot_facts_to_records,
    filing_facts,
    spans_report_year,
    union_eras,
)
from wattledger.sources.raw import FUEL_MEASURES, PLANT_COSTS, build_columns_ddl

FILED_PLANT_YEAR_KEY = ["filer_id", "report_year", "plant_name"]
PLANT_KIND_COLUMNS = ("plant_kind", "construction_kind")
# Values that filers enter as the plant name in unused columns of the form.
PLACEHOLDER_NAMES = ("", "0", "-", "not applicable")
CAPACITY_BOUNDS_MW = (0, 4000)
FUELS = ("coal", "gas", "oil", "nuclear", "waste")

# Plausible MMBtu per ton, Mcf and barrel. The factors convert values reported per pound, cubic foot or gallon, or in Btu.
HEAT_CONTENT_REPAIRS = {
    "coal": UnitRepair(6.5, 29, (2000, 1e-6)),
    "gas": UnitRepair(0.3, 3.3, (1000, 1e-6)),
    "oil": UnitRepair(3, 6.9, (42, 1e-6)),
}
# Plausible dollars per MMBtu. The factor converts values reported in cents.
PRICE_REPAIRS = {
    "coal": UnitRepair(0.5, 7.5, (0.01,)),
    "gas": UnitRepair(1, 35, (0.01,)),
    "oil": UnitRepair(5, 33, (0.01,)),
}
FUEL_REPAIRS = {"mmbtu_per_unit": HEAT_CONTENT_REPAIRS, "cost_per_mmbtu": PRICE_REPAIRS}

FUEL_SCHEMA = """record_id string, filer_id bigint, report_year int, plant_name string, fuel_kind string,
    fuel_unit string, fuel_quantity double, cost_per_unit double, mmbtu_per_unit double, cost_per_mmbtu double"""


@step
def steam_records(spark: SparkSession, source: Source) -> DataFrame:
    """Union the large-plant records from both eras and normalize their free-text columns."""
    measures = ("year_built", "capacity_mw", "net_kwh", *PLANT_COSTS)
    legacy = read_annual_legacy_rows(spark, source, "steam").withColumn(
        "plant_name", folded("row_text")
    )
    facts = filing_facts(spark, source).filter(
        isnotnull("plant_axis") & isnull("fuel_axis") & closes_report_year()
    )
    xml = pivot_facts_to_records(
        facts.withColumn("plant_name", folded("plant_axis")),
        ["plant_name"],
        PLANT_KIND_COLUMNS,
        measures,
    )
    records = union_eras(
        legacy, xml, ["plant_name", *PLANT_KIND_COLUMNS, *measures, "mapped_plant_id"]
    )
    return records.withColumns(
        {column: folded(column) for column in PLANT_KIND_COLUMNS}
    )


def _build_unknown_plant_kind_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    columns = {column: [column] for column in PLANT_KIND_COLUMNS}
    return {
        "unknown_plant_spellings": count_unmapped_values(
            steam_records(spark, source), source.rules(spark), columns
        )
    }


@job(
    f"""record_id string, era string, filer_id bigint, report_year int, plant_name string, plant_kind string,
    construction_kind string, year_built int, capacity_mw double, net_mwh double,
    {build_columns_ddl("double", PLANT_COSTS)}, mapped_plant_id bigint""",
    key=["record_id"],
    also_stores=_build_unknown_plant_kind_report,
)
def load_steam_plants(
    spark: SparkSession, source: Source, *, patches: DataFrame | None = None
) -> DataFrame:
    """Normalize large-plant records from both eras to one schema, dropping placeholder and empty rows.

    `patches` overrides values by `record_id`, in the original filing units, before any cleaning rules run.
    """
    # Materialize first, or predicate pushdown would make the filters below repeat all of the parsing.
    records = saved(spark, source, steam_records)
    if patches is not None:
        records = apply_patches(records, patches, ["record_id"])
    for column in PLANT_KIND_COLUMNS:
        records = decode(
            records, source.rules(spark), column, column, **{column: "clean_value"}
        )
    cleaned = records.withColumns(
        {
            "year_built": plausible_past_year("year_built", "report_year"),
            "capacity_mw": null_out_of_range("capacity_mw", *CAPACITY_BOUNDS_MW),
            "net_mwh": col("net_kwh") / 1000,
        }
    )
    return cleaned.transform(
        DropInvalidRows(PLACEHOLDER_NAMES, columns=["plant_name"])
    ).transform(
        DropInvalidRows([None, 0], columns=["capacity_mw", "net_mwh", *PLANT_COSTS])
    )


@step
def fuel_records(spark: SparkSession, source: Source) -> DataFrame:
    """Union the plant fuel records from both eras and normalize their free-text columns."""
    axes = ["plant_axis", "fuel_axis"]
    legacy = read_annual_legacy_rows(spark, source, "fuel").withColumnRenamed(
        "row_text", "plant_name"
    )
    facts = filing_facts(spark, source).dropna(subset=axes).filter(spans_report_year())
    xml = pivot_facts_to_records(facts, axes, ["fuel_unit"], FUEL_MEASURES)
    xml = xml.withColumnsRenamed({"plant_axis": "plant_name", "fuel_axis": "fuel_kind"})
    text_columns = ("plant_name", "fuel_kind", "fuel_unit")
    return union_eras(legacy, xml, [*text_columns, *FUEL_MEASURES]).withColumns(
        {column: folded(column) for column in text_columns}
    )


def _build_unknown_fuel_kind_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    columns = {"fuel_kind": ["fuel_kind"], "fuel_unit": ["fuel_unit"]}
    return {
        "unknown_fuel_spellings": count_unmapped_values(
            fuel_records(spark, source), source.rules(spark), columns
        )
    }


@job(FUEL_SCHEMA, key=["record_id"], also_stores=_build_unknown_fuel_kind_report)
def load_steam_fuel(spark: SparkSession, source: Source) -> DataFrame:
    """Categorize the fuel records from both eras and convert them to each fuel's standard physical unit.

    Quantity and unit price are null where the reported unit is invalid for the fuel.
    """
    rules = source.rules(spark)
    records = (
        fuel_records(spark, source)
        .transform(decode, rules, "fuel_kind", "fuel_kind", fuel_kind="clean_value")
        .transform(decode, rules, "fuel_unit", "fuel_unit", fuel_unit="clean_value")
        .filter("plant_name != '' AND fuel_kind != 'other'")
    )
    unit_key = compound_key("fuel_kind", "fuel_unit")
    return decode(
        records,
        rules,
        "unit_factor",
        unit_key,
        fuel_unit="clean_value",
        factor="factor",
    ).withColumns(
        {
            "fuel_quantity": expr("fuel_quantity * factor"),
            "cost_per_unit": try_divide("cost_per_unit", "factor"),
            "mmbtu_per_unit": col("fuel_heat_btu") / 1e6,
        }
    )


def _build_unit_repair_exprs() -> dict:
    return {
        column: repair_units(column, "fuel_kind", repairs)
        for column, repairs in FUEL_REPAIRS.items()
    }


def _build_unrepairable_value_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    nulled_counts = {
        f"{column}_nulled": count(column) - count(repaired)
        for column, repaired in _build_unit_repair_exprs().items()
    }
    counts = (
        load_steam_fuel(spark, source)
        .groupBy("fuel_kind")
        .agg(*named(records="count(*)", **nulled_counts))
    )
    return {"unrepairable_fuel_values": counts}


@job(FUEL_SCHEMA, key=["record_id"], also_stores=_build_unrepairable_value_report)
def repair_fuel_units(spark: SparkSession, source: Source) -> DataFrame:
    """Correct heat contents and prices reported in the wrong unit, and set unrepairable values to null."""
    return load_steam_fuel(spark, source).withColumns(_build_unit_repair_exprs())


@job(
    f"""filer_id bigint, report_year int, plant_name string, fuel_mmbtu double, fuel_cost double,
    {build_columns_ddl("double", (f"{fuel}_share" for fuel in FUELS))}, primary_by_heat string, primary_by_cost string""",
    key=FILED_PLANT_YEAR_KEY,
)
def steam_fuel_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each filed plant's annual fuel mix and its primary fuel (share above 50%) by heat and by cost."""
    measures = ["fuel_quantity", "mmbtu_per_unit", "cost_per_unit"]
    records = (
        repair_fuel_units(spark, source)
        .select(*FILED_PLANT_YEAR_KEY, "fuel_kind", *measures)
        .distinct()
    )
    by_fuel = records.groupBy(*FILED_PLANT_YEAR_KEY, "fuel_kind").agg(
        sum_or_zero(expr("fuel_quantity * mmbtu_per_unit")).alias("heat"),
        sum_or_zero(expr("fuel_quantity * cost_per_unit")).alias("cost"),
    )
    plants = by_fuel.groupBy(*FILED_PLANT_YEAR_KEY).agg(
        *named(
            fuel_mmbtu="sum(heat)",
            fuel_cost="sum(cost)",
            fuels="collect_list(struct(fuel_kind, heat, cost))",
            **{
                f"{fuel}_share": f"try_divide(sum(IF(fuel_kind = '{fuel}', heat, 0)), sum(heat))"
                for fuel in FUELS
            },
        )
    )
    return plants.selectExpr(
        "*",
        "array_min(filter(fuels, fuel -> try_divide(fuel.heat, fuel_mmbtu) > 0.5).fuel_kind) AS primary_by_heat",
        "array_min(filter(fuels, fuel -> try_divide(fuel.cost, fuel_cost) > 0.5).fuel_kind) AS primary_by_cost",
    )


@step
def fueled_steam_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Join each large-plant record to its fuel mix."""
    # Both sides of the join read the XML facts, so materialize the facts first to parse the filings only once.
    saved(spark, source, filing_facts)
    plants, fuel_shares = saved_together(
        spark, source, load_steam_plants, steam_fuel_shares
    )
    return attach(plants, fuel_shares, FILED_PLANT_YEAR_KEY)


def _build_negative_additions_report(
    _spark: SparkSession, _source: Source, additions: DataFrame
) -> dict[str, DataFrame]:
    metrics = named(
        plant_years="count(*)",
        negative_share="try_divide(count_if(addition_rolling < 0), count(*))",
    )
    return {"negative_capital_additions": additions.agg(*metrics)}


@job(
    """filer_id bigint, plant_name string, report_year int, capex_total double, addition double,
    addition_rolling double, addition_per_mw double, addition_per_mwh double, addition_vs_mean double""",
    key=[*FILED_PLANT, "report_year"],
    also_stores=_build_negative_additions_report,
)
def capital_additions(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each filed plant's annual capital spending from the change in its cumulative cost.

    Spending varies widely between years, so a centred rolling mean over three reported years is included.
    """
    plant_years = top_per_key(
        load_steam_plants(spark, source), FILED_PLANT_YEAR_KEY, "record_id"
    )
    plant_window = Window.partitionBy(*FILED_PLANT)
    ordered_window = plant_window.orderBy("report_year")
    addition = col("addition")
    total = (
        zeroifnull("capex_land")
        + zeroifnull("capex_structures")
        + zeroifnull("capex_equipment")
    )
    return plant_years.withColumns(
        {"capex_total": total, "addition": total - lag(total).over(ordered_window)}
    ).withColumns(
        {
            "addition_rolling": (
                lag(addition).over(ordered_window)
                + addition
                + lead(addition).over(ordered_window)
            )
            / 3,
            "addition_per_mw": try_divide(addition, "capacity_mw"),
            "addition_per_mwh": try_divide(addition, "net_mwh"),
            "addition_vs_mean": addition - avg(addition).over(plant_window),
        }
    )

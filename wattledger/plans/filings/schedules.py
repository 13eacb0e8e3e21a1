"""Hydro and pumped-storage plants, power purchases and transmission lines, from both filing eras."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattledger.errors import require_empty
from wattledger.functions import named
from wattledger.functions.dates import plausible_past_year
from wattledger.functions.text import code, folded, record_id, trimmed
from wattledger.functions.units import KWH, MWH, PER_KW, PER_KWH, PER_MW, PER_MWH
from wattledger.jobs import Source, job, saved
from wattledger.operators.cleaning import (
    ConvertUnits,
    DropInvalidRows,
    MapColumns,
    apply_transforms,
)
from wattledger.operators.joins import stack
from wattledger.operators.rules import decode, count_unmapped_values
from wattledger.plans.filings.details import detail_facts, read_list_records
from wattledger.plans.filings.reserves import load_depreciation, load_retained_earnings
from wattledger.plans.filings.steam import PLACEHOLDER_NAMES
from wattledger.sources.filings import FILING_KEY
from wattledger.sources.raw import build_columns_ddl

RECORD_SCHEMA = "record_id string, era string, filer_id bigint, report_year int"
HYDRO_SCHEDULES = ("hydro", "pumped_storage")
HYDRO_MEASURES = (
    "capacity_mw",
    "net_mwh",
    "pumping_mwh",
    "capex_total",
    "capex_per_mw",
    "opex_total",
    "opex_per_mwh",
)
PURCHASE_MEASURES = (
    *("billing_mw", "purchased_mwh", "received_mwh", "delivered_mwh"),
    *("demand_charges", "energy_charges", "other_charges", "settlement"),
)
LINE_MEASURES = ("voltage_kv", "length_miles", "circuits", "capex_total", "opex_total")


def _build_unknown_hydro_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    records = read_list_records(spark, source, HYDRO_SCHEDULES)
    unmapped_hydro_kinds = count_unmapped_values(
        records,
        source.lookup(spark, "detail_rules"),
        {"hydro_kind": [folded("plant_kind")]},
    )
    unmapped_construction_kinds = count_unmapped_values(
        records,
        source.rules(spark),
        {"construction_kind": [folded("construction_kind")]},
    )
    return {
        "unknown_hydro_spellings": stack(
            [unmapped_hydro_kinds, unmapped_construction_kinds]
        )
    }


@job(
    f"""{RECORD_SCHEMA}, schedule string, plant_name string, project_no double, plant_kind string,
    construction_kind string, year_built int, {build_columns_ddl("double", HYDRO_MEASURES)}""",
    key=["record_id"],
    also_stores=_build_unknown_hydro_report,
)
def load_hydro_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize large hydro and pumped-storage plants to one schema in MW and MWh, dropping placeholder and empty rows."""
    records = read_list_records(spark, source, HYDRO_SCHEDULES).withColumn(
        "plant_name", folded("row_text")
    )
    detail_rules = source.lookup(spark, "detail_rules")
    kind_column = "construction_kind"
    records = decode(
        records,
        detail_rules,
        "hydro_kind",
        folded("plant_kind"),
        plant_kind="clean_value",
    )
    records = decode(
        records,
        source.rules(spark),
        kind_column,
        folded(kind_column),
        construction_kind="clean_value",
    )
    transforms = [
        MapColumns(
            ["year_built"], lambda year: plausible_past_year(year, "report_year")
        ),
        ConvertUnits(["net_kwh", "pumping_kwh"], KWH, MWH),
        ConvertUnits(["capex_per_kw"], PER_KW, PER_MW),
        ConvertUnits(["opex_per_kwh"], PER_KWH, PER_MWH),
        DropInvalidRows(PLACEHOLDER_NAMES, columns=["plant_name"]),
        DropInvalidRows([None, 0], columns=["year_built", *HYDRO_MEASURES]),
    ]
    return apply_transforms(records, transforms)


def _find_unknown_purchase_types(spark: SparkSession, source: Source) -> DataFrame:
    records = read_list_records(spark, source, ["purchased_power"])
    return count_unmapped_values(
        records,
        source.lookup(spark, "detail_rules"),
        {"purchase_type": [code("purchase_type")]},
    )


@job(
    f"""{RECORD_SCHEMA}, seller_name string, purchase_type string, purchase_label string, tariff string,
    {build_columns_ddl("double", PURCHASE_MEASURES)}""",
    key=["record_id"],
    also_stores=lambda spark, source, _: {
        "unknown_purchase_types": _find_unknown_purchase_types(spark, source)
    },
)
def load_purchased_power(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Load power purchases and exchanges as reported. With `strict`, fail on unmapped purchase types."""
    if strict:
        require_empty(
            _find_unknown_purchase_types(spark, source),
            "Some purchase types have no rule",
        )
    records = read_list_records(spark, source, ["purchased_power"])
    rules = source.lookup(spark, "detail_rules")
    records = records.withColumns(
        {"seller_name": folded("row_text"), "tariff": trimmed("tariff")}
    )
    outputs = {"purchase_type": "clean_value", "purchase_label": "label"}
    decoded = decode(records, rules, "purchase_type", code("purchase_type"), **outputs)
    return decoded.transform(DropInvalidRows([None, 0], columns=PURCHASE_MEASURES))


@job(
    f"{RECORD_SCHEMA}, start_point string, end_point string, structure string, {build_columns_ddl('double', LINE_MEASURES)}",
    key=["record_id"],
)
def load_transmission_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load transmission line statistics, dropping headers and other rows where every measure is null."""
    records = read_list_records(spark, source, ["transmission"]).withColumnRenamed(
        "row_text", "start_point"
    )
    lines = records.dropna(how="all", subset=list(LINE_MEASURES))
    return lines.transform(
        MapColumns(["start_point", "end_point", "structure"], trimmed)
    )


@job(
    f"schedule string, {RECORD_SCHEMA}, subject string, measure string, value double",
    key=["record_id", "measure"],
)
def load_other_filing_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the six detail schedules into one long table, with the plant, seller, line or item as `subject`.

    The filings are parsed once for all schedules. Each schedule also has a job that returns it in wide format.
    """
    saved(spark, source, detail_facts)
    exprs_by_loader = {
        load_hydro_plants: ("schedule", "plant_name"),
        load_purchased_power: ("'purchased_power'", "seller_name"),
        load_transmission_lines: (
            "'transmission'",
            "concat_ws(' - ', start_point, end_point)",
        ),
        load_depreciation: ("'depreciation'", "item || '|' || plant_status"),
        load_retained_earnings: ("'retained_earnings'", "item"),
    }

    def unpivot_measures(
        df: DataFrame, schedule_expr: str, subject_expr: str
    ) -> DataFrame:
        measures = [name for name, dtype in df.dtypes if dtype == "double"]
        df = df.withColumn("schedule", expr(schedule_expr)).select(
            "*", *named(subject=subject_expr)
        )
        if "record_id" not in df.columns:
            df = df.withColumn(
                "record_id",
                record_id("era", "schedule", "report_year", "filer_id", "subject"),
            )
        return df.unpivot(
            ["schedule", "record_id", "era", *FILING_KEY, "subject"],
            measures,
            "measure",
            "value",
        )

    return stack(
        unpivot_measures(loader(spark, source), *exprs)
        for loader, exprs in exprs_by_loader.items()
    ).filter("value IS NOT NULL")

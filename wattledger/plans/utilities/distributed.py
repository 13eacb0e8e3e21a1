"""Customer-sited generating capacity, parsed from annual sheet exports with schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from wattledger.functions.numbers import number, whole_number
from wattledger.functions.text import code_or_unknown
from wattledger.jobs import Source, job
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.reshape import unpivot_classes
from wattledger.plans.utilities.sales import UTILITY_STATE_YEAR_KEY
from wattledger.sources.delimited import (
    detect_schema_drift,
    parse_lines,
    extract_sheet_lines,
)
from wattledger.sources.loose_files import list_files, with_content

SITE_CLASSES = ("residential", "commercial")
TECHNOLOGIES = ("pv", "wind", "storage")
# Earlier sheets report each technology as a percentage of the utility's total.
FIRST_YEAR_IN_MW = 2010
# Placeholder utility ID used for state-level adjustments in these sheets.
ADJUSTMENT_UTILITY = 99999

_TECHNOLOGY_COLUMNS = [
    f"{technology}_{unit}" for technology in TECHNOLOGIES for unit in ("mw", "pct")
]
SHEET_COLUMNS = [
    "utility_id",
    "state",
    "total_mw",
    *(
        f"{site_class}_{column}"
        for site_class in SITE_CLASSES
        for column in _TECHNOLOGY_COLUMNS
    ),
]


def _read_sheet_lines(
    spark: SparkSession, source: Source, folder: str | None
) -> DataFrame:
    files = (
        list_files(spark, folder, "sheet")
        if folder
        else source.read(spark, "source_files")
    )
    return extract_sheet_lines(
        with_content(files, "file_id", "kind", "report_year"), source.rules(spark)
    )


@job(
    "report_year int, column_name string, problem string",
    key=["report_year", "column_name", "problem"],
)
def capacity_sheet_drift(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """List the missing and unrecognized columns in each year's capacity sheets."""
    lines = _read_sheet_lines(spark, source, folder)
    return detect_schema_drift(
        lines, source.rules(spark), "sheet_column", SHEET_COLUMNS, "report_year"
    )


def _build_schema_drift_report(
    spark: SparkSession, source: Source, _: DataFrame, folder: str | None = None
) -> dict:
    return {
        capacity_sheet_drift.table: capacity_sheet_drift(spark, source, folder=folder)
    }


@job(
    "utility_id bigint, state string, report_year int, customer_class string, technology string, capacity_mw double",
    key=[*UTILITY_STATE_YEAR_KEY, "customer_class", "technology"],
    also_stores=_build_schema_drift_report,
)
def load_distributed_capacity(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Load customer-sited capacity in MW by utility, state, year, customer class and technology.

    Sheets are read from the per-year subdirectories of `folder` if it is given, otherwise from `source_files`.
    """
    records = parse_lines(
        _read_sheet_lines(spark, source, folder),
        source.rules(spark),
        "sheet_column",
        SHEET_COLUMNS,
    )
    records = records.withColumns(
        {"utility_id": whole_number("utility_id"), "state": code_or_unknown("state")}
    )
    utility_records = records.filter(col("utility_id") != ADJUSTMENT_UTILITY)
    latest_records = top_per_key(
        utility_records, UTILITY_STATE_YEAR_KEY, desc("file_id"), "line_no"
    )
    by_class = unpivot_classes(
        latest_records, "customer_class", SITE_CLASSES, _TECHNOLOGY_COLUMNS
    )
    by_technology = unpivot_classes(by_class, "technology", TECHNOLOGIES, ["mw", "pct"])
    mw_from_percent = number("pct") * number("total_mw") / 100
    capacity = when(col("report_year") < FIRST_YEAR_IN_MW, mw_from_percent).otherwise(
        number("mw")
    )
    return by_technology.withColumn("capacity_mw", capacity)

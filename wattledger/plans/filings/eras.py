"""Typed tables for legacy and XML financial filings, with helpers to conform them to a common schema."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit

from wattledger.functions.dates import spans_year, year_start
from wattledger.functions.numbers import archived_number, number
from wattledger.functions.text import record_id
from wattledger.jobs import Source, job, step
from wattledger.operators.cleaning import MapColumns
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.reshape import pivot_max
from wattledger.operators.rules import apply_fixes, compound_key
from wattledger.schema import TableSpec
from wattledger.scratch import run_concurrently
from wattledger.sources.filings import (
    AXIS_COLUMNS,
    FILING_KEY,
    filter_identified_filings,
    checked_filings,
    latest_filing_facts,
)
from wattledger.sources.loose_files import list_files
from wattledger.sources.raw import SCHEDULE_MEASURES, build_columns_ddl
from wattledger.sources.warehouse import Warehouse, filter_partitions

ROW_KEY = ["report_year", "report_period", "filer_id", "supplement", "row_no"]
LEGACY_KEY = ["schedule", *ROW_KEY]
PATCH_KEY = ["schedule", "filer_id", "report_year", "supplement", "row_no"]
ACCOUNT_SCHEDULES = ("plant_in_service", "balance_sheet", "income", "cash_flow")
SCHEDULES = ("respondent", "steam", "fuel", "small", *ACCOUNT_SCHEDULES)
FULL_YEAR_PERIOD = 12
HAS_COMPLETE_KEY = " AND ".join(f"{column} IS NOT NULL" for column in LEGACY_KEY)


def consolidate_legacy_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the latest legacy row per key, add a `record_id` and parse `measures`. Incomplete keys are dropped."""
    latest = top_per_key(df.filter(HAS_COMPLETE_KEY), LEGACY_KEY, desc("row_id"))
    return latest.withColumn("record_id", record_id(*LEGACY_KEY)).transform(
        MapColumns(measures, archived_number)
    )


@job(
    f"""record_id string, row_id bigint, schedule string, filer_id bigint, report_year int, report_period int,
    supplement int, row_no int, row_text string, plant_kind string, construction_kind string, fuel_kind string,
    fuel_unit string, {build_columns_ddl("double", SCHEDULE_MEASURES)}, mapped_utility_id bigint, mapped_plant_id bigint,
    label_level string, label_generator string""",
    key=["record_id"],
)
def convert_legacy_archives(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    warehouse: Warehouse | str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Consolidate the yearly legacy filing dumps: deduplicate by key, clean numeric values and apply patches.

    With a `warehouse`, also write the result, one table per schedule, and a quarantine table for rows with
    incomplete keys. Existing output is overwritten only if `replace` is set, and only for the selected `years`.
    """
    table = convert_legacy_archives.table
    partitions = {"report_year": source.years_among(years)}
    rows = filter_partitions(source.read(spark, "schedule_rows"), partitions)
    records = consolidate_legacy_rows(rows, SCHEDULE_MEASURES)
    records = apply_fixes(
        records, source.rules(spark), "patch", compound_key(*PATCH_KEY), "row_text"
    )
    if warehouse is None:
        return records

    warehouse = Warehouse.of(spark, warehouse)
    if warehouse.has(table.name) and not replace:
        raise FileExistsError(
            f"{warehouse.root} already holds converted archives; ask for them to be replaced"
        )

    def write_table(name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        table_spec = TableSpec(
            name, df.schema.toNullable().toDDL(), key, partition_by=["report_year"]
        )
        return warehouse.replace(table_spec, df, partitions=partitions)

    stored = write_table(table.name, records.to(table.schema), table.key)
    schedule = col("schedule")
    side_outputs = {
        **{f"legacy_{name}": stored.filter(schedule == name) for name in SCHEDULES},
        "legacy_other_schedules": stored.filter(~schedule.isin(*SCHEDULES)),
        "quarantined_legacy_rows": rows.filter(f"NOT ({HAS_COMPLETE_KEY})"),
    }
    run_concurrently(
        spark, *(partial(write_table, name, df) for name, df in side_outputs.items())
    )
    return stored


def read_annual_legacy_rows(
    spark: SparkSession, source: Source, schedule: str | None = None
) -> DataFrame:
    """Return the full-year legacy rows, optionally filtered to one schedule."""
    rows = convert_legacy_archives(spark, source).filter(
        col("report_period") == FULL_YEAR_PERIOD
    )
    return rows if schedule is None else rows.filter(col("schedule") == schedule)


def _filings(
    spark: SparkSession,
    source: Source,
    years: Collection[int] | None,
    folder: str | None,
) -> DataFrame:
    files = (
        list_files(spark, folder, "filing")
        if folder
        else source.read(spark, "source_files")
    )
    return filter_partitions(filter_identified_filings(files), {"report_year": years})


@step
def filing_facts(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read facts from the latest well-formed filing per filer and year. Duplicate facts are kept."""
    return latest_filing_facts(_filings(spark, source, years, folder))


def _build_fact_tables(
    spark: SparkSession,
    source: Source,
    facts: DataFrame,
    years: Collection[int] | None = None,
    folder: str | None = None,
) -> dict:
    validation_results = checked_filings(
        _filings(spark, source, years, folder), "file_id", "path", *FILING_KEY
    )
    return {
        "instant_facts": facts.filter("start_date IS NULL").drop("start_date"),
        "duration_facts": facts.filter("start_date IS NOT NULL"),
        "quarantined_filings": validation_results.filter("problem IS NOT NULL"),
    }


@job(
    f"""filer_id bigint, report_year int, file_id bigint, concept string, start_date date, end_date date,
    {build_columns_ddl("string", AXIS_COLUMNS.values())}, value string""",
    also_stores=_build_fact_tables,
)
def extract_filing_facts(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the distinct facts from the latest well-formed XML filing per filer and year.

    Filings come from `source_files` or, given a `folder`, from files named like `2021/517_a.xbrl`.
    """
    return filing_facts(spark, source, years=years, folder=folder).distinct()


def spans_report_year() -> Column:
    """Return whether a fact's period is exactly its report year."""
    return spans_year("start_date", "end_date", "report_year")


def closes_report_year() -> Column:
    """Return whether a fact spans its report year or is an instant fact at the end of that year."""
    return spans_year(
        coalesce("start_date", year_start("report_year")), "end_date", "report_year"
    )


def pivot_facts_to_records(
    facts: DataFrame, axes: Sequence[str], texts: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot facts into the legacy row layout, with one record per filer, year and combination of axis members."""
    records = pivot_max(
        facts, [*FILING_KEY, *axes], "concept", "value", [*texts, *measures]
    )
    record_id_expr = concat_ws(
        "_", lit("xml"), "report_year", "filer_id", concat_ws("|", *axes)
    )
    return records.withColumns(
        {
            "record_id": record_id_expr,
            "era": lit("xml"),
            **{name: number(name) for name in measures},
        }
    )


def union_eras(legacy: DataFrame, xml: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union legacy and XML records, keeping `record_id`, `era`, the filing key and the given `columns`."""
    combined = legacy.withColumn("era", lit("legacy")).unionByName(
        xml, allowMissingColumns=True
    )
    return combined.select("record_id", "era", *FILING_KEY, *columns)

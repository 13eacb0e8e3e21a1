"""Structural checks on keys, constraints, completeness and calendar coverage."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from wattledger.errors import DataCheckError, require_empty
from wattledger.functions.dates import slashed_date, year_start
from wattledger.functions.text import clean_id, code
from wattledger.jobs import Source, job
from wattledger.operators.cleaning import MapColumns, null_missing
from wattledger.operators.joins import stack
from wattledger.operators.rules import rule_set
from wattledger.operators.validation import (
    ForeignKeyRule,
    check_calendar_coverage,
    check_row_counts,
    count_constraint_violations,
    check_frequency_ratio,
    key_summary,
    profile_missing_data,
    find_orphan_keys,
    require_passed,
)
from wattledger.plans import (
    GENERATOR,
    GENERATOR_YEAR,
    OPERATIONS_YEARS,
    PLANT_YEAR,
    STACK,
)
from wattledger.plans.operations.monthly import (
    load_boiler_fuel,
    load_fuel_totals,
    load_generator_output,
)
from wattledger.plans.operations.receipts import load_fuel_receipts
from wattledger.schema import Field, TableSpec
from wattledger.sources.raw import RAW_SCHEMAS

# Each raw table's natural key, and a value column used to detect conflicts between rows with the same key.
NATURAL_KEYS = {
    "stack_hours": ([*STACK, "op_date", "op_hour"], "heat_mmbtu"),
    "plant_filings": (PLANT_YEAR, "plant_name"),
    "generator_filings": (GENERATOR_YEAR, "capacity_mw"),
    "demand_days": (["respondent_id", "plan_date"], "hour12"),
}

RAW_RECEIPTS = TableSpec(
    "fuel_receipts",
    RAW_SCHEMAS["fuel_receipts"],
    fields=(
        Field("row_id", unique=True),
        Field("plant_id", required=True),
        Field("supplier_name", required=True, max_length=24),
        Field("cost_cents", numeric=True),
        Field("report_month", bounds=(1, 12)),
        Field("ash_pct", bounds=(0, 100)),
        Field("mercury_ppm", bounds=(0, 0.25)),
        Field("contract_expiry", pattern=r"\d{3,4}"),
        Field("contract_type", allowed=("C", "NC", "S", "T")),
    ),
)

RELATED_TABLES = (
    "plant_filings",
    "generator_filings",
    "generator_links",
    "monthly_sheets",
    "fuel_receipts",
)
RAW_KEY_RULES = (
    ForeignKeyRule("plant", ["plant_id"], parent="plant_filings"),
    ForeignKeyRule("generator", GENERATOR, parent="generator_filings"),
    ForeignKeyRule("energy_source", ["energy_source"], parent="energy_sources"),
)


@job(
    """table_name string, row_count bigint, null_key_rows bigint, repeated_keys bigint, surplus_rows bigint,
    conflicting_keys bigint, passed boolean""",
    key=["table_name"],
)
def check_keys(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Check the natural keys of the raw tables for nulls, duplicates and conflicting values."""
    summaries = []
    for table, (key_cols, value_col) in NATURAL_KEYS.items():
        if missing_cols := {*key_cols, value_col} - set(
            source.delivered_columns(spark, table)
        ):
            raise DataCheckError(
                f"{table} was delivered without the columns {sorted(missing_cols)}"
            )
        df = null_missing(source.read(spark, table).select(*key_cols, value_col))
        df = df.transform(MapColumns(["stack_id", "generator_id"], clean_id))
        summaries.append(
            key_summary(df, key_cols, value_col).withColumn("table_name", lit(table))
        )
    results_df = stack(summaries)
    if strict:
        require_passed(results_df, "Raw tables have incomplete or repeated keys")
    return results_df


@job(
    "column_name string, constraint_name string, violations bigint, passed boolean",
    key=["column_name", "constraint_name"],
)
def check_constraints(
    spark: SparkSession,
    source: Source,
    *,
    table: TableSpec = RAW_RECEIPTS,
    strict: bool = False,
) -> DataFrame:
    """Count violations of each declared constraint in a raw table (fuel receipts by default)."""
    results_df = count_constraint_violations(source.read(spark, table.name), table)
    if strict:
        require_passed(results_df, f"{table.name} breaks its constraints")
    return results_df


@job(
    "child_table string, key_kind string, orphan_key string, row_count bigint",
    key=["child_table", "key_kind", "orphan_key"],
)
def check_foreign_keys(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Find plant, generator and energy source foreign keys in the raw tables that have no matching parent row."""
    tables = {
        name: source.read(spark, name)
        .transform(MapColumns(["generator_id"], clean_id))
        .transform(MapColumns(["energy_source"], code))
        for name in RELATED_TABLES
    }
    energy_sources_df = rule_set(source.read(spark, "code_rules"), "energy_source")
    tables["energy_sources"] = energy_sources_df.selectExpr(
        "raw_value AS energy_source"
    )
    orphans_df = find_orphan_keys(tables, RAW_KEY_RULES)
    if strict:
        require_empty(orphans_df, "Child rows have no parent")
    return orphans_df


@job(
    """report_year int, column_name string, row_count bigint, missing_count bigint, all_missing boolean,
    sparse_rows bigint, row_count_ok boolean""",
    key=["report_year", "column_name"],
)
def check_completeness(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "plant_filings",
    expected_rows: Mapping[int, int] | None = None,
    margin: float = 0.05,
    strict: bool = False,
) -> DataFrame:
    """Profile a raw table by year to detect empty columns, sparse rows and unexpected row counts.

    Each year's row count is compared with `expected_rows`, falling back to the previous year's count.
    """
    df = source.read(spark, table)
    columns = [
        column for column in df.columns if column not in ("row_id", "report_year")
    ]
    profile_df = profile_missing_data(df, ["report_year"], columns)
    results_df = check_row_counts(profile_df, "report_year", margin, expected_rows)
    if strict:
        require_empty(
            results_df.filter("all_missing OR sparse_rows > 0 OR NOT row_count_ok"),
            f"{table} is incomplete",
        )
    return results_df


@job(
    """respondent_id bigint, report_year int, bad_rows bigint, days_reported bigint, days_missing bigint,
    days_repeated bigint, first_missing date, passed boolean""",
    key=["respondent_id", "report_year"],
)
def check_demand_calendar(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Check that every demand respondent has exactly one row per day in each of its reporting years."""
    days_df = source.read(spark, "demand_days").filter("respondent_id IS NOT NULL")
    results_df = check_calendar_coverage(
        days_df, ["respondent_id"], slashed_date("plan_date")
    )
    if strict:
        require_passed(
            results_df, "Respondents have missing, repeated or unreadable days"
        )
    return results_df


@job(
    "table_name string, report_year int, months bigint, status string, passed boolean",
    key=["table_name", "report_year"],
)
def check_reporting_frequency(
    spark: SparkSession,
    source: Source,
    *,
    covered_years: Collection[int] = OPERATIONS_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Check that each monthly table has values in all twelve months of each registry year.

    Each year's status is `complete`, `incomplete` or `missing` (no months). Monthly reports are not collected
    for years outside `covered_years`, so those are marked `not_covered` and `passed` is null.
    """
    annual_df = source.read(spark, "generator_filings").select(
        year_start("report_year").alias("report_date")
    )
    measures_by_loader = {
        load_fuel_totals: "net_mwh",
        load_generator_output: "net_mwh",
        load_boiler_fuel: "fuel_units",
        load_fuel_receipts: "fuel_units",
    }
    tables = {
        loader.table.name: loader(spark, source).dropna(subset=measure)
        for loader, measure in measures_by_loader.items()
    }
    results_df = stack(
        check_frequency_ratio(annual_df, monthly_df, 12).selectExpr(
            "*", f"'{name}' AS table_name", "fine_dates AS months"
        )
        for name, monthly_df in tables.items()
    )
    is_covered = col("report_year").isin(list(covered_years))
    status = expr(
        "CASE WHEN passed THEN 'complete' WHEN months > 0 THEN 'incomplete' ELSE 'missing' END"
    )
    results_df = results_df.withColumns(
        {
            "status": when(is_covered, status).otherwise("not_covered"),
            "passed": when(is_covered, col("passed")),
        }
    )
    if strict:
        require_passed(results_df, "Monthly tables lack whole months")
    return results_df

"""Accumulated depreciation and retained earnings line items from both filing eras."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from wattledger.errors import require_max_failure_rate
from wattledger.functions import named
from wattledger.functions.dates import year_end
from wattledger.functions.numbers import archived_number, is_close
from wattledger.jobs import Source, job
from wattledger.operators.dedupe import completeness_order, top_per_key
from wattledger.operators.joins import effective_dated_join, semi_join, stack
from wattledger.operators.reshape import pivot_max, unpivot_classes
from wattledger.operators.rules import decode, count_unmapped_values
from wattledger.plans.filings.accounts import (
    LINE_ITEM_KEY,
    map_facts_to_items,
    get_line_item_rules,
)
from wattledger.plans.filings.details import (
    detail_facts,
    read_legacy_details,
    has_only_axes,
)
from wattledger.plans.filings.eras import closes_report_year
from wattledger.sources.filings import FILING_KEY

ITEM_KEY = [*FILING_KEY, "item"]
PLANT_STATUSES = ("in_service", "future", "leased", "total")
STATUS_AMOUNTS = [f"{status}_usd" for status in PLANT_STATUSES]
DEPRECIATION_BALANCES = ("starting_balance", "ending_balance")
EARNINGS_MEASURES = ("start_balance", "end_balance", "amount")
MAX_MISMATCH_RATE = 0.02


def _get_schedule_items(
    spark: SparkSession, source: Source, schedule: str
) -> DataFrame:
    return get_line_item_rules(source.lookup(spark, "detail_rules")).filter(
        col("schedule") == schedule
    )


def _map_legacy_rows_to_items(
    spark: SparkSession, source: Source, schedule: str
) -> DataFrame:
    """Join a schedule's legacy rows to the `item` and `role` in effect for their row number and report year."""
    rows = read_legacy_details(spark, source, [schedule])
    items = _get_schedule_items(spark, source, schedule)
    return effective_dated_join(
        rows, items, ["schedule", "row_no"], "report_year", "first_year"
    )


def _find_unmapped_rows(
    spark: SparkSession, source: Source, schedule: str, amounts: list[str]
) -> DataFrame:
    rows = (
        _map_legacy_rows_to_items(spark, source, schedule)
        .filter("is_mapped IS NULL")
        .dropna(how="all", subset=amounts)
    )
    return rows.select("record_id", *FILING_KEY, "row_no", "row_text", *amounts)


def _union_with_era(legacy: DataFrame, xml: DataFrame) -> DataFrame:
    return stack(
        [legacy.withColumn("era", lit("legacy")), xml.withColumn("era", lit("xml"))]
    )


def _build_depreciation_tables(
    spark: SparkSession, source: Source, amounts: DataFrame
) -> dict:
    items = _get_schedule_items(spark, source, "depreciation")
    rules = source.lookup(spark, "detail_rules")
    return {
        **{
            load_depreciation.table.named(f"depreciation_{role}"): semi_join(
                amounts, items.filter(col("role") == role), ["item"]
            )
            for role in ("changes", "functional")
        },
        "unmapped_depreciation_rows": _find_unmapped_rows(
            spark, source, "depreciation", STATUS_AMOUNTS
        ),
        "unknown_plant_statuses": count_unmapped_values(
            detail_facts(spark, source), rules, {"plant_status": ["plant_status_axis"]}
        ),
    }


@job(
    "filer_id bigint, report_year int, era string, item string, plant_status string, amount double",
    key=[*LINE_ITEM_KEY, "plant_status"],
    also_stores=_build_depreciation_tables,
)
def load_depreciation(spark: SparkSession, source: Source) -> DataFrame:
    """Load accumulated depreciation, its annual changes and its functional breakdown by plant status.

    XML facts with a null status are treated as totals. Facts with an unknown status are dropped.
    """
    rows = _map_legacy_rows_to_items(spark, source, "depreciation").filter(
        "item IS NOT NULL"
    )
    deduped = top_per_key(
        rows, ITEM_KEY, completeness_order(STATUS_AMOUNTS), desc("row_id")
    ).select(*ITEM_KEY, *STATUS_AMOUNTS)
    legacy = unpivot_classes(
        deduped, "plant_status", PLANT_STATUSES, ["usd"]
    ).withColumnRenamed("usd", "amount")

    items = _get_schedule_items(spark, source, "depreciation").filter(
        ~col("item").isin(*DEPRECIATION_BALANCES)
    )
    facts = detail_facts(spark, source).filter(has_only_axes("plant_status"))
    facts = facts.join(
        items.selectExpr("item AS concept", "item").distinct(), "concept", "left"
    )
    rules = source.lookup(spark, "detail_rules")
    facts = decode(
        facts, rules, "plant_status", "plant_status_axis", status="clean_value"
    )
    is_balance = expr("concept = 'accumulated_depreciation' AND start_date IS NULL")
    end_date = col("end_date")
    item = (
        when(
            is_balance & (end_date == year_end(col("report_year") - 1)),
            DEPRECIATION_BALANCES[0],
        )
        .when(
            is_balance & (end_date == year_end("report_year")), DEPRECIATION_BALANCES[1]
        )
        .when(closes_report_year(), col("item"))
    )
    status = expr("IF(plant_status_axis IS NULL, 'total', status)")
    mapped_facts = facts.withColumns({"item": item, "plant_status": status}).dropna(
        subset=["item", "plant_status"]
    )
    return _union_with_era(
        legacy,
        mapped_facts.groupBy(*ITEM_KEY, "plant_status").agg(
            F.max(archived_number("value")).alias("amount")
        ),
    )


def _build_earnings_tables(spark: SparkSession, source: Source, _: DataFrame) -> dict:
    return {
        "unmapped_earnings_rows": _find_unmapped_rows(
            spark, source, "retained_earnings", ["start_balance", "amount"]
        )
    }


@job(
    """filer_id bigint, report_year int, era string, item string, start_balance double, end_balance double,
    amount double, is_mismatch boolean""",
    key=LINE_ITEM_KEY,
    also_stores=_build_earnings_tables,
)
def load_retained_earnings(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Load retained earnings by item, merging the legacy previous-year and current-year rows into one balance.

    A missing starting balance falls back to the previous year's ending balance, and `is_mismatch` flags
    rows where the two differ. With `strict`, fail if more than 2% of the merged balances are mismatched.
    """
    rows = _map_legacy_rows_to_items(spark, source, "retained_earnings").filter(
        "item IS NOT NULL"
    )
    role_filters = {"previous": "role = 'previous'", "current": "role = 'current'"}
    role_filters["plain"] = "NOT coalesce(role IN ('previous', 'current'), false)"
    max_by_role = {
        role: f"max(struct(start_balance, amount)) FILTER (WHERE {condition})"
        for role, condition in role_filters.items()
    }
    balance_columns = named(
        start_balance="coalesce(current.start_balance, previous.amount, plain.start_balance)",
        end_balance="current.amount",
        amount="plain.amount",
        is_mismatch=~is_close("current.start_balance", "previous.amount"),
        is_condensed="coalesce(previous, current) IS NOT NULL",
    )
    legacy = (
        rows.groupBy(*ITEM_KEY)
        .agg(*named(**max_by_role))
        .select(*ITEM_KEY, *balance_columns)
    )
    if strict:
        balances = legacy.filter("is_condensed")
        require_max_failure_rate(
            balances,
            col("is_mismatch"),
            MAX_MISMATCH_RATE,
            "Too many balances do not carry over",
        )

    facts = detail_facts(spark, source).filter(has_only_axes())
    facts = map_facts_to_items(
        facts, _get_schedule_items(spark, source, "retained_earnings")
    )
    earnings_facts = facts.filter(col("measure").isin(*EARNINGS_MEASURES))
    xml = pivot_max(
        earnings_facts, ITEM_KEY, "measure", archived_number("value"), EARNINGS_MEASURES
    )
    return _union_with_era(legacy, xml).fillna({"is_mismatch": False})

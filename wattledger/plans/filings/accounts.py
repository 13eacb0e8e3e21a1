"""Financial statements as line items: plant accounts, balance sheet, income and cash flow."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    from_json,
    isnull,
    json_array_length,
    lit,
    posexplode,
    when,
)

from wattledger.errors import require_max_failure_rate
from wattledger.functions.dates import year_end
from wattledger.functions.numbers import is_close, number
from wattledger.functions.text import folded, trimmed
from wattledger.jobs import Source, job, step
from wattledger.operators.dedupe import (
    completeness_order,
    find_conflicting_duplicates,
    top_per_key,
)
from wattledger.operators.filling import detect_changes
from wattledger.operators.joins import attach, effective_dated_join, semi_join, stack
from wattledger.operators.reshape import coalesce_dimensions, pivot_max
from wattledger.operators.rules import rule_set
from wattledger.operators.voting import most_frequent, aggregate_votes
from wattledger.plans.filings.eras import (
    ACCOUNT_SCHEDULES,
    read_annual_legacy_rows,
    filing_facts,
    spans_report_year,
)
from wattledger.scratch import materialize
from wattledger.sources.filings import AXIS_COLUMNS, FILING_KEY
from wattledger.sources.raw import ACCOUNT_MEASURES, CUSTOMER_CLASSES, build_columns_ddl

LINE_ITEM_KEY = [*FILING_KEY, "era", "item"]
MEASURE_COLUMNS = build_columns_ddl("double", ACCOUNT_MEASURES)
# Measures that XML filings report as duration facts, under the concept `<item>_<measure>`.
FLOW_MEASURES = ["additions", "retirements", "amount"]
TAXONOMY_SCHEMA = """array<struct<concepts: array<struct<
    name: string, balance: string, `references`: struct<account: string>, calculations: array<string>>>>>"""
# Maximum allowed failure rate for each type of balance check.
MAX_FAILURE_RATES = {"movement": 0.005, "carry_over": 0.02}


def get_line_item_rules(rules: DataFrame) -> DataFrame:
    """Return the mapping from (`schedule`, `row_no`) to `item`, effective from `first_year`. Headings map to null."""
    return rule_set(rules, "line_item").selectExpr(
        "split_part(raw_value, '|', 1) AS schedule",
        "try_cast(split_part(raw_value, '|', 2) AS int) AS row_no",
        "try_cast(split_part(raw_value, '|', 3) AS int) AS first_year",
        "clean_value AS item",
        "label AS role",
        "true AS is_mapped",
    )


@step
def mapped_legacy_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Join full-year legacy rows to the line item mapping in effect for their report year."""
    rows = read_annual_legacy_rows(spark, source)
    item_rules = get_line_item_rules(source.rules(spark))
    return effective_dated_join(
        rows, item_rules, ["schedule", "row_no"], "report_year", "first_year"
    )


@step
def account_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-dimensional XML facts for financial statement line items."""
    facts = filing_facts(spark, source).filter(
        coalesce(*AXIS_COLUMNS.values()).isNull()
    )
    return map_facts_to_items(
        facts, get_line_item_rules(source.rules(spark))
    ).withColumn("value", number("value"))


def map_facts_to_items(facts: DataFrame, item_rules: DataFrame) -> DataFrame:
    """Filter facts to known line items and add their `item` and `measure`.

    `measure` is null unless the fact is an opening balance, closing balance or flow for the report year.
    """
    concepts = (
        item_rules.select("item")
        .dropna()
        .distinct()
        .withColumn("flow", explode(lit([None, *FLOW_MEASURES])))
        .withColumn("concept", concat_ws("_", "item", "flow"))
    )
    is_balance = expr("flow IS NULL AND start_date IS NULL")
    end = col("end_date")
    year = col("report_year")
    measure = (
        when(is_balance & (end == year_end(year - 1)), "start_balance")
        .when(is_balance & (end == year_end(year)), "end_balance")
        .when(spans_report_year(), col("flow"))
    )
    return facts.join(concepts, "concept").withColumns(
        {"measure": measure, "is_balance": is_balance}
    )


def _drop_rows_without_amounts(df: DataFrame) -> DataFrame:
    return df.dropna(how="all", subset=list(ACCOUNT_MEASURES))


def _build_statement_tables(
    spark: SparkSession, source: Source, statements: DataFrame
) -> dict:
    item_rules = get_line_item_rules(source.rules(spark))
    facts = account_facts(spark, source)
    unmapped = (
        _drop_rows_without_amounts(mapped_legacy_rows(spark, source))
        .filter(col("schedule").isin(*ACCOUNT_SCHEDULES) & isnull("is_mapped"))
        .select(
            "record_id",
            "schedule",
            *FILING_KEY,
            "row_no",
            "row_text",
            *ACCOUNT_MEASURES,
        )
    )
    balances = facts.filter("is_balance").select(
        *FILING_KEY, "item", "end_date", "value"
    )
    return {
        **{
            load_financial_statements.table.named(f"statement_{schedule}"): semi_join(
                statements, item_rules.filter(col("schedule") == schedule), ["item"]
            )
            for schedule in ACCOUNT_SCHEDULES
        },
        "unmapped_account_rows": unmapped,
        "mid_year_balances": balances.filter(
            col("end_date") != year_end(F.year("end_date"))
        ),
        "conflicting_balances": find_conflicting_duplicates(
            balances, [*FILING_KEY, "item", "end_date"], ["value"]
        ),
    }


@job(
    f"filer_id bigint, report_year int, era string, item string, {MEASURE_COLUMNS}",
    key=LINE_ITEM_KEY,
    also_stores=_build_statement_tables,
)
def load_financial_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Unify numbered legacy rows and XML facts into line items with balances, changes and amounts."""
    item_key = [*FILING_KEY, "item"]
    rows = mapped_legacy_rows(spark, source).filter("item IS NOT NULL")
    legacy = top_per_key(
        rows, item_key, completeness_order(ACCOUNT_MEASURES), desc("row_id")
    )
    facts = account_facts(spark, source).filter("value IS NOT NULL")
    xml = pivot_max(facts, item_key, "measure", "value", ACCOUNT_MEASURES)
    items_by_era = {"legacy": _drop_rows_without_amounts(legacy), "xml": xml}
    return stack(
        df.selectExpr(*item_key, *ACCOUNT_MEASURES, f"'{era}' AS era")
        for era, df in items_by_era.items()
    )


def flatten_taxonomy(files: DataFrame) -> DataFrame:
    """Return one row per taxonomy concept, using its first definition in the latest file that contains it."""
    valid_json = when(json_array_length("content").isNotNull(), col("content"))
    schedules = from_json(valid_json, TAXONOMY_SCHEMA, {"allowSingleQuotes": "false"})
    concepts = (
        files.filter("kind = 'taxonomy'")
        .select("file_id", posexplode(schedules).alias("schedule_no", "schedule"))
        .selectExpr("*", "posexplode(schedule.concepts) AS (concept_no, concept)")
        .selectExpr("file_id", "schedule_no", "concept_no", "concept.*")
    )
    return top_per_key(
        concepts, ["name"], desc("file_id"), "schedule_no", "concept_no"
    ).selectExpr(
        "name AS item",
        "`references`.account AS account",
        "balance AS balance_side",
        "IF(size(calculations) > 0, 'calculated', 'reported') AS value_type",
    )


@job(
    f"""filer_id bigint, report_year int, era string, item string, account string, balance_side string,
    value_type string, {MEASURE_COLUMNS}""",
    key=LINE_ITEM_KEY,
)
def attach_account_taxonomy(spark: SparkSession, source: Source) -> DataFrame:
    """Join taxonomy metadata to each line item and apply sign conventions so that amounts can be summed.

    Credit items are negated, and retirements take the opposite sign to their item.
    """
    taxonomy = flatten_taxonomy(source.read(spark, "source_files"))
    items = attach(load_financial_statements(spark, source), taxonomy, ["item"])
    side_sign = "IF(balance_side = 'credit', -1, 1)"
    signs = {
        measure: -1 if measure == "retirements" else 1 for measure in ACCOUNT_MEASURES
    }
    return items.withColumns(
        {
            measure: expr(f"{measure} * {side_sign} * {sign}")
            for measure, sign in signs.items()
        }
    )


@job(
    """filer_id bigint, report_year int, era string, item string, check_name string, reported double,
    computed double, passed boolean""",
    key=[*LINE_ITEM_KEY, "check_name"],
)
def reconcile_balances(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Check that closing balances equal opening balances plus movements, and carry over to the next year.

    With `strict`, raise if more than 0.5% of movement checks or 2% of carry-over checks fail.
    """
    # A filer has at most one row for each mapped item, year and era, so both windows share one shuffle.
    items = load_financial_statements(spark, source).repartition("filer_id")
    filing_window = Window.partitionBy(*FILING_KEY, "era")
    prior_year_window = (
        Window.partitionBy("filer_id", "item")
        .orderBy("report_year")
        .rangeBetween(-1, -1)
    )
    enriched = items.withColumns(
        {
            "cash_change": expr("max(IF(item = 'cash_change', amount, NULL))").over(
                filing_window
            ),
            "carried": expr("max_by(end_balance, era = 'xml')").over(prior_year_window),
        }
    )
    end_balance_expr = """CASE WHEN item = 'cash' THEN start_balance + cash_change
        WHEN coalesce(additions, retirements) IS NOT NULL
        THEN start_balance + coalesce(additions, 0) - coalesce(retirements, 0) END"""
    checks_expr = f"""stack(2, 'movement', end_balance, {end_balance_expr}, 'carry_over', start_balance, carried)
        AS (check_name, reported, computed)"""
    results = (
        enriched.selectExpr(*LINE_ITEM_KEY, checks_expr)
        .dropna()
        .withColumn("passed", is_close("reported", "computed"))
    )
    if strict:
        results = materialize(results, "balance_checks")
        for check_name, max_rate in MAX_FAILURE_RATES.items():
            check_results = results.filter(col("check_name") == check_name)
            require_max_failure_rate(
                check_results,
                ~col("passed"),
                max_rate,
                f"Too many {check_name} checks fail",
            )
    return results


@job(
    "schedule string, row_no int, report_year int, row_label string, previous_label string",
    key=["schedule", "row_no", "report_year"],
)
def detect_row_label_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the years in which a numbered row's most frequent label changed, indicating that it needs remapping."""
    rows = source.read(spark, "schedule_rows").filter(
        col("schedule").isin(*ACCOUNT_SCHEDULES)
    )
    labeled = rows.withColumn("row_text", trimmed("row_text")).dropna(
        subset=["row_no", "row_text"]
    )
    labels = aggregate_votes(
        labeled,
        ["schedule", "row_no", "report_year"],
        ["row_text"],
        row_label=most_frequent("row_text"),
    )
    return detect_changes(
        labels, ["schedule", "row_no"], "report_year", "row_label", "previous_label"
    )


def _get_rate_facts(spark: SparkSession, source: Source) -> DataFrame:
    facts = filing_facts(spark, source).filter(
        col("concept").isin("rate_mwh", "rate_revenue") & spans_report_year()
    )
    return coalesce_dimensions(
        facts,
        {name: f"{name}_rate" for name in CUSTOMER_CLASSES},
        "customer_class",
        "rate_name",
    )


@job(
    "filer_id bigint, report_year int, customer_class string, rate_name string, sales_mwh double, revenue_usd double",
    key=[*FILING_KEY, "customer_class", "rate_name"],
    also_stores=lambda spark, source, _: {
        "quarantined_rate_facts": _get_rate_facts(spark, source).filter("axes_set > 1")
    },
)
def load_rate_schedule_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and revenue by rate schedule. Facts filed under multiple customer classes are quarantined."""
    facts = (
        _get_rate_facts(spark, source)
        .filter("axes_set <= 1")
        .withColumn("rate_name", folded("rate_name"))
    )
    renames = {"rate_mwh": "sales_mwh", "rate_revenue": "revenue_usd"}
    rates = pivot_max(
        facts,
        [*FILING_KEY, "customer_class", "rate_name"],
        "concept",
        number("value"),
        list(renames),
    )
    return rates.withColumnsRenamed(renames)

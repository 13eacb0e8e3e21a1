"""Small plants parsed from free-form pages that mix plant rows with headers, totals and footnotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit, regexp_substr, when

from wattledger.functions.text import contains_any, folded
from wattledger.jobs import Source, job, step
from wattledger.operators.joins import attach
from wattledger.operators.ordered import prefix_scan
from wattledger.operators.rules import decode
from wattledger.plans.filings.eras import read_annual_legacy_rows

PAGE_KEY = ["filer_id", "report_year"]

# Plant type keywords that identify a header, and markers that distinguish footnotes from headers.
HEADING_KEYWORDS = (
    "hydro",
    "internal",
    "wind",
    "solar",
    "gas",
    "diesel",
    "steam",
    "other",
    "renewable",
)
FOOTNOTE_MARKERS = ("#", "*", "@")
# A number in this range is treated as a year unless the text contains a licence keyword.
YEAR_BOUNDS = (1900, 2050)
LICENCE_KEYWORDS = ("no.", "license", "project")


@step
def page_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the small-plant page rows with their `page_position`, `line_text` and `row_type`."""
    rows = read_annual_legacy_rows(spark, source, "small").select(
        *PAGE_KEY,
        *("record_id", "supplement", "row_no", "fuel_kind", "capacity_mw", "net_kwh"),
        folded("row_text").alias("line_text"),
        expr(
            "coalesce(year_built, capacity_mw, net_kwh, opex_total) IS NULL AS is_empty"
        ),
    )
    numbered_rows = prefix_scan(
        rows,
        PAGE_KEY,
        ["supplement", "row_no"],
        running={"page_position": lit(1)},
        before={"follows_empty": "is_empty"},
        after={"precedes_empty": "is_empty"},
    )
    text = col("line_text")
    is_empty = col("is_empty")
    is_total = text.contains("total")
    is_header = (
        is_empty
        & ~is_total
        & contains_any(text, HEADING_KEYWORDS)
        & ~contains_any(text, FOOTNOTE_MARKERS)
    )
    # Empty rows that are consecutive or end a page are notes, except for a header directly above a data row.
    precedes_data = expr("precedes_empty <=> false")
    is_note = is_empty & (~precedes_data | (col("follows_empty") & ~is_header))
    row_type = (
        when(is_note, "note")
        .when(is_total, "total")
        .when(is_header, "header")
        .otherwise("plant")
    )
    return numbered_rows.withColumn("row_type", row_type).drop(
        "is_empty", "follows_empty", "precedes_empty"
    )


@job(
    "record_id string, filer_id bigint, report_year int, page_position int, line_text string, row_type string",
    key=["record_id"],
)
def label_small_plant_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Label each row of the small-plant pages as a `header`, a `total`, a `note` or a `plant`."""
    return page_rows(spark, source)


def _extract_licence_number(text: Column) -> Column:
    digits = regexp_substr(text, lit(r"\d{3,}"))
    is_year = digits.try_cast("double").between(*YEAR_BOUNDS) & ~contains_any(
        text, LICENCE_KEYWORDS
    )
    return when(~text.contains("page") & ~is_year, digits)


@job(
    """record_id string, filer_id bigint, report_year int, plant_name string, header string, fuel_kind string,
    notes string, licence string, capacity_mw double, net_mwh double""",
    key=["record_id"],
)
def load_small_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Load small plants with their forward-filled header, referenced footnotes and licence number."""
    text = col("line_text")
    rules = source.rules(spark)
    header_text = when(col("row_type") == "header", text)
    rows = prefix_scan(
        page_rows(spark, source),
        PAGE_KEY,
        ["page_position"],
        before={"header": header_text},
    ).withColumns(
        {
            "marker": regexp_substr(text, lit(r"\([a-z0-9]\)")),
            "licence": _extract_licence_number(text),
        }
    )
    footnotes = (
        rows.filter("row_type = 'note' AND marker IS NOT NULL")
        .groupBy(*PAGE_KEY, "marker")
        .agg(
            expr(
                "sort_array(collect_list(struct(page_position, line_text, licence))) AS footnotes"
            )
        )
    )
    plants = (
        attach(
            rows.filter("row_type = 'plant' AND line_text != ''"),
            footnotes,
            [*PAGE_KEY, "marker"],
        )
        .transform(
            decode, rules, "fuel_kind", folded("fuel_kind"), own_fuel="clean_value"
        )
        .transform(decode, rules, "fuel_kind", "header", header_fuel="clean_value")
    )
    fuel_expr = """coalesce(nullif(own_fuel, 'other'), nullif(header_fuel, 'other'),
        IF(line_text LIKE '%hydro%', 'hydro', NULL))"""
    return plants.withColumns(
        {
            "plant_name": text,
            "fuel_kind": expr(fuel_expr),
            "notes": array_join("footnotes.line_text", ", "),
            "licence": expr(
                "coalesce(get(array_compact(footnotes.licence), 0), licence)"
            ),
            "net_mwh": col("net_kwh") / 1000,
        }
    )

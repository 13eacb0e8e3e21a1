"""Comma-separated text whose columns differ from file to file, parsed inside the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from wattledger.functions import ColumnOrName, as_column
from wattledger.functions.text import tidy
from wattledger.operators.joins import attach, over_all_cores
from wattledger.operators.rules import decode

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'


def split_lines(text: ColumnOrName) -> Column:
    """Split text into its non-empty lines, whether they end in LF or CRLF."""
    return array_remove(split(text, r"\r?\n"), "")


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a line at the commas outside double quotes, and take the quotes off.

    Most lines have no quotes, and take a plain split.
    """
    unquoted = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1),
        lambda field: when(
            field.startswith('"'), regexp_replace(field, r'^"|"("?)', "$1")
        ).otherwise(field),
    )
    return when(as_column(line).contains('"'), unquoted).otherwise(split(line, ","))


def _map_header_columns(
    lines: DataFrame, rules: DataFrame, rule_set: str, by: Sequence[str] = ()
) -> DataFrame:
    """Give each name in each distinct `header` with its `position` and the `column_name` that it means."""
    headers = lines.select(*by, "header").distinct()
    names = headers.select(
        "*", posexplode(split_csv_fields("header")).alias("position", "name")
    )
    return decode(
        names.withColumn("name", tidy("name")),
        rules,
        rule_set,
        "name",
        column_name="clean_value",
    )


def parse_lines(
    lines: DataFrame, rules: DataFrame, rule_set: str, columns: Sequence[str]
) -> DataFrame:
    """Replace `header` and `line` by text columns, finding each by the rule set's header spellings.

    A column that a header lacks is null, and one that it names twice is read from its first place.
    """
    places = (
        _map_header_columns(lines, rules, rule_set)
        .groupBy("header")
        .agg(
            *(
                expr(
                    f"min(position) FILTER (WHERE column_name = '{column}') AS {column}"
                )
                for column in columns
            )
        )
    )
    placed = attach(lines, places, ["header"]).withColumn(
        "_fields", split_csv_fields("line")
    )
    fields = placed.withColumns({column: get("_fields", column) for column in columns})
    return fields.drop("header", "line", "_fields")


def detect_schema_drift(
    lines: DataFrame, rules: DataFrame, rule_set: str, columns: Sequence[str], by: str
) -> DataFrame:
    """List, for each value of `by`, the `missing` and the `extra` columns of its headers."""
    found = _map_header_columns(lines, rules, rule_set, [by])
    absent = array_except(lit(list(columns)), collect_set("column_name"))
    missing = (
        found.groupBy(by, "header")
        .agg(absent.alias("absent"))
        .select(by, explode("absent"), lit("missing"))
    )
    extra = found.filter("column_name IS NULL AND name IS NOT NULL").select(
        by, "name", lit("extra")
    )
    return missing.union(extra).toDF(by, "column_name", "problem").distinct()


def extract_sheet_lines(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Give the data lines of yearly sheet exports: `file_id`, `report_year`, `header`, `line_no`, `line`.

    The rule sets `sheet_top` and `sheet_bottom` say how many title and footer lines each year has.
    The lines of a very long file end up spread over many tasks.
    """
    sheets = files.filter("kind = 'sheet' AND report_year IS NOT NULL")
    year = col("report_year").cast("string")
    sheets = decode(sheets, rules, "sheet_top", year, top="factor")
    sheets = decode(sheets, rules, "sheet_bottom", year, bottom="factor")
    margins = [
        expr(f"greatest(try_cast({margin} AS int), 0) AS {margin}")
        for margin in ("top", "bottom")
    ]
    return (
        sheets.select(
            "file_id", "report_year", *margins, split_lines("content").alias("lines")
        )
        .selectExpr(
            "file_id",
            "report_year",
            "get(lines, top) AS header",
            "slice(lines, top + 2, greatest(size(lines) - top - bottom - 1, 0)) AS body",
        )
        .selectExpr(
            "file_id",
            "report_year",
            "header",
            "posexplode_outer(body) AS (line_no, line)",
        )
        .transform(over_all_cores, "file_id", "line_no")
    )

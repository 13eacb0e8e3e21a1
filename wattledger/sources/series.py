"""Parse bulk JSON Lines files containing one time series per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    posexplode,
    transform,
    when,
)

from wattledger.functions.dates import period_label_start
from wattledger.functions.numbers import json_number
from wattledger.operators.joins import over_all_cores
from wattledger.sources.delimited import split_lines

# Defer parsing the pairs: most series are never exploded, and a malformed pair must not invalidate the line.
SERIES_SCHEMA = (
    "series_id string, last_updated string, data array<string>, _corrupt_record string"
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def read_json_series(files: DataFrame, mentioning: str = "") -> DataFrame:
    """Parse each line into `file_id`, `line_no`, `line`, `series_id`, `last_updated`, `data` and `is_broken`.

    Lines that cannot contain the substring `mentioning`, even Unicode-escaped, are skipped without parsing.
    The rest are repartitioned first so that a large file is not parsed by a single task.
    """
    lines = files.select(
        "file_id", posexplode(split_lines("content")).alias("place", "line")
    )
    lines = lines.filter(col("line").contains(mentioning) | col("line").contains("\\u"))
    lines = over_all_cores(lines, "file_id", "place")
    is_object = col("line").rlike(r"(?s)^\s*+\{.*\}\s*+\z")
    # Wrap from_json in a generator so each line is parsed once, however many downstream filters use its fields.
    parsed = inline_outer(
        array(
            from_json(when(is_object, col("line")), SERIES_SCHEMA, STRICT_JSON_OPTIONS)
        )
    )
    is_malformed = ~is_object | (isnotnull("_corrupt_record") & isnull("series_id"))
    series = lines.select("*", parsed).withColumns(
        {"line_no": col("place") + 1, "is_broken": is_malformed}
    )
    return series.drop("place", "_corrupt_record")


def explode_observations(series: DataFrame) -> DataFrame:
    """Explode `data` into `report_date` and `value` rows, dropping pairs whose period cannot be parsed."""
    pairs = series.withColumn(
        "_pair",
        explode(transform("data", lambda pair: from_json(pair, "array<string>"))),
    )
    observations = pairs.withColumns(
        {
            "report_date": period_label_start(get("_pair", 0)),
            "value": json_number(get("_pair", 1)),
        }
    )
    return observations.filter("report_date IS NOT NULL").drop("data", "_pair")

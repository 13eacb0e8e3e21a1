"""Derive keys of equal or coarser granularity from a table's year, quarter, month or day columns.

Columns are matched by name. `report_month`, `report_quarter` and `report_date` share the prefix `report`,
so `report_year` can be derived from any of them. Integer columns are combined, as year and quarter, or as
year, month and optionally day. Any other type is parsed as a date within the period named by its suffix.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    extract,
    lit,
    trunc,
    try_add,
    try_make_timestamp_ntz,
    try_multiply,
)

PERIODS = ("year", "quarter", "month", "day")
_SUFFIX_TO_PERIOD = {**{period: period for period in PERIODS}, "date": "day"}
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class DateSource(NamedTuple):
    """One or more columns that together define a `date` at the granularity of `period`."""

    columns: tuple[str, ...]
    period: str
    date: Column


def period_of(column: str) -> tuple[str, str | None]:
    """Split a column name into its prefix and the period named by its suffix, if any."""
    prefix, separator, suffix = column.rpartition("_")
    return (
        (prefix + separator, _SUFFIX_TO_PERIOD[suffix])
        if suffix in _SUFFIX_TO_PERIOD
        else (column, None)
    )


def find_date_sources(df: DataFrame, prefix: str) -> list[DateSource]:
    """Return the date sources that can be built from the columns with the given prefix."""
    dtypes = {
        suffix: data_type
        for suffix in _SUFFIX_TO_PERIOD
        if (data_type := dict(df.dtypes).get(prefix + suffix))
    }
    sources = [
        DateSource(
            (prefix + suffix,),
            _SUFFIX_TO_PERIOD[suffix],
            col(prefix + suffix).cast("string").try_cast("date"),
        )
        for suffix, data_type in dtypes.items()
        if data_type not in _INTEGER_TYPES
    ]
    for parts in (
        ("year", "month", "day"),
        ("year", "month"),
        ("year", "quarter"),
        ("year",),
    ):
        if all(dtypes.get(part) in _INTEGER_TYPES for part in parts):
            part_cols = {
                part: col(prefix + part).try_cast("int") if part in parts else lit(1)
                for part in PERIODS
            }
            month = try_add(
                try_multiply(part_cols["quarter"], lit(3)),
                try_add(part_cols["month"], lit(-3)),
            )
            start = try_make_timestamp_ntz(
                part_cols["year"], month, part_cols["day"], *[lit(0)] * 3
            )
            return [
                *sources,
                DateSource(
                    tuple(prefix + part for part in parts),
                    parts[-1],
                    start.cast("date"),
                ),
            ]
    return sources


def resolve_key_column(df: DataFrame, key: str, data_type: str) -> Column | None:
    """Return an expression for the key column, or `None` if it cannot be derived from `df`.

    A key named after a period resolves to the period's first day, or to its number for integer types. It is
    null where a row's date is invalid. Sources at the key's own granularity are preferred to finer ones,
    and a `ValueError` is raised if the source is ambiguous.
    """
    prefix, period = period_of(key)
    is_integer = data_type in _INTEGER_TYPES
    existing_type = dict(df.dtypes).get(key)
    has_period_number = is_integer and existing_type not in (
        None,
        "date",
        "timestamp",
        "timestamp_ntz",
    )
    if period is None or has_period_number or not (is_integer or data_type == "date"):
        return col(key) if existing_type else None
    eligible = [
        source
        for source in find_date_sources(df, prefix)
        if PERIODS.index(source.period) >= PERIODS.index(period)
    ]
    preferred = (
        [source for source in eligible if source.columns == (key,)]
        or [source for source in eligible if source.period == period]
        or eligible
    )
    if len(preferred) > 1:
        raise ValueError(
            f"Several columns could serve as {key}: {['+'.join(source.columns) for source in preferred]}"
        )
    if not preferred:
        return None
    date = preferred[0].date
    return (
        extract(lit(period), date)
        if is_integer
        else date if period == "day" else trunc(date, period)
    )

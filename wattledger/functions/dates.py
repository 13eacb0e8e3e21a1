"""Date parsing and timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    convert_timezone,
    datediff,
    expr,
    hour,
    length,
    lit,
    make_date,
    regexp_replace,
    substring,
    try_reflect,
    unix_date,
    when,
)

from wattledger.functions import ColumnOrName, as_column
from wattledger.functions.numbers import null_out_of_range
from wattledger.functions.text import null_unless_matches

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
PLAUSIBLE_YEARS = (1850, 2100)

_YEAR_PATTERN = r"(?!0000)\d{4}"


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if `month` is not between 1 and 12."""
    return make_date(year, null_out_of_range(month, 1, 12), lit(1))


def plausible_month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Like `month_start`, but return null outside `PLAUSIBLE_YEARS` to catch typos in equipment start and end years."""
    return month_start(null_out_of_range(year, *PLAUSIBLE_YEARS), month)


def plausible_past_year(year: ColumnOrName, max_year: ColumnOrName) -> Column:
    """Truncate a construction year to an integer, or return null if it is implausibly early or after `max_year`."""
    return null_out_of_range(
        as_column(year).try_cast("int"), PLAUSIBLE_YEARS[0], as_column(max_year)
    )


def year_start(year: ColumnOrName) -> Column:
    return make_date(year, lit(1), lit(1))


def year_end(year: ColumnOrName) -> Column:
    return make_date(year, lit(12), lit(31))


def iso_date(column: ColumnOrName) -> Column:
    """Parse a date in strict YYYY-MM-DD format."""
    return null_unless_matches(column, rf"{_YEAR_PATTERN}-\d\d-\d\d").try_cast("date")


def dashed_date(column: ColumnOrName) -> Column:
    """Parse a date in strict MM-DD-YYYY format."""
    column = as_column(column)
    iso_string = concat(substring(column, 7, 4), lit("-"), substring(column, 1, 5))
    return when(column.rlike(rf"^\d\d-\d\d-{_YEAR_PATTERN}\z"), iso_string).try_cast(
        "date"
    )


def slashed_date(column: ColumnOrName) -> Column:
    """Parse a date in M/D/YYYY format, ignoring surrounding whitespace and any trailing time."""
    pattern = rf"(?s)\s*+(\d\d?)/(\d\d?)/({_YEAR_PATTERN})(?: .*|\s*)"
    return regexp_replace(
        null_unless_matches(column, pattern), pattern, "$3-$1-$2"
    ).try_cast("date")


def contract_month(column: ColumnOrName) -> Column:
    """Parse MYY or MMYY as the first day of that month in 20YY, allowing a spreadsheet's trailing `.0`."""
    month_year = (
        null_unless_matches(column, r"\s*+\d{3,4}(?:\.0)?\s*+")
        .cast("double")
        .cast("int")
    )
    return month_start(month_year % 100 + 2000, (month_year / 100).cast("int"))


def period_label_start(column: ColumnOrName) -> Column:
    """Return the first day of a period labelled YYYY, YYYYQn or YYYYMM."""
    label = null_unless_matches(column, rf"{_YEAR_PATTERN}(?:Q\d|\d\d)?")
    first_month = (
        when(length(label) == 4, 1)
        .when(label.contains("Q"), substring(label, 6, 1).try_cast("int") * 3 - 2)
        .otherwise(substring(label, 5, 2).try_cast("int"))
    )
    return month_start(substring(label, 1, 4).try_cast("int"), first_month)


def spans_year(start: ColumnOrName, end: ColumnOrName, year: ColumnOrName) -> Column:
    """Check whether a period runs from 1 January to 31 December of `year`."""
    return (as_column(start) == year_start(year)) & (as_column(end) == year_end(year))


def calendar_hours(start: ColumnOrName, num_months: int) -> Column:
    """Count the hours in `num_months` months from `start`, assuming 24-hour days and including leap days."""
    return datediff(add_months(start, num_months), start) * 24


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to whole hours since the Unix epoch."""
    return unix_date(as_column(timestamp).cast("date")).cast("bigint") * 24 + hour(
        timestamp
    )


def add_hours(timestamp: ColumnOrName, hours: ColumnOrName) -> Column:
    return as_column(timestamp) + expr("INTERVAL 1 HOUR") * as_column(hours)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert hours since the Unix epoch to a TIMESTAMP_NTZ. Inverse of `to_epoch_hour`."""
    return add_hours(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), epoch_hour)


def valid_timezone_or_null(timezone: ColumnOrName) -> Column:
    """Return the time zone ID, or null if Spark would reject it. Intended for lookup tables."""
    return try_reflect(lit("java.time.ZoneId"), lit("of"), timezone)


def clock_time(utc_time: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert UTC to local time, accounting for daylight saving time. `timezone` must be valid."""
    return convert_timezone(lit("UTC"), as_column(timezone), utc_time)


def local_time_to_utc(local_time: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Convert local time to UTC. Ambiguous times at the end of DST resolve to their first occurrence."""
    return convert_timezone(as_column(timezone), lit("UTC"), local_time)


def standard_utc_offset(timezone: ColumnOrName) -> Column:
    """Return the UTC offset in whole hours during northern hemisphere winter. `timezone` must be valid."""
    reference_time = expr("TIMESTAMP_NTZ '2011-01-01 00:00:00'")
    return (
        (clock_time(reference_time, timezone) - reference_time).cast("bigint") / 3600
    ).cast("int")

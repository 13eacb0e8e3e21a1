"""Numeric parsing, range validation and approximate comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_substr, substring_index, when

from wattledger.functions import ColumnOrName, as_column, evaluate_once
from wattledger.functions.text import null_unless_matches

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    column = as_column(column)
    return when(F.abs(column) < float("inf"), column)


def _match_with_padding(column: ColumnOrName, pattern: str) -> Column:
    return null_unless_matches(column, rf"\s*+{pattern}\s*+")


def number(column: ColumnOrName) -> Column:
    """Parse a string containing only a plain decimal number as a double."""
    # More than 308 significant digits before the decimal point could overflow to infinity.
    return _match_with_padding(
        column, rf"(?![+-]?0*+\d{{309}}){DECIMAL_PATTERN}"
    ).try_cast("double")


def json_number(column: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent."""
    return finite(
        _match_with_padding(column, rf"{DECIMAL_PATTERN}(?:[eE][+-]?\d+)?").try_cast(
            "double"
        )
    )


def whole_number(column: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer-valued string, such as `12` or `12.0`."""
    return substring_index(
        _match_with_padding(column, r"[+-]?\d++(?:\.0*+)?"), ".", 1
    ).try_cast(data_type)


def extract_number(column: ColumnOrName) -> Column:
    """Extract the first decimal number from free text, e.g. -1.5 from `about -1.5 MW`."""
    return evaluate_once(
        regexp_substr(column, lit(DECIMAL_PATTERN)).try_cast("double"), finite
    )


def archived_number(column: ColumnOrName) -> Column:
    """Parse a number from a legacy export, which pads with whitespace or asterisks and encodes zero as `.`."""
    return coalesce(
        extract_number(column),
        when(as_column(column).rlike(r"^[\s*]*+\.[\s*]*+\z"), 0.0),
    )


def null_out_of_range(column: ColumnOrName, low=None, high=None) -> Column:
    """Replace values outside the inclusive bounds with null. Each bound is a literal, a column or None (unbounded)."""
    column = as_column(column)
    if low is None and high is None:
        return column
    if low is None or high is None:
        return when(column <= high if low is None else column >= low, column)
    return when(column.between(low, high), column)


def null_non_positive(column: ColumnOrName) -> Column:
    """Replace zero and negative values with null."""
    column = as_column(column)
    return when(column > 0, column)


def add_known(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Add two values, ignoring nulls. Return null if both are null."""
    return coalesce(as_column(first) + as_column(second), first, second)


def is_close(actual: ColumnOrName, expected: ColumnOrName) -> Column:
    """Check whether `actual` equals `expected` within a tolerance that allows for rounding in reported totals."""
    return F.abs(
        as_column(actual) - as_column(expected)
    ) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)

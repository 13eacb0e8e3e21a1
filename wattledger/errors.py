"""Exception and assertion helpers for data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide

MAX_ERROR_EXAMPLES = 5


class DataCheckError(Exception):
    """Raised when a data quality check fails."""


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise `DataCheckError` with sample rows if `invalid_df` is not empty."""
    examples = invalid_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def require_max_failure_rate(
    df: DataFrame,
    is_invalid: Column,
    max_rate: float,
    message: str,
    by: tuple[str, ...] = (),
) -> None:
    """Raise `DataCheckError` if the failure rate exceeds `max_rate`, overall or in any `by` group."""
    rates_df = df.groupBy(*by).agg(
        try_divide(count_if(is_invalid), count("*")).alias("failing_share")
    )
    require_empty(
        rates_df.filter(col("failing_share") > max_rate),
        f"{message} (limit {max_rate:.1%})",
    )

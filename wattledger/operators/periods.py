"""Resampling, date range filtering and gap filling for tables with a `report_date` column."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    trunc,
)

from wattledger.functions import named
from wattledger.operators.joins import period_join

FREQUENCIES = ("raw", "monthly", "annual")


@dataclass(frozen=True)
class Period:
    """A reporting frequency and an optional inclusive date range."""

    frequency: str = "monthly"
    start: datetime.date | str | None = None
    end: datetime.date | str | None = None

    def __post_init__(self):
        if self.frequency not in FREQUENCIES:
            raise ValueError(
                f"Frequency must be one of {FREQUENCIES}, not {self.frequency!r}"
            )
        bounds = [
            datetime.date.fromisoformat(str(bound))
            for bound in (self.start, self.end)
            if bound
        ]
        if bounds != sorted(bounds):
            raise ValueError(
                f"The range starts on {self.start}, after its end on {self.end}"
            )

    @property
    def months(self) -> int:
        return 12 if self.frequency == "annual" else 1

    def clip(self, df: DataFrame) -> DataFrame:
        """Filter rows to the date range by `report_date`, or by `report_year` for annual tables."""
        for bound, comparison in ((self.start, ">="), (self.end, "<=")):
            if bound and "report_date" in df.columns:
                df = df.filter(f"report_date {comparison} DATE '{bound}'")
            elif bound:
                df = df.filter(f"report_year {comparison} year(DATE '{bound}')")
        return df

    def hours(self) -> Column:
        """Return the calendar hours in each row's period, counting only months within the date range."""
        start_date = col("report_date")
        end_date = add_months("report_date", self.months)
        if self.start:
            start_date = greatest(
                start_date, expr(f"last_day(DATE '{self.start}' - 1) + 1")
            )
        if self.end:
            end_date = least(end_date, expr(f"last_day(DATE '{self.end}') + 1"))
        return datediff(end_date, start_date) * 24

    def resample(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column | str
    ) -> DataFrame:
        """Filter to the date range and aggregate by key and period."""
        period = (
            trunc("report_date", "year").alias("report_date")
            if self.months == 12
            else "report_date"
        )
        return self.clip(df).groupBy(*keys, period).agg(*named(**aggregates))

    def totals(
        self, monthly_df: DataFrame, keys: Sequence[str], *measures: str
    ) -> DataFrame:
        """Roll up a table with one row per key and month to this frequency. Sums ignore nulls."""
        if self.months == 1:
            return self.clip(monthly_df).select(*keys, "report_date", *measures)
        return self.resample(
            monthly_df, keys, **{measure: f"sum({measure})" for measure in measures}
        )

    def spread(self, annual_df: DataFrame) -> DataFrame:
        """Explode each annual row into one row per period of its year within the date range."""
        starts = f"sequence(make_date(report_year, 1, 1), make_date(report_year, 12, 1), INTERVAL {self.months} MONTH)"
        exploded_df = self.clip(annual_df).withColumn(
            "report_date", explode(expr(starts))
        )
        return self.clip(exploded_df) if self.months == 1 else exploded_df


def expand_timeseries(
    df: DataFrame,
    keys: Sequence[str],
    step: str = "month",
    through: str = "year",
    date_col: str = "report_date",
) -> DataFrame:
    """Forward-fill entire rows at `step` intervals until the key's next report.

    The last report is filled to the end of its `year`, `month` or `day`, as set by `through`.
    """
    period_ends = {
        "year": f"make_date(year({date_col}), 12, 31)",
        "month": f"last_day({date_col})",
        "day": date_col,
    }
    if step not in period_ends or through not in period_ends:
        raise ValueError(f"Steps and ends are one of {list(period_ends)}")
    next_report = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    intervals_df = df.withColumn(
        "_until", coalesce(date_sub(next_report, 1), expr(period_ends[through]))
    )
    dates = expr(
        f"IF({date_col} <= _until, sequence({date_col}, _until, INTERVAL 1 {step}), NULL)"
    )
    return intervals_df.withColumn(date_col, explode(dates)).drop("_until")


def period_join_filled(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grain: str = "year",
    how: str = "inner",
    step: str = "month",
) -> DataFrame:
    """Join across frequencies and forward-fill date gaps per key. `source_date` is the original row's date."""
    joined_df = period_join(left, right, keys, grain, how).withColumn(
        "source_date", col("report_date")
    )
    return expand_timeseries(joined_df, keys, step)

"""Allocate totals across months, group members and owners while preserving their sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
    year,
    zeroifnull,
)

from wattledger.functions import ColumnOrName, as_column


def distribute_annual_to_months(
    monthly_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Distribute an annual value evenly over twelve months if it was reported entirely in January or December.

    The other eleven months must be null or zero. Adds a `was_spread` column.
    """
    year_window = Window.partitionBy(*keys, year("report_date"))
    has_value = col(column) != 0
    month = F.max(when(has_value, F.month("report_date"))).over(year_window)
    is_annual = (
        (count("*").over(year_window) == 12)
        & (count_if(has_value).over(year_window) == 1)
        & month.isin(1, 12)
    )
    monthly_value = when(is_annual, F.sum(column).over(year_window) / 12).otherwise(
        col(column)
    )
    return monthly_df.withColumns({column: monthly_value, "was_spread": is_annual})


def share_by_weight(
    weight: ColumnOrName, total_weight: ColumnOrName, equal_share: ColumnOrName
) -> Column:
    """Return `weight / total_weight`, or `equal_share` if the total is null or zero. Null weights count as zero."""
    return coalesce(try_divide(zeroifnull(weight), total_weight), equal_share)


class ReportedShareAllocator:
    """Allocate a group's authoritative total to its members based on their reported values.

    `group_values` defines the group-level aggregates. Once those and the total are joined to each
    member, the other methods are row-level expressions. Non-reporting members are allocated by `weight`.
    """

    def __init__(self, reported_column: str, weight: str):
        self._report = reported_column
        self._weight = weight

    def _stat(self, name: str) -> Column:
        return col(f"_{self._report}_{name}")

    def group_values(self) -> dict[str, str]:
        agg_exprs = {
            "members": "count(*)",
            "silent": f"count_if({self._report} IS NULL)",
            "sum": f"sum({self._report})",
            "max": f"max({self._report})",
            "members_weight": f"sum({self._weight})",
            "silent_weight": f"sum(IF({self._report} IS NULL, {self._weight}, NULL))",
        }
        return {f"_{self._report}_{name}": expr for name, expr in agg_exprs.items()}

    def _by_weight(self, subset: str) -> Column:
        return share_by_weight(
            self._weight,
            self._stat(f"{subset}_weight"),
            try_divide(lit(1), self._stat(subset)),
        )

    def exact_part(self, total: ColumnOrName) -> Column:
        """Return the amount allocated to the member. Allocations always sum to the total.

        Reported values are scaled to the total if all members report, or if any one value is at least the
        total. Otherwise they are unchanged, and non-reporting members split the remainder, even if negative.
        """
        total = as_column(total)
        reported_sum = self._stat("sum")
        should_scale = (self._stat("silent") == 0) | (self._stat("max") >= total)
        weighted_amount = total * self._by_weight("members")
        return (
            when(total.isNull() | reported_sum.isNull(), weighted_amount)
            .when(
                should_scale,
                coalesce(
                    try_divide(total * zeroifnull(self._report), reported_sum),
                    weighted_amount,
                ),
            )
            .otherwise(
                coalesce(
                    self._report, (total - reported_sum) * self._by_weight("silent")
                )
            )
        )

    def floored_share(self, total: ColumnOrName) -> Column:
        """Return the member's fraction of the total, for quantities that cannot be negative.

        Partial reports are kept even if they exceed the total; only then do shares sum to more than 1.
        """
        total = as_column(total)
        reported_sum = self._stat("sum")
        is_partial = (
            (self._stat("silent") > 0) & reported_sum.isNotNull() & (total != 0)
        )
        remainder = greatest(1 - try_divide(reported_sum, total), lit(0.0))
        return (
            when(
                (self._stat("silent") == 0) & (reported_sum != 0),
                try_divide(self._report, reported_sum),
            )
            .when(
                is_partial,
                coalesce(
                    try_divide(self._report, total),
                    remainder * self._by_weight("silent"),
                ),
            )
            .otherwise(self._by_weight("members"))
        )


def scale_to_owners(ownership_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Expand each row into an `owned` row, with measures scaled by `fraction_owned`, and an unscaled `total` row."""
    stack_expr = (
        "stack(2, 'owned', fraction_owned, 'total', 1D) AS (ownership_type, _fraction)"
    )
    scaled_measures = {
        measure: F.expr(f"{measure} * _fraction") for measure in measures
    }
    stacked_df = ownership_df.selectExpr("*", stack_expr).withColumns(scaled_measures)
    return stacked_df.drop("fraction_owned").withColumnRenamed(
        "_fraction", "fraction_owned"
    )

"""Reshaping between wide and long formats. Only pivots trigger a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    expr,
    isnotnull,
    lit,
    when,
)

from wattledger.functions import ColumnOrName, as_column
from wattledger.functions.dates import MONTH_NAMES


def _unpivot(
    df: DataFrame,
    label_col: str,
    labels: Mapping[str, str],
    measures: Sequence[str],
    template: str,
) -> DataFrame:
    """Unpivot to one row per label. `labels` maps each label in the column names to a SQL literal for `label_col`."""
    dtypes = dict(df.dtypes)
    source_cols = {
        (label, measure): template.format(label=label, measure=measure)
        for label in labels
        for measure in measures
    }
    stack_args = []
    for label, literal in labels.items():
        measure_cols = (source_cols[label, measure] for measure in measures)
        stack_args += [
            literal,
            *(
                "NULL" if dtypes.get(col, "void") == "void" else f"`{col}`"
                for col in measure_cols
            ),
        ]
    id_cols = [f"`{col}`" for col in dtypes if col not in source_cols.values()]
    return df.selectExpr(
        *id_cols,
        f"stack({len(labels)}, {', '.join(stack_args)}) AS ({', '.join([label_col, *measures])})",
    )


def unpivot_months(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot `<measure>_<month name>` columns to one row per month, deriving `report_date` from `report_year`."""
    suffixes = tuple(f"_{month}" for month in MONTH_NAMES)
    unused_cols = [
        name
        for name in df.columns
        if name.endswith(suffixes) and name.rsplit("_", 1)[0] not in measures
    ]
    month_numbers = {
        month: str(number) for number, month in enumerate(MONTH_NAMES, start=1)
    }
    monthly_df = _unpivot(
        df.drop(*unused_cols), "_month", month_numbers, measures, "{measure}_{label}"
    )
    return monthly_df.withColumn(
        "report_date", expr("make_date(report_year, _month, 1)")
    ).drop("_month")


def unpivot_classes(
    df: DataFrame, label_col: str, classes: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot `<class>_<measure>` columns to one row per class, with the class name in `label_col`.

    Missing source columns yield null and other columns pass through, so calls can be chained.
    """
    return _unpivot(
        df,
        label_col,
        {label: f"'{label}'" for label in classes},
        measures,
        "{label}_{measure}",
    )


def unpivot_hours(df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot columns `hour01` through `hour24` to rows with `hour` from 0 to 23."""
    return _unpivot(
        df,
        "hour",
        {f"hour{hour + 1:02d}": str(hour) for hour in range(24)},
        [value_col],
        "{label}",
    )


def slots_to_array(
    slot_cols: Sequence[str], code_expansions: Mapping[str, Sequence[str]] | None = None
) -> Column:
    """Combine numbered columns into an array of distinct non-null codes, expanding group codes to their members."""

    def expand_codes(slot_col: str) -> Column:
        codes = array(slot_col)
        for group_code, member_codes in (code_expansions or {}).items():
            codes = when(
                F.col(slot_col) == group_code, lit(list(member_codes))
            ).otherwise(codes)
        return codes

    return array_distinct(array_compact(concat(*map(expand_codes, slot_cols))))


def pivot_max(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    pivot_col: str,
    value_col: ColumnOrName,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot the listed values of `pivot_col` into columns, resolving duplicates with the maximum value."""
    values_df = df.filter(F.col(pivot_col).isNotNull()).withColumn(
        "_value", as_column(value_col)
    )
    return values_df.groupBy(*keys).agg(
        *(
            expr(f"max(_value) FILTER (WHERE {pivot_col} = '{value}') AS `{value}`")
            for value in pivot_values
        )
    )


def coalesce_dimensions(
    df: DataFrame, dimensions: Mapping[str, str], label_col: str, value_col: str
) -> DataFrame:
    """Coalesce mutually exclusive dimension columns into a label column and a value column.

    `label_col` holds the label of the non-null dimension and `value_col` holds its value; both default to `total`.
    `axes_set` counts the non-null dimensions so that callers can reject rows with more than one.
    """
    labels = [when(isnotnull(column), label) for label, column in dimensions.items()]
    return df.withColumns(
        {
            label_col: coalesce(*labels, lit("total")),
            value_col: coalesce(*dimensions.values(), lit("total")),
            "axes_set": expr(
                " + ".join(
                    f"int(`{column}` IS NOT NULL)" for column in dimensions.values()
                )
            ),
        }
    )

"""Data quality checks. Each returns its results as a DataFrame; `require_passed` raises on failed results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lag,
    length,
    lit,
    size,
    struct,
    try_divide,
    when,
    year,
)

from wattledger.errors import require_empty
from wattledger.functions import ColumnOrName, as_column, named
from wattledger.functions.aggregates import sum_or_zero, has_multiple_values
from wattledger.functions.numbers import number
from wattledger.operators.cleaning import normalize_nulls, null_missing
from wattledger.operators.joins import stack
from wattledger.operators.quantiles import weighted_quantiles
from wattledger.schema import Field, TableSpec

SPARSE_ROW_THRESHOLD = 0.9


def require_passed(results: DataFrame, message: str) -> None:
    """Raise if `passed` is false for any check result."""
    require_empty(results.filter("NOT passed"), message)


def key_summary(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Return a one-row summary of null keys, duplicate keys, and keys with conflicting values in `value`."""
    key_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in key)
    key_counts = (
        df.groupBy(*key)
        .agg(*named(_rows="count(*)", _conflict=has_multiple_values(value)))
        .selectExpr("*", f"{key_not_null} AS _ok")
    )
    summary = key_counts.agg(
        *named(
            row_count="coalesce(sum(_rows), 0)",
            null_key_rows="coalesce(sum(_rows) FILTER (WHERE NOT _ok), 0)",
            repeated_keys="count_if(_ok AND _rows > 1)",
            surplus_rows="coalesce(sum(_rows - 1) FILTER (WHERE _ok), 0)",
            conflicting_keys="count_if(_ok AND _conflict)",
        )
    )
    return summary.withColumn("passed", expr("null_key_rows = 0 AND repeated_keys = 0"))


def _row_violations(field: Field) -> Iterator[tuple[str, Column]]:
    value = col(field.name)
    if field.required:
        yield "required", value.isNull()
    if field.numeric:
        yield "type", value.isNotNull() & number(value).isNull()
    if field.max_length is not None:
        yield "length", length(value) > field.max_length
    if field.bounds:
        yield "range", ~value.between(*field.bounds)
    if field.pattern:
        yield "pattern", ~value.rlike(rf"^(?:{field.pattern})\z")
    if field.allowed:
        yield "enum", ~value.isin(*field.allowed)


def count_constraint_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Count the rows that violate each constraint in a table spec. All checks except `unique` share one scan."""

    def result_struct(column: str, constraint: str, violations: Column) -> Column:
        return struct(
            *named(
                column_name=lit(column),
                constraint_name=lit(constraint),
                violations=violations,
            )
        )

    values = null_missing(
        df.select(*dict.fromkeys(field.name for field in table.fields))
    )
    row_checks = [
        result_struct(field.name, constraint, count_if(is_violation))
        for field in table.fields
        for constraint, is_violation in _row_violations(field)
    ]
    counts = [values.agg(array(*row_checks).alias("findings"))] if row_checks else []
    for field in table.fields:
        if field.unique:
            duplicate_counts = (
                values.dropna(subset=[field.name])
                .groupBy(field.name)
                .agg(expr("count(*) - 1 AS _surplus"))
            )
            unique_check = result_struct(field.name, "unique", sum_or_zero("_surplus"))
            counts.append(duplicate_counts.agg(array(unique_check).alias("findings")))
    return (
        stack(counts)
        .select(inline("findings"))
        .withColumn("passed", col("violations") == 0)
    )


@dataclass(frozen=True)
class ForeignKeyRule:
    """A foreign key to `parent` that applies to every table with these columns, except those in `exempt`."""

    kind: str
    columns: Sequence[str]
    parent: str
    exempt: Sequence[str] = ()


def find_orphan_keys(
    tables: Mapping[str, DataFrame], rules: Sequence[ForeignKeyRule]
) -> DataFrame:
    """Find fully non-null foreign keys with no parent row: `child_table`, `key_kind`, `orphan_key`, `row_count`.

    Each table is read once for all of its keys. Rules whose parent is not in `tables` are skipped.
    """
    rules = [rule for rule in rules if rule.parent in tables]

    def extract_keys(
        predicate: Callable[[str, ForeignKeyRule], bool],
    ) -> list[DataFrame]:
        key_dfs = []
        for name, table in tables.items():
            table_rules = [
                rule
                for rule in rules
                if predicate(name, rule) and set(rule.columns) <= set(table.columns)
            ]
            stack_args = [
                f"'{rule.kind}', array({', '.join(f'string({c})' for c in rule.columns)})"
                for rule in table_rules
            ]
            if stack_args:
                stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key_kind, parts)"
                key_dfs.append(table.selectExpr(f"'{name}' AS child_table", stack_expr))
        return key_dfs

    child_key_dfs = extract_keys(
        lambda name, rule: name != rule.parent and name not in rule.exempt
    )
    if not child_key_dfs:
        schema = (
            "child_table string, key_kind string, orphan_key string, row_count bigint"
        )
        return next(iter(tables.values())).sparkSession.createDataFrame([], schema)
    parent_keys = (
        stack(extract_keys(lambda name, rule: name == rule.parent))
        .drop("child_table")
        .distinct()
    )
    child_counts = (
        stack(child_key_dfs)
        .groupBy("child_table", "key_kind", "parts")
        .agg(F.count("*").alias("row_count"))
    )
    orphans = child_counts.join(parent_keys, ["key_kind", "parts"], "left_anti").filter(
        "size(array_compact(parts)) = size(parts)"
    )
    return orphans.select(
        "child_table",
        "key_kind",
        array_join("parts", "|").alias("orphan_key"),
        "row_count",
    )


def profile_missing_data(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count missing values by group and column, and the `sparse_rows` with over 90% of `columns` missing."""
    dtypes = dict(df.dtypes)
    null_flags = df.select(
        *by,
        *(
            normalize_nulls(name, dtypes[name]).isNull().cast("int").alias(name)
            for name in columns
        ),
    )
    map_args = ", ".join(f"'{name}', coalesce(sum(`{name}`), 0)" for name in columns)
    is_sparse = sum(map(col, columns)) / len(columns) > SPARSE_ROW_THRESHOLD
    agg_exprs = named(
        row_count="count(*)",
        sparse_rows=count_if(is_sparse),
        _missing=f"map({map_args})",
    )
    counts = null_flags.groupBy(*by).agg(*agg_exprs)
    profile = counts.selectExpr(
        *by,
        "row_count",
        "sparse_rows",
        "explode(_missing) AS (column_name, missing_count)",
    )
    return profile.withColumn("all_missing", expr("missing_count = row_count"))


def check_row_counts(
    profile: DataFrame,
    period: str,
    tolerance: float,
    expected: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add `row_count_ok` to a profile: whether a period is within `tolerance` of its expected row count.

    Periods missing from `expected` are compared with the previous period.
    """
    expected_count = lag("row_count").over(
        Window.partitionBy("column_name").orderBy(period)
    )
    for period_value, count in (expected or {}).items():
        expected_count = when(col(period) == period_value, count).otherwise(
            expected_count
        )
    # Use decimal arithmetic so that floating-point error cannot reject a count exactly on a bound.
    factor = lit(1 + tolerance).cast("decimal(12, 6)")
    in_range = (col("row_count") * factor >= expected_count) & (
        col("row_count") <= expected_count * factor
    )
    return profile.withColumn("row_count_ok", in_range)


def check_calendar_coverage(
    df: DataFrame, keys: Sequence[str], day: ColumnOrName
) -> DataFrame:
    """Check that each key has exactly one row for every day of each of its `report_year`s."""
    day = as_column(day)
    daily_counts = df.groupBy(
        *keys, "report_year", when(year(day) == col("report_year"), day).alias("_day")
    ).count()
    yearly_coverage = daily_counts.groupBy(*keys, "report_year").agg(
        *named(
            bad_rows="coalesce(sum(count) FILTER (WHERE _day IS NULL), 0)",
            days_reported="count(_day)",
            days_repeated="count_if(_day IS NOT NULL AND count > 1)",
            _absent="""array_except(
                sequence(make_date(report_year, 1, 1), make_date(report_year, 12, 31)), collect_list(_day))""",
        )
    )
    return yearly_coverage.withColumns(
        {
            "days_missing": size("_absent").cast("bigint"),
            "first_missing": array_min("_absent"),
            "passed": expr("bad_rows + days_repeated + size(_absent) = 0"),
        }
    ).drop("_absent")


def check_frequency_ratio(coarse: DataFrame, fine: DataFrame, ratio: int) -> DataFrame:
    """Check that `fine` has `ratio` times as many distinct report dates as `coarse`, for each year in `coarse`."""

    def count_dates_by_year(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(year("report_date").alias("report_year")).agg(
            count_distinct("report_date").alias(name)
        )

    counts = count_dates_by_year(coarse, "coarse_dates").join(
        count_dates_by_year(fine, "fine_dates"), "report_year", "left"
    )
    return counts.fillna({"fine_dates": 0}).withColumn(
        "passed", col("fine_dates") == col("coarse_dates") * ratio
    )


@dataclass(frozen=True)
class QuantileExpectation:
    """Expected bounds for one weighted percentile of a group."""

    group: str
    percentile: int
    low: float | None = None
    high: float | None = None


def quantile_bounds(
    df: DataFrame,
    group: str,
    value: str,
    weight: str,
    expectations: Sequence[QuantileExpectation],
) -> DataFrame:
    """Return `quantile_value` and `passed` for each expectation; both are null if its group has no data."""
    bound_structs = [
        struct(
            lit(expectation.group).alias(group),
            lit(expectation.percentile).alias("percentile"),
            lit(
                float("-inf") if expectation.low is None else float(expectation.low)
            ).alias("low"),
            lit(
                float("inf") if expectation.high is None else float(expectation.high)
            ).alias("high"),
        )
        for expectation in expectations
    ]
    bounds = df.sparkSession.range(0, 1, numPartitions=1).select(
        inline(array(*bound_structs))
    )
    filtered = df.filter(
        col(group).isin(sorted({expectation.group for expectation in expectations}))
    )
    quantiles = weighted_quantiles(
        filtered,
        [group],
        value,
        weight,
        sorted({expectation.percentile for expectation in expectations}),
    )
    results = bounds.join(quantiles, [group, "percentile"], "left")
    return results.withColumn(
        "passed", expr("round(quantile_value, 6) BETWEEN low AND high")
    )


def yearly_quantile_ranges(
    history: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return each quantile of `current` as `test_value`, with its `yearly_min` and `yearly_max` in `history`."""
    samples = stack(
        [
            history.select(
                *keys, value, weight, year("report_date").alias("_year")
            ).dropna(subset=["_year"]),
            current.select(*keys, value, weight),
        ]
    )
    return (
        weighted_quantiles(samples, [*keys, "_year"], value, weight, percentiles)
        .groupBy(*keys, "percentile")
        .agg(
            *named(
                yearly_min="min(quantile_value) FILTER (WHERE _year IS NOT NULL)",
                yearly_max="max(quantile_value) FILTER (WHERE _year IS NOT NULL)",
                test_value="max(quantile_value) FILTER (WHERE _year IS NULL)",
            )
        )
    )


def within_yearly_range(low: int | str, high: int | str) -> Column:
    """Check `yearly_quantile_ranges` bounds: the minimum for percentile `low`, the maximum for `high`, else both."""
    return expr(
        f"""(percentile = {high} OR round(test_value, 6) >= round(yearly_min, 6))
        AND (percentile = {low} OR round(test_value, 6) <= round(yearly_max, 6))"""
    )


def check_quantile_drift(
    history: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: tuple[int, int, int] = (5, 50, 95),
) -> DataFrame:
    """Check a low, a middle and a high quantile of `current` against their yearly range in `history`."""
    ranges = yearly_quantile_ranges(history, current, keys, value, weight, percentiles)
    return ranges.withColumn(
        "passed", within_yearly_range(percentiles[0], percentiles[-1])
    )


def compare_totals(
    reported: DataFrame,
    allocated: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the `reported` and `allocated` sums and the allocated-to-reported `ratio` per key and `measure`."""
    combined = stack(
        df.selectExpr(*keys, *measures, f"{df is allocated} AS _allocated")
        for df in (reported, allocated)
    )
    totals = combined.groupBy(*keys).agg(
        *(
            expr(
                f"coalesce(sum({measure}) FILTER (WHERE _allocated = {is_allocated}), 0) AS _{measure}_{is_allocated}"
            )
            for measure in measures
            for is_allocated in (False, True)
        )
    )
    stack_args = ", ".join(
        f"'{measure}', _{measure}_False, _{measure}_True" for measure in measures
    )
    unpivoted = totals.selectExpr(
        *keys, f"stack({len(measures)}, {stack_args}) AS (measure, reported, allocated)"
    )
    return unpivoted.withColumn("ratio", try_divide("allocated", "reported"))


def error_metrics(
    df: DataFrame, keys: Sequence[str], estimate: str, actual: str
) -> DataFrame:
    """Compute error metrics per key, using only rows that have both an estimate and an actual value."""
    errors = df.selectExpr(
        *keys, f"{estimate} - {actual} AS _error", f"{actual} AS _actual"
    ).dropna(subset=["_error"])
    return errors.groupBy(*keys).agg(
        *named(
            row_count="count(*)",
            mean_error="avg(_error)",
            mae="avg(abs(_error))",
            rmse="sqrt(avg(_error * _error))",
            mean_relative_error="avg(try_divide(_error, _actual))",
            mean_abs_relative_error="avg(abs(try_divide(_error, _actual)))",
        )
    )

"""Declarative table cleaning, specified as a list of DataFrame transformation steps.

Steps validate their parameters on construction, so an invalid specification fails before any data is read.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from wattledger.errors import require_empty
from wattledger.functions.numbers import (
    finite,
    json_number,
    null_out_of_range,
    whole_number,
)
from wattledger.functions.text import trimmed
from wattledger.functions.units import Unit, convert_units
from wattledger.operators.joins import attach
from wattledger.operators.period_keys import resolve_key_column
from wattledger.schema import TableSpec

type Step = Callable[[DataFrame], DataFrame]


def apply_transforms(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order. Any DataFrame-to-DataFrame function can be used alongside the built-in steps."""
    if not all(map(callable, steps)):
        raise TypeError("Every step must be callable")
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def _existing_columns(df: DataFrame, columns: Collection[str]) -> list[str]:
    return [column for column in df.columns if column in columns]


def _validate_column_names(columns) -> None:
    if isinstance(columns, str) or not all(
        isinstance(column, str) and column for column in columns
    ):
        raise ValueError(f"Expected a collection of column names, not {columns!r}")


@dataclass(frozen=True)
class MapColumns:
    """Apply a column function to each of the given columns, skipping any that are missing."""

    columns: Collection[str]
    function: Callable[[Column], Column]

    def __post_init__(self):
        _validate_column_names(self.columns)
        if not callable(self.function):
            raise TypeError(f"{self.function!r} is not a column function")

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                column: self.function(col(column))
                for column in _existing_columns(df, self.columns)
            }
        )


@dataclass(frozen=True)
class Bounds:
    """A column function that nulls values outside inclusive bounds."""

    low: float | None = None
    high: float | None = None

    def __post_init__(self):
        if self.low is not None and self.high is not None and not self.low <= self.high:
            raise ValueError(f"The bounds {self.low} and {self.high} are out of order")

    def __call__(self, column: Column) -> Column:
        return null_out_of_range(column, self.low, self.high)


@dataclass(frozen=True)
class ConvertUnits:
    """Convert the given columns to the target unit and update their suffixes, skipping missing columns."""

    columns: Collection[str]
    given: Unit
    wanted: Unit

    def __post_init__(self):
        _validate_column_names(self.columns)
        if misnamed := [
            column for column in self.columns if not column.endswith(self.given.suffix)
        ]:
            raise ValueError(
                f"The columns {misnamed} do not end in {self.given.suffix}"
            )

    def __call__(self, df: DataFrame) -> DataFrame:
        rename_map = {
            column: column.removesuffix(self.given.suffix) + self.wanted.suffix
            for column in self.columns
        }
        convert = MapColumns(
            self.columns, lambda column: convert_units(column, self.given, self.wanted)
        )
        return convert(df).withColumnsRenamed(rename_map)


@dataclass(frozen=True)
class DropInvalidRows:
    """Drop rows where every checked column holds one of the `invalid` values, which may include null.

    Select the columns to check with exactly one of `columns` (names to include), `all_but`
    (names to exclude) or `pattern` (a regex matched anywhere in the name).
    """

    invalid: Collection
    columns: Collection[str] | None = None
    all_but: Collection[str] | None = None
    pattern: str | None = None

    def __post_init__(self):
        if (
            sum(
                selector is not None
                for selector in (self.columns, self.all_but, self.pattern)
            )
            != 1
        ):
            raise ValueError(
                "Choose the columns by exactly one of columns, all_but and pattern"
            )
        if not self.invalid:
            raise ValueError("List at least one invalid value")
        _validate_column_names(self.columns or self.all_but or ())
        re.compile(self.pattern or "")

    def _judges(self, column: str) -> bool:
        if self.pattern is not None:
            return bool(re.search(self.pattern, column))
        return (
            column in self.columns
            if self.columns is not None
            else column not in self.all_but
        )

    def _is_valid(self, column: str, data_type: str) -> Column:
        is_string = data_type == "string"
        invalid_values = [
            value
            for value in self.invalid
            if value is not None and isinstance(value, str) == is_string
        ]
        return when(isnull(column), None not in self.invalid).otherwise(
            ~col(column).isin(invalid_values)
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        conditions = [
            self._is_valid(column, data_type)
            for column, data_type in df.dtypes
            if self._judges(column)
        ]
        if not conditions:
            raise ValueError(f"{self} judges none of the columns {df.columns}")
        return df.filter(reduce(or_, conditions))


@dataclass(frozen=True)
class NormalizeColumns:
    """Convert column names to snake_case, apply `rename` and drop columns matching the `drop` pattern.

    If `first` is set, those columns come first and the rest are sorted by name.
    """

    rename: Mapping[str, str] = field(default_factory=dict)
    drop: str | None = None
    first: Sequence[str] | None = None

    def __post_init__(self):
        if len(set(self.rename.values())) < len(self.rename):
            raise ValueError("Two columns cannot be given the same name")
        re.compile(self.drop or "")

    def __call__(self, df: DataFrame) -> DataFrame:
        snake_case_names = [
            re.sub(r"[^a-z0-9]+", "_", column.lower()).strip("_")
            for column in df.columns
        ]
        names = [self.rename.get(name, name) for name in snake_case_names]
        output_columns = [
            name for name in names if not (self.drop and re.search(self.drop, name))
        ]
        if self.first is not None:
            output_columns = [
                *self.first,
                *sorted(set(output_columns) - set(self.first)),
            ]
        return df.toDF(*names).select(*output_columns)


def normalize_nulls(column: str, data_type: str) -> Column:
    """Convert all representations of a missing value to null. Strings are also trimmed."""
    return {"string": trimmed, "double": finite, "float": finite}.get(data_type, col)(
        column
    )


def null_missing(df: DataFrame) -> DataFrame:
    """Apply `normalize_nulls` to every column."""
    return df.select(
        *(
            normalize_nulls(column, data_type).alias(column)
            for column, data_type in df.dtypes
        )
    )


def conform_schema(
    df: DataFrame, table: TableSpec, *, also: Sequence[str] = ()
) -> DataFrame:
    """Conform a DataFrame to the table's schema, passing the `also` columns through unchanged.

    Missing, unparseable and disallowed values become null. A key named after a period is truncated to
    the start of that period, and derived from a finer-grained date if needed; see `period_keys`.
    """
    keys = {
        key: resolve_key_column(df, key, table.schema[key].dataType.simpleString())
        for key in table.key
    }
    df = df.withColumns(
        {key: value for key, value in keys.items() if value is not None}
    )
    source_types = dict(df.dtypes)
    allowed_values = {
        field_spec.name: field_spec.allowed
        for field_spec in table.fields
        if field_spec.allowed
    }
    parsers = {"bigint": whole_number, "int": whole_number, "double": json_number}
    columns = []
    for column in table.schema:
        target_type = column.dataType.simpleString()
        if column.name not in source_types:
            value = lit(None)
        elif source_types[column.name] == "string":
            value = parsers.get(target_type, trimmed)(column.name)
        else:
            value = normalize_nulls(column.name, source_types[column.name])
        if column.name in allowed_values:
            value = when(value.isin(*allowed_values[column.name]), value)
        columns.append(value.try_cast(column.dataType).alias(column.name))
    return df.select(*columns, *also)


def apply_patches(
    df: DataFrame, patches_df: DataFrame, keys: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """Overwrite values with patches joined on `keys`, including null values. Unmatched patches are ignored.

    If `unique` is set, raise an error when a patch matches more than one row.
    """
    require_empty(
        patches_df.groupBy(*keys).count().filter("count > 1"),
        "A row is patched more than once",
    )
    if unique:
        match_counts_df = attach(
            df.groupBy(*keys).count(), patches_df, keys, "left_semi"
        )
        require_empty(
            match_counts_df.filter("count > 1"), "A patch matches several rows"
        )
    columns = [column for column in patches_df.columns if column not in keys]
    joined_df = attach(
        df, patches_df.select(*keys, struct(*columns).alias("_patch")), keys
    )
    updates = {
        column: expr(f"IF(_patch IS NULL, `{column}`, _patch.`{column}`)")
        for column in columns
    }
    return joined_df.withColumns(updates).drop("_patch")


def apply_conditional_fixes(
    df: DataFrame, column: str, fixes: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Set a column to the value of the first matching `(condition, value)` pair, if any."""
    case_expr = col(column)
    for condition, value in reversed(fixes):
        case_expr = when(condition, value).otherwise(case_expr)
    return df.withColumn(column, case_expr)

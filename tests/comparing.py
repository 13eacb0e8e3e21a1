"""Helpers for comparing result tables, ignoring row order and floating-point rounding errors."""

from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.catalog import expected_sql
from wattledger.sources.raw import RAW_SCHEMAS


def open_duckdb(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection


def expected_rows(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    return connection.sql(expected_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, sort_keys: Sequence[str] = ()
) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    sort_order = [(column, "ascending") for column in sort_keys or actual.column_names]
    actual, expected = (
        table.cast(schema).sort_by(sort_order) for table in (actual, expected)
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-7, equal_nan=True
            )
            is_equal &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            is_equal = np.array(
                [True]
                if left.equals(right)
                else [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows: {actual.take(mismatches[:1]).to_pylist()}, "
            f"expected {expected.take(mismatches[:1]).to_pylist()}"
        )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in an edge list to the smallest node in its connected component."""
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

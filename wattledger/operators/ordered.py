"""Distributed prefix scans over ordered groups of any size, including a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wattledger.functions import ColumnOrName, as_column
from wattledger.operators.joins import attach
from wattledger.scratch import materialize


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    running: Mapping[str, ColumnOrName] | None = None,
    total: Mapping[str, ColumnOrName] | None = None,
    before: Mapping[str, ColumnOrName] | None = None,
    after: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Compute ordered window functions partitioned by `keys`, without shuffling a whole group to one task.

    Each mapping defines output columns: `running` is a cumulative sum including the current row, `total`
    is the group sum, and `before` and `after` are the nearest preceding and following non-null values.
    `order_by` must have no ties within a group.

    Rows are range-partitioned into blocks of about equal size. One window runs within each block, and a
    second one over a one-row summary of each block propagates values across blocks.
    """
    running, total, before, after = (
        dict(columns or {}) for columns in (running, total, before, after)
    )
    inputs = {
        name: as_column(value)
        for name, value in (running | total | before | after).items()
    }
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the blocks to keep them stable across both reads.
    blocks_df = materialize(
        sorted_df.withColumns(
            {
                **inputs,
                "_block": spark_partition_id(),
                "_row": monotonically_increasing_id(),
            }
        ),
        "ordered_blocks",
    )

    def get_nearest_non_null(asc_window, desc_window) -> dict[str, Column]:
        return {
            name: last(name, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            for names, window in ((before, asc_window), (after, desc_window))
            for name in names
        }

    summary_df = blocks_df.groupBy(*keys, "_block").agg(
        *(expr(f"sum({name}) AS {name}") for name in running | total),
        *(
            expr(f"max_by({name}, _row) FILTER (WHERE {name} IS NOT NULL) AS {name}")
            for name in before
        ),
        *(
            expr(f"min_by({name}, _row) FILTER (WHERE {name} IS NOT NULL) AS {name}")
            for name in after
        ),
    )
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_cols = {
        **{name: F.sum(name).over(preceding_blocks) for name in running},
        **{name: F.sum(name).over(group_window) for name in total},
        **get_nearest_non_null(
            group_window.orderBy("_block"), group_window.orderBy(desc("_block"))
        ),
    }
    carry_df = summary_df.select(
        *keys,
        "_block",
        *(col.alias(f"_carried_{name}") for name, col in carry_cols.items()),
    )

    block_window = Window.partitionBy(*keys, "_block")
    cumulative_window = block_window.orderBy("_row").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_cols = {
        **{name: F.sum(name).over(cumulative_window) for name in running},
        **get_nearest_non_null(
            block_window.orderBy("_row"), block_window.orderBy(desc("_row"))
        ),
    }
    output_cols = {
        **{
            name: expr(f"coalesce({name} + _carried_{name}, {name}, _carried_{name})")
            for name in running
        },
        **{name: F.col(f"_carried_{name}") for name in total},
        **{name: coalesce(name, f"_carried_{name}") for name in before | after},
    }
    joined_df = attach(blocks_df.withColumns(local_cols), carry_df, [*keys, "_block"])
    return joined_df.withColumns(output_cols).drop(
        "_block", "_row", *(f"_carried_{name}" for name in carry_cols)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1. With no keys, number the whole table."""
    return prefix_scan(df, keys, order_by, running={output_col: lit(1)})


def run_length_encode(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of equal values, including nulls, with its `run_start` and `run_length`."""
    value = struct(value_col)
    numbered_df = prefix_scan(
        df.select(*keys, order_col, value_col),
        keys,
        [order_col],
        running={"_position": lit(1)},
        total={"_rows": lit(1)},
        before={"_previous": value},
    )
    run_starts_df = numbered_df.filter(~F.col("_previous").eqNullSafe(value))
    runs_df = prefix_scan(
        run_starts_df, keys, [order_col], after={"_next": "_position"}
    )
    return runs_df.selectExpr(
        *keys,
        value_col,
        f"{order_col} AS run_start",
        "coalesce(_next, _rows + 1) - _position AS run_length",
    )

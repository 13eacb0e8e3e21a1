"""Deterministically shuffle rows into shards, computing each row's position from its row number alone."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from wattledger.llm.arrays import splitmix64_mix, lengths_to_offsets
from wattledger.llm.documents import unique_column_name
from wattledger.llm.execution import shuffles_released, store

FEISTEL_ROUNDS = 6
# `monotonically_increasing_id` stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of `range(size)` (Black and Rogaway, 2002).

    A Feistel network permutes the range up to the next power of four. Out-of-range results are permuted
    again until they are in range (cycle walking), which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def numbers(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return splitmix64_mix(
            splitmix64_mix(np.array([self.seed % 2**64], np.uint64))
            + np.arange(FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def _walk(
        self, values: Sequence[int] | np.ndarray, round_keys: np.ndarray
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        low_mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while pending.size:
            left = values[pending] >> half_bits
            right = values[pending] & low_mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64_mix(right ^ key) & low_mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add zero-based `row_number`, `shard` and `slot` columns.

    Rows are numbered by the `order` columns, with nulls last and ties broken by a row hash, so the
    result does not depend on the input partitioning. A row's shuffled position is
    `FeistelPermutation(rows, seed).positions(row_number)`, which equals `slot * num_shards + shard`. Shard
    sizes therefore differ by at most one row, and slots are consecutive. Duplicate rows each get
    their own slot, and null or long texts pass through unchanged.

    Row numbering uses a range-partitioned sort. Only per-partition row counts are collected to the driver.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    data_cols = [f"column_{i}" for i in range(len(df.columns))]
    key_cols = [f"key_{i}" for i in range(len(order))]
    row_hash = xxhash64(
        *(
            part
            for name in data_cols
            for part in (isnull(name), col(name).cast("string"))
        )
    )
    keyed_df = df.select("*", *order).toDF(*data_cols, *key_cols)
    # Salt with the source partition id so a heavily duplicated row can spread across partitions.
    keyed_df = keyed_df.withColumns(
        {"content": row_hash, "origin": spark_partition_id()}
    )
    sort_cols = [*map(asc_nulls_last, key_cols), "content", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = store(
        sorted_df.select(*data_cols, monotonically_increasing_id().alias("address")),
        "numbered_rows",
    )

    row_counts = dict(
        indexed_df.groupBy(shiftright("address", _ROW_OFFSET_BITS)).count().collect()
    )
    partition_offsets = lengths_to_offsets(
        np.array([row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)])
    )
    permutation = FeistelPermutation(int(partition_offsets[-1]), seed)

    @arrow_udf("number long, position long")
    def compute_positions(row_ids: pa.Array) -> pa.Array:
        partition_ids, row_offsets = np.divmod(row_ids.to_numpy(), 2**_ROW_OFFSET_BITS)
        row_numbers = partition_offsets[partition_ids] + row_offsets
        return pa.StructArray.from_arrays(
            [row_numbers, permutation.positions(row_numbers)], ["number", "position"]
        )

    temp_col = unique_column_name(df, "shuffled")
    positioned_df = indexed_df.select(*data_cols, compute_positions("address")).toDF(
        *df.columns, temp_col
    )
    shard_cols = {
        "row_number": expr(f"{temp_col}.number"),
        "shard": expr(f"int({temp_col}.position % {num_shards})"),
        "slot": expr(f"{temp_col}.position div {num_shards}"),
    }
    return positioned_df.withColumns(shard_cols).drop(temp_col)


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 20_000
) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet, and return a DataFrame that reads it.

    The file under `shard=S/shard_file=K` holds the slots of shard S in order, starting at `K * rows_per_file`,
    so a training run can resume at any slot. No task holds more than one file's rows of a shard at once.
    Like `shard` and `slot`, `shard_file` is an output column and overwrites any existing column of that name.
    """
    output_df = sharded_df.withColumn("shard_file", expr(f"slot div {rows_per_file}"))
    sorted_df = output_df.repartition("shard", "shard_file").sortWithinPartitions(
        "shard", "shard_file", "slot"
    )
    with shuffles_released(sharded_df.sparkSession):
        sorted_df.write.partitionBy("shard", "shard_file").parquet(
            path, compression="zstd"
        )
    return sharded_df.sparkSession.read.schema(output_df.schema).parquet(path)

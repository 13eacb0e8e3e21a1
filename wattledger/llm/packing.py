"""Pack integer records into blocks to avoid shuffling one Spark row per token.

Each block is one row: the destination `shard`, a `part` tag for its source or type, the record count,
and the columns as variable-length encoded `planes`. Packing and unpacking are vectorized over a whole
batch, so their cost does not depend on how small the blocks are.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    run_starts,
)

BLOCK_SCHEMA = "shard long, part long, size long, planes array<binary>"
# The first plane holds an integer's lowest bits. An entry's top bit marks a continuation in the next plane.
PLANE_DTYPES = (np.uint8, np.uint8, np.uint8, np.uint32, np.uint16)


def packed(
    columns: Sequence[np.ndarray], shard: np.ndarray | int, part: int = 0
) -> pa.RecordBatch:
    """Partition records into one block per shard, preserving their order within each block.

    The first column is delta- and zigzag-encoded, so it compresses well when sorted.
    """
    sort_order = shard_sort_order(shard) if np.ndim(shard) else slice(None)
    shards = np.broadcast_to(shard, len(columns[0]))[sort_order]
    starts = run_starts(shards)
    offsets = np.append(starts, len(shards))
    first_column, *other_columns = (column[sort_order] for column in columns)
    deltas = np.diff(first_column, prepend=0)
    deltas[starts] = first_column[starts]
    blocks = {
        "shard": shards[starts].astype(np.int64),
        "part": np.full(len(starts), part),
        "size": np.diff(offsets),
        "planes": to_planes([(deltas << 1) ^ (deltas >> 63), *other_columns], offsets),
    }
    return pa.record_batch(blocks)


def shard_sort_order(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by shard, matching the order used by `packed`."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def unpack_blocks(blocks: pa.Table | pa.RecordBatch, n_columns: int) -> np.ndarray:
    """Decode blocks into an array of shape `(n_columns, n_records)`, preserving record order."""
    sizes = blocks["size"].to_numpy()
    records = from_planes(
        pa.chunked_array(blocks["planes"]).combine_chunks(), n_columns
    )
    prefix_sums = np.cumsum(
        (records[0].view(np.uint64) >> 1).view(np.int64) ^ -(records[0] & 1)
    )
    records[0] = prefix_sums - np.repeat(
        np.append(0, prefix_sums)[lengths_to_offsets(sizes)[:-1]], sizes
    )
    return records


def to_planes(columns: Sequence[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Encode 64-bit integer columns as one list of binary planes per block, with blocks delimited by `offsets`."""
    planes = []
    for column in columns:
        remaining = column.view(np.uint64)
        plane_offsets = offsets
        for dtype in PLANE_DTYPES:
            bits = np.iinfo(dtype).bits - 1
            has_more = remaining >= 2**bits
            planes.append(
                to_binary_array(
                    remaining.astype(dtype) | (has_more.astype(dtype) * dtype(2**bits)),
                    plane_offsets,
                )
            )
            continued_indices = np.flatnonzero(has_more)
            remaining = remaining[continued_indices] >> bits
            plane_offsets = np.searchsorted(continued_indices, plane_offsets)
    by_plane = pa.concat_arrays(planes)
    by_block = by_plane.take(
        np.arange(len(by_plane)).reshape(len(planes), -1).T.ravel()
    )
    return pa.ListArray.from_arrays(np.arange(len(offsets)) * len(planes), by_block)


def from_planes(plane_lists: pa.Array, n_columns: int) -> np.ndarray:
    """Decode the output of `to_planes` back into `n_columns` integer columns."""
    planes, columns = plane_lists.flatten(), []
    for column_index in range(n_columns):
        values = np.empty(0, np.int64)
        for plane_index, dtype in reversed(
            list(enumerate(PLANE_DTYPES, column_index * len(PLANE_DTYPES)))
        ):
            data, _ = from_binary_array(
                planes.take(
                    np.arange(plane_index, len(planes), n_columns * len(PLANE_DTYPES))
                ),
                dtype,
            )
            bits = np.iinfo(dtype).bits - 1
            high_bits = values << bits
            values = np.zeros(len(data), np.int64)
            values[np.flatnonzero(data >= 2**bits)] = high_bits
            values |= data & (2**bits - 1)
        columns.append(values)
    return np.stack(columns)

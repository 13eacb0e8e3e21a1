from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies

from tests.llm.corpora import collect_and_check_passthrough, edge_case_rows
from wattledger.llm.sharding import FeistelPermutation, assign_shards, write_shards

ROWS = [
    *((n, f"text {n}") for n in range(200)),
    *[(5, "a tie")] * 120,
    *edge_case_rows(),
]


@given(strategies.integers(0, 3000), strategies.integers())
def test_permutation_is_invertible_for_any_size(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.positions(np.arange(size))
    assert (
        sorted(positions) == list(permutation.numbers(positions)) == list(range(size))
    )


def reference_shuffle_position(index: int, size: int, seed: int) -> int:
    """Permute one index in pure Python by cycle-walking a six-round Feistel network keyed by SplitMix64."""

    def splitmix64(state: int) -> int:
        state = (state + 0x9E3779B97F4A7C15) % 2**64
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        state = (state ^ state >> 27) * 0x94D049BB133111EB % 2**64
        return state ^ state >> 31

    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, modulus)
        for round_index in range(6):
            left, right = (
                right,
                left
                ^ splitmix64(right ^ splitmix64(splitmix64(seed) + round_index))
                % modulus,
            )
        if (index := right * modulus + left) < size:
            return index


def test_permutation_is_pseudorandom_and_seed_dependent():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(10**12, seed).positions(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5).positions([5])


def test_shard_assignments_match_reference_regardless_of_partitioning(
    documents, many_blocks
):
    def collect_assignments(n_partitions):
        rows = collect_and_check_passthrough(
            assign_shards(documents(ROWS).repartition(n_partitions), 16, seed=3)
        )
        return sorted(
            (
                row["row_number"],
                row["slot"] * 16 + row["shard"],
                row["doc_id"],
                row["text"],
            )
            for row in rows
        )

    row_numbers, positions, doc_ids, texts = zip(
        *(assignments := collect_assignments(7))
    )
    assert assignments == collect_assignments(1)
    assert row_numbers == tuple(range(len(ROWS)))
    assert list(positions) == [
        reference_shuffle_position(row_number, len(ROWS), 3)
        for row_number in row_numbers
    ]
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert Counter(zip(doc_ids, texts)) == Counter(ROWS)


def test_shard_files_contain_consecutive_slots(documents, tmp_path):
    assigned_df = assign_shards(
        documents(ROWS).selectExpr("*", "'mine' AS shard_file"), 3
    )
    written_df = write_shards(assigned_df, str(tmp_path / "out"), rows_per_file=50)
    assert written_df.filter("shard_file != slot div 50").isEmpty()
    assert Counter(
        (row["doc_id"], row["text"])
        for row in collect_and_check_passthrough(written_df)
    ) == Counter(ROWS)
    (file,) = (tmp_path / "out/shard=2/shard_file=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(50, 100))


def test_empty_input_returns_no_rows(documents, tmp_path):
    assert (
        collect_and_check_passthrough(
            write_shards(assign_shards(documents([]), 4), str(tmp_path / "out"))
        )
        == []
    )

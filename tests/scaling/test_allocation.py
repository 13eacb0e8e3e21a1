import pytest

from tests.comparing import (
    assert_same_rows,
    expected_rows,
    open_duckdb,
    collect_sorted_rows,
)
from wattledger.operators import gathering
from wattledger.plans.allocation.generators import allocate_to_generators
from wattledger.plans.parts.ownership import allocated_years


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_key_partitioner_matches_join_semantics(frame, monkeypatch, rows_per_task):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", rows_per_task)
    df = frame(
        "n int, plant int, unit string",
        [(1, 1, "a"), (2, 1, "a"), (3, 1, None), (4, 2, "a"), (5, None, "a")],
    )
    sizes_df = frame(
        "plant int, unit string, size int",
        [(1, "a", 10), (1, None, 20), (3, "a", 30), (None, "a", 40)],
    )
    partitioner = gathering.KeyPartitioner(df, "plant")
    actual_df = partitioner.with_group_values(
        partitioner.gather_with(df, (sizes_df, ["plant", "unit"])),
        ["plant"],
        total="sum(n)",
    )
    assert partitioner.fits == (rows_per_task == 100)
    expected = [(1, 10, 6), (2, 10, 6), (3, None, 6), (4, None, 4), (5, None, 5)]
    assert collect_sorted_rows(actual_df.select("n", "size", "total")) == expected


def test_allocation_shares_and_yearly_totals_add_no_shuffle(spark, small, shuffles):
    yearly_df = allocated_years(spark, small.folder)
    assert (
        shuffles(yearly_df, "boiler_mmbtu") == 1
        and shuffles(yearly_df, "_reported_mwh_sum") == 0
    )


def test_allocation_matches_reference_when_plants_exceed_task_size(
    spark, small, monkeypatch
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 1)
    actual = allocate_to_generators(spark, small.folder).toArrow()
    table = allocate_to_generators.table
    assert_same_rows(
        actual, expected_rows(open_duckdb(small.folder), table.name), table.key
    )

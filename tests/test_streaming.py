import shutil
from dataclasses import dataclass
from datetime import datetime
from types import ModuleType

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_same_rows,
    expected_rows,
    open_duckdb,
    collect_sorted_rows,
)
from wattledger import Warehouse
from wattledger.plans.filings.eras import extract_filing_facts
from wattledger.sources.raw import RAW_SCHEMAS
from wattledger.streaming import emissions, filings, generators
from wattledger.streaming.batches import Inbox


@dataclass
class StreamCase:
    module: ModuleType
    name: str
    raw_table: str
    last_written: str


STREAM_CASES = [
    StreamCase(
        emissions,
        "stream_daily_emissions",
        "stack_hours",
        emissions.DAILY_EMISSIONS.name,
    ),
    StreamCase(
        generators,
        "stream_generator_upserts",
        "generator_filings",
        generators.INVENTORY.name,
    ),
    StreamCase(
        filings, "stream_filing_revisions", "source_files", filings.CURRENT_FILINGS.name
    ),
]


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.name)
def test_recovers_from_mid_batch_failure_with_out_of_order_and_duplicate_input(
    spark, medium, warehouse, tmp_path, monkeypatch, stream
):
    rows = pq.read_table(f"{medium.folder}/{stream.raw_table}.parquet")
    index_splits = np.array_split(
        np.random.default_rng(0).permutation(rows.num_rows), 2
    )
    (tmp_path / "inbox").mkdir()
    for file_index, row_indices in enumerate([*index_splits, index_splits[0]]):
        pq.write_table(
            rows.take(row_indices), tmp_path / "inbox" / f"{file_index}.parquet"
        )
    job = getattr(stream.module, stream.name)
    inbox = Inbox(tmp_path / "inbox", files_per_batch=1)
    original_replace = Warehouse.replace

    def fail_in_second_batch(self, table, df, **kwargs):
        if table.name == stream.last_written and self.has(table.name):
            raise RuntimeError("stopped")
        return original_replace(self, table, df, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, "replace", fail_in_second_batch)
        job(spark, medium, warehouse=warehouse, inbox=inbox)
    actual = job(spark, medium, warehouse=warehouse, inbox=inbox).toArrow()
    assert_same_rows(
        actual, expected_rows(open_duckdb(medium.folder), stream.name), job.table.key
    )


def test_streamed_facts_match_batch_extraction_and_rerun_is_idempotent(
    spark, rough, warehouse
):
    for _ in range(2):
        filings.stream_filing_revisions(spark, rough, warehouse=warehouse)
    expected_df = extract_filing_facts(spark, rough, warehouse=warehouse)
    assert_same_rows(
        warehouse.read(filings.CURRENT_FACTS.name).drop("bucket").toArrow(),
        expected_df.toArrow(),
    )
    quarantined_dfs = (
        warehouse.read(name).select("file_id")
        for name in (filings.MALFORMED_FILINGS.name, "quarantined_filings")
    )
    assert (
        collect_sorted_rows(next(quarantined_dfs))
        == collect_sorted_rows(next(quarantined_dfs))
        != []
    )


def test_empty_revision_deletes_facts_and_stale_filing_does_not_restore_them(
    frame, warehouse
):
    # These filings are synthetic test data.
    filing_with_fact = '<xbrl><context id="c"/><cash contextRef="c">1</cash></xbrl>'
    for batch_id, (day, content) in enumerate(
        [(1, filing_with_fact), (3, "<xbrl/>"), (2, filing_with_fact)]
    ):
        file_row = (
            batch_id,
            "filing",
            "made-up",
            1,
            2021,
            datetime(2022, 1, day),
            content,
        )
        filings.apply_filings(
            warehouse, frame(RAW_SCHEMAS["source_files"], [file_row]), batch_id
        )
        assert warehouse.read(filings.CURRENT_FACTS.name).count() == (batch_id == 0)


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.name)
def test_incremental_run_ingests_appended_rows_and_rewrites_at_most_one_partition(
    spark, medium, warehouse, tmp_path, stream
):
    job = getattr(stream.module, stream.name)
    raw_path = tmp_path / "raw" / f"{stream.raw_table}.parquet"
    expected = expected_rows(open_duckdb(medium.folder), stream.name)
    rows = pq.read_table(f"{medium.folder}/{raw_path.name}")
    id_column = rows.column_names[0]
    is_late = pc.equal(
        rows[id_column],
        (expected if id_column in expected.column_names else rows)[id_column][0],
    )
    raw_path.mkdir(parents=True)
    shutil.copy(f"{medium.folder}/code_rules.parquet", raw_path.parent)

    pq.write_table(rows.filter(pc.invert(is_late)), raw_path / "first.parquet")
    job(spark, str(raw_path.parent), warehouse=warehouse)
    initial_paths = set(warehouse.locations(stream.last_written))
    pq.write_table(rows.filter(is_late), raw_path / "late.parquet")
    assert_same_rows(
        job(spark, str(raw_path.parent), warehouse=warehouse).toArrow(),
        expected,
        job.table.key,
    )
    assert (
        len(initial_paths - set(warehouse.locations(stream.last_written)))
        <= 1
        < len(initial_paths) / 4
    )


def test_reading_log_is_compacted_and_batch_replay_is_idempotent(
    frame, warehouse, monkeypatch
):
    monkeypatch.setattr(emissions, "BATCHES_PER_MONTH", 1)
    reading = {"monitor_plant_id": 1, "stack_id": "1", "op_date": "01-01-2020"}
    for batch_id, hour in [(0, 0), (1, 1), (1, 1), (2, 0)]:
        batch_df = frame(
            RAW_SCHEMAS["stack_hours"],
            [
                {
                    **reading,
                    "row_id": batch_id,
                    "op_hour": hour,
                    "co2_tons": 10.0**batch_id,
                }
            ],
        )
        emissions.apply_readings(warehouse, batch_df, batch_id)
    assert collect_sorted_rows(
        warehouse.read(emissions.DAILY_EMISSIONS.name).select("readings", "co2_tons")
    ) == [(2, 110)]
    assert (
        len(warehouse.locations(emissions.READING_LOG.name))
        == len(warehouse.superseded(emissions.DAILY_EMISSIONS.name))
        == 1
    )

"""Incrementally update the facts of each filer's latest filing from a stream of original and revised filings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions import named
from wattledger.jobs import Source, job
from wattledger.operators.joins import attach, stack
from wattledger.plans.filings.eras import extract_filing_facts
from wattledger.schema import TableSpec
from wattledger.scratch import materialize
from wattledger.sources.filings import (
    FILING_KEY,
    filter_identified_filings,
    checked_filings,
    latest_filings,
    read_filing_facts,
)
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import (
    Inbox,
    build_bucket_column,
    process_available_files,
    log_batch,
    merge_partitions,
    replay_table_to_inbox,
    read_table_or_empty,
    get_affected_partitions,
)

_FILING_COLUMNS_DDL = (
    "filer_id bigint, report_year int, file_id bigint, published_at timestamp_ntz"
)
# A revised filing rewrites only its filer's bucket for that year. Increase the bucket count for more filers.
NUM_BUCKETS = 16
_PARTITION_COLUMNS = ["report_year", "bucket"]
# Stored separately from the facts because a filing with no facts must still supersede older filings.
CURRENT_FILINGS = TableSpec(
    "filings_in_force",
    f"{_FILING_COLUMNS_DDL}, bucket int",
    partition_by=_PARTITION_COLUMNS,
)
CURRENT_FACTS = TableSpec(
    "current_filing_facts",
    f"{extract_filing_facts.table.columns}, bucket int",
    partition_by=_PARTITION_COLUMNS,
)
MALFORMED_FILINGS = TableSpec(
    "quarantined_streamed_filings",
    f"{_FILING_COLUMNS_DDL}, problem string, batch_id bigint",
    partition_by=["batch_id"],
)


def apply_filings(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, buckets: int = NUM_BUCKETS
) -> None:
    """Replace all facts for each filer and year that has a newer well-formed filing in the batch."""
    metadata_columns = CURRENT_FILINGS.schema.names[:-1]
    bucket = build_bucket_column(warehouse, CURRENT_FACTS, buckets, "filer_id")
    filings = filter_identified_filings(batch)
    checked_df = materialize(
        checked_filings(filings, *metadata_columns), "checked_filings"
    )
    log_batch(
        warehouse, MALFORMED_FILINGS, checked_df.filter("problem IS NOT NULL"), batch_id
    )

    valid_df = (
        checked_df.filter("problem IS NULL")
        .select(*metadata_columns)
        .withColumn("bucket", bucket)
    )
    affected_partitions = get_affected_partitions(CURRENT_FILINGS, valid_df)
    current_df = read_table_or_empty(warehouse, CURRENT_FILINGS, affected_partitions)
    latest_df = latest_filings(stack([current_df, valid_df]))
    new_filings = materialize(
        latest_df.join(current_df, "file_id", "left_anti"), "new_filings"
    )
    facts = read_filing_facts(filings, new_filings).distinct()

    def replace_facts(existing_df: DataFrame) -> DataFrame:
        return stack(
            [
                attach(existing_df, new_filings, FILING_KEY, "left_anti"),
                facts.withColumn("bucket", bucket),
            ]
        )

    # Commit facts first so that, if the job stops between the two merges, the retry finds the same new filings.
    merge_partitions(
        warehouse, CURRENT_FACTS, affected_partitions, replace_facts, buckets
    )
    merge_partitions(
        warehouse, CURRENT_FILINGS, affected_partitions, lambda _: latest_df, buckets
    )


@job(
    f"{_FILING_COLUMNS_DDL}, facts bigint, instant_facts bigint, concepts bigint",
    key=FILING_KEY,
)
def stream_filing_revisions(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: Warehouse | str | None = None,
    inbox: Inbox | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Update stored facts from `inbox`, or from a replay of the raw files, and return fact counts per filing."""
    warehouse = Warehouse.of(spark, warehouse)
    inbox = inbox or replay_table_to_inbox(
        warehouse, source, "source_files", "file_id", where="kind = 'filing'"
    )
    process_batch = partial(apply_filings, warehouse, buckets=buckets)
    process_available_files(
        warehouse, "stream_filing_revisions", inbox, "source_files", process_batch
    )
    counts = (
        read_table_or_empty(warehouse, CURRENT_FACTS)
        .groupBy("file_id")
        .agg(
            *named(
                facts="count(*)",
                instant_facts="count_if(start_date IS NULL)",
                concepts="count(DISTINCT concept)",
            )
        )
    )
    return read_table_or_empty(warehouse, CURRENT_FILINGS).join(counts, "file_id")

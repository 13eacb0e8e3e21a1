"""Incrementally update the generator inventory from a stream of data releases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wattledger.jobs import Source, job
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.rules import decode
from wattledger.plans import GENERATOR
from wattledger.plans.registry.generators import (
    clean_generator_reports,
    get_report_priority_order,
)
from wattledger.schema import TableSpec
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import (
    Inbox,
    build_bucket_column,
    process_available_files,
    merge_partitions,
    replay_table_to_inbox,
    read_table_or_empty,
    get_affected_partitions,
)

_INVENTORY_COLUMNS_DDL = """plant_id bigint, generator_id string, row_id bigint, report_year int, data_maturity string,
    published_at timestamp_ntz, utility_id bigint, status string, capacity_mw double"""
INVENTORY = TableSpec(
    "generator_inventory",
    f"{_INVENTORY_COLUMNS_DDL}, bucket int",
    partition_by=["bucket"],
)
# A correction rewrites only the affected plants' buckets. Increase the bucket count for a larger inventory.
NUM_BUCKETS = 32


def apply_releases(
    warehouse: Warehouse,
    rules: DataFrame,
    buckets: int,
    batch: DataFrame,
    _batch_id: int,
) -> None:
    """Upsert a batch into the inventory, keeping each generator's top-ranked report regardless of arrival order."""
    reports = decode(
        clean_generator_reports(batch), rules, "status", "status_code", status="label"
    )
    bucket = build_bucket_column(warehouse, INVENTORY, buckets, "plant_id")
    reports = reports.withColumn("bucket", bucket).select(*INVENTORY.schema.names)

    def upsert(existing_df: DataFrame) -> DataFrame:
        return top_per_key(
            existing_df.unionByName(reports),
            GENERATOR,
            desc("report_year"),
            *get_report_priority_order(),
        )

    merge_partitions(
        warehouse,
        INVENTORY,
        get_affected_partitions(INVENTORY, reports),
        upsert,
        buckets,
    )


@job(_INVENTORY_COLUMNS_DDL, key=GENERATOR)
def stream_generator_upserts(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: Warehouse | str | None = None,
    inbox: Inbox | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Update the inventory from the releases in `inbox`, or from a replay of the raw table."""
    warehouse = Warehouse.of(spark, warehouse)
    inbox = inbox or replay_table_to_inbox(
        warehouse, source, "generator_filings", "row_id"
    )
    process_batch = partial(apply_releases, warehouse, source.rules(spark), buckets)
    process_available_files(
        warehouse, "stream_generator_upserts", inbox, "generator_filings", process_batch
    )
    return read_table_or_empty(warehouse, INVENTORY)

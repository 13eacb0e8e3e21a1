"""Helpers for reading input files in micro-batches and merging them into partitioned tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod

from wattledger.jobs import Source
from wattledger.operators.joins import attach
from wattledger.schema import TableSpec
from wattledger.sources.folders import Folder
from wattledger.sources.raw import RAW_SCHEMAS
from wattledger.sources.warehouse import Partitions, Warehouse

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files that match a raw table's schema."""

    folder: str
    files_per_batch: int = 1000


def replay_table_to_inbox(
    warehouse: Warehouse,
    source: Source,
    table: str,
    arrival_column: str,
    where: str = "true",
) -> Inbox:
    """Replay a raw table as a stream by appending its new rows to a persistent inbox in the warehouse.

    A row is new if its ID (the first column) is not in the inbox. New rows are split across a few micro-batches.
    """
    spark = warehouse.spark
    inbox = Folder(spark, f"{warehouse.root}/replayed_{table}")
    marker = f"_delivered_{source.fingerprint(spark, [table])}"
    rows = source.read(spark, table).filter(where)
    num_files = max(
        REPLAY_BATCHES, spark.sparkContext.defaultParallelism, len(rows.inputFiles())
    )
    if not inbox.find(marker):
        if inbox.find_last("*.parquet"):
            existing_ids = (
                spark.read.schema(rows.schema)
                .parquet(inbox.path)
                .select(rows.columns[0])
                .distinct()
            )
            rows = attach(rows, existing_ids, existing_ids.columns, "left_anti")
        rows.repartitionByRange(num_files, arrival_column).write.parquet(
            inbox.path, mode="append"
        )
        inbox.publish_text(marker, "")
    return Inbox(inbox.path, math.ceil(num_files / REPLAY_BATCHES))


def process_available_files(
    warehouse: Warehouse,
    stream_name: str,
    inbox: Inbox,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run `process_batch` on each micro-batch of files the stream has not yet processed, then stop."""
    reader = warehouse.spark.readStream.schema(RAW_SCHEMAS[table]).option(
        "maxFilesPerTrigger", inbox.files_per_batch
    )
    query = (
        reader.parquet(str(inbox.folder))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/{stream_name}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def log_batch(
    warehouse: Warehouse,
    table: TableSpec,
    rows: DataFrame,
    batch_id: int,
    rebalance: bool = False,
) -> DataFrame:
    """Write rows to a table partitioned by `batch_id`. A retried batch overwrites its previous attempt.

    Writing to subpartitions requires a sort; `rebalance` limits the number of rows each task sorts.
    """
    rows = rows.withColumn("batch_id", lit(batch_id).cast("bigint")).select(
        *table.schema.names
    )
    return warehouse.replace(
        table, rows, partitions={"batch_id": [batch_id]}, rebalance=rebalance
    )


def read_table_or_empty(
    warehouse: Warehouse, table: TableSpec, partitions: Partitions | None = None
) -> DataFrame:
    if warehouse.has(table.name):
        return warehouse.read(table.name, partitions)
    return warehouse.spark.createDataFrame([], table.schema).limit(0)


def get_affected_partitions(table: TableSpec, updates: DataFrame) -> Partitions:
    """Collect the distinct partition values in `updates`. The table's partitioning bounds the result size."""
    return (
        updates.agg(
            *(collect_set(column).alias(column) for column in table.partition_by)
        )
        .first()
        .asDict()
    )


def build_bucket_column(
    warehouse: Warehouse, table: TableSpec, buckets: int, *keys: str
) -> Column:
    """Return a hash bucket expression, raising if the existing table uses a different bucket count."""
    if warehouse.has(table.name) and not warehouse.has(table.name, str(buckets)):
        raise ValueError(f"{table.name} is not kept in {buckets} buckets")
    return pmod(F.hash(*keys), buckets)


def merge_partitions(
    warehouse: Warehouse,
    table: TableSpec,
    partitions: Partitions,
    merge_fn: Callable[[DataFrame], DataFrame],
    buckets: int | None = None,
) -> None:
    """Overwrite the given partitions with `merge_fn` applied to their current rows. No others are read.

    Files superseded by the previous merge are deleted here, giving readers a grace period of one batch.
    """
    if all(partitions.values()):
        warehouse.expire(table.name)
        merged_df = merge_fn(read_table_or_empty(warehouse, table, partitions))
        warehouse.replace(
            table,
            merged_df.select(*table.schema.names),
            partitions=partitions,
            label=str(buckets or ""),
        )

"""Incrementally update daily emission totals per plant from a stream of hourly readings."""

from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, trunc

from wattledger.functions import named
from wattledger.functions.aggregates import sum_columns
from wattledger.jobs import Source, job
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import semi_join, stack
from wattledger.plans.emissions.hourly import parse_readings
from wattledger.plans.emissions.partitions import POLLUTANTS
from wattledger.schema import TableSpec
from wattledger.scratch import run_concurrently
from wattledger.sources.raw import RAW_SCHEMAS, build_columns_ddl
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import (
    Inbox,
    process_available_files,
    log_batch,
    merge_partitions,
    replay_table_to_inbox,
    read_table_or_empty,
)

PLANT_DAY_KEY = ["monitor_plant_id", "op_date"]
_MEASURE_COLUMNS_DDL = build_columns_ddl("double", ("heat_mmbtu", *POLLUTANTS))
_DAILY_COLUMNS_DDL = f"""monitor_plant_id bigint, op_date date, stacks bigint, readings bigint, operating_hours double,
    {_MEASURE_COLUMNS_DDL}, last_received timestamp_ntz"""

# A month of the log is compacted under this batch ID once it spans more than BATCHES_PER_MONTH batches.
COMPACTED_BATCH_ID = -1
BATCHES_PER_MONTH = 8

READING_LOG = TableSpec(
    "streamed_readings",
    f"""monitor_plant_id bigint, op_date date, stack_id string, op_hour int, row_id bigint, op_time double,
    {_MEASURE_COLUMNS_DDL}, received_at timestamp_ntz, batch_id bigint, month date""",
    partition_by=["batch_id", "month"],
)
INVALID_READINGS = TableSpec(
    "quarantined_streamed_readings",
    f"{RAW_SCHEMAS['stack_hours']}, reason string, batch_id bigint",
    partition_by=["batch_id"],
)
DAILY_EMISSIONS = TableSpec(
    "daily_emissions", f"{_DAILY_COLUMNS_DDL}, month date", partition_by=["month"]
)


def _get_latest_revisions(readings: DataFrame) -> DataFrame:
    return top_per_key(
        readings, ["op_date", "op_hour", "monitor_plant_id", "stack_id"], desc("row_id")
    )


def compact_log(warehouse: Warehouse) -> None:
    """Compact months that span too many batches, keeping only the latest revision of each reading."""
    batch_counts = Counter(
        path.rpartition("month=")[2] for path in warehouse.locations(READING_LOG.name)
    )
    fragmented_partitions = {
        "month": [
            date.fromisoformat(month)
            for month, count in batch_counts.items()
            if count > BATCHES_PER_MONTH
        ]
    }
    batch_id = lit(COMPACTED_BATCH_ID).cast("bigint")
    merge_partitions(
        warehouse,
        READING_LOG,
        fragmented_partitions,
        lambda df: _get_latest_revisions(df).withColumn("batch_id", batch_id),
    )


def aggregate_daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate the latest revision of each hourly reading by plant and day."""
    # Repartition once so all three steps share a shuffle and no task has to sort an entire log file.
    stack_totals = (
        _get_latest_revisions(readings.repartition(*PLANT_DAY_KEY))
        .groupBy(*PLANT_DAY_KEY, "month", "stack_id")
        .agg(
            *named(
                readings="count(*)",
                operating_hours="sum(op_time)",
                last_received="max(received_at)",
            ),
            *sum_columns("heat_mmbtu", *POLLUTANTS),
        )
    )
    return stack_totals.groupBy(*PLANT_DAY_KEY, "month").agg(
        *named(stacks="count(*)", last_received="max(last_received)"),
        *sum_columns("readings", "operating_hours", "heat_mmbtu", *POLLUTANTS),
    )


def apply_readings(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Write a batch to the reading log and upsert totals for the affected plant-days.

    A late reading requires scanning only its month of the log, which is rewritten only on compaction.
    """
    parsed_df = parse_readings(batch)
    dated_df = parsed_df.withColumns(
        {"op_date": col("day"), "month": trunc("day", "month")}
    )
    valid_df, _ = run_concurrently(
        warehouse.spark,
        partial(
            log_batch,
            warehouse,
            READING_LOG,
            dated_df.filter("reason IS NULL"),
            batch_id,
            rebalance=True,
        ),
        partial(
            log_batch,
            warehouse,
            INVALID_READINGS,
            parsed_df.filter("reason IS NOT NULL"),
            batch_id,
        ),
    )
    min_date, max_date, months = valid_df.agg(
        F.min("op_date"), F.max("op_date"), collect_set("month")
    ).first()

    def upsert(existing_df: DataFrame) -> DataFrame:
        history_df = warehouse.read(READING_LOG.name, {"month": months})
        affected_df = semi_join(
            history_df.filter(col("op_date").between(min_date, max_date)),
            valid_df,
            PLANT_DAY_KEY,
        )
        combined_df = stack(
            [
                aggregate_daily_totals(affected_df).withColumn("is_new", lit(True)),
                existing_df,
            ]
        )
        return top_per_key(combined_df, PLANT_DAY_KEY, desc("is_new"))

    merge_partitions(warehouse, DAILY_EMISSIONS, {"month": months}, upsert)
    compact_log(warehouse)


@job(_DAILY_COLUMNS_DDL, key=PLANT_DAY_KEY)
def stream_daily_emissions(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: Warehouse | str | None = None,
    inbox: Inbox | None = None,
) -> DataFrame:
    """Update daily plant totals from the readings in `inbox`, or from a replay of the raw table."""
    warehouse = Warehouse.of(spark, warehouse)
    inbox = inbox or replay_table_to_inbox(
        warehouse, source, "stack_hours", "received_at"
    )
    process_available_files(
        warehouse,
        "stream_daily_emissions",
        inbox,
        "stack_hours",
        partial(apply_readings, warehouse),
    )
    return read_table_or_empty(warehouse, DAILY_EMISSIONS)

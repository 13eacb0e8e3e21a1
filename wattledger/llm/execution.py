"""Helpers that limit disk usage, Python worker memory and broadcast size in corpus jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wattledger.scratch import scratch_path

BATCH_BYTES = 4 * 2**20
BROADCAST_BYTES = 16 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each enclosed action finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Materialise `df` as zstd-compressed Parquet at `folder/label` (a scratch path by default) and read it back."""
    spark = df.sparkSession
    path = f"{folder}/{label}" if folder else scratch_path(spark, label)
    with shuffles_released(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, since 10,000 documents can be arbitrarily large."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if `size`, in bytes, is within the threshold. Otherwise leave `df` to a shuffle join."""
    return broadcast(df) if fits_broadcast(size) else df

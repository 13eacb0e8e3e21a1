"""Intermediate tables in the cluster's shared checkpoint folder.

Reused results and the output of each pass of an iterative algorithm are materialized as Parquet.
This truncates lineage, survives executor loss, allows column pruning on each read, and gives the
optimizer accurate size statistics for choosing between broadcast and shuffle joins.
"""

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.folders import Folder

CONCURRENT_ACTIONS = 8

# Stack of {shared path: run folder} mappings: one for the process, plus one per active `scratch_scope`.
_run_folders: list[dict[str, Folder]] = [{}]


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _get_or_create_run_folder(spark: SparkSession) -> str:
    shared_path = _get_shared_folder(spark)
    scope_folders = _run_folders[-1]
    if shared_path not in scope_folders:
        scope_folders.setdefault(
            shared_path, Folder(spark, f"{shared_path}/wattledger-{uuid.uuid4().hex}")
        )
    return scope_folders[shared_path].path


@atexit.register
def _delete_run_folders() -> None:
    for folder in _run_folders.pop().values():
        # Cleanup errors must not mask the run's outcome, and the JVM may already have shut down.
        with suppress(Py4JError, OSError):
            folder.delete()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder."""
    return (
        f"{_get_or_create_run_folder(spark)}/{label.strip('_')}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch path as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, *agg_exprs: str
) -> tuple[DataFrame, tuple]:
    """Materialize `df` and return it with the values of the given SQL aggregate expressions."""
    materialized_df = materialize(df, label)
    return materialized_df, tuple(materialized_df.selectExpr(*agg_exprs).first())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this block when it exits, rather than at process exit.

    Write or collect results inside the block, since they may read from those tables. The scope is
    shared by all threads in the process.
    """
    _run_folders.append({})
    try:
        yield
    finally:
        _delete_run_folders()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

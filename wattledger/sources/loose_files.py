"""Read directories of individual files using the `source_files` schema.

Only the file listing is numbered, filtered and repartitioned. Each task then opens the files in its
own partition, so file content is never shuffled and filtered-out files are never read.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
)

from wattledger.operators.joins import over_all_cores
from wattledger.operators.ordered import number_rows
from wattledger.sources.folders import Folder
from wattledger.sources.task_files import open_range, tasks_can_open

BYTES_PER_BATCH = 16 * 2**20


def list_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """List files recursively as `source_files` rows of the given kind, with `file_bytes` instead of content.

    `report_year` comes from the innermost four-digit directory name and `filer_id` from the leading
    digits of the file name, e.g. `2021/517_refiled.xbrl`. Modification time determines `published_at`
    and the order of `file_id`. On filesystems accessible only through Hadoop, Spark reads the files
    and joins them to the listing as `content` or, for archives, as `payload`.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(folder))
    )
    listing = number_rows(
        files.drop("content"), [], ["modificationTime", "path"], "file_id"
    ).select(
        "file_id",
        lit(kind).alias("kind"),
        "path",
        regexp_extract("path", r"/(\d+)[^/]*\z", 1)
        .try_cast("bigint")
        .alias("filer_id"),
        regexp_extract("path", r".*/(\d{4})/", 1).try_cast("int").alias("report_year"),
        expr(
            "timestampadd(SECOND, unix_seconds(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS published_at"
        ),
        col("length").alias("file_bytes"),
    )
    if tasks_can_open(Folder(spark, str(folder)).path):
        return listing
    content_col = (
        col("content").alias("payload")
        if kind == "archive"
        else _decode_utf8("content").alias("content")
    )
    return listing.join(files.select("path", content_col), "path")


def with_content(files: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and the text `content` of each file, reading the content if it is not already loaded."""
    if "content" in files.columns:
        return files.select(*columns, "content")
    listing = files.select(*dict.fromkeys([*columns, "path", "file_bytes"]))

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = batch["path"].to_pylist(), batch["file_bytes"].to_pylist()
            for indices in batched_by_size(range(len(batch)), sizes.__getitem__):
                contents = [
                    open_range(paths[index], 0, sizes[index]).read(sizes[index])
                    for index in indices
                ]
                yield batch.take(indices).append_column(
                    "content", pa.array(contents, pa.binary())
                )

    content_df = over_all_cores(listing, "path").mapInArrow(
        read_contents, f"{listing.schema.toNullable().toDDL()}, content binary"
    )
    return content_df.select(*columns, _decode_utf8("content").alias("content"))


def batched_by_size(items: Iterable, get_size: Callable[..., int]) -> Iterator[list]:
    """Group items into batches, yielding each batch once its total size reaches `BYTES_PER_BATCH`."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += get_size(item)
        if batch_bytes >= BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _decode_utf8(content: str) -> Column:
    return regexp_replace(
        make_valid_utf8(col(content).cast("string")), "^\N{BYTE ORDER MARK}", ""
    )

"""Write pages as WARC 1.1 archives, with one gzip member per record."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from wattledger.functions import evaluate_once
from wattledger.llm.documents import text_or_empty
from wattledger.llm.execution import limit_arrow_batch_bytes, shuffles_released, store
from wattledger.operators.joins import attach
from wattledger.sources.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_CONV_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*groups), _SPARK_CONV_ALPHABET, _BASE32_ALPHABET)

    return evaluate_once(sha1(payload), hex_to_base32)


def write_warc(
    pages_df: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
    records_per_file: int = 100_000,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the highest `page_id` is written as a response and the rest as
    revisits of it. Null ids rank lowest, ties are broken by record id, and duplicate rows produce
    duplicate records. Null URLs are written as `about:blank`, and line breaks in URLs are
    percent-encoded. Other columns are ignored.
    """
    limit_arrow_batch_bytes(pages_df.sparkSession)
    captures_df = _build_captures(pages_df)
    responses_df = (
        captures_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("response"),
            count("*").alias("copies"),
        )
    )
    duplicates_df = store(
        responses_df.filter("copies > 1").drop("copies"), "repeated_payloads"
    )
    records_df = attach(captures_df, duplicates_df, ["digest"]).select(
        _serialize_record(captured or datetime.now(UTC)).alias("record")
    )

    # Spark's text writer writes bytes unchanged, supports any file system and is safe under task retries.
    # It always appends a line separator, so use that separator as the gzip member's last byte.
    members_df = records_df.mapInArrow(
        _compress_without_trailing_zero, "member binary"
    ).select(col("member").cast("string"))
    with shuffles_released(pages_df.sparkSession):
        members_df.write.option("maxRecordsPerFile", records_per_file).text(
            path, compression="none", lineSep="\0"
        )
    folder = Folder(pages_df.sparkSession, path)
    for name in folder.find("part-*.txt"):
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _build_captures(pages_df: DataFrame) -> DataFrame:
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captures_df = pages_df.select(
        "page_id",
        coalesce(url, lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", payload_digest(col("payload")))
    # Use a deterministic, name-based UUID so that a retried task writes the same bytes.
    name_hash = md5(concat_ws(" ", "page_id", "digest", "url"))
    record_id = regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures_df.withColumn("record_id", record_id)


def _serialize_record(captured: datetime) -> Column:
    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    date = lit(captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = coalesce(col("response.record_id") != col("record_id"), lit(False))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("response.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("response.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block),
    }
    return concat(build_header("WARC/1.1", warc_fields), block, lit(b"\r\n\r\n"))


def _compress_without_trailing_zero(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compress_record(record: bytes) -> bytes:
        # A gzip member ends with the high byte of the uncompressed length. That byte is nonzero for
        # records of 16 MiB or more, so append an empty member to restore the trailing zero.
        compressed = gzip.compress(record, 6, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    for batch in batches:
        yield pa.record_batch(
            {
                "member": pa.array(
                    map(compress_record, batch["record"].to_pylist()), pa.binary()
                )
            }
        )

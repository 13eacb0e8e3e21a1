"""Splittable reader for gzipped WARC archives: any number of tasks per file, with no index required.

Each task scans a byte range for the gzip magic bytes. A candidate is accepted as a gzip member only
if it decompresses to a WARC header and passes its checksum. A task owns the records of members that
start inside its range, and reads past the end of the range to finish the last one.
"""

import io
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.execution import BATCH_BYTES

RECORD_SCHEMA = """file string, offset long, record_type string, record_id string, url string, date string,
    page_id long, refers_to string, stated_digest string, http_status int, payload binary"""

GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate stores incompressible data verbatim, in blocks of at most this many bytes.
STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 8192


class _GzipMember(NamedTuple):
    start: int
    stop: int
    content: bytes


def read_warc(
    spark: SparkSession, path: str, *, range_bytes: int = 16 * 2**20
) -> DataFrame:
    """Read records from the `.warc.gz` files at `path`. The result does not depend on `range_bytes`.

    `file` and `offset` locate a record's gzip member. `payload` is its content block without HTTP
    headers, so it is empty for a revisit, whose `refers_to` is the `record_id` of the original response.
    Missing fields are null. Each corrupt section, such as a truncated tail, produces one row with
    `record_type` `damaged`, and reading resumes after it. Empty files produce no records.

    Tasks open the files with Arrow, which supports shared file systems, HDFS, S3, GCS and Azure.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    ranges_df = files_df.selectExpr(
        "_metadata.file_path AS file",
        f"explode(sequence(0, length - 1, {range_bytes})) AS start",
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with _open(split["file"]) as archive:
                for record in _read_records_in_range(
                    archive, split["start"], split["start"] + range_bytes
                ):
                    rows.append({"file": split["file"], **record})
                    buffered_bytes += len(record.get("payload", b"")) + 1000
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    total_bytes = files_df.selectExpr("coalesce(sum(length), 0)").first()[0]
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(range_bytes, BATCH_BYTES),
    )
    return ranges_df.repartition(num_partitions).mapInArrow(read_ranges, schema)


def _open(uri: str) -> io.BufferedReader:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return io.BufferedReader(filesystem.open_input_file(path), 2**20)


def _read_records_in_range(
    archive: io.BufferedReader, start: int, stop: int
) -> Iterator[dict]:
    """Yield the records that start in a byte range, plus a `damaged` row wherever corrupt data follows one."""
    file_size = archive.seek(0, io.SEEK_END)
    member, expected_offset = _find_sync_member(archive, start, stop), (
        0 if start == 0 else None
    )
    while member and member.start < stop:
        if member.start >= start:
            if expected_offset not in (None, member.start):
                yield {"offset": expected_offset, "record_type": "damaged"}
            yield from (
                {"offset": member.start, **record}
                for record in _parse_records(member.content)
            )
            expected_offset = member.stop
        member = _find_next_member(archive, member.stop, stop)
    if expected_offset not in (None, file_size) and not _read_member_at(
        archive, expected_offset
    ):
        yield {"offset": expected_offset, "record_type": "damaged"}


def _find_sync_member(
    archive: io.BufferedReader, start: int, stop: int
) -> _GzipMember | None:
    """Return a member from which a forward scan finds all top-level members in the range, and no nested ones.

    A payload may itself be an archive, whose members then appear verbatim in the outer gzip stream.
    Unlike top-level members, they cannot form a contiguous chain longer than one stored block. If a
    chain ends sooner, due to nesting or corruption, the search restarts from an earlier offset.
    """
    file_size = archive.seek(0, io.SEEK_END)
    lookback = STORED_BLOCK_BYTES
    while True:
        first = current = _find_next_member(archive, start, stop)
        if first is None or start == 0:
            return first
        while current and current.stop < min(
            file_size, first.start + STORED_BLOCK_BYTES + 1
        ):
            current = _read_member_at(archive, current.stop)
        if current:
            return first
        start = max(0, start - lookback)
        lookback = 2 * lookback


def _find_next_member(
    archive: io.BufferedReader, start: int, stop: int
) -> _GzipMember | None:
    """Return the first valid member that starts in a byte range."""
    for offset in range(start, stop, _READ_BYTES):
        archive.seek(offset)
        buffer = archive.read(min(_READ_BYTES, stop - offset) + len(GZIP_MAGIC) - 1)
        if not buffer:
            break
        for candidate in re.finditer(GZIP_MAGIC, buffer):
            if member := _read_member_at(archive, offset + candidate.start()):
                return member
    return None


def _read_member_at(archive: io.BufferedReader, offset: int) -> _GzipMember | None:
    archive.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        compressed = archive.read(_READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not b"WARC/".startswith(content[:5]):
            return None
    return _GzipMember(
        offset, archive.tell() - len(decompressor.unused_data), bytes(content)
    )


def _parse_records(content: bytes) -> Iterator[dict]:
    """Yield the records in a gzip member: usually one, or all of them if the file was compressed as a whole."""
    start = 0
    while start < len(content):
        block_start = content.find(b"\r\n\r\n", start) + 4
        header = re.sub(
            r"\r\n[ \t]+", " ", content[start:block_start].decode(errors="replace")
        )
        fields = {
            name.lower(): value.strip(" \t")
            for name, value in re.findall(r"\r\n([^:\r\n]+):([^\r\n]*)", header)
        }
        length = _parse_long(fields.get("content-length"))
        if (
            not header.startswith("WARC/")
            or length is None
            or not 0 <= length <= len(content) - block_start
        ):
            yield {"record_type": "damaged"}
            return
        block = content[block_start : block_start + length]
        is_http = fields.get("content-type", "").startswith("application/http")
        status_match = re.match(rb"HTTP/\S+ (\d{3})", block) if is_http else None
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "page_id": _parse_long(fields.get("warc-page-id")),
            "refers_to": fields.get("warc-refers-to"),
            "stated_digest": fields.get("warc-payload-digest"),
            "http_status": int(status_match[1]) if status_match else None,
            "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
        }
        start = block_start + length + 4


def _parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )

"""Read CSV lines from flat or nested zip archives, processing each archive's members in parallel.

One task reads an archive's central directory, then its members are repartitioned across the cluster. Nested
archives are expanded next, and only then is each CSV decompressed and decoded as a stream.

Members of a file-backed archive are shuffled as byte ranges, so these archives have no size limit.
Members of an archive stored in a table, or compressed inside another archive, are shuffled as compressed bytes.
"""

import codecs
import copy
import hashlib
import io
import struct
import zipfile
from collections.abc import Callable, Iterator, Mapping
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.operators.joins import attach, over_all_cores
from wattledger.sources.loose_files import batched_by_size
from wattledger.sources.task_files import StorageError, open_range

DEFAULT_ENCODING = "latin-1"
LINES_PER_CHUNK = 5000
# Nested archives above this size are decompressed again on each backward seek instead of buffered in memory.
INFLATED_AT_ONCE = 64 * 2**20

_BASE_SCHEMA = (
    "file_id bigint, member_place array<int>, member_name string, problem string"
)
_MEMBER_SCHEMA = f"""{_BASE_SCHEMA}, method int, checksum bigint, size bigint, packed_size bigint, packed binary,
    path string, start bigint"""
_CHUNK_SCHEMA = (
    f"{_BASE_SCHEMA}, header string, first_line_no bigint, lines array<string>"
)
# Member data follows the local file header, whose fixed part ends with the file name and extra field lengths.
_LOCAL_HEADER_FORMAT = "<26xHH"
_DIRECTORY_READ_BYTES = 4096
_ROW_OVERHEAD_BYTES = 1000


def archive_members(files_df: DataFrame) -> DataFrame:
    """List the CSV members of archives stored inline as `payload` or referenced by `path` and `file_bytes`."""
    archives_df = files_df.select(
        "file_id",
        *(["payload"] if "payload" in files_df.columns else ["path", "file_bytes"]),
    )
    if "payload" not in files_df.columns:
        archives_df = over_all_cores(archives_df, "file_id")
    members_df = _flat_map_rows(archives_df, _iter_outer_members, _MEMBER_SCHEMA)
    return _flat_map_rows(
        over_all_cores(members_df, "file_id", "member_place"),
        _iter_csv_members,
        _MEMBER_SCHEMA,
    )


def unzip_archives(
    files_df: DataFrame, encodings: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the `archive_members` as chunks of lines to avoid buffering whole decompressed members.

    `encodings` maps member name glob patterns, such as `*_utf8.csv`, to encodings. The first match is
    used, defaulting to Latin-1. Unreadable or undecodable content produces a row with `problem` set.
    """
    encodings = {
        pattern: codecs.lookup(name).name
        for pattern, name in dict(encodings or {}).items()
    }
    members_df = over_all_cores(archive_members(files_df), "file_id", "member_place")
    return _flat_map_rows(
        members_df, partial(_iter_line_chunks, encodings), _CHUNK_SCHEMA
    )


def explode_archive_lines(chunks_df: DataFrame) -> DataFrame:
    """Return one row per data line with its `file_id`, `member_place`, `member_name`, `header` and 1-based `line_no`.

    Sorting by `member_place` gives the order of the members within their archive. An archive with
    any error is excluded entirely.
    """
    valid_df = attach(
        chunks_df, get_archive_errors(chunks_df), ["file_id"], "left_anti"
    )
    return valid_df.selectExpr("*", "posexplode(lines) AS (place, line)").selectExpr(
        "file_id",
        "member_place",
        "member_name",
        "header",
        "first_line_no + place AS line_no",
        "line",
    )


def get_archive_errors(chunks_df: DataFrame) -> DataFrame:
    """Return one error message (`problem`) per unreadable `file_id`."""
    return (
        chunks_df.where("problem IS NOT NULL")
        .groupBy("file_id")
        .agg({"problem": "min"})
        .toDF("file_id", "problem")
    )


def _flat_map_rows(
    df: DataFrame, expand_row: Callable[[dict], Iterator[dict]], columns: str
) -> DataFrame:
    """Flat-map `expand_row` over `df`. Data errors become rows with `problem` set; existing error rows pass through."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def try_expand_row(row: dict) -> Iterator[dict]:
        try:
            yield from [row] if row.get("problem") else expand_row(row)
        except (MemoryError, StorageError):
            raise
        except Exception as error:
            # Catch broadly because each compression codec raises its own exception types for corrupt data.
            yield {
                "file_id": row["file_id"],
                "problem": f"{type(error).__name__}: {error}",
            }

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            output_row
            for batch in batches
            for row in batch.to_pylist()
            for output_row in try_expand_row(row)
        )
        return (
            pa.RecordBatch.from_pylist(batch_rows, arrow_schema)
            for batch_rows in batched_by_size(rows, _estimate_row_bytes)
        )

    return df.mapInArrow(expand_batches, schema)


def _estimate_row_bytes(row: dict) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        map(len, row.get("lines") or [row.get("packed") or b""])
    )


def _entries(archive: zipfile.ZipFile) -> Iterator[tuple[zipfile.ZipInfo, dict]]:
    """Yield the central directory entry and metadata of each CSV or zip member."""
    for entry in archive.infolist():
        if entry.filename.endswith((".csv", ".zip")):
            sizes = {"size": entry.file_size, "packed_size": entry.compress_size}
            yield entry, {
                "member_name": entry.filename,
                "method": entry.compress_type,
                "checksum": entry.CRC,
                **sizes,
            }


def _extract_compressed_members(content: IO[bytes]) -> Iterator[dict]:
    """Yield each member with its compressed bytes in `packed`, reading it as `ZIP_STORED` to skip decompression."""
    archive = zipfile.ZipFile(content)
    for entry, member in _entries(archive):
        raw_entry = copy.copy(entry)
        raw_entry.compress_type, raw_entry.file_size, raw_entry.CRC = (
            zipfile.ZIP_STORED,
            entry.compress_size,
            None,
        )
        yield {**member, "packed": archive.read(raw_entry)}


def _locate_members(path: str, start: int, size: int) -> Iterator[dict]:
    """Yield the members of the archive at the given byte range, each with the file offset of its data in `start`."""
    stream = open_range(path, start, size, _DIRECTORY_READ_BYTES)
    archive = zipfile.ZipFile(stream)
    for entry, member in _entries(archive):
        # Opening the member validates its local header against the central directory.
        archive.open(entry).close()
        stream.seek(entry.header_offset)
        field_lengths = struct.unpack(
            _LOCAL_HEADER_FORMAT, stream.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
        )
        data_offset = stream.tell() + sum(field_lengths)
        if data_offset + entry.compress_size > size:
            raise zipfile.BadZipFile(
                f"{entry.filename} reaches beyond the end of its archive"
            )
        yield {**member, "path": path, "start": start + data_offset}


def _open_member_stream(member: dict) -> IO[bytes]:
    """Open a member as a decompressed stream that verifies its checksum at EOF."""
    entry = zipfile.ZipInfo(member["member_name"])
    path = member.get("path")
    entry.compress_type, entry.compress_size = member["method"], member["packed_size"]
    entry.CRC, entry.file_size = member["checksum"], member["size"]
    raw_stream = (
        open_range(path, member["start"], member["packed_size"])
        if path
        else io.BytesIO(member["packed"])
    )
    return zipfile.ZipExtFile(raw_stream, "r", entry)


def _iter_outer_members(file: dict) -> Iterator[dict]:
    if not file.get("path") and file["payload"] is None:
        raise zipfile.BadZipFile("The archive has no content")
    members = (
        _locate_members(file["path"], 0, file["file_bytes"])
        if "path" in file
        else _extract_compressed_members(io.BytesIO(file["payload"]))
    )
    for index, member in enumerate(members):
        yield {"file_id": file["file_id"], "member_place": [index], **member}


def _iter_nested_members(nested_archive: dict) -> Iterator[dict]:
    """Iterate over a nested archive's members.

    An archive stored uncompressed in a file is never read in full, so only its members' checksums are verified.
    """
    if nested_archive.get("path") and nested_archive["method"] == zipfile.ZIP_STORED:
        return _locate_members(
            nested_archive["path"],
            nested_archive["start"],
            nested_archive["packed_size"],
        )
    stream = _open_member_stream(nested_archive)
    fits_in_memory = nested_archive["size"] <= max(
        INFLATED_AT_ONCE, len(nested_archive.get("packed") or b"")
    )
    return _extract_compressed_members(
        io.BytesIO(stream.read()) if fits_in_memory else stream
    )


def _iter_csv_members(outer: dict) -> Iterator[dict]:
    """Yield CSV members depth-first with no nesting limit, raising if an archive contains itself."""
    ancestors, csv_index = {None: iter([outer])}, 0
    while ancestors:
        if (member := next(next(reversed(ancestors.values())), None)) is None:
            ancestors.popitem()
        elif member["member_name"].endswith(".csv"):
            yield {
                **member,
                "file_id": outer["file_id"],
                "member_place": [*outer["member_place"], csv_index],
            }
            csv_index += 1
        else:
            archive_key = (
                member["start"]
                if member.get("path")
                else hashlib.sha256(member["packed"]).digest()
            )
            if archive_key in ancestors:
                raise zipfile.BadZipFile("The archive contains itself")
            ancestors[archive_key] = _iter_nested_members(member)


def _iter_line_chunks(encodings: Mapping[str, str], member: dict) -> Iterator[dict]:
    matching_encodings = (
        encoding
        for pattern, encoding in encodings.items()
        if fnmatchcase(member["member_name"], pattern)
    )
    reader = io.TextIOWrapper(
        _open_member_stream(member),
        encoding=next(matching_encodings, DEFAULT_ENCODING),
        newline="\n",
    )
    lines = filter(
        None, (line.removesuffix("\n").removesuffix("\r") for line in reader)
    )
    header = next(lines, "").removeprefix("\N{BYTE ORDER MARK}")
    for index, chunk in enumerate(batched(lines, LINES_PER_CHUNK)):
        yield {
            **member,
            "header": header,
            "first_line_no": index * LINES_PER_CHUNK + 1,
            "lines": chunk,
        }

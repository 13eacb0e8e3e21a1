"""Read files inside Spark tasks using PyArrow's filesystem clients for shared disks, HDFS and object stores."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    **{
        scheme: scheme
        for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
    },
    **dict.fromkeys(("s3a", "s3n"), "s3"),
}
READ_BUFFER_BYTES = 2**20

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class StorageError(Exception):
    """A file could not be accessed. This does not imply corrupt content, so the task fails and is retried."""


def tasks_can_open(path: str) -> bool:
    """Return whether Arrow supports the scheme of a fully qualified Hadoop path."""
    return path.partition(":")[0] in ARROW_SCHEMES


def open_range(
    path: str, start: int, size: int, read_ahead: int = READ_BUFFER_BYTES
) -> io.BufferedReader:
    """Open a byte range of a file as a buffered, seekable file object."""
    return io.BufferedReader(_FileRangeReader(path, start, size), read_ahead)


def read_parquet(path: str) -> pa.Table:
    """Read a small Parquet directory written by Spark into an Arrow table."""
    with _wrap_storage_errors(path):
        fs, fs_path = _resolve_filesystem(path)
        return pq.read_table(
            fs_path,
            filesystem=fs,
            partitioning=None,
            use_threads=False,
            coerce_int96_timestamp_unit="us",
        )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    root_uri = f"{ARROW_SCHEMES[scheme]}://{quote(authority, safe=':@')}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    fs, base_path = _filesystem_cache[root_uri]
    return fs, base_path.rstrip("/") + uri_path


@contextmanager
def _wrap_storage_errors(path: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(f"{path} could not be read: {error}") from error


class _FileRangeReader(io.RawIOBase):
    def __init__(self, path: str, start: int, size: int):
        self._path = path
        self._start = start
        self._size = size
        self._place = 0
        with _wrap_storage_errors(path):
            fs, fs_path = _resolve_filesystem(path)
            self._file = fs.open_input_file(fs_path)
            if self._file.size() < start + size:
                raise OSError("it has become shorter since it was listed")

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._place, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("No byte lies before the first")
        self._place = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._place)
        if bytes_to_read <= 0:
            return 0
        with _wrap_storage_errors(self._path):
            content = self._file.read_at(bytes_to_read, self._start + self._place)
        buffer[: len(content)] = content
        self._place += len(content)
        return len(content)

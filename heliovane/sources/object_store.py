"""File-level I/O on executors, for operations that Spark's readers and writers don't support.

The readers skip empty files and names with a leading underscore, and the writers generate their own file names.
"""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane.sources import folders

_CHUNK_BYTES = 1 << 20

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs", "abfs")

# Matches temporary files from in-progress writes or failed tasks.
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.tmp")


def is_mounted(qualified_root: str) -> bool:
    """Return whether the lake is on a mounted file system, where modification times can be set."""
    return qualified_root.startswith("file:")


def arrow_uri(qualified_root: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow file system URI."""
    scheme, _, rest = qualified_root.partition(":")
    authority, slash, path = rest.removeprefix("//").partition("/")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{slash}{quote(path)}"


class ObjectStore:
    """Client for the files in a lake, addressed by keys relative to its root."""

    def __init__(self, qualified_root: str):
        self._files, base = fs.FileSystem.from_uri(arrow_uri(qualified_root))
        self._base = base.rstrip("/")

    def _path(self, key: str) -> str:
        if ".." in key.split("/"):
            raise ValueError(f"key leaves its folder: {key!r}")
        return f"{self._base}/{key}"

    def _entries(self, path: str) -> Iterator[tuple[str, int | None, int | None]]:
        """Yield a directory's entries. Mounted directories are scanned lazily because Arrow loads the full listing."""
        if isinstance(self._files, fs.LocalFileSystem):
            for entry in os.scandir(path):
                if entry.is_dir():
                    yield entry.name, None, None
                elif not _TEMP_FILE_PATTERN.fullmatch(entry.name):
                    yield entry.name, entry.stat().st_mtime_ns // 1_000, entry.stat().st_size
            return
        for info in self._files.get_file_info(fs.FileSelector(path)):
            if not info.is_file:
                yield info.base_name, None, None
            elif not _TEMP_FILE_PATTERN.fullmatch(info.base_name):
                yield info.base_name, info.mtime_ns // 1_000, info.size

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, int | None]]:
        """Yield the key, mtime in microseconds and size of each entry. Subdirectories have no mtime or size."""
        path = self._path(folder).rstrip("/")
        if self._files.get_file_info(path).type == fs.FileType.Directory:
            yield from (
                (posixpath.join(folder, name), *metadata)
                for name, *metadata in self._entries(path)
            )

    def make_folder(self, key: str) -> None:
        """Create a directory and its parents."""
        self._files.create_dir(self._path(key))

    def open(self, key: str) -> pa.NativeFile:
        """Open a file as a raw byte stream, without inferring compression from its extension."""
        return self._files.open_input_stream(self._path(key), compression=None)

    def chunks(self, key: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks."""
        with self.open(key) as source:
            while chunk := source.read(_CHUNK_BYTES):
                yield chunk

    @contextmanager
    def _drafting(self, key: str) -> Iterator[str]:
        """Yield a temporary path to write to, and rename it to ``key`` if the block succeeds."""
        folder = posixpath.dirname(key)
        self.make_folder(folder)
        temp_path = self._path(posixpath.join(folder, f".{uuid.uuid4().hex}.tmp"))
        yield temp_path
        self._files.move(temp_path, self._path(key))

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that task failures and retries are safe."""
        with self._drafting(key) as temp_path, self._files.open_output_stream(
            temp_path, compression=None
        ) as sink:
            yield sink

    def copy(self, source_key: str, target_key: str) -> None:
        """Copy a file within the store. Object stores use an atomic server-side copy and need no temporary file."""
        target_path = self._path(target_key)
        with (
            nullcontext(target_path)
            if self._files.type_name in _OBJECT_STORES
            else self._drafting(target_key)
        ) as path:
            self._files.copy_file(self._path(source_key), path)

    def delete(self, key: str) -> None:
        """Delete a file if it exists; an earlier task attempt may already have deleted it."""
        with suppress(FileNotFoundError):
            self._files.delete_file(self._path(key))

    def measure(self, key: str) -> tuple[int, str]:
        """Return a stored file's size and SHA-256 checksum."""
        size, digest = 0, hashlib.sha256()
        for chunk in self.chunks(key):
            size += len(chunk)
            digest.update(chunk)
        return size, digest.hexdigest()

    def set_modified(self, key: str, mtime_micros: int) -> None:
        """Set a file's modification time. Supported only on mounted file systems."""
        os.utime(self._path(key), ns=(mtime_micros * 1_000, mtime_micros * 1_000))


def iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Flatten Arrow record batches into row tuples, for per-file processing."""
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of at most ``batch_rows`` rows."""
    while chunk := list(islice(rows, batch_rows)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def map_with_store(
    df: DataFrame,
    lake_root: str,
    func: Callable[[ObjectStore, Iterator[tuple]], Iterator[tuple]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Map ``func`` over partitions. It takes the lake's store and a partition's rows, and yields rows of ``schema``."""
    root = folders.qualify_path(df.sparkSession, lake_root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            func(ObjectStore(root), iter_batch_rows(batches)), arrow_schema, batch_rows
        )

    return df.mapInArrow(process_partition, schema)


def run_with_store(
    df: DataFrame, lake_root: str, func: Callable[[ObjectStore, Iterator[tuple]], None]
) -> None:
    """Eagerly run ``func`` on each partition for its side effects on the lake's files. It must be idempotent."""

    def process_partition(
        store: ObjectStore, partition: Iterator[tuple]
    ) -> Iterator[tuple]:
        func(store, partition)
        return iter(())

    map_with_store(df, lake_root, process_partition, "key string").write.format(
        "noop"
    ).mode("append").save()

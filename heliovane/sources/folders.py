"""File system helpers that use the session's Hadoop configuration and credentials."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, target = resolve_path(spark, path)
    return file_system.exists(target)


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist in ``folder``, without listing it."""
    file_system, parent = resolve_path(spark, folder)
    return [
        f"{folder}/{name}"
        for name in names
        if file_system.exists(parent.suffix(f"/{name}"))
    ]


def _iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    file_system, target = resolve_path(spark, folder)
    if file_system.exists(target):
        entries = file_system.listStatusIterator(target)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def is_incomplete_write(spark: SparkSession, table: str) -> bool:
    """Return whether a table directory is missing, empty or contains only ``_temporary``, as after a failed write."""
    return all(name == "_temporary" for name in _iter_names(spark, table))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory exists and has an entry without a hidden or metadata prefix (``.`` or ``_``)."""
    return any(name[0] not in "._" for name in _iter_names(spark, folder))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it is missing. For small directories only."""
    return sorted(_iter_names(spark, folder))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, target = resolve_path(spark, folder)
    file_system.mkdirs(target)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    file_system, target = resolve_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(f"{path} already exists")
    if not file_system.rename(resolve_path(spark, draft)[1], target):
        raise OSError(f"could not rename {draft} to {path}")


def write_json_file(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file atomically."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    file_system, target = resolve_path(spark, temp_path)
    with closing(file_system.create(target)) as stream:
        stream.write(json.dumps(note).encode())
    publish(spark, temp_path, path)


def read_json_file(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_json_file`."""
    file_system, target = resolve_path(spark, path)
    with closing(file_system.open(target)) as stream:
        return json.loads(stream.readAllBytes())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)

"""List files as DataFrames of ``object_key``, ``last_modified`` and ``size_bytes``, and read their contents.

Listing and reading run on the executors. Spark's built-in readers hold the entire listing on the
driver and silently skip names such as ``_a.gz``, which can occur in the lake's raw layers.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.schemas import SITE
from heliovane.session import get_parallelism
from heliovane.sources.object_store import ObjectStore, map_with_store
from heliovane.sources.scratch import materialize_with_metric
from heliovane.sources.unpacking import gzip_status, iter_line_blocks

_FILE_COLUMNS = "object_key string, last_modified timestamp_ltz"
LISTING_SCHEMA = f"{_FILE_COLUMNS}, size_bytes long"

ENTRIES_PER_ROUND = 10_000

# Estimated overhead of opening a directory (in listed entries) and of opening a file (in bytes).
_FOLDER_COST = 20
_FILE_COST = 64 << 10
_BYTES_PER_TASK = 128 << 20


def file_name(key: Column) -> Column:
    """Extract the file name: the part of a key after the last slash."""
    return F.substring_index(key, "/", -1)


def site_folder(key: Column, prefix: str) -> Column:
    """Extract the first directory name under ``prefix`` from a key, or null if the key is not in such a directory."""
    relative_key = F.substr(key, F.lit(len(prefix) + 2))
    return F.when(
        key.startswith(f"{prefix}/") & relative_key.contains("/"),
        F.substring_index(relative_key, "/", 1),
    )


def landing_name(history_name: Column) -> Column:
    """Recover an archived file's landing name by stripping the run timestamp prefix. Null if there is no prefix."""
    separator_pos = F.instr(history_name, "_")
    return F.when(separator_pos > 0, F.substr(history_name, separator_pos + 1))


def _list_folders(folders_df: DataFrame, root: str, entries_per_turn: int) -> DataFrame:
    """Recursively list all files under the given directories, including empty files and unusual names.

    In each round, a task traverses a directory with a budget of ``entries_per_turn`` entries. Unvisited
    subdirectories are then repartitioned across executors, so a large tree is never listed by a single task.
    """

    def walk(store: ObjectStore, folders: Iterator[tuple]) -> Iterator[tuple]:
        for (start_folder,) in folders:
            pending, budget = [start_folder], entries_per_turn
            while pending and budget > 0:
                budget -= _FOLDER_COST
                for key, modified, size in store.entries(pending.pop()):
                    budget -= 1
                    if size is None and budget > 0:
                        pending.append(key)
                    else:
                        yield key, modified, size
            yield from ((folder, None, None) for folder in pending)

    is_folder = F.col("size_bytes").isNull()
    n_tasks = get_parallelism(folders_df.sparkSession)
    file_dfs = []
    while True:
        entries_df, n_pending = materialize_with_metric(
            map_with_store(folders_df, root, walk, LISTING_SCHEMA),
            "listing",
            F.count_if(is_folder),
        )
        file_dfs.append(entries_df.filter(~is_folder))
        if not n_pending:
            return reduce(DataFrame.union, file_dfs)
        folders_df = (
            entries_df.filter(is_folder)
            .select("object_key")
            .repartition(n_tasks, "object_key")
        )


def list_files(
    spark: SparkSession,
    root: str,
    folder: str = "",
    entries_per_turn: int = ENTRIES_PER_ROUND,
) -> DataFrame:
    """Recursively list all files under a directory of ``root``, with keys relative to ``root``."""
    return _list_folders(
        spark.range(1, numPartitions=1).select(F.lit(folder).alias("folder")),
        root,
        entries_per_turn,
    )


def list_site_files(sites_df: DataFrame, lake_root: str, prefix: str) -> DataFrame:
    """Recursively list all files under ``<prefix>/<site>/``, tagged with their ``source_stream``."""
    folders_df = sites_df.select(F.concat(F.lit(f"{prefix}/"), SITE).alias("folder"))
    distinct_folders_df = folders_df.repartition(
        get_parallelism(sites_df.sparkSession), "folder"
    ).distinct()
    files_df = _list_folders(distinct_folders_df, lake_root, ENTRIES_PER_ROUND)
    return files_df.select(site_folder(F.col("object_key"), prefix).alias(SITE), "*")


def build_inventory(objects_df: DataFrame) -> DataFrame:
    """Build an inventory of keys, modification times and sizes from objects with a ``content`` column."""
    return objects_df.select(
        "object_key",
        "last_modified",
        F.octet_length("content").cast("long").alias("size_bytes"),
    )


def site_files_in_inventory(
    inventory_df: DataFrame, sites_df: DataFrame, prefix: str
) -> DataFrame:
    """Like :func:`list_site_files`, but use a bucket inventory of ``object_key``, ``last_modified`` and ``size_bytes``.

    Object stores paginate a directory listing sequentially, so use an inventory for directories with millions of files.
    """
    key = F.col("object_key")
    tagged_df = inventory_df.select(
        site_folder(key, prefix).alias(SITE), key, "last_modified", "size_bytes"
    )
    return tagged_df.filter(~key.endswith("/")).join(sites_df, SITE, "left_semi")


def estimate_read_tasks(files_df: DataFrame) -> int:
    """Estimate the number of tasks needed to read the listed files."""
    total_cost = files_df.agg(F.sum(F.col("size_bytes") + _FILE_COST)).first()[0] or 0
    return max(get_parallelism(files_df.sparkSession), total_cost // _BYTES_PER_TASK)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a listing by key into :func:`estimate_read_tasks` partitions, regardless of directory layout."""
    return files_df.repartition(estimate_read_tasks(files_df), "object_key")


def with_gzip_status(files_df: DataFrame, root: str) -> DataFrame:
    """Return the listing with each file's gzip validation ``status``: ok, empty, not_gzip or damaged."""

    def validate_files(store: ObjectStore, rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            with store.open(row[0]) as source:
                yield *row, gzip_status(source)

    listing_df = files_df.select("object_key", "last_modified", "size_bytes")
    return map_with_store(
        listing_df, root, validate_files, f"{LISTING_SCHEMA}, status string"
    )


def read_lines(files_df: DataFrame, root: str) -> DataFrame:
    """Read the listed files, compressed or not, into rows of ``object_key``, 1-based ``line_no`` and ``line_text``.

    Bytes are preserved even if they aren't valid UTF-8. A decompression error fails the read and names the file.
    """

    def read_blocks(store: ObjectStore, keys: Iterator[tuple]) -> Iterator[tuple]:
        for (key,) in keys:
            with store.open(key) as source:
                first_line = 1
                for lines in iter_line_blocks(source, key):
                    yield key, first_line, lines
                    first_line += len(lines)

    schema = "object_key string, first_line long, lines array<binary>"
    blocks_df = map_with_store(
        files_df.select("object_key"), root, read_blocks, schema, batch_rows=64
    )
    lines_df = blocks_df.select(
        "object_key", "first_line", F.posexplode("lines").alias("offset", "line")
    )
    line_no = F.col("first_line") + F.col("offset")
    line_text = F.col("line").cast("string")
    return lines_df.select(
        "object_key", line_no.alias("line_no"), line_text.alias("line_text")
    )


def read_objects(spark: SparkSession, lake_root: str, prefix: str) -> DataFrame:
    """Recursively read ``object_key``, ``last_modified`` and ``content`` of all files under ``prefix``, of any name."""

    def read_files(store: ObjectStore, files: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, modified, b"".join(store.chunks(key))) for key, modified, _ in files
        )

    files_df = repartition_files(list_files(spark, lake_root, prefix))
    return map_with_store(
        files_df,
        lake_root,
        read_files,
        f"{_FILE_COLUMNS}, content binary",
        batch_rows=16,
    )

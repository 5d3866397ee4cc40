"""Readers for raw history: JSON Lines files with arbitrary names, usually gzipped, in one directory per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.schemas import SITE
from heliovane.sources import folders
from heliovane.sources.listing import (
    file_name,
    list_files,
    read_lines,
    estimate_read_tasks,
    repartition_files,
    with_gzip_status,
)
from heliovane.sources.parquet import append_rows, read_optional
from heliovane.sources.scratch import materialize
from heliovane.sources.unpacking import DAMAGED, NOT_GZIP


def list_history_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files in all site directories. Files directly under ``root`` have no site and are excluded."""
    if not folders.exists(spark, root):
        raise FileNotFoundError(f"no such folder: {root}")
    return list_files(spark, root).filter(F.col("object_key").contains("/"))


def read_history_files(
    files: DataFrame, root: str, skip_corrupt: bool = False
) -> DataFrame:
    """Read ``files`` into rows of ``source_stream``, ``file_name``, ``line_no``, ``line_text`` and ``object_key``.

    A file that can't be decompressed fails the read, or is skipped if ``skip_corrupt`` is set.
    """
    key, status = F.col("object_key"), F.col("status")
    if skip_corrupt:
        files = with_gzip_status(files, root).filter(
            (status != DAMAGED) & ~((status == NOT_GZIP) & key.endswith(".gz"))
        )
    site = F.substring_index(key, "/", 1).alias(SITE)
    return read_lines(files, root).select(
        site, file_name(key).alias("file_name"), "line_no", "line_text", key
    )


def read_history(
    spark: SparkSession, root: str, skip_corrupt: bool = False
) -> DataFrame:
    """Read all sites in one scan, returning ``source_stream``, ``file_name``, ``line_no`` and ``line_text`` per line."""
    return read_history_files(
        repartition_files(list_history_files(spark, root)), root, skip_corrupt
    ).drop("object_key")


def read_history_stream(
    spark: SparkSession, root: str, manifest_path: str, skip_corrupt: bool = False
) -> DataFrame:
    """Register new files in the manifest table at ``manifest_path`` and stream the lines of all registered files.

    The stream reads from the manifest, so its checkpoint doesn't grow with the number of history files.
    Registration is idempotent, even after a partial failure.
    """
    files = list_history_files(spark, root)
    new_files = materialize(
        files.join(
            read_optional(spark, manifest_path, files.schema), "object_key", "left_anti"
        ),
        "new",
    )
    append_rows(new_files, manifest_path)
    manifest_stream = spark.readStream.schema(files.schema).parquet(manifest_path)
    return read_history_files(
        manifest_stream.repartition(estimate_read_tasks(new_files), "object_key"),
        root,
        skip_corrupt,
    )

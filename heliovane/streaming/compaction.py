"""Compact a streaming table's small files into a verified copy with a few large files.

The source table is left unchanged, because its commit log references its files and its stream must be able to resume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliovane.schemas import SITE
from heliovane.session import tune_for_small_files
from heliovane.sources import folders
from heliovane.sources.parquet import read_table
from heliovane.sources.scratch import ManagedFolder, materialize

ROWS_PER_FILE = 10_000_000


class CompactionError(RuntimeError):
    """The compacted copy does not match the source table and was not published."""


def _read_with_file_column(
    spark: SparkSession, table: str, schema: StructType
) -> DataFrame:
    """Read a table with a ``file`` column. Null and empty sites share a partition, so both are normalized to ''."""
    return (
        read_table(spark, table, schema)
        .withColumn("file", F.col("_metadata.file_name"))
        .fillna("", [SITE])
    )


def _compute_site_stats(rows: DataFrame, schema: StructType) -> DataFrame:
    """Compute the file count, row count, time range and checksum for each site.

    The checksum ignores row order but is sensitive to duplicates and null positions.
    """
    row_hash = F.xxhash64(
        *schema.names, *(F.col(name).isNull() for name in schema.names)
    )
    file_stats = rows.groupBy(SITE, "file").agg(
        F.count("*").alias("n_rows"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    )
    site_stats = file_stats.groupBy(SITE).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.sum("checksum").alias("checksum"),
        F.count("*").alias("n_files"),
    )
    return materialize(site_stats, "inventory")


def _write_compact(
    rows: DataFrame, inventory: DataFrame, path: str, rows_per_file: int
) -> None:
    """Hash each site's files into the fewest buckets its row count requires, and write each bucket as one file."""
    n_groups = F.ceil(F.col("n_rows") / rows_per_file).alias("n_groups")
    joined_df = rows.join(inventory.select(SITE, n_groups), SITE)
    repartitioned_df = joined_df.repartition(
        SITE, F.pmod(F.xxhash64("file"), "n_groups")
    ).drop("file", "n_groups")
    with tune_for_small_files(rows.sparkSession, many_folders=True):
        repartitioned_df.write.option("maxRecordsPerFile", 0).parquet(
            path, partitionBy=SITE
        )


def compact_table(
    spark: SparkSession,
    table: str,
    copy: str,
    schema: StructType,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact a site-partitioned table's committed rows into the new path ``copy`` and return a per-site report.

    The output is staged, then published only after it has been read back and verified against the source.
    """
    if folders.exists(spark, copy):
        raise FileExistsError(f"{copy} already exists; compact into a new path")
    source_df = _read_with_file_column(spark, table, schema)
    stats_before = _compute_site_stats(source_df, schema)

    staging_dir = ManagedFolder(
        spark, folders.qualify_path(spark, copy).rpartition("/")[0]
    )
    try:
        staging_path = f"{staging_dir.path}/draft"
        _write_compact(source_df, stats_before, staging_path, rows_per_file)
        stats_after = _compute_site_stats(
            _read_with_file_column(spark, staging_path, schema), schema
        )
        report = stats_before.withColumnRenamed("n_files", "files_before").join(
            stats_after.withColumnRenamed("n_files", "files_after"),
            [SITE, "n_rows", "checksum"],
            "full",
        )
        if not report.filter(
            F.col("files_before").isNull() | F.col("files_after").isNull()
        ).isEmpty():
            raise CompactionError(f"the compacted copy of {table} differs from it")
        folders.publish(spark, staging_path, copy)
    finally:
        staging_dir.remove()
    return report.select(
        SITE,
        "n_rows",
        stats_after.first_dt,
        stats_after.last_dt,
        "files_before",
        "files_after",
    )

"""Restore tables as files in a scratch lake, so that jobs can be tested without touching the live lake."""

import gzip
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators.gold import to_gold, with_calendar
from heliovane.schemas import OBSERVATION, SITE
from heliovane.session import get_parallelism
from heliovane.sources import folders
from heliovane.sources.csv_export import export_csv
from heliovane.sources.lake import Lake
from heliovane.sources.listing import build_inventory, site_folder
from heliovane.sources.object_store import ObjectStore, is_mounted, run_with_store
from heliovane.sources.parquet import append_rows
from heliovane.sources.scratch import new_scratch_path
from heliovane.sources.tables import Source, landing_prefix, load, load_repartitioned

_LINES_PER_WRITE = 1_000


def scratch_lake(spark: SparkSession, **prefixes: str) -> Lake:
    """Create an empty lake in shared scratch space."""
    return Lake(new_scratch_path(spark, "lake"), **prefixes)


def _write_lines(store: ObjectStore, lines: Iterator[tuple]) -> None:
    for key, file_lines in groupby(lines, key=itemgetter(0)):
        with store.create(key) as sink, gzip.GzipFile(
            "", "wb", 1, sink, mtime=0
        ) as gzip_file:
            while batch := [*map(itemgetter(1), islice(file_lines, _LINES_PER_WRITE))]:
                gzip_file.write("\n".join([*batch, ""]).encode())


def restore_history(lines: DataFrame, lake: Lake) -> None:
    """Write ``history_lines`` as gzipped JSON Lines files with their original names, one directory per site."""
    spark = lines.sparkSession
    folders.make_folder(spark, lake.history)
    keyed_df = lines.withColumn(
        "key", F.concat_ws("/", F.lit(lake.history_prefix), SITE, "file_name")
    )
    sorted_df = keyed_df.repartition(
        get_parallelism(spark), "key"
    ).sortWithinPartitions("key", "line_no")
    run_with_store(sorted_df.select("key", "line_text"), lake.root, _write_lines)


def restore_landing(objects_df: DataFrame, lake: Lake) -> DataFrame | None:
    """Write the ``landing_objects`` under site directories as files, preserving modification times where supported.

    Object stores assign their own modification times. In that case, return an inventory with the
    original times to use in place of a listing.
    """
    can_set_mtime = is_mounted(folders.qualify_path(objects_df.sparkSession, lake.root))

    def write_objects(store: ObjectStore, rows: Iterator[tuple]) -> None:
        for key, modified, content in rows:
            if key.endswith("/"):
                store.make_folder(key)
                continue
            with store.create(key) as sink:
                sink.write(content)
            if can_set_mtime:
                store.set_modified(key, modified)

    site_objects_df = objects_df.filter(
        site_folder(F.col("object_key"), lake.landing_prefix).isNotNull()
    )
    output_df = site_objects_df.select(
        "object_key", F.unix_micros("last_modified").alias("modified"), "content"
    )
    run_with_store(output_df, lake.root, write_objects)
    return None if can_set_mtime else build_inventory(objects_df)


def restore_landing_from_source(
    spark: SparkSession, source: Source, lake: Lake
) -> DataFrame | None:
    """Run :func:`restore_landing` on a source's landing objects, remapping their keys to the lake's landing prefix."""
    key = F.col("object_key")
    prefix = landing_prefix(source)
    objects_df = load_repartitioned(spark, source, "landing_objects").filter(
        key.startswith(f"{prefix}/")
    )
    target_key = F.concat(
        F.lit(lake.landing_prefix), F.substr(key, F.lit(len(prefix) + 1))
    )
    return restore_landing(objects_df.withColumn("object_key", target_key), lake)


def create_lake_with_history(
    spark: SparkSession, source: Source, **prefixes: str
) -> Lake:
    """Create a scratch lake populated with the source's history files."""
    lake = scratch_lake(spark, **prefixes)
    restore_history(load(spark, source, "history_lines"), lake)
    return lake


def restore_processed_stream(stream_readings_df: DataFrame, lake: Lake) -> None:
    """Write stream readings as the processed-stream table, matching the output of the second streaming stage."""
    append_rows(
        with_calendar(stream_readings_df.select(*OBSERVATION.names)),
        lake.processed_stream,
        SITE,
    )


def restore_gold_csv(readings_df: DataFrame, lake: Lake) -> None:
    """Write readings as gold CSV exports, partitioned by year.

    A task that writes very many year partitions falls back to sorting, so load ``readings_df`` with small input splits.
    """
    gold_df = to_gold(readings_df)
    export_csv(
        gold_df.withColumn("year", F.year("obs_date")),
        lake.gold_csv,
        partition_by="year",
    )

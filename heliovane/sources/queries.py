"""Queries that exercise each reader and writer with a round trip through a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators import envelopes
from heliovane.operators.gold import union_tables
from heliovane.operators.normalize import parse_lines, refine_lines
from heliovane.schemas import GOLD, OBSERVATION, PROCESSED, SITE
from heliovane.session import with_max_split_bytes
from heliovane.sources import csv_export
from heliovane.sources.history import read_history
from heliovane.sources.parquet import read_optional, read_table, replace_table
from heliovane.sources.restore import (
    create_lake_with_history,
    restore_gold_csv,
    restore_processed_stream,
    scratch_lake,
)
from heliovane.sources.tables import (
    SHORT_SPLIT_BYTES,
    Source,
    load,
    load_gold,
    table_path,
)


def scan_json_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each non-blank history line into an envelope with an inferred nested schema."""
    documents_df = parse_lines(
        read_history(spark, create_lake_with_history(spark, source).history)
    )
    return envelopes.with_inferred_envelope(documents_df).drop("document")


def history_envelopes(
    spark: SparkSession, source: Source, all_fields: bool = False
) -> DataFrame:
    """Parse each non-blank history line into typed, nested columns."""
    return envelopes.parse_history_envelopes(
        read_history(spark, create_lake_with_history(spark, source).history), all_fields
    )


def tag_site(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines in each history file, tagged with the site from its directory name."""
    lines_df = read_history(spark, create_lake_with_history(spark, source).history)
    return lines_df.groupBy(SITE, "file_name").agg(F.count("*").alias("n_lines"))


def union_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw history files of all sites into a single typed table."""
    return refine_lines(
        read_history(spark, create_lake_with_history(spark, source).history)
    )


def scan_parquet(spark: SparkSession, source: Source) -> DataFrame:
    """Read the refined table with its explicit schema."""
    return read_table(spark, table_path(source, "readings"), OBSERVATION)


def scan_stream_output(spark: SparkSession, source: Source) -> DataFrame:
    """Read the processed-stream table, recovering the site column from its partition directories."""
    lake = scratch_lake(spark)
    restore_processed_stream(load(spark, source, "stream_readings"), lake)
    return read_table(spark, lake.processed_stream, PROCESSED)


def scan_optional(spark: SparkSession, source: Source) -> DataFrame:
    """Union two stream tables, one of which doesn't exist yet."""
    paths = [
        table_path(source, "stream_readings"),
        scratch_lake(spark).processed_stream,
    ]
    return union_tables(*(read_optional(spark, path, OBSERVATION) for path in paths))


def scan_csv_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Export the gold table to nested CSV directories and read it back with its schema."""
    lake = scratch_lake(spark)
    restore_gold_csv(
        load(with_max_split_bytes(spark, SHORT_SPLIT_BYTES), source, "readings"), lake
    )
    return csv_export.read_csv_tree(spark, lake.root, GOLD)


def export_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Export the gold table to CSV and read it back."""
    path = scratch_lake(spark).gold_csv
    csv_export.export_csv(load_gold(spark, source), path)
    return csv_export.read_csv_tree(spark, path, GOLD)


def parse_export_date(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows per date in the CSV export, with ``obs_date`` parsed back to a date."""
    return (
        export_csv(spark, source).groupBy("obs_date").agg(F.count("*").alias("n_rows"))
    )


def write_parquet(spark: SparkSession, source: Source) -> DataFrame:
    """Write the readings as an unpartitioned table and read them back."""
    return replace_table(load(spark, source, "readings"), scratch_lake(spark).refined)


def write_partitioned(spark: SparkSession, source: Source) -> DataFrame:
    """Write the readings partitioned by site and read them back."""
    return replace_table(
        load(spark, source, "readings"), scratch_lake(spark).refined, SITE
    )

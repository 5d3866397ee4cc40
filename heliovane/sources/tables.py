"""Load the input tables of the built-in queries from a live lake or a snapshot.

A snapshot is a directory that stores each table as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators.gold import to_gold
from heliovane.schemas import (
    FAULT_TICKET,
    HISTORY_LINE,
    LANDED,
    LANDING_OBJECT,
    MESSAGE,
    OBSERVATION,
    SITE_CONFIG,
)
from heliovane.session import with_max_split_bytes
from heliovane.sources.history import read_history
from heliovane.sources.lake import Lake
from heliovane.sources.listing import build_inventory, list_files, read_objects
from heliovane.sources.parquet import create_empty_df, read_table

Source = str | Lake
"""A live lake, or the path of a snapshot directory."""

TABLES = {
    "sites": SITE_CONFIG,
    "landing_objects": LANDING_OBJECT,
    "history_lines": HISTORY_LINE,
    "readings": OBSERVATION,
    "topic_messages": MESSAGE,
    "stream_readings": LANDED,
    "sensor_faults": FAULT_TICKET,
}

SHORT_SPLIT_BYTES = 16 << 20


def table_path(source: Source, name: str) -> str:
    """Return a table's Parquet path. A live lake stores its landing and history data as raw files instead."""
    if not isinstance(source, Lake):
        return f"{str(source).rstrip('/')}/{name}.parquet"
    paths = {
        "sites": source.sites,
        "readings": source.refined,
        "topic_messages": source.topic_mirror,
        "stream_readings": source.raw_stream,
        "sensor_faults": source.sensor_faults,
    }
    return paths[name]


def with_landing_time(raw_stream_df: DataFrame) -> DataFrame:
    """Fill null ``landed_at`` values in a scan of the raw-stream table with the file modification time."""
    return raw_stream_df.withColumn(
        "landed_at", F.coalesce("landed_at", "_metadata.file_modification_time")
    )


def load(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load one of the :data:`TABLES` by name."""
    if not isinstance(source, Lake):
        return spark.read.schema(TABLES[name]).parquet(table_path(source, name))
    if name == "landing_objects":
        return read_objects(spark, source.root, source.landing_prefix)
    if name == "history_lines":
        return read_history(spark, source.history)
    df = read_table(spark, table_path(source, name), TABLES[name])
    return with_landing_time(df) if name == "stream_readings" else df


def landing_prefix(source: Source) -> str:
    """Return the key prefix of a source's landing objects."""
    return source.landing_prefix if isinstance(source, Lake) else Lake.landing_prefix


def load_landing_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Load the landing objects' keys, modification times and sizes. A live lake's files are listed but not opened."""
    if isinstance(source, Lake):
        return list_files(spark, source.root, source.landing_prefix)
    return build_inventory(load(spark, source, "landing_objects"))


def load_repartitioned(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load a table for expensive per-row work, repartitioning a snapshot table with few splits across all cores."""
    df = load(spark, source, name)
    n_cores = spark.sparkContext.defaultParallelism
    if isinstance(source, Lake) or 2 * df.rdd.getNumPartitions() > n_cores:
        return df
    return df.repartition(n_cores, *df.columns)


def load_with_small_splits(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load a table with small splits, for high-cardinality aggregations where a task holds all its input in memory.

    Each task reads at most :data:`SHORT_SPLIT_BYTES` of Parquet, or one row group if that is larger.
    """
    df = load(with_max_split_bytes(spark, SHORT_SPLIT_BYTES), source, name)
    # The union rebinds the DataFrame to the caller's session, whose config applies to everything but the scan.
    return create_empty_df(spark, df.schema).union(df)


def load_gold(spark: SparkSession, source: Source) -> DataFrame:
    """Load the readings as gold rows, scored on the fly. Unused columns are pruned and never computed."""
    return to_gold(load(spark, source, "readings"))

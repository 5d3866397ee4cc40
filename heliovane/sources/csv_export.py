"""Read and write CSV exports of tables, for consumers that don't support Parquet."""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from heliovane.session import clone_session, tune_for_small_files
from heliovane.sources import folders
from heliovane.sources.listing import list_files, repartition_files
from heliovane.sources.object_store import ObjectStore, map_with_store
from heliovane.sources.parquet import create_empty_df

ROWS_PER_FILE = 1_000_000
MAX_COLUMNS = 1_000
MAX_OPEN_FILES = 100

# Use RFC 4180 quoting and preserve whitespace so that any site name round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, path: str, single_file: bool = False, partition_by: str | None = None
) -> None:
    """Overwrite the CSV export at ``path``. Every file has a header.

    ``single_file`` makes one task write all rows, so use it only for exports meant to be opened manually.
    With ``partition_by``, each task keeps a writer open per output partition instead of buffering rows. A task
    that reaches :data:`MAX_OPEN_FILES` writers sorts its remaining rows by partition, spilling to disk if needed.
    """
    if partition_by is not None:
        # The union rebinds the DataFrame to a cloned session, isolating this setting from concurrent writes.
        write_session = clone_session(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
        )
        df = create_empty_df(write_session, df.schema).union(df)
    if single_file:
        writer = df.repartition(1).write.option("maxRecordsPerFile", 0)
    else:
        writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    with tune_for_small_files(df.sparkSession):
        writer.options(partitionOverwriteMode="static", **_CSV_OPTIONS).csv(
            path, mode="overwrite"
        )


def _read_header(store: ObjectStore, key: str) -> list[str]:
    with store.open(key) as source:
        return next(
            filter(None, csv.reader(io.TextIOWrapper(source, "utf-8-sig", newline=""))),
            [],
        )


def _extend_schema_from_headers(
    schema: StructType, files: DataFrame, root: str
) -> StructType:
    """Extend ``schema`` with a string column for each extra name in the file headers."""

    def read_column_names(store: ObjectStore, keys: Iterator[tuple]) -> Iterator[tuple]:
        return iter({(name,) for (key,) in keys for name in _read_header(store, key)})

    header_names = (
        map_with_store(files, root, read_column_names, "name string")
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(header_names) > MAX_COLUMNS:
        raise ValueError(
            f"the CSV files under {root} name more than {MAX_COLUMNS} columns; do they have headers?"
        )
    extra_names = sorted({name for (name,) in header_names} - set(schema.names))
    return StructType(
        [*schema, *(StructField(name, StringType()) for name in extra_names)]
    )


def _read_file(
    store: ObjectStore, key: str, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if not (header := _read_header(store, key)):
        return
    if set(header).isdisjoint(arrow_schema.names):
        raise ValueError(f"{key} has none of the table's columns")
    # Parse unquoted empty fields as null and quoted ones as empty strings.
    convert_options = arrow_csv.ConvertOptions(
        column_types=arrow_schema,
        include_columns=arrow_schema.names,
        include_missing_columns=True,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    read_options = arrow_csv.ReadOptions(use_threads=False)
    parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
    try:
        with store.open(key) as source:
            yield from arrow_csv.open_csv(
                source, read_options, parse_options, convert_options
            )
    except pa.ArrowInvalid as error:
        raise ValueError(f"{key} doesn't fit the table: {error}") from error


def read_csv_tree(
    spark: SparkSession, root: str, schema: StructType, other_columns: bool = False
) -> DataFrame:
    """Recursively read every ``*.csv`` under ``root`` into one DataFrame, which is empty if there are no files.

    Each file's columns are matched to ``schema`` by exact header name, and missing columns are null.
    With ``other_columns``, extra columns are kept as strings. A type mismatch, or a file with none of
    the expected columns, raises an error instead of producing nulls.
    Only ``_temporary`` directories, which hold the uncommitted files of a running export, are skipped.
    """
    key = F.col("object_key")
    is_export = key.endswith(".csv") & ~F.array_contains(
        F.split(key, "/"), "_temporary"
    )
    files = repartition_files(list_files(spark, root).where(is_export)).select(key)
    if other_columns:
        schema = _extend_schema_from_headers(schema, files, root)
    qualified_root = folders.qualify_path(spark, root)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(qualified_root)
        for batch in batches:
            for object_key in batch["object_key"].to_pylist():
                yield from _read_file(store, object_key, arrow_schema)

    return files.mapInArrow(read_files, schema)

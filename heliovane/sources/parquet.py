"""Read and write path-based Parquet tables. Reads always use an explicit schema."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliovane.session import tune_for_small_files
from heliovane.sources import folders
from heliovane.sources.scratch import ManagedFolder, new_scratch_path

# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def cluster_by_partition(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows by the partition column to avoid small files. Spark splits skewed partitions."""
    return rows if partition_by is None else rows.hint("rebalance", partition_by)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its columns in ``schema`` order.

    The explicit schema stops a site name such as ``007`` from being inferred as a number. For a
    table written by a streaming sink, only committed files are read.
    """
    with tune_for_small_files(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_required(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_table`, but raise on a directory left by a failed write instead of treating it as empty."""
    df = read_table(spark, path, schema)
    if folders.is_incomplete_write(spark, path):
        raise FileNotFoundError(
            f"{path} holds no table; the job that writes it has not succeeded"
        )
    return df


def read_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame for a missing table. An unreadable table still raises."""
    if folders.exists(spark, path):
        return read_table(spark, path, schema)
    return create_empty_df(spark, schema)


def get_partition_values(rows: DataFrame, partition_by: str) -> list[str]:
    """Collect a partition column's distinct values as strings. Its cardinality must be bounded, as with dates."""
    return [
        row[0]
        for row in rows.select(partition_by)
        .distinct()
        .select(F.col(partition_by).cast("string"))
        .collect()
    ]


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: str,
    values: Iterable[str],
) -> DataFrame:
    """Read only the given partitions, without listing the rest of the table."""
    escaped = (
        _ESCAPED_IN_FOLDER_NAMES.sub(lambda match: f"%{ord(match[0]):02X}", value)
        for value in values
    )
    paths = [
        *map(
            folders.escape_glob,
            folders.find_existing_paths(
                spark, path, (f"{partition_by}={name}" for name in escaped)
            ),
        )
    ]
    if not paths:
        return create_empty_df(spark, schema)
    with tune_for_small_files(spark):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*paths)
            .select(*schema.names)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _write(
    rows: DataFrame, path: str, mode: str, partition_by: str | None, **options: str
) -> None:
    with tune_for_small_files(rows.sparkSession, many_folders=partition_by is not None):
        rows.write.options(**options).parquet(path, mode=mode, partitionBy=partition_by)


def write_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the table at ``path``. Not atomic: a failed write leaves neither the old data nor the new."""
    _write(rows, path, "overwrite", partition_by, partitionOverwriteMode="static")


@contextmanager
def _stage_rows(rows: DataFrame) -> Iterator[DataFrame]:
    """Write rows to a staging table in scratch space and yield it. The table is removed only if the block succeeds."""
    staging = ManagedFolder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "draft")
    )
    write_table(rows, staging.path)
    yield read_table(rows.sparkSession, staging.path, rows.schema)
    staging.remove()


def replace_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite an entire table, dropping stale partitions, and read it back.

    An existing table is not modified until all new rows are staged, so unreadable input leaves it
    intact. ``derive`` adds columns after the rebalance, to keep them out of the shuffle. An empty
    string in the partition column is written to the null partition and read back as null.
    """
    with (
        _stage_rows(rows)
        if folders.exists(rows.sparkSession, path)
        else nullcontext(rows)
    ) as input_df:
        output_df = cluster_by_partition(input_df, partition_by)
        if derive is not None:
            output_df = derive(output_df)
        write_table(output_df, path, partition_by)
    return read_table(rows.sparkSession, path, output_df.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    _write(
        cluster_by_partition(rows, partition_by),
        path,
        "overwrite",
        partition_by,
        partitionOverwriteMode="dynamic",
    )


def append_rows(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows as new files, without rewriting existing ones."""
    _write(cluster_by_partition(rows, partition_by), path, "append", partition_by)

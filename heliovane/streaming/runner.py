"""Streaming query helpers: Parquet sources, append sinks and micro-batch handlers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from heliovane.session import tune_for_small_files
from heliovane.sources import folders
from heliovane.sources.parquet import cluster_by_partition, write_table

_COMMIT_LOG = "_spark_metadata"
_STAGING = "_staging"


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job: checkpoint location and trigger interval.

    If ``every`` is set, e.g. to ``"30 seconds"``, the job runs until stopped. Otherwise it processes the
    available input and terminates. In both cases the next run resumes from the checkpoint. A job that
    maintains a merge-on-read table compacts its deltas every ``fold_every`` batches.
    """

    checkpoint: str
    every: str | None = None
    fold_every: int = 24

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def is_first(self, spark: SparkSession) -> bool:
        """Return True if the job has never been started from this checkpoint."""
        return not folders.exists(spark, f"{self.checkpoint}/metadata")


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    run: Run,
    is_partitioned: bool = False,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if run.every is None else {"processingTime": run.every}
    )
    with tune_for_small_files(spark, is_partitioned):
        return (
            writer.option("checkpointLocation", run.checkpoint)
            .trigger(**trigger)
            .start()
        )


def append_stream(
    rows: DataFrame,
    path: str,
    run: Run,
    partition_by: str | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, committing each batch atomically.

    ``derive`` adds columns after repartitioning, so the derived columns are not shuffled.
    A new checkpoint is rejected if the table has committed batches, because Spark would skip the reused batch ids.
    """
    spark = rows.sparkSession
    if run.is_first(spark) and folders.has_data(spark, f"{path}/{_COMMIT_LOG}"):
        raise FileExistsError(
            f"{path} was written from another checkpoint; a new one would lose rows"
        )
    clustered_df = cluster_by_partition(rows, partition_by)
    writer = (
        (clustered_df if derive is None else derive(clustered_df))
        .writeStream.format("parquet")
        .option("path", path)
    )
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    return _start_query(spark, writer, run, partition_by is not None)


def _append_batch_to_tables(
    batch_df: DataFrame,
    batch_id: int,
    routes: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> None:
    """Stage each table's output, write a marker and publish the files. Retrying a staged batch only publishes."""
    spark = batch_df.sparkSession
    marker_path = f"{next(iter(routes))}/{_STAGING}/_batch"
    if not folders.exists(spark, marker_path) or folders.read_json_file(
        spark, marker_path
    ) != {"batch_id": batch_id}:
        batch_df.persist()
        try:
            for table, transform in routes.items():
                write_table(transform(batch_df), f"{table}/{_STAGING}")
        finally:
            batch_df.unpersist()
        folders.write_json_file(spark, marker_path, {"batch_id": batch_id})
    for table in routes:
        for file_name in folders.list_names(spark, f"{table}/{_STAGING}"):
            if file_name.endswith(".parquet"):
                folders.publish(
                    spark, f"{table}/{_STAGING}/{file_name}", f"{table}/{file_name}"
                )


def start_fan_out(
    rows: DataFrame, routes: Mapping[str, Callable[[DataFrame], DataFrame]], run: Run
) -> StreamingQuery:
    """Fan out a stream to multiple tables with exactly-once appends, computing each batch only once.

    ``routes`` maps each table path to the transform that selects its rows from a batch.
    """
    spark = rows.sparkSession
    for table in routes:
        if folders.exists(spark, f"{table}/{_COMMIT_LOG}") or (
            run.is_first(spark) and folders.has_data(spark, table)
        ):
            raise FileExistsError(f"{table} was written from another checkpoint")
    return for_each_batch(
        rows,
        lambda batch_df, batch_id: _append_batch_to_tables(batch_df, batch_id, routes),
        run,
    )


def for_each_batch(
    rows: DataFrame, handler: Callable[[DataFrame, int], None], run: Run
) -> StreamingQuery:
    """Call ``handler`` with every batch and its id. The last batch is replayed after a crash."""
    return _start_query(rows.sparkSession, rows.writeStream.foreachBatch(handler), run)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and propagate the error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()

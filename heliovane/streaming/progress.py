"""Log each streaming stage's batch progress to the ``_progress`` directory of its output table."""

import json
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from heliovane.sources import folders
from heliovane.sources.parquet import create_empty_df

_OBSERVATION_NAME = "hop"
_BUSY, _IDLE = "batches", "idle"
_HEARTBEAT_INTERVAL_SECONDS = 60

# ``read_through`` is in epoch microseconds and the other times are in epoch seconds.
_PROGRESS_SCHEMA = "started_at double, finished_at double, n_rows long, mean_origin double, read_through long, n_behind long"


def observe_input_metrics(df: DataFrame) -> DataFrame:
    """Attach per-batch metrics to a stage's input: row count, mean origin time and latest file modification time.

    The origin time is ``sent_at`` if that column exists, and the file modification time otherwise.
    """
    try:
        file_mtime = df.metadataColumn("_metadata")["file_modification_time"]
    except AnalysisException:
        file_mtime = F.lit(None).cast("timestamp_ltz")
    origin_col = "sent_at" if "sent_at" in df.columns else "file_written"
    metrics = (
        F.count("*").alias("n_rows"),
        F.avg(F.unix_micros(origin_col) / 1e6).alias("mean_origin"),
        F.max(F.unix_micros("file_written")).alias("read_through"),
    )
    return (
        df.withColumn("file_written", file_mtime)
        .observe(_OBSERVATION_NAME, *metrics)
        .drop("file_written")
    )


def get_consumer_lag(source_progress: dict) -> int | None:
    """Return a batch's consumer lag summed over topics and partitions, or None if there are no broker offsets."""
    latest_offsets = source_progress.get("latestOffset")
    end_offsets = source_progress.get("endOffset")
    if (
        not (isinstance(latest_offsets, dict) and isinstance(end_offsets, dict))
        or "logOffset" in latest_offsets
    ):
        return None
    return sum(
        sum(offsets.values()) - sum(end_offsets.get(topic, {}).values())
        for topic, offsets in latest_offsets.items()
    )


def _record_progress(spark: SparkSession, progress: dict, table: str) -> None:
    started_at = datetime.fromisoformat(progress["timestamp"]).timestamp()
    record = progress.get("observedMetrics", {}).get(_OBSERVATION_NAME, {}) | {
        "started_at": started_at,
        "finished_at": started_at
        + progress["durationMs"].get("triggerExecution", 0) / 1_000,
        "n_behind": get_consumer_lag(progress["sources"][0]),
    }
    log_type, record_id = (
        (_BUSY, started_at * 1_000)
        if record.get("n_rows")
        else (_IDLE, started_at // _HEARTBEAT_INTERVAL_SECONDS)
    )
    path = f"{table}/_progress/{log_type}/{progress['timestamp'][:10]}/{record_id:.0f}.json"
    if not folders.exists(spark, path):
        folders.write_json_file(spark, path, record)


def monitor_query(spark: SparkSession, query: StreamingQuery, table: str) -> None:
    """Wait for a query to terminate, logging every batch and one heartbeat per idle minute.

    The query's input must be instrumented with :func:`observe_input_metrics`.
    Query failures are propagated, and the query is stopped if the wait is interrupted.
    """
    last_logged_at, is_terminated = "", False
    try:
        while not is_terminated:
            is_terminated = query.awaitTermination(timeout=1)
            if (
                query.lastProgress is None
                or query.lastProgress.timestamp == last_logged_at
            ):
                continue
            for progress in query.recentProgress:
                if progress.timestamp > last_logged_at:
                    _record_progress(spark, json.loads(progress.json), table)
                    last_logged_at = progress.timestamp
    finally:
        query.stop()


def read_recent_progress(spark: SparkSession, table: str) -> DataFrame:
    """Read a stage's progress records for the last two days with batches and the last two with idle heartbeats."""
    log_dirs = [f"{table}/_progress/{log_type}" for log_type in (_BUSY, _IDLE)]
    day_paths = [
        folders.escape_glob(f"{log_dir}/{day}")
        for log_dir in log_dirs
        for day in folders.list_names(spark, log_dir)[-2:]
    ]
    return (
        spark.read.json(day_paths, _PROGRESS_SCHEMA, pathGlobFilter="*.json")
        if day_paths
        else create_empty_df(spark, StructType.fromDDL(_PROGRESS_SCHEMA))
    )

"""Health metrics for the streaming stages, computed from progress logs so they are available even if a stage is down."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.schemas import MESSAGE, OBSERVATION
from heliovane.sources import folders
from heliovane.sources.lake import Lake
from heliovane.sources.parquet import read_optional, read_table
from heliovane.streaming.progress import read_recent_progress

_HEALTH_SCHEMA = (
    "hop string, backlog long, rows_per_second double, mean_latency_seconds double, "
    "oldest_wait_seconds double, idle_seconds double, is_stalled boolean"
)


class StageHealth(NamedTuple):
    """Health metrics for one stage. Unavailable metrics are None."""

    backlog: int | None
    rows_per_second: float
    mean_latency_seconds: float | None
    oldest_wait_seconds: float | None
    idle_seconds: float | None
    is_stalled: bool


def _measure_backlog(
    source_df: DataFrame, last_read_mtime: int | None
) -> tuple[int, float | None]:
    """Return the row count and earliest modification time of unread files.

    Only files newer than the last one read are scanned.
    """
    file_mtime = F.unix_micros("_metadata.file_modification_time")
    unread_df = (
        source_df
        if last_read_mtime is None
        else source_df.filter(file_mtime > last_read_mtime)
    )
    return tuple(unread_df.agg(F.count("*"), F.min(file_mtime) / 1e6).first())


def compute_stage_health(
    progress_df: DataFrame,
    source_df: DataFrame | None,
    now: datetime,
    stall_after: float,
    period: float = 300.0,
) -> StageHealth:
    """Compute a stage's health from its progress records and its source table, if any.

    Throughput and latency cover the last ``period`` seconds. Rows count as processed regardless of
    their sink, including dead-letter tables. The stage is stalled if a row has been pending for more than
    ``stall_after`` seconds and no batch has completed in that time. Without a source table, the backlog is
    the last reported consumer lag, and the stage is stalled if it has logged no batch or heartbeat in that time.
    """

    def seconds_since(timestamp: float | None) -> float | None:
        return None if timestamp is None else now.timestamp() - timestamp

    def is_stale(timestamp: float | None) -> bool:
        return timestamp is None or seconds_since(timestamp) > stall_after

    finished_at = F.col("finished_at")
    n_recent_rows = F.when(finished_at > now.timestamp() - period, F.col("n_rows"))
    latency = F.try_divide(
        F.sum(n_recent_rows * (finished_at - F.col("mean_origin"))),
        F.sum(n_recent_rows),
    )
    stats = progress_df.agg(
        F.max("read_through").alias("read_through"),
        F.max_by("n_behind", finished_at).alias("n_behind"),
        F.coalesce(F.sum(n_recent_rows) / period, F.lit(0.0)).alias("rate"),
        latency.alias("latency"),
        F.max(F.when(F.col("n_rows") > 0, finished_at)).alias("last_batch"),
        F.max(finished_at).alias("last_sign"),
    ).first()

    if source_df is None or (
        stats.last_batch is not None and stats.read_through is None
    ):
        return StageHealth(
            stats.n_behind,
            stats.rate,
            stats.latency,
            None,
            seconds_since(stats.last_batch),
            is_stale(stats.last_sign),
        )
    backlog, pending_since = _measure_backlog(source_df, stats.read_through)
    is_stalled = backlog > 0 and is_stale(pending_since) and is_stale(stats.last_batch)
    return StageHealth(
        backlog,
        stats.rate,
        stats.latency,
        seconds_since(pending_since),
        seconds_since(stats.last_batch),
        is_stalled,
    )


def _combine_stage_health(
    upstream: StageHealth, downstream: StageHealth
) -> StageHealth:
    """Combine the health of two consecutive stages into end-to-end metrics."""
    latencies = [upstream.mean_latency_seconds, downstream.mean_latency_seconds]
    wait_times = [
        wait
        for wait in (upstream.oldest_wait_seconds, downstream.oldest_wait_seconds)
        if wait is not None
    ]
    return downstream._replace(
        backlog=(
            None if upstream.backlog is None else upstream.backlog + downstream.backlog
        ),
        mean_latency_seconds=None if None in latencies else sum(latencies),
        oldest_wait_seconds=max(wait_times, default=None),
        is_stalled=upstream.is_stalled or downstream.is_stalled,
    )


def compute_lake_health(
    spark: SparkSession, lake: Lake, now: datetime, stall_after: float = 600.0
) -> DataFrame:
    """Return exactly three rows: :func:`compute_stage_health` for each stage, plus end-to-end health.

    End-to-end latency runs from ``sent_at`` until the row is visible in the processed-stream table.
    """
    mirror_df = (
        read_table(spark, lake.topic_mirror, MESSAGE)
        if folders.exists(spark, lake.topic_mirror)
        else None
    )
    raw_health = compute_stage_health(
        read_recent_progress(spark, lake.raw_stream), mirror_df, now, stall_after
    )
    raw_df = read_optional(spark, lake.raw_stream, OBSERVATION)
    processed_health = StageHealth(0, 0.0, None, None, None, False)
    if not raw_df.isEmpty():
        processed_health = compute_stage_health(
            read_recent_progress(spark, lake.processed_stream), raw_df, now, stall_after
        )
    health_by_stage = {
        "raw": raw_health,
        "processed": processed_health,
        "end_to_end": _combine_stage_health(raw_health, processed_health),
    }
    return spark.createDataFrame(
        [(stage, *health) for stage, health in health_by_stage.items()], _HEALTH_SCHEMA
    )

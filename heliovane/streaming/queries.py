"""Run the streaming jobs against recorded data from a lake or a snapshot.

The full recorded stream is replayed in chunks. The job stops after each chunk and restarts from
its checkpoint. Its output table is then read back and returned.
"""

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliovane.operators.gold import union_tables, with_calendar
from heliovane.schemas import LANDED, MESSAGE, OBSERVATION, PROCESSED, SITE
from heliovane.sources.lake import Lake
from heliovane.sources.parquet import read_table
from heliovane.sources.restore import scratch_lake
from heliovane.sources.scratch import new_scratch_path
from heliovane.sources.tables import Source, load, load_repartitioned
from heliovane.streaming import aggregates, hops, live_gold, sessions, upserts
from heliovane.streaming.compaction import compact_table
from heliovane.streaming.monitor import compute_lake_health
from heliovane.streaming.replay import replay_messages, replay_readings
from heliovane.streaming.runner import Run, append_stream
from heliovane.streaming.topic import DEFAULT_TOPIC, start_mirror, subscribe


def _replay_topic_messages(
    spark: SparkSession, source: Source, lake: Lake
) -> Iterator[DataFrame]:
    return replay_messages(
        load_repartitioned(spark, source, "topic_messages"), lake.topic_mirror
    )


def _replay_through_job(
    spark: SparkSession,
    source: Source,
    start: Callable[..., StreamingQuery],
    instalments: int = 2,
    **inputs: object,
) -> str:
    """Replay the streamed readings through a job and return the path of its output table."""
    lake = scratch_lake(spark)
    table = lake.analytics("live")
    run = Run(lake.checkpoint("live"))
    for stream in replay_readings(
        load(spark, source, "stream_readings"), lake.raw_stream, instalments
    ):
        start(stream, table, run, **inputs).awaitTermination()
    return table


def stream_broker_source(
    spark: SparkSession,
    source: Source,
    broker: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Mirror the topic from its earliest offset across a restart, using recorded messages if no broker is given."""
    lake = scratch_lake(spark)
    if broker is None:
        streams = replay_messages(
            load(spark, source, "topic_messages"), new_scratch_path(spark, "topic")
        )
    else:
        streams = (subscribe(spark, broker, topic) for _ in range(2))
    for messages in streams:
        start_mirror(
            messages, lake.topic_mirror, Run(lake.checkpoint("mirror"))
        ).awaitTermination()
    return read_table(spark, lake.topic_mirror, MESSAGE)


def job_stream_raw(
    spark: SparkSession, source: Source, layout: str = "flat"
) -> DataFrame:
    """Ingest every topic message into the raw-stream table as a typed row."""
    lake = scratch_lake(spark)
    for messages in _replay_topic_messages(spark, source, lake):
        hops.catch_up_raw(messages, lake, layout)
    return read_table(spark, lake.raw_stream, OBSERVATION)


def stream_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest every topic message, decoding both flat and wrapped layouts."""
    return job_stream_raw(spark, source, layout="auto")


def job_stream_processed(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the raw-stream table, add calendar columns and append partitioned by site."""
    lake = scratch_lake(spark)
    for _ in replay_readings(load(spark, source, "stream_readings"), lake.raw_stream):
        hops.catch_up_processed(spark, lake)
    return read_table(spark, lake.processed_stream, PROCESSED)


def job_stream_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Run both stages across restarts: once with the processed stage lagging, and once with no new input."""
    lake = scratch_lake(spark)
    streams = _replay_topic_messages(spark, source, lake)
    hops.catch_up(next(streams), lake)
    messages = next(streams)
    hops.catch_up_raw(messages, lake)
    hops.catch_up(messages, lake)
    hops.catch_up(messages, lake)
    return read_table(spark, lake.processed_stream, PROCESSED)


def stream_ingest_validated(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest flat and wrapped messages, routing invalid ones to a dead-letter table."""
    lake = scratch_lake(spark)
    dead_letter_path = lake.path("dead-letters/weather")
    run = Run(lake.checkpoint("ingest"))
    for messages in _replay_topic_messages(spark, source, lake):
        hops.start_validated_ingest(
            messages, lake.raw_stream, dead_letter_path, run
        ).awaitTermination()
    return hops.read_ingest_outcomes(spark, lake.raw_stream, dead_letter_path)


def stream_latency_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Report stage throughput, backlog and latency during a processed-stage outage and after recovery."""
    lake = scratch_lake(spark)

    def snapshot_health(label: str) -> DataFrame:
        health_df = compute_lake_health(
            spark, lake, datetime.now(timezone.utc), stall_after=0
        )
        return health_df.select(F.lit(label).alias("moment"), "*")

    streams = _replay_topic_messages(spark, source, lake)
    hops.catch_up(next(streams), lake)
    hops.catch_up_raw(next(streams), lake)
    outage_health_df = snapshot_health("second_hop_down")
    hops.catch_up_processed(spark, lake)
    return union_tables(outage_health_df, snapshot_health("caught_up"))


def stream_file_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows streamed from a fully pre-populated Parquet directory."""
    return read_table(
        spark,
        _replay_through_job(spark, source, append_stream, instalments=1),
        OBSERVATION,
    )


def stream_append_sink(spark: SparkSession, source: Source) -> DataFrame:
    """Append successive batches to a table and return its rows."""
    return read_table(
        spark, _replay_through_job(spark, source, append_stream), OBSERVATION
    )


def stream_partitioned_sink(spark: SparkSession, source: Source) -> DataFrame:
    """Append successive batches to a table partitioned by site and return its rows."""
    return read_table(
        spark,
        _replay_through_job(spark, source, append_stream, partition_by=SITE),
        OBSERVATION,
    )


def stream_enrich(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich streamed readings with calendar columns."""
    table = _replay_through_job(
        spark,
        source,
        lambda stream, path, run: append_stream(with_calendar(stream), path, run),
    )
    return read_table(spark, table, PROCESSED)


def stream_resume(spark: SparkSession, source: Source) -> DataFrame:
    """Append to a table, restarting the query with no new input after every chunk."""

    def start_twice(stream: DataFrame, path: str, run: Run) -> StreamingQuery:
        append_stream(stream, path, run).awaitTermination()
        return append_stream(stream, path, run)

    return read_table(
        spark, _replay_through_job(spark, source, start_twice), OBSERVATION
    )


def stream_table_compaction(spark: SparkSession, source: Source) -> DataFrame:
    """Compact a table written in three batches and return row and file counts per site."""
    table = _replay_through_job(
        spark, source, append_stream, instalments=3, partition_by=SITE
    )
    return compact_table(spark, table, f"{table}_compact", LANDED)


def stream_gold_live(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain the live gold table by scoring streamed readings as they arrive."""
    table = _replay_through_job(
        spark,
        source,
        live_gold.start_live_gold,
        history=load(spark, source, "readings"),
    )
    return live_gold.read_live_gold(spark, table)


def stream_low_wind_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Alert on live readings whose wind score is below their site's historical 10th percentile."""
    table = _replay_through_job(
        spark,
        source,
        live_gold.start_low_wind_alerts,
        history=load(spark, source, "readings"),
    )
    return live_gold.read_alerts(spark, table)


def refined_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert streamed readings and corrections, keeping the latest version of each reading."""
    table = _replay_through_job(
        spark,
        source,
        upserts.start_refined_upsert,
        history=load(spark, source, "readings"),
    )
    return upserts.read_refined_upsert(spark, table)


def stream_dedupe(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate redelivered readings, regardless of how late the duplicate arrives."""
    return upserts.read_deduped(
        spark, _replay_through_job(spark, source, upserts.start_dedupe)
    )


def stream_latest_reading(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain the latest reading and scores for each site."""
    return upserts.read_latest_reading(
        spark, _replay_through_job(spark, source, upserts.start_latest_reading)
    )


def unified_daily_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Incrementally update daily scores over batch and streaming data without rescanning history."""
    table = _replay_through_job(
        spark,
        source,
        aggregates.start_daily_potential,
        history=load(spark, source, "readings"),
    )
    return aggregates.read_daily_potential(spark, table)


def stream_hourly_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain hourly scores, routing readings that arrive over two hours after their window to a late-data table."""
    late_rows_path = new_scratch_path(spark, "late-rows")
    table = _replay_through_job(
        spark, source, aggregates.start_hourly_potential, late_rows=late_rows_path
    )
    return aggregates.read_hourly_potential(spark, table)


def stream_sliding_wind(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain each site's wind score over three-hour windows that slide every 30 minutes."""
    return aggregates.read_sliding_wind(
        spark, _replay_through_job(spark, source, aggregates.start_sliding_wind)
    )


def stream_reporting_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain each site's reporting sessions, with a maximum gap of one hour between readings."""
    return sessions.read_reporting_sessions(
        spark, _replay_through_job(spark, source, sessions.start_reporting_sessions)
    )

"""Test how streaming jobs handle late data, restarts and crashes, using synthetic messages."""

import os
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from heliovane.schemas import LANDED, MESSAGE, OBSERVATION, PROCESSED, SITE
from heliovane.sources import folders
from heliovane.sources.parquet import append_rows, read_table
from heliovane.sources.tables import load
from heliovane.streaming import (
    aggregates,
    compaction,
    hops,
    live_gold,
    merging,
    queries,
    sessions,
    topic,
    upserts,
)
from heliovane.streaming.runner import (
    Run,
    append_stream,
    await_all,
    read_table_stream,
    for_each_batch,
)
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOON,
    assert_rows_equal,
    envelope,
    read_file_contents,
    make_df,
    to_utc_datetime,
    make_landed_reading,
    make_reading,
    write_mirror_messages,
)


class StreamingJobHarness:
    """Run a streaming job against an input directory, restarting it on each call to `deliver`."""

    def __init__(
        self, spark, folder, start_query, fold_every=Run.fold_every, **job_kwargs
    ):
        self.spark = spark
        self.start = start_query
        self.inputs = job_kwargs
        self.inbox = f"{folder}/inbox"
        self.path = f"{folder}/table"
        self.run = Run(f"{folder}/checkpoint", fold_every=fold_every)
        Path(self.inbox).mkdir(parents=True)

    def deliver(self, *rows):
        if rows:
            append_rows(make_df(self.spark, rows).coalesce(1), self.inbox)
        self.start(
            hops.read_readings_stream(self.spark, self.inbox),
            self.path,
            self.run,
            **self.inputs,
        ).awaitTermination()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.run.checkpoint, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


JOBS = {
    "gold": (live_gold.start_live_gold, live_gold.read_live_gold, "history"),
    "alerts": (live_gold.start_low_wind_alerts, live_gold.read_alerts, "history"),
    "upsert": (upserts.start_refined_upsert, upserts.read_refined_upsert, "history"),
    "dedupe": (upserts.start_dedupe, upserts.read_deduped, None),
    "latest": (upserts.start_latest_reading, upserts.read_latest_reading, None),
    "daily": (
        aggregates.start_daily_potential,
        aggregates.read_daily_potential,
        "history",
    ),
    "hourly": (
        aggregates.start_hourly_potential,
        aggregates.read_hourly_potential,
        "late_rows",
    ),
    "sliding": (aggregates.start_sliding_wind, aggregates.read_sliding_wind, None),
    "sessions": (
        sessions.start_reporting_sessions,
        sessions.read_reporting_sessions,
        None,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_batch_order_and_idempotent_on_replay(
    spark, tmp_path, name
):
    start_query, read_output, required_arg = JOBS[name]
    history_df = make_df(
        spark, [make_reading(wind_speed=9.0), make_reading("south", 0)]
    )
    job_kwargs = {"history": history_df, "late_rows": str(tmp_path / "late")}
    job_kwargs = {required_arg: job_kwargs[required_arg]} if required_arg else {}
    early_rows = [
        make_landed_reading(),
        make_landed_reading(),
        make_landed_reading(dt=NOON + 2 * HOUR),
        make_landed_reading("", temp=None),
    ]
    early_rows += [make_landed_reading(None), make_landed_reading(dt=None, at=NOON)]
    late_rows = [
        make_landed_reading(at=NOON + 9 * DAY, temp=1.0),
        make_landed_reading(dt=NOON + HOUR),
        make_landed_reading(dt=0, at=NOON + 9 * DAY),
        make_landed_reading(),
    ]

    single_batch_job = StreamingJobHarness(
        spark, tmp_path / "at-once", start_query, **job_kwargs
    )
    single_batch_job.deliver(*early_rows, *late_rows)
    incremental_job = StreamingJobHarness(
        spark, tmp_path / "stepwise", start_query, fold_every=2, **job_kwargs
    )
    incremental_job.deliver(*late_rows)
    incremental_job.deliver(*early_rows)
    incremental_job.forget_last_commit()
    incremental_job.deliver()

    assert not read_output(spark, single_batch_job.path).isEmpty()
    assert_rows_equal(
        read_output(spark, incremental_job.path),
        read_output(spark, single_batch_job.path),
    )


@pytest.mark.parametrize("published_days", [0, 1, 2])
def test_crash_during_partition_overwrite_does_not_double_count(
    spark, tmp_path, monkeypatch, published_days
):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        aggregates.start_hourly_potential,
        2,
        late_rows=str(tmp_path / "late"),
    )
    two_day_batch = [make_landed_reading(), make_landed_reading(dt=NOON + DAY)]
    job.deliver(*two_day_batch)
    job.deliver(*two_day_batch)
    replace_partitions = merging.replace_partitions

    def fail_during_overwrite(df, path, partition_column):
        replace_partitions(
            df.filter(f"day({partition_column}) <= {published_days}"),
            path,
            partition_column,
        )
        raise OSError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="executor lost"
    ):
        patch.setattr(merging, "replace_partitions", fail_during_overwrite)
        job.deliver(*two_day_batch)
    for next_rows, n_on_time in [
        ([], 3),
        (two_day_batch, 3),
        (two_day_batch, 4),
        ([], 5),
    ]:
        counts_df = aggregates.read_hourly_potential(spark, job.path).select(
            "hour_start", "n_on_time"
        )
        assert_rows_equal(counts_df, [(NOON, n_on_time), (NOON + DAY, n_on_time)])
        job.deliver(*next_rows)


@pytest.mark.parametrize(
    "name", ["upsert", "dedupe", "latest", "daily", "hourly", "sliding", "sessions"]
)
def test_single_row_batch_write_size_is_independent_of_table_size(
    spark, tmp_path, name
):
    start_query, read_output, required_arg = JOBS[name]
    job_kwargs = {
        "history": make_df(spark, [make_reading()]),
        "late_rows": str(tmp_path / "late"),
    }
    job = StreamingJobHarness(
        spark,
        tmp_path,
        start_query,
        fold_every=1,
        **({required_arg: job_kwargs[required_arg]} if required_arg else {}),
    )
    job.deliver(*(make_landed_reading(f"site {i}") for i in range(2_000)))
    files_before = set(Path(job.path).glob("*=*/*.parquet"))
    n_rows = read_output(spark, job.path).count()

    job.run = Run(job.run.checkpoint)
    job.deliver(make_landed_reading("newcomer"))

    files_after = set(Path(job.path).rglob("*.parquet"))
    n_new_rows = 6 if name == "sliding" else 1
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == n_new_rows
    )
    assert read_output(spark, job.path).count() == n_rows + n_new_rows


def test_delta_compaction_rewrites_only_affected_partitions_without_rereading_history(
    spark, tmp_path
):
    history_df = make_df(spark, [make_reading(dt=NOON - 60 * DAY), make_reading()])
    job = StreamingJobHarness(
        spark, tmp_path, upserts.start_refined_upsert, fold_every=1, history=history_df
    )
    job.deliver()
    oldest_partition_dir = min(Path(job.path).glob("*=*/"))
    original_contents = read_file_contents(oldest_partition_dir)

    job.inputs["history"] = None
    job.deliver(make_landed_reading(temp=None))

    assert read_file_contents(oldest_partition_dir) == original_contents
    result_df = upserts.read_refined_upsert(spark, job.path).select(
        "dt", "temp", "origin"
    )
    assert_rows_equal(
        result_df, [(NOON - 60 * DAY, 20.0, "batch"), (NOON, None, "stream")]
    )
    assert not list(Path(job.run.checkpoint).rglob("*.parquet"))
    assert os.listdir(f"{job.path}/_deltas") == ["0"]


def test_merge_into_existing_table_rejects_new_checkpoint(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, aggregates.start_sliding_wind)
    job.deliver(make_landed_reading())
    job.run = Run(str(tmp_path / "another-checkpoint"))
    with pytest.raises(FileExistsError, match="count again"):
        job.deliver()


def test_append_to_existing_table_rejects_new_checkpoint(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, append_stream)
    job.deliver(make_landed_reading())
    job.run = Run(str(tmp_path / "another-checkpoint"))
    for _ in range(2):
        with pytest.raises(FileExistsError, match="would lose rows"):
            job.deliver(make_landed_reading())


def test_late_reading_merges_two_sessions_and_removes_originals(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, sessions.start_reporting_sessions, fold_every=1
    )
    job.deliver(
        make_landed_reading(dt=MIDNIGHT - HOUR),
        make_landed_reading(dt=MIDNIGHT + HOUR),
        make_landed_reading(dt=MIDNIGHT + 2 * HOUR + 1),
    )
    assert spark.read.parquet(job.path).count() == 3
    job.deliver(make_landed_reading(dt=MIDNIGHT, at=MIDNIGHT + 30 * DAY))
    sessions_df = spark.read.parquet(job.path).selectExpr(
        f"first_dt - {MIDNIGHT}", f"last_dt - {MIDNIGHT}", "n_readings"
    )
    assert_rows_equal(sessions_df, [(-HOUR, HOUR, 3), (2 * HOUR + 1, 2 * HOUR + 1, 1)])


def test_late_rows_are_quarantined_and_future_event_time_does_not_make_others_late(
    spark, tmp_path
):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        aggregates.start_hourly_potential,
        1,
        late_rows=str(tmp_path / "late"),
    )
    job.deliver(make_landed_reading(dt=NOON + 3 * DAY, at=NOON))
    late_reading = make_landed_reading(at=NOON + 3 * HOUR, wind_speed=99.0)
    job.deliver(make_landed_reading(at=NOON + 3 * HOUR - 0.001), late_reading)
    expected = [
        ("north", NOON + 3 * DAY, 1, 0, 14.0, 50.0),
        ("north", NOON, 1, 1, 14.0, 50.0),
    ]
    hourly_df = aggregates.read_hourly_potential(spark, job.path)
    assert_rows_equal(hourly_df, expected)
    assert_rows_equal(spark.read.parquet(job.path).select(*hourly_df.columns), expected)
    assert_rows_equal(
        read_table(spark, str(tmp_path / "late"), LANDED),
        make_df(spark, [late_reading]),
    )


def test_raw_and_processed_stages_keep_running_and_commit_each_batch(spark, lake):
    run = Run(lake.checkpoint("hops"), every="100 milliseconds")
    Path(lake.topic_mirror).mkdir(parents=True)
    processed_query = hops.start_processed_stage(
        spark, lake.raw_stream, lake.processed_stream, run.part("second")
    )
    raw_query = hops.start_raw_stage(
        topic.read_mirror_stream(spark, lake.topic_mirror),
        lake.raw_stream,
        run.part("first"),
    )
    try:
        for n_sent in (1, 2):
            write_mirror_messages(
                spark,
                lake.topic_mirror,
                [make_reading(dt=2**62 if n_sent == 1 else NOON)],
            )
            raw_query.processAllAvailable()
            processed_query.processAllAvailable()
            assert read_table(spark, lake.processed_stream, PROCESSED).count() == n_sent
    finally:
        raw_query.stop()
        processed_query.stop()


def test_uncommitted_files_are_ignored_by_readers_and_downstream_stage(spark, lake):
    write_mirror_messages(spark, lake.topic_mirror, [make_reading()])
    hops.catch_up_raw(topic.read_mirror_stream(spark, lake.topic_mirror), lake)
    committed_file = next(Path(lake.raw_stream).glob("*.parquet"))
    committed_file.with_name("part-orphan.parquet").write_bytes(
        committed_file.read_bytes()
    )
    hops.catch_up_processed(spark, lake)
    assert read_table(spark, lake.raw_stream, OBSERVATION).count() == 1
    assert read_table(spark, lake.processed_stream, PROCESSED).count() == 1


def test_dead_letters_preserve_payload_and_accepted_rows_reach_processed_stage(
    spark, lake
):
    write_mirror_messages(
        spark,
        lake.topic_mirror,
        [
            make_reading(),
            envelope(make_reading(), source_stream="south"),
            {"dt": 5},
            "ping",
        ],
    )
    for _ in range(2):
        messages_df = topic.read_mirror_stream(spark, lake.topic_mirror)
        run = Run(lake.checkpoint("ingest"))
        await_all(
            hops.start_validated_ingest(
                messages_df, lake.raw_stream, lake.path("dead"), run
            )
        )
    dead_letters_df = spark.read.parquet(lake.path("dead")).select(
        "msg_offset", "status", "value"
    )
    assert_rows_equal(
        dead_letters_df, [(2, "no_key", b'{"dt": 5}'), (3, "unreadable", b'"ping"')]
    )
    hops.catch_up_processed(spark, lake)
    assert_rows_equal(
        read_table(spark, lake.processed_stream, OBSERVATION),
        make_df(spark, [make_reading(), make_reading("south")]),
    )


@pytest.mark.parametrize("last_step", ["_batch", "dead"])
def test_ingest_is_exactly_once_after_crash_between_accepted_and_dead_letter_writes(
    spark, lake, monkeypatch, last_step
):
    def run_ingest(checkpoint_name="ingest"):
        messages_df = topic.read_mirror_stream(spark, lake.topic_mirror)
        run = Run(lake.checkpoint(checkpoint_name))
        await_all(
            query := hops.start_validated_ingest(
                messages_df, lake.raw_stream, lake.path("dead"), run
            )
        )
        return query.lastProgress.numInputRows

    def publish_or_fail(
        session, staging_path, target_path, original_publish=folders.publish
    ):
        if last_step in target_path.split("/"):
            raise OSError("connection lost")
        original_publish(session, staging_path, target_path)

    write_mirror_messages(spark, lake.topic_mirror, [make_reading(), "ping"])
    assert run_ingest() == 2
    write_mirror_messages(spark, lake.topic_mirror, [make_reading(), "ping"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(folders, "publish", publish_or_fail)
        run_ingest()
    run_ingest()
    outcomes_df = hops.read_ingest_outcomes(
        spark, lake.raw_stream, lake.path("dead")
    ).select("msg_offset", "status")
    assert_rows_equal(outcomes_df, [(0, "accepted"), (1, "unreadable")] * 2)
    with pytest.raises(FileExistsError, match="another checkpoint"):
        run_ingest("other")


def test_await_all_stops_remaining_queries_on_failure(spark, lake):
    append_rows(make_df(spark, [make_reading()]), lake.raw_stream)
    stream_df = read_table_stream(spark, lake.raw_stream, OBSERVATION)
    run = Run(lake.checkpoint("pair"), every="1 second")
    healthy_query = append_stream(stream_df, lake.path("copy"), run.part("healthy"))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_all(
            healthy_query,
            for_each_batch(
                stream_df, lambda batch_df, batch_id: 1 / 0, run.part("failing")
            ),
        )
    assert not healthy_query.isActive


def test_subscribe_starts_at_earliest_offset_and_returns_message_columns(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "weather", 0, 7, to_utc_datetime(5))], kafka_schema
    )
    reader.options.return_value.load.return_value = kafka_df

    messages_df = topic.subscribe(mock_spark, "broker.example:9092", "weather", 500)

    mock_spark.readStream.format.assert_called_once_with("kafka")
    expected_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "weather",
        "startingOffsets": "earliest",
    }
    assert (
        expected_options | {"maxOffsetsPerTrigger": "500"}
    ).items() <= reader.options.call_args.kwargs.items()
    assert (
        messages_df.select(*MESSAGE.names).schema == MESSAGE
        and messages_df.first().msg_offset == 7
    )


def test_topic_mirror_contains_each_message_exactly_once_after_restart(spark, snapshot):
    assert_rows_equal(
        queries.stream_broker_source(spark, snapshot),
        load(spark, snapshot, "topic_messages"),
    )


@pytest.fixture
def fragmented(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, append_stream, partition_by=SITE)
    for batch_id in range(4):
        job.deliver(
            *[make_landed_reading("busy")] * 50,
            make_landed_reading("quiet", batch_id),
            make_landed_reading([None, ""][batch_id % 2], None, at=0),
        )
    return job


def test_compaction_preserves_rows_and_allows_stream_to_resume(
    spark, fragmented, tmp_path
):
    compacted_path = str(tmp_path / "compact")
    report = compaction.compact_table(
        spark, fragmented.path, compacted_path, LANDED, rows_per_file=100
    ).collect()

    n_busy_files = len(list(Path(compacted_path, f"{SITE}=busy").glob("*.parquet")))
    assert n_busy_files <= 2
    small_site_stats = [("quiet", 4, 0, 3, 4, 1), ("", 4, None, None, 4, 1)]
    assert_rows_equal(
        report, [("busy", 200, NOON, NOON, 4, n_busy_files), *small_site_stats]
    )
    assert_rows_equal(
        read_table(spark, compacted_path, LANDED),
        read_table(spark, fragmented.path, LANDED),
    )
    fragmented.deliver(make_landed_reading())
    assert read_table(spark, fragmented.path, LANDED).count() == 209
    with pytest.raises(FileExistsError):
        compaction.compact_table(spark, fragmented.path, compacted_path, LANDED)


def test_compaction_does_not_publish_output_that_differs_from_source(
    spark, fragmented, tmp_path, monkeypatch
):
    original_write = compaction._write_compact
    monkeypatch.setattr(
        compaction,
        "_write_compact",
        lambda df, *args: original_write(df.replace(3, 2, "dt"), *args),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_table(
            spark, fragmented.path, str(tmp_path / "compact"), LANDED
        )
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "checkpoint",
        "inbox",
        "table",
    ]

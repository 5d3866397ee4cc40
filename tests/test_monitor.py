"""Test streaming stage health metrics derived from progress logs. All messages are synthetic."""

import time

import pytest

from heliovane.schemas import MESSAGE
from heliovane.sources.parquet import read_table
from heliovane.sources.tables import load
from heliovane.streaming import hops, queries, topic
from heliovane.streaming.monitor import compute_stage_health, compute_lake_health
from heliovane.streaming.progress import get_consumer_lag, monitor_query
from heliovane.streaming.runner import Run
from tests.support import (
    HOUR,
    NOON,
    assert_rows_equal,
    to_utc_datetime,
    make_reading,
    write_mirror_messages,
)


def get_health_after_one_hour(spark, lake):
    return compute_lake_health(spark, lake, to_utc_datetime(time.time() + HOUR)).select(
        "hop", "backlog", "is_stalled"
    )


@pytest.mark.parametrize(
    ("batches", "expected"),
    [
        ([(110, 10, 100), (230, 30, 200)], (0, 0.3, 30.0, None, 70.0, False)),
        ([(220, 10, 100), (280, 30, 200)], (0, 0.4, 90.0, None, 20.0, False)),
        ([(290, 10, 100)], (30, 0.1, 190.0, 100.0, 10.0, False)),
        ([(110, 10, 100)], (30, 0.0, None, 100.0, 190.0, True)),
        ([], (40, 0.0, None, 200.0, None, True)),
    ],
    ids=["done", "done late", "busy", "stuck", "dead"],
)
def test_stage_health_with_fixed_timestamps(spark, lake, batches, expected):
    for written_at, n_messages in [(100, 10), (200, 30)]:
        write_mirror_messages(
            spark, lake.topic_mirror, ["ping"] * n_messages, written_at
        )
    progress_rows = [
        (float(end_ts), n_rows, float(origin_ts), origin_ts * 10**6, None)
        for end_ts, n_rows, origin_ts in batches
    ]
    schema = "finished_at double, n_rows long, mean_origin double, read_through long, n_behind long"
    source = read_table(spark, lake.topic_mirror, MESSAGE)
    assert (
        compute_stage_health(
            spark.createDataFrame(progress_rows, schema),
            source,
            to_utc_datetime(300),
            60,
            period=100,
        )
        == expected
    )


def test_monitor_identifies_lagging_stage(spark, lake):
    write_mirror_messages(spark, lake.topic_mirror, [make_reading()] * 3)
    hops.catch_up_raw(topic.read_mirror_stream(spark, lake.topic_mirror), lake)
    assert_rows_equal(
        get_health_after_one_hour(spark, lake),
        [("raw", 0, False), ("processed", 3, True), ("end_to_end", 3, True)],
    )


def test_stalled_raw_stage_is_flagged_without_topic_mirror(spark, lake):
    expected_stalled = [
        ("raw", None, True),
        ("processed", 0, False),
        ("end_to_end", None, True),
    ]
    assert_rows_equal(get_health_after_one_hour(spark, lake), expected_stalled)
    write_mirror_messages(spark, lake.path("elsewhere"), [make_reading()])
    hops.catch_up(topic.read_mirror_stream(spark, lake.path("elsewhere")), lake)
    assert not any(
        row.is_stalled
        for row in compute_lake_health(
            spark, lake, to_utc_datetime(time.time())
        ).collect()
    )
    assert_rows_equal(get_health_after_one_hour(spark, lake), expected_stalled)


def test_backlog_excludes_dead_letters_and_latency_starts_at_send_time(spark, lake):
    write_mirror_messages(spark, lake.topic_mirror, [make_reading(), "ping", {"dt": 5}])
    messages = topic.read_mirror_stream(spark, lake.topic_mirror)
    run = Run(lake.checkpoint("ingest"))
    start_time = time.time()
    monitor_query(
        spark,
        hops.start_validated_ingest(messages, lake.raw_stream, lake.path("dead"), run),
        lake.raw_stream,
    )
    hops.catch_up_processed(spark, lake)

    assert_rows_equal(
        get_health_after_one_hour(spark, lake),
        [("raw", 0, False), ("processed", 0, False), ("end_to_end", 0, False)],
    )
    health = compute_lake_health(spark, lake, to_utc_datetime(time.time())).collect()
    raw_latency, processed_latency, total_latency = (
        row.mean_latency_seconds for row in health
    )
    assert (
        start_time - NOON
        < raw_latency
        < total_latency
        == raw_latency + processed_latency
        < time.time() - NOON
    )


def test_consumer_lag_is_computed_from_latest_offsets():
    offsets = {
        "endOffset": {"weather": {"0": 5, "1": 7}},
        "latestOffset": {"weather": {"0": 9, "1": 7, "2": 3}},
    }
    assert get_consumer_lag(offsets) == 7
    assert (
        get_consumer_lag({"endOffset": {"logOffset": 1}, "latestOffset": None}) is None
    )


def test_simulated_outage_is_flagged_until_stage_catches_up(spark, awkward):
    health = queries.stream_latency_monitor(spark, awkward).collect()
    expected_backlog = load(spark, awkward, "topic_messages").count() // 2
    stalled = {(row.moment, row.hop, row.backlog) for row in health if row.is_stalled}
    assert stalled == {
        ("second_hop_down", stage, expected_backlog)
        for stage in ("processed", "end_to_end")
    }
    assert len(health) == 6
    assert all(
        (row.backlog > 0) == row.is_stalled and row.mean_latency_seconds > 0
        for row in health
    )

"""End-to-end CLI tests against a small synthetic data lake."""

import gzip
import json
from pathlib import Path

import pytest

from heliovane.catalog import discover_queries
from heliovane.cli import main
from heliovane.schemas import SITE_CONFIG
from heliovane.sources.parquet import replace_table
from tests.support import (
    HOUR,
    NOON,
    assert_rows_equal,
    envelope,
    write_landing_object,
    make_reading,
    write_mirror_messages,
)


def run(command, *args, **options):
    pairs = [(f"--{name.replace('_', '-')}", value) for name, value in options.items()]
    flags = [token for pair in pairs for token in pair if token is not True]
    return main([command, *args, *flags])


def test_pipeline_runs_from_landing_files_and_messages_to_reports(spark, lake):
    lines = "".join(
        json.dumps(envelope(make_reading(dt=NOON + hours * HOUR))) + "\n"
        for hours in (0, 2)
    )
    write_landing_object(
        lake, "raw/landing/north/a.jsonl.gz", gzip.compress(lines.encode())
    )
    replace_table(
        spark.createDataFrame([("north", 10.0, 20.0, None)], SITE_CONFIG), lake.sites
    )
    write_mirror_messages(
        spark,
        lake.topic_mirror,
        [make_reading(dt=NOON + HOUR), envelope(make_reading(), source_stream="south")],
    )
    raw_options = {"raw_stream": lake.raw_stream}
    processed_options = {"processed_stream": lake.processed_stream}

    assert (
        run(
            "archive",
            lake=lake.root,
            site="north",
            run_time="2025-03-15T03:00:00-03:00",
        )
        == 0
    )
    assert run("archive", lake=lake.root, all_missing=True) == 0
    assert [file.name for file in Path(lake.history, "north").iterdir()] == [
        "20250315T060000Z_a.jsonl.gz"
    ]
    assert run("daily", lake=lake.root) == 0
    assert run("report", csv=lake.gold_csv, output=lake.path("report")) == 0
    assert (
        run(
            "refine",
            history=lake.history,
            refined=lake.path("clean"),
            quarantine=lake.path("quarantine"),
        )
        == 0
    )
    assert (
        run(
            "stream-raw",
            mirror=lake.topic_mirror,
            layout="auto",
            checkpoint=lake.checkpoint("a"),
            **raw_options,
        )
        == 0
    )
    assert run("monitor", lake=lake.root, stall_after="0") == 1
    assert (
        run(
            "stream-processed",
            checkpoint=lake.checkpoint("b"),
            **raw_options,
            **processed_options,
        )
        == 0
    )
    assert run("monitor", lake=lake.root, stall_after="0") == 0
    assert (
        run(
            "unified",
            refined=lake.refined,
            unified=lake.unified_gold,
            dedupe=True,
            **processed_options,
        )
        == 0
    )
    assert run("backfill", gold=lake.gold, **raw_options) == 0
    assert run("compact", copy=lake.path("compact"), **processed_options) == 0
    assert (
        run(
            "live",
            "latest",
            table=lake.path("latest"),
            checkpoint=lake.checkpoint("c"),
            **raw_options,
        )
        == 0
    )
    assert (
        run("query", "site_freshness", lake=lake.root, output=lake.path("fresh")) == 0
    )
    assert (
        run(
            "query",
            "filter_site",
            lake=lake.root,
            site="north",
            output=lake.path("north"),
        )
        == 0
    )

    expected_counts = {
        "report/answers": 5,
        "clean": 2,
        "compact": 2,
        "latest": 2,
        "north": 2,
    }
    expected_counts = {
        lake.path(key): count for key, count in expected_counts.items()
    } | {lake.gold: 3, lake.unified_gold: 4}
    assert {
        table: spark.read.parquet(table).count() for table in expected_counts
    } == expected_counts
    expected_freshness = [
        ("north", True, NOON + 2 * HOUR, NOON + HOUR, 0),
        ("south", False, None, NOON, 0),
    ]
    assert_rows_equal(spark.read.parquet(lake.path("fresh")), expected_freshness)


def test_supports_custom_landing_and_history_prefixes(spark, lake):
    write_landing_object(
        lake,
        "in/drop/north/a.jsonl.gz",
        gzip.compress(json.dumps(envelope(make_reading())).encode()),
        modified=NOON,
    )
    write_mirror_messages(spark, lake.topic_mirror, [make_reading("south")])
    lake_options = {
        "lake": lake.root,
        "landing_prefix": "in/drop/",
        "history_prefix": "vault/json",
    }

    assert (
        run("archive", site="north", run_time="2025-03-14T06:00:00", **lake_options)
        == 0
    )
    assert run("daily", **lake_options) == 0
    assert run("lake", **lake_options) == 0
    assert (
        run(
            "landing-to-gold",
            site="north",
            run_time="2025-03-15T06:00:00",
            **lake_options,
        )
        == 0
    )
    assert (
        run(
            "cleanup-list",
            site="north",
            cut_off="2025-01-01",
            output=lake.path("outcomes"),
            **lake_options,
        )
        == 0
    )

    expected_keys = [
        (f"vault/json/north/202503{day}T060000Z_a.jsonl.gz",) for day in (14, 15)
    ]
    assert_rows_equal(
        spark.read.parquet(lake.gold).select("history_key"), expected_keys
    )
    assert spark.read.parquet(lake.unified_gold).count() == 2
    assert_rows_equal(
        spark.read.parquet(lake.path("outcomes")),
        [("in/drop/north/a.jsonl.gz", "north", "deleted", 1, 0)],
    )
    assert Path(lake.path("in/drop/north/a.jsonl.gz")).exists()


@pytest.mark.parametrize(
    ("command", "paths"),
    [
        ("archive", ["lake"]),
        ("refine", ["history", "refined"]),
        ("gold", ["refined", "gold"]),
        ("daily", ["lake"]),
        ("landing-to-gold", ["lake"]),
        ("unified", ["refined", "processed_stream", "unified"]),
        ("lake", ["lake"]),
        ("stream-raw", ["raw_stream", "checkpoint"]),
    ],
)
def test_missing_input_exits_nonzero_and_writes_no_output(
    spark, tmp_path, command, paths
):
    assert run(command, **{name: str(tmp_path / name) for name in paths}) == 1
    assert list(tmp_path.iterdir()) == []


def test_stream_failure_exits_nonzero(spark, lake):
    write_landing_object(lake, "raw-streaming/weather/part-0.parquet", b"unreadable")
    paths = {"raw_stream": lake.raw_stream, "processed_stream": lake.processed_stream}
    assert run("stream-processed", checkpoint=lake.checkpoint("b"), **paths) == 1


def test_list_prints_every_query_with_its_docstring(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }

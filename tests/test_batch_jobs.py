"""Tests for batch job idempotency, failure handling, output layouts and reports, using synthetic files."""

import bz2
import csv
import gzip
import hashlib
import json
import logging
import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from heliovane.operators.gold import to_gold, with_calendar
from heliovane.plans.archive import (
    archive_latest,
    archive_missing,
    list_landing_files,
    format_run_timestamp,
)
from heliovane.plans.business_report import write_business_report
from heliovane.plans.cleanup import clean_scratch_landing
from heliovane.plans.gold import backfill_gold, publish_gold, read_site
from heliovane.plans.lake_runs import (
    run_daily_batch,
    run_landing_to_gold,
    run_whole_lake,
)
from heliovane.plans.refine import (
    RefineOptions,
    rebuild_refined,
    refine_new_files,
    refine_validated,
)
from heliovane.plans.unified import publish_unified
from heliovane.schemas import GOLD, OBSERVATION, SITE
from heliovane.sources.csv_export import export_csv, read_csv_tree
from heliovane.sources.history import read_history
from heliovane.sources.lake import Lake
from heliovane.sources.parquet import replace_table
from heliovane.sources.restore import restore_landing, scratch_lake
from heliovane.sources.tables import load
from heliovane.streaming.topic import read_mirror_stream
from tests.support import (
    DAY,
    NOON,
    assert_rows_equal,
    envelope,
    read_file_contents,
    make_df,
    to_utc_datetime,
    write_landing_object,
    write_history_file,
    make_reading,
    write_mirror_messages,
)

RUN_TIME = datetime(2026, 3, 5, 23, 40, 35, tzinfo=timezone.utc)


def make_sites_df(spark, *sites):
    return spark.createDataFrame(sites, "string").toDF(SITE)


def test_run_timestamp_is_formatted_in_utc():
    assert (
        format_run_timestamp(RUN_TIME.astimezone(timezone(timedelta(hours=-3))))
        == "20260305T234035Z"
    )
    assert format_run_timestamp(RUN_TIME.replace(tzinfo=None)) == "20260305T234035Z"


def test_archive_latest_adds_exact_copies_and_preserves_existing_files(spark, lake):
    write_landing_object(lake, "raw/landing/north/old.jsonl.gz", b"old", modified=100)
    write_landing_object(
        lake, "raw/landing/north/b.jsonl.gz", b"loses the tie", modified=200
    )
    write_landing_object(
        lake, "raw/landing/north/2026/03/x.jsonl.gz", b"\x1f\x8b cut off", modified=200
    )
    write_landing_object(lake, "raw/landing/north_2/_done", b"", modified=300)
    write_landing_object(
        lake, "raw/history/north/20250101T000000Z_x.jsonl.gz", b"earlier"
    )
    before = read_file_contents(lake.root)

    result = archive_latest(
        make_sites_df(spark, "north", "north_2", "south"), lake, RUN_TIME
    )

    added = {
        "raw/history/north/20260305T234035Z_x.jsonl.gz": b"\x1f\x8b cut off",
        "raw/history/north_2/20260305T234035Z__done": b"",
    }
    assert {
        key: data
        for key, data in read_file_contents(lake.root).items()
        if key.startswith("raw/")
    } == before | added
    expected_metadata = [
        (key, len(data), hashlib.sha256(data).hexdigest())
        for key, data in added.items()
    ]
    assert_rows_equal(
        result.copies.select("history_key", "size_bytes", "sha256"), expected_metadata
    )
    assert_rows_equal(result.sites_without_file, [("south",)])


def test_archive_missing_is_idempotent(spark, lake):
    for name in ("a_1.jsonl.gz", "b.jsonl.gz", "deep/b.jsonl.gz", "notes.txt"):
        write_landing_object(
            lake, f"raw/landing/north/{name}", name.encode(), modified=len(name)
        )
    write_landing_object(lake, "raw/landing/north/empty.jsonl.gz", b"")
    write_landing_object(
        lake, "raw/history/north/20250101T000000Z_a_1.jsonl.gz", b"earlier"
    )

    archived_df = archive_missing(make_sites_df(spark, "north"), lake, RUN_TIME)
    assert_rows_equal(
        archived_df.select("object_key"), [("raw/landing/north/deep/b.jsonl.gz",)]
    )
    history = read_file_contents(lake.history)
    assert archive_missing(
        make_sites_df(spark, "north"), lake, RUN_TIME + timedelta(days=1)
    ).isEmpty()
    assert read_file_contents(lake.history) == history


def test_inventory_matches_directory_listing(spark, lake, awkward):
    objects_df = load(spark, awkward, "landing_objects")
    sites_df = load(spark, awkward, "sites")
    restore_landing(objects_df, lake)
    inventory_df = objects_df.selectExpr(
        "object_key", "last_modified", "bigint(length(content)) AS size_bytes"
    )
    assert_rows_equal(
        list_landing_files(sites_df, lake, inventory_df),
        list_landing_files(sites_df, lake),
    )


def test_rebuild_refined_applies_common_schema_and_is_idempotent(spark, lake):
    write_history_file(lake, "north", "a", [make_reading(), make_reading()])
    write_landing_object(
        lake, "raw/history/south/b.jsonl", b'{"_airbyte_data": {"dt": 5}}\r\n\r\n'
    )
    write_landing_object(lake, "raw/history/stray.jsonl", b"{}")
    expected = make_df(
        spark,
        [
            make_reading(),
            make_reading(),
            dict.fromkeys(OBSERVATION.names) | {"dt": 5, SITE: "south"},
        ],
    )
    for _ in range(2):
        assert_rows_equal(rebuild_refined(spark, lake.history, lake.refined), expected)


def test_incremental_refine_processes_each_file_once_regardless_of_age(spark, lake):
    def run_refine():
        return refine_new_files(
            spark, lake.history, lake.refined, lake.checkpoint("refine")
        ).select(SITE, "file_name")

    write_history_file(lake, "north", "a", [make_reading()])
    assert_rows_equal(run_refine(), [("north", "a.jsonl.gz")])
    assert_rows_equal(run_refine(), [("north", "a.jsonl.gz")])
    os.utime(write_history_file(lake, "new site", "b", [make_reading()]), (DAY, DAY))
    assert_rows_equal(
        run_refine(), [("north", "a.jsonl.gz"), ("new site", "b.jsonl.gz")]
    )


def test_validation_quarantines_invalid_lines_and_deduplicates_readings(spark, lake):
    incomplete_line = json.dumps(envelope(make_reading(temp=None, clouds="n/a")))
    write_history_file(
        lake, "north", "1", [make_reading(temp=30.0), make_reading(dt=5)]
    )
    write_history_file(
        lake, "north", "2", [make_reading(temp=25.0), make_reading(temp=10.0)]
    )
    write_landing_object(
        lake,
        "raw/history/north/3.jsonl.gz",
        gzip.compress(f"\nno signal\n{incomplete_line}\n".encode()),
    )

    result = refine_validated(
        read_history(spark, lake.history), lake.refined, lake.path("quarantine")
    )

    assert (result.n_kept, result.n_rejected, result.n_superseded) == (2, 2, 2)
    assert_rows_equal(
        result.clean.select("temp", "file_name", "line_no"),
        [(20.0, "1.jsonl.gz", 2), (10.0, "2.jsonl.gz", 2)],
    )
    rejected = [
        (2, "no signal", "invalid_json"),
        (3, incomplete_line, "missing:temp,clouds"),
    ]
    assert_rows_equal(
        result.quarantine, [("north", "3.jsonl.gz", *line) for line in rejected]
    )


def test_publish_gold_overwrites_table_partitions_by_site_and_exports_csv(spark, lake):
    replace_table(make_df(spark, [make_reading("vanishing")]), lake.refined)
    publish_gold(spark, lake.refined, lake.gold, lake.gold_csv)
    replace_table(
        make_df(spark, [make_reading("north"), make_reading("007", temp=None)]),
        lake.refined,
    )
    gold_df = publish_gold(
        spark, lake.refined, lake.gold, lake.gold_csv, single_csv=True
    )

    assert sorted(
        partition_dir.name for partition_dir in Path(lake.gold).glob("*/")
    ) == [f"{SITE}=007", f"{SITE}=north"]
    (csv_file,) = Path(lake.gold_csv).glob("*.csv")
    assert next(csv.reader(csv_file.read_text().splitlines())) == GOLD.names
    assert_rows_equal(read_csv_tree(spark, lake.gold_csv, GOLD), gold_df)


def test_read_site_prunes_other_partitions(spark, lake):
    sites = ["north", "North", "north ", "a*[=%]ñ"]
    replace_table(
        to_gold(make_df(spark, [make_reading(site) for site in [*sites, "south"]])),
        lake.gold,
        SITE,
    )
    next(Path(lake.gold, f"{SITE}=south").glob("*.parquet")).write_bytes(b"unreadable")
    for site in sites:
        assert_rows_equal(
            read_site(spark, lake.gold, site),
            to_gold(make_df(spark, [make_reading(site)])),
        )
    assert read_site(spark, lake.gold, "unknown").collect() == []


def test_failed_refine_leaves_refined_and_gold_unchanged(spark, lake):
    write_history_file(lake, "north", "a", [make_reading()])
    run_daily_batch(spark, lake)
    published = [
        read_file_contents(lake.path(layer)) for layer in ("refined", "analytics")
    ]
    write_landing_object(lake, "raw/history/north/b.jsonl.gz", b"not gzip")
    with pytest.raises(Exception, match="north/b.jsonl.gz doesn't unpack"):
        run_daily_batch(spark, lake)
    assert [
        read_file_contents(lake.path(layer)) for layer in ("refined", "analytics")
    ] == published


def test_publish_gold_raises_after_failed_initial_refine(spark, lake):
    write_landing_object(lake, "raw/history/north/b.jsonl.gz", b"not gzip")
    with pytest.raises(Exception, match="not a gzip"):
        run_daily_batch(spark, lake)
    with pytest.raises(FileNotFoundError, match="has not succeeded"):
        publish_gold(spark, lake.refined, lake.gold)


def test_history_files_are_read_regardless_of_name(spark, lake):
    line = json.dumps(envelope(make_reading())).encode()
    names = [
        "_a.jsonl.gz",
        ".b",
        "c.jsonl.gz._COPYING_",
        "d.jsonl.bz2",
        "10:30.jsonl.gz",
        "e%20[*].gz",
        ".f.crc",
    ]
    files = dict.fromkeys(names, gzip.compress(line)) | {
        "g.bz2": bz2.compress(line),
        "plain": line,
    }
    for name, content in files.items():
        write_landing_object(lake, f"raw/history/_north/_2024/{name}", content)
    write_landing_object(lake, "raw/history/_north/.plain.crc", b"crc\0\0\0\2\0")
    expected = [(*make_reading("_north").values(), name) for name in files]
    assert_rows_equal(
        rebuild_refined(spark, lake.history, lake.refined),
        [row[:-1] for row in expected],
    )
    assert_rows_equal(
        refine_new_files(
            spark, lake.history, lake.path("appended"), lake.checkpoint("refine")
        ),
        expected,
    )


def test_line_numbers_are_continuous_across_blocks(spark, lake):
    write_landing_object(
        lake,
        "raw/history/north/long.gz",
        gzip.compress("".join(f"{n}\n\n" for n in range(1, 200_000, 2)).encode()),
    )
    lines_df = read_history(spark, lake.history)
    assert (
        lines_df.count()
        == lines_df.filter(
            "line_text = if(line_no % 2 = 1, string(line_no), '')"
        ).count()
        == 200_000
    )


def test_files_that_fail_to_decompress_are_reported_and_skipped(spark, tmp_path):
    lake = Lake(str(tmp_path), "in/drop/", "vault/json/")
    line = json.dumps(envelope(make_reading())).encode()
    valid_gzip = gzip.compress(line + b'\n\n{"_airbyte_data": {"dt": 5}, "x": "\xff"}')
    content_by_site = {
        "north": valid_gzip,
        "cut": valid_gzip[:-4],
        "plain": line,
        "empty": b"",
    }
    for site, content in content_by_site.items():
        write_landing_object(lake, f"in/drop/{site}/_new", content)
    write_history_file(lake, "unlisted", "a", [make_reading()])

    gold_df = run_landing_to_gold(
        make_sites_df(spark, *content_by_site), lake, RUN_TIME
    )

    format_key = "vault/json/{}/20260305T234035Z__new".format
    expected = [
        (NOON, 14.0, format_key("north")),
        (None, 0.0, format_key("north")),
        (NOON, 14.0, "vault/json/unlisted/a.jsonl.gz"),
    ]
    assert_rows_equal(gold_df.select("dt", "solar_potential", "history_key"), expected)
    assert_rows_equal(
        read_csv_tree(spark, lake.gold_csv, GOLD, other_columns=True), gold_df
    )
    report_df = spark.read.parquet(
        lake.path("logs/unreadable_history/20260305T234035Z")
    )
    assert_rows_equal(
        report_df,
        [
            (format_key("cut"), "damaged"),
            (format_key("plain"), "not_gzip"),
            (format_key("empty"), "empty"),
        ],
    )


def test_cleanup_deletes_only_archived_data_and_requires_scratch_lake(spark, lake):
    scratch = scratch_lake(spark)
    sites_df = make_sites_df(spark, "north", "south")
    cutoff = to_utc_datetime(200)
    write_landing_object(scratch, "raw/history/north/one.gz", gzip.compress(b"a\n"))
    write_landing_object(
        scratch, "raw/history/north/20250101T000000Z_edited.gz", gzip.compress(b"b\n")
    )
    files = {
        "north/deep/old": (gzip.compress(b"b\n \na\na"), 199.999, "deleted", 3, 0),
        "north/blank": (gzip.compress(b"\n"), 100, "deleted", 0, 0),
        "north/new": (gzip.compress(b"a"), 200, "recent", 1, 0),
        "north/edited.gz": (gzip.compress(b"b\r\nb\r\na"), 300, "unarchived", 3, 2),
        "north/plain": (b"a", 100, "unreadable", None, None),
        "south/old": (gzip.compress(b"a"), 100, "unarchived", 1, 1),
    }
    for key, (content, modified, *_) in files.items():
        write_landing_object(scratch, f"raw/landing/{key}", content, modified)
    write_landing_object(scratch, "raw/landing/unlisted/blank", gzip.compress(b""), 100)
    before = read_file_contents(scratch.path("raw"))

    expected = [
        (f"raw/landing/{key}", key[:5], *outcome)
        for key, (_, _, *outcome) in files.items()
    ]
    assert_rows_equal(
        clean_scratch_landing(sites_df, scratch, cutoff, scratch.path("first")),
        expected,
    )
    retained = [row for row in expected if row[2] != "deleted"]
    assert_rows_equal(
        clean_scratch_landing(sites_df, scratch, cutoff, scratch.path("second")),
        retained,
    )
    assert before.keys() - read_file_contents(scratch.path("raw")).keys() == {
        "landing/north/deep/old",
        "landing/north/blank",
    }
    with pytest.raises(PermissionError):
        clean_scratch_landing(sites_df, lake, cutoff, lake.path("report"))


def test_skip_damaged_option_ignores_corrupt_files(spark, lake):
    valid_gzip = write_history_file(lake, "north", "a", [make_reading()]).read_bytes()
    write_landing_object(lake, "raw/history/north/cut.jsonl.gz", valid_gzip[:15])
    write_landing_object(lake, "raw/history/north/plain.jsonl.gz", b"not gzip")
    options = RefineOptions(skip_damaged=True)
    expected = make_df(spark, [make_reading()])
    assert_rows_equal(
        rebuild_refined(spark, lake.history, lake.refined, options), expected
    )
    appended_df = refine_new_files(
        spark, lake.history, lake.path("appended"), lake.checkpoint("refine"), options
    )
    assert_rows_equal(appended_df.drop("file_name"), expected)


def test_unified_gold_falls_back_to_batch_when_stream_is_missing_or_empty(
    spark, lake, caplog
):
    def publish(**options):
        return publish_unified(
            spark, lake.refined, lake.processed_stream, lake.unified_gold, **options
        )

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish()
    replace_table(make_df(spark, [make_reading()]), lake.refined)
    rows_without_stream = publish().collect()
    Path(lake.processed_stream).mkdir(parents=True)
    assert (
        publish().collect()
        == rows_without_stream
        == [(*make_reading().values(), 12, 14.0, 50.0)]
    )
    assert caplog.text.count("batch history alone") == 2
    assert_rows_equal(
        publish(full_calendar=True), to_gold(make_df(spark, [make_reading()]))
    )


def test_unified_gold_raises_on_corrupt_stream_file(spark, lake):
    replace_table(make_df(spark, [make_reading()]), lake.refined)
    replace_table(
        with_calendar(make_df(spark, [make_reading()])), lake.processed_stream, SITE
    )
    unified_df = publish_unified(
        spark,
        lake.refined,
        lake.processed_stream,
        lake.unified_gold,
        full_calendar=True,
    )
    assert_rows_equal(unified_df, to_gold(make_df(spark, [make_reading()] * 2)))
    next(Path(lake.processed_stream).rglob("*.parquet")).write_bytes(b"unreadable")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish_unified(spark, lake.refined, lake.processed_stream, lake.unified_gold)


def test_backfill_preserves_existing_files_and_is_idempotent(spark, lake):
    replace_table(
        to_gold(
            make_df(
                spark,
                [
                    make_reading(),
                    make_reading(dt=NOON + 2 * DAY),
                    make_reading("south"),
                ],
            )
        ),
        lake.gold,
        SITE,
    )
    before = read_file_contents(lake.gold)
    gap_reading = make_reading(dt=NOON + DAY)
    stream_df = make_df(
        spark,
        [
            gap_reading,
            gap_reading,
            gap_reading | {"wind_speed": 7.0},
            make_reading(temp=1.0),
            make_reading(dt=NOON - 1),
        ],
    )

    assert_rows_equal(
        backfill_gold(stream_df, lake.gold),
        [("north", date(2024, 1, 2), 0, 2, 14.0, 60.0)],
    )
    after = read_file_contents(lake.gold)
    assert before.items() < after.items()
    assert backfill_gold(stream_df, lake.gold).isEmpty()
    assert read_file_contents(lake.gold) == after


def test_report_recursively_loads_only_csv_files(spark, lake, caplog):
    export_csv(to_gold(make_df(spark, [make_reading()])), f"{lake.gold_csv}/a")
    export_csv(
        to_gold(make_df(spark, [make_reading(temp=30.0), make_reading(dt=None)])),
        f"{lake.gold_csv}/b/year=2024/c",
    )
    Path(lake.gold_csv, "b", "notes.txt").write_text("not a table")

    with caplog.at_level(logging.INFO, "heliovane"):
        report_df = write_business_report(spark, lake.gold_csv, lake.path("report"))

    daily_means = {"daily_wind": 50.0, "best_solar_day": 18.0, "worst_wind_day": 50.0}
    daily_rows = [
        (metric, "north", "2024-01-01", mean) for metric, mean in daily_means.items()
    ]
    assert_rows_equal(report_df, [("hourly_solar", "north", "12", 18.0), *daily_rows])
    assert_rows_equal(
        spark.read.parquet(lake.path("report/cloud_solar_points")),
        [("north", 10, 14.0), ("north", 10, 22.0)],
    )
    assert (
        "3 rows and 14 columns" in caplog.text and "2024-01-01 12:00:00" in caplog.text
    )


def test_report_warns_when_no_csv_files_exist(spark, lake, caplog):
    write_landing_object(lake, "exports/notes.txt", b"not a table")
    for root in (lake.path("exports"), lake.path("missing")):
        assert write_business_report(spark, root, lake.path("report")).collect() == []
    assert caplog.text.count("no CSV file") == 2


def test_run_whole_lake_is_idempotent(spark, lake):
    write_history_file(lake, "north", "a", [make_reading()])
    write_mirror_messages(
        spark, lake.topic_mirror, [make_reading("south"), make_reading(""), "ping"]
    )
    snapshots = []
    for _ in range(2):
        run_whole_lake(read_mirror_stream(spark, lake.topic_mirror), lake)
        layers = (
            lake.refined,
            lake.raw_stream,
            lake.processed_stream,
            lake.unified_gold,
        )
        snapshots.append([spark.read.parquet(layer).collect() for layer in layers])
    assert [len(rows) for rows in snapshots[0]] == [1, 3, 3, 4]
    for first_run_rows, second_run_rows in zip(*snapshots):
        assert_rows_equal(first_run_rows, second_run_rows)

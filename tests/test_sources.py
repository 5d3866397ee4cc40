"""Tests for readers, writers, scratch storage and session configuration."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.types import StructType

from heliovane.operators.gold import to_gold
from heliovane.schemas import GOLD, OBSERVATION, SITE
from heliovane.session import preferring
from heliovane.sources.csv_export import export_csv, read_csv_tree
from heliovane.sources.lake import Lake
from heliovane.sources.listing import list_files
from heliovane.sources.object_store import ObjectStore, arrow_uri
from heliovane.sources.parquet import replace_table
from heliovane.sources.restore import restore_history, restore_landing
from heliovane.sources.scratch import materialize, release_scratch, new_scratch_path
from heliovane.sources.tables import load
from tests.support import (
    assert_rows_equal,
    make_df,
    to_utc_datetime,
    write_landing_object,
    make_reading,
    settings,
)


def test_csv_round_trip_preserves_edge_case_site_names_and_values(spark, tmp_path):
    names = [
        "",
        None,
        " a ",
        'q"uo,te',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "null",
        "007",
        "ñ☀",
    ]
    rows = [make_reading(name) for name in names] + [
        make_reading(dt=None, temp=1e-300, lat=0.1 + 0.2),
        make_reading(dt=0),
    ]
    gold_df = to_gold(make_df(spark, [*rows, dict.fromkeys(OBSERVATION.names)]))
    export_csv(gold_df, str(tmp_path))
    assert_rows_equal(read_csv_tree(spark, str(tmp_path), GOLD), gold_df, tolerance=0)


@pytest.mark.parametrize(
    ("text", "error"),
    [("a,b\n1,2\n", "none of the table's"), ("dt\nnoon\n", "doesn't fit")],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, text, error):
    (tmp_path / "other.csv").write_text(text)
    with pytest.raises(Exception, match=f"other.csv .*{error}"):
        read_csv_tree(spark, str(tmp_path), GOLD).collect()


def test_csv_columns_are_resolved_by_header_regardless_of_file_name(spark, lake):
    write_landing_object(lake, "a/x.csv", b"dt,temp\n1,2.5\n")
    write_landing_object(
        lake, "a/_y.csv", b'\xef\xbb\xbftemp,note,dt\r\n,"checked, ok",2\r\n'
    )
    write_landing_object(lake, "_2024/.z:1.csv", b"dt\n3")
    for ignored_key in ("a/_temporary/0/x.csv", "a/x.csv.bak"):
        write_landing_object(lake, ignored_key, b"dt\n9\n")
    write_landing_object(lake, "empty.csv", b"")
    schema = StructType([GOLD["dt"], GOLD["temp"]])
    expected = [(1, 2.5, None), (2, None, "checked, ok"), (3, None, None)]
    assert_rows_equal(
        read_csv_tree(spark, lake.root, schema, other_columns=True), expected
    )
    assert_rows_equal(
        read_csv_tree(spark, lake.root, schema), [row[:2] for row in expected]
    )


def test_large_directory_listing_is_distributed_across_tasks(spark, lake):
    keys = [
        f"hot/{month}/{day}/{name}"
        for month in range(8)
        for day in range(3)
        for name in ("a.gz", "_b")
    ]
    for key in keys:
        write_landing_object(lake, key, b"x")
    files_df = list_files(spark, lake.root, "hot", entries_per_turn=60)
    assert_rows_equal(files_df.select("object_key"), [(key,) for key in keys])
    assert (
        max(
            spark.read.parquet(part_file).count() for part_file in files_df.inputFiles()
        )
        < len(keys) / 2
    )


def test_replace_table_ignores_dynamic_partition_overwrite_mode(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        replace_table(make_df(spark, [make_reading("vanishing")]), str(tmp_path), SITE)
        assert_rows_equal(
            replace_table(make_df(spark, [make_reading()]), str(tmp_path), SITE).select(
                SITE
            ),
            [("north",)],
        )


def test_live_lake_raw_tables_match_snapshot(spark, awkward, tmp_path):
    lake = Lake(f"file:{tmp_path}/a lake 100%/")
    objects_df = load(spark, awkward, "landing_objects")
    lines_df = load(spark, awkward, "history_lines")
    restore_landing(objects_df, lake)
    restore_history(lines_df, lake)
    write_landing_object(
        Lake(lake.root.removeprefix("file:")),
        "raw/landing/stray",
        b"in no folder",
        modified=5,
    )
    top_level_file_df = spark.createDataFrame(
        [("raw/landing/stray", to_utc_datetime(5), b"in no folder")], objects_df.schema
    )
    nested_files_df = objects_df.filter(
        "object_key LIKE 'raw/landing/%/%' AND object_key NOT LIKE '%/'"
    )
    assert_rows_equal(
        load(spark, lake, "landing_objects"), nested_files_df.union(top_level_file_df)
    )
    assert_rows_equal(
        load(spark, lake, "history_lines").drop("line_no"), lines_df.drop("line_no")
    )


@pytest.mark.parametrize(
    ("hadoop", "arrow"),
    [
        ("file:/data/a b", "file:///data/a%20b"),
        ("s3a://bucket/lake", "s3://bucket/lake"),
        ("hdfs://namenode:8020", "hdfs://namenode:8020"),
    ],
)
def test_converts_hadoop_uri_to_arrow_uri(hadoop, arrow):
    assert arrow_uri(hadoop) == arrow


def test_object_store_hides_partial_writes_and_rejects_path_traversal(tmp_path):
    store = ObjectStore(f"file:{tmp_path}")
    with pytest.raises(OSError, match="executor lost"), store.create(
        "history/a.gz"
    ) as sink:
        sink.write(b"half")
        raise OSError("executor lost")
    assert not (tmp_path / "history" / "a.gz").exists() and not list(
        store.entries("history")
    )
    with pytest.raises(ValueError, match="leaves"):
        store.copy("history/a.gz", "history/../../outside")


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_directories(
    spark, tmp_path
):
    (tmp_path / "other-job").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            (scratch_file,) = materialize(
                spark.range(1, numPartitions=1), "test"
            ).inputFiles()
    assert Path(scratch_file.removeprefix("file://")).is_relative_to(tmp_path)
    release_scratch()
    assert [folder.name for folder in tmp_path.iterdir()] == ["other-job"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "test")


def test_preferred_settings_respect_user_config_and_are_reverted_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None

"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heliovane.catalog import discover_queries
from heliovane.functions.reshape import explode_columns
from heliovane.operators.fitting import build_histogram_shards
from heliovane.operators.gold import to_gold, to_local_gold
from heliovane.operators.joins import attach, filter_to_matching_dates
from heliovane.operators.normalize import parse_messages, refine_lines
from heliovane.plans.gold import write_gold
from heliovane.quality.readings import batch_stream_reconcile
from heliovane.schemas import MEASURES, SITE
from heliovane.sources.parquet import replace_table
from heliovane.sources.tables import load
from heliovane.streaming.live_gold import compute_low_wind_thresholds
from tests.awkward import START
from tests.support import (
    DAY,
    assert_rows_equal,
    get_executed_plan,
    make_df,
    make_reading,
    settings,
)

TINY_LIMITS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def plan_of(spark, awkward):
    return lambda name: get_executed_plan(discover_queries()[name](spark, awkward))


@pytest.fixture
def skewed(spark):
    site = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        (F.col("id") % 61).cast("string")
    )
    return spark.range(200_000, numPartitions=8).select(
        site.alias(SITE), F.xxhash64("id").alias("dt")
    )


def test_parsing_and_scoring_avoid_shuffles_and_python_udfs(spark, awkward):
    for observations in (
        refine_lines(load(spark, awkward, "history_lines")),
        parse_messages(load(spark, awkward, "topic_messages")),
    ):
        assert not re.search(
            "Exchange|Python|Arrow", get_executed_plan(to_gold(observations))
        )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("daily_wind_mean", "dt:bigint,wind_speed:double"),
        ("reading_gaps", "dt:bigint"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, columns):
    plan = plan_of(name)
    assert f"ReadSchema: struct<{columns},source_stream:string>" in plan
    assert "PushedFilters: [IsNotNull(" in plan


@pytest.mark.parametrize(
    "name",
    [
        "extreme_days",
        "hourly_solar_bootstrap_band",
        "low_potential_spells",
        "monthly_site_ranking",
        "potential_drop_conditions",
        "potential_rollup",
        "reading_quality_profile",
        "stuck_sensor_runs",
        "weather_score_correlation",
        "wind_ramps",
    ],
)
def test_readings_are_scanned_once_and_aggregated_before_first_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    first_stage = plan[: plan.index("FileScan")].rpartition("Exchange")[2]
    assert "Aggregate" in first_stage
    assert "SinglePartition" not in plan


def test_histograms_and_exact_ranks_each_reuse_a_single_scan(spark, awkward):
    readings = load(spark, awkward, "readings")
    values = readings.select(
        SITE,
        explode_columns({name: F.col(name) for name in MEASURES}, "measure", "value"),
    )
    for df in (
        build_histogram_shards(values, [SITE, "measure"], ["value"], {}),
        compute_low_wind_thresholds(readings),
    ):
        assert get_executed_plan(df).count("FileScan") == 1


@pytest.mark.parametrize("name", ["top_solar_days"])
def test_top_n_uses_partial_window_group_limit(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["nearest_site_wind_check", "site_freshness", "stream_delay_report"]
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_join_with_own_aggregate_uses_skew_join(spark, skewed):
    with settings(spark, TINY_LIMITS_CONF):
        assert "skew=true" in get_executed_plan(
            attach(skewed, skewed.groupBy(SITE).count(), [SITE])
        )


def test_streamed_date_ranges_are_pushed_down_to_history_scan(spark, awkward):
    streamed = make_df(
        spark, [make_reading(dt=START + day * DAY + 5) for day in (0, 1, 3)]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = get_executed_plan(
            batch_stream_reconcile(load(spark, awkward, "readings"), streamed)
        )
    for start, end in [(START, START + 2 * DAY), (START + 3 * DAY, START + 4 * DAY)]:
        assert (
            f"And(GreaterThanOrEqual(dt,{start}),LessThanOrEqual(dt,{end - 1}))" in plan
        )


def test_date_filter_is_exact_for_non_contiguous_dates(spark):
    df = spark.range(-50, 400).selectExpr(f"id * {DAY // 2} AS dt")
    expected_times = [
        day * DAY + offset for day in range(-20, 150, 3) for offset in (0, DAY // 2)
    ]
    reference = spark.createDataFrame(
        [(dt + 1,) for dt in expected_times] + [(None,), (2**62,)], "dt long"
    )
    assert_rows_equal(
        filter_to_matching_dates(df, reference), [(dt,) for dt in expected_times]
    )


def test_gold_files_are_sorted_by_timestamp(spark, awkward, tmp_path):
    write_gold(load(spark, awkward, "readings"), str(tmp_path / "gold"))
    for file in tmp_path.rglob("*.parquet"):
        times = pq.ParquetFile(file).read(["dt"])["dt"].drop_null().to_pylist()
        assert times == sorted(times)


def test_write_splits_skewed_partition_and_coalesces_small_ones(
    spark, skewed, tmp_path
):
    with settings(
        spark,
        TINY_LIMITS_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"},
    ):
        assert replace_table(skewed, str(tmp_path), SITE).count() == 200_000
    n_files = {
        folder.name: len(list(folder.glob("*.parquet")))
        for folder in tmp_path.glob("*=*/")
    }
    assert n_files[f"{SITE}=hot"] > 1
    assert sorted(n_files.values())[len(n_files) // 2] == 1

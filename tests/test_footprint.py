"""Test the shuffle volume and per-task data size of expensive queries. All readings are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from heliovane.models import queries as models
from heliovane.models.faults import fault_ticket_check, sensor_fault_scoring
from heliovane.operators.fitting import build_histogram_shards
from heliovane.operators.gold import union_tables
from heliovane.operators.joins import ROWS_PER_SALT_BUCKET, attach_salted
from heliovane.plans import business_report
from heliovane.plans import queries as plans
from heliovane.quality import queries as quality
from heliovane.schemas import FAULT_TICKET, OBSERVATION, SITE, SITE_CONFIG
from heliovane.session import get_parallelism
from heliovane.sources import queries as sources
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    assert_rows_equal,
    get_executed_plan,
    make_df,
    make_reading,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Count each file as 8 MB and keep the core count from reducing the input split size.
OPEN_COST_8_MB_CONF = {
    "spark.sql.files.openCostInBytes": "8m",
    "spark.sql.files.minPartitionNum": "1",
}
N_SITES, N_TIMES = 8, 720
STUCK_FROM = MIDNIGHT + 30 * DAY
STUCK_UNTIL = MIDNIGHT + 32 * DAY


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return (map tasks, records written) for each shuffle, with the earliest shuffle last."""

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        elif node_type == "ShuffleExchangeExec":
            yield node.numMappers(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    get_executed_plan(df)
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def get_join_sort_columns(df):
    """Execute a DataFrame and return the names of all input columns of its sort-merge joins."""

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            child = node.children().apply(index)
            if node_type == "SortMergeJoinExec":
                yield from child.schema().fieldNames()
            yield from walk_plan(child)

    get_executed_plan(df)
    return set(walk_plan(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def scored(spark):
    """Return two-hourly readings with fault scores. One anemometer is stuck across a week and a month boundary."""
    dt = MIDNIGHT + F.col("id") * 2 * HOUR

    def make_series(site_id):
        is_stuck = F.lit(site_id == 0) & dt.between(STUCK_FROM, STUCK_UNTIL)
        values = {
            "dt": dt,
            "temp": 15 + F.rand(site_id),
            "wind_speed": F.when(is_stuck, 4.0).otherwise(4 + F.rand(99)),
        }
        constants = {
            "lat": 10.0,
            "lon": 20.0,
            "humidity": 60,
            "clouds": 10,
            SITE: f"site {site_id}",
        }
        return spark.range(N_TIMES, numPartitions=1).withColumns(
            values | {k: F.lit(v) for k, v in constants.items()}
        )

    readings = union_tables(*map(make_series, range(N_SITES))).select(
        *OBSERVATION.names
    )
    sites = spark.createDataFrame(
        [(f"site {site_id}", 10.0, 20.0, None) for site_id in range(N_SITES)],
        SITE_CONFIG,
    )
    return sensor_fault_scoring(readings.localCheckpoint(), sites)


def test_fault_scoring_shuffles_readings_at_most_twice(spark, scored):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            sum(n_rows for _, n_rows in collect_shuffle_metrics(scored.select("*")))
            < 2.5 * N_SITES * N_TIMES
        )
    expected = [
        ("site 0", dt, "stuck_wind_speed")
        for dt in range(STUCK_FROM, STUCK_UNTIL + 1, 2 * HOUR)
    ]
    assert_rows_equal(
        scored.filter("fault_score >= 0.5").select(SITE, "dt", "fault_reason"), expected
    )


def test_ticket_check_adds_at_most_one_shuffle_of_readings(spark, scored):
    tickets = [
        (i, f"site {i}", "anemometer", STUCK_FROM, STUCK_UNTIL) for i in range(2)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        result = fault_ticket_check(
            scored, spark.createDataFrame(tickets, FAULT_TICKET)
        )
        assert (
            sum(n_rows for _, n_rows in collect_shuffle_metrics(result))
            < 3.5 * N_SITES * N_TIMES
        )
        assert_rows_equal(
            result,
            [(*tickets[0], 25, 25, "confirmed"), (*tickets[1], 25, 0, "unconfirmed")],
        )


def test_baseline_and_ticket_joins_do_not_sort_readings(spark, scored):
    tickets = [
        (1, "SITE 0", None, STUCK_UNTIL, STUCK_FROM),
        (2, "site 0", None, STUCK_UNTIL, None),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        result = fault_ticket_check(
            scored, spark.createDataFrame(tickets, FAULT_TICKET)
        )
        assert "dt" not in get_join_sort_columns(result)
        assert_rows_equal(
            result,
            [(*tickets[0], 25, 25, "confirmed"), (*tickets[1], 25, 1, "unconfirmed")],
        )


def test_salted_join_splits_skewed_key_and_preserves_row_counts(spark):
    n_skewed_rows = 8 * ROWS_PER_SALT_BUCKET
    row_id = F.col("id")
    site = (
        F.when(row_id >= 0, "busy")
        .when(row_id == -1, "quiet")
        .when(row_id == -2, "unknown")
    )
    groups = spark.createDataFrame(
        [("busy", n_skewed_rows, 1), ("quiet", 1, 2)], [SITE, "n_rows", "value"]
    )
    df = spark.range(-3, n_skewed_rows).withColumn(SITE, site)
    joined = attach_salted(df, groups.drop("n_rows"), groups, [SITE], n_tasks=16)
    assert joined.columns == [SITE, "id", "value"]
    expected = [
        ("busy", 1, n_skewed_rows),
        ("quiet", 2, 1),
        ("unknown", None, 1),
        (None, None, 1),
    ]
    assert_rows_equal(joined.groupBy(SITE, "value").count(), expected)
    assert (
        max(
            n_rows
            for _, n_rows in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < n_skewed_rows / 2
    )


def test_quality_profile_uses_small_splits_and_finds_conflicts_across_them(
    spark, tmp_path
):
    rows = [
        make_reading(dt=1),
        make_reading(dt=1),
        make_reading(dt=2, temp=0.0),
        make_reading(dt=2, temp=-0.0),
    ]
    rows += [
        make_reading(dt=3, lat=None),
        make_reading(dt=3, lat=None),
        make_reading(dt=4, clouds=None),
        make_reading(dt=4),
    ]
    rows += [
        make_reading(dt=5, lon=21.0),
        make_reading(dt=5),
        make_reading(dt=None, temp=-999.0),
        make_reading(dt=None),
    ]
    make_df(spark, rows).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "readings.parquet")
    )

    with settings(spark, OPEN_COST_8_MB_CONF):
        original_conf = spark.conf.getAll
        profile = quality.reading_quality_profile(spark, str(tmp_path))
        n_scan_tasks, _ = collect_shuffle_metrics(profile)[-1]
        assert n_scan_tasks == 6
        assert profile.sparkSession is spark and spark.conf.getAll == original_conf
    assert_rows_equal(profile, [("north", 12, 2, 0, 0, 0, 1, 1, 5, 2)])


def readings_until_exported(spark, output_dir):
    """Repeat one partition of readings from two years until a CSV appears in ``output_dir``; fail if none does."""

    def repeat_until_exported(batches):
        (batch,) = batches
        for _ in range(1_000):
            yield batch
            if any(Path(output_dir).rglob("*.csv")):
                return
        raise RuntimeError("the export holds its rows back")

    readings = make_df(
        spark, [make_reading(dt=MIDNIGHT - 1), make_reading(dt=MIDNIGHT)] * 500
    )
    return readings.coalesce(1).mapInArrow(repeat_until_exported, OBSERVATION)


def test_partitioned_csv_is_written_incrementally(spark, lake, monkeypatch):
    monkeypatch.setattr(sources, "scratch_lake", lambda _: lake)
    monkeypatch.setattr(
        sources, "load", lambda *_: readings_until_exported(spark, lake.root)
    )
    gold = sources.scan_csv_tree(spark, "unused")
    counts = dict(gold.groupBy("dt").count().collect())
    assert counts[MIDNIGHT - 1] == counts[MIDNIGHT] >= 500
    assert sorted(file.parent.name for file in Path(lake.root).rglob("*.csv")) == [
        "year=2023",
        "year=2024",
    ]


def test_business_report_exports_rows_incrementally(spark, lake, monkeypatch):
    monkeypatch.setattr(plans, "scratch_lake", lambda _: lake)
    monkeypatch.setattr(
        plans, "load", lambda *_: readings_until_exported(spark, lake.root)
    )
    report = plans.job_business_report(spark, "unused")
    daily_wind = [
        ("daily_wind", "north", day, 50.0) for day in ("2023-12-31", "2024-01-01")
    ]
    assert_rows_equal(report.filter("answer = 'daily_wind'"), daily_wind)


@pytest.mark.parametrize(
    ("module", "name"), [(plans, "job_business_report"), (sources, "scan_csv_tree")]
)
def test_gold_export_uses_small_input_splits(
    spark, tmp_path, lake, monkeypatch, module, name
):
    make_df(spark, [make_reading()] * 12).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "readings.parquet")
    )
    monkeypatch.setattr(module, "scratch_lake", lambda _: lake)
    with settings(spark, OPEN_COST_8_MB_CONF):
        getattr(module, name)(spark, str(tmp_path))
    assert len(list(Path(lake.root).rglob("*.csv"))) == 6


def test_business_report_shuffle_partitions_scale_with_export_size(
    spark, lake, monkeypatch
):
    partition_counts = []
    original_business_answers = business_report.business_answers

    def record_shuffle_partitions(gold, scoring):
        scan_tasks = (
            gold.select(F.spark_partition_id(), F.input_file_name())
            .distinct()
            .collect()
        )
        assert len(dict(scan_tasks)) == len(scan_tasks) > 1
        partition_counts.append(
            int(gold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return original_business_answers(gold, scoring)

    monkeypatch.setattr(business_report, "business_answers", record_shuffle_partitions)
    monkeypatch.setattr("heliovane.session.ROWS_PER_TASK", 2)
    days = range(28)
    plans.restore_gold_csv(
        make_df(
            spark, [make_reading(dt=MIDNIGHT + day * DAY) for day in days]
        ).repartition(28),
        lake,
    )
    with settings(spark, OPEN_COST_8_MB_CONF):
        original_conf = spark.conf.getAll
        report = business_report.write_business_report(
            spark, lake.gold_csv, lake.path("report")
        )
        assert report.sparkSession is spark and spark.conf.getAll == original_conf
    assert partition_counts == [29]
    daily_wind = [
        ("daily_wind", "north", f"2024-01-{day + 1:02}", 50.0) for day in days
    ]
    assert_rows_equal(report.filter("answer = 'daily_wind'"), daily_wind)


@pytest.mark.parametrize(
    ("module", "name"),
    [
        ("baseline", "clipped_site_baseline"),
        ("bootstrap", "hourly_solar_bootstrap_band"),
        ("cloud_response", "negative_solar_probability"),
        ("weibull", "wind_weibull_fit"),
    ],
)
def test_histogram_queries_use_small_input_splits(
    spark, tmp_path, monkeypatch, module, name
):
    make_df(spark, [make_reading()] * 12).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "readings.parquet")
    )
    monkeypatch.setattr(
        getattr(models, module),
        name,
        lambda df: df.groupBy(F.spark_partition_id()).count(),
    )
    with settings(spark, OPEN_COST_8_MB_CONF):
        assert_rows_equal(
            getattr(models, name)(spark, str(tmp_path)),
            [(task, 2) for task in range(6)],
        )


def test_histogram_shard_partitions_scale_with_row_count(spark):
    n_millions = get_parallelism(spark) + 1
    df = spark.range(n_millions * 1_000_000).select(
        (F.col("id") % 1).alias(SITE), (F.col("id") % 2).alias("value")
    )
    shards = build_histogram_shards(df, [SITE], ["value"], {})
    assert shards.rdd.getNumPartitions() >= n_millions
    assert [row.entries for row in shards.collect()] == [
        [(0, n_millions * 500_000), (1, n_millions * 500_000)]
    ]

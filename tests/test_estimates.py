"""Tests that sketches, sampling and bootstrap estimates stay within their stated error bounds."""

import random

import numpy as np
import pytest

from heliovane.models.bootstrap import hourly_solar_bootstrap_band
from heliovane.operators.gold import to_gold
from heliovane.operators.sampling import sample_per_group, prefilter_sample_candidates
from heliovane.quality.queries import approx_distinct_readings
from tests.support import assert_rows_equal, connect_duckdb, make_df, make_reading

DAYLIGHT_FILTER = "obs_hour BETWEEN 7 AND 18 AND solar_potential IS NOT NULL"


def test_distinct_counts_are_within_five_percent(spark, snapshot):
    exact_counts = connect_duckdb(snapshot).sql("""
        SELECT period, count(*), count(DISTINCT (source_stream, dt)), count(DISTINCT source_stream)
        FROM (
            SELECT source_stream, dt, make_timestamp(dt * 1000000) AS taken,
                   unnest([strftime(taken, '%Y-%m-%d'), strftime(taken, '%Y-%m'), 'total']) AS period
            FROM (FROM readings UNION ALL BY NAME FROM stream_readings)
            WHERE dt IS NOT NULL AND source_stream IS NOT NULL
        )
        GROUP BY period
        """)
    approx_counts = approx_distinct_readings(spark, snapshot).collect()
    for actual, expected in zip(
        sorted(approx_counts), sorted(exact_counts.fetchall()), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    values = [0] * 120 + [1] * 10 + [2] * 10 + list(range(3, 63))
    df = spark.createDataFrame(
        [(group, value) for group in range(400) for value in values], ["group", "value"]
    )
    sample = np.array(sample_per_group(df, ["group"], 20).collect())
    hot_value_counts = np.bincount(sample[sample[:, 1] == 0, 0], minlength=400)
    assert len(sample) == 400 * 20
    assert hot_value_counts.mean() == pytest.approx(20 * 0.6, abs=0.4)
    assert hot_value_counts.var() == pytest.approx(20 * 0.6 * 0.4 * 180 / 199, rel=0.25)
    assert np.isin(sample[:, 1], [1, 2]).mean() == pytest.approx(0.1, abs=0.015)


def test_large_groups_are_prefiltered_before_shuffle_without_bias(spark):
    df = spark.range(400_000).selectExpr(
        "id % 400 AS group", "greatest(id div 400, 299) AS value"
    )
    candidates_df = prefilter_sample_candidates(
        df, ["group"], 10, 0, df.groupBy("group").count()
    )
    assert candidates_df.filter("value > 299").count() < 0.15 * 400 * 700
    sample = np.array(sample_per_group(df, ["group"], 10).collect())
    hot_value_counts = np.bincount(sample[sample[:, 1] == 299, 0], minlength=400)
    assert np.all(np.bincount(sample[:, 0]) == 10)
    assert hot_value_counts.mean() == pytest.approx(3, abs=0.25)
    assert hot_value_counts.var() == pytest.approx(10 * 0.3 * 0.7 * 990 / 999, rel=0.25)
    assert sample[sample[:, 1] > 299, 1].mean() == pytest.approx(649.5, abs=12)
    assert_rows_equal(
        sample_per_group(df.repartition(3), ["group"], 10), sample.tolist()
    )


def band_is_close(row, scores):
    means = np.random.default_rng(1).choice(scores, (6_000, len(scores))).mean(axis=1)
    bounds = np.percentile(means, [0.5, 6, 94, 99.5]) + [-1e-9, 1e-9, -1e-9, 1e-9]
    return (
        bounds[0] <= row.band_low <= bounds[1]
        and bounds[2] <= row.band_high <= bounds[3]
    )


@pytest.mark.parametrize("shard_entries", [8, 1_000])
def test_bootstrap_handles_many_duplicates_with_and_without_sharding(
    spark, shard_entries
):
    rng = random.Random(2)
    gold_df = to_gold(
        make_df(
            spark,
            [
                make_reading(temp=rng.choice([40.0, float(rng.randrange(30))]))
                for _ in range(3_000)
            ],
        )
    )
    scores = np.array([row.solar_potential for row in gold_df.collect()])
    assert band_is_close(
        hourly_solar_bootstrap_band(gold_df, shard_entries=shard_entries).first(),
        scores,
    )

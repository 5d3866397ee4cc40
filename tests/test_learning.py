"""Test the trained models for held-out accuracy and data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliovane.functions.limits import is_plausible
from heliovane.models import queries, regimes
from heliovane.models.faults import fault_ticket_check, sensor_fault_scoring
from heliovane.models.forecasts import (
    forecast_errors,
    poor_solar_day_warning,
    wind_next_day_forecast,
)
from heliovane.models.imputation import impute_missing_clouds
from heliovane.models.linear import LinearModel, fit_least_squares
from heliovane.models.queries import TEST_FROM
from heliovane.models.regimes import find_regimes, publish_regimes
from heliovane.operators.gold import to_gold
from heliovane.schemas import FAULT_TICKET, MEASURES, OBSERVATION, SITE_CONFIG
from heliovane.sources.tables import load
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOON,
    assert_rows_equal,
    connect_duckdb,
    make_df,
    fetch_grouped_values,
    make_reading,
)

TEST_FROM_SECOND = (TEST_FROM - date(1970, 1, 1)).days * DAY
SOLAR_FILTER = (
    "obs_hour BETWEEN 7 AND 18 AND temp BETWEEN -90 AND 60 AND clouds BETWEEN 0 AND 100"
)


def fetch_held_out_days(snapshot, score, condition):
    """Return (site, date, mean, previous day's mean) for each test date whose previous day has a mean."""
    daily_values = fetch_grouped_values(
        snapshot,
        "source_stream, obs_date",
        f"round({score} * 100)",
        f"dt IS NOT NULL AND {condition}",
    )
    means = {key: float(group.mean() / 100) for key, group in daily_values.items()}
    return [
        (site, day, mean, means[site, day - timedelta(1)])
        for (site, day), mean in means.items()
        if day >= TEST_FROM and (site, day - timedelta(1)) in means
    ]


def compute_roc_auc(rows):
    positive, negative = (
        np.array([score for label, score in rows if label == target])
        for target in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_wind_forecast_beats_persistence_baseline(spark, sample):
    errors = forecast_errors(queries.wind_next_day_forecast(spark, sample)).first()
    assert errors.n_forecasts >= 100 and errors.forecast_rmse < errors.persistence_rmse


def test_solar_warning_meets_minimum_roc_auc(spark, sample):
    assert (
        compute_roc_auc(
            queries.poor_solar_day_warning(spark, sample)
            .select("is_poor", "p_poor")
            .collect()
        )
        >= 0.8
    )


@pytest.mark.parametrize("forecast", [wind_next_day_forecast, poor_solar_day_warning])
def test_forecast_has_no_lookahead_leakage(spark, sample, forecast):
    readings = load(spark, sample, "readings")
    is_future = F.col("dt") >= TEST_FROM_SECOND + 5 * DAY
    overrides = {
        name: F.when(is_future, 1).otherwise(F.col(name))
        for name in ("temp", "wind_speed", "clouds")
    }
    before, after = (
        {
            row[:2]: row[-1]
            for row in forecast(to_gold(df), TEST_FROM).collect()
            if row[1] <= TEST_FROM + timedelta(5)
        }
        for df in (readings, readings.withColumns(overrides))
    )
    assert before and {key: after[key] for key in before} == pytest.approx(
        before, abs=1e-9
    )


@pytest.mark.parametrize("training_days", [0, 80])
def test_models_handle_empty_or_constant_training_data(spark, training_days):
    readings = make_df(
        spark,
        [
            make_reading(dt=TEST_FROM_SECOND + day * DAY + 12 * HOUR)
            for day in range(-training_days, 2)
        ],
    )
    assert wind_next_day_forecast(
        to_gold(readings), TEST_FROM
    ).first().predicted_wind == pytest.approx(50)
    assert poor_solar_day_warning(to_gold(readings), TEST_FROM).first().p_poor < 0.5
    assert (
        0 <= impute_missing_clouds(readings, TEST_FROM).first().estimated_clouds <= 100
    )


def test_imputation_covers_missing_and_test_rows(spark, snapshot):
    expected = connect_duckdb(snapshot).sql(f"""
        SELECT source_stream, dt, temp, humidity, clouds, if(clouds IS NULL, 'missing', 'test') FROM readings
        WHERE dt IS NOT NULL AND temp BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
          AND (clouds IS NULL OR clouds BETWEEN 0 AND 100 AND dt >= {TEST_FROM_SECOND})
        """)
    rows = queries.impute_missing_clouds(spark, snapshot).collect()
    assert_rows_equal([row[:-1] for row in rows], expected.fetchall())
    assert all(0 <= row.estimated_clouds <= 100 for row in rows)


def test_imputation_beats_mean_baseline_without_label_leakage(spark, sample):
    readings = load(spark, sample, "readings")
    has_label = F.col("clouds").between(0, 100)
    is_test = F.col("dt") >= TEST_FROM_SECOND
    estimates = impute_missing_clouds(readings, TEST_FROM)
    y_true, y_pred = np.array(
        estimates.filter("row_kind = 'test'")
        .select("clouds", "estimated_clouds")
        .collect()
    ).T
    training_mean = (
        readings.filter(has_label & ~is_test).agg(F.avg("clouds")).first()[0]
    )
    assert (
        np.abs(y_pred - y_true).mean() <= 0.75 * np.abs(training_mean - y_true).mean()
    )

    masked = readings.withColumn(
        "clouds", F.when(has_label & is_test, 50).otherwise(F.col("clouds"))
    )
    assert_rows_equal(
        impute_missing_clouds(masked, TEST_FROM).drop("clouds"),
        estimates.drop("clouds"),
    )


def test_imputation_beats_mean_baseline_with_small_training_set(spark, sample):
    valid_readings = load(spark, sample, "readings").filter(
        is_plausible("temp", "humidity", "clouds")
    )
    is_test = F.col("dt") >= TEST_FROM_SECOND
    training = (
        valid_readings.filter(~is_test)
        .orderBy(F.xxhash64(*valid_readings.columns))
        .limit(29)
    )
    estimates = impute_missing_clouds(
        training.union(valid_readings.filter(is_test)), TEST_FROM
    )
    y_true, y_pred = np.array(
        estimates.select("clouds", "estimated_clouds").collect()
    ).T
    training_mean = training.agg(F.avg("clouds")).first()[0]
    assert (
        y_true.size > 100
        and np.abs(y_pred - y_true).mean()
        <= 0.75 * np.abs(training_mean - y_true).mean()
    )


def test_least_squares_converges_from_prior_as_sample_size_grows(spark):
    prior = LinearModel({"x": 1.0}, intercept=2.0, error=5.0)
    empty_fit, *fits = (
        fit_least_squares(
            spark.range(n_rows).selectExpr("id % 2 AS x"), 3 * F.col("x"), prior
        )
        for n_rows in (0, 2, 10, 10_000)
    )
    assert empty_fit == prior
    assert [fit.weights["x"] for fit in fits] == pytest.approx(
        [7 / 3, 31 / 11, 3], abs=1e-3
    )


def test_clustering_converges_from_bad_centroids_and_logs_poor_fit(
    spark, monkeypatch, caplog
):
    rng = random.Random(3)
    weather = [
        {name: round(rng.gauss(40, 4)) for name in MEASURES} for _ in range(1_500)
    ]
    gold = to_gold(
        make_df(
            spark,
            [
                make_reading(dt=NOON + day * DAY, **values)
                for day, values in enumerate(weather)
            ],
        )
    )
    monkeypatch.setattr(
        regimes,
        "_best_centres",
        lambda *_: [(2 + step / 9, step % 2, 0.0, 0.0) for step in range(6)],
    )

    days = find_regimes(gold).days.collect()

    means = np.array([row[2:6] for row in days])
    labels = np.array([row.regime for row in days])
    points = (means - means.mean(0)) / means.std(0)
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in range(6)]
    )
    assert (
        np.square(points[:, None] - centroids).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert "the regimes are loose" in caplog.text


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_distinct_days_get_separate_regimes_up_to_cluster_count(spark, distinct):
    temps = [0.1] * 500 + [50.0 + step / 100 for step in range(distinct - 1)]
    gold = to_gold(
        make_df(
            spark,
            [
                make_reading(dt=NOON + day * DAY, temp=temp)
                for day, temp in enumerate(temps)
            ],
        )
    )
    assert {row.regime for row in find_regimes(gold).days.collect()} == set(
        range(distinct)
    )


def test_every_reading_gets_a_fault_score(spark, snapshot):
    scored = queries.sensor_fault_scoring(spark, snapshot).collect()
    assert_rows_equal(
        [row[: len(OBSERVATION)] for row in scored],
        connect_duckdb(snapshot).sql("FROM readings").fetchall(),
    )
    assert all(
        0 <= row.fault_score <= 1 and (row.fault_score >= 0.5) == bool(row.fault_reason)
        for row in scored
    )
    assert all(row.fault_score == 1 for row in scored if row.temp == -999)


def test_fault_scoring_flags_injected_faults_but_not_regional_weather(spark):
    rng = random.Random(6)
    rows = {
        (site, hour): make_reading(
            site,
            MIDNIGHT + hour * HOUR,
            temp=rng.gauss(15, 1),
            wind_speed=rng.uniform(3, 6),
        )
        for site in ("north", "south")
        for hour in range(90 * 24)
    }
    for site in ("north", "south"):
        for hour in range(10 * 24, 11 * 24):
            rows[site, hour]["temp"] += 25

    faults = {
        ("north", 500): ({"temp": 45.0}, "unusual_temp"),
        ("south", 600): ({"humidity": 5}, "unusual_humidity"),
    }
    faults["north", 700] = ({"temp": 288.0}, "impossible_value")
    faults["north", 800] = ({"lat": 0.0, "lon": 0.0}, "wrong_position")
    faults["south", 900] = ({"wind_speed": 40.0}, "unusual_wind_speed")
    faults |= {
        ("south", hour): ({"wind_speed": 4.0}, "stuck_wind_speed")
        for hour in range(1_000, 1_030)
    }
    for key, (overrides, _) in faults.items():
        rows[key] |= overrides

    sites = spark.createDataFrame(
        [("north", 10.01, 20.0, None), ("south", 9.99, 20.0, None)], SITE_CONFIG
    )
    flagged = sensor_fault_scoring(make_df(spark, rows.values()), sites).filter(
        "fault_score >= 0.5"
    )
    expected = [
        (site, MIDNIGHT + hour * HOUR, reason)
        for (site, hour), (_, reason) in faults.items()
    ]
    assert_rows_equal(flagged.select("source_stream", "dt", "fault_reason"), expected)


def test_sparse_season_uses_own_baseline_and_distant_sites_corroborate_outliers(spark):
    rng = random.Random(8)
    latitudes = {"north": 10.0, "south": 7.0, "further": 6.8, "furthest": 6.6}

    def make_series(site, days, temp):
        times = [NOON + day * DAY for day in days]
        return [
            make_reading(
                site,
                dt,
                lat=latitudes[site],
                temp=rng.gauss(temp, 0.5),
                wind_speed=rng.random(),
            )
            for dt in times
        ]

    rows = make_series("north", range(7), -5)
    for site in latitudes:
        rows += make_series(site, range(91, 300), 20) + make_series(site, [300], 35)
    sites = spark.createDataFrame(
        [(site, lat, 20.0, None) for site, lat in latitudes.items()], SITE_CONFIG
    )
    assert (
        sensor_fault_scoring(make_df(spark, rows), sites)
        .filter("fault_score >= 0.5")
        .collect()
        == []
    )
    scored_without_neighbours = sensor_fault_scoring(
        make_df(spark, rows), sites.filter("source_stream = 'north'")
    )
    assert_rows_equal(
        scored_without_neighbours.filter("fault_score >= 0.5").select("dt"),
        [(NOON + 300 * DAY,)] * 4,
    )


def test_fault_scores_confirm_most_technician_tickets(spark, sample):
    findings = dict(
        queries.fault_ticket_check(spark, sample).groupBy("finding").count().collect()
    )
    assert sum(findings.values()) == load(spark, sample, "sensor_faults").count()
    assert findings["confirmed"] >= 9 * findings.get("unconfirmed", 0)


def test_ticket_check_handles_reversed_or_open_ranges_and_uppercase_sites(spark):
    readings = [
        ("north", DAY - 1, "stuck_temp"),
        ("north", DAY, "stuck_temp"),
        ("north", 3 * DAY, None),
    ]
    scored = spark.createDataFrame(readings, ["source_stream", "dt", "fault_reason"])
    tickets = [
        (1, "NORTH", None, DAY, DAY - 1),
        (2, "north", "logger", DAY, None),
        (3, "north", None, 0, DAY - 2),
    ]
    result = fault_ticket_check(scored, spark.createDataFrame(tickets, FAULT_TICKET))
    findings = [(2, 2, "confirmed"), (2, 1, "unconfirmed"), (0, 0, "no_readings")]
    assert_rows_equal(
        result, [ticket + finding for ticket, finding in zip(tickets, findings)]
    )

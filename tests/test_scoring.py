"""Test calendar columns, the solar and wind potential formulas, and exact means."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from heliovane.functions.scores import ScoringConfig
from heliovane.functions.stats import correlation
from heliovane.operators.gold import to_gold, to_local_gold
from heliovane.reports.daily import daily_potential, top_solar_days, worst_wind_day
from heliovane.schemas import SITE_CONFIG
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOON,
    assert_rows_equal,
    make_df,
    make_reading,
    settings,
)


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        (make_reading(dt=MIDNIGHT + 7 * HOUR - 1), (6, 0.0, 50.0)),
        (make_reading(dt=MIDNIGHT + 7 * HOUR), (7, 14.0, 50.0)),
        (make_reading(dt=MIDNIGHT + 19 * HOUR - 1), (18, 14.0, 50.0)),
        (make_reading(dt=MIDNIGHT + 19 * HOUR), (19, 0.0, 50.0)),
        (make_reading(temp=5.0, clouds=100, wind_speed=0.0), (12, -16.0, 0.0)),
        (make_reading(temp=21.37, clouds=33, wind_speed=3.456), (12, 10.5, 34.56)),
        (make_reading(temp=None), (12, None, 50.0)),
        (make_reading(dt=MIDNIGHT, temp=None), (0, 0.0, 50.0)),
        (make_reading(dt=None), (None, 0.0, 50.0)),
        (make_reading(clouds=None, wind_speed=None), (12, None, None)),
        (make_reading(dt=2**63 - 1), (None, 0.0, 50.0)),
    ],
)
def test_scoring_edge_cases(spark, row, expected):
    assert (
        to_gold(make_df(spark, [row]))
        .select("obs_hour", "solar_potential", "wind_potential")
        .first()
        == expected
    )


def test_rounding_matches_decimal_half_up(spark):
    rng = random.Random(0)
    rows = [
        make_reading(
            temp=rng.randrange(-16_000, 16_000) / 160,
            clouds=rng.randrange(101),
            wind_speed=n * 7 / 2_000 - 1,
        )
        for n in range(20_000)
    ]

    def round_half_up(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    for row in to_gold(make_df(spark, rows)).collect():
        assert row.solar_potential == round_half_up(
            Decimal("0.8") * Decimal(repr(row.temp)) - Decimal("0.2") * row.clouds
        )
        assert row.wind_potential == round_half_up(10 * Decimal(repr(row.wind_speed)))


def test_rounding_does_not_produce_negative_zero(spark):
    score = (
        to_gold(make_df(spark, [make_reading(temp=-0.001, clouds=0)]))
        .first()
        .solar_potential
    )
    assert math.copysign(1, score) == 1


def test_weights_and_daylight_hours_are_configurable(spark):
    config = ScoringConfig(
        temp_weight=1,
        cloud_weight=0.5,
        wind_weight=2,
        first_daylight_hour=0,
        last_daylight_hour=0,
    )
    gold = to_gold(
        make_df(spark, [make_reading(dt=MIDNIGHT), make_reading(dt=NOON)]), config
    )
    assert_rows_equal(
        gold.select("solar_potential", "wind_potential"), [(15.0, 10.0), (0.0, 10.0)]
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_calendar_columns_ignore_session_time_zone_and_ansi_mode(spark, zone, ansi):
    expected = [
        (0, "1970-01-01 00:00:00", date(1970, 1, 1), 0, 1),
        (1_325_246_400, "2011-12-30 12:00:00", date(2011, 12, 30), 12, 12),
        (1_710_037_800, "2024-03-10 02:30:00", date(2024, 3, 10), 2, 3),
        (253_402_300_799, "9999-12-31 23:59:59", date(9999, 12, 31), 23, 12),
    ]
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        gold = to_gold(make_df(spark, [make_reading(dt=row[0]) for row in expected]))
        assert_rows_equal(
            gold.select("dt", "timestamp_str", "obs_date", "obs_hour", "obs_month"),
            expected,
        )


def test_local_time_accepts_only_exact_zone_names(spark):
    expected = {
        "America/Bogota": ("America/Bogota", 15),
        "Asia/Kathmandu": ("Asia/Kathmandu", 1),
        "EST": ("EST", 15),
        "america/bogota": ("UTC", 20),
        "PST": ("UTC", 20),
        "-05:00": ("UTC", 20),
        "SystemV/EST5": ("UTC", 20),
        None: ("UTC", 20),
    }
    sites = spark.createDataFrame(
        [(str(zone), 0.0, 0.0, zone) for zone in expected], SITE_CONFIG
    )
    gold = to_local_gold(
        make_df(
            spark, [make_reading(str(zone), MIDNIGHT + 20 * HOUR) for zone in expected]
        ),
        sites,
    )
    assert_rows_equal(
        gold.select("source_stream", "time_zone", "obs_hour"),
        [(str(z), *row) for z, row in expected.items()],
    )


def test_tied_means_are_ranked_by_earliest_date(spark):
    daily_speeds = [[0.01, 0.02, 0.03], [0.02], [0.03, 0.02, 0.01], [0.02] * 7]
    rows = [
        make_reading(dt=NOON + day * DAY, wind_speed=speed, temp=speed * 12.5, clouds=0)
        for day, speeds in enumerate(daily_speeds)
        for speed in speeds
    ]
    daily = daily_potential(to_gold(make_df(spark, rows).repartition(5)))
    assert worst_wind_day(daily).first().obs_date == date(2024, 1, 1)
    assert_rows_equal(
        top_solar_days(daily).select("day_rank", "obs_date"),
        [(n, date(2024, 1, n)) for n in (1, 2, 3)],
    )


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    pairs = spark.range(1_000, numPartitions=7).select(
        F.lit(0.1).alias("x"), F.col("id").alias("y")
    )
    assert pairs.agg(correlation(F.col("x"), F.col("y"))).first()[0] is None

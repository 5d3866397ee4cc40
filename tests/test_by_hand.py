"""Boundary tests for reports and audits, with manually calculated expected results.

The default reading has a daytime solar score of 14 and a wind score of 50.
"""

import json
from datetime import date, timedelta

from heliovane.functions.physics import Turbine
from heliovane.models.long_term import wind_long_term_estimate
from heliovane.operators.cleaning import dedupe_observations
from heliovane.operators.gold import to_gold
from heliovane.quality import feed, raw_files, timeline
from heliovane.quality.readings import batch_stream_reconcile
from heliovane.reports import daily, periods, wind
from heliovane.schemas import HISTORY_LINE, SITE, SITE_CONFIG
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOON,
    assert_rows_equal,
    make_df,
    make_landed_reading,
    make_reading,
)


def gold(spark, rows):
    return to_gold(make_df(spark, rows))


def make_reading_on_day(offset: int, site: str = "north", **overrides) -> dict:
    return make_reading(site, NOON + offset * DAY, **overrides)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def test_best_and_worst_days_break_ties_by_earliest_date(spark):
    speeds = [
        (0, 0.01),
        (0, 0.05),
        (1, 0.03),
        (2, 0.02),
        (2, 0.04),
        (3, 9.0),
        (4, None),
    ]
    rows = [
        make_reading_on_day(
            offset, wind_speed=speed, temp=20.0 if offset == 4 else None
        )
        for offset, speed in speeds
    ]
    expected = [
        ("wind", "best", 1, day(3), 90.0),
        ("wind", "best", 2, day(0), 0.3),
        ("wind", "best", 3, day(1), 0.3),
    ]
    expected += [("wind", "worst", offset + 1, day(offset), 0.3) for offset in range(3)]
    expected += [("solar", side, 1, day(4), 14.0) for side in ("best", "worst")]
    assert_rows_equal(
        daily.extreme_days(daily.daily_potential(gold(spark, rows))).drop(SITE),
        expected,
    )


def test_rolling_windows_use_equally_weighted_calendar_days(spark):
    speeds = [(0, 1.0), (0, 1.0), (6, 3.0), (7, 8.0), (29, None), (30, 1.0)]
    daily_df = daily.daily_potential(
        gold(
            spark,
            [make_reading_on_day(offset, wind_speed=speed) for offset, speed in speeds],
        )
    )
    expected = [
        (0, 10.0, 10.0),
        (6, 20.0, 20.0),
        (7, 55.0, 40.0),
        (29, None, 40.0),
        (30, 10.0, 40.0),
    ]
    rolling_df = daily.rolling_potential(daily_df).select(
        "obs_date", "wind_7d", "wind_30d"
    )
    assert_rows_equal(
        rolling_df, [(day(offset), *means) for offset, *means in expected]
    )


def test_low_potential_spell_requires_three_consecutive_days_strictly_below_both_medians(
    spark,
):
    rows = [
        make_reading_on_day(offset, temp=5.0, wind_speed=1.0)
        for offset in (0, 1, 2, 4, 5, 7)
    ]
    rows += [
        make_reading_on_day(6, temp=5.0),
        *(make_reading_on_day(offset) for offset in range(10, 18)),
    ]
    spells_df = daily.low_potential_spells(daily.daily_potential(gold(spark, rows)))
    assert_rows_equal(spells_df, [("north", day(0), day(2), 3)])


def test_bottom_decile_day_count_rounds_up(spark):
    rows = [make_reading_on_day(offset, humidity=10 * offset) for offset in range(10)]
    rows += [make_reading_on_day(10, wind_speed=2.0, humidity=30)] * 2
    conditions_df = daily.potential_drop_conditions(gold(spark, rows)).filter(
        "metric = 'wind'"
    )
    expected = [("drop", 2, 20.0, 20.0, 3.0, 10.0), ("other", 9, 20.0, 50.0, 5.0, 10.0)]
    assert_rows_equal(conditions_df.drop(SITE, "metric"), expected)


def test_wind_ramp_magnitude_and_duration_thresholds_are_inclusive(spark):
    points = [
        (0, 1.101),
        (10_800, 3.101),
        (10_800, 0.5),
        (10_801, 1.102),
        (21_602, 9.0),
        (21_603, 1.0),
    ]
    ramps_df = wind.wind_ramps(
        gold(spark, [make_reading(dt=dt, wind_speed=speed) for dt, speed in points])
    )
    assert_rows_equal(ramps_df.drop(SITE), [(0, 10_800, 20.0), (21_602, 21_603, -80.0)])


def test_time_weighted_wind_forward_fills_up_to_four_hours_across_midnight(spark):
    points = [(10, 1.0), (10, 2.0), (21, 4.0), (22, 10.0)]
    rows = [
        make_reading(dt=MIDNIGHT + hour * HOUR, wind_speed=speed)
        for hour, speed in points
    ]
    expected = [
        (day(0), 7 * HOUR, (4 * 20 + 40 + 2 * 100) / 7),
        (day(1), 2 * HOUR, 100.0),
    ]
    assert_rows_equal(
        wind.time_weighted_daily_wind(gold(spark, rows)).drop(SITE), expected
    )


def test_turbine_output_is_zero_below_cut_in_and_at_cut_out_speed(spark):
    rows = [
        make_reading_on_day(offset, wind_speed=speed)
        for offset, speed in enumerate([2.9, 6.0, 12.0, 25.0, 999.9])
    ]
    capacity_df = wind.turbine_capacity_factor(
        gold(spark, rows), Turbine(hub_height_m=10.0)
    )
    assert_rows_equal(
        capacity_df, [("north", 2024, 1, 16 * HOUR, (189 / 1_701 + 1) / 4, 0.25, 0.25)]
    )


def test_wind_rose_sector_includes_lower_bound_and_energy_scales_with_speed_cubed(
    spark,
):
    payloads = [
        {"wind": {"speed": speed, "deg": deg}}
        for speed, deg in [(1, 345), (1, "360"), (1, 14.99), (0, 90)]
    ]
    payloads += [
        {"wind": {"speed": 1, "deg": 361}},
        {"wind": {"speed": 1, "deg": 90}, "current": {}},
    ]
    payloads += [{"current": {"wind_speed": "3", "wind_deg": 15}}]
    lines = [
        ("north", "a", line_no, json.dumps({"_airbyte_data": data}))
        for line_no, data in enumerate(payloads)
    ]
    expected = [(0, 3, 0.75, 1.0, 0.1), (30, 1, 0.25, 3.0, 0.9)]
    expected += [(sector, 0, 0.0, None, 0.0) for sector in range(60, 360, 30)]
    assert_rows_equal(
        wind.wind_rose(spark.createDataFrame(lines, HISTORY_LINE)).drop(SITE), expected
    )


def test_reference_site_has_longest_record_among_nearby_overlapping_nonconstant_series(
    spark,
):
    records = {f"stuck {i}": (179.9, range(90), lambda n: 4.0) for i in range(25)}
    records |= {
        "short": (179.9, range(30), lambda n: 1.0 + 2 * (n % 2)),
        "b": (-179.21, range(60), lambda n: float(n % 2 if n < 30 else 2.5)),
        "c": (-179.21, range(60), lambda n: float(n % 3)),
        "far": (179.0, range(70), lambda n: float(n % 3)),
        "late": (179.9, [*range(29), *range(100, 150)], lambda n: float(n % 3)),
    }
    rows = [
        make_reading_on_day(n, site, wind_speed=speed_fn(n))
        for site, (_, days, speed_fn) in records.items()
        for n in days
    ]
    sites_df = spark.createDataFrame(
        [(site, 0.0, lon, None) for site, (lon, _, _) in records.items()], SITE_CONFIG
    )
    estimates = wind_long_term_estimate(
        gold(spark, [*rows, make_reading_on_day(0, "unlisted")]), sites_df
    ).collect()
    assert len(estimates) == len(records)
    assert_rows_equal(
        [row for row in estimates if row.reference_site],
        [("short", 30, 20.0, "b", 30, 10 + 2 * 15.0)],
    )


def test_tied_monthly_means_share_rank_and_skip_next_rank(spark):
    speeds = [
        ("a", 0.01),
        ("a", 0.05),
        ("b", 0.03),
        ("c", 0.02),
        ("d", 5.0),
        ("e", None),
    ]
    ranking_df = periods.monthly_site_ranking(
        gold(spark, [make_reading(site, wind_speed=speed) for site, speed in speeds])
    )
    wind_ranks_df = ranking_df.filter("metric = 'wind'").select(
        SITE, "n_scores", "site_rank"
    )
    assert_rows_equal(
        wind_ranks_df, [("d", 1, 1), ("a", 2, 2), ("b", 1, 2), ("c", 1, 4)]
    )


def test_reading_gap_must_exceed_six_hours(spark):
    readings_df = make_df(
        spark, [make_reading(dt=dt) for dt in (0, 21_600, 21_600, 43_201, None)]
    )
    assert_rows_equal(
        timeline.reading_gaps(readings_df), [("north", 21_600, 43_201, 21_601)]
    )


def test_stuck_sensor_run_requires_six_points_and_six_hours(spark):
    timestamps_by_site = {
        "both": [0, 1, 2, 3, 4, 21_600],
        "brief": [0, 1, 2, 3, 4, 21_599],
        "few": [0, 1, 2, 3, 3, 99_999],
    }
    rows = [
        make_reading(site, dt, wind_speed=None)
        for site, timestamps in timestamps_by_site.items()
        for dt in timestamps
    ]
    rows += [make_reading("both", 9, temp=None), make_reading("both", 4, temp=-3.0)]
    assert_rows_equal(
        timeline.stuck_sensor_runs(make_df(spark, rows)),
        [("both", "temp", 0, 21_600, 6, 20.0)],
    )


def test_hourly_resample_interpolates_between_points_at_most_six_hours_apart(spark):
    points = [(0, 1.0), (HOUR - 1, 3.0), (6 * HOUR + 5, 14.0), (13 * HOUR, 0.0)]
    hourly_df = timeline.hourly_resample(
        make_df(spark, [make_reading(dt=dt, temp=temp) for dt, temp in points])
    )
    expected = [
        (0, 2, 2.0),
        *((hour, 0, 2.0 + 2 * hour) for hour in range(1, 6)),
        (6, 1, 14.0),
        (13, 1, 0.0),
    ]
    assert_rows_equal(
        hourly_df.selectExpr(f"hour_start div {HOUR}", "n_readings", "temp"), expected
    )


def test_future_event_time_does_not_mark_other_rows_out_of_order(spark):
    arrivals = [(900, 100), (150, 200.9), (140, 200.9), (120, 300), (150, 400)]
    report_df = feed.stream_delay_report(
        make_df(
            spark,
            [
                make_landed_reading(dt=dt, at=arrival_time)
                for dt, arrival_time in arrivals
            ],
        )
    )
    assert_rows_equal(report_df, [("north", 5, 1, 1, 60, 250, 250)])


def test_reconciliation_counts_each_timestamp_once_on_days_with_stream_data(spark):
    batch_rows = [
        make_reading(dt=1),
        make_reading(dt=1),
        make_reading(dt=2, temp=None),
        make_reading(dt=3),
        make_reading(dt=DAY),
        make_reading("b", 1),
    ]
    stream_rows = [
        make_reading(dt=2, temp=None),
        make_reading(dt=3),
        make_reading(dt=3, temp=None),
        make_reading(dt=DAY - 1),
        make_reading(None),
    ]
    reconciled_df = batch_stream_reconcile(
        make_df(spark, batch_rows), make_df(spark, stream_rows)
    )
    assert_rows_equal(reconciled_df, [("north", date(1970, 1, 1), 1, 1, 1, 1)])


def test_deduplication_keeps_one_row_without_merging_fields(spark):
    retained_row = make_reading(temp=21.0, clouds=None)
    rows = [
        make_reading(),
        retained_row,
        make_reading(),
        make_reading(temp=None, clouds=99),
        make_reading(dt=None),
        make_reading("North"),
    ]
    assert_rows_equal(
        dedupe_observations(make_df(spark, rows)),
        [(*retained_row.values(), 4), (*make_reading("North").values(), 1)],
    )


def test_site_alias_matches_by_name_or_unambiguous_position(spark):
    sites = [
        ("north", 10.0, 20.0, None),
        ("twin a", 5.0, 20.0, None),
        ("twin b", 5.0, 20.0, None),
    ]
    rows = [
        make_reading(),
        make_reading(None),
        make_reading("TWIN A "),
        make_reading("x"),
        make_reading("x"),
        make_reading("x", lat=5.0),
    ]
    stream_df = make_df(spark, [*rows, make_reading("y", lat=5.0)])
    aliases_df = feed.site_name_aliases(
        spark.createDataFrame(sites, SITE_CONFIG), stream_df
    )
    assert_rows_equal(
        aliases_df,
        [
            ("TWIN A ", 1, "twin a", "name"),
            ("x", 3, "north", "position"),
            ("y", 1, None, None),
        ],
    )


def test_detects_copy_truncated_mid_line(spark):
    files = {
        "1_a": ["one", "tw"],
        "2_a": ["on", "two"],
        "3_a": ["one", "two", "three"],
        "4_b": ["one"],
    }
    lines = [
        ("north", name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    truncated_df = raw_files.history_truncated_copies(
        spark.createDataFrame(lines, HISTORY_LINE)
    )
    assert_rows_equal(truncated_df, [("north", "1_a", "3_a", 2, 1)])

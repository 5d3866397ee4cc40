"""Sensor fault detection: score how likely each reading is to come from a faulty sensor.

Four kinds of check are applied, and the highest-scoring one determines the fault score and reason:

* a physically impossible value, or a clock reset to 1970;
* a position far from the site's configured location;
* a thermometer or anemometer stuck on one value;
* a value far from the site's baseline for that month and time of day, unless neighbouring
  sites show the same anomaly that day, in which case it is attributed to the weather.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions.geo import (
    AXES,
    to_cartesian,
    chord_distance,
    great_circle_m,
    grid_cell,
)
from heliovane.functions.limits import has_out_of_range_value, is_plausible
from heliovane.functions.timeparts import DAY, HOUR, epoch_to_date, floor_to
from heliovane.models.linear import logistic
from heliovane.operators.joins import (
    prepare_lookup_table,
    attach,
    attach_salted,
    shuffle_hash_join,
)
from heliovane.operators.series import repartition_by_week
from heliovane.quality.timeline import stuck_sensor_runs
from heliovane.schemas import OBSERVATION, SITE
from heliovane.session import estimate_task_count
from heliovane.sources.scratch import materialize

# Minimum standard deviation per sensor, in its own unit, so that noise at low-variance sites isn't flagged.
MIN_SPREAD = {"temp": 1.0, "humidity": 3.0, "wind_speed": 0.5}
STUCK_CHECK_SENSORS = ("temp", "wind_speed")

SLOT_SECONDS = 6 * HOUR
POSITION_TOLERANCE_M = 10_000

# Seasonal baselines shrink towards the site's all-year mean, which is weighted as this many readings.
ALL_YEAR_WEIGHT = 1.0

# Side lengths of the nested grid cubes that group sites. The largest covers the Earth; the next defines regions.
CUBE_SIDES_M = (32_000.0, 128_000.0, 512_000.0, 2_048_000.0, 16_384_000.0)
_REGION_SIDE_M, _EARTH_SIDE_M = CUBE_SIDES_M[-2:]

# The prior of no weather anomaly has the same weight as a site at this distance.
WEATHER_SCALE_M = 500_000.0

# The z-score at which the fault probability is 0.5. Each further standard deviation multiplies the odds by e**2.
EVEN_ODDS_DEVIATION = 5.0
WRONG_POSITION_SCORE = 0.99
STUCK_SCORE = 0.95

# One site-month context row uses about as much memory as this many readings.
_READINGS_PER_CONTEXT = 30

_SLOT_KEY = ["slot", SITE]
_DAY_KEY = ["day", SITE]
_MONTH_KEY = ["month", SITE]
_SEASON_KEY = ["season", SITE]


def _year_month(dt: Column) -> Column:
    """Return the UTC month as a ``yyyyMM`` integer, or 0 if the timestamp is outside the supported date range."""
    date = epoch_to_date(dt)
    return F.when(dt.isNotNull(), F.zeroifnull(F.year(date) * 100 + F.month(date)))


def _month_of_year(month: Column) -> Column:
    return month % 100


def _slot_time_of_day(dt: Column) -> Column:
    """Return the start of the timestamp's slot in seconds since midnight."""
    return floor_to(F.pmod(dt, F.lit(DAY)), SLOT_SECONDS)


def _plausible_or_null(sensor: str) -> Column:
    return F.when(is_plausible(sensor), F.col(sensor).cast("double"))


def _collect_map(key_col: str, value_cols: Iterable[str]) -> Column:
    """Aggregate rows into a map from ``key_col`` to a struct of ``value_cols``."""
    return F.map_from_entries(F.collect_list(F.struct(key_col, F.struct(*value_cols))))


def _collect_by_month(periods: DataFrame, start_col: str, map_col: str) -> DataFrame:
    """Aggregate day or slot rows per site and month, with ``map_col`` mapping ``start_col`` to the other columns."""
    value_cols = [
        column for column in periods.columns if column not in (SITE, start_col)
    ]
    return periods.groupBy(_year_month(F.col(start_col)).alias("month"), SITE).agg(
        _collect_map(start_col, value_cols).alias(map_col)
    )


def _compute_slot_moments(readings: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of each sensor's plausible values per site, season and time of day."""
    moments = []
    for sensor in MIN_SPREAD:
        value = _plausible_or_null(sensor)
        moments += [
            F.count(value).alias(f"{sensor}_count"),
            F.sum(value).alias(f"{sensor}_sum"),
            F.sum(value * value).alias(f"{sensor}_squares"),
        ]
    dt = F.col("dt")
    return readings.groupBy(
        SITE,
        _month_of_year(_year_month(dt)).alias("season"),
        _slot_time_of_day(dt).alias("time_of_day"),
    ).agg(*moments)


def _compute_seasonal_baselines(moments: DataFrame) -> DataFrame:
    """Compute sensor baselines per site and season.

    ``expected`` maps each time of day to every sensor's baseline mean (``normal``) and standard deviation (``spread``).
    """
    site_window = Window.partitionBy(SITE)
    means, stddevs = {}, {}
    for sensor, min_stddev in MIN_SPREAD.items():
        count, total, sum_squares, mean = (
            F.col(f"{sensor}_{suffix}")
            for suffix in ("count", "sum", "squares", "normal")
        )
        all_year_mean = F.try_divide(
            F.sum(total).over(site_window), F.sum(count).over(site_window)
        )
        means[f"{sensor}_normal"] = (
            F.zeroifnull(total) + ALL_YEAR_WEIGHT * all_year_mean
        ) / (count + ALL_YEAR_WEIGHT)

        squared_residuals = F.sum(
            sum_squares - 2 * mean * total + count * mean * mean
        ).over(site_window)
        variance = F.try_divide(squared_residuals, F.sum(count).over(site_window))
        stddevs[f"{sensor}_spread"] = F.sqrt(F.greatest(variance, F.lit(min_stddev**2)))
    baselines = moments.withColumns(means).withColumns(stddevs)
    return baselines.groupBy(*_SEASON_KEY).agg(
        _collect_map("time_of_day", [*means, *stddevs]).alias("expected")
    )


def _compute_daily_anomalies(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and the mean deviation of each sensor's plausible values from baseline, per site and day."""
    dt = F.col("dt")
    slot_starts = range(0, DAY, SLOT_SECONDS)
    aggregates, anomalies = [], []
    for sensor in MIN_SPREAD:
        count_cols = {start: f"{sensor}_count_{start}" for start in slot_starts}
        aggregates.append(F.sum(_plausible_or_null(sensor)).alias(sensor))
        aggregates += [
            F.count_if(is_plausible(sensor) & (F.col("time_of_day") == start)).alias(
                count_cols[start]
            )
            for start in slot_starts
        ]
        baseline_total = sum(
            F.zeroifnull(
                F.col(count_cols[start]) * F.col("expected")[start][f"{sensor}_normal"]
            )
            for start in slot_starts
        )
        anomalies.append(
            F.try_divide(
                F.col(sensor) - baseline_total, sum(map(F.col, count_cols.values()))
            ).alias(sensor)
        )
    by_day = readings.withColumns(
        {"day": floor_to(dt, DAY), "time_of_day": _slot_time_of_day(dt)}
    ).groupBy(*_DAY_KEY)
    daily_totals = by_day.agg(F.count("*").alias("n_rows"), *aggregates).withColumn(
        "season", _month_of_year(_year_month(F.col("day")))
    )
    return daily_totals.join(baselines, _SEASON_KEY).select(
        *_DAY_KEY, "n_rows", *anomalies
    )


def _build_neighbourhoods(sites: DataFrame) -> DataFrame:
    """Assign each site a ``region`` and ``cubes`` of every size, each with a ``weight`` for the cube's other sites.

    The weight falls with the third power of the RMS distance to them, derived from the cube's centroid and variance.
    """
    point, side = F.col("point"), F.col("side")
    site_points = sites.select(
        SITE, to_cartesian(F.col("lat"), F.col("lon")).alias("point")
    )
    cubes = site_points.withColumn("side", F.explode(F.lit(list(CUBE_SIDES_M))))
    cubes = cubes.withColumn("cube", F.xxhash64(side, grid_cell(point, side)))
    cube_stats = cubes.groupBy("cube").agg(
        F.count("*").alias("n_sites"),
        F.struct(*(F.avg(point[axis]).alias(axis) for axis in AXES)).alias("centre"),
        sum(F.var_pop(point[axis]) for axis in AXES).alias("variance"),
    )
    n_sites = F.col("n_sites")
    rms_distance = F.sqrt(
        (F.pow(chord_distance(point, F.col("centre")), 2) + F.col("variance"))
        * n_sites
        / (n_sites - 1)
    )
    weight = F.pow(WEATHER_SCALE_M / (rms_distance + POSITION_TOLERANCE_M), 3)
    return (
        attach(cubes, cube_stats.filter(n_sites > 1), ["cube"])
        .groupBy(SITE, F.xxhash64(grid_cell(point, _REGION_SIDE_M)).alias("region"))
        .agg(
            F.collect_list(F.struct(side, "cube", weight.alias("weight"))).alias(
                "cubes"
            )
        )
    )


def _compute_neighbour_anomalies(anomalies: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the inverse-distance-weighted mean anomaly of all other sites, per site and day.

    To avoid pairwise comparisons, anomalies are summed in cubes of several sizes and each site subtracts its own.
    All cubes in a region share one shuffle by region and day. Global totals come from a lookup with one row per day.
    """
    site_days = anomalies.join(_build_neighbourhoods(sites), SITE)
    cube_cols = [*_DAY_KEY, "region", *MIN_SPREAD, F.inline("cubes")]

    aggregates, neighbour_means, weight = {}, [], F.col("weight")
    for sensor in MIN_SPREAD:
        aggregates |= {
            f"{sensor}_sum": F.sum(sensor),
            f"{sensor}_count": F.count(sensor),
        }
        neighbour_sum = F.col(f"{sensor}_sum") - F.coalesce(sensor, F.lit(0.0))
        neighbour_count = F.col(f"{sensor}_count") - F.col(sensor).isNotNull().cast(
            "int"
        )
        neighbour_means.append(
            (
                F.sum(weight * neighbour_sum) / (F.sum(weight * neighbour_count) + 1)
            ).alias(f"{sensor}_nearby")
        )
    global_totals = (
        site_days.select(*cube_cols)
        .filter(F.col("side") == _EARTH_SIDE_M)
        .groupBy("cube", "day")
        .agg(
            F.struct(*(expr.alias(name) for name, expr in aggregates.items())).alias(
                "earth"
            )
        )
    )
    cube_window = Window.partitionBy("cube", "day", "region")
    return (
        site_days.repartition(
            estimate_task_count(anomalies, len(CUBE_SIDES_M)), "day", "region"
        )
        .select(*cube_cols)
        .withColumns(
            {name: expr.over(cube_window) for name, expr in aggregates.items()}
        )
        .join(
            prepare_lookup_table(materialize(global_totals, "earth")),
            ["cube", "day"],
            "left",
        )
        .withColumns(
            {name: F.coalesce(F.col("earth")[name], name) for name in aggregates}
        )
        .groupBy(*_DAY_KEY)
        .agg(*neighbour_means)
    )


def _find_stuck_slots(readings: DataFrame) -> DataFrame:
    """Find each sensor's ``stuck_until`` and ``stuck_from`` timestamps per site and slot.

    A stuck run lasts at least one slot, so it covers the start or the end of every slot it overlaps.
    """
    run_start = F.col("first_dt")
    run_end = F.col("last_dt")
    slot = F.col("slot")
    bounds = []
    for sensor in STUCK_CHECK_SENSORS:
        matches_sensor = F.col("measure") == sensor
        bounds.append(
            F.max(F.when(matches_sensor & (run_start <= slot), run_end)).alias(
                f"{sensor}_stuck_until"
            )
        )
        bounds.append(
            F.min(F.when(matches_sensor & (run_start > slot), run_start)).alias(
                f"{sensor}_stuck_from"
            )
        )
    readings_by_week = repartition_by_week(readings.filter(F.col("dt") > 0), [SITE])
    stuck_runs = stuck_sensor_runs(
        readings_by_week, STUCK_CHECK_SENSORS, min_seconds=SLOT_SECONDS
    )
    overlapping_slots = F.explode(
        F.sequence(floor_to(run_start, SLOT_SECONDS), run_end, F.lit(SLOT_SECONDS))
    )
    return (
        stuck_runs.withColumn("slot", overlapping_slots)
        .groupBy(*_SLOT_KEY)
        .agg(*bounds)
    )


def _is_stuck(sensor: str) -> Column:
    in_stuck_run = (F.col("dt") <= F.col(f"{sensor}_stuck_until")) | (
        F.col("dt") >= F.col(f"{sensor}_stuck_from")
    )
    return F.col(sensor).isNotNull() & in_stuck_run


def _has_position_mismatch() -> Column:
    lat, lon, site_lat, site_lon = map(F.col, ("lat", "lon", "site_lat", "site_lon"))
    position_differs = (lat != site_lat) | (lon != site_lon)
    return position_differs & (
        great_circle_m(lat, lon, site_lat, site_lon) > POSITION_TOLERANCE_M
    )


def _standardised_deviation(sensor: str) -> Column:
    """Return the absolute z-score against the baseline or the neighbour-adjusted baseline, whichever is smaller."""
    residual = F.col(sensor) - F.col(f"{sensor}_normal")
    return F.least(
        F.abs(residual), F.abs(residual - F.col(f"{sensor}_nearby"))
    ) / F.col(f"{sensor}_spread")


def _score_fault_reasons() -> dict[str, Column]:
    """Return a score expression for each fault reason, null where the reason doesn't apply."""
    return {
        "impossible_value": F.when(has_out_of_range_value(), 1.0),
        "clock_reset": F.when(F.col("dt") <= 0, 1.0),
        "wrong_position": F.when(_has_position_mismatch(), WRONG_POSITION_SCORE),
        **{
            f"stuck_{sensor}": F.when(_is_stuck(sensor), STUCK_SCORE)
            for sensor in STUCK_CHECK_SENSORS
        },
        **{
            f"unusual_{sensor}": logistic(
                2 * (_standardised_deviation(sensor) - EVEN_ODDS_DEVIATION)
            )
            for sensor in MIN_SPREAD
        },
    }


def sensor_fault_scoring(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add a ``fault_score`` from 0 to 1 to every reading, and a ``fault_reason`` where the score is at least 0.5.

    The scoring context is collected into one row per site and month, so readings are joined once without a sort,
    and seasonal and daily values aren't duplicated for each slot.
    """
    dt = F.col("dt")
    timestamped = readings.filter(dt.isNotNull())
    baselines = materialize(
        _compute_seasonal_baselines(_compute_slot_moments(timestamped)), "expectations"
    )
    anomalies = materialize(
        _compute_daily_anomalies(timestamped, baselines), "anomalies"
    )
    by_month = anomalies.groupBy(_year_month(F.col("day")).alias("month"), SITE)
    monthly_counts = materialize(
        by_month.agg(F.sum("n_rows").alias("n_rows")), "months"
    )
    n_tasks = max(
        estimate_task_count(readings),
        estimate_task_count(monthly_counts, _READINGS_PER_CONTEXT),
    )
    context = (
        monthly_counts.select(
            *_MONTH_KEY, _month_of_year(F.col("month")).alias("season")
        )
        .join(
            sites.select(
                SITE, F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")
            ),
            SITE,
            "left",
        )
        .join(baselines, _SEASON_KEY)
        .join(
            _collect_by_month(
                _compute_neighbour_anomalies(anomalies, sites), "day", "nearby"
            ),
            _MONTH_KEY,
            "left",
        )
        .join(
            _collect_by_month(_find_stuck_slots(readings), "slot", "stuck"),
            _MONTH_KEY,
            "left",
        )
    )
    lookup_keys = {
        "expected": _slot_time_of_day(dt),
        "nearby": floor_to(dt, DAY),
        "stuck": floor_to(dt, SLOT_SECONDS),
    }
    reason_scores = _score_fault_reasons()
    score = F.col("fault_score")
    reason = F.coalesce(*(F.when(F.col(name) == score, name) for name in reason_scores))
    return (
        attach_salted(
            readings.withColumn("month", _year_month(dt)),
            context,
            monthly_counts,
            _MONTH_KEY,
            n_tasks,
        )
        .withColumns(
            {name: F.try_element_at(name, key) for name, key in lookup_keys.items()}
        )
        .select(
            *OBSERVATION.names,
            "site_lat",
            "site_lon",
            *(f"{name}.*" for name in lookup_keys),
        )
        .withColumns(reason_scores)
        .withColumn("fault_score", F.greatest(F.lit(0.0), *reason_scores))
        .select(
            *OBSERVATION.names,
            score,
            F.when(score >= 0.5, reason).alias("fault_reason"),
        )
    )


def fault_ticket_check(
    scored: DataFrame, tickets: DataFrame, open_ticket_seconds: int = 2 * DAY
) -> DataFrame:
    """Check each maintenance ticket against its period's readings, adding ``n_readings``, ``n_flagged`` and ``finding``.

    The finding is ``confirmed`` if most readings are flagged, ``no_readings`` if there are none, and otherwise
    ``unconfirmed``, meaning a false alarm or an undetected fault. Tickets are entered manually, so sites match
    case-insensitively, swapped timestamps are reordered, and a ticket with no end lasts ``open_ticket_seconds``.
    Tickets are hash-joined to readings on site and day, so the readings don't need sorting.
    """
    raw_start = F.col("first_dt")
    raw_end = F.coalesce("last_dt", F.col("first_dt") + open_ticket_seconds)
    start = F.least(raw_start, raw_end)
    end = F.greatest(raw_start, raw_end)
    site = F.lower(SITE).alias("site")
    days = F.explode(F.sequence(F.floor(start / DAY), F.floor(end / DAY))).alias("day")
    ticket_days = tickets.select(
        "ticket_id", site, start.alias("first"), end.alias("last"), days
    )
    readings = scored.select(
        site, "dt", F.floor(F.col("dt") / DAY).alias("day"), "fault_reason"
    )
    counts = (
        shuffle_hash_join(
            readings, ticket_days, ["day", "site"], estimate_task_count(ticket_days)
        )
        .filter(F.col("dt").between(F.col("first"), F.col("last")))
        .groupBy("ticket_id")
        .agg(
            F.count("*").alias("n_readings"), F.count("fault_reason").alias("n_flagged")
        )
    )
    n_readings = F.col("n_readings")
    n_flagged = F.col("n_flagged")
    finding = F.when(n_readings == 0, "no_readings").when(
        2 * n_flagged > n_readings, "confirmed"
    )
    tickets_with_counts = tickets.join(counts, "ticket_id", "left").fillna(
        0, ["n_readings", "n_flagged"]
    )
    return tickets_with_counts.withColumn("finding", finding.otherwise("unconfirmed"))

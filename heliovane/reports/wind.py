"""Per-site wind resource reports: seasonality, duration curves, wind roses, ramps and capacity factors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions.limits import is_plausible
from heliovane.functions.physics import GENERIC_TURBINE, Turbine
from heliovane.functions.stats import (
    to_hundredths,
    mean_from_totals,
    mean_from_hundredths,
    score_totals,
)
from heliovane.functions.timeparts import DAY, HOUR, epoch_to_date, floor_to
from heliovane.operators.cleaning import drop_incomplete
from heliovane.operators.gold import filter_valid_dates
from heliovane.operators.normalize import extract_wind_vectors
from heliovane.operators.series import aggregate_per_second, with_next_point
from heliovane.schemas import SITE


def _drop_null_wind_speed(gold: DataFrame) -> DataFrame:
    return drop_incomplete(gold, ["wind_speed"])


def _pair_consecutive_points(
    gold: DataFrame, value_col: str, max_gap: int
) -> DataFrame:
    return with_next_point(
        aggregate_per_second(_drop_null_wind_speed(gold), [SITE], [value_col]),
        [SITE],
        value_col,
        max_gap,
    )


def wind_seasonality(gold: DataFrame) -> DataFrame:
    """Compute each site's mean wind score by month of year and hour of day, and its ratio to the site mean."""
    totals = (
        filter_valid_dates(_drop_null_wind_speed(gold))
        .groupBy(SITE, "obs_month", "obs_hour")
        .agg(*score_totals())
    )
    site_window = Window.partitionBy(SITE)
    site_mean = mean_from_hundredths(
        F.sum("wind_sum").over(site_window), F.sum("wind_count").over(site_window)
    )
    return totals.select(
        SITE,
        "obs_month",
        "obs_hour",
        F.col("wind_count").alias("n_scores"),
        mean_from_totals("wind"),
        F.try_divide(mean_from_totals("wind"), site_mean).alias("wind_index"),
    )


def wind_duration_curve(
    gold: DataFrame, step: int = 10, max_level: int = 250
) -> DataFrame:
    """Compute the count and share of each site's wind scores at or above each level from 0 to ``max_level``."""
    levels = range(0, max_level + 1, step)
    bucket = (
        F.least(
            F.greatest(F.floor(F.col("wind_potential") / step), F.lit(-1)),
            F.lit(len(levels)),
        )
        * step
    )
    histogram = (
        _drop_null_wind_speed(gold).groupBy(SITE, bucket.alias("reached")).count()
    )
    exceedance_counts = [
        F.sum(F.when(F.col("reached") >= level, F.col("count")).otherwise(0))
        for level in levels
    ]
    curves = histogram.groupBy(SITE).agg(
        F.sum("count").alias("n_scores"), F.array(*exceedance_counts).alias("curve")
    )
    return curves.select(
        SITE, "n_scores", F.posexplode("curve").alias("position", "n_at_least")
    ).select(
        SITE,
        (F.col("position") * step).alias("score_level"),
        "n_at_least",
        (F.col("n_at_least") / F.col("n_scores")).alias("share_at_least"),
    )


def wind_rose(lines: DataFrame, sector_width: int = 30) -> DataFrame:
    """Compute the share of readings and wind energy per site and compass sector, from raw history.

    Sectors are labelled by midpoint and include their lower bound. Zero-speed readings have no direction and
    are excluded. Energy is proportional to speed cubed, so it may peak outside the most frequent sector.
    """
    speed = F.col("wind_speed")
    direction = F.col("wind_deg")
    sectors = list(range(0, 360, sector_width))
    valid_readings = extract_wind_vectors(lines).filter(
        (speed > 0) & is_plausible("wind_speed") & direction.between(0, 360)
    )
    nearest_sector = (
        F.floor((F.floor(direction / (sector_width / 2)) + 1) / 2) * sector_width % 360
    )
    totals = F.struct(
        F.count("*").alias("n"),
        F.avg(speed).alias("mean"),
        F.sum(F.pow(speed, 3)).alias("energy"),
    )
    wind_roses = (
        valid_readings.groupBy(SITE, nearest_sector.cast("int").alias("sector"))
        .agg(totals.alias("totals"))
        .groupBy(SITE)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("sector", "totals"))).alias(
                "rose"
            ),
            F.sum("totals.n").alias("n"),
            F.sum("totals.energy").alias("energy"),
        )
    )
    sector_totals = F.try_element_at("rose", "sector")
    return wind_roses.withColumn("sector", F.explode(F.lit(sectors))).select(
        SITE,
        "sector",
        F.zeroifnull(sector_totals["n"]).alias("n_readings"),
        F.zeroifnull(sector_totals["n"] / F.col("n")).alias("reading_share"),
        sector_totals["mean"].alias("mean_speed"),
        F.zeroifnull(F.try_divide(sector_totals["energy"], F.col("energy"))).alias(
            "energy_share"
        ),
    )


def wind_ramps(
    gold: DataFrame, max_gap: int = 3 * HOUR, min_change: float = 20.0
) -> DataFrame:
    """Find score changes of at least ``min_change`` between a site's consecutive readings within ``max_gap`` seconds."""
    change = (
        to_hundredths(F.col("next_value")) - to_hundredths(F.col("wind_potential"))
    ) / 100
    deltas = _pair_consecutive_points(gold, "wind_potential", max_gap).select(
        SITE,
        F.col("dt").alias("from_dt"),
        F.col("next_dt").alias("to_dt"),
        change.alias("wind_change"),
    )
    return deltas.filter(F.abs("wind_change") >= min_change)


def _split_durations_by_date(df: DataFrame, value_col: str, max_hold: int) -> DataFrame:
    """Split each point's validity interval into one row per ``obs_date``, with its duration in ``seconds``."""
    start = F.col("dt")
    end = F.coalesce("next_dt", F.col("dt") + max_hold)
    midnight = F.col("midnight")
    seconds = F.least(end, midnight + DAY) - F.greatest(start, midnight)
    return (
        _pair_consecutive_points(filter_valid_dates(df), value_col, max_hold)
        .withColumn(
            "midnight", F.explode(F.sequence(floor_to(start, DAY), end - 1, F.lit(DAY)))
        )
        .select(
            SITE,
            epoch_to_date(midnight).alias("obs_date"),
            value_col,
            seconds.alias("seconds"),
        )
    )


def time_weighted_daily_wind(gold: DataFrame, max_hold: int = 4 * HOUR) -> DataFrame:
    """Compute daily mean wind scores, weighting each reading by the seconds until the next, capped at ``max_hold``."""
    weighted_total = F.sum(to_hundredths(F.col("wind_potential")) * F.col("seconds"))
    grouped = _split_durations_by_date(gold, "wind_potential", max_hold).groupBy(
        SITE, "obs_date"
    )
    return grouped.agg(
        F.sum("seconds").alias("covered_seconds"),
        mean_from_hundredths(weighted_total, F.sum("seconds")).alias("mean_wind"),
    )


def turbine_capacity_factor(
    gold: DataFrame, turbine: Turbine = GENERIC_TURBINE, max_hold: int = 4 * HOUR
) -> DataFrame:
    """Estimate a turbine's capacity factor and its low-wind and high-wind downtime shares, per site and month.

    The wind score is linear in speed and power is not, so sites with the same score can differ widely here.
    """
    speed = turbine.hub_speed(F.col("wind_speed"))
    seconds = F.col("seconds")

    def time_weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * seconds) / F.sum(seconds)

    return (
        _split_durations_by_date(
            gold.filter(is_plausible("wind_speed")), "wind_speed", max_hold
        )
        .groupBy(
            SITE,
            F.year("obs_date").alias("obs_year"),
            F.month("obs_date").alias("obs_month"),
        )
        .agg(
            F.sum(seconds).alias("covered_seconds"),
            time_weighted_mean(turbine.output(speed)).alias("capacity_factor"),
            time_weighted_mean(speed < turbine.cut_in).alias("calm_share"),
            time_weighted_mean(speed >= turbine.cut_out).alias("storm_share"),
        )
    )

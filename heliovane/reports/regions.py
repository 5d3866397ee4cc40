"""Spatial reports: gridded scores, nearest-neighbour checks and regional low-wind events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions.stats import correlation, pooled_mean, score_totals
from heliovane.operators.components import connected_components
from heliovane.operators.gold import filter_valid_dates
from heliovane.operators.nearest import find_nearest_neighbours
from heliovane.operators.proximity import build_proximity_edges
from heliovane.operators.series import find_consecutive_date_runs
from heliovane.reports.daily import daily_wind_mean
from heliovane.schemas import SITE
from heliovane.sources.scratch import materialize


def grid_potential_map(gold: DataFrame) -> DataFrame:
    """Aggregate both scores on a one-degree grid, using each reading's reported coordinates."""
    has_valid_coords = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    cell_keys = [
        F.floor(axis).cast("int").alias(f"cell_{axis}") for axis in ("lat", "lon")
    ]
    return (
        filter_valid_dates(gold)
        .filter(has_valid_coords)
        .groupBy(*cell_keys, SITE)
        .agg(F.count("*").alias("n_readings"), *score_totals())
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count(SITE).alias("n_sites"),
            pooled_mean("solar"),
            pooled_mean("wind"),
        )
    )


def nearest_site_wind_check(gold: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare each site's daily wind score with that of the nearest other site with wind data.

    A large mean difference suggests sensor bias; a high correlation suggests the neighbour is a usable proxy.
    """
    daily = materialize(daily_wind_mean(gold).dropna(subset="mean_wind"), "daily-wind")
    candidates = sites.select(SITE, "lat", "lon").join(
        daily.select(SITE).distinct(), SITE, "left_semi"
    )
    site_wind = F.col("mean_wind")
    neighbour_wind = F.col("neighbour_wind")
    return (
        find_nearest_neighbours(candidates)
        .join(daily, SITE)
        .join(
            daily.toDF("neighbour", "obs_date", "neighbour_wind"),
            ["neighbour", "obs_date"],
            "left",
        )
        .groupBy(SITE, "neighbour", "distance_m")
        .agg(
            F.count(neighbour_wind).alias("n_days"),
            F.avg(site_wind - neighbour_wind).alias("mean_difference"),
            correlation(site_wind, neighbour_wind).alias("correlation"),
        )
    )


def regional_calm_events(
    gold: DataFrame,
    sites: DataFrame,
    calm_threshold: float = 30.0,
    radius_m: float = 50_000.0,
) -> DataFrame:
    """Find low-wind events, linked transitively across consecutive days and sites within ``radius_m``.

    Each run of consecutive calm days at a site is a node. Edges join nodes that share a date and
    are within the radius, and each connected component is an event.
    """
    calm_days = daily_wind_mean(gold).filter(F.col("mean_wind") < calm_threshold)
    calm_runs = find_consecutive_date_runs(calm_days, [SITE]).join(
        sites.select(SITE, "lat", "lon"), SITE
    )
    calm_runs = materialize(
        calm_runs.withColumn("node", F.monotonically_increasing_id()), "calm-spells"
    )

    by_date = calm_runs.withColumn(
        "layer",
        F.explode(F.sequence(F.unix_date("first_date"), F.unix_date("last_date"))),
    )
    components = connected_components(build_proximity_edges(by_date, radius_m))
    return (
        calm_runs.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("event"), SITE)
        .agg(
            F.min("first_date").alias("began"),
            F.max("last_date").alias("ended"),
            F.sum("n_days").alias("n_days"),
        )
        .groupBy("event")
        .agg(
            F.min("began").alias("first_date"),
            F.min(F.struct("began", SITE))[SITE].alias("first_site"),
            F.max("ended").alias("last_date"),
            F.count("*").alias("n_sites"),
            F.sum("n_days").alias("n_site_days"),
        )
        .drop("event")
    )

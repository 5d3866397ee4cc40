"""Entry points that run each report against a lake or a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.operators.gold import union_tables, to_gold
from heliovane.reports import business, daily, distributions, periods, regions, wind
from heliovane.sources.tables import Source, load, load_gold, load_repartitioned


def daily_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean solar and wind scores per site and date."""
    return daily.daily_potential(load_gold(spark, source))


def daily_wind_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean wind score per site and date."""
    return daily.daily_wind_mean(load_gold(spark, source))


def top_solar_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's top three days by mean solar score."""
    return daily.top_solar_days(daily_potential(spark, source))


def worst_wind_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the day with the lowest mean wind score for each site."""
    return daily.worst_wind_day(daily_potential(spark, source))


def extreme_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's three best and three worst days for both scores."""
    return daily.extreme_days(daily_potential(spark, source))


def rolling_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 7-day and 30-day rolling averages of the daily scores."""
    return daily.rolling_potential(daily_potential(spark, source))


def low_potential_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of three or more consecutive days with both scores below the site's medians."""
    return daily.low_potential_spells(daily_potential(spark, source))


def solar_wind_complementarity(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each site's daily solar and wind scores."""
    return daily.solar_wind_complementarity(daily_potential(spark, source))


def potential_drop_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean weather on each site's lowest-scoring 10% of days with its other days."""
    return daily.potential_drop_conditions(load_gold(spark, source))


def wind_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each site's mean wind score by month and hour."""
    return wind.wind_seasonality(load_gold(spark, source))


def wind_duration_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each site's readings at or above each wind score level."""
    return wind.wind_duration_curve(load_gold(spark, source))


def wind_rose(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each site's wind frequency and energy by direction, which only raw history records."""
    return wind.wind_rose(load_repartitioned(spark, source, "history_lines"))


def wind_ramps(spark: SparkSession, source: Source) -> DataFrame:
    """Find wind score changes of 20 points or more between consecutive readings at most three hours apart."""
    return wind.wind_ramps(load_gold(spark, source))


def time_weighted_daily_wind(spark: SparkSession, source: Source) -> DataFrame:
    """Compute time-weighted daily wind scores, avoiding bias from irregular sampling and duplicates."""
    return wind.time_weighted_daily_wind(load_gold(spark, source))


def turbine_capacity_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate a generic turbine's capacity factor per site and month."""
    return wind.turbine_capacity_factor(load_gold(spark, source))


def potential_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up both scores by month, year and all time, per site and overall."""
    return periods.potential_rollup(load_gold(spark, source))


def year_over_year_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly scores with the same month of the prior year."""
    return periods.year_over_year_change(load_gold(spark, source))


def monthly_site_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sites by mean score, per month and metric."""
    return periods.monthly_site_ranking(load_gold(spark, source))


def approx_score_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of each site's scores."""
    return distributions.approx_score_quantiles(load_gold(spark, source))


def weather_score_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each weather measure with each score, per site."""
    return distributions.weather_score_correlation(load_gold(spark, source))


def grid_potential_map(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate both scores on a one-degree grid, from batch and streaming readings."""
    all_readings = union_tables(
        load(spark, source, "readings"), load(spark, source, "stream_readings")
    )
    return regions.grid_potential_map(to_gold(all_readings))


def nearest_site_wind_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each site's daily wind score with its nearest neighbour's."""
    return regions.nearest_site_wind_check(
        load_gold(spark, source), load(spark, source, "sites")
    )


def regional_calm_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find low-wind events that span neighbouring sites and consecutive days."""
    return regions.regional_calm_events(
        load_gold(spark, source), load(spark, source, "sites")
    )


def table_shape(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row and column counts of the gold table."""
    return business.table_shape(load_gold(spark, source))


def preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five earliest gold rows."""
    return to_gold(business.preview(load(spark, source, "readings")))

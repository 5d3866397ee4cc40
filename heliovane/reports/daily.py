"""Daily mean solar and wind scores, and the rankings, trends and streaks derived from them.

Readings are aggregated by site and date before any window function runs, so window partition size
is bounded by the number of days regardless of reporting frequency. The daily solar mean includes
nighttime zeros.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions.reshape import explode_columns
from heliovane.functions.stats import METRICS, correlation, mean_score
from heliovane.operators.gold import filter_valid_dates
from heliovane.operators.series import find_consecutive_date_runs
from heliovane.schemas import MEASURES, SITE


def daily_potential(gold: DataFrame) -> DataFrame:
    """Compute the reading count and mean scores per site and date."""
    grouped = filter_valid_dates(gold).groupBy(SITE, "obs_date")
    return grouped.agg(
        F.count("*").alias("n_readings"), mean_score("solar"), mean_score("wind")
    )


def daily_wind_mean(gold: DataFrame) -> DataFrame:
    """Compute the mean wind score per site and date."""
    return daily_potential(gold).select(SITE, "obs_date", "mean_wind")


def _day_rank(order: Column, *partition_cols: str) -> Column:
    """Rank days within each site and ``partition_cols``, breaking ties by earliest date."""
    return F.row_number().over(
        Window.partitionBy(SITE, *partition_cols).orderBy(order, "obs_date")
    )


def _unpivot_metrics(daily: DataFrame) -> DataFrame:
    """Unpivot the daily means into ``metric`` and ``mean_score``, dropping null scores."""
    means = {metric: F.col(f"mean_{metric}") for metric in METRICS}
    return daily.select("*", explode_columns(means, "metric", "mean_score")).filter(
        F.col("mean_score").isNotNull()
    )


def _drop_null_means(daily: DataFrame) -> DataFrame:
    return daily.dropna(subset=["mean_solar", "mean_wind"])


def top_solar_days(daily: DataFrame, n_days: int = 3) -> DataFrame:
    """Return each site's top ``n_days`` days by mean solar score."""
    ranked = daily.dropna(subset="mean_solar").withColumn(
        "day_rank", _day_rank(F.desc("mean_solar"))
    )
    return ranked.filter(F.col("day_rank") <= n_days).select(
        SITE, "day_rank", "obs_date", "mean_solar", "mean_wind"
    )


def worst_wind_day(daily: DataFrame) -> DataFrame:
    """Return the day with the lowest mean wind score for each site."""
    ranked = daily.dropna(subset="mean_wind").withColumn(
        "day_rank", _day_rank(F.asc("mean_wind"))
    )
    return ranked.filter(F.col("day_rank") == 1).select(
        SITE, "obs_date", "mean_solar", "mean_wind"
    )


def extreme_days(daily: DataFrame, n_days: int = 3) -> DataFrame:
    """Return each site's best and worst days for both scores. A day can appear in both rankings."""
    ranks = {
        "best": _day_rank(F.desc("mean_score"), "metric"),
        "worst": _day_rank(F.asc("mean_score"), "metric"),
    }
    return (
        _unpivot_metrics(daily)
        .withColumns(ranks)
        .unpivot(
            [SITE, "metric", "obs_date", "mean_score"], list(ranks), "side", "day_rank"
        )
        .filter(F.col("day_rank") <= n_days)
        .select(SITE, "metric", "side", "day_rank", "obs_date", "mean_score")
    )


def rolling_potential(
    daily: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Average the daily means over trailing calendar-day windows. Missing days don't extend a window."""
    site_window = Window.partitionBy(SITE).orderBy("day_number")
    means = [
        F.avg(f"mean_{metric}")
        .over(site_window.rangeBetween(1 - days, 0))
        .alias(f"{metric}_{days}d")
        for days in window_sizes
        for metric in METRICS
    ]
    return daily.withColumn("day_number", F.unix_date("obs_date")).select(
        SITE, "obs_date", *means
    )


def low_potential_spells(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days on which both daily means are below the site's medians."""
    medians = {
        f"median_{metric}": F.expr(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY mean_{metric}) OVER (PARTITION BY {SITE})"
        )
        for metric in METRICS
    }
    is_low = (F.col("mean_solar") < F.col("median_solar")) & (
        F.col("mean_wind") < F.col("median_wind")
    )
    low_days = _drop_null_means(daily).withColumns(medians).filter(is_low)
    return find_consecutive_date_runs(low_days, [SITE]).filter(
        F.col("n_days") >= min_days
    )


def solar_wind_complementarity(daily: DataFrame) -> DataFrame:
    """Correlate each site's daily solar and wind scores. A negative correlation suits a hybrid plant."""
    return (
        _drop_null_means(daily)
        .groupBy(SITE)
        .agg(
            F.count("*").alias("n_days"),
            F.avg("mean_solar").alias("mean_solar"),
            F.avg("mean_wind").alias("mean_wind"),
            correlation(F.col("mean_solar"), F.col("mean_wind")).alias("correlation"),
        )
    )


def potential_drop_conditions(gold: DataFrame, drop_percent: int = 10) -> DataFrame:
    """Compare mean weather on the lowest-scoring ``drop_percent`` percent of days with the rest, per site and metric."""
    daily = (
        filter_valid_dates(gold)
        .groupBy(SITE, "obs_date")
        .agg(
            *(mean_score(metric) for metric in METRICS),
            *(F.sum(name).alias(f"{name}_sum") for name in MEASURES),
            *(F.count(name).alias(f"{name}_count") for name in MEASURES),
        )
    )
    n_drop_days = F.ceil(
        F.count("*").over(Window.partitionBy(SITE, "metric")) * drop_percent / 100
    )
    day_class = F.when(
        _day_rank(F.asc("mean_score"), "metric") <= n_drop_days, "drop"
    ).otherwise("other")
    return (
        _unpivot_metrics(daily)
        .withColumn("day_class", day_class)
        .groupBy(SITE, "metric", "day_class")
        .agg(
            F.count("*").alias("n_days"),
            *(
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                    f"mean_{name}"
                )
                for name in MEASURES
            ),
        )
    )

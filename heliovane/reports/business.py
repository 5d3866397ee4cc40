"""Standard business metrics combined into one report table, plus data exploration helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.functions.stats import mean_score
from heliovane.operators.gold import filter_valid_dates, union_tables
from heliovane.reports.daily import top_solar_days, worst_wind_day
from heliovane.schemas import SITE
from heliovane.sources.scratch import materialize


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the DataFrame's ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def preview(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows, sorted by all columns with nulls last for a deterministic result."""
    return df.orderBy(*(F.asc_nulls_last(name) for name in df.columns)).limit(n_rows)


def _build_answer(
    answer_name: str, df: DataFrame, period: Column, score_column: str
) -> DataFrame:
    non_null_scores = df.filter(F.col(score_column).isNotNull())
    return non_null_scores.select(
        F.lit(answer_name).alias("answer"),
        SITE,
        period.alias("period"),
        F.col(score_column).alias("mean_score"),
    )


def business_answers(
    gold: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return each site's hourly solar profile, daily wind scores, top three solar days and worst wind day.

    Grouping sets compute the means by date and by hour in a single pass over gold.
    """
    by_period = filter_valid_dates(gold).groupingSets(
        [[SITE, "obs_date"], [SITE, "obs_hour"]], SITE, "obs_date", "obs_hour"
    )
    means = materialize(by_period.agg(mean_score("solar"), mean_score("wind")), "means")
    daily = means.filter(F.col("obs_date").isNotNull())
    hourly = means.filter(scoring.is_daylight(F.col("obs_hour")))
    date = F.col("obs_date").cast("string")
    hour = F.lpad(F.col("obs_hour").cast("string"), 2, "0")
    return union_tables(
        _build_answer("hourly_solar", hourly, hour, "mean_solar"),
        _build_answer("daily_wind", daily, date, "mean_wind"),
        _build_answer("best_solar_day", top_solar_days(daily), date, "mean_solar"),
        _build_answer("worst_wind_day", worst_wind_day(daily), date, "mean_wind"),
    )

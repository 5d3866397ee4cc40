"""Scores by month and year: dashboard rollups, year-over-year changes and site rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions.stats import (
    METRICS,
    mean_from_totals,
    pooled_mean,
    score_totals,
)
from heliovane.functions.timeparts import month_label, year_label
from heliovane.operators.gold import filter_valid_dates
from heliovane.operators.joins import attach
from heliovane.operators.ranks import compute_value_ranks
from heliovane.schemas import SITE

ALL_SITES = "*"

# Bucket width for ranking sites, in score points. Each bucket is ranked in a separate task.
_RANKING_BAND = 0.01


def _monthly_totals(gold: DataFrame) -> DataFrame:
    grouped = filter_valid_dates(gold).groupBy(
        SITE, F.trunc("obs_date", "month").alias("month")
    )
    return grouped.agg(F.count("*").alias("n_readings"), *score_totals())


def _monthly_means(gold: DataFrame) -> DataFrame:
    """Compute the mean score per site, month and metric, dropping groups with no scores."""
    by_metric = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(f"{metric}_count").alias("n_scores"),
            mean_from_totals(metric).alias("mean_score"),
        )
        for metric in METRICS
    ]
    date_parts = [
        F.year("month").alias("obs_year"),
        F.month("month").alias("obs_month"),
    ]
    return (
        _monthly_totals(gold)
        .select(SITE, *date_parts, F.inline(F.array(*by_metric)))
        .filter(F.col("n_scores") > 0)
    )


def potential_rollup(gold: DataFrame) -> DataFrame:
    """Roll up both scores by month, year and all time, per site and overall, always averaging over readings."""
    month = F.col("month")
    scopes = F.array(
        F.struct(F.lit("site").alias("scope"), F.col(SITE).alias("member")),
        F.struct(F.lit("all").alias("scope"), F.lit(ALL_SITES).alias("member")),
    )
    return (
        _monthly_totals(gold)
        .withColumn(
            "period",
            F.explode(F.array(month_label(month), year_label(month), F.lit("total"))),
        )
        .select("*", F.inline(scopes))
        .groupBy("scope", F.col("member").alias(SITE), "period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            pooled_mean("solar"),
            pooled_mean("wind"),
        )
    )


def year_over_year_change(gold: DataFrame) -> DataFrame:
    """Compare each site's monthly means with the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy(SITE, "metric", "obs_month")
        .orderBy("obs_year")
        .rangeBetween(-1, -1)
    )
    return (
        _monthly_means(gold)
        .select(SITE, "metric", "obs_year", "obs_month", "mean_score")
        .withColumn("prior_mean", F.max("mean_score").over(prior_year_window))
        .withColumn("score_change", F.col("mean_score") - F.col("prior_mean"))
    )


def monthly_site_ranking(gold: DataFrame) -> DataFrame:
    """Rank sites by descending mean score, per month and metric. Ties share a rank."""
    group_keys = ["metric", "obs_year", "obs_month"]
    means = _monthly_means(gold)
    n_higher = F.col("n_total") - F.col("n_below") - F.col("n_equal")
    ranks = compute_value_ranks(means, group_keys, "mean_score", _RANKING_BAND).select(
        *group_keys, "mean_score", (n_higher + 1).cast("int").alias("site_rank")
    )
    return attach(means, ranks, [*group_keys, "mean_score"]).select(
        *group_keys, SITE, "n_scores", "mean_score", "site_rank"
    )

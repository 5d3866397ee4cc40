"""Per-site score distributions and correlations with weather measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.functions.stats import correlation
from heliovane.operators.gold import filter_valid_dates
from heliovane.schemas import MEASURES, SITE


def _score_columns(scoring: ScoringConfig) -> dict[str, Column]:
    """Map each metric to its score column. The solar score is null outside daylight hours."""
    solar = F.when(scoring.is_daylight(F.col("obs_hour")), F.col("solar_potential"))
    return {"solar": solar, "wind": F.col("wind_potential")}


def approx_score_quantiles(
    gold: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 1_000,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Estimate each site's score percentiles from mergeable sketches, with relative rank error ``1 / accuracy``.

    Spark falls back to sort-based aggregation for many sketches, and a site's hash sorts faster than its name.
    """
    scores = _score_columns(scoring)
    sketches = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n_scores"),
            F.percentile_approx(
                metric, [pct / 100 for pct in percentiles], accuracy
            ).alias("estimates"),
        )
        for metric in scores
    ]
    labels = F.array(*(F.lit(pct) for pct in percentiles))
    return (
        filter_valid_dates(gold)
        .withColumns(scores)
        .groupBy(F.xxhash64(SITE), SITE)
        .agg(F.array(*sketches).alias("sketches"))
        .select(SITE, F.inline("sketches"))
        .select(
            "*",
            F.explode(F.map_from_arrays(labels, "estimates")).alias("pct", "estimate"),
        )
        .select(SITE, "metric", "pct", "n_scores", "estimate")
    )


def weather_score_correlation(
    gold: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Compute the Pearson correlation of each score with each weather measure, per site, in one pass."""
    scores = _score_columns(scoring)
    score = F.col("score")
    by_measure = [
        F.struct(
            F.lit(name).alias("measure"),
            F.regr_count(score, F.col(name)).alias("n_pairs"),
            correlation(F.col(name), score).alias("correlation"),
        )
        for name in MEASURES
    ]
    return (
        gold.withColumns(scores)
        .unpivot([SITE, *MEASURES], list(scores), "metric", "score")
        .groupBy(SITE, "metric")
        .agg(F.array(*by_measure).alias("by_measure"))
        .select(SITE, "metric", F.inline("by_measure"))
    )

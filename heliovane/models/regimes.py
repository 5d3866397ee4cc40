"""Weather regimes from k-means clustering of all site-days."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions.limits import is_plausible
from heliovane.functions.stats import pooled_mean, score_totals, has_variation
from heliovane.operators.gold import filter_valid_dates
from heliovane.schemas import MEASURES, SITE
from heliovane.sources.parquet import replace_table
from heliovane.sources.scratch import materialize

MEAN_COLUMNS = [f"mean_{name}" for name in MEASURES]
_SCALED_COLUMNS = [f"scaled_{name}" for name in MEASURES]

# Stop restarting k-means once the within-cluster share of the variance is at most this.
_TARGET_UNEXPLAINED_SHARE = 0.4
_MAX_STARTS = 5
_ZERO_DISTANCE_TOLERANCE = 1e-24

MIN_STABLE_SHARE = 0.95
"""Guaranteed minimum share of site-days that are nearest to the mean of their assigned regime."""

MAX_UNEXPLAINED_SHARE = 0.45
"""Within-cluster share of the variance above which the regimes are poorly separated and a warning is logged."""

log = logging.getLogger(__name__)

Centroid = tuple[float, ...]


@dataclass(frozen=True)
class RegimeResult:
    """Site-days labelled with their ``regime``, and a summary of centroids, sizes, mean scores and fit quality."""

    days: DataFrame
    summary: DataFrame


def _with_scaled_means(days: DataFrame) -> DataFrame:
    """Add the four daily means standardized to zero mean and unit variance; constant columns become 0."""
    moment_exprs = [
        F.array(F.avg(name), F.when(has_variation(F.col(name)), F.stddev_pop(name)))
        for name in MEAN_COLUMNS
    ]
    moments = days.agg(*moment_exprs).first()
    return days.withColumns(
        {
            scaled_name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for scaled_name, name, (mean, stddev) in zip(
                _SCALED_COLUMNS, MEAN_COLUMNS, moments
            )
        }
    )


def _assign_to_nearest_centroid(
    points: DataFrame, centroids: list[Centroid]
) -> DataFrame:
    """Add the index of the nearest centroid as ``regime`` and the squared ``distance`` to it."""
    distances = F.array(
        *(
            sum(
                F.pow(F.col(name) - coord, 2)
                for name, coord in zip(_SCALED_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    )
    min_distance = F.array_min("distances")
    regime = (F.array_position("distances", min_distance) - 1).cast("int")
    return points.withColumn("distances", distances).withColumns(
        {"regime": regime, "distance": min_distance}
    )


def _best_centres(points: DataFrame, count: int, seed: int) -> list[Centroid]:
    """Return the lowest-cost k-means centroids. A poor fit may be a local optimum, so it is retried with new seeds."""
    vectors = (
        VectorAssembler(inputCols=_SCALED_COLUMNS, outputCol="features")
        .transform(points)
        .select("features")
    )
    total_sum_of_squares = len(_SCALED_COLUMNS) * points.count()
    fits = []
    for attempt in range(_MAX_STARTS):
        model = KMeans(k=count, seed=seed + attempt, maxIter=100, tol=1e-2).fit(vectors)
        unexplained_share = model.summary.trainingCost / total_sum_of_squares
        fits.append(
            (
                unexplained_share,
                sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters()),
            )
        )
        if unexplained_share <= _TARGET_UNEXPLAINED_SHARE:
            break
    return min(fits)[1]


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], count: int
) -> tuple[list[Centroid], float]:
    """Return centroids whose clusters are non-empty and stable, and the within-cluster share of the variance.

    K-means has an iteration limit and can leave clusters empty when points are duplicated. Empty clusters are
    reseeded at the points farthest from their centroids, and Lloyd iterations continue until enough points are
    nearest to their own cluster's mean. Each iteration lowers the variance, so the loop terminates.
    """
    while True:
        assigned = _assign_to_nearest_centroid(points, centroids)
        farthest_expr = F.max(F.struct("distance", *_SCALED_COLUMNS)).alias("worst")
        clusters = sorted(
            assigned.groupBy("regime")
            .agg(F.array(*map(F.avg, _SCALED_COLUMNS)).alias("mean"), farthest_expr)
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in clusters]
        max_distance, *farthest_point = max(cluster.worst for cluster in clusters)
        if len(clusters) < count and max_distance >= _ZERO_DISTANCE_TOLERANCE:
            centroids = [*means, tuple(farthest_point)]
            continue

        cluster_position = F.array_position(
            F.lit([cluster.regime for cluster in clusters]), F.col("regime")
        ).cast("int")
        distance_to_mean = F.element_at("distances", F.col("own"))
        is_stable = (distance_to_mean <= F.col("distance")).cast("int")
        reassigned = _assign_to_nearest_centroid(
            assigned.withColumn("own", cluster_position), means
        )
        stable_share, within_variance = reassigned.agg(
            F.avg(is_stable), F.avg(distance_to_mean)
        ).first()
        if stable_share >= MIN_STABLE_SHARE:
            total_variance = points.agg(
                sum(F.var_pop(name) for name in _SCALED_COLUMNS)
            ).first()[0]
            return centroids, (
                within_variance / total_variance if total_variance else 0.0
            )
        centroids = means


def find_regimes(gold: DataFrame, count: int = 6, seed: int = 0) -> RegimeResult:
    """Cluster the site-days with plausible readings into ``count`` regimes, numbered from coldest to warmest."""
    days = (
        filter_valid_dates(gold)
        .filter(is_plausible(*MEASURES))
        .groupBy(SITE, "obs_date")
    )
    days = materialize(
        days.agg(
            *(F.avg(name).alias(f"mean_{name}") for name in MEASURES), *score_totals()
        ),
        "days",
    )
    if days.isEmpty():
        assigned = days.withColumn("regime", F.lit(0))
        unexplained_share = 0.0
    else:
        points = _with_scaled_means(days)
        centroids, unexplained_share = _refine_centroids(
            points, _best_centres(points, count, seed), count
        )
        assigned = _assign_to_nearest_centroid(points, sorted(centroids))
    if unexplained_share > MAX_UNEXPLAINED_SHARE:
        log.warning(
            "the regimes are loose: %.0f%% of the variance is left within them",
            100 * unexplained_share,
        )

    summary = assigned.groupBy("regime").agg(
        F.count("*").alias("n_site_days"),
        *(F.avg(name).alias(name) for name in MEAN_COLUMNS),
        pooled_mean("solar"),
        pooled_mean("wind"),
        F.lit(unexplained_share).alias("unexplained_share"),
    )
    return RegimeResult(
        assigned.select(SITE, "obs_date", *MEAN_COLUMNS, "regime"), summary
    )


def publish_regimes(
    gold: DataFrame, summary_path: str, count: int = 6, seed: int = 0
) -> DataFrame:
    """Write the summary of :func:`find_regimes` and return the labelled site-days."""
    regimes = find_regimes(gold, count, seed)
    replace_table(regimes.summary, summary_path)
    return regimes.days

"""Long-term wind estimates by measure-correlate-predict (MCP): correct a short record using a longer one nearby."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions.geo import (
    AXES,
    to_cartesian,
    arc_to_chord,
    great_circle_m,
    grid_cell,
)
from heliovane.functions.limits import is_plausible
from heliovane.operators.gold import union_tables
from heliovane.reports.daily import daily_wind_mean
from heliovane.schemas import SITE
from heliovane.sources.scratch import materialize

# Spark applies a window group limit before the shuffle only for rank limits up to about 1,000.
_MAX_CANDIDATES = 512


def _build_site_records(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one ``record`` struct per configured site with its coordinates and daily means (at most one per date)."""
    series = daily.groupBy(SITE).agg(
        F.count("*").alias("n_days"),
        F.avg("mean_wind").alias("measured_wind"),
        F.map_from_entries(F.collect_list(F.struct("obs_date", "mean_wind"))).alias(
            "by_date"
        ),
    )
    return series.join(sites.select(SITE, "lat", "lon"), SITE).select(
        F.struct("*").alias("record")
    )


def _candidate_sort_key(record: Column) -> Column:
    """Return a key that sorts by record length descending, then by site name ascending."""
    return F.struct(
        (-record["n_days"]).alias("shortness"), record[SITE].alias("reference_site")
    )


def _is_eligible_reference(
    target: Column, candidate: Column, radius_m: float, min_shared_days: int
) -> Column:
    """Check that the candidate is within the radius, shares enough dates with the target, and varies over them."""
    is_near = (
        great_circle_m(target["lat"], target["lon"], candidate["lat"], candidate["lon"])
        <= radius_m
    )
    aligned_means = F.map_zip_with(
        target.by_date,
        candidate.by_date,
        lambda _, left, right: F.when(left.isNotNull(), right),
    )
    shared_means = F.array_compact(F.map_values(aligned_means))

    def is_usable(means: Column) -> Column:
        return (F.size(means) >= min_shared_days) & (
            F.array_min(means) < F.array_max(means)
        )

    return F.when(is_near, F.exists(F.array(shared_means), is_usable))


def _find_reference_sites(
    records: DataFrame, radius_m: float, min_shared_days: int
) -> DataFrame:
    """Find each site's ``reference_site`` without comparing all pairs of sites in a cluster.

    Sites are indexed in a 3D grid whose cells are as wide as the radius. Each iteration takes the next,
    larger batch of ranked candidates from every cell. A site stops searching a cell once no remaining
    candidate could outrank its own record or its best match, which is usually after the first iteration.
    """
    target = F.col("record")
    candidate = F.col("offer")
    cell_size = arc_to_chord(radius_m)
    indexed = records.filter(target["n_days"] >= min_shared_days)
    indexed = indexed.withColumn(
        "cell", grid_cell(to_cartesian(target["lat"], target["lon"]), cell_size)
    ).select("record", "cell.*")
    pool = indexed.select(target.alias("offer"), *AXES)
    probes = indexed.select(
        target[SITE].alias(SITE), target["n_days"].alias("n_days"), *AXES
    )
    for axis in AXES:
        probes = probes.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )

    matches = []
    for iteration in count(1):
        n_candidates = min(4**iteration, _MAX_CANDIDATES)
        rank = F.row_number().over(
            Window.partitionBy(*AXES).orderBy(_candidate_sort_key(candidate))
        )
        candidates = materialize(
            pool.withColumn("rank", rank).filter(F.col("rank") <= n_candidates),
            "offers",
        )
        # Force a sort-merge join: Spark estimates the probes at their pre-explode size and might broadcast them.
        pairs = (
            probes.hint("merge")
            .join(candidates, list(AXES))
            .filter(candidate["n_days"] > F.col("n_days"))
        )
        eligible = pairs.join(records, target[SITE] == F.col(SITE)).filter(
            _is_eligible_reference(target, candidate, radius_m, min_shared_days)
        )
        matches.append(
            materialize(
                eligible.select(SITE, _candidate_sort_key(candidate).alias("best")),
                "accepted",
            )
        )
        best_matches = (
            union_tables(*matches).groupBy(SITE).agg(F.min("best").alias("best"))
        )

        last_key = F.col("last")
        pending_cells = candidates.filter(F.col("rank") == n_candidates).select(
            *AXES, _candidate_sort_key(candidate).alias("last")
        )
        could_improve = (-last_key["shortness"] > F.col("n_days")) & F.coalesce(
            last_key < F.col("best"), F.lit(True)
        )
        probes = (
            probes.hint("merge")
            .join(pending_cells, list(AXES))
            .join(best_matches, SITE, "left")
            .filter(could_improve)
        )
        probes = materialize(probes.drop("last", "best"), "askers")
        if probes.isEmpty():
            return best_matches.select(SITE, "best.reference_site")
        pool = indexed.select(target.alias("offer"), *AXES).join(
            pending_cells, list(AXES)
        )
        pool = pool.filter(_candidate_sort_key(candidate) > last_key).drop("last")


def wind_long_term_estimate(
    gold: DataFrame,
    sites: DataFrame,
    radius_m: float = 100_000.0,
    min_shared_days: int = 30,
) -> DataFrame:
    """Return each configured site's ``measured_wind`` and its ``long_term_wind`` estimated from a reference site.

    The ``reference_site`` has the longest record within ``radius_m`` that is longer than the site's own,
    shares at least ``min_shared_days`` dates and varies over them; ties are broken by site name, ascending.
    The site's daily means are regressed on the reference's, and the fit is evaluated at the reference's
    overall mean. The reference and the estimate are null if no site qualifies.
    """
    daily = materialize(
        daily_wind_mean(gold.filter(is_plausible("wind_speed"))), "daily-wind"
    )
    records = materialize(_build_site_records(daily, sites), "records")
    measured = records.select(f"record.{SITE}", "record.n_days", "record.measured_wind")
    target_wind = F.col("mean_wind")
    reference_wind = F.col("reference_wind")
    estimate = F.avg(target_wind) + F.regr_slope(target_wind, reference_wind) * (
        F.col("reference_mean") - F.avg(reference_wind)
    )
    fits = (
        _find_reference_sites(records, radius_m, min_shared_days)
        .join(
            measured.drop("n_days").toDF("reference_site", "reference_mean"),
            "reference_site",
        )
        .join(daily, SITE)
        .join(
            daily.toDF("reference_site", "obs_date", "reference_wind"),
            ["obs_date", "reference_site"],
        )
        .groupBy(SITE, "reference_site", "reference_mean")
        .agg(F.count("*").alias("n_shared"), estimate.alias("long_term_wind"))
    )
    return measured.join(fits.drop("reference_mean"), SITE, "left")

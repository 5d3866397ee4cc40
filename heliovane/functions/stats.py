"""Aggregates whose results can be compared and merged.

Scores have two decimal places, so they are summed as integer hundredths. These sums are exact up to
2**53 regardless of addition order. Equal means therefore produce identical doubles, so ties are
detected reliably, and merging partial sums gives the same total as a single-pass aggregation.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("solar", "wind")


def to_hundredths(score: Column) -> Column:
    """Convert a score to integer hundredths, stored as a double to avoid overflow when summing."""
    return F.rint(score * 100)


def mean_from_hundredths(total: Column, count: Column) -> Column:
    """Return the mean score from a sum of hundredths, or null if ``count`` is 0."""
    return F.try_divide(total, count * 100.0)


def mean_score(metric: str) -> Column:
    """Aggregate a metric's non-null scores into an exact mean named ``mean_<metric>``."""
    score = F.col(f"{metric}_potential")
    return mean_from_hundredths(F.sum(to_hundredths(score)), F.count(score)).alias(
        f"mean_{metric}"
    )


def score_totals(condition: Column | None = None) -> list[Column]:
    """Return additive ``<metric>_sum`` and ``<metric>_count`` aggregates, optionally filtered by ``condition``."""
    agg_exprs = []
    for metric in METRICS:
        score = F.col(f"{metric}_potential")
        if condition is not None:
            score = F.when(condition, score)
        agg_exprs += [
            F.sum(to_hundredths(score)).alias(f"{metric}_sum"),
            F.count(score).alias(f"{metric}_count"),
        ]
    return agg_exprs


def mean_from_totals(metric: str) -> Column:
    """Compute the mean from a single row of :func:`score_totals`."""
    return mean_from_hundredths(F.col(f"{metric}_sum"), F.col(f"{metric}_count")).alias(
        f"mean_{metric}"
    )


def pooled_mean(metric: str) -> Column:
    """Aggregate rows of :func:`score_totals` into the mean of all underlying readings."""
    return mean_from_hundredths(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")).alias(
        f"mean_{metric}"
    )


def has_variation(value: Column) -> Column:
    """Check whether a group's values differ. Uses min/max, as the computed variance of equal values can be non-zero."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return a group's Pearson correlation over non-null pairs, or null unless both columns vary."""
    coefficient = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    )
    both_vary = has_variation(F.when(y.isNotNull(), x)) & has_variation(
        F.when(x.isNotNull(), y)
    )
    return F.when(both_vary, clamp(coefficient, -1.0, 1.0))


def rows_differ(columns: Iterable[str]) -> Column:
    """Check whether a group's rows differ in any of ``columns``, using null-safe comparison."""
    return has_variation(F.struct(*columns))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)

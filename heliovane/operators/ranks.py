"""Exact running totals, ranks and quantiles for groups of any size.

A window over a whole group sorts it in a single task. To avoid that, each group is split into bands
(fixed-width ranges of the ordering column). Bands are sorted independently and combined using one
summary row per band.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_banded_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    band_width: float,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add the ``earlier_bands``, ``earlier_in_band`` and ``all_bands`` aggregates of ``value_col``.

    The band is made non-nullable; otherwise the join would add a null filter to one side and prevent scan reuse.
    """
    banded = df.withColumn(
        "band", F.coalesce(F.floor(F.col(order_col) / band_width), F.lit(0))
    )
    group_window = Window.partitionBy(*keys).orderBy("band")
    band_offsets = (
        banded.groupBy(*keys, "band")
        .agg(agg_func(value_col).alias(value_col))
        .select(
            *keys,
            "band",
            agg_func(value_col)
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("earlier_bands"),
            agg_func(value_col).over(Window.partitionBy(*keys)).alias("all_bands"),
        )
    )
    band_window = (
        Window.partitionBy(*keys, "band")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return banded.withColumn(
        "earlier_in_band", agg_func(value_col).over(band_window)
    ).join(band_offsets, [*keys, "band"])


def with_running_count(
    counts: DataFrame, keys: Sequence[str], order_col: str, band_width: float
) -> DataFrame:
    """Add ``n_below`` and ``n_total``, the exclusive running sum and the total of ``n_equal`` per group.

    ``order_col`` must be unique within a group, and neither it nor any key may be null.
    """
    aggregated = _with_banded_prefix_aggregates(
        counts, keys, order_col, "n_equal", band_width, F.sum
    )
    n_below = F.coalesce("earlier_bands", F.lit(0)) + F.coalesce(
        "earlier_in_band", F.lit(0)
    )
    return aggregated.select(
        *counts.columns, n_below.alias("n_below"), F.col("all_bands").alias("n_total")
    )


def with_earlier_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    band_width: float,
) -> DataFrame:
    """Add ``earlier_max``, the maximum ``value_col`` over the group's preceding rows. ``order_col`` must be unique."""
    aggregated = _with_banded_prefix_aggregates(
        df, keys, order_col, value_col, band_width, F.max
    )
    return aggregated.select(
        *df.columns, F.greatest("earlier_bands", "earlier_in_band").alias("earlier_max")
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, band_width: float
) -> DataFrame:
    """Return one row per group and distinct non-null value, with ``n_equal``, ``n_below`` and ``n_total``."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n_equal"))
    )
    return with_running_count(counts, keys, value_col, band_width)


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`compute_value_ranks` output to the value at 1-based rank ``ceil(n * percent / 100)``."""
    reaches_rank = (F.col("n_below") + F.col("n_equal")) * 100 >= F.col(
        "n_total"
    ) * percent
    return F.min(F.when(reaches_rank, F.col(value_col)))

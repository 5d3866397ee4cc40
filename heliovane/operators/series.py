"""Per-site time series operators that avoid sorting a high-volume site's readings in a single task.

Readings are first aggregated to one point per second, so a site has at most 604,800 points per week
regardless of duplicate deliveries. Windows are then partitioned by site and week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions.timeparts import WEEK
from heliovane.operators.cleaning import drop_incomplete
from heliovane.session import estimate_task_count


def _week_index() -> Column:
    return F.floor(F.col("dt") / WEEK)


def repartition_by_week(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series and week, so that per-second aggregation and weekly run detection share one shuffle.

    Duplicates are then removed after this single shuffle, instead of before the first of two.
    A task holds each row twice, once for the aggregation and once for the sort.
    """
    return df.repartition(estimate_task_count(df, fan_out=2), *keys, _week_index())


def aggregate_per_second(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one point per series and second, with the maximum of each column in ``value_cols``."""
    # Grouping by week doesn't change the groups, but avoids another shuffle after repartition_by_week.
    grouped = drop_incomplete(df, ["dt"]).groupBy(
        "dt", _week_index().alias("week"), *keys
    )
    return grouped.agg(*(F.max(name).alias(name) for name in value_cols)).drop("week")


def _assign_blocks(
    points: DataFrame, keys: Sequence[str], block: Column
) -> tuple[DataFrame, list[str]]:
    """Add ``block`` and also return the partition columns. The hash is first, as it sorts much faster than a string."""
    with_blocks = points.withColumn("block", block).withColumn(
        "block_hash", F.xxhash64(*keys, "block")
    )
    return with_blocks, ["block_hash", "block", *keys]


def with_next_point(
    points: DataFrame, keys: Sequence[str], value_col: str, max_gap: int
) -> DataFrame:
    """Add ``next_dt`` and ``next_value`` from the next point if it is at most ``max_gap`` seconds later.

    Points near the start of a block are replicated into the previous block, so ``lead`` works across the boundary.
    """
    block_seconds = max(WEEK, max_gap)
    dt = F.col("dt")
    primary_block = F.floor(dt / block_seconds)
    replicated, partition_cols = _assign_blocks(
        points,
        keys,
        F.explode(F.sequence(F.floor((dt - max_gap) / block_seconds), primary_block)),
    )
    block_window = Window.partitionBy(*partition_cols).orderBy("dt")
    with_next = replicated.withColumns(
        {
            "next_dt": F.lead("dt").over(block_window),
            "next_value": F.lead(value_col).over(block_window),
        }
    )
    within_max_gap = F.col("next_dt") - dt <= max_gap
    return (
        with_next.filter(F.col("block") == primary_block)
        .withColumns(
            {
                name: F.when(within_max_gap, F.col(name))
                for name in ("next_dt", "next_value")
            }
        )
        .drop("block", "block_hash")
    )


def _assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add ``run``, an ID that increments at each row that doesn't continue the previous row's run."""
    flagged = df.withColumn("run", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn(
        "run", F.sum("run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def _find_repeats_and_boundaries(
    df: DataFrame, partition_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return, per ``measure``, the points that repeat the previous value or are first or last in their block."""
    block_window = Window.partitionBy(*partition_cols).orderBy("dt")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measure_structs = {
        f"{name}_point": F.struct(
            F.lit(name).alias("measure"),
            F.col(name).cast("double").alias("value"),
            F.col(name)
            .eqNullSafe(F.last(name, ignorenulls=True).over(preceding_window))
            .alias("repeats"),
            F.max(F.when(F.col(name).isNotNull(), F.col("dt")))
            .over(preceding_window)
            .alias("previous_dt"),
            F.count(name).over(preceding_window).alias("position"),
            (F.count(name).over(full_window) - 1).alias("last_position"),
        )
        for name in measures
    }
    unpivoted = df.withColumns(measure_structs).select(
        *partition_cols, "dt", F.inline(F.array(*measure_structs))
    )
    is_boundary = (F.col("position") == 0) | (
        F.col("position") == F.col("last_position")
    )
    return unpivoted.filter(
        F.col("value").isNotNull() & (F.col("repeats") | is_boundary)
    )


def find_equal_value_runs(
    points: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    min_points: int,
    min_seconds: int,
) -> DataFrame:
    """Find, per ``measure``, the maximal runs of a constant ``value`` that meet both minimums, ignoring nulls.

    A single sort per week detects repeats for all measures, which filters out most points. Only runs
    that touch a week boundary or already meet the minimums are kept for merging across weeks.
    Each run has ``first_dt``, ``last_dt`` and ``n_points``.
    """
    if min_points < 2:
        raise ValueError("a run has at least two points")
    meets_minimums = (F.col("n_points") >= min_points) & (
        F.col("last_dt") - F.col("first_dt") >= min_seconds
    )

    with_blocks, partition_cols = _assign_blocks(points, keys, _week_index())
    week_window = Window.partitionBy(*partition_cols, "measure").orderBy("dt")
    is_repeat = F.col("repeats")
    first_position = F.min(F.col("position") - is_repeat.cast("int"))
    continues_run = is_repeat & (F.col("previous_dt") == F.lag("dt").over(week_window))
    weekly_runs = (
        _assign_run_ids(
            _find_repeats_and_boundaries(with_blocks, partition_cols, measures),
            week_window,
            continues_run,
        )
        .groupBy(*partition_cols, "measure", "run", "value")
        .agg(
            F.min(F.when(is_repeat, F.col("previous_dt")).otherwise(F.col("dt"))).alias(
                "first_dt"
            ),
            F.max("dt").alias("last_dt"),
            (F.max("position") - first_position + 1).alias("n_points"),
            (first_position == 0).alias("starts_week"),
            (F.max("position") == F.max("last_position")).alias("ends_week"),
        )
        .filter(F.col("starts_week") | F.col("ends_week") | meets_minimums)
    )

    series_window = Window.partitionBy(*keys, "measure").orderBy("first_dt")
    return (
        _assign_run_ids(
            weekly_runs,
            series_window,
            F.col("starts_week")
            & (F.col("value") == F.lag("value").over(series_window)),
        )
        .groupBy(*keys, "measure", "run", "value")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("n_points").alias("n_points"),
        )
        .filter(meets_minimums)
        .drop("run")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge spans (``first_dt``, ``last_dt``, ``n_readings``) that are at most ``max_gap`` seconds apart.

    Callers pre-aggregate to about one span per ``max_gap``, so the size of a series is bounded by
    its time range rather than its number of readings.
    """
    series_window = Window.partitionBy(*keys).orderBy("first_dt", "last_dt")
    previous_max_end = F.max("last_dt").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("first_dt") - previous_max_end <= max_gap, None
    ).otherwise(F.col("first_dt"))
    return (
        spans.withColumn("opened", new_span_start)
        .withColumn("opened", F.max("opened").over(series_window))
        .groupBy(*keys, F.col("opened").alias("first_dt"))
        .agg(F.max("last_dt").alias("last_dt"), F.sum("n_readings").alias("n_readings"))
    )


def find_consecutive_date_runs(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal runs of consecutive ``obs_date`` values as ``first_date``, ``last_date`` and ``n_days``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    return (
        days.withColumn("run", F.unix_date("obs_date") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
        )
        .drop("run")
    )

"""Skew-resistant joins, and pushdown filters that replace joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.timeparts import DAY, epoch_to_date
from heliovane.session import ROWS_PER_TASK

MAX_BROADCAST_ROWS = 1_000_000

# Several salt buckets may hash to the same task, so keep each well below the per-task row target.
ROWS_PER_SALT_BUCKET = ROWS_PER_TASK // 4

# Pushdown filters are capped at this many ranges by merging across the smallest gaps. An exact filter follows.
_MAX_PUSHDOWN_RANGES = 16


def attach(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's row in ``per_group``.

    The number of groups grows with the lake, so no join strategy is forced: AQE broadcasts ``per_group``
    if it is small at runtime and otherwise splits skewed partitions. Skew handling requires both sides to
    be shuffled for the join, so the existing partitioning of ``per_group`` is replaced. The new partitioning
    depends only on the join keys, which keeps it deterministic across task retries.
    """
    return rows.join(per_group.repartition(F.xxhash64(*keys)), list(keys), how)


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Prepare a materialized table of fixed-width rows for a join with a much larger table.

    Up to :data:`MAX_BROADCAST_ROWS` rows, it is broadcast to avoid a shuffle; above that, both sides are shuffled.
    """
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def shuffle_hash_join(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle hash join that hashes ``build_side`` and streams ``rows`` without sorting or spilling.

    Each build-side partition must fit in memory, so ``n_tasks`` has to scale with the size of ``build_side``.
    """
    partitioned_build_side = build_side.repartition(n_tasks, *keys).hint("shuffle_hash")
    return rows.repartition(n_tasks, *keys).join(
        partitioned_build_side, list(keys), how
    )


def attach_salted(
    rows: DataFrame,
    per_group: DataFrame,
    group_sizes: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Left-join like :func:`attach`, using a salted :func:`shuffle_hash_join` for inputs too large to sort.

    ``group_sizes`` is a materialized table of ``n_rows`` per group. Groups with more than
    :data:`ROWS_PER_SALT_BUCKET` rows are split into salt buckets, and their ``per_group`` row is replicated
    to each bucket. The salt is a hash of the row's values, so it is deterministic across task retries.
    """
    n_buckets = F.ceil(F.col("n_rows") / ROWS_PER_SALT_BUCKET)
    skewed_keys = prepare_lookup_table(
        group_sizes.filter(n_buckets > 1).select(*keys, n_buckets.alias("n_parts"))
    )

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            table.join(skewed_keys, list(keys), "left")
            .withColumn("part", salt)
            .drop("n_parts")
        )

    buckets_per_key = F.coalesce("n_parts", F.lit(1))
    salted = with_salt(rows, F.pmod(F.xxhash64(*rows.columns), buckets_per_key))
    replicated = with_salt(
        per_group, F.explode(F.sequence(F.lit(0), buckets_per_key - 1))
    )
    return shuffle_hash_join(salted, replicated, [*keys, "part"], n_tasks, "left").drop(
        "part"
    )


def build_span_filter(spans: Iterable[tuple[int, int]]) -> Column:
    """Build a pushdown predicate of literal ``dt`` ranges that covers the given disjoint, inclusive spans."""
    sorted_spans = sorted(spans)
    if not sorted_spans:
        return F.lit(False)
    gaps = [
        (prev_end, next_start)
        for (_, prev_end), (next_start, _) in pairwise(sorted_spans)
        if next_start - prev_end > 1
    ]
    widest_gaps = sorted(
        nlargest(_MAX_PUSHDOWN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        sorted_spans[0][0],
        *chain.from_iterable(widest_gaps),
        sorted_spans[-1][1],
    ]
    return reduce(or_, map(F.col("dt").between, bounds[0::2], bounds[1::2]))


def filter_to_matching_dates(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows whose ``dt`` falls on a date present in ``other``, using a filter that pushes down to the scan.

    Collecting the distinct dates to the driver is bounded, as the calendar has fewer than four million of them.
    """
    day = F.unix_date(epoch_to_date(F.col("dt"))).alias("day")
    days = [row.day for row in other.select(day).dropna().distinct().collect()]
    return rows.filter(
        build_span_filter(
            (epoch_day * DAY, (epoch_day + 1) * DAY - 1) for epoch_day in days
        )
        & day.isin(days)
    )

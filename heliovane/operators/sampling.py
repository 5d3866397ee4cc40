"""Deterministic fixed-size sampling per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.operators.joins import MAX_BROADCAST_ROWS

_BUCKETS_PER_SAMPLE_ROW = 8

# At this many rows per bucket, counting by bucket becomes cheaper than shuffling the group's rows.
_ROWS_PER_BUCKET = 4

# Caps the collected list of large groups and the size of their broadcast quota table.
_MAX_LARGE_GROUPS = 2_000


def _hash_to_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic, uniformly distributed value between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def _sample_order_statistic(k: int, n_draws: Column, row_hash: Column) -> Column:
    """Sample the ``k``-th smallest of ``n_draws`` uniform values without generating the larger ones."""

    def add_spacing(acc: Column, i: Column) -> Column:
        return acc + F.log(_hash_to_uniform(row_hash, -i)) / (n_draws - i + 1)

    return -F.expm1(
        F.aggregate(F.sequence(F.lit(1), F.lit(k)), F.lit(0.0), add_spacing)
    )


def _sample_by_random_rank(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Rank each group's rows randomly and return the first ``sample_size``, with their rank in ``place``.

    Rows are ordered by a pseudorandom sort key (``ticket``) derived from their values. Duplicates are
    counted and numbered. If a row has more than ``sample_size`` copies, only the ``sample_size`` smallest
    sort keys are generated: these are uniform below the next order statistic. Each task emits only its
    local top rows per group.
    """
    n_copies = F.col("n_copies")
    row_hash = F.col("identity")
    candidates = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumns(
            {
                "identity": F.xxhash64(F.lit(seed), *df.columns),
                "group_hash": F.xxhash64(*keys),
            }
        )
        .withColumn(
            "ceiling",
            F.when(
                n_copies > sample_size,
                _sample_order_statistic(sample_size + 1, n_copies, row_hash),
            ).otherwise(1.0),
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(F.lit(1), F.least(n_copies, F.lit(sample_size)).cast("int"))
            ),
        )
        .withColumn("ticket", _hash_to_uniform(row_hash, "copy") * F.col("ceiling"))
    )
    rank = F.row_number().over(
        Window.partitionBy("group_hash", *keys).orderBy("ticket", *df.columns)
    )
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
        .select(*df.columns, "place")
    )


def prefilter_sample_candidates(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int, counts: DataFrame
) -> DataFrame:
    """Filter to candidate rows without shuffling them, adding each row's bucket (``lot``) and its ``quota``.

    A large group's rows are hashed into many more buckets than ``sample_size``. Sampling from the bucket
    counts determines how many rows each contributes, usually none. Any other group is a single bucket.
    """
    n_buckets = _BUCKETS_PER_SAMPLE_ROW * sample_size
    bucket = F.col("lot")
    large_groups = counts.filter(F.col("count") > _ROWS_PER_BUCKET * n_buckets).orderBy(
        F.desc("count"), *keys
    )
    max_groups = min(_MAX_LARGE_GROUPS, MAX_BROADCAST_ROWS // max(sample_size, 1))
    large_group_hashes = [
        row[0] for row in large_groups.select(F.xxhash64(*keys)).take(max_groups)
    ]
    bucket_id = F.pmod(F.xxhash64(F.lit(~seed), *df.columns), F.lit(n_buckets))
    bucketed = df.withColumn(
        "lot", F.when(F.xxhash64(*keys).isin(large_group_hashes), bucket_id)
    )

    bucket_key = F.xxhash64(*keys, bucket)
    sampled_buckets = _sample_by_random_rank(
        bucketed.filter(bucket.isNotNull()).select(*keys, bucket),
        keys,
        sample_size,
        seed,
    )
    quotas = F.broadcast(
        sampled_buckets.groupBy(bucket_key.alias("drawn_lot")).agg(
            F.count("*").alias("quota")
        )
    )
    joined = bucketed.join(quotas, bucket_key == F.col("drawn_lot"), "left").drop(
        "drawn_lot"
    )
    return joined.withColumn(
        "quota", F.when(bucket.isNull(), sample_size).otherwise(F.col("quota"))
    ).dropna(subset="quota")


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    seed: int = 0,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Sample ``sample_size`` rows per group uniformly without replacement; smaller groups are returned in full.

    For a given seed, the sample depends only on row values, so row order, partitioning and task retries do not
    affect it. Large groups are first reduced by :func:`prefilter_sample_candidates`, which preserves the
    sampling distribution. Pass ``counts`` to reuse a precomputed ``count`` per group.
    """
    candidates = prefilter_sample_candidates(
        df,
        keys,
        sample_size,
        seed,
        df.groupBy(*keys).count() if counts is None else counts,
    )
    return (
        _sample_by_random_rank(candidates, [*keys, "lot"], sample_size, seed)
        .filter(F.col("place") <= F.col("quota"))
        .select(*df.columns)
    )

"""Bootstrap confidence intervals for each site's hourly mean solar score."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.functions.stats import clamp, to_hundredths, mean_from_hundredths
from heliovane.operators.fitting import (
    ENTRIES_PER_SHARD,
    build_histogram_shards,
    unpack_entries,
)
from heliovane.operators.gold import filter_scored_daylight
from heliovane.schemas import SITE, extend
from heliovane.session import get_parallelism

# Small enough for the sample arrays to fit in the CPU cache.
_MAX_BUFFERED_DRAWS = 12_000
_SHARDS_PER_BATCH = 256

# Approximate cost of sampling one value's multinomial count, relative to sampling one row.
_COUNT_DRAW_COST = 16


def _compute_resampled_sums(
    centred_scores: np.ndarray,
    weights: np.ndarray,
    n_draws: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """For each resample, sum ``n_draws`` centred scores sampled with replacement from one histogram shard.

    Sampling individual rows and sampling multinomial counts give the same distribution, so the cheaper method is used.
    """
    n_rows = int(weights.sum())
    sample_by_row = n_rows <= _COUNT_DRAW_COST * centred_scores.size
    population = np.repeat(centred_scores, weights) if sample_by_row else centred_scores

    def sample_sums(counts: np.ndarray) -> np.ndarray:
        if not sample_by_row:
            return (rng.multinomial(counts, weights / n_rows) * population).sum(axis=1)
        samples = population[rng.integers(n_rows, size=counts.sum() + 1)]
        samples[-1] = 0
        return np.add.reduceat(samples, np.cumsum(counts) - counts) * (counts > 0)

    chunk_size = max(1, _MAX_BUFFERED_DRAWS // population.size)
    return np.concatenate(
        [
            sample_sums(n_draws[start : start + chunk_size])
            for start in range(0, n_draws.size, chunk_size)
        ]
    )


def _allocate_shard_draws(shard: dict, resamples: int) -> np.ndarray:
    """Return this shard's number of draws per resample. All shards in a group compute the same allocation."""
    shard_ids, sizes = zip(
        *((entry["shard"], entry["size"]) for entry in shard["layout"])
    )
    rng = np.random.default_rng(shard["seed"] % 2**64)
    return rng.multinomial(sum(sizes), np.divide(sizes, sum(sizes)), resamples)[
        :, shard_ids.index(shard["shard"])
    ]


def _resample_batch(batch: pa.RecordBatch, resamples: int) -> pa.RecordBatch:
    entries, shard_indices = unpack_entries(batch)
    split_points = np.flatnonzero(np.diff(shard_indices)) + 1
    histograms = zip(
        np.split(entries["solar_potential"], split_points),
        np.split(entries["weight"], split_points),
    )
    shards, sums = batch.drop_columns("entries"), []
    for shard, (scores, weights) in zip(shards.to_pylist(), histograms):
        rng = np.random.default_rng([shard["seed"] % 2**64, shard["shard"] + 1])
        sums.append(
            _compute_resampled_sums(
                scores - shard["mean_solar"],
                weights,
                _allocate_shard_draws(shard, resamples),
                rng,
            )
        )
    return shards.append_column("sums", pa.array(sums))


def _resample_shards(
    resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SHARDS_PER_BATCH):
            yield _resample_batch(batch.slice(start, _SHARDS_PER_BATCH), resamples)


def hourly_solar_bootstrap_band(
    gold: DataFrame,
    resamples: int = 1_000,
    seed: int = 0,
    scoring: ScoringConfig = DEFAULT_SCORING,
    shard_entries: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Compute the 2.5th and 97.5th bootstrap percentiles of the mean solar score for each site and hour.

    Groups are resampled from their histograms and seeded by their keys, so results are reproducible.
    A multinomial allocates draws across the histogram's shards, so each resample is exactly the size of its group.
    """
    keys = [SITE, "obs_hour"]
    score = F.col("solar_potential")
    summaries = {
        "n_scores": F.sum("weight"),
        "mean_solar": mean_from_hundredths(
            F.sum(to_hundredths(score) * F.col("weight")), F.sum("weight")
        ),
        "lowest": F.min(score),
        "highest": F.max(score),
    }
    shards = build_histogram_shards(
        filter_scored_daylight(gold, scoring),
        keys,
        ["solar_potential"],
        summaries,
        shard_entries,
    )
    shard_size = F.aggregate(
        F.col("entries.weight"), F.lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    layout = F.sort_array(
        F.collect_list(F.struct("shard", shard_size.alias("size")))
    ).alias("layout")
    shards = shards.join(shards.groupBy(*keys).agg(layout), keys).withColumn(
        "seed", F.xxhash64(F.lit(seed), *keys)
    )
    shards = shards.repartition(get_parallelism(gold.sparkSession), *keys, "shard")
    resampled = shards.mapInArrow(
        partial(_resample_shards, resamples),
        extend(shards.drop("entries").schema, sums=ArrayType(DoubleType())),
    )

    ordered_shard_sums = F.sort_array(F.collect_list(F.struct("shard", "sums")))["sums"]
    resample_totals = F.aggregate(
        ordered_shard_sums,
        F.array_repeat(F.lit(0.0), resamples),
        lambda acc, sums: F.zip_with(acc, sums, lambda a, b: a + b),
    )
    groups = resampled.groupBy(*keys, *summaries).agg(
        F.sort_array(resample_totals).alias("sums")
    )

    tail_index = round(0.025 * (resamples - 1))
    band = {}
    for name, index in {
        "band_low": tail_index,
        "band_high": resamples - 1 - tail_index,
    }.items():
        mean = F.col("mean_solar") + F.col("sums")[index] / F.col("n_scores")
        band[name] = F.when(
            F.col("n_scores") > 1, clamp(mean, F.col("lowest"), F.col("highest"))
        )
    return groups.withColumns(band).select(*keys, "n_scores", "mean_solar", *band)

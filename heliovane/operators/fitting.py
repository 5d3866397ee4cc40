"""Iterative per-group model fitting that scales with both the number and the size of the groups.

Rows are first aggregated into a histogram per group, split into shards of bounded size. An estimator
sees the data only through sums and maxima, so it runs unchanged in two modes: single-shard groups
iterate within one task, and multi-shard groups iterate as Spark jobs that aggregate across shards.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from heliovane.operators.cleaning import drop_incomplete
from heliovane.operators.joins import attach
from heliovane.schemas import extend
from heliovane.session import estimate_task_count
from heliovane.sources.scratch import materialize

ENTRIES_PER_SHARD = 100_000

Arrays = dict[str, np.ndarray]


class Estimator(ABC):
    """An iterative estimator over sums, vectorized across groups: each array has one element per group or entry."""

    sums: tuple[str, ...]
    """Names of the :meth:`terms` arrays that are aggregated per group by sum."""

    maxima: tuple[str, ...] = ()
    """Names of the :meth:`terms` arrays that are aggregated per group by maximum."""

    @abstractmethod
    def start(self) -> dict[str, Column]:
        """Return a group's initial state as aggregate expressions over its histogram."""

    @abstractmethod
    def terms(self, entries: Arrays, state: Arrays) -> Arrays:
        """Compute each histogram entry's contribution to each aggregate, given its ``weight`` and its group's state."""

    @abstractmethod
    def step(self, state: Arrays, sums: Arrays) -> tuple[Arrays, np.ndarray]:
        """Run one iteration and return the state updates and a mask of the finished groups."""


def build_histogram_shards(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    summaries: Mapping[str, Column],
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Build each group's histogram of ``value_cols`` as sorted arrays of up to about ``entries_per_shard`` entries.

    Returns the keys, ``shard``, ``n_shards``, the group's ``summaries`` over its histogram, and ``entries``
    (distinct values with their count as ``weight``). Rows with a null key or value are dropped. The task count
    scales with the row count. Each task that scans ``df`` holds its distinct values in memory, so a large table
    should be read with small input splits.
    """
    complete = drop_incomplete(df, [*keys, *value_cols])
    histogram = complete.groupBy(*keys, *value_cols).agg(F.count("*").alias("weight"))
    # Counting via the weight column keeps the plan identical for both uses of the histogram, so they share one scan.
    groups = histogram.groupBy(*keys).agg(
        F.ceil(F.count_if(F.col("weight") > 0) / entries_per_shard).alias("n_shards"),
        *(summary.alias(name) for name, summary in summaries.items()),
    )
    return (
        attach(histogram, groups, keys)
        .withColumn("shard", F.pmod(F.xxhash64(*value_cols), "n_shards"))
        .repartition(estimate_task_count(complete), *keys, "shard")
        .groupBy(*keys, "shard")
        .agg(
            *(F.first(name).alias(name) for name in ("n_shards", *summaries)),
            F.sort_array(F.collect_list(F.struct(*value_cols, "weight"))).alias(
                "entries"
            ),
        )
    )


def unpack_entries(shards: pa.RecordBatch) -> tuple[Arrays, np.ndarray]:
    """Return the flattened entries of all shards and the row index of each entry's shard."""
    entry_lists = shards["entries"]
    flat = entry_lists.flatten()
    entries = {
        field.name: pc.struct_field(flat, field.name).to_numpy(zero_copy_only=False)
        for field in flat.type
    }
    return entries, np.repeat(
        np.arange(len(entry_lists)), pc.list_value_length(entry_lists).to_numpy()
    )


def _to_numpy_arrays(batch: pa.RecordBatch, names: Sequence[str]) -> Arrays:
    return {
        name: batch[name].to_numpy(zero_copy_only=False, writable=True)
        for name in names
    }


def _index_arrays(arrays: Arrays, selection: np.ndarray) -> Arrays:
    return {name: array[selection] for name, array in arrays.items()}


def _with_batch_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def _sum_terms(
    estimator: Estimator,
    entries: Arrays,
    shard_index: np.ndarray,
    state: Arrays,
    n_shards: int,
) -> Arrays:
    terms = estimator.terms(entries, _index_arrays(state, shard_index))
    sums = {
        name: np.bincount(shard_index, terms[name], n_shards) for name in estimator.sums
    }
    for name in estimator.maxima:
        sums[name] = np.full(n_shards, -np.inf)
        np.maximum.at(sums[name], shard_index, terms[name])
    return sums


def _fit_single_shard_groups(
    estimator: Estimator, state_names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit single-shard groups to completion and pass multi-shard groups through unchanged."""
    for batch in batches:
        is_single_shard = batch["n_shards"].to_numpy() == 1
        state = _to_numpy_arrays(batch, state_names)
        entries, shard_index = unpack_entries(batch)
        active = is_single_shard.copy()
        while active.any():
            entry_mask = active[shard_index]
            entries = _index_arrays(entries, entry_mask)
            shard_index = shard_index[entry_mask]
            sums = _sum_terms(estimator, entries, shard_index, state, len(batch))
            updates, finished = estimator.step(
                _index_arrays(state, active), _index_arrays(sums, active)
            )
            for name, new_values in updates.items():
                state[name][active] = new_values
            active[np.flatnonzero(active)[finished]] = False
        remaining_entries = pc.if_else(
            is_single_shard, pa.scalar([], batch["entries"].type), batch["entries"]
        )
        yield _with_batch_columns(
            batch, **state, entries=remaining_entries, finished=is_single_shard
        )


def _sum_shards(
    estimator: Estimator, state_names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = _sum_terms(
            estimator,
            *unpack_entries(batch),
            _to_numpy_arrays(batch, state_names),
            len(batch),
        )
        yield _with_batch_columns(batch.drop_columns("entries"), **sums)


def _step_groups(
    estimator: Estimator, state_names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = _to_numpy_arrays(batch, estimator.sums + estimator.maxima)
        updates, finished = estimator.step(_to_numpy_arrays(batch, state_names), sums)
        yield _with_batch_columns(batch, **updates, finished=finished)


def _step_across_shards(
    states: DataFrame, shards: DataFrame, keys: Sequence[str], estimator: Estimator
) -> DataFrame:
    """Run one iteration for groups whose shards span multiple tasks."""
    state_names = [name for name in states.columns if name not in (*keys, "finished")]
    schema_with_sums = extend(
        states.schema, **dict.fromkeys(estimator.sums + estimator.maxima, DoubleType())
    )
    updated = (
        shards.join(states, list(keys))
        .select(*states.columns, "entries")
        .mapInArrow(partial(_sum_shards, estimator, state_names), schema_with_sums)
        .groupBy(*keys)
        .agg(
            *(F.first(name).alias(name) for name in (*state_names, "finished")),
            *(F.sum(name).alias(name) for name in estimator.sums),
            *(F.max(name).alias(name) for name in estimator.maxima),
        )
        .mapInArrow(partial(_step_groups, estimator, state_names), schema_with_sums)
    )
    return materialize(updated.select(*states.columns), "estimates")


def fit_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    estimator: Estimator,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Run ``estimator`` to completion on all rows of each group and return the keys and the final state."""
    initial_state = {
        name: expr.cast("double") for name, expr in estimator.start().items()
    }
    shards = build_histogram_shards(
        df, keys, value_cols, initial_state, entries_per_shard
    ).withColumn("finished", F.lit(False))
    shards = materialize(
        shards.mapInArrow(
            partial(_fit_single_shard_groups, estimator, [*initial_state]),
            shards.schema,
        ),
        "fits",
    )

    finished = F.col("finished")
    states = shards.filter(finished).select(*keys, *initial_state, finished)
    pending_shards = shards.filter(~finished)
    if pending_shards.isEmpty():
        return states.drop("finished")

    active_states = pending_shards.select(*states.columns).dropDuplicates(list(keys))
    while not active_states.isEmpty():
        updated = _step_across_shards(
            active_states, pending_shards.select(*keys, "entries"), keys, estimator
        )
        states = states.union(updated.filter(finished))
        active_states = updated.filter(~finished)
    return states.drop("finished")

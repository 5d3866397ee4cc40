"""Language-model scoring with stupid backoff (Brants et al., 2007), implemented with joins.

For each order, documents are exploded into n-grams, which are aggregated into a count table and joined
with it. Both sides are partitioned by the n-gram's 64-bit hash. The counts are then joined back to the
documents and the scores are summed. The model is never collected or broadcast, so it can be as large as the corpus.

One row per n-gram would shuffle many times the corpus size. Instead, documents are batched into blocks,
and each row holds all distinct n-grams for one block and hash partition. This also acts as a map-side
aggregation: a frequent n-gram is shuffled only once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import (
    arrow_schema,
    doc_id,
    map_chunks,
    materialise_to_staging,
    text_bytes,
    to_bytes_list,
)
from heliovane.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_ids,
    pack_sequences,
    concat_ranges,
    find_run_starts,
    unpack_sequences,
)
from heliovane.llm.words import WordBatch, hash_words, hash_ngrams
from heliovane.operators.joins import prepare_lookup_table
from heliovane.session import get_parallelism

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, n_words long, lengths binary, vocabulary binary, codes binary"
)
_NGRAMS_SCHEMA = "partition int, block long, keys binary, counts binary"
_COUNT_TABLE_SCHEMA = "partition int, n_blocks long, keys binary, counts binary"
_JOINED_SCHEMA = "block long, partition int, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, log10_score double, perplexity double, n_backoffs long, n_unknown long"


@dataclass(frozen=True)
class BackoffConfig:
    """Model settings: the maximum n-gram ``order`` and the ``factor`` applied at each backoff step.

    ``block_bytes`` is the text size per block, ``partition_words`` the words per hash partition, and ``blocks_per_join``
    the number of blocks joined with a partition at a time. These bound task memory and don't affect the scores.
    """

    order: int = 3
    factor: float = 0.4
    block_bytes: int = 4 << 20
    partition_words: int = 1 << 20
    blocks_per_join: int = 1 << 20

    def __post_init__(self):
        if self.order < 1 or not 0 < self.factor <= 1:
            raise ValueError(f"out of range: {self}")


def _pack_single_row(values: np.ndarray) -> pa.BinaryArray:
    return pack_sequences(values, lengths_to_offsets([values.size]))


def _build_blocks(docs: DataFrame, model: BackoffConfig) -> tuple[DataFrame, int, int]:
    """Tokenise documents into numbered blocks and return the blocks, block count and word count."""

    def encode_block(batch: pa.RecordBatch) -> tuple:
        words = WordBatch(to_bytes_list(batch["text"]))
        vocabulary, codes = words.encoded()
        doc_ids = to_list_array(batch["doc_id"], lengths_to_offsets([batch.num_rows]))
        return (
            doc_ids,
            [codes.size],
            _pack_single_row(words.counts),
            _pack_single_row(hash_words(vocabulary)),
            _pack_single_row(codes),
        )

    blocks = map_chunks(
        docs.select(doc_id(), text_bytes()),
        encode_block,
        _BLOCKS_SCHEMA,
        model.block_bytes,
    )
    blocks = materialise_to_staging(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )
    return blocks, *blocks.agg(F.count("*"), F.zeroifnull(F.sum("n_words"))).first()


class _Block:
    """A decoded row of the blocks table, with each word's hash, document index and position in the document."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.lengths = unpack_sequences(row["lengths"], np.int64)[0]
        self.hashes = unpack_sequences(row["vocabulary"], np.uint64)[0][
            unpack_sequences(row["codes"], np.int32)[0]
        ]
        self.doc = offsets_to_row_ids(lengths_to_offsets(self.lengths))
        self.place = concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word position and hash of every n-gram that doesn't cross a document boundary."""
        last_positions = np.flatnonzero(self.place >= order - 1)
        return (
            last_positions,
            hash_ngrams(self.hashes, order)[last_positions - order + 1],
        )


def _explode_ngrams(blocks: DataFrame, order: int, n_partitions: int) -> DataFrame:
    """Return the sorted distinct n-gram hashes and their counts for each block and hash partition."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            keys, counts = np.unique(_Block(row).ngrams(order)[1], return_counts=True)
            partitions = ((keys >> 32) * n_partitions >> 32).astype(np.int32)
            run_starts = find_run_starts(partitions)
            offsets = np.append(run_starts, keys.size)
            block_ids = pa.repeat(row["block"][0], run_starts.size)
            columns = [
                partitions[run_starts],
                block_ids,
                pack_sequences(keys, offsets),
                pack_sequences(counts.astype(np.int32), offsets),
            ]
            yield pa.record_batch(
                columns, names=["partition", "block", "keys", "counts"]
            )

    return blocks.drop("doc_ids").mapInArrow(explode_blocks, _NGRAMS_SCHEMA)


def _build_count_table(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted n-gram hashes, their total counts and the number of contributing blocks per hash partition."""

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        n_blocks = 0
        for batch in batches:
            keys = np.append(keys, unpack_sequences(batch["keys"], np.uint64)[0])
            counts = np.append(counts, unpack_sequences(batch["counts"], np.int32)[0])
            sort_indices = np.argsort(keys, kind="stable")
            run_starts = find_run_starts(keys[sort_indices])
            keys = keys[sort_indices[run_starts]]
            counts = np.add.reduceat(counts[sort_indices], run_starts)
            n_blocks += batch.num_rows
        packed_columns = {
            "keys": _pack_single_row(keys[counts >= min_count]),
            "counts": _pack_single_row(counts[counts >= min_count]),
        }
        yield pa.record_batch(
            {"partition": batch["partition"][:1], "n_blocks": [n_blocks]}
            | packed_columns
        )

    return ngrams.groupBy("partition").applyInArrow(
        aggregate_counts, _COUNT_TABLE_SCHEMA
    )


def _join_counts(
    ngrams: DataFrame, count_table: DataFrame, *join_keys: str
) -> DataFrame:
    """Left join on ``join_keys``, replacing each n-gram with its count from ``count_table``, or 0 if unmatched."""

    def lookup_counts(ngram_rows: pa.Table, count_rows: pa.Table) -> pa.Table:
        query_keys, offsets = unpack_sequences(ngram_rows["keys"], np.uint64)
        table_keys = np.append(
            unpack_sequences(count_rows["keys"], np.uint64)[0], ~np.uint64(0)
        )
        table_counts = np.append(unpack_sequences(count_rows["counts"], np.int64)[0], 0)
        indices = np.searchsorted(table_keys, query_keys)
        counts = pack_sequences(
            np.where(table_keys[indices] == query_keys, table_counts[indices], 0),
            offsets,
        )
        return pa.table(
            {
                "block": ngram_rows["block"],
                "partition": ngram_rows["partition"],
                "counts": counts,
            }
        )

    return (
        ngrams.groupBy(*join_keys)
        .cogroup(count_table.groupBy(*join_keys))
        .applyInArrow(lookup_counts, _JOINED_SCHEMA)
    )


def _join_counts_salted(
    ngrams: DataFrame, count_table: DataFrame, blocks_per_join: float
) -> DataFrame:
    """Run :func:`_join_counts`, salting partitions with too many blocks and replicating their counts for each salt."""
    count_table = materialise_to_staging(count_table, "counts")
    n_salts = F.ceil(F.col("n_blocks") / blocks_per_join)
    hot_partitions = prepare_lookup_table(
        count_table.filter(n_salts > 1).select("partition", n_salts.alias("n_salts"))
    )
    salted_ngrams = ngrams.join(hot_partitions, "partition", "left").withColumn(
        "salt", F.zeroifnull(F.pmod(F.hash("block"), "n_salts"))
    )
    replicated_counts = count_table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _join_counts(salted_ngrams, replicated_counts, "partition", "salt")


def _counts_by_position(
    block: _Block, order: int, ngram_counts: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, given the counts of the block's distinct n-grams."""
    last_positions, keys = block.ngrams(order)
    sort_indices = np.argsort(keys, kind="stable")
    last_positions = last_positions[sort_indices]
    keys = keys[sort_indices]
    counts = np.repeat(ngram_counts, np.diff(find_run_starts(keys), append=keys.size))
    if leave_one_out:
        in_doc_counts = np.diff(
            find_run_starts(keys, block.doc[last_positions]), append=keys.size
        )
        counts = np.maximum(counts - np.repeat(in_doc_counts, in_doc_counts), 0)
    position_counts = np.zeros(block.place.size)
    position_counts[last_positions] = counts
    return position_counts


def _score_block(
    row: pa.Table,
    joined_counts: pa.Table,
    model: BackoffConfig,
    n_corpus_words: int,
    leave_one_out: bool,
) -> list:
    """Score the documents in one block and return the output columns."""
    block = _Block(row)
    total_words = n_corpus_words - (
        block.lengths[block.doc] if leave_one_out else np.zeros(block.doc.size)
    )
    context_counts = np.maximum(total_words, 1)
    relative_freq = 1 / context_counts
    matched_order = np.zeros(block.doc.size, np.int64)
    for order in range(1, model.order + 1):
        order_rows = joined_counts.filter(
            joined_counts["order"].to_numpy() == order
        ).sort_by("partition")
        counts = _counts_by_position(
            block,
            order,
            unpack_sequences(order_rows["counts"], np.int64)[0],
            leave_one_out,
        )
        is_known = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=relative_freq, where=is_known)
        matched_order[is_known] = order
        context_counts = np.roll(counts, 1)

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.doc, values, block.lengths.size).astype(float)

    backoffs = np.minimum(block.place + 1, model.order) - matched_order
    score = sum_by_doc(np.log10(relative_freq) + backoffs * np.log10(model.factor))
    perplexity = pa.array(
        10 ** (-score / np.maximum(block.lengths, 1)), mask=block.lengths == 0
    )
    return [
        row["doc_ids"][0].values,
        block.lengths,
        score,
        perplexity,
        sum_by_doc(backoffs),
        sum_by_doc(matched_order == 0),
    ]


def score_documents(
    docs: DataFrame,
    reference: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``perplexity``, ``n_backoffs`` and ``n_unknown`` for each input row.

    A word's score is the count of the longest known n-gram ending at it divided by the count of that n-gram's
    context, multiplied by ``factor`` once per backoff. An unknown word backs off once more and gets a count
    of 1. N-grams don't cross document boundaries, and leading words aren't penalised for their shorter
    context. ``log10_score`` is summed over the full text, and ``perplexity`` is ``10 ** (-log10_score / n_words)``.

    Counts come from all of ``reference``. If it is omitted, they come from all other rows of ``docs`` (leave-one-out),
    because a document scored against its own n-grams would never back off. Each row is a separate document, so
    duplicate rows contribute to each other's counts. A text with no words has score 0 and null perplexity.
    """
    leave_one_out = reference is None
    blocks, n_blocks, n_words = _build_blocks(docs, model)
    corpus_blocks, n_corpus_blocks, n_corpus_words = (
        (blocks, n_blocks, n_words)
        if leave_one_out
        else _build_blocks(reference, model)
    )
    n_partitions = max(
        get_parallelism(docs.sparkSession),
        max(n_words, n_corpus_words) // model.partition_words,
    )
    # An n-gram that occurs once always has a leave-one-out count of 0, so it can be pruned from the count table.
    min_count = 2 if leave_one_out else 1

    counts_by_order = []
    for order in range(model.order, 0, -1):
        ngrams = _explode_ngrams(blocks, order, n_partitions)
        count_table = _build_count_table(
            _explode_ngrams(corpus_blocks, order, n_partitions), min_count
        )
        if n_blocks <= model.blocks_per_join:
            joined_counts = _join_counts(ngrams, count_table, "partition")
        else:
            joined_counts = _join_counts_salted(
                ngrams,
                count_table,
                model.blocks_per_join * max(n_corpus_blocks, 1) / n_blocks,
            )
        counts_by_order.append(
            materialise_to_staging(joined_counts, f"joined-{order}").withColumn(
                "order", F.lit(order)
            )
        )

    output_schema = arrow_schema(_SCORES_SCHEMA)

    def score_group(row: pa.Table, counts: pa.Table) -> pa.Table:
        return pa.table(
            _score_block(row, counts, model, n_corpus_words, leave_one_out),
            schema=output_schema,
        )

    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, counts_by_order).groupBy("block"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )

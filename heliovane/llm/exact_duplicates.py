"""Exact deduplication: find duplicate fingerprints with counting quotient filters, then compare only those texts."""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.llm.frames import (
    doc_key,
    doc_id_from_key,
    materialise_to_staging,
    whole_text,
)
from heliovane.llm.quotient_filter import CountingQuotientFilter
from heliovane.llm.ragged import find_run_starts
from heliovane.operators.joins import prepare_lookup_table, attach
from heliovane.session import get_parallelism

_BATCHES_PER_FILTER = 200

# Matches whitespace runs except a single space, where the replacement would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def _normalise_text() -> Column:
    return F.regexp_replace(whole_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, fingerprint_bits: int, n_shards: int
) -> DataFrame:
    """Return the fingerprints that occur more than once.

    Each partition builds one filter per fingerprint shard, and one task per shard merges those
    filters incrementally. A duplicated text uses two filter slots regardless of the number of copies.
    """

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := [
            batch["fingerprint"].to_numpy()
            for batch in islice(batches, _BATCHES_PER_FILTER)
        ]:
            values = np.concatenate(buffered)
            values = values[np.argsort(values % n_shards)]
            shard_starts = find_run_starts(values % n_shards)
            shards = (
                values[start:end]
                for start, end in pairwise([*shard_starts, values.size])
            )
            filters = pa.array(
                [
                    CountingQuotientFilter.of(shard, fingerprint_bits).to_bytes()
                    for shard in shards
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "shard": (values[shard_starts] % n_shards).astype(np.int32),
                    "filter": filters,
                }
            )

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = CountingQuotientFilter.of(np.empty(0, np.int64), fingerprint_bits)
        for batch in batches:
            batch_filters = map(
                CountingQuotientFilter.from_bytes, batch["filter"].to_pylist()
            )
            merged = CountingQuotientFilter.merged(
                [merged, *batch_filters], fingerprint_bits
            )
        values, counts = merged.items()
        yield pa.record_batch({"fingerprint": values[counts > 1]})

    filters = fingerprints.mapInArrow(build_filters, "shard int, filter binary")
    return filters.repartitionById(n_shards, "shard").mapInArrow(
        merge_filters, "fingerprint long"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact ``bytes``. Duplicates are counted map-side, and Spark splits the skewed join."""
    groups = candidates.groupBy("bytes").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined = (
        attach(candidates, groups, ["bytes"])
        .withColumn("text_sha256", F.sha2("bytes", 256))
        .drop("bytes")
    )
    is_first_copy = (
        F.row_number().over(
            Window.partitionBy("doc_id", "text_sha256").orderBy("keep_id")
        )
        == 1
    )
    return joined.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & is_first_copy
    )


def exact_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int = 56, rows_per_shard: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Full texts are compared byte for byte after collapsing each ASCII whitespace run to one space, and the digest
    uses this normalised form. Null text is treated as empty. ``keep_id`` is the group's smallest ``doc_id``, or null
    if all its ids are null. Exactly one row per group is marked ``kept``, even if the input has identical rows.

    Lowering ``fingerprint_bits`` shrinks the filters but produces more candidates to verify.
    ``rows_per_shard`` controls the size of each merged filter. Neither affects the result.
    """
    if not 1 <= fingerprint_bits <= 63:
        raise ValueError("fingerprint_bits must be from 1 to 63")
    keyed_docs = docs.select(doc_key().alias("doc"), "text")
    doc_id = doc_id_from_key(F.col("doc"))
    digests = materialise_to_staging(
        keyed_docs.select("doc", F.sha2(_normalise_text(), 256).alias("text_sha256")),
        "digests",
    )
    fingerprint = F.shiftrightunsigned(
        F.xxhash64("text_sha256"), 64 - fingerprint_bits
    ).alias("fingerprint")
    n_shards = max(
        get_parallelism(docs.sparkSession), digests.count() // rows_per_shard
    )
    duplicate_fingerprints = _find_duplicate_fingerprints(
        digests.select(fingerprint), fingerprint_bits, n_shards
    )
    candidates = (
        digests.select("doc", fingerprint)
        .join(duplicate_fingerprints, "fingerprint", "left_semi")
        .select("doc")
    )
    candidates = prepare_lookup_table(materialise_to_staging(candidates, "suspects"))

    unique_docs = digests.join(candidates, "doc", "left_anti").select(
        doc_id.alias("doc_id"),
        doc_id.alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    candidate_texts = keyed_docs.join(candidates, "doc", "left_semi").select(
        doc_id.alias("doc_id"), _normalise_text().alias("bytes")
    )
    return unique_docs.unionByName(
        _verify_candidates(materialise_to_staging(candidate_texts, "suspect-texts"))
    )

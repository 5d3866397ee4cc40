"""Span-level corpus deduplication by hashing sliding windows of sentences."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import (
    DOC_KEY_TYPE,
    doc_id,
    doc_key,
    map_chunks,
    materialise_to_staging,
    text_bytes,
    to_bytes_list,
)
from heliovane.llm.ragged import lengths_to_offsets, concat_ranges, find_run_starts
from heliovane.llm.words import WordBatch, hash_words, hash_ngrams
from heliovane.operators.joins import attach

_HASHED_SPANS_SCHEMA = f"high long, low long, doc {DOC_KEY_TYPE}, start int, end int"
_CLEANED_SCHEMA = "doc_id long, text string, changed boolean, n_chars_removed long, removed array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class SpanConfig:
    """Thresholds at which a run of consecutive sentences qualifies for deduplication.

    A run needs at least ``sentences`` sentences and ``min_words`` words, so short sentences that repeat
    by chance are kept. A run of at least ``long_words`` words qualifies regardless of its sentence count.

    If a window of more than ``long_words + slack_words`` words contains no complete run, an n-gram of
    ``long_words`` words is used as a fallback. This detects long duplicates even in unpunctuated text.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 30
    slack_words: int = 20

    def __post_init__(self):
        if (
            min(self.sentences, self.min_words, self.long_words) < 1
            or self.slack_words < 0
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def window_words(self) -> int:
        """Window size, in words, guaranteed to contain a qualifying run or a fallback n-gram."""
        return self.long_words + self.slack_words + 1


def _byte_mask(raw: bytes, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        raw.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )


def _find_sentence_starts(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and byte offsets of sentence starts, each with an end-of-batch sentinel."""
    is_whitespace = _byte_mask(words.raw, b" \t\n\v\f\r")
    whitespace_ends = np.append(
        np.flatnonzero(np.diff(is_whitespace, prepend=True) & ~is_whitespace),
        is_whitespace.size,
    )
    terminators = np.append(-1, np.flatnonzero(_byte_mask(words.raw, b".!?\n")))
    start_bytes = whitespace_ends[
        np.searchsorted(whitespace_ends, terminators, side="right")
    ]
    start_words = np.searchsorted(words.starts, start_bytes)
    is_boundary = start_words == np.searchsorted(words.starts, terminators)
    start_words = start_words[is_boundary]
    start_bytes = start_bytes[is_boundary]
    is_last = np.append(start_words[:-1] != start_words[1:], True)
    return start_words[is_last], start_bytes[is_last]


def _find_run_ends(sentence_starts: np.ndarray, config: SpanConfig) -> np.ndarray:
    """Return the end of the shortest qualifying run from each sentence, or an out-of-range index if none exists."""
    min_ends, long_ends = (
        np.searchsorted(sentence_starts, sentence_starts + n_words)
        for n_words in (config.min_words, config.long_words)
    )
    return np.minimum(
        np.maximum(np.arange(sentence_starts.size) + config.sentences, min_ends),
        long_ends,
    )


def _find_shortest_runs(
    sentence_starts: np.ndarray, run_ends: np.ndarray, config: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end sentence indices of the shortest qualifying runs starting or ending at each sentence.

    Any longer qualifying run is fully covered by the returned runs it contains.
    """
    indices = np.arange(sentence_starts.size)

    def find_latest_starts(n_words: int) -> np.ndarray:
        return (
            np.searchsorted(sentence_starts, sentence_starts - n_words, side="right")
            - 1
        )

    run_starts = np.maximum(
        np.minimum(indices - config.sentences, find_latest_starts(config.min_words)),
        find_latest_starts(config.long_words),
    )
    forward_mask = run_ends < indices.size
    backward_mask = (run_starts >= 0) & (run_ends[np.maximum(run_starts, 0)] != indices)
    return np.concatenate(
        [indices[forward_mask], run_starts[backward_mask]]
    ), np.concatenate([run_ends[forward_mask], indices[backward_mask]])


def _find_windows_without_run(
    words: WordBatch,
    sentence_starts: np.ndarray,
    run_ends: np.ndarray,
    config: SpanConfig,
) -> np.ndarray:
    """Return the start word index of each window within a text that has no run between its first and last words."""
    starts = sentence_starts[:-1]
    next_starts = sentence_starts[1:]
    end_limits = np.minimum(
        sentence_starts.take(run_ends[1:], mode="clip"),
        words.bounds[words.text_of(starts) + 1],
    )
    return concat_ranges(
        starts,
        np.maximum(
            np.minimum(next_starts, end_limits - config.window_words + 1) - starts, 0
        ),
    )


def _winnow_windows(
    words: WordBatch, window_starts: np.ndarray, config: SpanConfig
) -> np.ndarray:
    """Return the start of each window's minimum-hash n-gram (winnowing; Schleimer, Wilkerson and Aiken, 2003).

    Identical windows select the same ``long_words`` words, and overlapping windows usually the same position.
    In periodic text, where the same n-gram is selected at successive offsets, two are kept per ``long_words`` words.
    """
    new_word_counts = np.minimum(
        np.diff(window_starts, append=words.starts.size), config.window_words
    )
    positions = concat_ranges(window_starts, new_word_counts)
    window_offsets = lengths_to_offsets(new_word_counts)[:-1]
    vocabulary, codes = words.encoded(positions)
    hashes = hash_ngrams(hash_words(vocabulary)[codes], config.long_words)
    min_indices = window_offsets
    for shift in range(1, config.window_words - config.long_words + 1):
        min_indices = np.where(
            hashes[window_offsets + shift] < hashes[min_indices],
            window_offsets + shift,
            min_indices,
        )

    ngram_starts = positions[min_indices]
    group_starts = find_run_starts(hashes[min_indices], words.text_of(ngram_starts))
    group_origins = np.repeat(
        ngram_starts[group_starts], np.diff(group_starts, append=ngram_starts.size)
    )
    return ngram_starts[
        find_run_starts(
            group_origins, 2 * (ngram_starts - group_origins) // config.long_words
        )
    ]


def _hash_spans(rows: pa.RecordBatch, config: SpanConfig) -> tuple:
    """Return the two hash halves, document key and in-document byte range of each run and fallback n-gram."""
    words = WordBatch(to_bytes_list(rows["text"]))
    sentence_starts, sentence_byte_offsets = _find_sentence_starts(words)
    run_ends = _find_run_ends(sentence_starts, config)
    runs = np.array(_find_shortest_runs(sentence_starts, run_ends, config))
    runs = runs[
        :,
        sentence_starts[runs[1]]
        <= words.bounds[words.text_of(sentence_starts[runs[0]]) + 1],
    ]
    ngram_starts = _winnow_windows(
        words,
        _find_windows_without_run(words, sentence_starts, run_ends, config),
        config,
    )
    ngram_ranges = np.array([ngram_starts, ngram_starts + config.long_words])

    # Hash fallback n-grams without their trailing space so they never match a sentence run.
    span_bounds = np.hstack(
        [words.offsets[sentence_starts[runs]], words.offsets[ngram_ranges] - [[0], [1]]]
    )
    span_texts = (
        words.normalised[start:end] for start, end in zip(*span_bounds.tolist())
    )
    high, low = (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, span_texts)), np.int64)
        .reshape(-1, 2)
        .T
    )

    text_indices = words.text_of(
        np.concatenate([sentence_starts[runs[0]], ngram_starts])
    )
    starts, ends = np.hstack(
        [
            sentence_byte_offsets[runs],
            np.append(words.starts, len(words.raw))[ngram_ranges],
        ]
    )
    text_starts = words.text_starts[text_indices]
    text_ends = words.text_starts[text_indices + 1] - 1
    return (
        high,
        low,
        rows["doc"].take(text_indices),
        starts - text_starts,
        np.minimum(ends, text_ends) - text_starts,
    )


def _remove_byte_ranges(
    text: bytes, cuts: list[dict] | None
) -> tuple[str, list[tuple[int, int]]]:
    """Merge and remove sorted byte ranges, returning the remaining text and the removed character ranges."""
    merged_ranges: list[list[int]] = []
    for byte_range in cuts or ():
        if merged_ranges and byte_range["start"] <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], byte_range["end"])
        else:
            merged_ranges.append([byte_range["start"], byte_range["end"]])
    kept_segments = []
    removed_ranges = []
    byte_offset = 0
    char_offset = 0
    for start, end in merged_ranges:
        kept_segments.append(text[byte_offset:start].decode(errors="replace"))
        char_start = char_offset + len(kept_segments[-1])
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode(errors="replace"))
        removed_ranges.append((char_start, char_offset))
    return (
        "".join(kept_segments) + text[byte_offset:].decode(errors="replace"),
        removed_ranges,
    )


def _apply_removals(rows: pa.RecordBatch) -> tuple:
    texts, removed_ranges = zip(
        *map(_remove_byte_ranges, to_bytes_list(rows["text"]), rows["cuts"].to_pylist())
    )
    n_chars_removed = np.array(
        [sum(end - start for start, end in ranges) for ranges in removed_ranges]
    )
    return rows["doc_id"], texts, n_chars_removed > 0, n_chars_removed, removed_ranges


def remove_repeated_spans(
    docs_df: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence in a span that duplicates a previous span in the same or an earlier document.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``changed``, ``n_chars_removed`` and
    ``removed``, which holds zero-based, half-open character ranges into the original text.

    A sentence ends at a newline, or at ``.``, ``!`` or ``?`` with whitespace before the next word, and
    includes that whitespace. Spans are compared by their words, ignoring case and punctuation.
    Occurrences are ordered by ``doc_id``, then by position. Different texts that share an id are
    ordered by hash; rows with the same id and text are treated as one document and get the same
    result. Null text becomes an empty string, and text too short for a span is unchanged.

    A sequence of :attr:`SpanConfig.window_words` words that occurs in an earlier document with the same
    sentence boundaries is never left intact. For a duplicate fallback n-gram, only its own words are
    removed, not the rest of the sentence.

    Skewed spans (e.g. in a third of the corpus) are pre-aggregated before the shuffle, and Spark splits the skewed join.
    """
    keyed_df = docs_df.select(doc_key().alias("doc"), doc_id(), text_bytes())
    hashed_df = materialise_to_staging(
        map_chunks(
            keyed_df.drop("doc_id"),
            lambda rows: _hash_spans(rows, config),
            _HASHED_SPANS_SCHEMA,
        ),
        "spans",
    )

    # Half of the hash is enough to prefilter the many spans that occur only once.
    repeated_hashes_df = (
        hashed_df.groupBy("high").count().filter(F.col("count") > 1).select("high")
    )
    candidates_df = materialise_to_staging(
        attach(hashed_df, repeated_hashes_df, ["high"], "left_semi"), "repeated-spans"
    )
    occurrence = F.struct("doc", "start", "end")
    first_occurrences_df = candidates_df.groupBy("high", "low").agg(
        F.min(occurrence).alias("first")
    )
    duplicates_df = attach(candidates_df, first_occurrences_df, ["high", "low"]).filter(
        occurrence != F.col("first")
    )
    removals_df = duplicates_df.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")
    )
    return map_chunks(
        keyed_df.join(materialise_to_staging(removals_df, "cuts"), "doc", "left").drop(
            "doc"
        ),
        _apply_removals,
        _CLEANED_SCHEMA,
    )

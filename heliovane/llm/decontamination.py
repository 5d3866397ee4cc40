"""Benchmark contamination detection using an Aho-Corasick automaton over the benchmark items' normalised words."""

import string
from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import (
    apply_text_udf,
    materialise_to_staging,
    unique_column_name,
    whole_text,
)
from heliovane.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges
from heliovane.llm.words import WordBatch

_PASSAGE_FIELDS = ("first_word", "end_word", "item_id", "start", "end")
_PASSAGES_TYPE = (
    "array<struct<first_word:long,end_word:long,item_id:string,start:long,end:long>>"
)
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _extract_windows(
    benchmark: DataFrame, text_columns: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with each window's words joined by single spaces."""
    texts = F.explode(F.array(*map(whole_text, text_columns)))
    items = benchmark.select(
        whole_text("item_id").alias("item_id"), texts.alias("text")
    )
    words = F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )
    items = items.select("item_id", words.alias("words")).filter(F.size("words") > 0)
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        window_starts,
        lambda start: F.array_join(F.slice("words", start, window_words), " "),
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _build_automaton(windows: DataFrame) -> dict:
    """Build an automaton over ``windows``, with each window's length and items. The caller must bound the input size.

    Patterns are UTF-8 decoded as Latin-1, so positions are byte offsets. They are space-padded to match whole words only.
    """
    table = (
        windows.groupBy("window")
        .agg(F.collect_list("item_id").alias("items"))
        .toArrow()
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    patterns = table["window"].to_pylist()
    for window_idx, window in enumerate(patterns):
        automaton.add_word(f" {window} ".encode().decode("latin-1"), window_idx)
    automaton.make_automaton()
    items = table["items"].combine_chunks()
    item_ids, item_numbers = np.unique(
        items.flatten().to_numpy(zero_copy_only=False), return_inverse=True
    )
    return {
        "automaton": automaton,
        "lengths": np.array([window.count(" ") + 1 for window in patterns], np.int64),
        "item_bounds": lengths_to_offsets(items.value_lengths().to_numpy()),
        "item_numbers": item_numbers,
        "item_ids": item_ids,
    }


def _find_occurrences(words: WordBatch, index: dict) -> tuple[np.ndarray, ...]:
    """Return the text, item, first word and end word indices of every window match, sorted in that order."""
    matches = (
        index["automaton"].iter(" " + words.normalised.decode("latin-1"))
        if index["lengths"].size
        else ()
    )
    last_byte, window_idx = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    end_word = np.searchsorted(words.offsets, last_byte)
    first_word = end_word - index["lengths"][window_idx]
    text_idx = words.text_of(first_word)
    within_one_text = end_word <= words.bounds[text_idx + 1]
    n_items = np.diff(index["item_bounds"])[window_idx] * within_one_text
    item_idx = index["item_numbers"][
        concat_ranges(index["item_bounds"][window_idx], n_items)
    ]
    text_idx, first_word, end_word = (
        np.repeat(column, n_items) for column in (text_idx, first_word, end_word)
    )
    sort_indices = np.lexsort((first_word, item_idx, text_idx))
    return (
        text_idx[sort_indices],
        item_idx[sort_indices],
        first_word[sort_indices],
        end_word[sort_indices],
    )


def _scan_texts(texts: list[bytes], index: dict) -> tuple:
    """Return each text's word count and passages, merging overlapping or adjacent matches of the same item."""
    words = WordBatch(texts)
    text_idx, item_idx, first_word, end_word = _find_occurrences(words, index)
    is_start = np.ones(text_idx.size, bool)
    is_start[1:] = (np.diff(text_idx) != 0) | (np.diff(item_idx) != 0)
    group_offsets = np.cumsum(is_start) * (words.starts.size + 1)
    is_start[1:] |= (first_word + group_offsets)[1:] > np.maximum.accumulate(
        end_word + group_offsets
    )[:-1]
    text_idx, item_idx, first_word, end_word = (
        text_idx[is_start],
        item_idx[is_start],
        first_word[is_start],
        np.maximum.reduceat(end_word, np.flatnonzero(is_start)),
    )

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.raw, np.uint8) >> 6 == 0b10
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        text_starts = words.text_starts[text_idx]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, text_starts)
            )
        )

    fields = [
        first_word - words.bounds[text_idx],
        end_word - words.bounds[text_idx],
        pa.array(index["item_ids"][item_idx], pa.string()),
        to_char_offsets(words.starts[first_word]),
        to_char_offsets(words.ends[end_word - 1]),
    ]
    passages = pa.StructArray.from_arrays(fields, _PASSAGE_FIELDS)
    return words.counts, to_list_array(
        passages, lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )


def _build_scan_column(windows: DataFrame) -> Column:
    broadcast_index = windows.sparkSession.sparkContext.broadcast(
        _build_automaton(windows)
    )
    return apply_text_udf(
        lambda texts: _scan_texts(texts, broadcast_index.value),
        f"n_words long, passages {_PASSAGES_TYPE}",
    )


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. ``passages`` must be sorted by first word."""

    def make_state(n_covered: Column, max_end: Column) -> Column:
        return F.struct(
            n_covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reach"], passage["end_word"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], passage["first_word"]),
            max_end,
        )

    return F.aggregate(passages, make_state(F.lit(0), F.lit(0)), merge_passage)[
        "covered"
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Scan each row's full text for benchmark matches and add ``n_words``, ``passages``, ``n_hit`` and ``item_ids``.

    ``text_columns`` are the benchmark columns to match, such as a question and an answer. A window is
    ``window_words`` consecutive words from one column, or the whole value if it is shorter and has at least one word.
    Matching ignores ASCII case and word separators. A passage is a span covered by windows from one item.
    It holds the ``item_id``, the word range ``first_word`` to ``end_word``, and the character range ``start``
    to ``end`` in the original text. Ranges are zero-based and end-exclusive. ``n_hit`` counts the words covered
    by any passage, and ``item_ids`` lists the distinct matched items, sorted as strings.

    Null text has no words. Benchmark rows with the same ``item_id`` form one item, and a null ``item_id`` is
    treated as the empty string. Duplicate documents get the same result.

    Documents are not shuffled: the automaton is broadcast and each text is scanned once. An automaton is about
    50 times the size of its windows, so when they exceed ``automaton_bytes`` they are sharded across several
    automata, with one scan each. Passages aren't merged across shards, but the matched words and items are the same.
    """
    if window_words < 1 or not text_columns:
        raise ValueError("a window needs a word and a field")
    windows = materialise_to_staging(
        _extract_windows(benchmark, text_columns, window_words), "windows"
    )
    total_bytes = (
        windows.agg(
            F.sum(F.octet_length("window") + F.octet_length("item_id"))
        ).first()[0]
        or 0
    )
    n_automata = total_bytes // automaton_bytes + 1

    temp_column = unique_column_name(docs, "scan")
    scan_result = F.col(temp_column)
    passages = F.col("passages")
    scanned = docs.withColumns(
        {"n_words": F.lit(0), "passages": F.array().cast(_PASSAGES_TYPE)}
    )
    for shard in range(n_automata):
        scan_expr = _build_scan_column(
            windows.filter(F.pmod(F.xxhash64("window"), F.lit(n_automata)) == shard)
        )
        scanned = (
            materialise_to_staging(scanned, "scanned") if shard else scanned
        ).withColumn(temp_column, scan_expr)
        updated_columns = {
            "n_words": scan_result["n_words"],
            "passages": F.sort_array(F.concat(passages, scan_result["passages"])),
        }
        scanned = scanned.withColumns(updated_columns).drop(temp_column)
    item_ids = F.sort_array(F.array_distinct(passages["item_id"]))
    return scanned.withColumns(
        {"n_hit": _count_covered_words(passages), "item_ids": item_ids}
    )

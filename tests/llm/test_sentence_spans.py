"""Tests for span deduplication against a brute-force search of all sentence runs and word windows."""

import random
import re
from itertools import accumulate, combinations

import pyarrow as pa
import pytest

from heliovane.llm.sentence_spans import SpanConfig, remove_repeated_spans
from heliovane.llm.words import hash_words, hash_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_text,
    generate_sentence,
    words_of,
)
from tests.support import assert_rows_equal


def extract_spans(sentences: list[str], config: SpanConfig):
    """Yield (deduplication key, character range) for each eligible sentence run, then each minimizer n-gram."""
    text = "".join(sentences)
    words, runs = words_of(text), []
    word_offsets = accumulate(
        (len(words_of(sentence)) for sentence in sentences), initial=0
    )
    for (word_start, char_start), (word_end, char_end) in combinations(
        zip(word_offsets, accumulate(map(len, sentences), initial=0)), 2
    ):
        n_sentences = sum(
            char_start < boundary <= char_end
            for boundary in accumulate(map(len, sentences))
        )
        if (
            n_sentences >= config.sentences
            and word_end - word_start >= config.min_words
        ) or word_end - word_start >= config.long_words:
            runs.append((word_start, word_end))
            yield ("run", *words[word_start:word_end]), range(char_start, char_end)

    char_offsets = [
        *(word.start() for word in re.finditer(r"[^\W_]+", text)),
        len(text),
    ]
    ngram_size = config.long_words
    previous_ngram = None
    hashes = hash_ngrams(hash_words(pa.array(words, pa.binary())), ngram_size)
    for window_start in range(len(words) - config.window_words + 1):
        if any(
            window_start < word_start and word_end < window_start + config.window_words
            for word_start, word_end in runs
        ):
            continue
        word_start = min(
            range(window_start, window_start + config.window_words - ngram_size + 1),
            key=hashes.item,
        )
        if words[word_start : word_start + ngram_size] != previous_ngram:
            previous_ngram = words[word_start : word_start + ngram_size]
            base_offset = word_start
            seen_buckets = set()
        if (bucket := 2 * (word_start - base_offset) // ngram_size) not in seen_buckets:
            seen_buckets.add(bucket)
            yield ("stand-in", *previous_ngram), range(
                char_offsets[word_start], char_offsets[word_start + ngram_size]
            )


def reference_deduplicate_spans(
    texts: list[list[str]], config: SpanConfig
) -> list[str]:
    seen, results = set(), []
    for sentences in texts:
        removed_offsets = set()
        for span_key, char_range in extract_spans(sentences, config):
            removed_offsets.update(char_range if span_key in seen else ())
            seen.add(span_key)
        results.append(
            "".join(
                char
                for offset, char in enumerate("".join(sentences))
                if offset not in removed_offsets
            )
        )
    return results


@pytest.mark.parametrize(
    "spans", [SpanConfig(), SpanConfig(2, 1, 99)], ids=["usual", "plain pairs"]
)
def test_span_deduplication_matches_reference(spark, spans):
    rng = random.Random(5)
    sentence_pool = [
        generate_sentence(rng, size, "fr") for size in (2, 3, 9, 17, 31)
    ] + ["(It is 3.14, or a.b?"]
    texts = [
        [
            rng.choice(sentence_pool) + rng.choice([" ", "\n", '")  '])
            for _ in range(rng.randint(0, 9))
        ]
        for _ in range(60)
    ]
    docs_df = make_documents_df(spark, enumerate(map("".join, texts)))
    actual = sorted(remove_repeated_spans(docs_df, spans).collect())
    assert [row.text for row in actual] == reference_deduplicate_spans(texts, spans)
    for row, original in zip(actual, map("".join, texts)):
        removed_offsets = {
            offset for start, end in row.removed for offset in range(start, end)
        }
        assert (
            "".join(
                char
                for offset, char in enumerate(original)
                if offset not in removed_offsets
            )
            == row.text
        )
        assert (row.changed, row.n_chars_removed) == (
            bool(removed_offsets),
            len(removed_offsets),
        )


def test_keeps_only_first_occurrence_regardless_of_document_length(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 6)
    unique_texts = [generate_text(rng, size) for size in [40_000] + [4] * 30]
    rows = [
        (doc_id, f"{text}\n{passage.upper() if doc_id % 2 else passage}")
        for doc_id, text in enumerate(unique_texts)
    ]
    expected = [
        rows[0],
        *((doc_id, f"{text}\n") for doc_id, text in enumerate(unique_texts) if doc_id),
    ]
    assert_rows_equal(
        remove_repeated_spans(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize("sentence_words", [9, 18, 29, 45, 500])
def test_detects_duplicates_over_fifty_words_at_any_offset(spark, sentence_words):
    rng = random.Random(sentence_words)
    source_words = " ".join(
        generate_sentence(rng, sentence_words) for _ in range(1_000 // sentence_words)
    ).split()
    quotes = [" ".join(source_words[start : start + 51]) for start in range(0, 900, 53)]
    contexts = [
        [" ".join(generate_words(rng, 40, "de")) for _ in range(2)] for _ in quotes
    ]
    texts = [
        " ".join(source_words),
        *(
            f"{prefix} {quote} {suffix}"
            for quote, (prefix, suffix) in zip(quotes, contexts)
        ),
    ]
    first_row, *other_rows = sorted(
        remove_repeated_spans(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert not first_row.changed
    for row, quote, (prefix, suffix) in zip(other_rows, quotes, contexts, strict=True):
        assert (
            quote not in row.text
            and row.text.startswith(prefix)
            and row.text.endswith(suffix)
        )


def test_removes_most_of_long_unpunctuated_duplicates(spark):
    unpunctuated_text = " ".join(generate_words(random.Random(8), 5_000))
    rows = enumerate(
        [
            unpunctuated_text,
            f"Before {unpunctuated_text} after",
            "again " * 500_000,
            "to and fro " * 50_000,
        ]
    )
    first_row, *other_rows = sorted(
        remove_repeated_spans(make_documents_df(spark, rows)).collect()
    )
    assert first_row.text == unpunctuated_text
    assert all(
        0 < len(words_of(row.text)) < 60 and len(row.removed) == 1 for row in other_rows
    )


def test_handles_edge_case_texts_and_duplicate_or_null_ids(spark):
    passage = generate_text(random.Random(7), 4)
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    rows = [
        *edge_case_rows,
        (50, passage),
        (50, passage),
        (50, "Another text."),
        (None, passage),
    ]
    expected = [
        *((doc_id, text or "") for doc_id, text in edge_case_rows),
        *rows[-4:-1],
        (None, ""),
    ]
    assert_rows_equal(
        remove_repeated_spans(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )

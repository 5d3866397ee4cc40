"""Test Stupid Backoff scores against a reference implementation of the recursive definition."""

import math
import random
from collections import Counter

import pytest

from heliovane.llm.backoff import BackoffConfig, score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, words_of
from tests.support import assert_rows_equal, settings


def ngram_counts(texts: list[str | None], order: int) -> Counter:
    """Count n-grams up to length ``order``. The empty n-gram holds the total word count."""
    return Counter(
        tuple(words[end - size : end])
        for words in map(words_of, texts)
        for end in range(1, len(words) + 1)
        for size in range(min(end, order) + 1)
    )


def reference_backoff_score(
    text: str | None, counts: Counter, model: BackoffConfig
) -> tuple:
    words = words_of(text)
    score = 0.0
    n_backoffs = 0
    n_unknown = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - model.order, 0) : end])
        while ngram and not counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        score += math.log10(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1)
        )
        n_unknown += not ngram
    score += n_backoffs * math.log10(model.factor)
    return (
        len(words),
        score,
        10 ** (-score / len(words)) if words else None,
        n_backoffs,
        n_unknown,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    vocabulary = [f"w{rank}" for rank in range(200)]
    weights = [1 / (rank + 1) ** 1.5 for rank in range(200)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=size))
        for size in [*range(40), 30_000]
    ]
    return [*enumerate(texts + EDGE_CASE_TEXTS), (30, texts[30]), (None, "w0 w1 W0!")]


@pytest.mark.parametrize(
    "model",
    [
        BackoffConfig(),
        BackoffConfig(
            4, 0.5, block_bytes=300, partition_words=1_000, blocks_per_join=4
        ),
    ],
    ids=["usual", "tiny and salted"],
)
def test_scores_documents_leave_one_out(spark, rows, model):
    counts = ngram_counts([text for _, text in rows], model.order)
    expected = [
        (
            doc_id,
            *reference_backoff_score(
                text, counts - ngram_counts([text], model.order), model
            ),
        )
        for doc_id, text in rows
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_rows_equal(
            score_documents(make_documents_df(spark, rows), model=model), expected
        )


@pytest.mark.parametrize("n_reference", [25, 0])
def test_scores_against_separate_reference_corpus(spark, rows, n_reference):
    counts = ngram_counts([text for _, text in rows[:n_reference]], 3)
    scores_df = score_documents(
        make_documents_df(spark, rows), make_documents_df(spark, rows[:n_reference])
    )
    assert_rows_equal(
        scores_df,
        [
            (doc_id, *reference_backoff_score(text, counts, BackoffConfig()))
            for doc_id, text in rows
        ],
    )


def test_score_matches_manual_calculation(spark):
    result = score_documents(
        make_documents_df(spark, [(1, "a b d z")]),
        make_documents_df(spark, [(1, "a b c"), (2, "b d")]),
    ).first()
    assert 10**result.log10_score == pytest.approx(
        (1 / 5) * (1 / 1) * (0.4 * 1 / 2) * (0.4**3 / 5)
    )
    assert (result.n_backoffs, result.n_unknown) == (4, 1)

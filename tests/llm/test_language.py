"""Test cross-parsing against a brute-force parser, and language identification on held-out text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliovane.llm.language import identify_languages, build_language_references
from heliovane.llm.suffix_automaton import PADDING, CrossParser, suffix_automaton
from tests.llm.corpus import SYLLABLES, make_documents_df, generate_text


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        length = 1
        while (
            start + length < len(text) and text[start : start + length + 1] in reference
        ):
            length += 1
        n_phrases, start = n_phrases + 1, start + length
    return n_phrases


@settings(database=None, deadline=None)
@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("abéz ", max_size=20), min_size=1, max_size=5),
)
def test_automaton_phrase_counts_match_greedy_parse(reference, texts):
    windows = np.array(
        [list(text.encode().ljust(40, bytes([PADDING]))) for text in texts], np.uint8
    ).T
    phrase_counts = CrossParser.of(suffix_automaton(reference.encode())).count_phrases(
        windows
    )
    assert phrase_counts.tolist() == [
        count_greedy_phrases(text.encode(), reference.encode()) for text in texts
    ]


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 8, lang), lang)
        for doc_id, lang in enumerate(["en"] * 90 + ["de"] * 20 + ["fr"] * 4)
    ]
    rows += [(200, generate_text(rng, 8), None), (201, None, "xx"), (202, "123", "yy")]
    return build_language_references(
        make_documents_df(spark, rows), sample_rows=30, reference_bytes=8_000
    )


def predict(spark, references, texts):
    rows = identify_languages(
        make_documents_df(spark, enumerate(texts)), references
    ).collect()
    return [(row.lang_pred, row.score) for row in sorted(rows)]


def test_references_use_bounded_sample_of_labelled_alphabetic_text(references):
    assert list(references) == ["de", "en", "fr"]
    assert len(references["en"]) == 8_000 > len(references["fr"])


def test_classifies_held_out_texts_despite_class_imbalance(spark, references):
    rng, langs = random.Random(2), [*SYLLABLES] * 30
    predictions = predict(
        spark, references, [generate_text(rng, 2, lang) for lang in langs]
    )
    assert [lang for lang, _ in predictions] == langs
    assert all(0.2 < score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined(spark, references):
    assert (
        predict(spark, references, [None, "", "12 + 3", "«—»", "🙂"])
        == [("und", 0.0)] * 5
    )


def test_long_text_is_classified_by_dominant_language(spark, references):
    rng = random.Random(3)
    assert (
        predict(
            spark,
            references,
            [generate_text(rng, 50) * 300 + generate_text(rng, 50, "de") * 900],
        )[0][0]
        == "de"
    )


def test_unseen_script_has_low_confidence(spark, references):
    assert predict(spark, references, ["日本語のテキスト" * 20])[0][1] < 0.02


def test_handles_tied_single_and_empty_references(spark):
    assert predict(spark, {"b": b"same text ", "a": b"same text "}, ["text"]) == [
        ("a", 0.0)
    ]
    assert predict(spark, {"only": b"abc "}, ["zzz"])[0][0] == "only"
    assert predict(
        spark, build_language_references(make_documents_df(spark, [])), ["text"]
    ) == [("und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark, references):
    with pytest.raises(ValueError, match="too large"):
        identify_languages(
            make_documents_df(spark, []), references, max_model_bytes=1_000
        )
    with pytest.raises(ValueError, match="more than 1"):
        build_language_references(
            make_documents_df(spark, [(1, "a", "en"), (2, "b", "de")]), max_languages=1
        )

"""Test license detection with exact phrases, reworded notices and required key phrases."""

import math
import random

import pytest

from heliovane.llm.license_templates import FAMILY_PHRASES, NOTICES, LicenseTemplate
from heliovane.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words_of

PERMISSION_NOTICE = next(
    notice.text for notice in NOTICES if notice.text.startswith("Permission is hereby")
)


def scan(spark, texts, templates=FAMILY_PHRASES + NOTICES):
    matches_df = scan_licenses(
        make_documents_df(spark, enumerate(texts), partitions=1), templates
    ).select("doc_id", "matches")
    return [
        [(match.label, match.start, match.coverage) for match in matches]
        for _, matches in sorted(matches_df.collect())
    ]


def test_each_template_matches_its_own_text(spark):
    results = scan(
        spark, [f"Some words first.\n# {notice.text.upper()}" for notice in NOTICES]
    )
    assert all(
        (notice.label, 3, 1.0) in matches for notice, matches in zip(NOTICES, results)
    )


def test_reworded_notice_matches_once_and_requires_key_phrase(spark):
    reworded = PERMISSION_NOTICE.replace(
        "any person", "any legal or natural person"
    ).replace("associated ", "")
    missing_key_phrase = PERMISSION_NOTICE.replace("without", "with")
    key_phrases_only = "free of charge and without restriction"
    [(label, start, coverage)], *others = scan(
        spark, [reworded, missing_key_phrase, key_phrases_only]
    )
    assert (label, others) == ("mit", [[], []]) and start <= 3 and 0.8 <= coverage < 1


def test_key_phrases_distinguish_related_licenses(spark):
    lgpl_notice = next(notice.text for notice in NOTICES if notice.label == "lgpl-3.0")
    assert [label for label, _, _ in scan(spark, [lgpl_notice])[0]] == [
        "lgpl-3.0",
        "gpl",
    ]


def test_rare_word_lookup_matches_brute_force_scan(spark):
    rng = random.Random(3)
    template_words = list("abcade")
    texts = [
        rng.choices("abcde", [9, 7, 5, 2, 1], k=rng.randint(0, 30)) for _ in range(300)
    ]
    idf = [
        1 + math.log((1 + len(texts)) / (1 + sum(word in text for text in texts)))
        for word in template_words
    ]

    def scan_brute_force(text):
        for start in range(-len(template_words), len(text)):
            match_mask = [
                0 <= start + i < len(text) and text[start + i] == word
                for i, word in enumerate(template_words)
            ]
            if (
                coverage := sum(
                    weight * is_match for weight, is_match in zip(idf, match_mask)
                )
                / sum(idf)
            ) >= 0.55:
                yield "x", max(start, 0), pytest.approx(coverage)

    results = scan(
        spark,
        map(" ".join, texts),
        [LicenseTemplate("x", " ".join(template_words), min_coverage=0.55)],
    )
    assert any(results) and results == [list(scan_brute_force(text)) for text in texts]


def test_handles_edge_case_inputs(spark):
    long_text = generate_text(random.Random(4), 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved cc",
        "by",
        "acc by cc byé",
        "cc cc_by CC-BY",
        f"{long_text} cc by",
    ]
    *unmatched_results, repeated_matches, trailing_matches = scan(spark, texts)
    assert not any(unmatched_results)
    assert repeated_matches == [("cc-by", 1, 1.0), ("cc-by", 3, 1.0)]
    assert trailing_matches == [("cc-by", len(words_of(long_text)), 1.0)]
    with pytest.raises(ValueError, match="without words"):
        scan(spark, [], [LicenseTemplate("x", "...")])

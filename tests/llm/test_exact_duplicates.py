"""Test that counting quotient filters preserve counts and fingerprint collisions cause no false duplicates."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliovane.llm.exact_duplicates import exact_duplicate_groups
from heliovane.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal


@settings(database=None, deadline=None, max_examples=300)
@given(st.data(), st.sampled_from([1, 4, 9, 56, 63]))
def test_merging_filters_preserves_counts(data, bits):
    parts = data.draw(
        st.lists(
            st.lists(st.integers(0, 2**bits - 1), max_size=40), min_size=1, max_size=4
        )
    )
    parts.append(parts[0] * 300)
    serialized = [
        CountingQuotientFilter.of(np.array(part, np.int64), bits).to_bytes()
        for part in parts
    ]
    merged = CountingQuotientFilter.merged(
        map(CountingQuotientFilter.from_bytes, serialized), bits
    )
    assert list(zip(*merged.items())) == sorted(
        Counter(value for part in parts for value in part).items()
    )


def test_serialized_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(1).integers(0, 2**56, 110_000)
    assert (
        len(CountingQuotientFilter.of(fingerprints, 56).to_bytes())
        < 7 * fingerprints.size
    )


@pytest.mark.parametrize("bits", [56, 2])
def test_groups_by_normalized_text_despite_fingerprint_collisions(spark, bits):
    long_text = "word " * 700_000
    groups = {
        "": [(1, None), (2, "")],
        " ": [(3, " \t\r\n\v\f")],
        "a b": [(4, "a b"), (4, "a b"), (5, "a \n b"), (None, "a\tb")],
        "a b ": [(6, "a b\n")],
        "A b": [(5, "A b")],
        "a\u00a0b": [(7, "a\u00a0b")],
        "no id": [(None, "no id"), (None, "no  id")],
        f"{long_text}x": [(8, f"{long_text}x"), (9, f"{long_text} x")],
        f"{long_text}y": [(10, f"{long_text}y")],
        "hot": [(doc_id, "hot") for doc_id in range(-500, 0)],
    }
    expected = [
        (
            doc_id,
            rows[0][0],
            len(rows),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in groups.items()
        for index, (doc_id, _) in enumerate(rows)
    ]
    docs_df = make_documents_df(
        spark, [row for rows in groups.values() for row in reversed(rows)]
    )
    assert_rows_equal(exact_duplicate_groups(docs_df, fingerprint_bits=bits), expected)

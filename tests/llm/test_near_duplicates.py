"""Test ProbMinHash signatures and near-duplicate classes against exact all-pairs probability Jaccard similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from heliovane.llm.graph import connected_components
from heliovane.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from heliovane.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
)
from heliovane.llm.words import random_bits
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    generate_words,
    words_of,
)
from tests.support import assert_rows_equal


def weighted_shingles(text: str, length: int = 5) -> dict:
    words = words_of(text)
    counts = Counter(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(left: dict, right: dict) -> float:
    x, y = (
        np.array([weights.get(shingle, 0) for shingle in left | right])
        for weights in (left, right)
    )
    return sum(
        1 / np.maximum(x / left[shingle], y / right[shingle]).sum()
        for shingle in left.keys() & right.keys()
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words


@pytest.mark.parametrize("seed", range(4))
def test_exact_and_estimated_similarity_match_reference(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(
            rng.choices("abcdefghijkl", [rng.random() ** 4 for _ in range(12)], k=300)
        )
        for _ in range(2)
    ]
    expected = reference_probability_jaccard(
        *(weighted_shingles(text, 1) for text in texts)
    )
    shingles = Shingles.of([text.encode() for text in texts], 1)
    keys, probabilities = (
        np.split(values, shingles.bounds[1:2])
        for values in (shingles.keys, shingles.shares())
    )
    _, left_idx, right_idx = np.intersect1d(*keys, return_indices=True)
    assert probability_jaccard(
        probabilities[0][left_idx], probabilities[1][right_idx]
    ) == pytest.approx(expected)
    assert expected <= similarity_bounds(shingles, np.array([0]))[0, 1]
    assert np.equal(*compute_signatures(shingles, 8_000)).mean() == pytest.approx(
        expected, abs=0.02
    )


def test_early_stopping_does_not_change_signature():
    shingles = Shingles.of(
        [" ".join(generate_words(random.Random(1), 200)).encode()], 1
    )
    bits = random_bits(shingles.keys, 0, 500)
    arrival_times = (
        np.cumsum(-np.log(((bits >> 32) + 0.5) / 2**32), axis=0) / shingles.weights()
    )
    registers = (bits & 0xFFFFFFFF) * 32 >> 32
    earliest_idx = [
        np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
        for register in range(32)
    ]
    assert (
        compute_signatures(shingles, 32)[0].tolist()
        == (shingles.keys[earliest_idx] & 0xFFFFFFFF).tolist()
    )


@pytest.fixture(scope="module")
def crowded_texts():
    """Generate texts with varying degrees of overlap.

    Includes variants of one base text, a chain of successive edits, near-duplicate pairs among texts
    with a shared prefix, exact duplicates and unrelated texts.
    """
    rng = random.Random(7)
    base = generate_words(rng, 120)
    prefix = generate_words(rng, 80)
    chain = [generate_words(rng, 120)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    prefixed_texts = [prefix + generate_words(rng, 14) for _ in range(25)]
    texts = (
        [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(60)]
        + chain
        + prefixed_texts
    )
    texts += [words + ["more"] for words in prefixed_texts[::2]] + [
        generate_words(rng, 50) for _ in range(20)
    ]
    texts += [chain[3]] * 40
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(crowd=3, tile_bytes=12_000)],
    ids=["usual", "tiny"],
)
def test_classes_match_connected_components_of_similar_pairs(
    spark, crowded_texts, similarity
):
    shingle_sets = [weighted_shingles(text) for text in crowded_texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if reference_probability_jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8 - 1e-9
    ]
    groups = find_connected_components(
        edges + [(doc_id, doc_id) for doc_id in range(len(shingle_sets))]
    )
    expected = [
        (doc_id, min(group), len(group), doc_id == min(group))
        for group in groups
        for doc_id in group
    ]
    assert_rows_equal(
        near_duplicate_classes(
            make_documents_df(spark, enumerate(crowded_texts)), similarity
        ),
        expected,
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{index}" for index in range(400_000)]
    rows_and_results = [
        ((1, None), (1, 2, True)),
        ((2, ""), (1, 2, False)),
        ((3, "?!"), (3, 1, True)),
        ((4, "Two words"), (4, 4, True)),
        ((4, "Two words"), (4, 4, False)),
        ((5, "two, WORDS!"), (4, 4, False)),
        ((None, "two words"), (4, 4, False)),
        ((5, "other words"), (5, 1, True)),
        ((6, " ".join(words[:14])), (6, 2, True)),
        ((7, " ".join(words[:12])), (6, 2, False)),
        ((8, " ".join(words[3:14])), (8, 1, True)),
        ((9, " ".join(words)), (9, 2, True)),
        ((10, " ".join(words[30_000:])), (9, 2, False)),
        ((11, " ".join(words[:200_000])), (11, 1, True)),
    ]
    docs_df = make_documents_df(spark, [row for row, _ in rows_and_results])
    assert_rows_equal(
        near_duplicate_classes(docs_df),
        [(row[0], *result) for row, result in rows_and_results],
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("doc_id", "text", "'mine' AS doc", "'too' AS count")
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, "mine", "too") for row, result in rows_and_results if result[2]],
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_connected_components_handles_chain_star_and_degenerate_edges(spark, kind):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(1_000, leaf) for leaf in range(1_001, 1_300)]
        + [(-1, -2)] * 2
    )
    edges_df = spark.createDataFrame(
        [*edges, (5_000, 5_000), (None, 3)], "src long, dst long"
    )
    labels = connected_components(
        edges_df.select(*(edges_df[column].cast(kind) for column in edges_df.columns))
    ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(int(node))
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert len(labels) == 363 and all(
        int(component) in nodes for component, nodes in nodes_by_component.items()
    )

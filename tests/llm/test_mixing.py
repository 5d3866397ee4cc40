"""Test token budgets against hand-computed values, and per-leaf sampling against a sequential scan of epochs."""

import random

import pytest
from pyspark.sql import functions as F

from heliovane.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    leaf_budgets,
    sample_mixture,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, domain string, lang string, source string, n_tokens long"
LEVELS = (
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        (40, 1, [10, 10, 10, 10]),
        (400, 1, [20, 180, 100, 100]),
        (800, 1, [20, 300, 280, 200]),
        (2_000, 1, [20, 300, 500, 1_180]),
        (2_000, 3, [60, 900, 540, 500]),
        (99_999, 2, [40, 600, 1_000, 10_000]),
    ],
    ids=[
        "by weight",
        "sibling source",
        "sibling language",
        "sibling domain",
        "epochs first",
        "corpus too small",
    ],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    leaves = [
        ("web", "en", "a", 20),
        ("web", "en", "b", 300),
        ("web", None, "a", 500),
        ("books", "en", None, 5_000),
    ]
    docs_df = spark.createDataFrame(
        [(1, *leaf) for leaf in [*leaves, ("spam", "en", "a", 900)]], SCHEMA
    )
    budgets = leaf_budgets(
        docs_df, MixtureConfig(LEVELS, total, max_epochs=max_epochs)
    ).collect()
    assert {tuple(row.path): row.budget for row in budgets} == {
        leaf[:3]: budget for leaf, budget in zip(leaves, expected)
    }


def test_samples_each_leaf_in_seeded_order_until_budget_is_met(spark):
    rng = random.Random(1)
    config = MixtureConfig(LEVELS, corpus_share=1.2, max_epochs=3, seed=9)
    level_values = (
        ["web", "books"],
        ["en", "en", "de", None],
        ["hot"] * 12 + ["b", "c", None],
    )
    docs_df = spark.createDataFrame(
        [
            (doc_id, *map(rng.choice, level_values), rng.randint(1, 99))
            for doc_id in range(2_000)
        ],
        SCHEMA,
    )
    remaining_budgets = {
        tuple(row.path): row.budget for row in leaf_budgets(docs_df, config).collect()
    }

    epochs_df = docs_df.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    expected = []
    for row in epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(9), "epoch", "doc_id")
    ).collect():
        if remaining_budgets[row[1:4]] > 0:
            remaining_budgets[row[1:4]] -= row.n_tokens
            expected.append(row)
    assert {row.epoch for row in expected} == {0, 1, 2}
    assert_rows_equal(sample_mixture(docs_df.repartition(5), config), expected)


def test_samples_tied_rows_together_and_excludes_rows_without_tokens(spark):
    eligible_rows = (
        [(1, "web", "en", "a", 10)] * 2
        + [(None, None, None, None, 10)] * 2
        + [(4, "books", "en", "a", 10**12)]
    )
    docs_df = spark.createDataFrame(
        [*eligible_rows, (2, "web", "en", "a", 0), (3, "web", "en", "b", None)], SCHEMA
    )
    sampled_df = sample_mixture(
        docs_df.selectExpr("*", "'old' AS epoch", "'mine' AS draw", "'too' AS leaf"),
        MixtureConfig(LEVELS, 10),
    )
    assert_rows_equal(sampled_df, [(*row, 0, "mine", "too") for row in eligible_rows])


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("source", {"a": -1})

"""Test benchmark contamination detection against a brute-force search and verify passage offsets."""

import random

import pytest

from heliovane.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    words_of,
)
from tests.support import assert_rows_equal


def reference_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text)
        for window in filter(
            None,
            (
                item_words[i : i + window_size]
                for i in range(max(len(item_words) - window_size + 1, 1))
            ),
        ):
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 150], ids=["one automaton", "several"]
)
def test_finds_all_matching_windows(spark, automaton_bytes):
    rng = random.Random(2)

    def make_text(size: int) -> str:
        return "".join(
            rng.choice(["a", "B", "ab", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(size)
        )

    items = [
        (item_id, make_text(size))
        for item_id, size in [(2, 12), (10, 9), (10, 5), (7, 4), (1, 2), (None, 6)]
    ]
    items += [(3, items[0][1]), (4, None), (5, "?!"), items[1]]
    rows = list(
        enumerate([make_text(rng.randint(0, 40)) for _ in range(150)] + EDGE_CASE_TEXTS)
    )
    rows += [rows[5], (None, items[0][1])]
    benchmark_df = spark.createDataFrame(table("benchmark", items))
    result_df = find_contamination(
        make_documents_df(spark, rows),
        benchmark_df,
        window_words=4,
        automaton_bytes=automaton_bytes,
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_passage_offsets_refer_to_original_text(spark):
    # The benchmark item is synthetic.
    question = "Which river flows past the old café at the foot of the green hill?"
    benchmark_df = spark.createDataFrame(
        [("q1", question, "the little Ümm")], ["item_id", "question", "answer"]
    )
    question_passage = "RIVER flows -- past the old café,\nat the foot of the"
    answer_passage = "The little Ümm"
    texts = [
        f"{generate_text(random.Random(3), size, 'fr')} 🙂 ({question_passage}) … {answer_passage}!"
        for size in (1, 2, 40_000)
    ]
    docs_df = make_documents_df(spark, enumerate(texts), partitions=1)
    for row in find_contamination(
        docs_df, benchmark_df, ["question", "answer"]
    ).collect():
        assert [row.text[passage.start : passage.end] for passage in row.passages] == [
            question_passage,
            answer_passage,
        ]
        assert (row.n_hit, row.item_ids) == (14, ["q1"])


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]),
        spark.createDataFrame(table("benchmark", [])),
    )
    assert_rows_equal(result_df.select("n_words", "passages", "n_hit"), [(2, [], 0)])

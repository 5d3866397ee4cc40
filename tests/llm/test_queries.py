"""Tests for the corpus queries and pipeline on realistic, edge-case and empty snapshots."""

import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from heliovane.llm import frames, queries, recipe, specs
from heliovane.llm.frames import materialise_to_staging
from heliovane.operators import joins
from heliovane.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TABLES,
    make_documents_df,
    generate_text,
    fetch_sql_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan, settings

PER_DOCUMENT_QUERIES = [
    queries.language_id,
    queries.near_dedup,
    queries.token_ids,
    queries.substring_dedup,
    queries.license_scan,
    queries.backoff_scores,
    queries.exact_dedup,
    queries.decontamination,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    queries.url_verdicts,
    queries.source_mix,
    *PER_DOCUMENT_QUERIES,
]

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """address band block bucket bytes component content count doc domain draw epoch fields first fit held_out
host keep_id kept labels lang_pred leaf matches n_hit n_tokens n_words node passages path rank row rule scan Score start
stays ticket verdict window words a.b""".split()


def run_queries_concurrently(spark, snapshot):
    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(
            zip(
                ALL_QUERIES,
                pool.map(
                    lambda query: query(spark, snapshot).drop("folder").collect(),
                    ALL_QUERIES,
                ),
            )
        )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "CC-BY, cc by; ALL rights\nreserved",
        f"The GNU General Public License. {benchmark_text}",
        benchmark_text,
    ]
    texts += [generate_text(rng, 5) for _ in range(12)]
    urls = [
        None,
        "",
        "http://",
        "HTTP://WWW.Example.ORG/es/",
        "http://a.com/de/?x",
        "http://a.com/de/?x",
        "x://b.net",
    ]
    langs = ["en", None]
    sources = ["src0", "src19", None]
    return {
        "documents": [
            (doc_id, text, langs[doc_id % 2], sources[doc_id % 3])
            for doc_id, text in enumerate(texts)
        ],
        "benchmark": [
            (10, benchmark_text),
            (9, benchmark_text),
            (9, "x"),
            (2, None),
            (3, ""),
        ],
        "pages": [
            (page_id, url, [None, "", "<link"][page_id % 3])
            for page_id, url in enumerate(urls)
        ],
    }


@pytest.fixture(scope="module")
def odd(tmp_path_factory, odd_rows):
    return write_corpus(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(params=["sample", "odd"])
def corpus(request):
    return request.getfixturevalue(request.param)


def test_exact_dedup_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.exact_dedup(spark, corpus),
        fetch_sql_rows(corpus, specs.EXACT_DUPLICATE_GROUPS),
    )


def test_decontamination_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.decontamination(spark, corpus),
        fetch_sql_rows(corpus, specs.BENCHMARK_OVERLAP),
    )


def test_license_scan_matches_reference_sql(spark, corpus):
    rows = queries.license_scan(spark, corpus).collect()
    assert_rows_equal(
        [row[:6] for row in rows], fetch_sql_rows(corpus, specs.LICENSE_FAMILY_PLACES)
    )
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )


def test_direct_url_verdicts_match_reference_sql(spark, corpus):
    direct_verdicts = [
        (*row[:4], row.rule and row.verdict)
        for row in queries.url_verdicts(spark, corpus).collect()
    ]
    assert_rows_equal(direct_verdicts, fetch_sql_rows(corpus, specs.OWN_URL_RULES))


def test_token_checksums_match_full_text_tokenization(spark, corpus):
    tokenizer = Tokenizer.from_file(recipe.resolve_tokenizer_path())
    offset = 0
    expected = []
    for doc_id, text in fetch_sql_rows(
        corpus, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, ids.size, zlib.crc32(ids)))
        offset += ids.size
    assert_rows_equal(queries.token_ids(spark, corpus), expected)


def test_language_id_is_accurate_on_held_out_documents(spark, sample):
    labels = dict(
        fetch_sql_rows(
            sample,
            "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL",
        )
    )
    rows = queries.language_id(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


@pytest.mark.parametrize(
    "query", [queries.language_id, queries.license_scan, queries.decontamination]
)
def test_scan_query_avoids_shuffle_and_evaluates_udf_once(spark, odd, query):
    result_df = query(spark, odd)
    plan = get_executed_plan(result_df.where(F.col(result_df.columns[2]).isNotNull()))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.source_mix])
def test_native_query_plans_have_no_python_operators(spark, odd, query, monkeypatch):
    captured_dfs = []

    def materialize_spy(df, purpose):
        captured_dfs.append(df)
        return materialize(df, purpose)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    captured_dfs.append(query(spark, odd))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs]
    assert len(plans) > 2 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.source_mix])
def test_shuffle_join_fallback_matches_broadcast_join(spark, odd, query, monkeypatch):
    expected = query(spark, odd).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = query(spark, odd)
        assert "Broadcast" not in get_executed_plan(shuffled_df)
        assert_rows_equal(shuffled_df, expected)


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert not any(run_queries_concurrently(spark, write_corpus(tmp_path)).values())


def test_conflicting_extra_columns_do_not_affect_results(spark, odd, tmp_path):
    for name in TABLES:
        table = pq.read_table(f"{odd}/{name}.parquet")
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.repeat("clash", table.num_rows))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    baseline = run_queries_concurrently(spark, odd)
    for query, table in run_queries_concurrently(spark, str(tmp_path)).items():
        assert table, query
        assert_rows_equal(table, baseline[query])


def test_queries_handle_duplicate_and_null_rows(spark, odd_rows, tmp_path):
    tables = {
        name: [*rows, *rows, (None,), (None, rows[-1][1])]
        for name, rows in odd_rows.items()
    }
    results = run_queries_concurrently(spark, write_corpus(tmp_path, **tables))
    for query in PER_DOCUMENT_QUERIES:
        assert_rows_equal(
            [row[:1] for row in results[query]],
            [row[:1] for row in tables["documents"]],
        )
    assert len(results[queries.url_verdicts]) == len(tables["pages"])
    written_ids = [row.doc_id for row in results[corpus_pipeline.run]]
    assert written_ids and len(written_ids) == len(set(written_ids))


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(2)
    clean_rows = [
        (doc_id, generate_text(rng, 20, lang), lang, f"src{doc_id % 2 * 19}")
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    benchmark_text = generate_text(rng, 2)
    bad_rows_by_stage = {
        "language_id": [
            (100, "12 34", "en"),
            (101, None, "de"),
            (102, "日本語のテキスト" * 9, None),
        ],
        "near_dedup": [
            (103, *clean_rows[0][1:]),
            (104, f"{clean_rows[1][1]} Enge ver.", "de"),
        ],
        "decontamination": [
            (105, f"{generate_text(rng, 20)} {benchmark_text.upper()}", "en")
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    snapshot = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs_df, dropped_ids = recipe.load(spark, snapshot, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialise_to_staging(stage(spark, docs_df, snapshot), name)
        assert (
            filtered_df.schema == docs_df.schema
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        docs_df, dropped_ids[name] = filtered_df, {
            row.doc_id for row in docs_df.exceptAll(filtered_df).collect()
        }
    assert 0.15 < len(dropped_ids.pop("source_mix")) / len(clean_rows) < 0.35
    assert dropped_ids == {
        name: {row[0] for row in bad_rows}
        for name, bad_rows in bad_rows_by_stage.items()
    }
    assert_rows_equal(
        corpus_pipeline.run(spark, snapshot).select("doc_id"), docs_df.select("doc_id")
    )


def test_language_stage_fills_missing_label(spark):
    rng, langs = random.Random(3), ["de", "fr"] * 20
    rows = [
        (doc_id, generate_text(rng, 30, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    docs_df = make_documents_df(spark, [*rows, (40, generate_text(rng, 9, "de"), None)])
    labelled_df = corpus_pipeline.keep_identified_languages(spark, docs_df, "")
    assert_rows_equal(labelled_df.select("doc_id", "lang"), enumerate([*langs, "de"]))

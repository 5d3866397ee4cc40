"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID, _TEXT = pa.int64(), pa.string()
TABLES = {
    "documents": pa.schema(
        {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT, "n_chars": _ID}
    ),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing st wh ly".split(),
    "de": "en er ch ge ein sch ung keit ver be tz pf ü ö ß".split(),
    "fr": "ou ai eau en le ment que é è tre oi eux ier ç an".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "12 34",
    "x",
    "É İ ǅ ß",
    "日本語のテキスト。",
    "🙂 a\x00b\u2028c\u00a0d",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def generate_words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_sentence(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(generate_words(rng, n_words, lang)).capitalize() + "."


def generate_text(rng: random.Random, n_sentences: int, lang: str = "en") -> str:
    return " ".join(
        generate_sentence(rng, rng.randint(6, 14), lang) for _ in range(n_sentences)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return spark.createDataFrame(table("documents", rows)).repartition(partitions)


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLES[name].names, row)) for row in rows], TABLES[name]
    )


def write_corpus(folder: Path, **rows: Iterable[tuple]) -> str:
    for name in TABLES:
        pq.write_table(table(name, rows.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def fetch_sql_rows(snapshot: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{snapshot}/{name}.parquet").create_view(name)
    return connection.sql(sql).fetchall()


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))

"""Compare raw file audits with reference implementations. The corrupt files are synthetic."""

import gzip
import json
import zlib
from collections import Counter

from heliovane.quality import queries
from heliovane.quality.raw_files import (
    history_repeat_copies,
    history_schema_census,
    landing_file_audit,
)
from heliovane.schemas import LANDING_OBJECT
from heliovane.sources.tables import load
from heliovane.specs import spec_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    to_utc_datetime,
)


def parse_json_object(text):
    try:
        parsed = json.loads(
            text if isinstance(text, str) else text.decode(), parse_constant=int
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def audit_content(content):
    if content == b"":
        return "empty", None, None
    if content[:2] != b"\x1f\x8b":
        return "not_gzip", None, None
    try:
        lines = [line for line in gzip.decompress(content).split(b"\n") if line.strip()]
    except (OSError, EOFError, zlib.error):
        return "damaged", None, None
    return "ok", len(lines), sum(parse_json_object(line) is None for line in lines)


def test_landing_audit_matches_reference(spark, snapshot):
    files = (
        connect_duckdb(snapshot)
        .sql("SELECT object_key, epoch_us(last_modified), content FROM landing_objects")
        .fetchall()
    )
    expected = [
        (key, micros // 10**6, len(data), *audit_content(data))
        for key, micros, data in files
        if key[-1] != "/"
    ]
    assert_rows_equal(queries.landing_file_audit(spark, snapshot), expected)


def test_truncated_or_corrupt_gzip_is_reported_as_damaged(spark):
    valid_gzip = gzip.compress(b'{"a": 1}\n' * 50)
    variants = [valid_gzip[:end] for end in range(2, len(valid_gzip))] + [
        valid_gzip[:-6] + b"\x00\x00" + valid_gzip[-4:]
    ]
    objects = spark.createDataFrame(
        [(str(n), to_utc_datetime(0), data) for n, data in enumerate(variants)],
        LANDING_OBJECT,
    )
    assert {row.status for row in landing_file_audit(objects).collect()} == {"damaged"}


def walk_json_fields(obj, path=()):
    for name, value in obj.items():
        first_char = json.dumps(value)[0]
        numeric_type = "integer" if isinstance(value, int) else "decimal"
        types_by_prefix = {
            "{": "object",
            "[": "array",
            '"': "string",
            "t": "boolean",
            "f": "boolean",
            "n": "null",
        }
        yield ".".join((*path, name)), types_by_prefix.get(first_char, numeric_type)
        if first_char == "{":
            yield from walk_json_fields(value, (*path, name))


def test_schema_profile_matches_reference(spark, snapshot):
    lines = (
        connect_duckdb(snapshot)
        .sql("SELECT source_stream, line_text FROM history_lines")
        .fetchall()
    )
    counts = Counter(
        (site, *field)
        for site, text in lines
        for field in set(walk_json_fields(parse_json_object(text) or {}))
    )
    assert_rows_equal(
        queries.history_schema_census(spark, snapshot),
        [(*key, n) for key, n in counts.items()],
    )


def test_schema_profile_counts_lines_and_infers_numeric_types_from_literals(spark):
    text = (
        '{"a.b": 1, "a": {"b": 2, "": {"c": 5.0}}, "e": 1e2, "big": '
        + "9" * 5_000
        + ', "list": [{"x": 1}]}'
    )
    lines = spark.createDataFrame(
        [("north", text)], "source_stream string, line_text string"
    )
    fields = {
        "a.b": "integer",
        "a": "object",
        "a.": "object",
        "a..c": "decimal",
        "e": "decimal",
    }
    fields |= {"big": "integer", "list": "array"}
    assert_rows_equal(
        history_schema_census(lines), [("north", *field, 1) for field in fields.items()]
    )


def test_finds_duplicate_files_spanning_multiple_blocks(spark, awkward):
    duplicates = history_repeat_copies(
        load(spark, awkward, "history_lines"), lines_per_block=3
    )
    assert_matches_sql(duplicates, awkward, spec_sql("history_repeat_copies"))
    assert not duplicates.isEmpty()

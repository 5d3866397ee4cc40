"""Tests for parsing history into nested columns, checked against Python's JSON parser. Edge cases are synthetic."""

import json
import re
from decimal import Decimal

from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from heliovane.operators.envelopes import KNOWN_FIELDS, parse_history_envelopes
from heliovane.sources import queries
from tests.support import assert_rows_equal, connect_duckdb
from tests.test_raw_audits import parse_json_object

NUMBERED_LINES_SQL = """
SELECT source_stream, file_name, row_number() OVER (PARTITION BY source_stream, file_name ORDER BY line_no), line_text
FROM history_lines QUALIFY regexp_matches(line_text, '\\S')
"""


def cast_value(value, data_type):
    if isinstance(data_type, StructType):
        return (
            {
                field.name: cast_value(value.get(field.name), field.dataType)
                for field in data_type
            }
            if type(value) is dict
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [cast_value(element, data_type.elementType) for element in value]
            if type(value) is list
            else None
        )
    if isinstance(data_type, StringType):
        return value if type(value) is str else None
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(value)):
        return None
    if isinstance(data_type, DoubleType):
        return float(value)
    int_value = int(Decimal(str(value)))
    limit = 2**63 if isinstance(data_type, LongType) else 2**31
    return int_value if -limit <= int_value < limit else None


def test_known_fields_match_python_parser_at_any_depth(spark, snapshot):
    envelopes_df = queries.history_envelopes(spark, snapshot)
    rows = {row[:3]: row.asDict(recursive=True) for row in envelopes_df.collect()}
    documents = {
        line[:3]: parse_json_object(line[3])
        for line in connect_duckdb(snapshot).sql(NUMBERED_LINES_SQL).fetchall()
    }
    assert rows.keys() == documents.keys()
    for key, document in documents.items():
        assert rows[key]["is_readable"] == (document is not None)
        for name, (path, _) in KNOWN_FIELDS.items():
            value = document
            for segment in path:
                value = value.get(segment) if type(value) is dict else None
            assert rows[key][name] == cast_value(
                value, envelopes_df.schema[name].dataType
            ), (key, name)


def test_invalid_values_are_nulled_individually_and_all_fields_includes_unknown_fields(
    spark,
):
    payloads = [
        {
            "weather": [{"id": "8.9", "main": 5}, 7, {}],
            "wind": {"deg": 2**31, "gust": "3"},
            "sys": {"rise": 6},
            "x": 1,
        },
        {
            "weather": {"id": 8},
            "wind": [],
            "rain": {"1h": 0.5},
            "sys": {"set": 18.5},
            "x": [1],
            "y": {"a": 1, "A": 2},
        },
    ]
    lines_df = spark.createDataFrame(
        [(json.dumps({"_airbyte_data": data}),) for data in payloads],
        "line_text string",
    )
    parsed_df = parse_history_envelopes(lines_df, all_fields=True).selectExpr(
        "weather",
        "wind",
        "rain_1h",
        *(f"envelope._airbyte_data.{name}" for name in ("sys", "x", "y")),
    )
    assert parsed_df.collect() == [
        (
            [(8, None, None), None, (None, None, None)],
            (None, None, 3.0),
            None,
            (6, None),
            "1",
            None,
        ),
        (None, None, 0.5, (None, 18.5), "[1]", {"a": "1", "A": "2"}),
    ]


def test_scan_returns_every_nonblank_line_with_inferred_envelope(spark, snapshot):
    scanned_df = queries.scan_json_lines(spark, snapshot)
    lines = connect_duckdb(snapshot).sql(NUMBERED_LINES_SQL).fetchall()
    parse_status_df = scanned_df.withColumn("envelope", scanned_df.envelope.isNotNull())
    assert_rows_equal(
        parse_status_df,
        [(*line, parse_json_object(line[3]) is not None) for line in lines],
    )
    payload_count = sum(
        (parse_json_object(line[3]) or {}).get("_airbyte_data") is not None
        for line in lines
    )
    assert (
        scanned_df.filter("envelope._airbyte_data IS NOT NULL").count() == payload_count
    )

"""Tests for parsing history lines and stream messages. Malformed inputs are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from heliovane.operators.normalize import (
    CURRENT_LAYOUT,
    ENVELOPE_LAYOUT,
    flatten_fields,
    parse_lines,
    parse_messages,
    refine_lines,
)
from heliovane.schemas import OBSERVATION, SITE
from tests.support import assert_rows_equal, envelope, make_reading

NULL_READING = dict.fromkeys(OBSERVATION.names)


def refined(spark, lines, **options):
    lines_df = spark.createDataFrame(
        [("north", line) for line in lines], "source_stream string, line_text string"
    )
    return [row.asDict() for row in refine_lines(lines_df, **options).collect()]


def parse_to_dicts(spark, values, layout="flat"):
    messages_df = spark.createDataFrame([(value,) for value in values], "value binary")
    return [row.asDict() for row in parse_messages(messages_df, layout).collect()]


def test_history_values_are_cast_leniently(spark):
    expected = {
        "60": (60, 60, 60.0),
        "60.7": (60, 60, 60.7),
        "-60.7": (-60, -60, -60.7),
        '"60.7"': (60, 60, 60.7),
        "6.07e1": (60, 60, 60.7),
        "59.9999999999999999999": (59, 59, 60.0),
        '"-5.99999999999999999999999e1"': (-59, -59, -60.0),
        "60." + "0" * 1_200: (60, 60, 60.0),
        "9" * 1_200: (None, None, None),
        "1.7e9": (1_700_000_000, 1_700_000_000, 1.7e9),
        "1e-30": (0, 0, 1e-30),
        "2147483647.9": (2**31 - 1, 2**31 - 1, 2147483647.9),
        "2147483648": (2**31, None, 2147483648.0),
        "9223372036854775807": (2**63 - 1, None, 2.0**63),
        "9223372036854775808": (None, None, 2.0**63),
        **dict.fromkeys(
            ["1e999", "true", "null", '""', '"n/a"', '"NaN"', '"5f"', '"5\\n"', "[5]"],
            (None,) * 3,
        ),
    }
    template = '{"_airbyte_data": {"dt": ?, "main": {"humidity": ?, "temp": ?}, "clouds": {"all": 1}}}'
    rows = refined(spark, [template.replace("?", literal) for literal in expected])
    assert {
        literal: (row["dt"], row["humidity"], row["temp"])
        for literal, row in zip(expected, rows)
    } == expected
    assert all(row["clouds"] == 1 for row in rows)


def test_truncated_lines_and_trailing_content_yield_null_readings(spark):
    line = json.dumps(envelope(make_reading()))
    malformed_lines = [line[:end] for end in range(1, len(line))] + [
        line + suffix for suffix in ("x", "}", "]", line, f",{line}")
    ]
    assert refined(spark, malformed_lines) == [
        NULL_READING | {"source_stream": "north"}
    ] * len(malformed_lines)
    assert refined(spark, [f" {line}\r", "", " \t"]) == [make_reading()]


def test_end_of_document_sentinel_cannot_be_spoofed(spark):
    suffixes = [',"end of document"', ',"end of document"] junk', ",null]", ',""]']
    assert (
        refined(
            spark,
            [json.dumps(envelope(make_reading())) + suffix for suffix in suffixes],
        )
        == [NULL_READING | {SITE: "north"}] * 4
    )
    assert (
        parse_to_dicts(
            spark,
            [(json.dumps(make_reading()) + suffix).encode() for suffix in suffixes],
        )
        == [NULL_READING] * 4
    )


def test_oversized_number_does_not_affect_other_fields_or_digit_strings(spark):
    site = '\\"' + "7" * 1_200
    message = json.dumps(make_reading(site, humidity="?")).replace('"?"', "9" * 1_200)
    assert parse_to_dicts(spark, [message.encode()]) == [
        make_reading(site, humidity=None)
    ]


def test_flatten_fields_preserves_raw_text(spark):
    document = envelope(
        make_reading(
            temp="n/a",
            humidity=60.7,
            clouds=True,
            lat=None,
            lon="20.50",
            wind_speed=[1],
        )
    )
    lines_df = spark.createDataFrame(
        [(json.dumps(document),), (" ",), ("no signal",)], "line_text string"
    )
    expected = [
        ("1704110400", None, "20.50", "n/a", "60.7", "[1]", "true"),
        (None,) * 7,
    ]
    assert_rows_equal(
        flatten_fields(parse_lines(lines_df)).select(*ENVELOPE_LAYOUT), expected
    )


def test_envelope_and_current_layouts_yield_same_row(spark):
    row = make_reading()
    current_layout_line = json.dumps(
        {"_airbyte_data": {"lat": row["lat"], "lon": row["lon"], "current": row}}
    )
    assert refined(
        spark,
        [json.dumps(envelope(row)), current_layout_line],
        layouts=[ENVELOPE_LAYOUT, CURRENT_LAYOUT],
    ) == [row, row]
    assert refined(spark, [current_layout_line]) == [
        NULL_READING | {"source_stream": "north"}
    ]


def test_strict_mode_raises_on_invalid_values_but_allows_nulls(spark):
    assert refined(
        spark, [json.dumps(envelope(make_reading(temp=None)))], strict=True
    ) == [make_reading(temp=None)]
    with pytest.raises(PySparkException, match="unusable value for temp: n/a"):
        refined(spark, [json.dumps(envelope(make_reading(temp="n/a")))], strict=True)


def test_message_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        ("humidity", 60.5),
        ("humidity", 60.0),
        ("clouds", 2**31),
        ("dt", "5"),
        ("temp", "20"),
        ("lat", True),
    ]
    invalid_fields += [("source_stream", 7), ("source_stream", {"name": "north"})]
    messages = [
        json.dumps(make_reading() | {name: value}).encode()
        for name, value in invalid_fields
    ]
    assert parse_to_dicts(spark, messages) == [
        make_reading() | {name: None} for name, _ in invalid_fields
    ]


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        ("flat", [make_reading(), NULL_READING]),
        ("envelope", [NULL_READING, make_reading()]),
        ("auto", [make_reading(), make_reading()]),
    ],
)
def test_message_layouts(spark, layout, expected):
    messages = [make_reading(), envelope(make_reading(), source_stream="north")]
    assert (
        parse_to_dicts(
            spark, [json.dumps(message).encode() for message in messages], layout
        )
        == expected
    )


def test_malformed_messages_yield_null_rows(spark):
    values = [
        None,
        b"",
        b"ping",
        b"[]",
        b'[{"dt": 1}]',
        b'{"dt": 1, "x": "\xff"}',
        b'{"dt": 1, "temp": NaN}',
    ]
    assert parse_to_dicts(spark, values) == [NULL_READING] * len(values)


def test_unknown_layout_raises_value_error(spark):
    with pytest.raises(ValueError, match="layout"):
        parse_to_dicts(spark, [b"{}"], "nested")

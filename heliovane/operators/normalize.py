"""Decode raw history lines and topic messages into typed observations.

JSON is parsed once per row into a variant, inside the JVM. Unlike parsing with a fixed schema,
variant parsing rejects malformed JSON entirely and preserves each value's JSON type, so a truncated
line yields no partial reading and one invalid field doesn't affect the others.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from heliovane.functions.json_fields import (
    is_blank,
    parse_number_lenient,
    starts_with_object,
    cast_variant_strict,
    truncate_long_numbers,
)
from heliovane.schemas import OBSERVATION, SITE
from heliovane.session import built_once

Layout = Mapping[str, str]

# Mappings from a reading's fields to their dotted JSON paths in each wire format.
PAYLOAD = "_airbyte_data"
ENVELOPE_LAYOUT: Layout = {
    "dt": f"{PAYLOAD}.dt",
    "lat": f"{PAYLOAD}.coord.lat",
    "lon": f"{PAYLOAD}.coord.lon",
    "temp": f"{PAYLOAD}.main.temp",
    "humidity": f"{PAYLOAD}.main.humidity",
    "wind_speed": f"{PAYLOAD}.wind.speed",
    "clouds": f"{PAYLOAD}.clouds.all",
}
CURRENT_LAYOUT: Layout = {
    "dt": f"{PAYLOAD}.current.dt",
    "lat": f"{PAYLOAD}.lat",
    "lon": f"{PAYLOAD}.lon",
    "temp": f"{PAYLOAD}.current.temp",
    "humidity": f"{PAYLOAD}.current.humidity",
    "wind_speed": f"{PAYLOAD}.current.wind_speed",
    "clouds": f"{PAYLOAD}.current.clouds",
}
WRAPPED_MESSAGE_LAYOUT: Layout = {**ENVELOPE_LAYOUT, SITE: f"{PAYLOAD}.{SITE}"}
FLAT_MESSAGE_LAYOUT: Layout = {name: name for name in OBSERVATION.names}
SKY_CONDITION = f"{PAYLOAD}.weather[0].main"
ENVELOPE_WIND: Layout = {
    "wind_speed": f"{PAYLOAD}.wind.speed",
    "wind_deg": f"{PAYLOAD}.wind.deg",
}
CURRENT_WIND: Layout = {
    "wind_speed": f"{PAYLOAD}.current.wind_speed",
    "wind_deg": f"{PAYLOAD}.current.wind_deg",
}

MESSAGE_LAYOUTS = ("flat", "envelope", "auto")

# Generated randomly per process so it cannot collide with input text. Results do not depend on its value.
_END_SENTINEL = uuid.uuid4().hex


def with_document(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into ``document``, which is null unless the text is exactly one UTF-8 JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is
    parsed as the first element of an array whose second element must be the sentinel.
    """
    parsed = F.try_parse_json(
        F.concat(
            F.lit("["),
            truncate_long_numbers(F.col(text_col)),
            F.lit(f',"{_END_SENTINEL}"]'),
        )
    )
    has_sentinel = F.try_variant_get("document", "$[1]", "string") == _END_SENTINEL
    is_single_object = (
        starts_with_object(F.col(text_col)) & has_sentinel & F.is_valid_utf8(text_col)
    )
    return df.withColumn("document", parsed).withColumn(
        "document", F.when(is_single_object, F.col("document"))
    )


def document_variant() -> Column:
    """Return the JSON object parsed by :func:`with_document` as a variant."""
    return F.try_variant_get("document", "$[0]", "variant")


@built_once
def _extract_field(path: str, kind: str = "variant") -> Column:
    return F.try_variant_get("document", f"$[0].{path}", kind)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    A filter on decoded columns would otherwise be rewritten to reparse the JSON for each predicate.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank history lines and parse the rest into ``document``."""
    return with_document(lines.filter(~is_blank(F.col("line_text"))), "line_text")


def flatten_fields(documents: DataFrame, layout: Layout = ENVELOPE_LAYOUT) -> DataFrame:
    """Add one string column per field of ``layout``, regardless of the field's JSON type."""
    return documents.withColumns(
        {name: _extract_field(path, "string") for name, path in layout.items()}
    )


@built_once
def _typed_measures(strict: bool) -> dict[str, Column]:
    typed_cols = {}
    for name in ENVELOPE_LAYOUT:
        raw_value = F.col(name)
        typed_cols[name] = parse_number_lenient(raw_value, OBSERVATION[name].dataType)
        if strict:
            cast_error = F.raise_error(
                F.concat(F.lit(f"unusable value for {name}: "), raw_value)
            )
            typed_cols[name] = F.when(
                raw_value.isNotNull(), F.coalesce(typed_cols[name], cast_error)
            )
    return typed_cols


def cast_measures(df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the seven flattened fields to their declared types, so that all sites share one schema.

    Non-numeric or overflowing values become null; with ``strict`` they fail the job.
    """
    return df.withColumns(_typed_measures(strict))


def with_reading(
    documents: DataFrame,
    layouts: Sequence[Layout] = (ENVELOPE_LAYOUT,),
    strict: bool = False,
) -> DataFrame:
    """Add the seven typed fields of a reading, each from the first of ``layouts`` with a valid value."""
    df = cast_measures(flatten_fields(documents, layouts[0]), strict)
    for layout in layouts[1:]:
        with_previous = df.withColumn("earlier", F.struct(*layout))
        df = (
            cast_measures(flatten_fields(with_previous, layout), strict)
            .withColumns({name: F.coalesce(f"earlier.{name}", name) for name in layout})
            .drop("earlier")
        )
    return df


def refine_lines(
    lines: DataFrame,
    layouts: Sequence[Layout] = (ENVELOPE_LAYOUT,),
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one observation per non-blank history line, followed by the columns in ``keep``.

    Lines without a valid reading are retained, with their site and seven null fields.
    """
    return with_reading(parse_lines(lines), layouts, strict).select(
        *OBSERVATION.names, *keep
    )


def refine_lines_with_sky(lines: DataFrame) -> DataFrame:
    """Like :func:`refine_lines`, but add ``sky``, the primary weather condition found only in raw history."""
    sky = cast_variant_strict(_extract_field(SKY_CONDITION), StringType())
    return with_reading(parse_lines(lines)).select(*OBSERVATION.names, sky.alias("sky"))


def extract_wind_vectors(lines: DataFrame) -> DataFrame:
    """Extract the site, ``wind_speed`` and ``wind_deg`` from each non-blank history line, in either layout."""
    is_current_layout = _extract_field(
        f"{PAYLOAD}.current", "struct<dt:variant>"
    ).isNotNull()
    string_cols = {
        name: F.when(
            is_current_layout, _extract_field(CURRENT_WIND[name], "string")
        ).otherwise(_extract_field(path, "string"))
        for name, path in ENVELOPE_WIND.items()
    }
    numeric_cols = (
        parse_number_lenient(F.col(name), DoubleType()).alias(name)
        for name in string_cols
    )
    return with_pushdown_barrier(
        parse_lines(lines).withColumns(string_cols).select(SITE, *numeric_cols)
    )


def payload_text(value: Column) -> Column:
    """Decode a message's bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def _message_field(name: str, layout: str) -> Column:
    flat = _extract_field(FLAT_MESSAGE_LAYOUT[name])
    wrapped = _extract_field(WRAPPED_MESSAGE_LAYOUT[name])
    if layout == "auto":
        return F.when(F.col("is_wrapped"), wrapped).otherwise(flat)
    return flat if layout == "flat" else wrapped


@built_once
def _typed_message_fields() -> dict[str, Column]:
    return {
        field.name: cast_variant_strict(F.col(field.name), field.dataType)
        for field in OBSERVATION
    }


def decode_messages(messages: DataFrame, layout: str = "flat") -> DataFrame:
    """Add the eight observation columns and ``is_readable`` to rows with a binary ``value``.

    ``flat`` reads top-level fields, ``envelope`` the connector's nested format, and ``auto`` detects the
    layout per message. Casts are strict: a quoted number becomes null. Supports streaming DataFrames.
    """
    if layout not in MESSAGE_LAYOUTS:
        raise ValueError(f"layout must be one of {MESSAGE_LAYOUTS}, not {layout!r}")
    documents = with_document(
        messages.withColumn("payload", F.col("value").cast("string")), "payload"
    )
    return (
        documents.withColumn(
            "is_wrapped", _extract_field(PAYLOAD, "struct<dt:variant>").isNotNull()
        )
        .withColumns({name: _message_field(name, layout) for name in OBSERVATION.names})
        .withColumns(_typed_message_fields())
        .withColumn("is_readable", F.col("document").isNotNull())
        .drop("payload", "document", "is_wrapped")
    )


def parse_messages(messages: DataFrame, layout: str = "flat") -> DataFrame:
    """Return one observation per message; all eight columns are null for a malformed message."""
    return decode_messages(messages.select("value"), layout).select(*OBSERVATION.names)

"""Parse raw history into typed, nested columns so that every envelope field can be queried."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from heliovane.functions.json_fields import parse_number_lenient, cast_variant_strict
from heliovane.operators.normalize import PAYLOAD, parse_lines, document_variant

_WEATHER_CONDITIONS_TYPE = "array<struct<id:int,main:string,description:string>>"

# Maps each output column to its path in the connector's envelope and its DDL type.
KNOWN_FIELDS = {
    "raw_id": (["_airbyte_raw_id"], "string"),
    "extracted_at": (["_airbyte_extracted_at"], "bigint"),
    "dt": ([PAYLOAD, "dt"], "bigint"),
    "coord": ([PAYLOAD, "coord"], "struct<lat:double,lon:double>"),
    "main": ([PAYLOAD, "main"], "struct<temp:double,pressure:int,humidity:int>"),
    "wind": ([PAYLOAD, "wind"], "struct<speed:double,deg:int,gust:double>"),
    "clouds": ([PAYLOAD, "clouds"], "struct<all:int>"),
    "weather": ([PAYLOAD, "weather"], _WEATHER_CONDITIONS_TYPE),
    "rain_1h": ([PAYLOAD, "rain", "1h"], "double"),
    "alerts": ([PAYLOAD, "alerts"], "array<struct<event:string,description:string>>"),
    "name": ([PAYLOAD, "name"], "string"),
    "cod": ([PAYLOAD, "cod"], "int"),
    "message": ([PAYLOAD, "message"], "string"),
    "lat": ([PAYLOAD, "lat"], "double"),
    "lon": ([PAYLOAD, "lon"], "double"),
    "current": (
        [PAYLOAD, "current"],
        "struct<dt:bigint,temp:double,pressure:int,humidity:int,clouds:int,wind_speed:double,wind_deg:int,"
        f"weather:{_WEATHER_CONDITIONS_TYPE}>",
    ),
}


def _to_parsing_type(data_type: DataType) -> DataType:
    """Recursively map numeric types to strings and strings to variants, preserving the source representation."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_parsing_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parsing_type(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else StringType()


def _cast_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_value(element, data_type.elementType)
        )
    return (
        cast_variant_strict(value, data_type)
        if isinstance(data_type, StringType)
        else parse_number_lenient(value, data_type)
    )


def _to_storable_type(data_type: DataType) -> DataType:
    """Convert an inferred type to one that any table can store. Fields with conflicting types become strings."""
    if isinstance(data_type, StructType):
        if not 0 < len(data_type) == len({name.lower() for name in data_type.names}):
            return MapType(StringType(), StringType())
        return StructType(
            [
                StructField(field.name, _to_storable_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return StringType() if isinstance(data_type, VariantType | NullType) else data_type


def with_inferred_envelope(documents: DataFrame) -> DataFrame:
    """Add a nested ``envelope`` column with the merged schema of all parsed lines. Inference takes an extra pass."""
    inferred_ddl = documents.agg(F.schema_of_variant_agg(document_variant())).first()[0]
    data_type = _to_storable_type(
        DataType.fromDDL(
            re.sub(
                r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", inferred_ddl
            )
        )
    )
    return documents.withColumn("envelope", document_variant().try_cast(data_type))


def parse_history_envelopes(lines: DataFrame, all_fields: bool = False) -> DataFrame:
    """Parse each non-blank history line into ``is_readable`` and the :data:`KNOWN_FIELDS`, dropping the raw text.

    A missing or invalid value nulls only that field, at any depth. ``all_fields`` also adds the inferred ``envelope``.
    """
    documents = (
        with_inferred_envelope(parse_lines(lines)) if all_fields else parse_lines(lines)
    )
    raw_cols, typed_cols = {}, {}
    for name, (path, ddl) in KNOWN_FIELDS.items():
        data_type = DataType.fromDDL(ddl)
        json_path = "".join(f"['{key}']" for key in path)
        raw_cols[name] = F.try_variant_get(
            document_variant(),
            f"${json_path}",
            _to_parsing_type(data_type).simpleString(),
        )
        typed_cols[name] = _cast_value(F.col(name), data_type)
    flagged = documents.withColumn("is_readable", F.col("document").isNotNull())
    return (
        flagged.withColumns(raw_cols)
        .withColumns(typed_cols)
        .drop("line_text", "document")
    )

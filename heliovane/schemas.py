"""The lake's table schemas, declared once and shared by batch and streaming jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SITE = "source_stream"

READING_KEY = ("dt", SITE)
"""Natural key of a reading: epoch second and site. Uniqueness is not enforced upstream.

The time comes first because Spark sorts fastest on a key's eight-byte prefix, which site names tend to share.
"""

READING_VALUES = ("lat", "lon", "temp", "humidity", "wind_speed", "clouds")
"""Value columns of a reading, in the order used to compare conflicting versions."""

MEASURES = ("temp", "humidity", "wind_speed", "clouds")

SCORE_INPUTS = ("dt", "temp", "wind_speed", "clouds")


def extend(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to ``base`` as nullable fields."""
    return StructType(
        [
            *base.fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


OBSERVATION = extend(
    StructType(),
    dt=LongType(),
    lat=DoubleType(),
    lon=DoubleType(),
    temp=DoubleType(),
    humidity=IntegerType(),
    wind_speed=DoubleType(),
    clouds=IntegerType(),
    source_stream=StringType(),
)
"""Schema of the refined and raw-stream tables."""

PROCESSED = extend(
    OBSERVATION,
    timestamp_str=StringType(),
    obs_date=DateType(),
    obs_hour=IntegerType(),
    obs_month=IntegerType(),
)
"""Schema of the processed-stream table: observations with derived date and time columns."""

GOLD = extend(PROCESSED, solar_potential=DoubleType(), wind_potential=DoubleType())
"""Schema of the gold tables: processed observations with solar and wind scores."""

LANDED = extend(OBSERVATION, landed_at=TimestampType())
"""Streaming observations with their ingestion timestamp."""

SITE_CONFIG = extend(
    StructType(),
    source_stream=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
    time_zone=StringType(),
)
"""Configured sites with their coordinates and IANA time zones."""

LANDING_OBJECT = extend(
    StructType(),
    object_key=StringType(),
    last_modified=TimestampType(),
    content=BinaryType(),
)
"""Landing files written by the connector, keyed by path relative to the lake root."""

HISTORY_LINE = extend(
    StructType(),
    source_stream=StringType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)
"""Raw lines of the archived JSON files."""

MESSAGE = extend(
    StructType(), msg_offset=LongType(), sent_at=TimestampType(), value=BinaryType()
)
"""Undecoded messages from the live topic."""

FAULT_TICKET = extend(
    StructType(),
    ticket_id=LongType(),
    source_stream=StringType(),
    sensor=StringType(),
    first_dt=LongType(),
    last_dt=LongType(),
)
"""Maintenance log entries, entered manually by technicians."""

"""Standalone queries for inspecting individual decoding, scoring and cleaning steps on a lake or snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators import cleaning, gold, normalize
from heliovane.operators.normalize import CURRENT_LAYOUT, ENVELOPE_LAYOUT
from heliovane.schemas import SITE
from heliovane.sources.tables import Source, load, load_gold, load_repartitioned


def flatten_envelope(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the seven fields of each history line as strings, before casting."""
    documents = normalize.parse_lines(
        load_repartitioned(spark, source, "history_lines")
    )
    return normalize.flatten_fields(documents).select(
        SITE, "file_name", "line_no", *ENVELOPE_LAYOUT
    )


def cast_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the seven fields of each history line to their declared types."""
    return normalize.cast_measures(flatten_envelope(spark, source))


def flatten_current_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Parse observations from history that mixes the standard envelope with the 'current' layout."""
    lines = load_repartitioned(spark, source, "history_lines")
    return normalize.refine_lines(lines, [ENVELOPE_LAYOUT, CURRENT_LAYOUT])


def decode_payload(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each message's bytes as UTF-8."""
    payload = normalize.payload_text(F.col("value")).alias("payload")
    return load(spark, source, "topic_messages").select("msg_offset", payload)


def parse_payload(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each message with the flat observation schema and flag whether parsing succeeded."""
    return normalize.decode_messages(
        load_repartitioned(spark, source, "topic_messages")
    ).drop("sent_at", "value")


def gold_local_time(spark: SparkSession, source: Source) -> DataFrame:
    """Score readings in each site's local time, so that daylight hours are correct in every time zone."""
    return gold.to_local_gold(
        load(spark, source, "readings"), load(spark, source, "sites")
    )


def filter_daylight(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the gold table to daylight hours."""
    return gold.filter_daylight_hours(load_gold(spark, source))


def union_batch_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Union refined and processed-stream rows by column name."""
    stream_readings = gold.with_calendar(
        load(spark, source, "stream_readings").drop("landed_at")
    )
    return gold.union_tables(load(spark, source, "readings"), stream_readings)


def drop_incomplete(spark: SparkSession, source: Source) -> DataFrame:
    """Drop readings that are missing a field required for scoring."""
    return cleaning.drop_incomplete(load(spark, source, "readings"))


def dedupe_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate readings to one per site and second."""
    return cleaning.dedupe_observations(load(spark, source, "readings"))

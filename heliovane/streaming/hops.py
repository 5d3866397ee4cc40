"""Ingestion stages: messages to the raw-stream table, then raw-stream to the processed-stream table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from heliovane.operators.gold import union_tables, with_calendar
from heliovane.operators.normalize import (
    decode_messages,
    with_pushdown_barrier,
    parse_messages,
)
from heliovane.schemas import LANDED, OBSERVATION, SITE, extend
from heliovane.sources import folders
from heliovane.sources.lake import Lake
from heliovane.sources.parquet import read_table
from heliovane.sources.tables import with_landing_time
from heliovane.streaming.progress import observe_input_metrics, monitor_query
from heliovane.streaming.runner import (
    Run,
    append_stream,
    read_table_stream,
    start_fan_out,
)

ACCEPTED = "accepted"
NO_KEY = "no_key"
UNREADABLE = "unreadable"

RAW_HOP = "raw-streaming"
PROCESSED_HOP = "processed-streaming"


def start_raw_stage(
    messages: DataFrame, raw_path: str, run: Run, layout: str = "flat"
) -> StreamingQuery:
    """Parse each message of any stream with a binary ``value`` and append it as one typed row, even if all null."""
    return append_stream(
        parse_messages(observe_input_metrics(messages), layout), raw_path, run
    )


def start_processed_stage(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    run: Run,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the raw-stream table, add calendar columns and append partitioned by site, without filtering or merging.

    A long-running query may start before the raw stage; a one-off run requires its input to exist.
    """
    if run.every is not None:
        folders.make_folder(spark, raw_path)
    observations = read_table_stream(
        spark, raw_path, OBSERVATION, max_files_per_trigger
    )
    return append_stream(
        observe_input_metrics(observations),
        processed_path,
        run,
        SITE,
        derive=with_calendar,
    )


def read_readings_stream(
    spark: SparkSession, raw_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream readings with their ``landed_at`` from the raw-stream table, as input for the live tables."""
    return with_landing_time(
        read_table_stream(spark, raw_path, LANDED, max_files_per_trigger)
    )


def catch_up_raw(messages: DataFrame, lake: Lake, layout: str = "flat") -> None:
    """Run a lake's raw stage on all available messages."""
    query = start_raw_stage(
        messages, lake.raw_stream, Run(lake.checkpoint(RAW_HOP)), layout
    )
    monitor_query(messages.sparkSession, query, lake.raw_stream)


def catch_up_processed(spark: SparkSession, lake: Lake) -> None:
    """Run a lake's processed stage on the rows committed by the raw stage."""
    run = Run(lake.checkpoint(PROCESSED_HOP))
    monitor_query(
        spark,
        start_processed_stage(spark, lake.raw_stream, lake.processed_stream, run),
        lake.processed_stream,
    )


def catch_up(messages: DataFrame, lake: Lake, layout: str = "flat") -> None:
    """Run both stages, each from its own checkpoint, until all available messages are processed."""
    catch_up_raw(messages, lake, layout)
    catch_up_processed(messages.sparkSession, lake)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode both flat and wrapped messages and add a validation ``status`` column."""
    has_key = F.col("dt").isNotNull() & (F.col(SITE) != "")
    status = (
        F.when(~F.col("is_readable"), UNREADABLE)
        .when(has_key, ACCEPTED)
        .otherwise(NO_KEY)
    )
    return with_pushdown_barrier(
        decode_messages(messages, "auto")
        .withColumn("status", status)
        .drop("is_readable")
    )


def start_validated_ingest(
    messages: DataFrame, raw_path: str, dead_letter_path: str, run: Run
) -> StreamingQuery:
    """Route valid messages to the raw-stream table and the rest, with their payloads, to the dead-letter table.

    Each batch is read and decoded once, and both tables are written under the same batch id.
    """
    is_accepted = F.col("status") == ACCEPTED
    routes = {
        raw_path: lambda df: df.filter(is_accepted).drop("value", "status"),
        dead_letter_path: lambda df: df.filter(~is_accepted),
    }
    return start_fan_out(
        classify_messages(observe_input_metrics(messages)), routes, run
    )


def read_ingest_outcomes(
    spark: SparkSession, raw_path: str, dead_letter_path: str
) -> DataFrame:
    """Return the offset, status and parsed fields of every accepted or rejected message."""
    schema = extend(OBSERVATION, msg_offset=LongType())
    accepted_df = read_table(spark, raw_path, schema).withColumn(
        "status", F.lit(ACCEPTED)
    )
    rejected_df = read_table(
        spark, dead_letter_path, extend(schema, status=StringType())
    )
    return union_tables(accepted_df, rejected_df).select(
        "msg_offset", "status", *OBSERVATION.names
    )

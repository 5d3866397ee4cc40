"""Read a Kafka topic as a streaming DataFrame with ``msg_offset``, ``sent_at`` and ``value`` columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliovane.schemas import MESSAGE
from heliovane.streaming.runner import Run, append_stream, read_table_stream

DEFAULT_TOPIC = "weather_stream"


def broker_options(
    servers: str, topic: str, messages_per_batch: int | None = None
) -> dict[str, str]:
    """Build the Kafka source options.

    The first run starts at the earliest offset; later runs resume from the checkpoint. The job fails
    if messages expire before they are read, which prevents silent data loss.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if messages_per_batch is not None:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options


def from_broker_records(records: DataFrame) -> DataFrame:
    """Map Kafka columns to the lake's column names. Offsets are unique only within a ``msg_partition``."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        "value",
        F.col("partition").alias("msg_partition"),
    )


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    messages_per_batch: int | None = None,
    extra_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Offset ranges are split across all cores, so even a topic with one partition is decoded in parallel.
    """
    options = {
        **broker_options(servers, topic, messages_per_batch),
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **(extra_options or {}),
    }
    return from_broker_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def start_mirror(messages: DataFrame, mirror_path: str, run: Run) -> StreamingQuery:
    """Append raw messages and their offsets to a mirror table to preserve them beyond Kafka's retention period."""
    return append_stream(messages, mirror_path, run)


def read_mirror_stream(
    spark: SparkSession, mirror_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the mirror table from the beginning, as a drop-in replacement for a Kafka subscription."""
    return read_table_stream(spark, mirror_path, MESSAGE, files_per_batch)

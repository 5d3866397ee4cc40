"""Incrementally sessionize streamed readings into periods of continuous reporting for each site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructType

from heliovane.functions.timeparts import DAY, HOUR, floor_to, epoch_to_partition_date
from heliovane.operators.cleaning import filter_non_null_keys
from heliovane.operators.series import merge_spans
from heliovane.schemas import SITE, extend
from heliovane.streaming.merging import MergeRule, read_merged, start_merging
from heliovane.streaming.runner import Run

SESSIONS_SCHEMA = extend(
    StructType(),
    source_stream=StringType(),
    first_dt=LongType(),
    last_dt=LongType(),
    n_readings=LongType(),
    last_date=DateType(),
)


def _merge_sessions(spans: DataFrame, max_pause: int) -> DataFrame:
    return merge_spans(spans, [SITE], max_pause).withColumn(
        "last_date", epoch_to_partition_date(F.col("last_dt"))
    )


def sessionize_readings(readings: DataFrame, max_pause: int = HOUR) -> DataFrame:
    """Group a batch of readings into sessions. Readings in the same ``max_pause`` time bucket share a session."""
    buckets = filter_non_null_keys(readings).groupBy(
        SITE, floor_to(F.col("dt"), max_pause + 1).alias("slot")
    )
    spans = buckets.agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("n_readings"),
    )
    return _merge_sessions(spans, max_pause)


def _find_mergeable_sessions(
    existing_df: DataFrame, incoming_df: DataFrame, max_pause: int
) -> DataFrame:
    """Find existing sessions that an incoming session overlaps or extends, using a range join bucketed by day."""

    def explode_days(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / DAY), F.floor(end / DAY))).alias(
            "day"
        )

    first_dt = F.col("first_dt")
    last_dt = F.col("last_dt")
    lower_bound = first_dt.cast("double") - max_pause
    upper_bound = last_dt.cast("double") + max_pause
    ranges_df = incoming_df.select(
        SITE,
        lower_bound.alias("earliest"),
        upper_bound.alias("latest"),
        explode_days(lower_bound, upper_bound),
    )
    candidates_df = existing_df.filter(
        F.col("last_date")
        >= incoming_df.agg(epoch_to_partition_date(F.min(lower_bound))).first()[0]
    )
    joined_df = candidates_df.select("*", explode_days(first_dt, last_dt)).join(
        ranges_df, ["day", SITE]
    )
    return joined_df.filter(
        (first_dt <= F.col("latest")) & (last_dt >= F.col("earliest"))
    ).select(*existing_df.columns)


def _rule(max_pause: int) -> MergeRule:
    return MergeRule(
        SESSIONS_SCHEMA,
        lambda spans: _merge_sessions(spans, max_pause),
        "last_date",
        lambda existing_df, incoming_df: _find_mergeable_sessions(
            existing_df, incoming_df, max_pause
        ),
    )


def start_reporting_sessions(
    stream: DataFrame, table: str, run: Run, max_pause: int = HOUR
) -> StreamingQuery:
    """Maintain one row per session. An arbitrarily late reading can merge two sessions into one that replaces both.

    Sessions are partitioned by end date, so partitions that predate the new readings are pruned.
    """
    return start_merging(
        stream,
        table,
        run,
        _rule(max_pause),
        lambda batch_df: sessionize_readings(batch_df, max_pause),
    )


def read_reporting_sessions(
    spark: SparkSession, table: str, max_pause: int = HOUR
) -> DataFrame:
    """Read each session's start time, end time and reading count. ``max_pause`` must match the writer's value."""
    return read_merged(spark, table, _rule(max_pause)).drop("last_date")

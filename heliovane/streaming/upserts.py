"""Streaming sinks that maintain the latest-version, deduplicated and current-conditions reading tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.functions.timeparts import epoch_to_partition_date
from heliovane.operators.cleaning import (
    filter_valid_keys,
    select_max_row_per_key,
    filter_non_null_keys,
)
from heliovane.operators.gold import to_gold
from heliovane.operators.joins import build_span_filter, prepare_lookup_table
from heliovane.schemas import (
    LANDED,
    OBSERVATION,
    READING_KEY,
    READING_VALUES,
    SITE,
    extend,
)
from heliovane.sources.parquet import append_rows, read_optional, read_partitions
from heliovane.streaming.merging import MergeRule, read_merged, start_merging
from heliovane.streaming.runner import Run, for_each_batch

DISTINCT_READINGS_SCHEMA = extend(OBSERVATION, obs_date=DateType())

# Current conditions have no date to partition by, so sites are hashed into this many buckets.
_NUM_SITE_BUCKETS = 16


def _with_obs_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("obs_date", epoch_to_partition_date(F.col("dt")))


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each reading.

    Historical rows have a null ``landed_at``, which sorts lowest, so streamed versions take precedence.
    """
    return _with_obs_date(
        select_max_row_per_key(rows, READING_KEY, ["landed_at", *READING_VALUES])
    )


LATEST_VERSIONS_RULE = MergeRule(
    extend(LANDED, obs_date=DateType()), _get_latest_versions, "obs_date"
)


def start_refined_upsert(
    stream: DataFrame, table: str, run: Run, history: DataFrame
) -> StreamingQuery:
    """Backfill history on the first run, then upsert new and corrected readings in each micro-batch."""

    def build_initial_load() -> DataFrame:
        return _get_latest_versions(
            filter_valid_keys(history).withColumn(
                "landed_at", F.lit(None).cast("timestamp_ltz")
            )
        )

    return start_merging(
        filter_valid_keys(stream),
        table,
        run,
        LATEST_VERSIONS_RULE,
        _with_obs_date,
        build_initial_load,
    )


def read_refined_upsert(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest version of each reading with its ``origin`` (batch or stream)."""
    origin = F.when(F.col("landed_at").isNull(), "batch").otherwise("stream")
    return read_merged(spark, table, LATEST_VERSIONS_RULE).select(
        *OBSERVATION.names, origin.alias("origin")
    )


def append_deduplicated(readings: DataFrame, table: str) -> None:
    """Append the distinct readings that are not already in the table.

    Only the incoming time range of each date partition is scanned, and only stored rows whose hash matches
    an incoming reading are shuffled. Deduplicating against the table itself makes the call idempotent,
    even after a partial write.
    """
    incoming_df = _with_obs_date(
        filter_non_null_keys(readings).select(*OBSERVATION.names)
    )
    daily_spans = (
        incoming_df.groupBy(F.col("obs_date").cast("string"))
        .agg(F.min("dt"), F.max("dt"))
        .collect()
    )
    existing_df = read_partitions(
        readings.sparkSession,
        table,
        DISTINCT_READINGS_SCHEMA,
        "obs_date",
        [span[0] for span in daily_spans],
    )

    row_hash = F.xxhash64(*OBSERVATION.names)
    incoming_hashes_df = prepare_lookup_table(
        incoming_df.select(row_hash.alias("wanted"))
    )
    candidates_df = existing_df.filter(
        build_span_filter(span[1:] for span in daily_spans)
    ).join(incoming_hashes_df, row_hash == F.col("wanted"), "left_semi")
    join_condition = [
        incoming_df[name].eqNullSafe(candidates_df[name]) for name in OBSERVATION.names
    ]
    append_rows(
        incoming_df.distinct().join(candidates_df, join_condition, "left_anti"),
        table,
        "obs_date",
    )


def start_dedupe(stream: DataFrame, table: str, run: Run) -> StreamingQuery:
    """Write the stream to the table, dropping exact duplicates however late they arrive. All revisions are kept."""
    return for_each_batch(
        stream, lambda batch_df, _: append_deduplicated(batch_df, table), run
    )


def read_deduped(spark: SparkSession, table: str) -> DataFrame:
    """Return the deduplicated readings."""
    return read_optional(spark, table, DISTINCT_READINGS_SCHEMA).select(
        *OBSERVATION.names
    )


def _get_latest_per_site(rows: DataFrame) -> DataFrame:
    latest_df = select_max_row_per_key(
        rows,
        [SITE],
        ["dt", "landed_at", *READING_VALUES, "solar_potential", "wind_potential"],
    )
    return latest_df.withColumn(
        "site_group", F.pmod(F.hash(SITE), F.lit(_NUM_SITE_BUCKETS))
    )


CURRENT_CONDITIONS_RULE = MergeRule(
    extend(
        LANDED,
        solar_potential=DoubleType(),
        wind_potential=DoubleType(),
        site_group=IntegerType(),
    ),
    _get_latest_per_site,
    "site_group",
)


def start_latest_reading(
    stream: DataFrame, table: str, run: Run, scoring: ScoringConfig = DEFAULT_SCORING
) -> StreamingQuery:
    """Upsert the latest scored reading for each site.

    Late readings never overwrite newer ones. Readings timestamped after their landing time are dropped
    so that clock skew cannot block later updates.
    """
    valid_df = filter_non_null_keys(stream).filter(
        F.col("dt") <= F.unix_seconds("landed_at")
    )
    return start_merging(
        to_gold(valid_df, scoring),
        table,
        run,
        CURRENT_CONDITIONS_RULE,
        _get_latest_per_site,
    )


def read_latest_reading(spark: SparkSession, table: str) -> DataFrame:
    """Return the current conditions and scores for each site."""
    return read_merged(spark, table, CURRENT_CONDITIONS_RULE).drop(
        "landed_at", "site_group"
    )

"""Unified gold: batch history and streamed readings scored together."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.operators.cleaning import filter_valid_keys, select_max_row_per_key
from heliovane.operators.gold import (
    union_tables,
    to_gold,
    with_calendar,
    with_hour,
    with_scores,
)
from heliovane.schemas import (
    GOLD,
    OBSERVATION,
    PROCESSED,
    READING_KEY,
    READING_VALUES,
    SITE,
)
from heliovane.sources.parquet import read_optional, read_required, replace_table

log = logging.getLogger(__name__)


def publish_unified(
    spark: SparkSession,
    refined: str,
    processed_stream: str,
    unified: str,
    full_calendar: bool = False,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Overwrite unified gold with the union of batch rows and committed stream rows, without deduplication.

    Only ``obs_hour`` is derived for batch rows, so their other calendar columns are null, or absent
    if the stream table is missing or empty. Set ``full_calendar`` to populate them for every row.
    A stream table that exists but cannot be read fails the job, so its rows are never silently dropped.
    """
    readings = read_required(spark, refined, OBSERVATION)
    streamed = read_optional(spark, processed_stream, PROCESSED)
    if streamed.isEmpty():
        log.warning(
            "no streamed rows at %s; publishing batch history alone", processed_stream
        )
    else:
        readings = union_tables(readings, streamed)
    with_time_columns = with_calendar if full_calendar else with_hour
    return replace_table(
        readings,
        unified,
        SITE,
        derive=lambda df: with_scores(with_time_columns(df), scoring),
    )


def unify_deduped(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """Union and deduplicate readings by key, preferring batch over stream and recording the source in ``origin``."""
    combined = union_tables(
        batch.select(*OBSERVATION.names, F.lit(True).alias("is_batch")),
        streamed.select(*OBSERVATION.names, F.lit(False).alias("is_batch")),
    )
    deduplicated = select_max_row_per_key(
        filter_valid_keys(combined), READING_KEY, ["is_batch", *READING_VALUES]
    )
    origin = F.when(F.col("is_batch"), "batch").otherwise("stream")
    return deduplicated.select(*OBSERVATION.names, origin.alias("origin"))


def publish_unified_deduped(
    spark: SparkSession,
    refined: str,
    stream_path: str,
    unified: str,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Overwrite unified gold with scored :func:`unify_deduped` output for the refined table and either stream table."""
    batch = read_required(spark, refined, OBSERVATION)
    streamed = read_optional(spark, stream_path, OBSERVATION)
    return replace_table(
        unify_deduped(batch, streamed),
        unified,
        SITE,
        derive=lambda df: to_gold(df, scoring).select(*GOLD.names, "origin"),
    )

"""Completeness and consistency checks for batch readings, and reconciliation against the stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions.limits import has_out_of_range_value
from heliovane.functions.stats import rows_differ
from heliovane.functions.timeparts import epoch_to_date
from heliovane.operators.cleaning import filter_non_null_keys
from heliovane.operators.gold import union_tables
from heliovane.operators.joins import filter_to_matching_dates
from heliovane.schemas import MEASURES, READING_KEY, READING_VALUES, SITE


def reading_quality_profile(readings: DataFrame) -> DataFrame:
    """Count nulls, out-of-range readings, duplicates and keys with conflicting values per site."""
    key_stats = readings.groupBy(*READING_KEY).agg(
        F.count("*").alias("n_rows"),
        *(F.count(name).alias(f"n_{name}") for name in MEASURES),
        F.count_if(has_out_of_range_value()).alias("n_impossible"),
        rows_differ(READING_VALUES).alias("is_conflicting"),
    )
    n_rows = F.col("n_rows")
    has_timestamp = F.col("dt").isNotNull()
    return key_stats.groupBy(SITE).agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(has_timestamp, 0).otherwise(n_rows)).alias("n_null_dt"),
        *(
            F.sum(n_rows - F.col(f"n_{name}")).alias(f"n_null_{name}")
            for name in MEASURES
        ),
        F.sum("n_impossible").alias("n_impossible"),
        F.sum(F.when(has_timestamp, n_rows - 1).otherwise(0)).alias("n_surplus"),
        F.count_if(has_timestamp & F.col("is_conflicting")).alias("n_conflicting"),
    )


def batch_stream_reconcile(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Count batch-only, stream-only, matching and conflicting reading keys for each site and date in the stream.

    The large batch history is filtered to the stream's dates before it is shuffled.
    """
    stream = filter_non_null_keys(stream)
    combined = union_tables(
        filter_to_matching_dates(filter_non_null_keys(batch), stream).withColumn(
            "streamed", F.lit(False)
        ),
        stream.withColumn("streamed", F.lit(True)),
    )
    key_flags = combined.groupBy(*READING_KEY).agg(
        F.bool_or(~F.col("streamed")).alias("in_batch"),
        F.bool_or("streamed").alias("in_stream"),
        rows_differ(READING_VALUES).alias("differs"),
    )
    in_batch = F.col("in_batch")
    in_stream = F.col("in_stream")
    differs = F.col("differs")
    daily_counts = key_flags.groupBy(
        SITE, epoch_to_date(F.col("dt")).alias("obs_date")
    ).agg(
        F.count_if(~in_stream).alias("n_batch_only"),
        F.count_if(~in_batch).alias("n_stream_only"),
        F.count_if(in_batch & in_stream & ~differs).alias("n_matching"),
        F.count_if(in_batch & in_stream & differs).alias("n_conflicting"),
    )
    return daily_counts.filter(
        F.col("n_stream_only") + F.col("n_matching") + F.col("n_conflicting") > 0
    )

"""Entry points for running the data quality audits on a lake or snapshot."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.operators.gold import union_tables
from heliovane.quality import coverage, feed, raw_files, readings, timeline
from heliovane.sources.parquet import replace_table
from heliovane.sources.restore import scratch_lake
from heliovane.sources.tables import (
    Source,
    load,
    load_with_small_splits,
    load_repartitioned,
)


def landing_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each landing file decompresses and contains valid JSON lines."""
    return raw_files.landing_file_audit(
        load_repartitioned(spark, source, "landing_objects")
    )


def history_repeat_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Find history files that duplicate an earlier file from the same site."""
    return raw_files.history_repeat_copies(load(spark, source, "history_lines"))


def history_truncated_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Find truncated history files and their corresponding full copies."""
    return raw_files.history_truncated_copies(load(spark, source, "history_lines"))


def history_schema_census(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the field paths and JSON types in each site's raw history."""
    return raw_files.history_schema_census(
        load_repartitioned(spark, source, "history_lines")
    )


def reading_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls, out-of-range readings and duplicates per site."""
    return readings.reading_quality_profile(
        load_with_small_splits(spark, source, "readings")
    )


def batch_stream_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile batch and stream readings per site and date."""
    return readings.batch_stream_reconcile(
        load(spark, source, "readings"), load(spark, source, "stream_readings")
    )


def reading_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps of more than six hours in each site's readings."""
    return timeline.reading_gaps(load(spark, source, "readings"))


def stuck_sensor_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of constant temperature or wind speed that indicate a stuck sensor."""
    return timeline.stuck_sensor_runs(load(spark, source, "readings"))


def hourly_resample(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each site's readings to hourly intervals, interpolating gaps of up to six hours."""
    return timeline.hourly_resample(load(spark, source, "readings"))


def site_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report data freshness per site, including inactive and unconfigured sites."""
    return feed.site_freshness(
        *(
            load(spark, source, name)
            for name in ("sites", "readings", "stream_readings")
        )
    )


def site_name_aliases(spark: SparkSession, source: Source) -> DataFrame:
    """Match unconfigured site names in the stream to their likely configured sites."""
    return feed.site_name_aliases(
        load(spark, source, "sites"), load(spark, source, "stream_readings")
    )


def stream_delay_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report ingestion delays and out-of-order readings per site."""
    return feed.stream_delay_report(load(spark, source, "stream_readings"))


def approx_distinct_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct readings and sites per day, per month and overall from stored daily sketches."""
    all_readings = union_tables(
        load(spark, source, "readings"), load(spark, source, "stream_readings")
    )
    daily_sketches = replace_table(
        coverage.build_daily_summaries(all_readings),
        scratch_lake(spark).analytics("daily_sketches"),
    )
    return coverage.estimate_distinct_counts(daily_sketches)

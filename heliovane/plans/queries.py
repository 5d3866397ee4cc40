"""Entry points for running the batch jobs on a lake or snapshot. Each run uses an isolated scratch lake."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.plans import archive, gold, refine, unified
from heliovane.plans.business_report import write_business_report
from heliovane.plans.cleanup import clean_scratch_landing
from heliovane.plans.lake_runs import (
    run_daily_batch,
    run_landing_to_gold,
    run_whole_lake,
)
from heliovane.schemas import GOLD, SITE
from heliovane.session import with_max_split_bytes
from heliovane.sources import folders
from heliovane.sources.listing import site_files_in_inventory
from heliovane.sources.parquet import replace_table
from heliovane.sources.restore import (
    create_lake_with_history,
    restore_gold_csv,
    restore_history,
    restore_landing_from_source,
    restore_processed_stream,
    scratch_lake,
)
from heliovane.sources.tables import (
    SHORT_SPLIT_BYTES,
    Source,
    landing_prefix,
    load,
    load_landing_metadata,
    load_repartitioned,
    table_path,
)
from heliovane.streaming.replay import split_by_arrival
from heliovane.streaming.topic import read_mirror_stream

RUN_TIME = datetime(2025, 3, 15, 6, tzinfo=timezone.utc)
CLEANUP_CUT_OFF = datetime(2025, 3, 8, tzinfo=timezone.utc)
BUSIEST_SITE = "weather_altobrisal"


def _load_landing_listing(spark: SparkSession, source: Source) -> DataFrame:
    inventory = load_landing_metadata(spark, source)
    return site_files_in_inventory(
        inventory, load(spark, source, "sites"), landing_prefix(source)
    )


def list_landing_files(spark: SparkSession, source: Source) -> DataFrame:
    """List the landing files of every configured site, with their modification times and sizes."""
    modified_epoch = F.unix_seconds("last_modified").alias("modified_epoch")
    return _load_landing_listing(spark, source).select(
        SITE, "object_key", modified_epoch, "size_bytes"
    )


def latest_file(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest landing file for each site."""
    return archive.get_latest_files(_load_landing_listing(spark, source), SITE)


def archive_name(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the history key that each landing file would be archived under at ``run_time``."""
    history_key = archive.history_key(F.col(SITE), F.col("object_key"), run_time)
    return _load_landing_listing(spark, source).select(
        SITE, "object_key", history_key.alias("history_key")
    )


def job_archive_latest(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Archive each site's latest landing file and return the manifest."""
    lake = scratch_lake(spark)
    inventory = restore_landing_from_source(spark, source, lake)
    return archive.archive_latest(
        load(spark, source, "sites"), lake, run_time, inventory
    ).copies


def archive_catch_up(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Archive every landing file missing from history and return the manifest."""
    lake = create_lake_with_history(spark, source)
    inventory = restore_landing_from_source(spark, source, lake)
    return archive.archive_missing(
        load(spark, source, "sites"), lake, run_time, inventory
    )


def landing_cleanup(
    spark: SparkSession, source: Source, cut_off: datetime = CLEANUP_CUT_OFF
) -> DataFrame:
    """Delete expired landing files whose lines are all archived, and report why each remaining file is retained."""
    lake = create_lake_with_history(spark, source)
    sites = load(spark, source, "sites")
    inventory = restore_landing_from_source(spark, source, lake)
    return clean_scratch_landing(
        sites, lake, cut_off, lake.path("logs/landing_cleanup"), inventory
    )


def job_refine(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the refined table from gzipped JSON history."""
    lake = create_lake_with_history(spark, source)
    return refine.rebuild_refined(spark, lake.history, lake.refined)


def refine_validated(spark: SparkSession, source: Source) -> DataFrame:
    """Refine history, quarantining invalid lines and keeping the latest archived version of each reading."""
    lake = scratch_lake(spark)
    lines = load_repartitioned(spark, source, "history_lines")
    return refine.refine_validated(
        lines, lake.refined, lake.path("quarantine/weather")
    ).clean


def refine_new_files(spark: SparkSession, source: Source, runs: int = 2) -> DataFrame:
    """Load the refined table incrementally, replaying all history files in archive order over several runs."""
    lake = scratch_lake(spark)
    lines = load(spark, source, "history_lines")
    for batch in split_by_arrival(
        lines, archive.archive_sort_key(F.col("file_name")), runs
    ):
        restore_history(batch, lake)
        refined = refine.refine_new_files(
            spark, lake.history, lake.refined, lake.checkpoint("refine")
        )
    return refined


def job_gold(spark: SparkSession, source: Source) -> DataFrame:
    """Score the refined table and publish it as Parquet partitioned by site and as CSV."""
    lake = scratch_lake(spark)
    return gold.publish_gold(
        spark, table_path(source, "readings"), lake.gold, lake.gold_csv
    )


def filter_site(
    spark: SparkSession, source: Source, site: str = BUSIEST_SITE
) -> DataFrame:
    """Publish gold for all sites, then read one site's partition."""
    lake = scratch_lake(spark)
    gold.publish_gold(spark, table_path(source, "readings"), lake.gold)
    return gold.read_site(spark, lake.gold, site)


def gold_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill gold from the stream and return a summary for each affected site and date."""
    lake = scratch_lake(spark)
    gold.publish_gold(spark, table_path(source, "readings"), lake.gold)
    return gold.backfill_gold(load(spark, source, "stream_readings"), lake.gold)


def job_daily_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Run the daily batch pipeline from history files through refined to gold."""
    return run_daily_batch(spark, create_lake_with_history(spark, source))


def job_landing_to_gold(
    spark: SparkSession,
    source: Source,
    landing_folder: str = "in/drop/",
    history_folder: str = "vault/json/",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the full batch pipeline from landing files to gold, using custom landing and history prefixes."""
    lake = create_lake_with_history(
        spark, source, landing_prefix=landing_folder, history_prefix=history_folder
    )
    return run_landing_to_gold(
        load(spark, source, "sites"),
        lake,
        run_time,
        restore_landing_from_source(spark, source, lake),
    )


def job_unified_gold(spark: SparkSession, source: Source) -> DataFrame:
    """Score batch and streamed readings together as unified gold."""
    lake = scratch_lake(spark)
    restore_processed_stream(load(spark, source, "stream_readings"), lake)
    refined_path = table_path(source, "readings")
    return unified.publish_unified(
        spark, refined_path, lake.processed_stream, lake.unified_gold
    ).to(GOLD)


def job_unified_gold_no_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Publish unified gold from batch data only, first with a missing stream directory and then with an empty one."""
    lake = scratch_lake(spark)
    refined_path = table_path(source, "readings")
    unified.publish_unified(
        spark, refined_path, lake.processed_stream, lake.unified_gold
    )
    folders.make_folder(spark, lake.processed_stream)
    return unified.publish_unified(
        spark, refined_path, lake.processed_stream, lake.unified_gold
    )


def unified_gold_deduped(spark: SparkSession, source: Source) -> DataFrame:
    """Publish unified gold, deduplicated by reading key."""
    refined_path = table_path(source, "readings")
    stream_path = table_path(source, "stream_readings")
    return unified.publish_unified_deduped(
        spark, refined_path, stream_path, scratch_lake(spark).unified_gold
    )


def job_business_report(spark: SparkSession, source: Source) -> DataFrame:
    """Build the business report from a directory tree of gold CSV exports."""
    lake = scratch_lake(spark)
    restore_gold_csv(
        load(with_max_split_bytes(spark, SHORT_SPLIT_BYTES), source, "readings"), lake
    )
    return write_business_report(
        spark, lake.gold_csv, lake.analytics("business_report")
    )


def job_lake_end_to_end(spark: SparkSession, source: Source) -> DataFrame:
    """Run the end-to-end pipeline from history files and topic messages to unified gold."""
    lake = create_lake_with_history(spark, source)
    replace_table(
        load_repartitioned(spark, source, "topic_messages"), lake.topic_mirror
    )
    return run_whole_lake(read_mirror_stream(spark, lake.topic_mirror), lake).to(GOLD)

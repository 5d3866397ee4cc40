"""Pipelines that chain several jobs over one lake. A failed step stops the run and is not retried."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.operators.normalize import refine_lines
from heliovane.plans.archive import archive_latest, format_run_timestamp
from heliovane.plans.gold import publish_gold, write_gold
from heliovane.plans.refine import (
    DEFAULT_REFINE_OPTIONS,
    RefineOptions,
    rebuild_refined,
)
from heliovane.plans.unified import publish_unified
from heliovane.sources import folders
from heliovane.sources.history import list_history_files, read_history_files
from heliovane.sources.lake import Lake
from heliovane.sources.listing import repartition_files, with_gzip_status
from heliovane.sources.parquet import replace_table, write_table
from heliovane.sources.scratch import materialize
from heliovane.sources.unpacking import OK
from heliovane.streaming.hops import catch_up

log = logging.getLogger(__name__)


def run_daily_batch(
    spark: SparkSession,
    lake: Lake,
    single_csv: bool = False,
    refine_options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Rebuild the refined table from history, then gold and its CSV export. If refining fails, gold is unchanged."""
    rebuild_refined(spark, lake.history, lake.refined, refine_options)
    return publish_gold(
        spark, lake.refined, lake.gold, lake.gold_csv, single_csv, scoring
    )


def run_landing_to_gold(
    sites: DataFrame,
    lake: Lake,
    run_time: datetime,
    inventory: DataFrame | None = None,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Archive each site's latest landing file, then rebuild refined and gold with a ``history_key`` lineage column.

    Files are archived without validation, so a truncated or invalid gzip file in history does not
    fail the run. It is skipped and reported under ``logs/``.
    """
    spark = sites.sparkSession
    archive_latest(sites, lake, run_time, inventory)
    folders.make_folder(spark, lake.history)
    files = materialize(
        with_gzip_status(
            repartition_files(list_history_files(spark, lake.history)), lake.history
        ),
        "history",
    )
    history_key = F.concat(F.lit(f"{lake.history_prefix}/"), "object_key").alias(
        "history_key"
    )

    unreadable_files = files.filter(F.col("status") != OK)
    report_path = lake.path(f"logs/unreadable_history/{format_run_timestamp(run_time)}")
    write_table(unreadable_files.select(history_key, "status"), report_path)
    if n_unreadable := unreadable_files.count():
        log.warning(
            "%d history file(s) don't unpack and give no rows; they are listed in %s",
            n_unreadable,
            report_path,
        )

    lines = read_history_files(
        repartition_files(files.filter(F.col("status") == OK)), lake.history
    ).select("*", history_key)
    refined = replace_table(refine_lines(lines, keep=["history_key"]), lake.refined)
    return write_gold(refined, lake.gold, lake.gold_csv, scoring=scoring)


def run_whole_lake(
    messages: DataFrame,
    lake: Lake,
    layout: str = "flat",
    refine_options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Refresh every layer from history and a message stream, and return the unified gold table."""
    spark = messages.sparkSession
    rebuild_refined(spark, lake.history, lake.refined, refine_options)
    catch_up(messages, lake, layout)
    return publish_unified(
        spark, lake.refined, lake.processed_stream, lake.unified_gold, scoring=scoring
    )

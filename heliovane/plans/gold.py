"""Publish the scored gold table and backfill missing readings from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.operators.cleaning import filter_valid_keys
from heliovane.operators.gold import filter_by_site, to_gold
from heliovane.operators.joins import attach, filter_to_matching_dates
from heliovane.reports.daily import daily_potential
from heliovane.schemas import GOLD, OBSERVATION, READING_KEY, SITE
from heliovane.sources.csv_export import export_csv
from heliovane.sources.parquet import (
    append_rows,
    read_partitions,
    read_required,
    read_table,
    replace_table,
)
from heliovane.sources.scratch import materialize


def write_gold(
    observations: DataFrame,
    gold_path: str,
    csv_path: str | None = None,
    single_csv: bool = False,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Overwrite the gold table, partitioned by site, then its optional CSV export. Extra input columns come last.

    Each file is sorted by time so that date-filtered reads can skip data.
    """
    extra_columns = [
        name for name in observations.columns if name not in OBSERVATION.names
    ]

    def score_readings(df: DataFrame) -> DataFrame:
        return to_gold(df, scoring).select(*GOLD.names, *extra_columns)

    published = replace_table(
        observations,
        gold_path,
        SITE,
        lambda df: score_readings(df.sortWithinPartitions(SITE, "dt")),
    )
    if csv_path is not None:
        export_csv(score_readings(observations), csv_path, single_csv)
    return published


def publish_gold(
    spark: SparkSession,
    refined_path: str,
    gold_path: str,
    csv_path: str | None = None,
    single_csv: bool = False,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Run :func:`write_gold` on the refined table. Gold and its CSV export are built from the same refined files."""
    return write_gold(
        read_required(spark, refined_path, OBSERVATION),
        gold_path,
        csv_path,
        single_csv,
        scoring,
    )


def read_site(spark: SparkSession, gold_path: str, site: str) -> DataFrame:
    """Read one site's gold partition without listing the others. An unknown site returns no rows."""
    return filter_by_site(read_partitions(spark, gold_path, GOLD, SITE, [site]), site)


def find_missing_readings(gold: DataFrame, streamed: DataFrame) -> DataFrame:
    """Return distinct streamed readings that fall within their site's time range in gold but have no matching key."""
    candidates = filter_valid_keys(streamed).select(*OBSERVATION.names)
    time_ranges = gold.groupBy(SITE).agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    existing_keys = (
        filter_to_matching_dates(gold, candidates).select(*READING_KEY).distinct()
    )
    return (
        attach(candidates.distinct(), time_ranges, [SITE])
        .filter(F.col("dt").between(F.col("first_dt"), F.col("last_dt")))
        .join(existing_keys, list(READING_KEY), "left_anti")
        .select(*OBSERVATION.names)
    )


def backfill_gold(
    streamed: DataFrame, gold_path: str, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Append streamed readings missing from gold and return a summary for each affected site and date.

    Existing files are never rewritten. The backfill is idempotent because it compares against gold itself.
    """
    spark = streamed.sparkSession
    new_rows = materialize(
        to_gold(
            find_missing_readings(read_table(spark, gold_path, GOLD), streamed), scoring
        ),
        "backfill",
    )
    append_rows(new_rows, gold_path, SITE)

    added_counts = new_rows.groupBy(SITE, "obs_date").agg(F.count("*").alias("n_added"))
    daily_stats = daily_potential(
        filter_to_matching_dates(read_table(spark, gold_path, GOLD), new_rows)
    ).join(added_counts, [SITE, "obs_date"])
    n_before = (F.col("n_readings") - F.col("n_added")).alias("n_before")
    return daily_stats.select(
        SITE, "obs_date", n_before, "n_added", "mean_solar", "mean_wind"
    )

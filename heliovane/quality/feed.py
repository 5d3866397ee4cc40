"""Live feed audits: data freshness, unrecognized site names and ingestion latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.timeparts import DAY
from heliovane.operators.cleaning import filter_non_null_keys
from heliovane.operators.gold import union_tables
from heliovane.operators.joins import attach
from heliovane.operators.ranks import percentile, compute_value_ranks, with_earlier_max
from heliovane.schemas import SITE

_MICROS_PER_DAY = DAY * 1_000_000
_DELAY_BAND_SECONDS = 100_000


def site_freshness(sites: DataFrame, batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Return the latest reading times and seconds since the last arrival for each configured or observed site.

    Staleness is measured against the latest arrival in the whole stream, so it is independent of wall-clock time.
    """
    landed_epoch = F.unix_seconds("landed_at")
    site_records = union_tables(
        sites.select(SITE, F.lit(True).alias("configured")),
        batch.select(SITE, F.col("dt").alias("batch_dt")),
        stream.select(
            SITE, F.col("dt").alias("stream_dt"), landed_epoch.alias("landed")
        ),
    )
    latest_arrival = stream.agg(F.max(landed_epoch)).scalar()
    return (
        site_records.filter(F.col(SITE).isNotNull())
        .groupBy(SITE)
        .agg(
            (F.count("configured") > 0).alias("is_configured"),
            F.max("batch_dt").alias("last_batch_dt"),
            F.max("stream_dt").alias("last_stream_dt"),
            F.max("landed").alias("last_landed"),
        )
        .withColumn("silent_seconds", latest_arrival - F.col("last_landed"))
        .drop("last_landed")
    )


def site_name_aliases(sites: DataFrame, stream: DataFrame) -> DataFrame:
    """Match each unconfigured site name in the stream to its likely configured site.

    Matches on the trimmed, lowercased name, falling back to the most frequently reported
    coordinates. A join key shared by several configured sites is ambiguous and does not match.
    """
    normalized_name = F.lower(F.trim(SITE)).alias("plain_name")

    def build_unique_site_lookup(join_key: Column, output_column: str) -> DataFrame:
        return sites.groupBy(join_key).agg(
            F.when(F.count("*") == 1, F.min(SITE)).alias(output_column)
        )

    position = F.struct("lat", "lon").alias("position")
    position_frequency = F.when(
        F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("count", position)
    )
    unconfigured_sites = (
        stream.filter(F.col(SITE).isNotNull())
        .groupBy(SITE, "lat", "lon")
        .count()
        .groupBy(SITE)
        .agg(
            F.sum("count").alias("n_rows"),
            F.max(position_frequency)["position"].alias("position"),
        )
        .join(sites, SITE, "left_anti")
    )
    matched_by = F.when(F.col("by_name").isNotNull(), "name").when(
        F.col("by_position").isNotNull(), "position"
    )
    return (
        unconfigured_sites.select("*", normalized_name)
        .join(
            build_unique_site_lookup(normalized_name, "by_name"), "plain_name", "left"
        )
        .transform(
            attach,
            build_unique_site_lookup(position, "by_position"),
            ["position"],
            "left",
        )
        .withColumns(
            {
                "configured_site": F.coalesce("by_name", "by_position"),
                "matched_by": matched_by,
            }
        )
        .select(SITE, "n_rows", "configured_site", "matched_by")
    )


def _out_of_order_counts(events: DataFrame) -> DataFrame:
    """Count rows that arrive behind their site's event-time high-water mark. Future-dated rows do not advance it."""
    valid_event_time = F.when(F.col("delay") >= 0, F.col("dt"))
    arrivals = events.groupBy(SITE, "arrival").agg(
        F.max(valid_event_time).alias("newest_dt")
    )
    high_water_marks = with_earlier_max(
        arrivals, [SITE], "arrival", "newest_dt", _MICROS_PER_DAY
    )
    joined = events.join(high_water_marks, [SITE, "arrival"])
    return joined.groupBy(SITE).agg(
        F.count_if(F.col("dt") < F.col("earlier_max")).alias("n_out_of_order")
    )


def stream_delay_report(stream: DataFrame) -> DataFrame:
    """Report exact ingestion delay percentiles (in seconds) and future-dated and out-of-order row counts per site."""
    events = filter_non_null_keys(stream).select(
        SITE,
        "dt",
        F.unix_micros("landed_at").alias("arrival"),
        (F.unix_seconds("landed_at") - F.col("dt")).alias("delay"),
    )
    delay_stats = (
        compute_value_ranks(events, [SITE], "delay", _DELAY_BAND_SECONDS)
        .groupBy(SITE)
        .agg(
            F.sum("n_equal").alias("n_rows"),
            F.sum(F.when(F.col("delay") < 0, F.col("n_equal")).otherwise(0)).alias(
                "n_ahead"
            ),
            percentile("delay", 50).alias("median_delay"),
            percentile("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    report = delay_stats.join(_out_of_order_counts(events), SITE)
    return report.select(
        SITE,
        "n_rows",
        "n_ahead",
        "n_out_of_order",
        "median_delay",
        "p99_delay",
        "max_delay",
    )

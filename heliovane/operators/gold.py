"""Gold-layer transformations of observations: calendar columns, scores and common report filters."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.functions.timeparts import (
    calendar_columns,
    epoch_to_timestamp,
    wall_clock_seconds,
)
from heliovane.schemas import OBSERVATION, SITE
from heliovane.session import built_once

# IANA zone names missing from the JVM's list, mapped to their canonical zones.
_TIME_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}
_MAX_LITERAL_ZONES = 32


@built_once
def _derive_calendar_columns(seconds: str) -> dict[str, Column]:
    return calendar_columns(F.col(seconds))


@built_once
def _score_columns(scoring: ScoringConfig) -> dict[str, Column]:
    return {
        "solar_potential": scoring.solar(
            F.col("obs_hour"), F.col("temp"), F.col("clouds")
        ),
        "wind_potential": scoring.wind(F.col("wind_speed")),
    }


def with_calendar(observations: DataFrame) -> DataFrame:
    """Add ``timestamp_str``, ``obs_date``, ``obs_hour`` and ``obs_month`` in UTC."""
    return observations.withColumns(_derive_calendar_columns("dt"))


def with_hour(observations: DataFrame) -> DataFrame:
    """Add or recompute ``obs_hour``, the only calendar column that the scores need."""
    return observations.withColumn(
        "obs_hour", _derive_calendar_columns("dt")["obs_hour"]
    )


def with_scores(df: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Add ``solar_potential`` and ``wind_potential``. Requires an ``obs_hour`` column."""
    return df.withColumns(_score_columns(scoring))


def to_gold(
    observations: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Build one gold row per observation. This is a plain projection, so it works for both batch and streaming."""
    return with_scores(with_calendar(observations), scoring)


def _resolve_time_zone(spark: SparkSession, col_name: str) -> Column:
    """Resolve ``col_name`` to a JVM zone ID, or null if its value is not an exact IANA zone name."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zone_literals = ", ".join(
        f"'{zone}'" for zone in sorted(zone_ids) if not zone.startswith("SystemV/")
    )
    resolved = F.when(F.expr(f"{col_name} IN ({zone_literals})"), F.col(col_name))
    for alias, zone in _TIME_ZONE_ALIASES.items():
        resolved = resolved.when(F.col(col_name) == alias, zone)
    return resolved


def _local_seconds(zones: DataFrame) -> Column:
    """Convert ``dt`` to wall-clock seconds in the time zone given by each row's ``clock`` column.

    Spark resolves a non-literal time zone once per row, so the most common zones are inlined as literals.
    """
    dt, zone_col = F.col("dt"), F.col("clock")
    seconds = F.when(zone_col.isNull(), dt)
    for zone, _ in (
        zones.groupBy(zone_col)
        .count()
        .orderBy(F.desc("count"), zone_col)
        .take(_MAX_LITERAL_ZONES)
    ):
        seconds = seconds.when(
            zone_col == zone, wall_clock_seconds(F.col("instant"), F.lit(zone))
        )
    return seconds.otherwise(wall_clock_seconds(F.col("instant"), zone_col))


def to_local_gold(
    observations: DataFrame, sites: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Build gold rows in each site's local time and add its ``time_zone``, defaulting to UTC if missing or invalid."""
    zones = sites.select(
        SITE,
        "time_zone",
        _resolve_time_zone(sites.sparkSession, "time_zone").alias("clock"),
    )
    zones = zones.dropna(subset="clock")
    with_zones = observations.join(zones, SITE, "left").withColumn(
        "instant", epoch_to_timestamp(F.col("dt"))
    )
    localized = with_zones.select(
        *OBSERVATION.names,
        F.coalesce("time_zone", F.lit("UTC")).alias("time_zone"),
        _local_seconds(zones).alias("local_dt"),
    )
    return with_scores(
        localized.withColumns(_derive_calendar_columns("local_dt")).drop("local_dt"),
        scoring,
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def filter_valid_dates(gold: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``dt`` and ``obs_date``."""
    return gold.filter(F.col("dt").isNotNull() & F.col("obs_date").isNotNull())


def filter_daylight_hours(
    gold: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Keep rows observed during daylight hours."""
    return gold.filter(F.col("dt").isNotNull() & scoring.is_daylight(F.col("obs_hour")))


def filter_scored_daylight(
    gold: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Keep daylight rows that have a solar score, using predicates that push down to the Parquet scan."""
    return filter_daylight_hours(gold, scoring).filter(
        F.col("temp").isNotNull() & F.col("clouds").isNotNull()
    )


def filter_by_site(df: DataFrame, site: str) -> DataFrame:
    """Keep rows that match ``site`` exactly, including case and whitespace."""
    return df.filter(F.col(SITE) == site)

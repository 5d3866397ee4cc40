"""Queries that return a calendar or score column with its inputs for every reading in a lake or snapshot."""

from pyspark.sql import DataFrame, SparkSession

from heliovane.schemas import SITE
from heliovane.sources.tables import Source, load_gold


def epoch_to_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's UTC timestamp as a string."""
    return load_gold(spark, source).select(SITE, "dt", "timestamp_str")


def epoch_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's UTC date."""
    return load_gold(spark, source).select(SITE, "dt", "obs_date")


def epoch_to_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's UTC hour."""
    return load_gold(spark, source).select(SITE, "dt", "obs_hour")


def epoch_to_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's UTC month."""
    return load_gold(spark, source).select(SITE, "dt", "obs_month")


def solar_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's solar score and its input columns."""
    return load_gold(spark, source).select(
        SITE, "dt", "obs_hour", "temp", "clouds", "solar_potential"
    )


def wind_potential(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's wind score and its input wind speed."""
    return load_gold(spark, source).select(SITE, "dt", "wind_speed", "wind_potential")

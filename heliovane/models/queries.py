"""Entry points that run each model against a lake or a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliovane.models import (
    baseline,
    bootstrap,
    cloud_response,
    faults,
    forecasts,
    imputation,
    long_term,
    regimes,
    weibull,
)
from heliovane.operators.gold import to_gold
from heliovane.sources.restore import scratch_lake
from heliovane.sources.tables import Source, load, load_gold, load_with_small_splits

TEST_FROM = date(2025, 2, 1)


def hourly_solar_bootstrap_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the hourly solar profile with a 95% confidence band from 1,000 bootstrap resamples."""
    return bootstrap.hourly_solar_bootstrap_band(
        to_gold(load_with_small_splits(spark, source, "readings"))
    )


def wind_weibull_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a Weibull distribution to each site's wind speed."""
    return weibull.wind_weibull_fit(load_with_small_splits(spark, source, "readings"))


def wind_long_term_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each site's long-term mean wind score from a nearby site with a longer record."""
    return long_term.wind_long_term_estimate(
        load_gold(spark, source), load(spark, source, "sites")
    )


def clipped_site_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each site's baseline temperature and wind using iterative three-sigma clipping."""
    return baseline.clipped_site_baseline(
        load_with_small_splits(spark, source, "readings")
    )


def cloud_solar_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each site's drop in solar score per percentage point of cloud cover."""
    return cloud_response.cloud_solar_regression(load_gold(spark, source))


def negative_solar_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each site's probability of a negative solar score at zero, half and full cloud cover."""
    return cloud_response.negative_solar_probability(
        to_gold(load_with_small_splits(spark, source, "readings"))
    )


def wind_next_day_forecast(
    spark: SparkSession, source: Source, test_from: date = TEST_FROM
) -> DataFrame:
    """Forecast the day-ahead mean wind score on held-out dates."""
    return forecasts.wind_next_day_forecast(load_gold(spark, source), test_from)


def poor_solar_day_warning(
    spark: SparkSession, source: Source, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the day-ahead probability of a negative mean solar score on held-out dates."""
    return forecasts.poor_solar_day_warning(load_gold(spark, source), test_from)


def impute_missing_clouds(
    spark: SparkSession, source: Source, test_from: date = TEST_FROM
) -> DataFrame:
    """Impute cloud cover for readings where it is missing and for held-out readings."""
    return imputation.impute_missing_clouds(load(spark, source, "readings"), test_from)


def weather_regimes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each site-day to one of six weather regimes."""
    return regimes.publish_regimes(
        load_gold(spark, source), scratch_lake(spark).analytics("regimes")
    )


def sensor_fault_scoring(spark: SparkSession, source: Source) -> DataFrame:
    """Score each reading by how likely it is to be a sensor fault."""
    return faults.sensor_fault_scoring(
        load_with_small_splits(spark, source, "readings"), load(spark, source, "sites")
    )


def fault_ticket_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check which technician tickets are confirmed by the fault scores."""
    return faults.fault_ticket_check(
        sensor_fault_scoring(spark, source), load(spark, source, "sensor_faults")
    )

"""Imputation of missing cloud cover, so that the affected readings can be given a solar score."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions.limits import PHYSICAL_LIMITS, is_plausible
from heliovane.functions.stats import clamp
from heliovane.functions.timeparts import epoch_to_date
from heliovane.models.linear import LinearModel, fit_least_squares
from heliovane.operators.cleaning import filter_non_null_keys
from heliovane.schemas import SITE
from heliovane.sources.scratch import materialize

# The prior assumes that cloud cover equals relative humidity.
CLOUDS_PRIOR_MODEL = LinearModel(
    {"humidity": 1.0, "day_humidity": 0.0, "temp_anomaly": 0.0}
)


def impute_missing_clouds(readings: DataFrame, test_from: date) -> DataFrame:
    """Impute missing cloud cover, and also predict known values from ``test_from`` onwards to measure the error.

    Humidity predicts cloud cover after controlling for the diurnal cycle, as air is drier in the warm part of the
    day regardless of cloud. No feature uses cloud cover, and the model is trained only on rows before ``test_from``.
    """
    valid_readings = filter_non_null_keys(readings).filter(
        is_plausible("temp", "humidity")
    )
    valid_readings = valid_readings.select(
        SITE,
        "dt",
        "temp",
        "humidity",
        "clouds",
        epoch_to_date(F.col("dt")).alias("obs_date"),
    )
    daily_means = valid_readings.groupBy(SITE, "obs_date").agg(
        *(F.avg(name).alias(f"day_{name}") for name in ("humidity", "temp"))
    )
    row_kind = (
        F.when(F.col("clouds").isNull(), "missing")
        .when(~is_plausible("clouds"), "impossible")
        .when(F.col("obs_date") < test_from, "training")
        .otherwise("test")
    )
    features = {"temp_anomaly": F.col("temp") - F.col("day_temp"), "row_kind": row_kind}
    features_df = valid_readings.join(
        materialize(daily_means, "day-means"), ["obs_date", SITE]
    ).withColumns(features)

    model = fit_least_squares(
        features_df.filter(F.col("row_kind") == "training"),
        F.col("clouds"),
        CLOUDS_PRIOR_MODEL,
    )
    estimate = clamp(model.value(), *PHYSICAL_LIMITS["clouds"]).alias(
        "estimated_clouds"
    )
    inference_df = features_df.filter(F.col("row_kind").isin("test", "missing"))
    return inference_df.select(
        SITE, "dt", "temp", "humidity", "clouds", "row_kind", estimate
    )

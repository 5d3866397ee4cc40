"""Day-ahead forecasts for every site, using a global model trained on the history of all sites.

Each forecast is built on the previous day's row and uses only data up to that day, to avoid leakage.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions.limits import is_plausible
from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.functions.stats import mean_score
from heliovane.functions.timeparts import DAY, HOUR
from heliovane.models.linear import LinearModel, fit_least_squares, logistic
from heliovane.operators.gold import filter_valid_dates, filter_daylight_hours
from heliovane.schemas import SITE
from heliovane.sources.scratch import materialize

# Heuristic priors: wind reverts to its historical mean and partly follows its evening trend,
# while the solar score stays near its recent level, with a typical error of five points.
WIND_PRIOR_MODEL = LinearModel(
    {"gap_to_usual": 0.25, "evening_trend": 0.5, "last_change": 0.0}
)
SOLAR_PRIOR_MODEL = LinearModel(
    {
        "mean_solar": 0.75,
        "usual_solar": 0.25,
        "mean_clouds": 0.0,
        "evening_clouds": 0.0,
    },
    error=5.0,
)

# With this scale factor the logistic function approximates the standard normal CDF to within 0.01.
_PROBIT_TO_LOGIT_SCALE = 1.702

log = logging.getLogger(__name__)


def _site_day_window() -> WindowSpec:
    return Window.partitionBy(SITE).orderBy("day_number")


def _recency_weighted_mean(value_col: str) -> Column:
    """Aggregate a day's readings into a weighted mean, with weights growing by a factor of ``e`` every three hours."""
    weight = F.exp(F.pmod("dt", F.lit(DAY)) / (3 * HOUR))
    return F.sum(F.col(value_col) * weight) / F.sum(weight)


def _aggregate_site_days(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.groupBy(SITE, F.unix_date("obs_date").alias("day_number")).agg(
        *aggregates
    )


def _with_next_day_outcome(site_days: DataFrame, value_col: str) -> DataFrame:
    """Add the next calendar day's ``obs_date`` and its value as ``outcome``, dropping rows with no outcome."""
    next_day = F.col("day_number") + 1
    outcome = F.when(
        F.lead("day_number").over(_site_day_window()) == next_day,
        F.lead(value_col).over(_site_day_window()),
    )
    labelled = site_days.withColumns(
        {"obs_date": F.date_from_unix_date(next_day), "outcome": outcome}
    )
    return materialize(labelled.dropna(subset="outcome"), "forecast-cases")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the wind forecast and of a persistence baseline that repeats the previous day."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual_wind"), 2)))

    return forecasts.agg(
        F.count("*").alias("n_forecasts"),
        rmse("predicted_wind").alias("forecast_rmse"),
        rmse("previous_wind").alias("persistence_rmse"),
    )


def wind_next_day_forecast(gold: DataFrame, test_from: date) -> DataFrame:
    """Forecast each site's daily mean wind score from ``test_from`` onwards, and log the test errors.

    The model predicts the change from the previous day, so it also applies to unseen sites.
    """
    site_days = _aggregate_site_days(
        filter_valid_dates(gold).filter(is_plausible("wind_speed")),
        mean_score("wind"),
        _recency_weighted_mean("wind_potential").alias("evening"),
    )
    mean_wind = F.col("mean_wind")
    evening_delta = F.col("evening") - F.col("mean_wind")
    features = {
        "gap_to_usual": F.avg(mean_wind).over(_site_day_window()) - mean_wind,
        "evening_trend": evening_delta - F.avg(evening_delta).over(_site_day_window()),
        "last_change": mean_wind
        - F.coalesce(
            F.max(mean_wind).over(_site_day_window().rangeBetween(-1, -1)), mean_wind
        ),
    }
    labelled = _with_next_day_outcome(site_days.withColumns(features), "mean_wind")

    is_test = F.col("obs_date") >= test_from
    model = fit_least_squares(
        labelled.filter(~is_test), F.col("outcome") - mean_wind, WIND_PRIOR_MODEL
    )
    forecasts = labelled.filter(is_test).select(
        SITE,
        "obs_date",
        F.col("outcome").alias("actual_wind"),
        mean_wind.alias("previous_wind"),
        F.greatest(mean_wind + model.value(), F.lit(0.0)).alias("predicted_wind"),
    )
    log.info(
        "wind forecast on test dates: %s", forecast_errors(forecasts).first().asDict()
    )
    return forecasts


def poor_solar_day_warning(
    gold: DataFrame, test_from: date, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Predict the day-ahead probability that a site's mean daylight score is negative, from ``test_from`` onwards.

    The model forecasts the score itself, and the probability is derived from the forecast error distribution.
    """
    site_days = _aggregate_site_days(
        filter_daylight_hours(gold, scoring).filter(is_plausible("temp", "clouds")),
        mean_score("solar"),
        F.avg("clouds").alias("mean_clouds"),
        _recency_weighted_mean("clouds").alias("evening_clouds"),
    )
    rolling_mean = F.avg("mean_solar").over(_site_day_window().rangeBetween(-29, 0))
    labelled = _with_next_day_outcome(
        site_days.withColumn("usual_solar", rolling_mean), "mean_solar"
    )

    is_test = F.col("obs_date") >= test_from
    is_poor = F.col("outcome") < 0
    model = fit_least_squares(
        labelled.filter(~is_test), F.col("outcome"), SOLAR_PRIOR_MODEL
    )
    p_poor = logistic(model.value() * (-_PROBIT_TO_LOGIT_SCALE / model.error))
    return labelled.filter(is_test).select(
        SITE, "obs_date", is_poor.alias("is_poor"), p_poor.alias("p_poor")
    )

"""Per-site Weibull fits of wind speed, the standard basis for estimating turbine yield."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.limits import is_plausible
from heliovane.functions.stats import has_variation
from heliovane.operators.fitting import ENTRIES_PER_SHARD, Arrays, Estimator, fit_groups
from heliovane.schemas import SITE

MIN_READINGS = 30
_TOLERANCE = 1e-11


class WeibullLikelihood(Estimator):
    """Maximum-likelihood estimator that solves for the shape by Newton's method with a bisection fallback.

    Speeds are normalized by the site's maximum so that exponentiation cannot overflow.
    """

    sums = ("logs", "powers", "powers_log", "powers_log2")

    def start(self) -> dict[str, Column]:
        return {
            "n_readings": F.sum("weight"),
            "fittable": (F.sum("weight") >= MIN_READINGS)
            & has_variation(F.col("wind_speed")),
            "fastest": F.max("wind_speed"),
            "shape": F.lit(2.0),
            "scale": F.lit(0.0),
            "too_low": F.lit(0.0),
            "too_high": F.lit(np.inf),
        }

    def terms(self, entries: Arrays, state: Arrays) -> Arrays:
        log_ratio = np.log(entries["wind_speed"]) - np.log(state["fastest"])
        is_near_max = entries["wind_speed"] > state["fastest"] / 2
        log_ratio[is_near_max] = np.log(
            (entries["wind_speed"] / state["fastest"])[is_near_max]
        )
        weighted_power = entries["weight"] * np.exp(state["shape"] * log_ratio)
        return {
            "logs": entries["weight"] * log_ratio,
            "powers": weighted_power,
            "powers_log": weighted_power * log_ratio,
            "powers_log2": weighted_power * log_ratio**2,
        }

    def step(self, state: Arrays, sums: Arrays) -> tuple[Arrays, np.ndarray]:
        shape = state["shape"]
        weighted_mean_log = sums["powers_log"] / sums["powers"]
        residual = weighted_mean_log - 1 / shape - sums["logs"] / state["n_readings"]
        derivative = (
            sums["powers_log2"] / sums["powers"] - weighted_mean_log**2 + 1 / shape**2
        )

        lower_bound = np.where(residual < 0, shape, state["too_low"])
        upper_bound = np.where(residual > 0, shape, state["too_high"])
        newton_shape = shape - residual / derivative
        in_bracket = (lower_bound < newton_shape) & (newton_shape < upper_bound)
        error_estimate = np.minimum(
            np.abs(newton_shape - shape), upper_bound - lower_bound
        )
        finished = (state["fittable"] == 0) | (error_estimate <= _TOLERANCE * shape)
        updates = {
            "shape": np.select(
                [finished, in_bracket],
                [shape, newton_shape],
                (lower_bound + upper_bound) / 2,
            ),
            "scale": state["fastest"]
            * (sums["powers"] / state["n_readings"]) ** (1 / shape),
            "too_low": lower_bound,
            "too_high": upper_bound,
        }
        return updates, finished


def wind_weibull_fit(
    readings: DataFrame, entries_per_shard: int = ENTRIES_PER_SHARD
) -> DataFrame:
    """Fit the maximum-likelihood shape and scale for each site with enough plausible, positive, non-constant speeds."""
    speeds = readings.filter(is_plausible("wind_speed") & (F.col("wind_speed") > 0))
    fits = fit_groups(
        speeds, [SITE], ["wind_speed"], WeibullLikelihood(), entries_per_shard
    )
    return fits.filter(F.col("fittable") > 0).select(
        SITE,
        F.col("n_readings").cast("long"),
        F.col("shape").alias("weibull_shape"),
        F.col("scale").alias("weibull_scale"),
    )

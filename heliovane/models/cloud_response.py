"""Per-site regressions on cloud cover: linear for the solar score, logistic for the probability it is negative."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.limits import is_plausible
from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.functions.stats import has_variation
from heliovane.models.linear import logistic
from heliovane.operators.fitting import ENTRIES_PER_SHARD, Arrays, Estimator, fit_groups
from heliovane.operators.gold import filter_daylight_hours
from heliovane.schemas import SITE

CLOUD_COVER_SCENARIOS = {"p_clear": 0.0, "p_half": 0.5, "p_overcast": 1.0}

_TOLERANCE = 1e-10


def _filter_plausible_daylight(gold: DataFrame, scoring: ScoringConfig) -> DataFrame:
    return filter_daylight_hours(gold, scoring).filter(is_plausible("temp", "clouds"))


def cloud_solar_regression(
    gold: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Fit a least-squares regression of the daylight solar score on cloud cover for each site."""
    score = F.col("solar_potential")
    clouds = F.col("clouds")
    fits = (
        _filter_plausible_daylight(gold, scoring)
        .groupBy(SITE)
        .agg(
            F.count("*").alias("n_readings"),
            F.when(has_variation(score), F.regr_slope(score, clouds))
            .otherwise(0.0)
            .alias("slope"),
            F.regr_intercept(score, clouds).alias("intercept"),
            F.when(has_variation(score), F.regr_r2(score, clouds)).alias("r_squared"),
            has_variation(clouds).alias("has_line"),
        )
    )
    return fits.filter("has_line").drop("has_line")


class RidgeLogistic(Estimator):
    """Logistic regression with log-odds ``a + b * cover`` and a unit L2 penalty.

    Fitted by Newton's method with backtracking: a step that worsens the objective is halved.
    """

    sums = ("log_likelihood", "pull_a", "pull_b", "curve_aa", "curve_ab", "curve_bb")

    def start(self) -> dict[str, Column]:
        counts = {
            "n_readings": F.sum("weight"),
            "n_negative": F.sum(F.col("weight") * F.col("negative")),
        }
        return (
            counts
            | dict.fromkeys(("a", "b", "best_a", "best_b"), F.lit(0))
            | {"best": F.lit(-np.inf)}
        )

    def terms(self, entries: Arrays, state: Arrays) -> Arrays:
        weight = entries["weight"]
        cover = entries["clouds"] / 100
        sign = 2 * entries["negative"] - 1
        margin = sign * (state["a"] + state["b"] * cover)
        log_p_observed = -np.logaddexp(0, -margin)
        log_p_other = -np.logaddexp(0, margin)
        gradient = weight * sign * np.exp(log_p_other)
        curvature = weight * np.exp(log_p_observed + log_p_other)
        return {
            "log_likelihood": weight * log_p_observed,
            "pull_a": gradient,
            "pull_b": gradient * cover,
            "curve_aa": curvature,
            "curve_ab": curvature * cover,
            "curve_bb": curvature * cover**2,
        }

    def step(self, state: Arrays, sums: Arrays) -> tuple[Arrays, np.ndarray]:
        a, b = state["a"], state["b"]
        objective = sums["log_likelihood"] - (a**2 + b**2) / 2
        accepted = objective >= state["best"] - 1e-12 * np.abs(objective)

        grad_a = sums["pull_a"] - a
        grad_b = sums["pull_b"] - b
        hess_aa = sums["curve_aa"] + 1
        hess_ab = sums["curve_ab"]
        hess_bb = sums["curve_bb"] + 1
        determinant = hess_aa * hess_bb - hess_ab**2
        step_a = (hess_bb * grad_a - hess_ab * grad_b) / determinant
        step_b = (hess_aa * grad_b - hess_ab * grad_a) / determinant
        updates = {
            "a": np.where(accepted, a + step_a, (a + state["best_a"]) / 2),
            "b": np.where(accepted, b + step_b, (b + state["best_b"]) / 2),
            "best_a": np.where(accepted, a, state["best_a"]),
            "best_b": np.where(accepted, b, state["best_b"]),
            "best": np.where(accepted, objective, state["best"]),
        }
        expected_gain = step_a * grad_a + step_b * grad_b
        return updates, accepted & (
            expected_gain <= _TOLERANCE**2 * state["n_readings"]
        )


def negative_solar_probability(
    gold: DataFrame,
    scoring: ScoringConfig = DEFAULT_SCORING,
    shard_entries: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Estimate each site's probability of a negative daylight score at 0%, 50% and 100% cloud cover.

    Cloud cover has 101 possible values, so a site of any size is fitted exactly from at most 202 histogram counts.
    """
    labelled = _filter_plausible_daylight(gold, scoring).withColumn(
        "negative", (F.col("solar_potential") < 0).cast("int")
    )
    fits = fit_groups(
        labelled, [SITE], ["clouds", "negative"], RidgeLogistic(), shard_entries
    )
    return fits.select(
        SITE,
        F.col("n_readings").cast("long"),
        F.col("n_negative").cast("long"),
        *(
            logistic(F.col("a") + F.col("b") * cover).alias(name)
            for name, cover in CLOUD_COVER_SCENARIOS.items()
        ),
    )

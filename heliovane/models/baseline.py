"""Per-site temperature and wind baselines, estimated by iterative sigma clipping."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.reshape import explode_columns
from heliovane.operators.fitting import ENTRIES_PER_SHARD, Arrays, Estimator, fit_groups
from heliovane.schemas import SITE

# Values exactly on the clipping threshold are kept, e.g. one outlier alongside nine equal values at three sigma.
# These tolerances, relative to the standard deviation and the mean, stop floating-point error from deciding such cases.
_SPREAD_MARGIN = 1e-11
_CENTRE_MARGIN = 1e-15


@dataclass(frozen=True)
class SigmaClipping(Estimator):
    """Repeatedly drop values more than ``deviations`` standard deviations from the mean until none are dropped.

    Values are centred on the range's midpoint and scaled by its half-width so that the moments cannot
    overflow. If the retained values span under a quarter of the range, that iteration only tightens the bounds.
    """

    deviations: float = 3.0
    sums = ("n_values", "offsets", "squares")
    maxima = ("greatest", "negated_least")

    def start(self) -> dict[str, Column]:
        placeholders = dict.fromkeys(("n_kept", "mean", "stddev"), F.lit(0))
        return {
            "n_all": F.sum("weight"),
            "low": F.min("value"),
            "high": F.max("value"),
        } | placeholders

    @staticmethod
    def _middle_and_unit(state: Arrays) -> tuple[np.ndarray, np.ndarray]:
        half_range = state["high"] / 2 - state["low"] / 2
        return state["low"] + half_range, np.where(half_range > 0, half_range, 1)

    def terms(self, entries: Arrays, state: Arrays) -> Arrays:
        value, (midpoint, scale) = entries["value"], self._middle_and_unit(state)
        in_range = (state["low"] <= value) & (value <= state["high"])
        weight = entries["weight"] * in_range
        offset = (np.where(in_range, value, midpoint) - midpoint) / scale
        return {
            "n_values": weight,
            "offsets": weight * offset,
            "squares": weight * offset**2,
            "greatest": np.where(in_range, value, -np.inf),
            "negated_least": np.where(in_range, -value, -np.inf),
        }

    def step(self, state: Arrays, sums: Arrays) -> tuple[Arrays, np.ndarray]:
        midpoint, scale = self._middle_and_unit(state)
        min_value = -sums["negated_least"]
        max_value = sums["greatest"]
        mean_offset = sums["offsets"] / sums["n_values"]
        variance = np.maximum(sums["squares"] / sums["n_values"] - mean_offset**2, 0)
        mean = np.clip(midpoint + mean_offset * scale, min_value, max_value)
        stddev = np.where(min_value < max_value, np.sqrt(variance) * scale, 0)

        needs_rescale = (min_value < max_value) & (
            max_value / 2 - min_value / 2 < (state["high"] / 2 - state["low"] / 2) / 4
        )
        threshold = (
            self.deviations * stddev * (1 + _SPREAD_MARGIN)
            + np.abs(mean) * _CENTRE_MARGIN
        )
        low = np.where(
            needs_rescale, min_value, np.maximum(min_value, mean - threshold)
        )
        high = np.where(
            needs_rescale, max_value, np.minimum(max_value, mean + threshold)
        )
        updates = {
            "n_kept": sums["n_values"],
            "low": low,
            "high": high,
            "mean": mean,
            "stddev": stddev,
        }
        return updates, ~(needs_rescale | (min_value < low) | (high < max_value))


def clipped_site_baseline(
    readings: DataFrame,
    measures: Sequence[str] = ("temp", "wind_speed"),
    deviations: float = 3.0,
    shard_entries: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Compute the sigma-clipped mean and population standard deviation for each site and measure."""
    if deviations < 1:
        raise ValueError("clipping at less than one deviation can remove every value")
    unpivoted = readings.select(
        SITE,
        explode_columns({name: F.col(name) for name in measures}, "measure", "value"),
    )
    fits = fit_groups(
        unpivoted,
        [SITE, "measure"],
        ["value"],
        SigmaClipping(deviations),
        shard_entries,
    )
    return fits.select(
        SITE,
        "measure",
        F.col("n_kept").cast("long"),
        (F.col("n_all") - F.col("n_kept")).cast("long").alias("n_removed"),
        F.col("mean").alias("mean_value"),
        F.col("stddev").alias("stddev_value"),
    )

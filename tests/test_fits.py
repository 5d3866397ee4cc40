"""Compare per-site fits with reference solutions, both within one task and sharded across tasks."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from heliovane.models.baseline import clipped_site_baseline
from heliovane.models.cloud_response import negative_solar_probability
from heliovane.models.weibull import wind_weibull_fit
from heliovane.operators.gold import to_gold
from tests.support import assert_rows_equal, make_df, make_reading

PARAMETRIZE_SHARD_SIZE = pytest.mark.parametrize(
    "shard_entries", [100_000, 25], ids=["whole", "split"]
)


def bisect(increasing_func, low, high):
    for _ in range(70):
        middle = (low + high) / 2
        low, high = (middle, high) if increasing_func(middle) < 0 else (low, middle)
    return middle


def weibull(speeds):
    normalized = np.array(speeds) / max(speeds)
    logs = np.log(normalized)
    shape = bisect(
        lambda k: np.average(logs, weights=normalized**k) - 1 / k - logs.mean(), 0, 1e8
    )
    return (
        len(speeds),
        shape,
        float(max(speeds) * np.mean(normalized**shape) ** (1 / shape)),
    )


@PARAMETRIZE_SHARD_SIZE
def test_weibull_fit_handles_extreme_shapes(spark, shard_entries):
    rng = random.Random(1)
    included = {
        "usual": [rng.weibullvariate(7, 2) for _ in range(300)],
        "nearly stuck": [5.0] * 99 + [5.001],
        "one lull": [120.0] * 99 + [119.0],
        "wild": [10 ** rng.uniform(-30, 2) for _ in range(30)],
    }
    excluded = {"few": [1.0, 2.0] * 14 + [3.0, 0.0, 120.5, None], "stuck": [3.3] * 40}
    rows = [
        make_reading(site, None, wind_speed=speed)
        for site, group in (included | excluded).items()
        for speed in group
    ]
    expected = [(site, *weibull(group)) for site, group in included.items()]
    assert_rows_equal(wind_weibull_fit(make_df(spark, rows), shard_entries), expected)


def reference_sigma_clip(values):
    """Apply iterative three-sigma clipping using exact rational arithmetic."""
    counts = {
        Fraction(value): count for value, count in Counter(map(float, values)).items()
    }
    while True:
        n = sum(counts.values())
        mean = sum(value * count for value, count in counts.items()) / n
        variance = (
            sum((value - mean) ** 2 * count for value, count in counts.items()) / n
        )
        inlier_counts = {
            value: count
            for value, count in counts.items()
            if (value - mean) ** 2 <= 9 * variance
        }
        if inlier_counts == counts:
            return n, len(values) - n, float(mean), math.sqrt(variance)
        counts = inlier_counts


@PARAMETRIZE_SHARD_SIZE
def test_sigma_clipping_handles_boundary_values_and_extreme_outliers(
    spark, shard_entries
):
    rng = random.Random(4)
    temps = {
        f"limit {n}": [round(rng.uniform(-40, 300), 2)] * 9
        + [round(rng.uniform(-40, 300), 2)]
        for n in range(50)
    }
    temps |= {
        "close limit": [290.01] * 27 + [290.02] * 3,
        "beyond": [0.1] * 10 + [0.7],
        "alike": [0.1] * 7,
        "zeros": [0.0, -0.0],
        "single": [-999.0],
        "astronomical": [20.0, 20.5, 21.0] * 20 + [1e250, -1e15],
        "layers": [rng.gauss(15, 2) for _ in range(200)] + [30.0, 288.0, -999.0],
    }
    rows = [
        make_reading(site, temp=temp, wind_speed=None)
        for site, group in temps.items()
        for temp in group
    ]
    baselines = clipped_site_baseline(make_df(spark, rows), shard_entries=shard_entries)
    assert_rows_equal(
        baselines,
        [(site, "temp", *reference_sigma_clip(group)) for site, group in temps.items()],
    )


def fit_ridge_logistic(points):
    """Fit a ridge logistic regression by nested bisection on the concave objective's two partial derivatives."""
    unique_points, counts = np.unique(points, axis=0, return_counts=True)
    cloud_cover = unique_points[:, 0] / 100
    is_negative = unique_points[:, 1]

    def residuals(a, b):
        return counts * (1 / (1 + np.exp(-a - b * cloud_cover)) - is_negative)

    def fit_intercept(b):
        return bisect(lambda a: residuals(a, b).sum() + a, -100, 100)

    b = bisect(lambda b: residuals(fit_intercept(b), b) @ cloud_cover + b, -100, 100)
    return (
        len(points),
        int(counts @ is_negative),
        *(1 / (1 + math.exp(-fit_intercept(b) - b * x)) for x in (0, 0.5, 1)),
    )


@PARAMETRIZE_SHARD_SIZE
def test_logistic_fit_with_one_class_or_separable_classes(spark, shard_entries):
    temps = {"hot": 50.0, "frozen": -20.0, "separable": 12.4}
    covers = list(range(101)) * 5
    gold = to_gold(
        make_df(
            spark,
            [
                make_reading(site, temp=temp, clouds=c)
                for site, temp in temps.items()
                for c in covers
            ],
        )
    )
    expected = [
        (site, *fit_ridge_logistic([(c, 4 * temp < c) for c in covers]))
        for site, temp in temps.items()
    ]
    assert_rows_equal(
        negative_solar_probability(gold, shard_entries=shard_entries), expected
    )

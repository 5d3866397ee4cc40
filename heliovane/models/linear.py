"""Linear models, trained across all sites in a single aggregation and applied as column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of the prior model, expressed as an equivalent number of training rows.
_PRIOR_ROWS = 1.0

# Directions with variance below this threshold, such as a constant feature, keep their prior weight.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with a weight per feature column, an intercept and a residual standard deviation from training."""

    weights: Mapping[str, float]
    intercept: float = 0.0
    error: float = 0.0

    def value(self) -> Column:
        """Return the model's prediction as a column expression."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_least_squares(
    train_df: DataFrame, label: Column, prior_model: LinearModel
) -> LinearModel:
    """Fit a ridge regression on the features of ``prior_model``, shrinking towards that model.

    With no rows the result is ``prior_model``; as rows are added it approaches the ordinary least-squares fit.
    Spark aggregates the rows into means and covariances, so only that small matrix is collected to the driver.
    """
    features = list(prior_model.weights)
    columns = [*features, "label"]
    n_rows, means, upper_triangle = (
        train_df.select(*features, label.alias("label"))
        .agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(
                *(
                    F.covar_pop(a, b)
                    for a, b in combinations_with_replacement(columns, 2)
                )
            ),
        )
        .first()
    )
    means = np.nan_to_num(np.array(means, float))
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = np.nan_to_num(
        np.array(upper_triangle, float)
    )
    covariance += np.triu(covariance, 1).T

    prior_weights = np.array([*prior_model.weights.values()])
    penalty = _PRIOR_ROWS * np.diag(covariance)[:-1] + _MIN_VARIANCE * (
        n_rows + _PRIOR_ROWS
    )
    scatter = n_rows * covariance
    weights = np.linalg.solve(
        scatter[:-1, :-1] + np.diag(penalty), scatter[:-1, -1] + penalty * prior_weights
    )

    data_weight = n_rows / (n_rows + _PRIOR_ROWS)
    residual_coefs = np.append(-weights, 1)
    mean_prediction = data_weight * means[-1] + (1 - data_weight) * (
        prior_model.intercept + prior_weights @ means[:-1]
    )
    variance = (
        data_weight * max(residual_coefs @ covariance @ residual_coefs, _MIN_VARIANCE)
        + (1 - data_weight) * prior_model.error**2
    )
    intercept = mean_prediction - weights @ means[:-1]
    return LinearModel(
        dict(zip(features, weights.tolist())),
        float(intercept),
        float(np.sqrt(variance)),
    )

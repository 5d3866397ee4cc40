"""Solar and wind scores: unitless indicators of renewable potential, rounded to two decimal places."""

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Threshold in hundredths: this close to a rounding tie, floating-point error could flip the result.
_NEAR_HALF = 0.4999


def weighted_score(*terms: tuple[float, Column]) -> Column:
    """Return the weighted sum, rounded to two decimal places with ties away from zero.

    The built-in ``round`` converts every double to a BigDecimal via a string, which costs more than
    the scan itself. This uses decimal arithmetic only for the rare sums close to a rounding tie.
    """
    scaled_sum = reduce(add, (value * (100.0 * weight) for weight, value in terms))
    rounded_sum = F.rint(scaled_sum)
    decimal_sum = reduce(
        add,
        (
            value.try_cast("decimal(28,20)") * Decimal(str(weight))
            for weight, value in terms
        ),
    )
    near_tie_score = F.when(
        F.abs(scaled_sum - rounded_sum) > _NEAR_HALF,
        F.round(decimal_sum, 2).cast("double"),
    )
    return F.coalesce(near_tie_score, rounded_sum / 100 + 0.0)


@dataclass(frozen=True)
class ScoringConfig:
    """Weights for the solar and wind scores, and the inclusive range of daylight hours."""

    temp_weight: float = 0.8
    cloud_weight: float = 0.2
    wind_weight: float = 10.0
    first_daylight_hour: int = 7
    last_daylight_hour: int = 18

    def is_daylight(self, hour: Column) -> Column:
        """Check whether ``hour`` is within daylight hours. Return null if ``hour`` is null."""
        return hour.between(self.first_daylight_hour, self.last_daylight_hour)

    def solar(self, hour: Column, temp: Column, clouds: Column) -> Column:
        """Return weighted temperature minus weighted cloud cover (may be negative), or 0 for a night or null hour."""
        daytime_score = weighted_score(
            (self.temp_weight, temp), (-self.cloud_weight, clouds)
        )
        return F.when(self.is_daylight(hour), daytime_score).otherwise(0.0)

    def wind(self, wind_speed: Column) -> Column:
        """Return the weighted wind speed, uncapped and independent of the hour."""
        return weighted_score((self.wind_weight, wind_speed))


DEFAULT_SCORING = ScoringConfig()

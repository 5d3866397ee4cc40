"""Range checks for weather station measurements."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive physical limits: degrees Celsius, percent, metres per second and percent.
PHYSICAL_LIMITS = {
    "temp": (-90, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 120),
    "clouds": (0, 100),
}


def is_plausible(*measures: str) -> Column:
    """Check that all the given measures are non-null and within their physical limits."""
    return reduce(
        and_, (F.col(name).between(*PHYSICAL_LIMITS[name]) for name in measures)
    )


def has_out_of_range_value() -> Column:
    """Check whether any measure is outside its physical limits. Nulls don't count as out of range."""
    return F.coalesce(
        reduce(or_, (~is_plausible(name) for name in PHYSICAL_LIMITS)), F.lit(False)
    )

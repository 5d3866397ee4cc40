"""Simple solar position and turbine output models for validating the solar and wind scores."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliovane.functions.timeparts import DAY, epoch_to_date

AXIAL_TILT_DEGREES = 23.44
ANEMOMETER_HEIGHT_M = 10.0


def is_sun_up(dt: Column, lat: Column, lon: Column) -> Column:
    """Check whether the sun is above the horizon, using mean solar time (within 17 minutes of true solar time)."""
    days_since_solstice = F.dayofyear(epoch_to_date(dt)) + 10
    declination = -math.radians(AXIAL_TILT_DEGREES) * F.cos(
        days_since_solstice * (math.tau / 365)
    )
    hour_angle = F.radians(F.pmod(dt, F.lit(DAY)) * 360 / DAY + lon - 180)
    lat_rad = F.radians(lat)
    return (
        F.sin(lat_rad) * F.sin(declination)
        + F.cos(lat_rad) * F.cos(declination) * F.cos(hour_angle)
        > 0
    )


@dataclass(frozen=True)
class Turbine:
    """A wind turbine's power curve, with speeds in metres per second at hub height."""

    hub_height_m: float = 100.0
    cut_in: float = 3.0
    rated: float = 12.0
    cut_out: float = 25.0
    shear_exponent: float = 1 / 7

    def hub_speed(self, measured_speed: Column) -> Column:
        """Extrapolate the measured wind speed to hub height using the power law."""
        return (
            measured_speed
            * (self.hub_height_m / ANEMOMETER_HEIGHT_M) ** self.shear_exponent
        )

    def output(self, speed: Column) -> Column:
        """Return the fraction of rated power: cubic up to rated speed, then 1, and 0 outside ``[cut_in, cut_out)``."""
        partial_load = (speed * speed * speed - self.cut_in**3) / (
            self.rated**3 - self.cut_in**3
        )
        is_stopped = (speed < self.cut_in) | (speed >= self.cut_out)
        return (
            F.when(is_stopped, 0.0)
            .when(speed >= self.rated, 1.0)
            .otherwise(partial_load)
        )


GENERIC_TURBINE = Turbine()

"""Geometry on a spherical Earth.

Spatial searches use Cartesian coordinates in metres to avoid special cases at the poles and the
antimeridian. Chord distance increases monotonically with great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    )
    haversine = lat_term + lon_term
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert a position to a struct of ``x``, ``y`` and ``z``, each ranging from 0 to the Earth's diameter."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(
        *(
            ((component + 1) * EARTH_RADIUS_M).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def min_box_distance(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes, given their min and max corners."""
    gaps = [
        F.greatest(min_a[axis] - max_b[axis], min_b[axis] - max_a[axis], F.lit(0.0))
        for axis in AXES
    ]
    return F.sqrt(sum(gap * gap for gap in gaps))


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two Cartesian points."""
    deltas = [a[axis] - b[axis] for axis in AXES]
    return F.sqrt(sum(delta * delta for delta in deltas))


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the index of the cubic grid cell that contains a Cartesian point."""
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def parent_cell(cell: Column) -> Column:
    """Return the cell that contains ``cell`` in a grid with twice the cell size."""
    return F.struct(*(F.shiftright(cell[axis], 1).alias(axis) for axis in AXES))

"""Exact nearest-neighbour search for sites at any distance, without a cross join.

Locations are indexed in a multi-resolution 3D grid with power-of-two cell sizes. Any other site in
the smallest cell that a site shares gives an upper bound on its nearest-neighbour distance. That
bound becomes the search radius and determines the grid level, so dense clusters are searched with
small cells and isolated sites with large ones.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions.geo import (
    AXES,
    to_cartesian,
    chord_distance,
    great_circle_m,
    grid_cell,
    parent_cell,
)
from heliovane.functions.stats import clamp
from heliovane.operators.joins import attach
from heliovane.schemas import SITE
from heliovane.session import get_parallelism
from heliovane.sources.scratch import materialize

# The cell size is 2**level metres. A cell at the coarsest level covers the whole Earth.
_FINEST_LEVEL = 0
_COARSEST_LEVEL = 24

# Distances are rounded to whole metres, so a site this much farther away may still tie.
_TIE_MARGIN_M = 1.001


def _cell_size() -> Column:
    return F.pow(2.0, "level")


def _assign_grid_cells(locations: DataFrame) -> DataFrame:
    """Return one row per location and level with its grid cell, repartitioning before the explode."""
    levels = F.explode(F.sequence(F.lit(_FINEST_LEVEL), F.lit(_COARSEST_LEVEL)))
    repartitioned = locations.repartition(
        get_parallelism(locations.sparkSession), "name"
    )
    return repartitioned.withColumn("level", levels).withColumn(
        "cell", grid_cell(F.col("point"), _cell_size())
    )


def _with_search_radius(locations: DataFrame) -> DataFrame:
    """Add ``reach``, an upper bound on the chord distance to the nearest other location."""
    occupied_cells = (
        _assign_grid_cells(locations)
        .groupBy("level", "cell")
        .agg(
            F.count("*").alias("n_places"),
            F.min(F.struct("name", "point")).alias("witness"),
        )
    )
    siblings = F.collect_list("witness").over(
        Window.partitionBy("level", parent_cell(F.col("cell")))
    )
    upper_bounds = (
        occupied_cells.withColumn("siblings", siblings)
        .filter(F.col("n_places") == 1)
        .select("witness.*", F.explode("siblings").alias("sibling"))
        .filter(F.col("sibling.name") != F.col("name"))
        .groupBy("name")
        .agg(
            F.min(chord_distance(F.col("point"), F.col("sibling.point"))).alias("reach")
        )
    )
    finest_cell_diagonal = F.lit(math.sqrt(3) * 2**_FINEST_LEVEL)
    return locations.join(upper_bounds, "name", "left").withColumn(
        "reach", F.coalesce("reach", finest_cell_diagonal)
    )


def _find_nearest_location(locations: DataFrame) -> DataFrame:
    """Return each location's ``name`` and its ``nearest`` other location as a struct of distance and name."""
    radius = F.col("reach") + _TIE_MARGIN_M
    level = clamp(F.ceil(F.log2(radius)), _FINEST_LEVEL, _COARSEST_LEVEL).cast("int")
    probes = _with_search_radius(locations).withColumn("level", level)
    for axis in AXES:
        centre = F.col("point")[axis]
        cell_range = F.sequence(
            F.floor((centre - radius) / _cell_size()),
            F.floor((centre + radius) / _cell_size()),
        )
        probes = probes.withColumn(axis, F.explode(cell_range))

    # Force a sort-merge join: Spark's size estimates ignore the explode, so it could wrongly broadcast either side.
    targets = (
        _assign_grid_cells(locations)
        .select("level", "cell.*", F.struct("name", "lat", "lon").alias("other"))
        .hint("merge")
    )
    distance = great_circle_m(
        F.col("lat"), F.col("lon"), F.col("other.lat"), F.col("other.lon")
    )
    return (
        probes.join(targets, ["level", *AXES])
        .filter(F.col("other.name") != F.col("name"))
        .groupBy("name")
        .agg(
            F.min(
                _candidate_struct(F.floor(distance + 0.5), F.col("other.name"))
            ).alias("nearest")
        )
    )


def _candidate_struct(distance_m: Column, neighbour: Column) -> Column:
    return F.struct(
        distance_m.cast("long").alias("distance_m"), neighbour.alias("neighbour")
    )


def find_nearest_neighbours(sites: DataFrame) -> DataFrame:
    """Return the nearest ``neighbour`` and its ``distance_m`` for uniquely named sites with ``lat`` and ``lon``.

    Distances are rounded to whole metres and ties are broken by the smallest name. A single-site input
    returns no rows. Co-located sites are deduplicated for the search, keyed by their smallest name.
    """
    locations = sites.groupBy("lat", "lon").agg(F.min(SITE).alias("name"))
    locations = materialize(
        locations.withColumn("point", to_cartesian(F.col("lat"), F.col("lon"))),
        "places",
    )

    nearest_by_location = locations.join(
        _find_nearest_location(locations), "name", "left"
    ).drop("point")
    site, representative = F.col(SITE), F.col("name")
    candidates = F.array(
        F.struct(site, F.col("nearest")),
        F.struct(
            site,
            F.when(
                site != representative, _candidate_struct(F.lit(0), representative)
            ).alias("nearest"),
        ),
        F.struct(
            representative.alias(SITE),
            F.when(site != representative, _candidate_struct(F.lit(0), site)).alias(
                "nearest"
            ),
        ),
    )
    return (
        attach(sites, nearest_by_location, ["lat", "lon"])
        .select(F.inline(candidates))
        .filter(F.col("nearest").isNotNull())
        .groupBy(SITE)
        .agg(F.min("nearest").alias("nearest"))
        .select(SITE, "nearest.neighbour", "nearest.distance_m")
    )

"""Build a proximity graph with a linear number of edges and the same connectivity as the full radius graph.

Points are assigned to grid cells small enough that any two in a cell are within the radius, and each
is connected to its cell's representative (the smallest node). Two neighbouring cells need a single
edge if any pair of their points is within the radius. This is determined from their bounding boxes,
from their representatives, or by pairwise comparison if they have few points. Dense cells that remain
unresolved are subdivided until one of the three checks applies.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.geo import (
    AXES,
    min_box_distance,
    to_cartesian,
    chord_distance,
    arc_to_chord,
    grid_cell,
    parent_cell,
)
from heliovane.sources.scratch import materialize

MAX_DIRECT_COMPARISONS = 1_024

# Points within the radius are at most two cells apart per axis. Using half the offsets visits each pair once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def _assign_grid_cells(points: DataFrame, cell_size: float) -> DataFrame:
    return materialize(
        points.withColumn("cell", grid_cell(F.col("point"), cell_size)), "located"
    )


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    """Return a ``box`` per layer and cell with its point count, bounds and representative point."""

    def aggregate_axes(agg_func) -> Column:
        return F.struct(*(agg_func(F.col("point")[axis]).alias(axis) for axis in AXES))

    box = F.struct(
        "cell",
        F.count("*").alias("n_points"),
        aggregate_axes(F.min).alias("low"),
        aggregate_axes(F.max).alias("high"),
        F.min("node").alias("node"),
        aggregate_axes(lambda coordinate: F.min_by(coordinate, "node")).alias("point"),
    )
    return materialize(points.groupBy("layer", "cell").agg(box.alias("box")), "boxes")


def _find_neighbouring_pairs(boxes: DataFrame) -> DataFrame:
    """Pair boxes ``a`` and ``b`` from neighbouring cells of a layer. Adjacency is computed once for all layers."""
    cells = boxes.select("cell").distinct()
    offsets = F.expr(
        f"array({', '.join(f'array{offset}' for offset in _NEIGHBOUR_OFFSETS)})"
    )
    neighbour_cell = F.struct(
        *(
            (F.col("cell")[axis] + F.col("step")[i]).alias(axis)
            for i, axis in enumerate(AXES)
        )
    )
    adjacency = (
        cells.withColumn("step", F.explode(offsets))
        .select("cell", neighbour_cell.alias("other"))
        .join(cells.toDF("other"), "other", "left_semi")
    )
    return (
        boxes.toDF("layer", "cell", "a")
        .join(adjacency, "cell")
        .join(boxes.toDF("layer", "other", "b"), ["layer", "other"])
        .select(
            "layer",
            F.col("a.node").alias("src"),
            F.col("b.node").alias("dst"),
            "a",
            "b",
        )
    )


def _join_cell_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Replace boxes ``a`` and ``b`` with their cells' values from ``contents`` (columns: layer, cell, value)."""
    return (
        pairs.select(
            "layer",
            "src",
            "dst",
            F.col("a.cell").alias("cell_a"),
            F.col("b.cell").alias("cell_b"),
        )
        .join(contents.toDF("layer", "cell_a", "a"), ["layer", "cell_a"])
        .join(contents.toDF("layer", "cell_b", "b"), ["layer", "cell_b"])
        .drop("cell_a", "cell_b")
    )


def _classify_box_pairs(
    pairs: DataFrame, chord_radius: float, max_comparisons: int
) -> DataFrame:
    """Prune box pairs more than ``chord_radius`` apart and assign an ``action`` to the rest."""
    min_distance = min_box_distance(
        F.col("a.low"), F.col("a.high"), F.col("b.low"), F.col("b.high")
    )
    action = (
        F.when(
            chord_distance(F.col("a.point"), F.col("b.point")) <= chord_radius, "link"
        )
        .when(
            F.col("a.n_points").cast("double") * F.col("b.n_points") <= max_comparisons,
            "compare",
        )
        .otherwise("halve")
    )
    return materialize(
        pairs.filter(min_distance <= chord_radius).withColumn("action", action),
        "box-pairs",
    )


def build_proximity_edges(
    points: DataFrame, radius_m: float, max_comparisons: int = MAX_DIRECT_COMPARISONS
) -> DataFrame:
    """Return ``src``-``dst`` edges with the same connected components as linking all pairs within the radius.

    ``points`` has ``layer``, ``node``, ``lat`` and ``lon``; only points in the same layer, such as a date,
    are connected. ``max_comparisons`` trades iterations against comparisons and never changes the result.
    """
    if radius_m <= 0:
        raise ValueError("the radius must be positive")
    chord_radius = arc_to_chord(radius_m)
    cell_size = 0.999 * chord_radius / math.sqrt(3)
    indexed = _assign_grid_cells(
        points.select(
            "layer", "node", to_cartesian(F.col("lat"), F.col("lon")).alias("point")
        ),
        cell_size,
    )
    boxes = _compute_bounding_boxes(indexed)
    edge_dfs = [
        indexed.join(boxes, ["layer", "cell"]).select(
            F.col("node").alias("src"), F.col("box.node").alias("dst")
        )
    ]

    action = F.col("action")
    edge_key = ["layer", "src", "dst"]
    pairs = _classify_box_pairs(
        _find_neighbouring_pairs(boxes), chord_radius, max_comparisons
    )
    while True:
        point_pairs = _join_cell_contents(
            pairs.filter(action == "compare"), indexed.select("layer", "cell", "point")
        )
        within_radius = point_pairs.filter(
            chord_distance(F.col("a"), F.col("b")) <= chord_radius
        )
        new_edges = (
            pairs.filter(action == "link")
            .select(*edge_key)
            .union(within_radius.select(*edge_key))
        )
        edge_dfs.append(new_edges.drop("layer"))
        if pairs.filter(action == "halve").isEmpty():
            return reduce(DataFrame.union, edge_dfs)

        unresolved = materialize(
            pairs.filter(action == "halve").join(new_edges, edge_key, "left_anti"),
            "undecided",
        )
        dense_cells = unresolved.select(
            "layer", F.explode(F.array("a.cell", "b.cell")).alias("cell")
        )
        cell_size /= 2
        indexed = _assign_grid_cells(
            indexed.join(dense_cells, ["layer", "cell"], "left_semi"), cell_size
        )
        child_boxes = _compute_bounding_boxes(indexed).select(
            "layer", parent_cell(F.col("cell")), "box"
        )
        pairs = _classify_box_pairs(
            _join_cell_contents(unresolved, child_boxes), chord_radius, max_comparisons
        )

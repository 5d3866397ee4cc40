"""Test nearest neighbours, proximity edges and connected components against brute-force results."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from heliovane.operators.components import connected_components
from heliovane.operators.nearest import find_nearest_neighbours
from heliovane.operators.proximity import build_proximity_edges
from tests.support import assert_rows_equal, connect_duckdb, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def haversine_metres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def groups(nodes, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        components.add(frozenset(component))
    return components


def generate_gaussian_positions(rng, centre, stddev, count):
    lat, lon = centre
    return [
        (
            max(-90.0, min(90.0, rng.gauss(lat, stddev))),
            (rng.gauss(lon, stddev) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def generate_skewed_positions():
    rng = random.Random(3)
    positions = (
        generate_gaussian_positions(rng, (0, 0), 60, 60)
        + generate_gaussian_positions(rng, (41, 180), 0.3, 150)
        + generate_gaussian_positions(rng, (90, 0), 0.2, 30)
    )
    positions += (
        generate_gaussian_positions(rng, (-20, 30), 2e-5, 80)
        + [(5.0, 5.0)] * 150
        + [(0.0, 180.0), (0.0, -180.0)]
    )
    positions += [(0.0, 100 + step / 8) for step in range(9)]
    return rng.sample(positions, len(positions))


@pytest.mark.parametrize(
    "positions",
    [
        generate_skewed_positions(),
        [(10.0, 20.0), (-10.0, -160.0)],
        [(1.0, 2.0)] * 3,
        [(1.0, 2.0)],
    ],
    ids=["uneven", "antipodes", "one-place", "alone"],
)
def test_nearest_neighbours(spark, positions):
    sites = {f"site{i}": position for i, position in enumerate(positions)}
    expected = []
    for name, position in sites.items():
        if candidates := [
            (math.floor(haversine_metres(position, other_position) + 0.5), other_name)
            for other_name, other_position in sites.items()
            if other_name != name
        ]:
            expected.append((name, *reversed(min(candidates))))
    sites_df = spark.createDataFrame(
        [(name, *position) for name, position in sites.items()],
        ["source_stream", "lat", "lon"],
    )
    assert_rows_equal(find_nearest_neighbours(sites_df), expected)


@pytest.mark.parametrize("max_comparisons", [4, 1_024])
def test_proximity_edges_match_brute_force_connectivity(spark, max_comparisons):
    rng = random.Random(5)
    layers = [
        generate_gaussian_positions(rng, (41, 180), 2.5, 250),
        generate_gaussian_positions(rng, (89.5, 0), 1.5, 60),
        [(5.0, 5.0)] * 200,
    ]
    layers += [
        generate_gaussian_positions(rng, (0, 0), 0.02, 60)
        + generate_gaussian_positions(rng, (0, 0.51 + step / 100), 0.02, 60)
        for step in range(8)
    ]
    points = dict(
        enumerate(
            (layer, position)
            for layer, positions in enumerate(layers)
            for position in positions
        )
    )
    pairs_within_radius = [
        (a, b)
        for a, b in combinations(points, 2)
        if points[a][0] == points[b][0]
        and haversine_metres(points[a][1], points[b][1]) <= 50_000
    ]
    rows = [(node, layer, *position) for node, (layer, position) in points.items()]
    points_df = spark.createDataFrame(rows, ["node", "layer", "lat", "lon"])
    edges = (
        build_proximity_edges(points_df, 50_000, max_comparisons).distinct().collect()
    )
    assert groups(points, edges) == groups(points, pairs_within_radius)
    assert len(edges) < 3 * len(points) < len(pairs_within_radius) / 10


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(3_000)] + [
        (-1, -node) for node in range(2, 2_000)
    ]
    edges += [tuple(rng.sample(range(10_000, 13_000), 2)) for _ in range(1_500)]
    with settings(spark, NO_COALESCE_CONF):
        labels = connected_components(
            spark.createDataFrame([*edges, *edges[:9], (7, 7)], ["src", "dst"])
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in labels) == sorted(nodes)
    assert groups(nodes, labels) == groups(nodes, edges)
    assert len({row.component for row in labels}) == len(groups(nodes, edges))

"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.sources.scratch import materialize

_MAX_BUFFERED_BATCHES = 200


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in the component of each node from 0 to ``n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each bounded chunk of edges, map every node to the node with the lowest hash in its local component."""
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = pa.Table.from_batches(buffered)
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        hashes = np.concatenate(
            [edges["src_ticket"].to_numpy(), edges["dst_ticket"].to_numpy()]
        )
        nodes, first_index, node_index = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_index])
        nodes = nodes[hash_order]
        hashes = hashes[first_index][hash_order]
        src, dst = np.split(np.argsort(hash_order)[node_index], 2)
        roots = _find_component_roots(src, dst, nodes.size)
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "ticket": hashes[roots]}
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("src") != F.col("dst"))
    ordered = without_self_loops.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return materialize(ordered.distinct(), "edges")


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, leaving unmatched nodes unchanged."""
    lookup = representatives.select(
        F.col("node").alias(column), F.col("component").alias("leader")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("leader", column))
        .drop("leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected ``src``-``dst`` edges with its ``component``.

    Nodes are 64-bit integers, and the label is one of the component's nodes. Nodes that have only
    self-loops are omitted.

    Each iteration contracts the graph: nodes get a pseudorandom hash (``ticket``), every task finds the
    components of its own partition of the edges, and each node merges into the proposed representative
    with the lowest hash. The node count falls by a constant factor per iteration, even on a path graph,
    and the edges of a high-degree node are never collected in a single task.
    """
    remaining = _normalize_edges(edges)
    mappings: list[DataFrame] = []
    while not remaining.isEmpty():
        hash_cols = {
            f"{endpoint}_ticket": F.xxhash64(endpoint, F.lit(len(mappings)))
            for endpoint in ("src", "dst")
        }
        proposals = remaining.withColumns(hash_cols).mapInArrow(
            _propose_representatives, "node long, leader long, ticket long"
        )
        representatives = materialize(
            proposals.groupBy("node").agg(
                F.min_by("leader", "ticket").alias("component")
            ),
            "leaders",
        )
        mappings.append(representatives)
        remaining = _normalize_edges(
            _map_to_representatives(
                _map_to_representatives(remaining, "src", representatives),
                "dst",
                representatives,
            )
        )

    if not mappings:
        return remaining.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _map_to_representatives(mapping, "component", labels)
    return labels.select("node", "component")

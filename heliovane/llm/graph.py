"""Connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import materialise_to_staging


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("src") != F.col("dst"))
    canonical_edges = valid_edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return materialise_to_staging(canonical_edges.distinct(), "edges")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = ("src", "dst")
    candidates = [
        F.struct(F.col(node).alias("node"), F.col(candidate).alias("offer"))
        for node in endpoints
        for candidate in endpoints
    ]
    leader = F.min_by("offer", F.xxhash64("offer", F.lit(seed)))
    return materialise_to_staging(
        edges.select(F.inline(F.array(*candidates)))
        .groupBy("node")
        .agg(leader.alias("component")),
        "leaders",
    )


def relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their ``component`` from ``labels``, leaving unmatched nodes unchanged."""
    for column in columns:
        lookup = labels.select(
            F.col("node").alias(column), F.col("component").alias("new_label")
        )
        df = (
            df.join(lookup, column, "left")
            .withColumn(column, F.coalesce("new_label", column))
            .drop("new_label")
        )
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an undirected ``src``-``dst`` edge list with its ``component``, identified by a member node.

    Nodes may be numbers or strings. Self-loops and edges with a null endpoint are ignored.

    Each iteration contracts every node into the lowest-hash node in its neighbourhood, which shrinks even a chain
    by a constant factor. Each seed is used for two iterations, enough to collapse a star of any size. A high-degree
    node's edges are aggregated map-side and its skewed joins are split, so it never overloads a single task.
    """
    remaining_edges = _deduplicate_edges(edges)
    leader_mappings: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        leader_mappings.append(
            _elect_leaders(remaining_edges, len(leader_mappings) // 2)
        )
        remaining_edges = _deduplicate_edges(
            relabel_nodes(remaining_edges, leader_mappings[-1], "src", "dst")
        )
    if not leader_mappings:
        return remaining_edges.toDF("node", "component")
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        labels = relabel_nodes(mapping, labels, "component")
    return (
        materialise_to_staging(labels.select("node", "component"), "components")
        if leader_mappings
        else labels
    )

"""Near-duplicate detection using ProbMinHash sketches, LSH banding and exact verification.

Documents that share a band are candidates, and are joined by an edge if their exact probability Jaccard
similarity meets the threshold. Each connected component is a duplicate class. Buckets are never
capped or expanded into all pairs:

1. Documents with identical weighted shingles are collapsed into one node before bucketing.
2. Every bucket member is verified against a single pivot, which resolves groups of close copies.
3. Members still outside their pivot's class are verified against all members with the same pivot.

Verification runs in bounded-size tiles that return only spanning edges. In large buckets, members
with too much unique text to meet the threshold are pruned first. Only step 3 is superlinear: its cost
is the number of members that narrowly miss their pivot times the number that share that pivot.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    doc_id_from_key,
    map_chunks,
    materialise_to_staging,
    text_bytes,
    to_bytes_list,
    unique_column_name,
)
from heliovane.llm.graph import connected_components, relabel_nodes
from heliovane.llm.probminhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
)
from heliovane.llm.ragged import to_list_array, offsets_to_row_ids
from heliovane.operators.joins import prepare_lookup_table, attach

# Ensures a similarity equal to the threshold passes regardless of floating-point summation order.
_TOLERANCE = 1e-9

# Fixed overhead per text, so that tiles of many tiny texts also stay bounded.
_BYTES_PER_TEXT = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and tuning parameters for near-duplicate detection.

    The number of bands, each of ``band_size`` registers, is chosen so that a pair exactly at the threshold
    is missed with probability at most ``miss_rate``. ``crowd`` is the minimum bucket size for pruning, and
    ``tile_bytes`` is the target text size on each side of a tile; neither affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 5
    miss_rate: float = 1e-5
    crowd: int = 16
    tile_bytes: int = 1 << 20

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_size) > 0
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to satisfy ``miss_rate``."""
        band_miss_rate = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


def _compute_sketches(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's weighted-shingle digest and its LSH bucket in every band."""

    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        texts = to_bytes_list(batch["text"])
        shingles = Shingles.of(texts, config.shingle_words)
        buckets = band_keys(
            compute_signatures(shingles, config.bands * config.band_size),
            config.band_size,
        )
        estimated_bytes = [len(text) + _BYTES_PER_TEXT for text in texts]
        offsets = np.arange(len(texts) + 1) * config.bands
        return (
            batch["doc"],
            shingles.digests(),
            estimated_bytes,
            to_list_array(buckets.ravel(), offsets),
        )

    return map_chunks(
        keyed_docs,
        sketch_batch,
        f"doc {DOC_KEY_TYPE}, content binary, load long, buckets array<long>",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of every bucket that contains more than one node."""
    postings = nodes.select(F.explode("buckets").alias("bucket"), "node", "load")
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .filter(F.col("n_members") > 1)
    )
    return attach(postings, shared_buckets, ["bucket"])


def _compute_unique_shingle_odds(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each node's ratio of unique to shared shingle weight within ``texts``.

    Two texts with odds ``p`` and ``q`` have a similarity of at most ``1 / (1 + p + q)``.
    """

    def count_shingles(batch: pa.RecordBatch) -> tuple:
        shingles = Shingles.of(to_bytes_list(batch["text"]), config.shingle_words)
        keys, first_indices, n_texts = np.unique(
            shingles.keys, return_index=True, return_counts=True
        )
        return (
            keys.view(np.int64),
            n_texts,
            batch["node"].take(offsets_to_row_ids(shingles.bounds)[first_indices]),
            shingles.shares()[first_indices],
        )

    unique_weight = F.sum("share")
    return (
        map_chunks(
            texts, count_shingles, "shingle long, n_texts long, node long, share double"
        )
        .groupBy("shingle")
        .agg(
            F.sum("n_texts").alias("n_texts"),
            F.min("node").alias("node"),
            F.min("share").alias("share"),
        )
        .filter(F.col("n_texts") == 1)
        .groupBy("node")
        .agg(
            (unique_weight / F.greatest(1 - unique_weight, F.lit(_TOLERANCE))).alias(
                "odds"
            )
        )
    )


def _find_pivot_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each ``pivot`` with the other members of its buckets, pruning those that cannot match any member."""
    is_large_bucket = F.col("n_members") >= config.crowd
    large_bucket_texts = texts.join(
        members.filter(is_large_bucket).select("node").distinct(), "node", "left_semi"
    )
    odds = F.coalesce(F.when(is_large_bucket, F.col("odds")), F.lit(0))
    with_odds = materialise_to_staging(
        members.join(
            _compute_unique_shingle_odds(large_bucket_texts, config), "node", "left"
        ).withColumn("odds", odds),
        "rated",
    )
    pivots = with_odds.groupBy("bucket").agg(
        F.min(F.struct("odds", "node")).alias("lowest")
    )
    can_meet_threshold = (
        1 / (1 + F.col("odds") + F.col("lowest.odds"))
        >= config.threshold - 2 * _TOLERANCE
    )
    candidates = attach(with_odds, pivots, ["bucket"]).filter(
        can_meet_threshold & (F.col("node") != F.col("lowest.node"))
    )
    return candidates.select(
        F.col("lowest.node").alias("pivot"), "node", "load"
    ).distinct()


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify a tile's probes against all its texts, skipping texts already in the probe's component."""
    shingles = Shingles.of(to_bytes_list(tile["text"]), config.shingle_words)
    keys, weights = (
        np.split(values, shingles.bounds[1:-1])
        for values in (shingles.keys, shingles.shares())
    )
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    probes = np.flatnonzero(tile["is_probe"].to_numpy())
    min_similarity = config.threshold - _TOLERANCE
    edges = []
    for probe, upper_bounds in zip(probes, similarity_bounds(shingles, probes)):
        for candidate in np.flatnonzero(
            (upper_bounds >= min_similarity) & (components != components[probe])
        ):
            if components[candidate] == components[probe]:
                continue
            _, probe_indices, candidate_indices = np.intersect1d(
                keys[probe], keys[candidate], assume_unique=True, return_indices=True
            )
            if (
                probability_jaccard(
                    weights[probe][probe_indices], weights[candidate][candidate_indices]
                )
                >= min_similarity
            ):
                edges.append((nodes[probe], nodes[candidate]))
                components[components == components[candidate]] = components[probe]
    return pa.table(
        dict(zip(("src", "dst"), np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _verify_candidate_pairs(
    group_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the verified edges between the probes of each ``group`` and its other nodes.

    Each group is split into a grid of tiles, with probes hash-partitioned across rows and all nodes across columns.
    """

    def count_partitions(size_bytes: Column) -> Column:
        return F.ceil(F.sum(size_bytes) / config.tile_bytes)

    def partition_id(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_col)

    def all_partition_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    grids = group_members.groupBy("group").agg(
        count_partitions(F.when(F.col("is_probe"), F.col("load"))).alias("n_rows"),
        count_partitions(F.col("load")).alias("n_columns"),
        F.count("*").alias("n_nodes"),
    )
    column_tiles = F.transform(
        all_partition_ids("n_rows"),
        lambda row: tile_key(row, partition_id("n_columns")),
    )
    row_tiles = F.transform(
        all_partition_ids("n_columns"),
        lambda column: tile_key(partition_id("n_rows"), column),
    )
    row_tiles = F.filter(
        row_tiles, lambda tile: tile["column"] != partition_id("n_columns")
    )
    tile_assignments = (
        attach(
            group_members,
            grids.filter((F.col("n_rows") > 0) & (F.col("n_nodes") > 1)),
            ["group"],
        )
        .select(
            "*",
            F.inline(
                F.when(F.col("is_probe"), F.concat(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .withColumn(
            "is_probe", F.col("is_probe") & (F.col("row") == partition_id("n_rows"))
        )
        .select("group", "row", "column", "node", "component", "is_probe")
    )
    tiles = tile_assignments.join(texts, "node").groupBy("group", "row", "column")
    return materialise_to_staging(
        tiles.applyInArrow(
            lambda tile: _verify_tile(tile, config), "src long, dst long"
        ),
        "links",
    )


def _find_components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a verified edge."""
    candidates = materialise_to_staging(
        _find_pivot_candidates(members, texts, config), "followers"
    )
    node, pivot = F.col("node"), F.col("pivot")
    pivots = candidates.select(pivot, pivot.alias("node"), F.lit(1)).distinct()
    group_members = candidates.union(pivots).withColumns(
        {"group": pivot, "component": node, "is_probe": node == pivot}
    )
    labels = connected_components(_verify_candidate_pairs(group_members, texts, config))

    group_members = relabel_nodes(
        group_members.filter(node != pivot), labels, "component", "pivot"
    )
    group_members = materialise_to_staging(
        group_members.withColumn("is_probe", F.col("component") != pivot), "seats"
    )
    extra_edges = _verify_candidate_pairs(group_members, texts, config)
    return (
        labels
        if extra_edges.isEmpty()
        else connected_components(labels.toDF("src", "dst").union(extra_edges))
    )


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key (``doc``), the smallest key in its class (``first``) and the ``class_size``."""
    keyed_docs = docs.select(doc_key().alias("doc"), text_bytes())
    sketches = materialise_to_staging(_compute_sketches(keyed_docs, config), "sketches")
    nodes = (
        sketches.groupBy("content")
        .agg(
            F.min(F.struct("doc", "load", "buckets")).alias("first"),
            F.count("*").alias("n_rows"),
        )
        .select(
            "content",
            "n_rows",
            "first.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    nodes = materialise_to_staging(nodes, "nodes")
    members = materialise_to_staging(_find_shared_buckets(nodes), "members")
    candidates = materialise_to_staging(
        nodes.select("node", "doc").join(members.select("node").distinct(), "node"),
        "candidates",
    )
    texts = (
        keyed_docs.join(prepare_lookup_table(candidates), "doc")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    labels = _find_components(
        members, materialise_to_staging(texts, "candidate-texts"), config
    )

    labelled_nodes = relabel_nodes(
        nodes.withColumnRenamed("node", "component"), labels, "component"
    )
    classes = labelled_nodes.groupBy("component").agg(
        F.min("doc").alias("first"), F.sum("n_rows").alias("class_size")
    )
    classes_by_content = attach(labelled_nodes, classes, ["component"]).select(
        "content", "first", "class_size"
    )
    return (
        sketches.select("content", "doc")
        .join(classes_by_content, "content")
        .drop("content")
    )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    ``class_id`` is the smallest ``doc_id`` in the class, and exactly one row per class is ``kept``,
    even if the input has identical rows. Rows that share an id are each classified by their own text. Texts
    shorter than a shingle match if their words are equal; texts without words, including null and
    empty texts, match only if identical. Texts are never truncated.
    """
    is_first_copy = F.row_number().over(Window.partitionBy("doc").orderBy("first")) == 1
    return _assign_duplicate_classes(docs, config).select(
        doc_id_from_key(F.col("doc")).alias("doc_id"),
        doc_id_from_key(F.col("first")).alias("class_id"),
        "class_size",
        ((F.col("doc") == F.col("first")) & is_first_copy).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` marks as ``kept``, with all their columns."""
    key_col = unique_column_name(docs, "doc")
    duplicates = _assign_duplicate_classes(docs, config).filter(F.col("class_size") > 1)
    affected_keys = duplicates.groupBy(
        F.col("doc").alias(key_col), (F.col("doc") == F.col("first")).alias("stays")
    ).count()
    affected_keys = materialise_to_staging(
        affected_keys.filter(~F.col("stays") | (F.col("count") > 1)), "affected"
    )
    keyed_docs = docs.withColumn(key_col, doc_key())
    unaffected_docs = keyed_docs.join(
        prepare_lookup_table(affected_keys.select(key_col)), key_col, "left_anti"
    ).drop(key_col)

    repeated_keys = affected_keys.filter("stays").select(key_col)
    if repeated_keys.isEmpty():
        return unaffected_docs
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.to_json(F.struct("*")))
    )
    ranked_copies = keyed_docs.join(
        prepare_lookup_table(repeated_keys), key_col, "left_semi"
    ).withColumn(key_col, row_number)
    return unaffected_docs.union(
        ranked_copies.filter(F.col(key_col) == 1).drop(key_col)
    )

"""Corpus sampling to target weights over a hierarchy of domains, languages and sources. Uses no Python UDFs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.llm.frames import (
    doc_id,
    materialise_to_staging,
    unique_column_name,
    whole_text,
)
from heliovane.operators.joins import prepare_lookup_table


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column holding its node names, and their weights relative to siblings.

    Names missing from ``weights``, including null, use ``default``. Nodes with weight 0 are excluded.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(f"weights must be finite and not negative: {self}")

    def weight_of(self, name: Column) -> Column:
        """Look up a node's weight by name, falling back to ``default``."""
        entries = (
            F.lit(item)
            for key, weight in self.weights.items()
            for item in (key, float(weight))
        )
        weight_map = F.create_map(*entries).cast("map<string,double>")
        return F.coalesce(
            F.try_element_at(weight_map, name), F.lit(float(self.default))
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``total_tokens`` (if unset, ``corpus_share`` of all tokens) within ``max_epochs``."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.corpus_share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(f"out of range: {self}")

    def path(self) -> Column:
        """Return a document's node names as an array, from the top level to the leaf."""
        return F.array(*(F.col(level.column).cast("string") for level in self.levels))


def word_count() -> Column:
    """Count a document's words, split on ASCII whitespace, to approximate its token count without a tokenizer."""
    return F.regexp_count(whole_text(), F.lit(r"\S+")).cast("long")


def _token_count() -> Column:
    return F.col("n_tokens").cast("long")


def _leaf_key(path: Column) -> Column:
    """Hash a path to a fixed-width join key, keeping null distinct from every name."""
    return F.md5(F.to_json(path))


def _sampling_key(config: MixtureConfig, epoch: Column) -> Column:
    """Return a document's deterministic pseudo-random sort key for an epoch."""
    return F.xxhash64(F.lit(config.seed), epoch, doc_id())


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each ``parent_budget`` among siblings by ``weight``, capping each node at its ``capacity``.

    Uses water-filling, with siblings ordered by capacity per unit of weight. Each node's candidate rate
    (tokens per unit of weight) assumes all preceding siblings are saturated; the true rate is the maximum.
    """
    sibling_window = Window.partitionBy("parent")
    capacity_per_weight = F.col("capacity") / F.col("weight")
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(capacity_per_weight, "path")
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(capacity_per_weight.desc(), F.desc("path"))
    )
    with_rates = nodes.withColumn(
        "rate", (F.col("parent_budget") - preceding_capacity) / remaining_weight
    )
    return with_rates.select(
        "path",
        F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight")).alias(
            "budget"
        ),
    )


def _compute_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    leaves = doc_sizes.groupBy("path").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("available")
    )
    leaves = materialise_to_staging(leaves, "leaves")
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = config.corpus_share * (
            leaves.agg(F.sum("available")).first()[0] or 0
        )
    for depth, level in enumerate(config.levels):
        leaves = leaves.filter(level.weight_of(F.col("path")[depth]) > 0)

    budgets = None
    for depth, level in enumerate(config.levels):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("available") * config.max_epochs).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth),
                    "weight": level.weight_of(F.col("path")[depth]),
                }
            )
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(total_budget)))
        else:
            nodes = nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return leaves.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _get_document_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the id, path and token count of documents with tokens. Staged before filtering to count only once."""
    doc_sizes = docs.select(
        doc_id(), config.path().alias("path"), _token_count().alias("n_tokens")
    )
    return materialise_to_staging(doc_sizes, "sizes").filter(F.col("n_tokens") > 0)


def leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the ``path``, ``n_docs``, ``available`` tokens and rounded ``budget`` of each leaf.

    Leaves with no weight or no tokens are omitted. The total budget is allocated top-down by weight, and
    a subtree's capacity is its token count times ``max_epochs``. A node's shortfall is redistributed to
    its siblings by weight, and reaches the parent's siblings only once they are all at capacity. If the
    budget exceeds the capacity of the whole corpus, all of that capacity is used.
    """
    return _compute_budgets(_get_document_sizes(docs, config), config)


def _find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Find the row in each leaf where cumulative ``n_tokens`` reaches ``wanted``, and the tokens needed from it."""
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("n_tokens")
    remaining = df.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter(F.col("wanted").between(1, F.col("n_tokens"))).select(
        "leaf", order_col, "wanted"
    )


def _find_cutoff_keys(
    doc_sizes: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find the last sampling key (``ticket``) to include for each leaf whose final epoch is partial.

    To avoid sorting a whole leaf, its ``n`` keys are bucketed by range into about ``sqrt(n)`` bands. The
    token totals per band identify the one containing the cutoff, and only that band is sorted.
    """
    band_bits = F.greatest(F.ceil(F.log2("n_docs") / 2), F.lit(1))
    keyed_docs = (
        doc_sizes.select(_leaf_key(F.col("path")).alias("leaf"), "doc_id", "n_tokens")
        .join(prepare_lookup_table(plan.filter(F.col("wanted") > 0)), "leaf")
        .withColumn("ticket", _sampling_key(config, F.col("full_epochs")))
        .withColumn(
            "band",
            F.call_function(
                "shiftright", F.col("ticket"), (64 - band_bits).cast("int")
            ),
        )
    )
    token_sum = F.sum("n_tokens").alias("n_tokens")
    cutoff_bands = materialise_to_staging(
        _find_cutoff_rows(
            keyed_docs.groupBy("leaf", "band", "wanted").agg(token_sum), "band"
        ),
        "last-bands",
    )
    cutoff_band_docs = keyed_docs.drop("wanted").join(
        prepare_lookup_table(cutoff_bands), ["leaf", "band"]
    )
    return _find_cutoff_rows(
        cutoff_band_docs.groupBy("leaf", "ticket", "wanted").agg(token_sum), "ticket"
    ).select("leaf", "ticket")


def sample_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Sample rows to fill the :func:`leaf_budgets`, emitting a full row for each zero-based ``epoch`` it is in.

    ``docs`` must have ``doc_id``, ``n_tokens`` and every level's column. Each epoch orders a leaf by a
    hash of seed, epoch and id, and the sample is the shortest prefix of the leaf's epochs that meets its
    budget. Documents are never split, so a budget is exceeded by less than one document. Rows in a leaf with
    the same id, or a null id, all count towards the budget and are included or excluded together. Null is a
    valid node name. Rows with null or zero tokens are never sampled. The result is independent of partitioning.
    """
    doc_sizes = _get_document_sizes(docs, config)
    plan = _compute_budgets(doc_sizes, config).select(
        _leaf_key(F.col("path")).alias("leaf"),
        "n_docs",
        F.expr("budget div available").cast("int").alias("full_epochs"),
        (F.col("budget") % F.col("available")).alias("wanted"),
    )
    plan = materialise_to_staging(plan, "leaf-plan")
    cutoff_col = unique_column_name(docs, "draw")
    cutoffs = plan.join(_find_cutoff_keys(doc_sizes, plan, config), "leaf", "left")
    cutoffs = materialise_to_staging(
        cutoffs.select(F.struct("leaf", "full_epochs", "ticket").alias(cutoff_col)),
        "draws",
    )

    cutoff = F.col(cutoff_col)
    in_partial_epoch = F.coalesce(
        _sampling_key(config, cutoff["full_epochs"]) <= cutoff["ticket"], F.lit(False)
    )
    n_epochs = cutoff["full_epochs"] + in_partial_epoch.cast("int")
    epochs = F.when(
        (n_epochs > 0) & (_token_count() > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    matched = docs.join(
        prepare_lookup_table(cutoffs), _leaf_key(config.path()) == cutoff["leaf"]
    )
    return matched.withColumn("epoch", F.explode(epochs)).drop(cutoff_col)

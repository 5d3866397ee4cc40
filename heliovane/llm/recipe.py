"""Corpus snapshot preparation settings shared by the built-in queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.llm.mixing import MixtureLevel, MixtureConfig
from heliovane.llm.url_rules import ALLOW, BLOCK, UrlRule

MIN_LANGUAGE_SCORE = 0.05
"""Minimum margin over the second-best language. Lower scores indicate evenly mixed or unknown languages."""

END_OF_DOCUMENT_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

CURATED_SOURCES = {
    "news": ("src10", "src11", "src12", "src13"),
    "books": ("src14", "src15", "src16", "src17"),
    "encyclopedia": ("src18", "src19"),
}
"""Curated sources by domain. Unlisted sources default to ``web``."""

MIXTURE_LEVELS = (
    MixtureLevel(
        "domain", {"web": 0.5, "news": 0.15, "books": 0.2, "encyclopedia": 0.15}
    ),
    MixtureLevel("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02),
    MixtureLevel("source"),
)

UPSAMPLED_MIXTURE = MixtureConfig(
    MIXTURE_LEVELS, corpus_share=1.0, max_epochs=3, seed=1
)
"""A mixture with the same token count as the corpus, upsampling underrepresented sources."""

SINGLE_EPOCH_MIXTURE = MixtureConfig(
    MIXTURE_LEVELS, corpus_share=0.7, max_epochs=1, seed=1
)
"""A smaller sample in which each document appears at most once."""


def source_domain() -> Column:
    """Map a document's ``source`` to its domain."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def load(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a snapshot directory."""
    return spark.read.parquet(f"{str(snapshot_dir).rstrip('/')}/{table}.parquet")

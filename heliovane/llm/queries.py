"""Queries that run each corpus operator over a full snapshot, given a Spark session and the snapshot directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.llm import recipe
from heliovane.llm.backoff import score_documents
from heliovane.llm.decontamination import find_contamination
from heliovane.llm.exact_duplicates import exact_duplicate_groups
from heliovane.llm.frames import materialise_to_staging
from heliovane.llm.language import identify_languages, build_language_references
from heliovane.llm.license_templates import FAMILY_PHRASES, NOTICES
from heliovane.llm.licenses import scan_licenses
from heliovane.llm.mixing import sample_mixture, word_count
from heliovane.llm.near_duplicates import near_duplicate_classes
from heliovane.llm.recipe import load
from heliovane.llm.sentence_spans import remove_repeated_spans
from heliovane.llm.token_files import read_token_files, write_token_files
from heliovane.llm.url_filter import filter_urls
from heliovane.sources.scratch import new_scratch_path


def language_id(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each document's language, training on 75% and marking the rest ``held_out`` to measure accuracy."""
    docs = load(spark, snapshot, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        build_language_references(docs.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def near_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps it."""
    return near_duplicate_classes(load(spark, snapshot, "documents"))


def round_trip_token_files(docs: DataFrame) -> DataFrame:
    """Write token files to scratch space, read them back, and return each document's location and checksum."""
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, output_dir, recipe.resolve_tokenizer_path(), recipe.END_OF_DOCUMENT_ID
    )
    stored_tokens = read_token_files(docs.sparkSession, output_dir)
    return stored_tokens.withColumns(
        {"ids_crc32": F.crc32("ids"), "folder": F.lit(output_dir)}
    ).drop("ids")


def token_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's location and checksum in the binary token files."""
    return round_trip_token_files(load(spark, snapshot, "documents")).drop("folder")


def substring_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document with previously seen spans removed."""
    return remove_repeated_spans(load(spark, snapshot, "documents"))


def _concat_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def license_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's licence labels and the positions of base phrases, which identify a licence family."""
    scanned_docs = scan_licenses(
        load(spark, snapshot, "documents").select("doc_id", "text"),
        FAMILY_PHRASES + NOTICES,
    )
    matches = F.col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_PHRASES)
    )
    return scanned_docs.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _concat_labels(base_matches).alias("base_labels"),
        _concat_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


def backoff_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's leave-one-out trigram score, using counts from all other documents."""
    return score_documents(load(spark, snapshot, "documents"))


def exact_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_duplicate_groups(load(spark, snapshot, "documents"))


def url_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its own URL or an alias."""
    return filter_urls(load(spark, snapshot, "pages"), recipe.URL_RULES)


def source_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sample documents to meet the target weights, returning one row per sampled document and epoch."""
    docs = load(spark, snapshot, "documents")
    token_counts = docs.select(
        "doc_id",
        recipe.source_domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return sample_mixture(
        materialise_to_staging(token_counts, "token-counts"), recipe.UPSAMPLED_MIXTURE
    )


def decontamination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matched benchmark items."""
    docs = load(spark, snapshot, "documents").select("doc_id", "text")
    return find_contamination(docs, load(spark, snapshot, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

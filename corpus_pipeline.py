"""Pipeline that turns raw documents into token files for training.

Each stage takes a Spark session, the previous stage's output and the snapshot directory.
All stages except the last preserve the input columns. See each operator's docstring for how it
handles nulls, ties and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.llm import recipe
from heliovane.llm.decontamination import find_contamination
from heliovane.llm.frames import materialise_to_staging
from heliovane.llm.language import identify_languages, build_language_references
from heliovane.llm.mixing import sample_mixture, word_count
from heliovane.llm.near_duplicates import drop_near_duplicates
from heliovane.llm.queries import round_trip_token_files


def _pack_row_with_inputs(docs: DataFrame, *input_cols: Column | str) -> DataFrame:
    """Select ``input_cols`` and pack the original columns into a ``row`` struct so operators can't overwrite them."""
    return docs.select(F.struct("*").alias("row"), *input_cols)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents with no letters or a low language score.

    Language references are built from labelled rows. If there are none, every document is dropped.
    """
    predictions_df = identify_languages(
        _pack_row_with_inputs(docs, "text"), build_language_references(docs)
    )
    confident_df = predictions_df.filter(F.col("score") >= recipe.MIN_LANGUAGE_SCORE)
    return confident_df.withColumn(
        "row", F.col("row").withField("lang", F.col("lang_pred"))
    ).select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the snapshot's benchmark."""
    contamination_df = find_contamination(
        _pack_row_with_inputs(docs, "text"), recipe.load(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(F.size("passages") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target domain, language and source weights."""
    input_cols = (
        "doc_id",
        recipe.source_domain().alias("domain"),
        "lang",
        "source",
        word_count().alias("n_tokens"),
    )
    return sample_mixture(
        _pack_row_with_inputs(docs, *input_cols), recipe.SINGLE_EPOCH_MIXTURE
    ).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, checksum and output ``folder``."""
    return round_trip_token_files(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, materialising each stage's output as Parquet."""
    docs = recipe.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_to_staging(stage(spark, docs, sf_dir), name)
    return docs

"""Load raw history into the typed refined table: full refresh, validated load or incremental load."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators.cleaning import select_max_row_per_key
from heliovane.operators.normalize import (
    ENVELOPE_LAYOUT,
    Layout,
    parse_lines,
    refine_lines,
    with_reading,
)
from heliovane.schemas import (
    OBSERVATION,
    READING_KEY,
    READING_VALUES,
    SCORE_INPUTS,
    SITE,
)
from heliovane.session import tune_for_small_files
from heliovane.sources.history import read_history_stream, read_history
from heliovane.sources.parquet import read_optional, replace_table
from heliovane.sources.scratch import materialize
from heliovane.streaming.runner import Run, append_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefineOptions:
    """Options for reading and parsing history files."""

    layouts: Sequence[Layout] = (ENVELOPE_LAYOUT,)
    """JSON layouts used to locate each field, in order of precedence."""

    strict: bool = False
    """Fail on a value that is invalid for its numeric type instead of setting it to null."""

    skip_damaged: bool = False
    """Skip the rest of a file that cannot be decompressed instead of failing."""


DEFAULT_REFINE_OPTIONS = RefineOptions()


@dataclass(frozen=True)
class ValidationResult:
    """The clean and quarantine tables written by validation. The counts sum to the number of non-blank input lines."""

    clean: DataFrame
    quarantine: DataFrame
    n_kept: int
    n_rejected: int
    n_superseded: int


def rebuild_refined(
    spark: SparkSession,
    history_path: str,
    refined_path: str,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
) -> DataFrame:
    """Overwrite the refined table with one row per non-blank history line across all sites, without a shuffle."""
    lines = read_history(spark, history_path, options.skip_damaged)
    return replace_table(
        refine_lines(lines, options.layouts, options.strict), refined_path
    )


def refine_new_files(
    spark: SparkSession,
    history_path: str,
    refined_path: str,
    checkpoint_path: str,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
) -> DataFrame:
    """Append rows from unprocessed history files to the refined table, each with its source ``file_name``."""
    lines = read_history_stream(
        spark, history_path, f"{checkpoint_path}/files", options.skip_damaged
    )
    readings = refine_lines(lines, options.layouts, options.strict, keep=["file_name"])
    with tune_for_small_files(spark):
        append_stream(readings, refined_path, Run(checkpoint_path)).awaitTermination()
    return read_optional(spark, refined_path, readings.schema)


def _rejection_reason() -> Column:
    """Return the reason a parsed line cannot be scored, or null if it is valid."""
    missing_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in SCORE_INPUTS)
    )
    return F.when(F.col("document").isNull(), "invalid_json").when(
        missing_fields != "", F.concat(F.lit("missing:"), missing_fields)
    )


def refine_validated(
    lines: DataFrame,
    clean_path: str,
    quarantine_path: str,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
) -> ValidationResult:
    """Quarantine numbered history lines that cannot be scored and keep the latest archived version of each reading."""
    reason = F.col("reason")
    lineage_columns = ["file_name", "line_no"]
    parsed = with_reading(
        parse_lines(lines), options.layouts, options.strict
    ).withColumn("reason", _rejection_reason())
    rejected_text = F.when(reason.isNotNull(), F.col("line_text")).alias("line_text")
    parsed = materialize(
        parsed.select(*OBSERVATION.names, *lineage_columns, rejected_text, reason),
        "parsed-lines",
    )

    latest_readings = select_max_row_per_key(
        parsed.filter(reason.isNull()), READING_KEY, [*lineage_columns, *READING_VALUES]
    )
    rejected_lines = parsed.filter(reason.isNotNull()).select(
        SITE, *lineage_columns, "line_text", reason
    )
    quarantine = replace_table(rejected_lines, quarantine_path)
    clean = replace_table(
        latest_readings.select(*OBSERVATION.names, *lineage_columns), clean_path
    )

    n_lines, n_rejected = parsed.agg(F.count("*"), F.count(reason)).first()
    n_kept = clean.count()
    result = ValidationResult(
        clean, quarantine, n_kept, n_rejected, n_lines - n_rejected - n_kept
    )
    log.info(
        "lines kept: %d, rejected: %d, superseded: %d",
        result.n_kept,
        result.n_rejected,
        result.n_superseded,
    )
    return result

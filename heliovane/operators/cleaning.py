"""Optional cleaning steps that drop incomplete and duplicate rows. The standard jobs keep every row."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.schemas import (
    OBSERVATION,
    READING_KEY,
    READING_VALUES,
    SCORE_INPUTS,
    SITE,
)


def drop_incomplete(
    df: DataFrame, required_cols: Sequence[str] = SCORE_INPUTS
) -> DataFrame:
    """Drop rows with a null in any required column. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in required_cols), F.lit(True))
    )


def filter_non_null_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp and site. Empty site names are allowed."""
    return drop_incomplete(df, READING_KEY)


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp and a non-empty site name."""
    return filter_non_null_keys(df).filter(F.col(SITE) != "")


def select_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key (nulls sort lowest), plus ``extra_aggs``.

    Uses an aggregate rather than a window so that duplicate keys are combined before the shuffle. The result
    depends only on values, never on row order.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("winner"), *extra_aggs
    )
    return max_rows.select("*", "winner.*").drop("winner")


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate to one reading per site and second, adding the key's original row count as ``n_copies``."""
    deduplicated = select_max_row_per_key(
        filter_non_null_keys(observations),
        READING_KEY,
        READING_VALUES,
        F.count("*").alias("n_copies"),
    )
    return deduplicated.select(*OBSERVATION.names, "n_copies")

"""Approximate distinct counts of readings and sites, using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions.timeparts import epoch_to_date, month_label
from heliovane.operators.cleaning import filter_non_null_keys
from heliovane.schemas import READING_KEY, SITE

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def build_daily_summaries(observations: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of distinct readings and sites for each date.

    Site names are hashed first because the sketch ignores empty strings.
    """
    by_date = filter_non_null_keys(observations).groupBy(
        epoch_to_date(F.col("dt")).alias("obs_date")
    )
    return by_date.agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(*READING_KEY), _LOG2_REGISTERS).alias("readings"),
        F.hll_sketch_agg(F.xxhash64(SITE), _LOG2_REGISTERS).alias("sites"),
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate daily, monthly and total distinct counts using only the output of :func:`build_daily_summaries`."""
    date = F.col("obs_date")
    periods = F.array(date.cast("string"), month_label(date), F.lit("total"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("readings", "sites")
    ]
    by_period = summaries.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)

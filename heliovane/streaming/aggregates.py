"""Streaming aggregations of daily, hourly and sliding-window scores.

The tables store sums and counts, so arbitrarily late batches merge incrementally without rereading
earlier readings, and the result matches a full rebuild. The means are stored alongside the totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.functions.stats import to_hundredths, mean_from_totals, score_totals
from heliovane.functions.timeparts import HOUR, floor_to, epoch_to_partition_date
from heliovane.operators.cleaning import drop_incomplete, filter_non_null_keys
from heliovane.operators.gold import filter_valid_dates, to_gold
from heliovane.schemas import LANDED, READING_KEY, SITE, extend
from heliovane.sources.parquet import write_table
from heliovane.streaming.merging import MergeRule, read_merged, start_merging
from heliovane.streaming.runner import Run

_WIND_TOTALS_SCHEMA = extend(
    StructType(),
    source_stream=StringType(),
    wind_sum=DoubleType(),
    wind_count=LongType(),
)
_SCORE_TOTALS_SCHEMA = extend(
    _WIND_TOTALS_SCHEMA, solar_sum=DoubleType(), solar_count=LongType()
)


def _sum_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def _mean_score_columns() -> list[Column]:
    return [mean_from_totals("solar"), mean_from_totals("wind")]


DAILY_TOTALS_RULE = MergeRule(
    extend(
        _SCORE_TOTALS_SCHEMA,
        obs_date=DateType(),
        n_batch=LongType(),
        n_stream=LongType(),
    ),
    lambda rows: _sum_by_keys(rows, SITE, "obs_date"),
    "obs_date",
    derived=_mean_score_columns,
)


def _aggregate_daily_totals(
    observations_df: DataFrame, streamed: bool, scoring: ScoringConfig
) -> DataFrame:
    daily_groups = filter_valid_dates(
        to_gold(filter_non_null_keys(observations_df), scoring)
    ).groupBy(SITE, "obs_date")
    return daily_groups.agg(
        F.count_if(F.lit(not streamed)).alias("n_batch"),
        F.count_if(F.lit(streamed)).alias("n_stream"),
        *score_totals(),
    )


def start_daily_potential(
    stream: DataFrame,
    table: str,
    run: Run,
    history: DataFrame,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> StreamingQuery:
    """Bootstrap daily totals per site from history on the first run, then merge each micro-batch into them."""
    return start_merging(
        stream,
        table,
        run,
        DAILY_TOTALS_RULE,
        changes_of=lambda batch_df: _aggregate_daily_totals(
            batch_df, streamed=True, scoring=scoring
        ),
        initial=lambda: _aggregate_daily_totals(
            history, streamed=False, scoring=scoring
        ),
    )


def read_daily_potential(spark: SparkSession, table: str) -> DataFrame:
    """Read the batch and stream row counts and their combined mean scores, per site and date."""
    return read_merged(spark, table, DAILY_TOTALS_RULE).select(
        SITE, "obs_date", "n_batch", "n_stream", *_mean_score_columns()
    )


HOURLY_TOTALS_RULE = MergeRule(
    extend(
        _SCORE_TOTALS_SCHEMA,
        hour_start=LongType(),
        n_on_time=LongType(),
        n_late=LongType(),
        obs_date=DateType(),
    ),
    lambda rows: _sum_by_keys(rows, SITE, "hour_start", "obs_date"),
    "obs_date",
    derived=_mean_score_columns,
)


def start_hourly_potential(
    stream: DataFrame,
    table: str,
    run: Run,
    late_rows: str,
    grace: int = 2 * HOUR,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> StreamingQuery:
    """Maintain hourly scores per site from readings that landed within ``grace`` seconds of the hour's end.

    Late readings are counted and written to a side output under ``late_rows``. Lateness is based on each
    row's own landing time, so it is unaffected by micro-batch boundaries or clock skew in other rows.
    """
    hour_start = floor_to(F.col("dt"), HOUR)
    is_on_time = F.unix_seconds("landed_at") - (HOUR + grace) < hour_start

    def write_late_rows(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df.filter(~is_on_time), f"{late_rows}/batch_id={batch_id}")

    def aggregate_hourly_totals(batch_df: DataFrame) -> DataFrame:
        hourly_groups = to_gold(batch_df, scoring).groupBy(
            SITE, hour_start.alias("hour_start")
        )
        totals_df = hourly_groups.agg(
            F.count_if(is_on_time).alias("n_on_time"),
            F.count_if(~is_on_time).alias("n_late"),
            *score_totals(is_on_time),
        )
        return totals_df.withColumn(
            "obs_date", epoch_to_partition_date(F.col("hour_start"))
        )

    readings_df = filter_non_null_keys(stream).select(*LANDED.names)
    return start_merging(
        readings_df,
        table,
        run,
        HOURLY_TOTALS_RULE,
        aggregate_hourly_totals,
        side_output=write_late_rows,
    )


def read_hourly_potential(spark: SparkSession, table: str) -> DataFrame:
    """Read the on-time and late row counts and the mean scores of on-time rows, per site and hour."""
    hourly_df = read_merged(spark, table, HOURLY_TOTALS_RULE)
    return hourly_df.select(
        SITE, "hour_start", "n_on_time", "n_late", *_mean_score_columns()
    )


def _merge_wind_totals(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy(SITE, "window_start").agg(
        F.sum("wind_sum").alias("wind_sum"),
        F.sum("wind_count").alias("wind_count"),
        F.min("min_wind").alias("min_wind"),
        F.max("max_wind").alias("max_wind"),
    )
    return totals_df.withColumn(
        "start_date", epoch_to_partition_date(F.col("window_start"))
    )


SLIDING_TOTALS_RULE = MergeRule(
    extend(
        _WIND_TOTALS_SCHEMA,
        window_start=LongType(),
        min_wind=DoubleType(),
        max_wind=DoubleType(),
        start_date=DateType(),
    ),
    _merge_wind_totals,
    "start_date",
    derived=lambda: [mean_from_totals("wind")],
)


def start_sliding_wind(
    stream: DataFrame,
    table: str,
    run: Run,
    slide: int = HOUR // 2,
    slides_per_window: int = 6,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> StreamingQuery:
    """Maintain wind scores per site over sliding windows that start every ``slide`` seconds.

    Readings are pre-aggregated per slide interval, so only partial aggregates are exploded into overlapping windows.
    """
    score = scoring.wind(F.col("wind_speed"))
    window_start = F.col("window_start")
    readings_df = drop_incomplete(stream, [*READING_KEY, "wind_speed"]).select(
        SITE,
        floor_to(F.col("dt"), slide).alias("window_start"),
        to_hundredths(score).alias("wind_sum"),
        F.lit(1).alias("wind_count"),
        score.alias("min_wind"),
        score.alias("max_wind"),
    )

    def aggregate_window_totals(batch_df: DataFrame) -> DataFrame:
        overlapping_starts = F.explode(
            F.sequence(
                window_start - (slides_per_window - 1) * slide,
                window_start,
                F.lit(slide),
            )
        )
        return _merge_wind_totals(
            _merge_wind_totals(batch_df).withColumn("window_start", overlapping_starts)
        )

    return start_merging(
        readings_df, table, run, SLIDING_TOTALS_RULE, aggregate_window_totals
    )


def read_sliding_wind(spark: SparkSession, table: str) -> DataFrame:
    """Read the number of readings and the mean, minimum and maximum wind score, per site and window."""
    return read_merged(spark, table, SLIDING_TOTALS_RULE).select(
        SITE,
        "window_start",
        F.col("wind_count").alias("n_readings"),
        mean_from_totals("wind"),
        "min_wind",
        "max_wind",
    )

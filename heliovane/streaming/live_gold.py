"""Score streaming readings to maintain a live gold table and raise low-wind alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructType

from heliovane.functions.scores import DEFAULT_SCORING, ScoringConfig
from heliovane.operators.cleaning import drop_incomplete, filter_non_null_keys
from heliovane.operators.gold import union_tables, to_gold
from heliovane.operators.ranks import percentile, compute_value_ranks
from heliovane.schemas import GOLD, OBSERVATION, SITE, extend
from heliovane.sources.parquet import read_optional, read_table, replace_table
from heliovane.streaming.runner import Run, append_stream

THRESHOLDS_SCHEMA = extend(
    StructType(), source_stream=StringType(), wind_threshold=DoubleType()
)
ALERTS_SCHEMA = StructType(
    [
        GOLD[SITE],
        GOLD["dt"],
        GOLD["wind_potential"],
        THRESHOLDS_SCHEMA["wind_threshold"],
    ]
)

# Scores have two decimal places, so a bucket of this width holds at most 100,000 distinct values.
_SCORE_BUCKET_WIDTH = 1_000


def start_live_gold(
    stream: DataFrame,
    live_gold: str,
    run: Run,
    history: DataFrame,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> StreamingQuery:
    """Backfill scored history into ``batch/`` on the first run, then append each scored micro-batch to ``stream/``."""
    if run.is_first(stream.sparkSession):
        observations = history.select(*OBSERVATION.names)
        replace_table(
            observations,
            f"{live_gold}/batch",
            SITE,
            derive=lambda df: to_gold(df, scoring),
        )
    return append_stream(
        to_gold(stream.select(*OBSERVATION.names), scoring),
        f"{live_gold}/stream",
        run,
        SITE,
    )


def read_live_gold(spark: SparkSession, live_gold: str) -> DataFrame:
    """Return the union of the backfilled history and all committed micro-batches."""
    return union_tables(
        read_table(spark, f"{live_gold}/batch", GOLD),
        read_optional(spark, f"{live_gold}/stream", GOLD),
    )


def compute_low_wind_thresholds(
    history: DataFrame, percent: int = 10, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Compute each site's alert threshold as an exact percentile of its historical wind scores."""
    scores = to_gold(drop_incomplete(history, [SITE, "wind_speed"]), scoring)
    ranked_df = compute_value_ranks(
        scores, [SITE], "wind_potential", _SCORE_BUCKET_WIDTH
    )
    return ranked_df.groupBy(SITE).agg(
        percentile("wind_potential", percent).alias("wind_threshold")
    )


def start_low_wind_alerts(
    stream: DataFrame,
    alerts: str,
    run: Run,
    history: DataFrame,
    percent: int = 10,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> StreamingQuery:
    """Append an alert for every reading whose wind score is below its site's threshold.

    The thresholds are computed from history on the first run and stored with the checkpoint, so
    later batches and restarts do not rescan history.
    """
    spark = stream.sparkSession
    thresholds_path = f"{run.checkpoint}/thresholds"
    if run.is_first(spark):
        replace_table(
            compute_low_wind_thresholds(history, percent, scoring), thresholds_path
        )
    joined_df = to_gold(filter_non_null_keys(stream), scoring).join(
        read_table(spark, thresholds_path, THRESHOLDS_SCHEMA), SITE
    )
    low_wind_df = joined_df.filter(F.col("wind_potential") < F.col("wind_threshold"))
    return append_stream(low_wind_df.select(*ALERTS_SCHEMA.names), alerts, run)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Read the alerts raised so far."""
    return read_optional(spark, alerts, ALERTS_SCHEMA)

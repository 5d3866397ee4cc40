"""Per-site time series analysis: gap detection, stuck sensor detection and hourly resampling with interpolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions.timeparts import HOUR, floor_to
from heliovane.operators.cleaning import drop_incomplete
from heliovane.operators.series import find_equal_value_runs, aggregate_per_second
from heliovane.schemas import SITE

RESAMPLED_MEASURES = ("temp", "wind_speed", "clouds")


def reading_gaps(readings: DataFrame, max_gap_seconds: int = 6 * HOUR) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a site's consecutive readings.

    Readings are grouped into time buckets too short to contain such a gap, so only each bucket's first and
    last timestamps are needed. This bounds each site's window partition by the time span of its history.
    """
    buckets = (
        drop_incomplete(readings, ["dt"])
        .groupBy(SITE, floor_to(F.col("dt"), max_gap_seconds + 1).alias("slot"))
        .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("gap_start"))
    )
    site_window = Window.partitionBy(SITE).orderBy("slot")
    return (
        buckets.select(
            SITE, "gap_start", F.lead("first_dt").over(site_window).alias("gap_end")
        )
        .withColumn("gap_seconds", F.col("gap_end") - F.col("gap_start"))
        .filter(F.col("gap_seconds") > max_gap_seconds)
    )


def stuck_sensor_runs(
    readings: DataFrame,
    measures: Sequence[str] = ("temp", "wind_speed"),
    min_points: int = 6,
    min_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Find runs in which a sensor reported a constant value. Nulls and time gaps do not end a run."""
    runs = find_equal_value_runs(
        aggregate_per_second(readings, [SITE], measures),
        [SITE],
        measures,
        min_points,
        min_seconds,
    )
    return runs.select(
        SITE,
        "measure",
        "first_dt",
        "last_dt",
        "n_points",
        F.col("value").alias("stuck_value"),
    )


def hourly_resample(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample complete readings to hourly means, interpolating linearly between points up to ``max_gap_hours`` apart."""
    hourly_means = (
        drop_incomplete(readings)
        .groupBy(SITE, floor_to(F.col("dt"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            *(F.avg(name).alias(name) for name in RESAMPLED_MEASURES),
        )
    )
    site_window = Window.partitionBy(SITE).orderBy("hour_start")
    hourly_with_next = hourly_means.select(
        "*",
        ((F.lead("hour_start").over(site_window) - F.col("hour_start")) / HOUR)
        .cast("long")
        .alias("hours_to_next"),
        *(
            F.lead(name).over(site_window).alias(f"next_{name}")
            for name in RESAMPLED_MEASURES
        ),
    )
    hours_to_next = F.col("hours_to_next")
    step = F.col("step")
    last_step = F.when(hours_to_next <= max_gap_hours, hours_to_next - 1).otherwise(0)
    interpolated = {
        name: F.col(name) + (F.col(f"next_{name}") - F.col(name)) * step / hours_to_next
        for name in RESAMPLED_MEASURES
    }
    return hourly_with_next.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        SITE,
        (F.col("hour_start") + step * HOUR).alias("hour_start"),
        F.when(step == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
        *(
            F.when(step == 0, F.col(name)).otherwise(value).alias(name)
            for name, value in interpolated.items()
        ),
    )

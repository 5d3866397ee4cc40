"""Calendar fields derived arithmetically from epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

# Years 1 to 9999 in epoch seconds, with an extra day on the upper bound for time zones east of UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799 + DAY


def _valid_epoch_or_null(dt: Column) -> Column:
    """Replace out-of-range epoch seconds with null so that one bad message can't fail a streaming query."""
    return F.when(dt.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), dt)


def floor_to(dt: Column, seconds: int) -> Column:
    """Round ``dt`` down to a multiple of ``seconds``."""
    return dt - F.pmod(dt, F.lit(seconds))


def epoch_to_text(dt: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return (epoch + _valid_epoch_or_null(dt) * F.expr("interval 1 second")).cast(
        "string"
    )


def epoch_to_date(dt: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(_valid_epoch_or_null(dt) / DAY).cast("int"))


def epoch_to_partition_date(dt: Column) -> Column:
    """Return the row's partition date, clamped to the range 1970-01-01 to 9999-12-31."""
    return epoch_to_date(
        F.least(F.greatest(dt, F.lit(0)), F.lit(MAX_EPOCH_SECONDS - DAY))
    )


def epoch_to_hour(dt: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return (F.pmod(_valid_epoch_or_null(dt), F.lit(DAY)) / HOUR).cast("int")


def epoch_to_month(dt: Column) -> Column:
    """Extract the UTC month (1 to 12) from epoch seconds."""
    return F.month(epoch_to_date(dt))


def epoch_to_timestamp(dt: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(_valid_epoch_or_null(dt))


def wall_clock_seconds(timestamp: Column, time_zone: Column) -> Column:
    """Convert ``timestamp`` to epoch seconds, shifted so UTC calendar fields give the local time in ``time_zone``."""
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))


def calendar_columns(dt: Column) -> dict[str, Column]:
    """Return the four calendar columns of the processed and gold tables."""
    return {
        "timestamp_str": epoch_to_text(dt),
        "obs_date": epoch_to_date(dt),
        "obs_hour": epoch_to_hour(dt),
        "obs_month": epoch_to_month(dt),
    }


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(date.cast("string"), 1, 7)


def year_label(date: Column) -> Column:
    """Format a date as ``yyyy``."""
    return F.substring(date.cast("string"), 1, 4)

"""Date and time expressions. All times are UTC."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# How far the watermark lags behind the maximum event time seen.
WATERMARK_DELAY = timedelta(seconds=5)

# Spark's watermark starts at the Unix epoch and treats earlier events as late. Streams therefore
# watermark on a timestamp shifted forward by 2,000 years.
WATERMARK_COLUMN = "stream_clock"
WATERMARK_OFFSET = timedelta(days=730_485)

_DATE_PARTS = {
    "r_year": F.year,
    "r_month": F.month,
    "r_day": F.dayofmonth,
    "r_hour": F.hour,
}


def at(timestamp: datetime | None) -> Column:
    """Return a timestamp literal. Naive datetimes are UTC, regardless of the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp")


def interval_text(span: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{span // timedelta(milliseconds=1)} milliseconds"


def minute_start(time_col: str | Column = "event_time") -> Column:
    return F.date_trunc("minute", time_col)


def minute_end(time_col: str | Column = "event_time") -> Column:
    return minute_start(time_col) + MINUTE


def hour_start(time_col: str | Column = "event_time") -> Column:
    return F.date_trunc("hour", time_col)


def date_parts(
    time_col: str, names: tuple[str, ...] = tuple(_DATE_PARTS)
) -> dict[str, Column]:
    """Extract the named parts of a timestamp as integers, keyed by column name."""
    return {name: _DATE_PARTS[name](time_col) for name in names}


def partition_date() -> Column:
    """Build a date from r_year, r_month and r_day, zero-padded or not; null if invalid.

    Only partition columns are used, so filtering on it prunes partitions before any file is opened.
    """
    parts = [
        F.when(F.col(name).rlike(r"\A[0-9]{1,4}\z"), F.col(name).try_cast("int"))
        for name in ("r_year", "r_month", "r_day")
    ]
    midnight = [F.lit(0)] * 3
    return F.when(
        parts[0] > 0, F.try_make_timestamp_ntz(*parts, *midnight).cast("date")
    )

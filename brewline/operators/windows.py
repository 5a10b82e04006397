"""Event-time window aggregations of order totals, for batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.functions.clock import (
    WATERMARK_COLUMN,
    WATERMARK_OFFSET,
    HOUR,
    MINUTE,
    WATERMARK_DELAY,
    hour_start,
    interval_text,
    minute_start,
)
from brewline.functions.identity import empty_as_null
from brewline.functions.statistics import (
    merge_summaries,
    stats_from_summary,
    summarize,
    total_stats,
)


def with_watermark(
    orders: DataFrame, delay: timedelta = WATERMARK_DELAY, time_col: str = "event_time"
) -> DataFrame:
    """Add ``WATERMARK_COLUMN``, whose windows close once ``time_col`` is ``delay`` past their end."""
    shifted = orders.withColumn(
        WATERMARK_COLUMN, _shift_timestamp(F.col(time_col), WATERMARK_OFFSET)
    )
    return shifted.withWatermark(WATERMARK_COLUMN, interval_text(delay))


def clock_window(size: timedelta = MINUTE, slide: timedelta | None = None) -> Column:
    """Return a window over ``WATERMARK_COLUMN``, aligned to unshifted event-time boundaries."""
    slide = slide or size
    return F.window(
        WATERMARK_COLUMN, *map(interval_text, (size, slide, WATERMARK_OFFSET % slide))
    )


def window_bounds(
    window_col: str = "window", lead: timedelta = WATERMARK_OFFSET
) -> list[Column]:
    """Return ``window_start`` and ``window_end`` in event time, removing the ``lead`` offset."""
    bounds = ("start", "end")
    return [
        _shift_timestamp(F.col(window_col)[bound], -lead).alias(f"window_{bound}")
        for bound in bounds
    ]


def aggregate_by_window(
    orders: DataFrame,
    key: str,
    *aggregates: Column,
    size: timedelta = MINUTE,
    slide: timedelta | None = None,
) -> DataFrame:
    """Return ``window_start``, ``window_end``, the key and the aggregates per non-empty window.

    Uses tumbling windows unless ``slide`` is given. Rows with a null event_time are dropped. Each
    task pre-aggregates to one row per window and key before the shuffle, so hot keys cause no skew.
    """
    if WATERMARK_COLUMN in orders.columns:
        window = clock_window(size, slide)
        offset = WATERMARK_OFFSET
    else:
        durations = map(interval_text, (size, slide or size))
        window = F.window("event_time", *durations)
        offset = timedelta(0)
    grouped = orders.groupBy(window, key).agg(*aggregates)
    return grouped.select(*window_bounds(lead=offset), *grouped.columns[1:])


def compute_minute_stats(orders: DataFrame, product_col: str) -> DataFrame:
    """Compute statistics of order totals per minute and product.

    The statistics table is partitioned by product, and partition paths cannot distinguish an empty
    string from null, so both are grouped as null.
    """
    return aggregate_by_window(
        orders.withColumn(product_col, empty_as_null(product_col)),
        product_col,
        *total_stats(),
    )


def minute_summaries(orders: DataFrame, product_col: str) -> DataFrame:
    """Return a mergeable summary of total_amount per ``window_start`` minute and product."""
    timestamped = orders.filter(F.col("event_time").isNotNull())
    return timestamped.groupBy(minute_start().alias("window_start"), product_col).agg(
        *summarize()
    )


def roll_up_stats(
    summaries: DataFrame, product_col: str, all_products_col: str
) -> DataFrame:
    """Roll up minute summaries to hourly and daily statistics, per product and overall.

    Overall rows have ``all_products_col`` set to true to distinguish them from the null product.
    """
    hour, day = F.col("hour"), F.col("day")
    with_periods = summaries.withColumns(
        {"hour": hour_start("window_start"), "day": F.date_trunc("day", "window_start")}
    )
    grouping_sets = [
        [period, *keys] for period in ("hour", "day") for keys in ([product_col], [])
    ]
    merged = with_periods.groupingSets(grouping_sets, "hour", "day", product_col).agg(
        (F.grouping(product_col) == 1).alias(all_products_col),
        F.count_distinct("window_start").alias("active_minutes"),
        *merge_summaries(),
    )
    return merged.select(
        F.when(hour.isNull(), "day").otherwise("hour").alias("grain"),
        F.coalesce(hour, day).alias("window_start"),
        F.coalesce(hour + HOUR, day + timedelta(days=1)).alias("window_end"),
        all_products_col,
        product_col,
        "orders",
        "active_minutes",
        *stats_from_summary(),
    )


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )

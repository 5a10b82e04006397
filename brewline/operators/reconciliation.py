"""Reconcile a streaming statistics table against the full orders table.

``status`` is ``open`` if the minute window has not closed yet, ``missing`` if it closed without a
row for the product, and ``differs`` if late orders were dropped. Matching minutes are omitted.
Orders are scanned once; all later steps use their per-minute aggregates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions.clock import MINUTE, WATERMARK_DELAY, minute_start
from brewline.operators.joins import join_null_safe
from brewline.workspace import materialize


def reconcile(
    stats: DataFrame,
    orders: DataFrame,
    product_col: str,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return the minutes where the statistics table ``stats`` does not match ``orders``."""
    return _find_mismatches(
        stats, _aggregate_by_minute(orders, product_col), product_col, delay
    )


def reconcile_daily_deliveries(
    orders: DataFrame, product_col: str, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Reconcile ``orders`` against a simulated stream with one micro-batch per arrival date."""
    totals = _aggregate_by_minute(
        orders, product_col, F.to_date("arrived_at").alias("delivery")
    )
    # The unpartitioned window contains only one row per calendar day.
    preceding_days = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        totals.groupBy("delivery")
        .agg(F.max("newest").alias("newest"))
        .select(
            "delivery",
            (F.max("newest").over(preceding_days) - delay).alias("closed_before"),
        )
    )
    simulated_stats = (
        totals.join(watermarks, "delivery")
        .filter(
            "closed_before IS NULL OR window_start + INTERVAL 1 MINUTE > closed_before"
        )
        .filter(~_is_window_open(totals, delay))
        .groupBy("window_start", product_col)
        .agg(F.sum("amount").cast("double").alias("sum_total_amount"))
    )
    return _find_mismatches(simulated_stats, totals, product_col, delay)


def _aggregate_by_minute(orders: DataFrame, *keys: str | Column) -> DataFrame:
    timestamped = orders.filter("event_time IS NOT NULL")
    totals = timestamped.groupBy(minute_start().alias("window_start"), *keys).agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("amount"),
        F.max("event_time").alias("newest"),
    )
    return materialize(totals, "minute-sums")


def _is_window_open(totals: DataFrame, delay: timedelta) -> Column:
    final_watermark = totals.agg(F.max("newest") - delay).scalar()
    return F.col("window_start") + MINUTE > final_watermark


def _find_mismatches(
    stats: DataFrame, totals: DataFrame, product_col: str, delay: timedelta
) -> DataFrame:
    keys = ["window_start", product_col]
    expected = totals.groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        F.sum("amount").cast("double").alias("true_sum"),
    )
    actual = stats.selectExpr(
        *keys, "sum_total_amount AS written_sum", "true AS is_written"
    )
    # Round before comparing because floating-point sums depend on summation order.
    sums_match = F.expr("round(written_sum, 4) <=> round(true_sum, 4)")
    status = (
        F.when(_is_window_open(totals, delay), "open")
        .when(F.isnull("is_written"), "missing")
        .when(~sums_match, "differs")
    )
    return (
        join_null_safe(expected, actual, keys, "left")
        .select(*keys, status.alias("status"), "orders", "written_sum", "true_sum")
        .filter("status IS NOT NULL")
    )

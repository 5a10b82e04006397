"""Event-time progress per topic partition, and the late data caused by skew between partitions.

A partition's high-water mark (``mark``) is the maximum event_time it has delivered so far. Spark's
watermark tracks the highest mark; engines with per-partition watermarks track the lowest.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions.clock import WATERMARK_DELAY, minute_end
from brewline.operators.joins import lookup
from brewline.operators.ordered import with_previous_row
from brewline.workspace import materialize


def partition_watermarks(
    orders: DataFrame, period: str = "hour", delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return the slowest partition and the min and max watermarks for each period with arrivals."""
    max_event_times = (
        orders.filter("event_time IS NOT NULL")
        .groupBy("topic_partition", _period_end(period))
        .agg(F.max("event_time").alias("newest"))
    )
    return _compute_watermarks(materialize(max_event_times, "partition-marks"), delay)


def compare_watermark_policies(
    orders: DataFrame, period: str = "minute", delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compare late orders and revenue per partition when the watermark tracks the fastest versus
    the slowest partition. Assumes one micro-batch per period."""
    keys = ["topic_partition", "period_end"]
    totals = (
        orders.filter("event_time IS NOT NULL")
        .groupBy(
            "topic_partition", _period_end(period), minute_end().alias("window_end")
        )
        .agg(
            F.max("event_time").alias("newest"),
            F.count("*").alias("orders"),
            F.sum("total_amount").cast("double").alias("revenue"),
        )
    )
    totals = materialize(totals, "delivered-minutes")
    watermarks = _compute_watermarks(
        totals.groupBy(*keys).agg(F.max("newest").alias("newest")), delay
    )
    days = [F.to_date("period_end")]
    lagged = with_previous_row(
        watermarks, [], "period_end", days, "fastest_watermark", "slowest_watermark"
    )
    late_aggs = [
        F.expr(
            f"zeroifnull(sum({metric}) FILTER (WHERE window_end <= previous.{policy}_watermark))"
        ).alias(f"late_{metric}_by_{policy}")
        for policy in ("fastest", "slowest")
        for metric in ("orders", "revenue")
    ]
    joined = lookup(totals, lagged.select("period_end", "previous"), "period_end")
    return joined.groupBy("topic_partition").agg(
        F.sum("orders").alias("timed_orders"), *late_aggs
    )


def _period_end(period: str) -> Column:
    return F.timestamp_add(period, F.lit(1), F.date_trunc(period, "arrived_at")).alias(
        "period_end"
    )


def _compute_watermarks(max_event_times: DataFrame, delay: timedelta) -> DataFrame:
    """Compute watermarks per period from one row per partition and period with arrivals.
    Each partition's high-water mark is forward-filled until its next row."""
    # Number only the periods with arrivals, so empty ones are skipped. Each window partition
    # contains at most one row per period, regardless of order volume.
    period_window = Window.orderBy("period_end")
    full_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = (
        max_event_times.groupBy("period_end")
        .agg(F.max("newest").alias("newest"))
        .select(
            "period_end",
            F.row_number().over(period_window).alias("period_no"),
            F.count("*").over(full_window).cast("int").alias("last_no"),
            F.max("newest").over(period_window).alias("fastest"),
        )
    )
    partition_window = Window.partitionBy("topic_partition").orderBy("period_no")
    valid_until = F.coalesce(F.lead("period_no").over(partition_window) - 1, "last_no")
    high_water_marks = max_event_times.join(periods, "period_end").withColumns(
        {"mark": F.max("newest").over(partition_window), "until": valid_until}
    )
    slowest = F.min(F.struct("mark", "topic_partition"))
    return (
        high_water_marks.withColumn(
            "at_no", F.explode(F.sequence("period_no", "until"))
        )
        .groupBy("at_no")
        .agg(
            F.max("period_end").alias("period_end"),
            F.count("*").alias("known_partitions"),
            F.expr("count_if(at_no > period_no)").alias("idle_partitions"),
            slowest["topic_partition"].alias("slowest_partition"),
            (slowest["mark"] - delay).alias("slowest_watermark"),
            (F.max("fastest") - delay).alias("fastest_watermark"),
        )
        .drop("at_no")
    )

"""Late data and watermark analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.channels import SHOP
from brewline.operators import lateness, partition_clocks, reconciliation
from brewline.operators.decode import filter_valid_messages
from brewline.operators.enrich import enrich_web_orders
from brewline.sources.tables import read_table

CANDIDATE_DELAYS_SECONDS = (0, 5, 15, 60, 300, 3600, 86400)
CANDIDATE_MARKER_HOURS = (1, 6, 24, 48, 72, 168)


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web orders that a 5-second watermark, advanced on every arrival, would drop.

    A streaming query drops them silently. Each row includes the end of the order's minute window
    and the watermark that had already passed it.
    """
    late = lateness.late_orders(
        enrich_web_orders(read_table(spark, data_dir, "web_orders"))
    )
    order_columns = ["myuuid", "event_time", "arrived_at", "coffee", "total_amount"]
    return late.select(*order_columns, "window_end", "watermark_time")


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS,
) -> DataFrame:
    """Measure the web orders and revenue dropped at each candidate watermark delay.

    Returns one row per delay, to weigh completeness against output latency.
    """
    orders = enrich_web_orders(read_table(spark, data_dir, "web_orders"))
    return lateness.sweep_watermark_delays(orders, "coffee", delays_seconds)


def marker_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    delays_hours: Sequence[int] = CANDIDATE_MARKER_HOURS,
) -> DataFrame:
    """Measure the data that arrives after the success marker, per channel and candidate delay.

    A day partition is marked a fixed time after its first order, but keeps receiving orders for at
    least that day (several days for the shop). Readers that rely on the marker miss those orders.
    """
    orders_by_channel = {
        "shop": read_table(spark, data_dir, "shop_orders"),
        "web": enrich_web_orders(read_table(spark, data_dir, "web_orders")),
    }
    shop, web = (
        lateness.marker_delay_sweep(orders, delays_hours).select(
            F.lit(channel).alias("channel"), "*"
        )
        for channel, orders in orders_by_channel.items()
    )
    return shop.unionByName(web)


def retry_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS,
) -> DataFrame:
    """Count the web order retries that each candidate deduplication horizon would miss.

    Deduplication state grows with the horizon and must eventually expire. Returns one row per
    candidate, showing the duplicates that a shorter horizon lets through.
    """
    orders = enrich_web_orders(read_table(spark, data_dir, "web_orders"))
    content_columns = ("event_time", "coffee", "num_ordered")
    return lateness.sweep_dedup_horizons(
        orders, "myuuid", content_columns, horizons_seconds
    )


def minute_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the watermark closes each minute window of web orders, to measure freshness.

    Returns one row per non-empty window. Long delays show where an idle stream stalls the
    watermark and keeps its last window open.
    """
    return lateness.window_close_times(read_table(spark, data_dir, "web_orders"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delay percentiles per channel, for tuning the watermark delay.

    Counts and the maximum are exact. Each percentile is an observed delay with a relative rank
    error of at most 1/10,000.
    """
    shop, web = (
        read_table(spark, data_dir, f"{channel}_orders").select(
            F.lit(channel).alias("channel"), "event_time", "arrived_at"
        )
        for channel in ("shop", "web")
    )
    return lateness.daily_delay_quantiles(shop.unionByName(web), "channel")


def partition_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic partition with the lowest watermark each hour, and its lag to the highest.

    An idle partition keeps its last watermark, so a wide spread indicates a stalled partition or
    producer.
    """
    watermarks = partition_clocks.partition_watermarks(
        _read_topic_orders(spark, data_dir), "hour"
    )
    return watermarks.withColumnRenamed("period_end", "hour_end")


def watermark_policy_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the data each topic partition loses under the max and min watermark policies.

    Spark follows the fastest partition (max). This measures the loss with one batch per minute,
    for users migrating from an engine that waits for all partitions (min).
    """
    return partition_clocks.compare_watermark_policies(
        _read_topic_orders(spark, data_dir), "minute"
    )


def reconcile_stats_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the windows that need correcting when shop statistics are streamed in daily batches.

    Returns one row per minute and product that is still ``open``, is ``missing`` from the
    statistics, or whose written sum ``differs`` from the sum of all its orders.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    return reconciliation.reconcile_daily_deliveries(orders, "product")


def _read_topic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "topic_messages", spread=True)
    return filter_valid_messages(SHOP.decode(messages, text_fields=()))

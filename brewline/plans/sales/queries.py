"""Prices, sales reports, monitoring and forecasts."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.operators import baselines, forecast, monitoring, prices, sales
from brewline.operators.enrich import enrich_web_orders, unify_channels
from brewline.sinks.table import Table
from brewline.sources.tables import read_table, stream_table
from brewline.streaming.runner import drain_to_files
from brewline.workspace import materialize, new_scratch_folder

log = logging.getLogger(__name__)

TRAINING_START = datetime(2024, 12, 23)
FORECAST_START = datetime(2025, 1, 3)
FORECAST_HORIZON = timedelta(days=3)

_ORDER_COLUMNS = ("myuuid", "event_time", "coffee", "num_ordered")


def stream_price_from_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Price the web order stream by joining it to the static price list.

    Coffees with conflicting prices are left unpriced. The conflicts are appended to
    ``price_conflicts`` each time the query starts.
    """
    output = output or new_scratch_folder(spark, "priced")
    price_list = prices.check_price_list(read_table(spark, data_dir, "price_list"))
    price_list = materialize(price_list, "checked-prices")
    conflicts = (
        price_list.filter("conflict").drop("conflict").withColumn("checked_at", F.now())
    )
    if not conflicts.isEmpty():
        report = Table(
            spark, f"{output}/price_conflicts", conflicts.schema, cluster_writes=False
        )
        report.append(conflicts)
        log.warning(
            "the price list gives some coffees several prices; see %s", report.path
        )
    orders = stream_table(spark, data_dir, "web_orders", portioned=True).select(
        *_ORDER_COLUMNS
    )
    return drain_to_files(prices.join_price_list(orders, price_list), output)


def reprice_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice stored web orders with an as-of join to the price in effect at order time.

    Intended for backfills that span a price change. ``change_id`` identifies the matched price
    change; if there is no match, both amounts are 0.
    """
    orders = read_table(spark, data_dir, "web_orders").select(*_ORDER_COLUMNS)
    return prices.join_prices_as_of(
        orders, read_table(spark, data_dir, "price_changes")
    )


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily web orders, cups, customers and revenue by country and coffee.

    Customer counts are exact, and each row includes the previous calendar day's revenue for
    comparison. Currency is ignored, consistent with the streaming jobs.
    """
    return sales.daily_sales(
        enrich_web_orders(read_table(spark, data_dir, "web_orders"))
    )


def top_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten web accounts by revenue, with their share of the daily total.

    Ties are broken by account in ascending order. Orders without an account are not ranked but
    count toward the daily total.
    """
    return sales.rank_top_accounts(
        enrich_web_orders(read_table(spark, data_dir, "web_orders"))
    )


def order_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of 15 minutes or more in a product's orders, which may indicate a producer outage.

    Minutes without orders produce no statistics rows, so these gaps are not reported elsewhere.
    Returns one row per channel, product and gap.
    """
    shop, web = (
        read_table(spark, data_dir, name) for name in ("shop_orders", "web_orders")
    )
    return monitoring.find_activity_gaps(
        unify_channels(shop, web), "channel", "product"
    )


def minute_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes whose shop revenue is over three standard deviations from the rolling mean.

    The rolling window covers the product's previous 60 minutes that had orders. A minute is only
    evaluated once its window has at least ten samples and nonzero variance.
    """
    minute_revenue = monitoring.minute_revenue(
        read_table(spark, data_dir, "shop_orders")
    )
    return monitoring.detect_revenue_anomalies(minute_revenue)


def clipped_revenue_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerting baselines for per-minute shop revenue by product and hour of day.

    Outliers are removed by sigma clipping: minutes more than three standard deviations from the
    mean are dropped iteratively until no outliers remain.
    """
    minute_revenue = monitoring.minute_revenue(
        read_table(spark, data_dir, "shop_orders")
    )
    return baselines.sigma_clipped_baselines(minute_revenue)


def forecast_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    training_start: datetime = TRAINING_START,
    forecast_start: datetime = FORECAST_START,
    horizon: timedelta = FORECAST_HORIZON,
) -> DataFrame:
    """Forecast hourly web orders for each coffee on the menu, alongside the actual counts.

    The mean for the same hour of day over the training period is included as a naive baseline.
    """
    orders = read_table(spark, data_dir, "web_orders")
    return forecast.forecast_hourly_orders(
        orders, training_start, forecast_start, forecast_start + horizon
    )

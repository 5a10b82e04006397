"""Stateful streaming aggregations that supplement the jobs' per-minute statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.functions.clock import WATERMARK_COLUMN, HOUR
from brewline.functions.identity import normalize_card_number
from brewline.functions.statistics import total_stats
from brewline.operators.windows import (
    clock_window,
    aggregate_by_window,
    with_watermark,
    window_bounds,
)

TOTAL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def filter_after_watermark(stream: DataFrame, condition: Column) -> DataFrame:
    """Filter a watermarked stream so that the dropped rows still advance its watermark.

    Spark pushes a predicate below the watermark unless it references the watermark column.
    """
    return stream.filter(F.when(condition, F.col(WATERMARK_COLUMN)).isNotNull())


def deduplicate_retries(
    orders: DataFrame, id_column: str, *content_columns: str
) -> DataFrame:
    """Deduplicate a watermarked stream by order ID, event time and content columns.

    Rows with a null ID cannot be identified as retries and are all kept. An order stays in state
    until its one-minute window closes. Expiring it by its own event time would drop every order
    just behind the watermark even though its window is still open. Use the result only with
    whole-minute windows: its watermark column holds the last instant of the order's minute.
    """
    has_id = F.col(id_column).isNotNull()
    minute_window = clock_window()
    with_id, without_id = (
        filter_after_watermark(orders, condition)
        .withColumn("window", minute_window)
        .drop(WATERMARK_COLUMN)
        for condition in (has_id, ~has_id)
    )
    deduplicated = with_id.dropDuplicates(
        ["window", "event_time", id_column, *content_columns]
    )
    return (
        deduplicated.unionByName(without_id)
        .withColumn(WATERMARK_COLUMN, F.window_time("window"))
        .drop("window")
    )


def compute_cross_channel_stats(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-minute statistics across streams of event_time, product and total_amount.

    Each stream has its own watermark, and a window closes once the minimum watermark passes it.
    The result has a ``<channel>_count`` column per stream. Spark checkpoints only the global
    watermark, so after a restart windows stay open until every stream has received new data.
    """
    streams = [
        with_watermark(
            orders.select("event_time", "product", F.col("total_amount").cast("double"))
        ).withColumn("channel", F.lit(name))
        for name, orders in channels.items()
    ]
    counts = [
        F.count_if(F.col("channel") == name).alias(f"{name}_count") for name in channels
    ]
    return aggregate_by_window(
        reduce(DataFrame.unionByName, streams), "product", *total_stats(), *counts
    )


def compute_hourly_total_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the median and upper percentiles of total_amount per product and closed hourly window.

    The state holds one bounded-size quantile sketch per group rather than the individual totals.
    """
    probabilities = list(TOTAL_QUANTILES.values())
    hourly_stats = aggregate_by_window(
        with_watermark(orders),
        "product",
        F.count("total_amount").alias("orders"),
        F.percentile_approx("total_amount", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        size=HOUR,
    )
    quantile_columns = {
        name: F.col("quantiles")[i] for i, name in enumerate(TOTAL_QUANTILES)
    }
    return (
        hourly_stats.filter(F.col("orders") > 0)
        .withColumns(quantile_columns)
        .drop("quantiles")
    )


def card_velocity(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return cards used for at least ``min_orders`` distinct orders in a closed one-minute window.

    Streaming aggregations do not support distinct counts, and collecting IDs into a set would put
    all of a hot card's data in one state row. Instead, each order ID and account is a separate
    state key, distributed across all tasks, and values are deduplicated before counting.
    """
    card_orders = orders.select(
        "event_time", "myuuid", "account", normalize_card_number().alias("card")
    )
    valid_orders = filter_after_watermark(
        with_watermark(card_orders), F.isnotnull("card") & F.isnotnull("myuuid")
    )
    exploded = valid_orders.select(
        clock_window().alias("window"),
        "card",
        F.posexplode(F.array("myuuid", "account")).alias("kind", "value"),
    )
    counts = (
        exploded.dropDuplicates()
        .groupBy("window", "card")
        .agg(
            F.count(F.when(F.col("kind") == 0, F.col("value"))).alias("orders"),
            F.count(F.when(F.col("kind") == 1, F.col("value"))).alias("accounts"),
        )
    )
    alerts = counts.filter(F.col("orders") >= min_orders)
    return alerts.select(*window_bounds(), "card", "orders", "accounts")

"""Analyze late-arriving orders and the trade-off between completeness and output latency."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.functions.clock import WATERMARK_DELAY, minute_end, minute_start
from brewline.functions.identity import empty_as_null
from brewline.operators.joins import lookup
from brewline.operators.ordered import with_preceding_max, with_reverse_running_min
from brewline.schemas import DAY_PARTITION_COLUMNS
from brewline.workspace import materialize

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of each quantile is at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 10_000


def late_orders(orders: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Return orders that arrived after their one-minute window closed.

    Assumes the watermark is updated on every arrival. Adds ``window_end`` and the
    ``watermark_time`` at arrival. Lateness is computed from the two timestamp columns alone; the
    other columns are joined back only for late arrivals.
    """
    windowed_orders = _with_window_end(orders)
    late_arrivals = (
        _aggregate_by_arrival(windowed_orders)
        .withColumn("watermark_time", F.col("newest_before") - delay)
        .filter("window_end <= watermark_time")
        .select("arrived_at", "window_end", "watermark_time")
    )
    return lookup(
        windowed_orders, late_arrivals, "arrived_at", "window_end", how="inner"
    )


def sweep_watermark_delays(
    orders: DataFrame, product_col: str, delays_seconds: Sequence[int]
) -> DataFrame:
    """Report late orders, late revenue and affected minute-product pairs per watermark delay."""
    aggregates = F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    late_conditions = {
        delay: f"window_end + INTERVAL {delay:d} SECONDS <= newest_before"
        for delay in delays_seconds
    }
    arrivals = _aggregate_by_arrival(
        _with_window_end(orders), [product_col], aggregates
    )
    losses = _aggregate_late_losses(
        arrivals, ["window_end", product_col], late_conditions
    )
    return losses.withColumnsRenamed(
        {"delay": "delay_seconds", "affected": "affected_windows"}
    )


def marker_delay_sweep(orders: DataFrame, delays_hours: Sequence[int]) -> DataFrame:
    """For each candidate marker delay, report the orders and revenue that arrive after their day
    partition is marked as ready, and the number of partitions affected."""
    partitioned_orders = orders.select(
        *[empty_as_null(name).alias(name) for name in DAY_PARTITION_COLUMNS],
        "arrived_at",
        F.lit(1).alias("orders"),
        F.col("total_amount").alias("revenue"),
    )
    creation_times = partitioned_orders.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.min("arrived_at").alias("created_at")
    )
    late_conditions = {
        delay: f"arrived_at > created_at + INTERVAL {delay:d} HOURS"
        for delay in delays_hours
    }
    losses = _aggregate_late_losses(
        lookup(partitioned_orders, creation_times, *DAY_PARTITION_COLUMNS),
        DAY_PARTITION_COLUMNS,
        late_conditions,
    )
    return losses.withColumnsRenamed(
        {"delay": "delay_hours", "affected": "affected_partitions"}
    )


def sweep_dedup_horizons(
    orders: DataFrame,
    order_id_col: str,
    content_cols: Sequence[str],
    horizons_seconds: Sequence[int],
) -> DataFrame:
    """For each candidate deduplication horizon, measured from an order's first arrival, report the
    missed retries, their double-counted revenue, and the number of orders affected."""
    dedup_keys = [order_id_col, *content_cols]
    arrivals = orders.filter(F.col(order_id_col).isNotNull()).selectExpr(
        *dedup_keys, "arrived_at", "1 AS orders", "total_amount AS revenue"
    )
    retried_orders = (
        arrivals.groupBy(*dedup_keys)
        .agg(
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .filter("first_seen < last_seen")
    )
    late_conditions = {
        horizon: f"arrived_at > first_seen + INTERVAL {horizon:d} SECONDS"
        for horizon in horizons_seconds
    }
    return _aggregate_late_losses(
        lookup(arrivals, retried_orders, *dedup_keys, how="inner"),
        dedup_keys,
        late_conditions,
    ).selectExpr(
        "delay AS horizon_seconds",
        "late_orders AS missed_retries",
        "late_revenue AS repeated_revenue",
        "affected AS affected_orders",
    )


def window_close_times(
    orders: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return when each non-empty one-minute window closes, and the wait since the window's end.

    The watermark advances only when an order arrives, so a window's statistics can be delayed for a
    long time when traffic is low. ``closed_at`` is null for a window that is still open, and
    ``wait_ms`` is negative if clock skew closed the window before its end.
    """
    # An order counts toward its own window and closes all windows ending at or before its
    # watermark. Stack both events onto a single timeline of window ends.
    window_events = (
        _with_window_end(orders)
        .withColumn("reach", minute_start(F.col("event_time") - delay))
        .selectExpr(
            "stack(2, window_end, 1, NULL, reach, 0, arrived_at) AS (end, own, arrival)"
        )
    )
    window_ends = window_events.groupBy("end").agg(
        F.sum("own").alias("orders"), F.min("arrival").alias("arrival")
    )
    close_times = with_reverse_running_min(
        materialize(window_ends, "minute-ends"), "end", "arrival", "closed_at"
    )
    return close_times.filter("orders > 0").selectExpr(
        "end - INTERVAL 1 MINUTE AS window_start",
        "orders",
        "closed_at",
        "timestampdiff(MILLISECOND, end, closed_at) AS wait_ms",
    )


def daily_delay_quantiles(orders: DataFrame, *keys: str) -> DataFrame:
    """Compute event-to-arrival delay percentiles, in milliseconds, per key and arrival date."""
    delay_ms = F.expr("(unix_micros(arrived_at) - unix_micros(event_time)) div 1000")
    probabilities = list(DELAY_QUANTILES.values())
    daily_stats = (
        orders.filter("event_time IS NOT NULL")
        .select(
            *keys,
            F.to_date("arrived_at").alias("arrival_date"),
            delay_ms.alias("delay"),
        )
        .groupBy(*keys, "arrival_date")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("delay") > 5_000).alias("over_5s"),
            F.max("delay").alias("max_delay_ms"),
            F.percentile_approx("delay", probabilities, DELAY_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(DELAY_QUANTILES)
    }
    return daily_stats.withColumns(quantile_cols).drop("quantiles")


def _with_window_end(orders: DataFrame) -> DataFrame:
    return orders.filter("event_time IS NOT NULL").withColumn(
        "window_end", minute_end()
    )


def _aggregate_by_arrival(
    windowed_orders: DataFrame,
    keys: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate by arrival time, event-time window and key, reducing a bulk load to a few rows.

    ``newest_before`` is the maximum event_time of the orders that arrived strictly earlier.
    """
    max_event_time = F.max("event_time").alias("event_time")
    arrivals = windowed_orders.groupBy("arrived_at", "window_end", *keys).agg(
        max_event_time, *aggregates
    )
    return with_preceding_max(
        arrivals, [], "arrived_at", "event_time", "newest_before", windowed_orders
    )


def _aggregate_late_losses(
    df: DataFrame, group_keys: Sequence[str], late_conditions: Mapping[int, str]
) -> DataFrame:
    """Sum the late ``orders`` and ``revenue`` and count the affected groups for each delay.

    ``late_conditions`` maps each delay to a SQL predicate. Each delay adds two aggregate columns
    rather than duplicating the input rows.
    """
    sum_exprs, result_structs = [], []
    for index, (delay, condition) in enumerate(late_conditions.items()):
        sum_exprs += [
            F.expr(f"sum(if({condition}, {name}, 0)) AS {name}_{index}")
            for name in ("orders", "revenue")
        ]
        result_structs.append(f"""struct({delay} AS delay,
                       zeroifnull(sum(orders_{index})) AS late_orders,
                       try_divide(sum(orders_{index}), sum(orders)) AS late_share,
                       double(zeroifnull(sum(revenue_{index}))) AS late_revenue,
                       count_if(orders_{index} > 0) AS affected)""")
    group_totals = df.groupBy(*group_keys).agg(
        *sum_exprs, F.sum("orders").alias("orders")
    )
    overall_totals = group_totals.selectExpr(
        f"array({', '.join(result_structs)}) AS outcomes"
    )
    return overall_totals.select(F.inline("outcomes"))

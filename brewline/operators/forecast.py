"""Forecast hourly demand per coffee from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions.clock import HOUR, at, hour_start
from brewline.functions.pricing import MENU_PRICES

# Shrinkage constant: the weekend/weekday effect gets half weight when estimated from this many
# orders.
DAY_KIND_ORDERS = 200

_BASELINE_KEYS = ("coffee", "hour_of_day")


def forecast_hourly_orders(
    orders: DataFrame,
    train_from: datetime,
    forecast_from: datetime,
    forecast_to: datetime,
) -> DataFrame:
    """Return actual, baseline and forecast orders per menu coffee and hour of the forecast period.

    The baseline is the coffee's mean at that hour of day. The forecast improves on it in two ways:
    one-off spikes are capped before averaging, and a weekend/weekday factor is applied. Each coffee
    has its own peak hour, so only that factor is shared across coffees. Training uses only data
    from before ``forecast_from``.

    Orders are counted in one pass; the model operates on one row per coffee and hour.
    """
    hourly_counts = _hourly_counts(orders, train_from, forecast_to).withColumns(
        {
            "hour_of_day": F.hour("hour_start"),
            "weekend": F.weekday("hour_start") >= 5,
            "seen": F.when(
                F.col("hour_start") < at(forecast_from), F.col("actual_orders")
            ),
        }
    )
    median = F.median("seen").over(Window.partitionBy(*_BASELINE_KEYS))
    # Cap at twice the median plus three standard deviations of Poisson noise.
    spike_cap = 2 * median + 3 * F.sqrt(median + 1)
    hourly_counts = hourly_counts.withColumn(
        "usual", F.when(F.col("seen") > spike_cap, spike_cap).otherwise(F.col("seen"))
    )

    sample_size = F.zeroifnull(F.sum("usual").over(Window.partitionBy("weekend")))
    day_effect = F.zeroifnull(
        F.try_divide(_mean_over("usual", "weekend"), _mean_over("usual")) - 1
    )
    day_scale = 1 + day_effect * sample_size / (sample_size + DAY_KIND_ORDERS)
    return hourly_counts.select(
        "coffee",
        "hour_start",
        "actual_orders",
        _mean_over("seen", *_BASELINE_KEYS).alias("baseline_orders"),
        (_mean_over("usual", *_BASELINE_KEYS) * day_scale).alias("forecast_orders"),
    ).filter(F.col("hour_start") >= at(forecast_from))


def _mean_over(count_col: str, *keys: str) -> Column:
    return F.avg(count_col).over(Window.partitionBy(*keys))


def _hourly_counts(orders: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count orders per menu coffee and hour of the period, filling missing hours with 0."""
    hour_spine = (
        orders.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.sequence(at(start), at(end - HOUR), F.lit(HOUR))).alias(
                "hour_start"
            )
        )
        .withColumns(
            {"coffee": F.explode(F.lit(list(MENU_PRICES))), "orders": F.lit(0)}
        )
    )
    event_time = F.col("event_time")
    period_orders = orders.filter(
        F.col("coffee").isin(*MENU_PRICES)
        & (event_time >= at(start))
        & (event_time < at(end))
    )
    return (
        period_orders.select(
            "coffee", hour_start().alias("hour_start"), F.lit(1).alias("orders")
        )
        .unionByName(hour_spine)
        .groupBy("coffee", "hour_start")
        .agg(F.sum("orders").alias("actual_orders"))
    )

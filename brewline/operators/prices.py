"""Price web orders from reference tables instead of the built-in menu."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewline.operators.joins import lookup
from brewline.operators.ordered import with_preceding_max

# Maximum price history size for which the broadcast range join is used.
MAX_BROADCAST_HISTORY_ROWS = 500


def check_price_list(prices: DataFrame) -> DataFrame:
    """Return one row per coffee with ``lowest_price``, ``highest_price`` and a conflict flag."""
    return (
        prices.dropna(subset=["coffee", "unit_price"])
        .groupBy("coffee")
        .agg(
            F.min("unit_price").alias("lowest_price"),
            F.max("unit_price").alias("highest_price"),
        )
        .withColumn("conflict", F.expr("lowest_price <> highest_price"))
    )


def join_price_list(orders: DataFrame, checked_prices: DataFrame) -> DataFrame:
    """Add ``listed``, ``unit_price`` and ``total_amount`` from a checked price list.

    A coffee with conflicting prices is treated as unlisted and priced at 0. The list has one row
    per coffee, so the join cannot duplicate orders. Pass a materialized table so that Spark can
    broadcast it based on its actual size and every micro-batch sees the same prices.
    """
    prices = checked_prices.filter("NOT conflict").selectExpr(
        "coffee", "lowest_price AS price"
    )
    priced = orders.join(prices, "coffee", "left").withColumn(
        "listed", F.col("price").isNotNull()
    )
    return _with_amounts(priced).select(
        *orders.columns, "listed", "unit_price", "total_amount"
    )


def join_prices_as_of(
    orders: DataFrame,
    price_changes: DataFrame,
    short_history: int = MAX_BROADCAST_HISTORY_ROWS,
) -> DataFrame:
    """Add ``change_id``, ``unit_price`` and ``total_amount`` as of each order's event_time.

    Ties on ``valid_from`` resolve to the highest ``change_id``. If no price applies, both amounts
    are 0.
    """
    history = (
        price_changes.dropna(subset=["coffee", "valid_from", "unit_price"])
        .groupBy("coffee", "valid_from")
        .agg(F.max(F.struct("valid_from", "change_id", "unit_price")).alias("change"))
    )
    can_broadcast = price_changes.count() <= short_history
    joined = (_as_of_join_broadcast if can_broadcast else _as_of_join_forward_fill)(
        orders, history
    )
    priced = joined.withColumn("price", F.col("change.unit_price"))
    return _with_amounts(priced).select(
        *orders.columns, "change.change_id", "unit_price", "total_amount"
    )


def _as_of_join_broadcast(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Range join orders to broadcast price validity periods, without shuffling the orders."""
    next_change = F.lead("valid_from").over(
        Window.partitionBy("coffee").orderBy("valid_from")
    )
    periods = history.withColumn("valid_to", next_change).withColumnRenamed(
        "coffee", "priced"
    )
    event_time = F.col("event_time")
    join_condition = (
        (F.col("coffee") == F.col("priced"))
        & (event_time >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (event_time < F.col("valid_to")))
    )
    return orders.join(F.broadcast(periods), join_condition, "left")


def _as_of_join_forward_fill(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Forward-fill prices over a timeline of changes and orders. Scales to any history size."""
    keys = ["coffee", "event_time"]
    timeline = (
        history.withColumnRenamed("valid_from", "event_time")
        .unionByName(orders.select(*keys).dropna(), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("change").alias("change"))
    )
    filled = with_preceding_max(timeline, ["coffee"], "event_time", "change", "earlier")
    effective_prices = filled.select(
        *keys, F.coalesce("change", "earlier").alias("change")
    )
    return lookup(orders, effective_prices, *keys)


def _with_amounts(priced: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``total_amount``, multiplying as decimals to keep cents exact."""
    price = F.col("price")
    total = F.when(price.isNull(), 0).otherwise(price * F.col("num_ordered"))
    return priced.withColumns(
        {
            "unit_price": F.zeroifnull(price).cast("double"),
            "total_amount": total.cast("double"),
        }
    )

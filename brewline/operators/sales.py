"""Daily sales reports on priced web orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_sales(orders: DataFrame) -> DataFrame:
    """Return orders, accounts, cups, revenue and prior-day revenue per day, country and coffee."""
    daily_totals = (
        _with_event_date(orders)
        .groupBy("event_date", "country", "coffee")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("account").alias("accounts"),
            F.sum("num_ordered").alias("cups"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    # Each window partition contains only one row per calendar day.
    date_window = Window.partitionBy("country", "coffee").orderBy(
        F.unix_date("event_date")
    )
    previous_day = date_window.rangeBetween(-1, -1)
    return daily_totals.withColumn(
        "previous_day_revenue", F.max("revenue").over(previous_day)
    )


def rank_top_accounts(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` accounts by revenue, with their share of the daily total.

    The daily total is ranked alongside the accounts, at rank 0, so a single scan yields both. Spark
    applies the limit within each task before shuffling by day, so no single task has to sort all of
    a day's accounts.
    """
    keys = ["event_date", "account"]
    totals = (
        _with_event_date(orders)
        .groupingSets([keys, ["event_date"]], *keys)
        .agg(
            F.grouping("account").alias("whole_day"),
            F.count("*").alias("orders"),
            F.zeroifnull(F.sum("total_amount")).alias("revenue"),
        )
    )
    day_window = Window.partitionBy("event_date")
    rank_window = day_window.orderBy(F.desc("whole_day"), F.desc("revenue"), "account")
    return (
        totals.filter("whole_day = 1 OR account IS NOT NULL")
        .withColumn("row", F.row_number().over(rank_window))
        .filter(F.col("row") <= top_n + 1)
        .withColumn("day_revenue", F.first("revenue").over(day_window.orderBy("row")))
        .filter("whole_day = 0")
        .selectExpr(
            "event_date",
            "row - 1 AS place",
            "account",
            "orders",
            "revenue",
            "try_divide(revenue, day_revenue) AS revenue_share",
        )
    )


def _with_event_date(orders: DataFrame) -> DataFrame:
    timestamped = orders.filter(F.col("event_time").isNotNull())
    return timestamped.withColumn("event_date", F.to_date("event_time"))

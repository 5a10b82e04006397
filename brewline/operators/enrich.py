"""Row-level order transformations: pricing, time fields, channel unification and masking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions.clock import date_parts
from brewline.functions.identity import account_token, card_last4
from brewline.functions.pricing import menu_price, web_total


def enrich_web_orders(orders: DataFrame) -> DataFrame:
    """Add the menu price, the total, and event_time's year, month, day and hour as unpadded text.

    Other columns pass through; ``ENRICHED_WEB_ORDER_SCHEMA`` defines the stored column order.
    """
    date_cols = {
        name: part.cast("string") for name, part in date_parts("event_time").items()
    }
    price_cols = {
        "unit_price": F.zeroifnull(menu_price("coffee")),
        "total_amount": web_total(),
    }
    return orders.withColumns(price_cols | date_cols)


def cap_event_time(orders: DataFrame) -> DataFrame:
    """Replace an ``event_time`` later than ``arrived_at`` with the millisecond of arrival.

    A producer with forward clock skew advances the watermark, making other producers' orders late.
    A single order dated next year would leave the statistics empty until then.
    """
    capped_sql = (
        "if(event_time > arrived_at, date_trunc('millisecond', arrived_at), event_time)"
    )
    return orders.withColumn("event_time", F.expr(capped_sql))


def unify_channels(shop_orders: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Union both channels into a common schema, dated by event time, without deduplicating."""
    shop_rows = shop_orders.select(
        F.lit("shop").alias("channel"),
        F.col("uuid").alias("order_id"),
        "event_time",
        F.col("name").alias("customer_name"),
        F.col("bankaccount").alias("account"),
        "product",
        F.col("number").alias("quantity"),
        F.col("total_amount").cast("double"),
        F.to_date("event_time").alias("event_date"),
        F.to_date("datereceived").alias("received_date"),
    )
    web_rows = web_orders.select(
        F.lit("web").alias("channel"),
        F.col("myuuid").alias("order_id"),
        "event_time",
        F.col("name").alias("customer_name"),
        "account",
        F.col("coffee").alias("product"),
        F.col("num_ordered").alias("quantity"),
        web_total().alias("total_amount"),
        F.to_date("event_time").alias("event_date"),
    )
    return shop_rows.unionByName(web_rows, allowMissingColumns=True)


def mask_channels(
    shop_orders: DataFrame, web_orders: DataFrame, secret: str
) -> DataFrame:
    """Union both channels, tokenizing accounts and keeping only the last four card digits.

    Output columns are allowlisted, so a PII field added upstream cannot leak.
    """
    if not secret:
        raise ValueError(
            "without a secret, anyone could compute the token of a known account"
        )
    shop_rows = shop_orders.select(
        F.lit("shop").alias("channel"),
        F.col("uuid").alias("order_id"),
        "event_time",
        "product",
        F.col("number").alias("quantity"),
        account_token("bankaccount", secret).alias("account_token"),
        card_last4("creditcardinfo").alias("card_last4"),
    )
    web_rows = web_orders.select(
        F.lit("web").alias("channel"),
        F.col("myuuid").alias("order_id"),
        "event_time",
        F.col("coffee").alias("product"),
        F.col("num_ordered").alias("quantity"),
        account_token("account", secret).alias("account_token"),
        card_last4(F.translate("ccnum", "- ", "")).alias("card_last4"),
    )
    return shop_rows.unionByName(web_rows)

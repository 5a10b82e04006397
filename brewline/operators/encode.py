"""Serialize orders into the JSON messages that the jobs consume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewline.functions.clock import date_parts
from brewline.functions.pricing import menu_total
from brewline.operators.ordered import with_row_number
from brewline.schemas import DAY_PARTITION_COLUMNS, SHOP_ORDER_SCHEMA, WEB_ORDER_SCHEMA

# Timestamp formats used in message payloads.
TIME_FORMAT_SECONDS = "yyyy-MM-dd HH:mm:ss"
TIME_FORMAT_MILLIS = "yyyy-MM-dd HH:mm:ss.SSS"


def json_payload(schema: StructType, time_format: str) -> Column:
    """Serialize all fields of ``schema`` to a JSON object, in order and including nulls."""
    options = {"timestampFormat": time_format, "ignoreNullFields": "false"}
    return F.to_json(F.struct(*schema.names), options)


def with_producer_fields(pending_orders: DataFrame) -> DataFrame:
    """Add the fields a producer derives before sending: the total and the received date parts."""
    return pending_orders.withColumns(
        date_parts("datereceived", DAY_PARTITION_COLUMNS)
        | {"total_amount": menu_total("product", "number")}
    )


def encode_shop_topic_messages(
    pending_orders: DataFrame, scratch_dir: str
) -> DataFrame:
    """Encode orders as ``key`` and ``payload``, numbering keys from 0 by event time, then ID.

    The result is backed by a sorted copy of the orders in ``scratch_dir`` that includes card data.
    """
    sort_keys = [F.col("event_time").asc_nulls_last(), F.col("uuid")]
    numbered = with_row_number(pending_orders, sort_keys, "counter", scratch_dir)
    return with_producer_fields(numbered).select(
        F.col("counter").cast("string").alias("key"),
        json_payload(SHOP_ORDER_SCHEMA, TIME_FORMAT_SECONDS).alias("payload"),
    )


def encode_shop_shard_messages(pending_orders: DataFrame) -> DataFrame:
    """Encode orders as ``key`` and ``payload``, keyed by order ID to balance load across shards."""
    return with_producer_fields(pending_orders).select(
        F.col("uuid").alias("key"),
        json_payload(SHOP_ORDER_SCHEMA, TIME_FORMAT_SECONDS).alias("payload"),
    )


def encode_web_messages(orders: DataFrame) -> DataFrame:
    """Encode stored web orders as ``key`` and ``payload``. Decoding restores the same orders."""
    return orders.select(
        F.coalesce("myuuid", F.lit("")).alias("key"),
        json_payload(WEB_ORDER_SCHEMA, TIME_FORMAT_MILLIS).alias("payload"),
    )


def shard_for_key(key: str | Column, num_shards: int) -> Column:
    """Map a key to a shard by splitting the MD5 hash space into equal ranges."""
    leading_bits = F.conv(F.left(F.md5(key), F.lit(8)), 16, 10).cast("bigint")
    return F.shiftright(leading_bits * num_shards, 32).cast("int")

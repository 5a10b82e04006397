"""Queries that publish orders as messages and return them as read back from the sink."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions.clock import at
from brewline.operators.decode import decode_messages
from brewline.operators.encode import (
    encode_shop_shard_messages,
    encode_shop_topic_messages,
    encode_web_messages,
)
from brewline.schemas import DOUBLE, INT, TEXT, WEB_ORDER_SCHEMA, build_schema
from brewline.sinks.messages import MessageFileSink
from brewline.sinks.outbox import OutboxPublisher
from brewline.sources.tables import read_table, stream_table
from brewline.streaming.runner import to_batches
from brewline.workspace import new_scratch_folder, scratch_folder

NUM_SHARDS = 16
FIRST_RUN_CUTOFF = datetime(2024, 12, 29)


def publish_orders_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add prices and dates to pending shop orders and publish them as JSON with sequential keys.

    Keys are ordered by event time, then id. Payloads contain all fifteen fields, including nulls,
    and preserve the cents of the total. Rerunning with the same output directory is idempotent.
    """
    topic = MessageFileSink(
        spark, f"{output or new_scratch_folder(spark, 'publish')}/topic"
    )
    with scratch_folder(spark, "outbox") as scratch_dir:
        pending = read_table(spark, data_dir, "outbox_orders")
        topic.publish(encode_shop_topic_messages(pending, scratch_dir), "outbox")
    return topic.read().select(
        F.col("key").alias("msg_key"),
        *_wire_format_columns("uuid", "event_time"),
        "payload",
    )


def resume_publishing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_until: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Run the publisher three times on a growing outbox, publishing each order exactly once.

    The first run sees the orders received before ``first_run_until``. The second sees all orders
    and publishes the rest, and the third is a no-op. Keys restart at 0 in each run.
    """
    output = output or new_scratch_folder(spark, "publish")
    topic = MessageFileSink(spark, f"{output}/topic")
    outbox = read_table(spark, data_dir, "outbox_orders")
    for snapshot in (
        outbox.filter(F.col("datereceived") < at(first_run_until)),
        outbox,
        outbox,
    ):
        OutboxPublisher(spark, f"{output}/progress", topic.publish).run(snapshot)
    return (
        topic.read()
        .select(
            F.col("key").alias("msg_key"),
            *_wire_format_columns("uuid", "event_time"),
            "payload",
        )
        .selectExpr("uuid", "* EXCEPT (uuid)")
    )


def publish_orders_to_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_shards: int = NUM_SHARDS,
) -> DataFrame:
    """Stream pending shop orders to shards, partitioning by order id to avoid a hot shard.

    As on the live stream, the MD5 digest of a record's key determines its shard. A restart
    publishes only unsent orders.
    """
    output = output or new_scratch_folder(spark, "publish")
    sink = MessageFileSink(spark, f"{output}/shards", num_shards)
    pending = stream_table(
        spark, data_dir, "outbox_orders", spread=True, portioned=True
    )
    messages = encode_shop_shard_messages(pending)
    to_batches(messages, sink.publish, f"{output}/checkpoints/shards").catch_up()
    return sink.read().select(
        F.col("key").alias("partition_key"),
        "shard_no",
        *_wire_format_columns("datereceived"),
        "payload",
    )


def replay_web_orders_as_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish stored web orders as messages and return each payload with its decoded fields.

    Use this to backfill a new consumer. Every field survives the round trip, with event_time at
    millisecond precision.
    """
    sink = MessageFileSink(
        spark, f"{output or new_scratch_folder(spark, 'publish')}/web_replay"
    )
    sink.publish(
        encode_web_messages(read_table(spark, data_dir, "web_orders", spread=True)),
        "history",
    )
    return decode_messages(sink.read(), WEB_ORDER_SCHEMA).select(
        F.col("key").alias("partition_key"),
        "payload",
        "myuuid",
        "event_time",
        "name",
        "address",
        "zipcode",
        "coffee",
        "num_ordered",
    )


def _wire_format_columns(*text_fields: str) -> list[Column]:
    """Parse ``text_fields`` and the producer-derived fields of a shop payload as their wire types."""
    schema = build_schema(
        **dict.fromkeys(text_fields, TEXT),
        r_year=INT,
        r_month=INT,
        r_day=INT,
        total_amount=DOUBLE,
    )
    parsed = F.from_json("payload", schema, {"mode": "FAILFAST"})
    return [parsed[name].alias(name) for name in schema.names]

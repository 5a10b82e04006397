"""Incremental outbox publishing that tracks sent orders to avoid skipping or resending them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.operators.encode import (
    encode_shop_shard_messages,
    encode_shop_topic_messages,
)
from brewline.schemas import INT, TEXT, build_schema
from brewline.sinks.table import Table
from brewline.workspace import scratch_folder


class OutboxPublisher:
    """Publishes orders in numbered batches via ``send(messages, batch_name)``.

    Each batch's order ids are recorded in a ``lot`` partition under ``folder`` before sending, and
    a success marker is written afterwards. A run retries unmarked batches first, so an interruption
    loses no data. Delivery is exactly-once if the destination deduplicates by batch name; a live
    stream may receive the interrupted batch twice.

    Progress is tracked by id rather than timestamp, because an order may reach the outbox long
    after its order date. Message keys are sequential from 0 within each batch, or are the order ids
    if the destination is ``sharded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        send: Callable[[DataFrame, str], None],
        sharded: bool = False,
    ):
        self._lots = Table(
            spark, f"{folder}/lots", build_schema(uuid=TEXT, lot=INT), ["lot"]
        )
        self._send = send
        self._sharded = sharded

    def run(self, outbox: DataFrame) -> None:
        """Publish the unsent orders in ``outbox``, which must have one row per uuid."""
        self._lots.recover()
        new_ids = outbox.select("uuid").join(self._lots.read(), "uuid", "left_anti")
        self._lots.append(
            new_ids.withColumn("lot", F.lit(len(self._lots.partitions()) + 1))
        )
        sent_folders = set(self._lots.marked_folders())
        for batch_id in range(1, len(self._lots.partitions()) + 1):
            folder = f"{self._lots.path}/lot={batch_id}"
            if folder not in sent_folders:
                order_ids = self._lots.read([f"lot={batch_id}"])
                self._publish(outbox.join(order_ids, "uuid", "left_semi"), batch_id)
                self._lots.mark([folder])

    def _publish(self, orders: DataFrame, batch_id: int) -> None:
        if self._sharded:
            self._send(encode_shop_shard_messages(orders), f"lot-{batch_id}")
            return
        with scratch_folder(orders.sparkSession, "outbox") as scratch:
            self._send(encode_shop_topic_messages(orders, scratch), f"lot-{batch_id}")

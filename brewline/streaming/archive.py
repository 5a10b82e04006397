"""The order and quarantine tables. Every message is written to exactly one of them."""

from collections.abc import Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewline.channels import Channel
from brewline.operators.decode import BAD_FIELD, filter_valid_messages, unreadable
from brewline.schemas import (
    DAY_PARTITION_COLUMNS,
    INT,
    MESSAGE_SCHEMA,
    MESSAGE_KEY_COLUMNS,
    QUARANTINED_MESSAGE_SCHEMA,
    build_schema,
)
from brewline.sinks import upkeep
from brewline.sinks.table import Table, run_parallel_appends
from brewline.streaming.runner import BatchHandler, StreamOutput, to_batches


class OrderArchive:
    """Manages the ``orders``, ``quarantine`` and (after a repair) ``repaired`` tables in ``folder``.

    With ``strict``, a malformed message fails the job instead of being quarantined.
    ``message_columns`` lists message columns, such as the offset, to store with each order.
    """

    def __init__(
        self,
        spark: SparkSession,
        channel: Channel,
        folder: str,
        *,
        strict: bool = False,
        message_columns: Sequence[str] = (),
    ):
        self.channel = channel
        self.folder = folder
        self.strict = strict
        self.orders = Table(
            spark,
            f"{folder}/orders",
            _extend_table_schema(channel, message_columns),
            DAY_PARTITION_COLUMNS,
        )
        self.quarantine = quarantine_table(spark, folder)
        repaired_schema = build_schema(
            _extend_table_schema(channel, (*MESSAGE_KEY_COLUMNS, "arrived_at")),
            repair_no=INT,
        )
        self.repaired = Table(
            spark, f"{folder}/repaired", repaired_schema, ["repair_no"]
        )

    def output(
        self, messages: DataFrame, then: BatchHandler | None = None
    ) -> StreamOutput:
        """Build the archive output. ``then`` receives each decoded micro-batch after it is written."""
        payload_if_invalid = F.when(F.col("reason").isNotNull(), F.col("payload"))
        decoded = self.channel.decode(messages).withColumn(
            "payload", payload_if_invalid
        )
        write_batch = partial(self._store, then=then)
        return to_batches(decoded, write_batch, f"{self.folder}/checkpoints/orders")

    def replay_repairable(self) -> None:
        """Replay quarantined messages into the order table if their only errors are ISO-style
        timestamps or quoted numbers.

        They are staged in ``repaired`` as a numbered batch, then appended to the order table with
        that number as the idempotency key. A rerun adds no duplicates and completes an interrupted run.
        """
        self.repaired.recover()
        (last_repair_no,) = self.repaired.read().agg(F.max("repair_no")).first()
        if last_repair_no is not None:
            self._add_repaired(last_repair_no)
        repair_no = (last_repair_no or 0) + 1
        candidates = self.still_quarantined().filter(F.col("reason") == BAD_FIELD)
        decoded = self.channel.decode(
            candidates.select(MESSAGE_SCHEMA.names), repair=True
        )
        self.repaired.append(
            filter_valid_messages(decoded).withColumn("repair_no", F.lit(repair_no))
        )
        if self.repaired.fs.exists(f"{self.repaired.path}/repair_no={repair_no}"):
            self._add_repaired(repair_no)

    def still_quarantined(self) -> DataFrame:
        """Return the quarantined messages that have not been repaired."""
        repaired_keys = self.repaired.read().select(*MESSAGE_KEY_COLUMNS)
        return self.quarantine.read().join(
            repaired_keys, list(MESSAGE_KEY_COLUMNS), "left_anti"
        )

    def erase(self, requests: DataFrame) -> None:
        """Remove the web customers in ``requests`` from all three tables. Stop the job first."""
        upkeep.erase_quarantined_payloads(self.quarantine, requests)
        for table in (self.repaired, self.orders):
            if table.partition_folders():
                upkeep.erase_customers(table, requests)

    def _store(
        self, decoded: DataFrame, change_id: str, then: BatchHandler | None
    ) -> None:
        """Write a micro-batch, persisting it so that it is read and parsed once for all tables."""
        decoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            appends = [
                partial(
                    self.orders.append,
                    filter_valid_messages(decoded, self.strict),
                    change_id,
                )
            ]
            if not self.strict:
                appends.append(
                    partial(
                        self.quarantine.append, to_quarantine_rows(decoded), change_id
                    )
                )
            run_parallel_appends(decoded.sparkSession, appends)
            if then:
                then(decoded, change_id)
        finally:
            decoded.unpersist()

    def _add_repaired(self, repair_no: int) -> None:
        self.orders.append(
            self.repaired.read().filter(F.col("repair_no") == repair_no),
            f"repair-{repair_no}",
        )


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the quarantine table, partitioned to limit repair scans by reason and erasure rewrites by day."""
    return Table(
        spark,
        f"{folder}/quarantine",
        QUARANTINED_MESSAGE_SCHEMA,
        ["reason", "arrived_on"],
    )


def to_quarantine_rows(decoded: DataFrame) -> DataFrame:
    """The unreadable messages in the layout of the quarantine table."""
    malformed = unreadable(decoded).withColumn("arrived_on", F.to_date("arrived_at"))
    return malformed.select(QUARANTINED_MESSAGE_SCHEMA.names)


def _extend_table_schema(channel: Channel, columns: Sequence[str]) -> StructType:
    return build_schema(
        channel.table_schema,
        **{name: MESSAGE_SCHEMA[name].dataType for name in columns},
    )

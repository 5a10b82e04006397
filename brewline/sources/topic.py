"""Kafka topic source and sink. Requires Spark's Kafka connector on the classpath."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.session import configure_session, core_count, get_shuffle_partitions
from brewline.sinks.messages import to_wire_records
from brewline.sources.tables import TASK_WAVES_PER_BATCH

# Brokers on this port use MSK IAM authentication over TLS with these client options.
IAM_AUTH_PORT = "9098"
IAM_AUTH_OPTIONS = {
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "AWS_MSK_IAM",
    "kafka.sasl.jaas.config": "software.amazon.msk.auth.iam.IAMLoginModule required;",
    "kafka.sasl.client.callback.handler.class": (
        "software.amazon.msk.auth.iam.IAMClientCallbackHandler"
    ),
}

# Sentinel offset that tells the connector to start a partition at its earliest message.
EARLIEST_OFFSET = -2

# Limits how much of a large backlog one task reads, and must reprocess if its executor is lost.
MESSAGES_PER_TASK = 500_000


@dataclass(frozen=True)
class KafkaTopic:
    brokers: str
    name: str = "orders"
    group: str = "source-group"

    def __post_init__(self):
        if not (self.brokers and self.brokers.strip()):
            raise ValueError("a broker address is required")

    def connection_options(self) -> dict[str, str]:
        auth_options = IAM_AUTH_OPTIONS if self.brokers.endswith(IAM_AUTH_PORT) else {}
        return {"kafka.bootstrap.servers": self.brokers} | auth_options

    def stream(
        self,
        spark: SparkSession,
        starts: Mapping[int, int] | None = None,
        *,
        portioned: bool = False,
    ) -> DataFrame:
        """Stream the topic's messages from the earliest offsets, or from ``starts``.

        ``starts`` must map every partition to an offset or ``EARLIEST_OFFSET``. Hot partitions are
        split into offset ranges, so parsing uses all cores even if one partition has all the load.
        With ``portioned``, a large backlog is split into several micro-batches.

        The connector assigns partitions itself and stores its offsets in the checkpoint, so a job's
        two outputs can share a consumer group without competing for messages.
        """
        options = self.connection_options() | {
            "kafka.group.id": self.group,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: dict(starts)}) if starts else "earliest"
            ),
            "minPartitions": str(core_count(spark)),
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }
        if portioned:
            tasks_per_batch = TASK_WAVES_PER_BATCH * get_shuffle_partitions(spark)
            options["maxOffsetsPerTrigger"] = str(tasks_per_batch * MESSAGES_PER_TASK)
        return self.records(configure_session(spark), options).select(
            F.col("topic").alias("source_table"),
            F.col("partition").cast("string").alias("source_partition"),
            F.col("offset").cast("string").alias("log_position"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
        )

    def records(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        """Return the raw record stream from the Kafka connector."""
        return spark.readStream.format("kafka").options(**options).load()

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of ``key`` and ``payload`` rows with at-least-once delivery."""
        writer = to_wire_records(messages).write.format("kafka").mode("append")
        writer.options(**self.connection_options(), topic=self.name).save()

"""File sink that emulates a topic or sharded stream by storing UTF-8 keys and values in Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from brewline.operators.encode import shard_for_key
from brewline.schemas import INT, build_schema
from brewline.sinks.table import Table

_RECORD_SCHEMA = build_schema(key=BinaryType(), value=BinaryType())


def to_wire_records(messages: DataFrame) -> DataFrame:
    """Serialize the string ``key`` and ``payload`` columns to binary ``key`` and ``value``."""
    return messages.select(
        F.col("key").cast("binary"), F.col("payload").cast("binary").alias("value")
    )


class MessageFileSink:
    """Parquet message sink. With ``shards``, records are partitioned by key as in a live stream."""

    def __init__(self, spark: SparkSession, path: str, shards: int | None = None):
        self._shards = shards
        if shards:
            self.table = Table(
                spark, path, build_schema(_RECORD_SCHEMA, shard_no=INT), ["shard_no"]
            )
        else:
            self.table = Table(spark, path, _RECORD_SCHEMA, cluster_writes=False)

    def publish(self, messages: DataFrame, commit_id: str | None = None) -> None:
        records = to_wire_records(messages)
        if self._shards:
            records = records.withColumn("shard_no", shard_for_key("key", self._shards))
        self.table.append(records, commit_id)

    def read(self) -> DataFrame:
        """Read the messages with ``key`` and ``payload`` decoded to strings."""
        return self.table.read().select(
            F.col("key").cast("string"),
            *self.table.partition_by,
            F.col("value").cast("string").alias("payload"),
        )

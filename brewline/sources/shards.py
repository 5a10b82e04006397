"""A Spark Structured Streaming source for Kinesis.

Kinesis does not expose a shard's latest position without reading it, so offsets are timestamps.
Each micro-batch covers an arrival time range, which executors read per shard and can reread after
a failure. Shards are listed again for every micro-batch to pick up splits and merges.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from brewline.filesystem import FileSystem
from brewline.session import configure_session, core_count
from brewline.sources.shard_service import ShardService, create_client

# A time range is read only after this delay, so that no more records can arrive within it.
SETTLE_DELAY_MS = 5_000

_RECORD_FIELDS = {
    "SequenceNumber": pa.field("log_position", pa.string()),
    "ApproximateArrivalTimestamp": pa.field("arrived_at", pa.timestamp("us", "UTC")),
    "Data": pa.field("data", pa.binary()),
}


@dataclass
class ShardSpan(InputPartition):
    shard_id: str
    start_ms: int
    end_ms: int


class ShardSource(DataSource):
    """Kinesis data source.

    Options: ``stream``, ``start_ms``, ``task_span_ms`` and, optionally, ``region``.
    """

    def schema(self) -> str:
        return "source_partition string, log_position string, arrived_at timestamp, data binary"

    def streamReader(self, schema) -> "ShardReader":
        return ShardReader(self)

    def service(self) -> ShardService:
        return ShardService(
            create_client(self.options.get("region")), self.options["stream"]
        )

    def now_ms(self) -> int:
        return time.time_ns() // 1_000_000


class ShardReader(DataSourceStreamReader):
    def __init__(self, source: ShardSource):
        self._source = source
        self._latest_ms = int(source.options["start_ms"])

    def initialOffset(self) -> dict:
        return {"until_ms": int(self._source.options["start_ms"])}

    def latestOffset(self) -> dict:
        self._latest_ms = max(self._latest_ms, self._source.now_ms() - SETTLE_DELAY_MS)
        return {"until_ms": self._latest_ms}

    def partitions(self, start: dict, end: dict) -> list[ShardSpan]:
        """Plan input partitions by time, then shard lineage, to preserve per-key record order."""
        service = self._source.service()
        start_ms = start["until_ms"]
        end_ms = end["until_ms"]
        if end_ms < start_ms:
            raise RuntimeError(
                "the clock is behind the checkpoint; records would be repeated"
            )
        if start_ms < self._source.now_ms() - service.retention_ms():
            raise RuntimeError(
                "unread records have expired from the stream; make a fresh start"
            )
        task_span_ms = int(self._source.options["task_span_ms"])
        shard_ids = service.shard_ids()
        return [
            ShardSpan(
                shard_id, span_start_ms, min(span_start_ms + task_span_ms, end_ms)
            )
            for span_start_ms in range(
                start_ms, max(end_ms, start_ms + 1), task_span_ms
            )
            for shard_id in shard_ids
        ]

    def read(self, span: ShardSpan) -> Iterator[pa.RecordBatch]:
        for page in self._source.service().pages_between(
            span.shard_id, span.start_ms, span.end_ms
        ):
            columns = {
                field.name: pa.array([record[name] for record in page], field.type)
                for name, field in _RECORD_FIELDS.items()
            }
            shard_id_col = pa.repeat(span.shard_id, len(page))
            yield pa.record_batch({"source_partition": shard_id_col} | columns)

    def commit(self, end: dict) -> None:
        """Do nothing: offsets are stored in Spark's checkpoint, not in Kinesis."""


@dataclass(frozen=True)
class ShardedStream:
    name: str
    region: str | None = None
    # A shard ingests at most 1 MB/s, so this bounds each task's input after a long downtime.
    task_span: timedelta = timedelta(minutes=10)

    source: ClassVar[type[ShardSource]] = ShardSource

    def __post_init__(self):
        if not (self.name and self.name.strip()):
            raise ValueError("a stream name is required")

    def options(self) -> dict[str, str]:
        span_ms = self.task_span // timedelta(milliseconds=1)
        options = {"stream": self.name, "task_span_ms": str(span_ms)}
        return options | ({"region": self.region} if self.region else {})

    def stream(self, spark: SparkSession, start_ms: int) -> DataFrame:
        """Stream the messages that arrive at or after ``start_ms``.

        A hot shard may carry nearly all traffic, so records are repartitioned across all cores
        before parsing.
        """
        configure_session(spark).dataSource.register(self.source)
        reader = spark.readStream.format(self.source.name())
        records_df = reader.options(**self.options(), start_ms=start_ms).load()
        return records_df.repartition(
            core_count(spark), "source_partition", "log_position"
        ).select(
            F.lit(self.name).alias("source_table"),
            "source_partition",
            "log_position",
            "arrived_at",
            F.col("data").cast("string").alias("payload"),
        )

    def stream_from_latest(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Stream the messages that arrive after the job in ``job_dir`` first started.

        The start time is persisted once, so all of the job's outputs begin at the same record,
        including any that first run after a restart.
        """
        fs = FileSystem(spark, job_dir)
        start_time_path = f"{job_dir}/checkpoints/joined_at_ms"
        if not fs.exists(start_time_path):
            fs.create_text(start_time_path, str(self.source(self.options()).now_ms()))
        return self.stream(spark, int(fs.read_text(start_time_path)))

    def publish(self, messages_df: DataFrame) -> None:
        """Publish ``key`` and ``payload`` rows from the executors with at-least-once delivery."""
        source = self.source(self.options())

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            service = source.service()
            for batch in batches:
                service.put(zip(batch["key"].to_pylist(), batch["data"].to_pylist()))
            return iter(())

        # Kinesis rejects empty partition keys, so fall back to a hash of the payload.
        key = F.coalesce(F.nullif("key", F.lit("")), F.md5("payload")).alias("key")
        records_df = messages_df.select(
            key, F.col("payload").cast("binary").alias("data")
        )
        records_df.mapInArrow(send_batches, "key string").write.format("noop").mode(
            "append"
        ).save()

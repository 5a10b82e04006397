"""Run streaming queries individually or as a group with a shared lifecycle."""

import json
import threading
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brewline.filesystem import FileSystem
from brewline.functions.clock import WATERMARK_OFFSET, interval_text
from brewline.session import (
    WRITE_SETTINGS,
    core_count,
    is_single_machine,
    overridden,
    get_shuffle_partitions,
)
from brewline.sinks.table import Table

Trigger = Mapping[str, object]
BatchHandler = Callable[[DataFrame, str], None]


def processing_time_trigger(interval: timedelta) -> Trigger:
    return {"processingTime": interval_text(interval)}


AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
IMMEDIATE_TRIGGER = processing_time_trigger(timedelta(0))

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Serialize query startup so that one query cannot inherit another's session overrides.
_QUERY_START_LOCK = threading.Lock()


class StateProfile(Enum):
    """The state a query keeps between micro-batches, which determines its state store settings."""

    NONE = auto()
    PER_WINDOW = auto()
    PER_ORDER = auto()


def _get_state_partitions(spark: SparkSession, state: StateProfile) -> int:
    """Return the state partition count, which is fixed for the lifetime of a checkpoint.

    A cluster may scale out, so it keeps its configured shuffle partition count. A single machine
    is sized by its core count, because each partition commits a file per micro-batch.
    """
    if not is_single_machine(spark):
        return get_shuffle_partitions(spark)
    # Partial aggregation reduces windows to a few small rows before the shuffle.
    return (
        core_count(spark)
        if state is StateProfile.PER_ORDER
        else max(2, core_count(spark) // 4)
    )


def _build_query_settings(
    spark: SparkSession, checkpoint: str, state: StateProfile
) -> dict[str, str]:
    settings = dict(WRITE_SETTINGS)
    if state is not StateProfile.NONE:
        settings["spark.sql.shuffle.partitions"] = str(
            _get_state_partitions(spark, state)
        )
    if state is StateProfile.PER_ORDER:
        settings |= {
            "spark.sql.streaming.stateStore.providerClass": (
                f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
    if FileSystem(spark, checkpoint).scheme == "file":
        # On locally mounted disks, the default manager spawns shell processes for every rename.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return settings


@dataclass(frozen=True)
class StreamOutput:
    """A restartable query definition consisting of a stream, its sink and its checkpoint.
    Each start resumes from the checkpoint."""

    spark: SparkSession
    writer: Callable[[], DataStreamWriter]
    checkpoint: str
    state: StateProfile
    # Offset of the watermark column ahead of event time; subtracted when reporting status.
    clock_lead: timedelta = WATERMARK_OFFSET

    def start(self, trigger: Trigger) -> StreamingQuery:
        writer = (
            self.writer()
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        settings = _build_query_settings(self.spark, self.checkpoint, self.state)
        with _QUERY_START_LOCK, overridden(self.spark, settings):
            return writer.start()

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        query = self.start(AVAILABLE_NOW_TRIGGER)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_checkpoint_watermark(
    spark: SparkSession,
    checkpoint: str,
    *,
    committed: bool = True,
    lead: timedelta = WATERMARK_OFFSET,
) -> datetime | None:
    """Return the watermark of a stream's latest micro-batch in UTC, or None if it had none.

    With ``committed``, use the latest committed micro-batch, whose watermark separates emitted
    windows from open ones.
    """
    fs = FileSystem(spark, checkpoint)
    file_names = fs.names(
        f"{checkpoint}/{'commits' if committed else 'offsets'}", "[0-9]*"
    )
    if not (batch_ids := [int(name) for name in file_names if name.isdecimal()]):
        return None
    metadata = fs.read_text(f"{checkpoint}/offsets/{max(batch_ids)}").splitlines()[1]
    since_epoch = timedelta(milliseconds=json.loads(metadata)["batchWatermarkMs"])
    epoch = datetime(1970, 1, 1)
    return (
        epoch + max(since_epoch - lead, datetime.min - epoch) if since_epoch else None
    )


def to_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    state: StateProfile = StateProfile.NONE,
) -> StreamOutput:
    """Build an output that calls ``handler(batch_df, change_id)`` for every micro-batch.

    ``change_id`` identifies the micro-batch. It is stable across retries after a failure and
    unique across checkpoints, so handlers can use it as an idempotency key.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "micro-batches need PySpark's pinned thread mode, its default"
            )
        handler(batch_df, f"{query_id}-{batch_id:010d}")

    return StreamOutput(
        spark, lambda: stream.writeStream.foreachBatch(process_batch), checkpoint, state
    )


def to_table(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    state: StateProfile = StateProfile.NONE,
) -> StreamOutput:
    """Build an output that appends every micro-batch to ``table`` exactly once."""

    def write_batch(batch_df: DataFrame, change_id: str) -> None:
        if state is not StateProfile.NONE and table.has_applied(change_id):
            # The rows are already written, but the micro-batch must still execute to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, change_id)

    return to_batches(stream, write_batch, checkpoint, state)


def to_files(
    stream: DataFrame,
    folder: str,
    state: StateProfile = StateProfile.NONE,
    partition_by: Iterable[str] = (),
) -> StreamOutput:
    """Build an output that appends to ``<folder>/rows`` with Spark's exactly-once Parquet sink.

    Use this for results that only Spark reads and that are never rewritten; otherwise use ``to_table``.
    """

    def build_writer() -> DataStreamWriter:
        writer = stream.writeStream.format("parquet").option("path", f"{folder}/rows")
        return writer.partitionBy(*partition_by)

    return StreamOutput(
        stream.sparkSession, build_writer, f"{folder}/checkpoint", state
    )


def read_committed_files(stream: DataFrame, folder: str) -> DataFrame:
    """Read the rows that ``to_files`` has committed for ``stream`` so far."""
    spark = stream.sparkSession
    FileSystem(spark, folder).make_folder(f"{folder}/rows")
    return (
        spark.read.schema(stream.schema.toDDL())
        .parquet(f"{folder}/rows")
        .select(stream.columns)
    )


def drain_to_files(
    stream: DataFrame,
    folder: str,
    state: StateProfile = StateProfile.NONE,
    partition_by: Iterable[str] = (),
) -> DataFrame:
    """Write all available data from a stream to files and return the committed rows."""
    to_files(stream, folder, state, partition_by).catch_up()
    return read_committed_files(stream, folder)


class QueryGroup:
    """Runs several outputs as one job: all queries start together, and all stop if one fails."""

    POLL_SECONDS = 0.5

    def __init__(self, outputs: Mapping[str, StreamOutput], trigger: Trigger):
        self._endless = trigger != AVAILABLE_NOW_TRIGGER
        self._outputs = outputs
        self.queries: dict[str, StreamingQuery] = {}
        try:
            for name, output in outputs.items():
                self.queries[name] = output.start(trigger)
        except BaseException:
            self.stop()
            raise

    def wait(
        self,
        callback: Callable[[], None] | None = None,
        interval: timedelta = timedelta(minutes=1),
    ) -> None:
        """Block until the job ends, calling ``callback`` now and every ``interval``. Failures propagate."""
        next_callback_at = time.monotonic()
        try:
            while active_queries := self._running():
                if callback and time.monotonic() >= next_callback_at:
                    callback()
                    next_callback_at = time.monotonic() + interval.total_seconds()
                active_queries[0].awaitTermination(self.POLL_SECONDS)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def status(self) -> dict[str, dict]:
        """Return each query's status, including its latest micro-batch and watermark once it has run."""
        return {
            name: _status(self._outputs[name], query)
            for name, query in self.queries.items()
        }

    def _running(self) -> list[StreamingQuery]:
        """Return the queries to await. A continuously running job ends as soon as any query stops."""
        active_queries = [query for query in self.queries.values() if query.isActive]
        for query in self.queries.values():
            if error := query.exception():
                raise error
        return (
            []
            if self._endless and len(active_queries) < len(self.queries)
            else active_queries
        )


def _status(output: StreamOutput, query: StreamingQuery) -> dict:
    state = (
        "running" if query.isActive else "failed" if query.exception() else "stopped"
    )
    progress = query.lastProgress
    if progress is None:
        return {"state": state}
    watermark = read_checkpoint_watermark(
        output.spark, output.checkpoint, lead=output.clock_lead
    )
    return {
        "state": state,
        "batch": progress.batchId,
        "input_rows": progress.numInputRows,
        "watermark": watermark and watermark.isoformat(timespec="milliseconds") + "Z",
    }

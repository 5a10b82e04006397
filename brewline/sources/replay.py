"""Replay stored rows as a stream, one micro-batch at a time.

Watermarks advance between micro-batches, so reproducing the results of a live run requires the
same batch boundaries. Rows are split into batches in one distributed pass. Each batch, which may
span any number of files, is then delivered by moving its directory into the stream's input path.
"""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewline.filesystem import FileSystem, escape_glob, basename
from brewline.functions.clock import at
from brewline.sinks.table import cluster_by_partition
from brewline.streaming.runner import IMMEDIATE_TRIGGER, AVAILABLE_NOW_TRIGGER, Trigger


class Replay:
    """A replay of ``rows``, split into batches and ordered by the integer column ``batch_id``.

    Rows with a null batch ID are dropped. If ``work_dir`` already contains staged batches, the
    replay resumes with those still pending. Set ``many`` when there are many batches: rows are
    then clustered by batch first, so that each task does not write a small file for every batch.
    """

    def __init__(
        self, rows: DataFrame, batch_id: Column, work_dir: str, many: bool = False
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._files = FileSystem(self._spark, work_dir)
        self._inbox = f"{work_dir}/inbox"
        pointer_file = f"{work_dir}/held-in"
        if not self._files.exists(pointer_file):
            staging_dir = self._files.own_folder(work_dir, "held").path
            batched_df = rows.withColumn("delivery", batch_id.cast("int")).dropna(
                subset="delivery"
            )
            batched_df = (
                cluster_by_partition(batched_df, "delivery") if many else batched_df
            )
            batched_df.write.partitionBy("delivery").parquet(staging_dir)
            self._files.make_folder(self._inbox)
            self._files.create_text(pointer_file, basename(staging_dir))
        staging_dir = f"{work_dir}/{self._files.read_text(pointer_file)}"
        self._waiting = deque(
            sorted(
                self._files.glob(staging_dir, "delivery=*"), key=_parse_delivery_number
            )
        )

    @classmethod
    def by_arrival_date(cls, rows: DataFrame, work_dir: str) -> "Replay":
        return cls(rows, F.unix_date(F.to_date("arrived_at")), work_dir, many=True)

    @classmethod
    def split_at(cls, rows: DataFrame, cutoff: datetime, work_dir: str) -> "Replay":
        """Assign rows that arrived before ``cutoff`` to batch 0 and the rest to batch 1."""
        return cls(rows, F.col("arrived_at") >= at(cutoff), work_dir)

    @classmethod
    def in_equal_spans(
        cls, rows: DataFrame, num_batches: int, work_dir: str
    ) -> "Replay":
        """Split the arrival time range into ``num_batches`` equal intervals."""
        arrival_ms = F.unix_millis("arrived_at")
        min_ms, max_ms = rows.agg(F.min(arrival_ms), F.max(arrival_ms)).first()
        bounds = F.lit(min_ms or 0), F.lit((max_ms or 0) + 1)
        return cls(rows, F.width_bucket(arrival_ms, *bounds, num_batches), work_dir)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            escape_glob(self._inbox)
        )

    def batches(self) -> dict[int, DataFrame]:
        """Return the pending batches keyed by ID, for batch jobs that do not need a stream."""
        reader = self._spark.read.schema(self._schema)
        return {
            _parse_delivery_number(path): reader.parquet(escape_glob(path))
            for path in self._waiting
        }

    def deliver_through(self, batch_id: int) -> None:
        """Deliver all pending batches up to and including ``batch_id``."""
        while self._waiting and _parse_delivery_number(self._waiting[0]) <= batch_id:
            self._deliver_next()

    def play(self, *starts: Callable[[Trigger], StreamingQuery]) -> None:
        """Deliver all pending batches, one at a time, to the queries launched by ``starts``.

        Directory renames are not atomic on object stores, so there the queries run only between
        moves to avoid reading a partial batch.
        """
        if not self._files.renames_atomically:
            for _ in self._one_by_one():
                for start_query in starts:
                    start_query(AVAILABLE_NOW_TRIGGER).awaitTermination()
            return
        with ExitStack() as stack:
            queries = []
            for start_query in starts:
                queries.append(start_query(IMMEDIATE_TRIGGER))
                stack.callback(queries[-1].stop)
            for _ in self._one_by_one():
                for query in queries:
                    query.processAllAvailable()

    def _one_by_one(self) -> Iterator[None]:
        """Yield once for batches already delivered, then after delivering each pending batch."""
        yield
        while self._waiting:
            self._deliver_next()
            yield

    def _deliver_next(self) -> None:
        batch_dir = self._waiting.popleft()
        self._files.rename(
            batch_dir, f"{self._inbox}/{_parse_delivery_number(batch_dir)}"
        )


def _parse_delivery_number(delivery_folder: str) -> int:
    return int(delivery_folder.rpartition("=")[2])

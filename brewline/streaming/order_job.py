"""End-to-end job that maintains the order and statistics tables from one message stream."""

import logging
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.channels import Channel
from brewline.filesystem import FileSystem
from brewline.functions.clock import WATERMARK_DELAY, minute_start
from brewline.functions.identity import empty_as_null
from brewline.operators.decode import filter_valid_messages
from brewline.operators.joins import join_null_safe
from brewline.operators.windows import compute_minute_stats, with_watermark
from brewline.schemas import build_window_stats_schema
from brewline.sinks.markers import MARKER_DELAY, SuccessMarkerWriter
from brewline.sinks.table import Table
from brewline.streaming.archive import OrderArchive
from brewline.streaming.progress import ProgressLog
from brewline.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    StreamOutput,
    QueryGroup,
    StateProfile,
    processing_time_trigger,
    to_table,
)

log = logging.getLogger(__name__)


class MessageSource(Protocol):
    def __call__(self, *, portioned: bool) -> DataFrame:
        """Return a stream of messages conforming to ``schemas.MESSAGE_SCHEMA``."""


@dataclass(frozen=True)
class JobSettings:
    checkpoint_interval: timedelta = timedelta(seconds=60)
    watermark_delay: timedelta = WATERMARK_DELAY
    marker_delay: timedelta = MARKER_DELAY
    # Fail on a malformed message instead of quarantining it.
    strict: bool = False
    # Record each micro-batch's input, dropped and aggregated row counts in a progress table.
    record_progress: bool = False


class OrderJob:
    """Reads ``messages`` and maintains these tables in ``folder``:

    * ``orders``: every valid order, including late ones, partitioned by day;
    * ``order_stats``: one final row per product and closed one-minute window, partitioned by product;
    * ``quarantine``: every malformed message.

    Offsets and open window state are stored in ``folder/checkpoints``, so a job restarted on the
    same folder resumes without data loss or duplicates.

    ``portioned`` is an optional rate-limited version of the same stream, which lets the order and
    quarantine tables process a backlog incrementally. The statistics query always reads a backlog in
    one micro-batch: its per-window state is small, and splitting could make on-time orders late.
    """

    def __init__(
        self,
        messages: DataFrame,
        channel: Channel,
        folder: str,
        settings: JobSettings = JobSettings(),
        portioned: DataFrame | None = None,
    ):
        spark = messages.sparkSession
        self.messages = messages
        self.portioned = messages if portioned is None else portioned
        self.channel = channel
        self.folder = folder
        self.settings = settings
        self.archive = OrderArchive(spark, channel, folder, strict=settings.strict)
        self.stats = stats_table(spark, folder, channel.product)
        self.progress = ProgressLog(spark, folder, settings.watermark_delay)
        tables_to_mark = (self.archive.orders, self.stats)
        self._marker_keepers = [
            SuccessMarkerWriter(table, settings.marker_delay)
            for table in tables_to_mark
        ]

    @classmethod
    def reading(
        cls,
        source: MessageSource,
        channel: Channel,
        folder: str,
        settings: JobSettings = JobSettings(),
    ) -> "OrderJob":
        """Create a job from a source that can open its stream with and without rate limiting."""
        return cls(
            source(portioned=False), channel, folder, settings, source(portioned=True)
        )

    def outputs(self) -> dict[str, StreamOutput]:
        return {
            "orders": self.archive.output(self.portioned),
            "order_stats": self._stats_output(),
        }

    def start(self, until_caught_up: bool = False) -> QueryGroup:
        """Start all outputs without blocking. The caller is responsible for success markers."""
        trigger = (
            AVAILABLE_NOW_TRIGGER
            if until_caught_up
            else processing_time_trigger(self.settings.checkpoint_interval)
        )
        return QueryGroup(self.outputs(), trigger)

    def run(self, until_caught_up: bool = False) -> dict[str, dict]:
        """Run until stopped, failed or caught up, periodically writing markers and logging status."""
        query_group = self.start(until_caught_up)

        def run_maintenance() -> None:
            self.mark_partitions()
            log.info("job in %s: %s", self.folder, query_group.status())

        query_group.wait(run_maintenance, self.settings.checkpoint_interval)
        run_maintenance()
        return query_group.status()

    def mark_partitions(self, now: float | None = None) -> int:
        """Write success markers to the due partitions of both tables and return the number written."""
        return sum(
            marker_writer.mark_due(now) for marker_writer in self._marker_keepers
        )

    def stats_with_stored_orders(self) -> DataFrame:
        """Return the statistics joined with the order table's row count per minute and product."""
        product_column = self.channel.product
        stored_counts = (
            self.archive.orders.read()
            .groupBy(
                minute_start().alias("window_start"),
                empty_as_null(product_column).alias(product_column),
            )
            .agg(F.count("*").alias("stored_orders"))
        )
        joined = join_null_safe(
            self.stats.read(), stored_counts, ["window_start", product_column], "left"
        )
        return joined.fillna({"stored_orders": 0})

    def _stats_output(self) -> StreamOutput:
        product_column = self.channel.product
        decoded = self.channel.decode(self.messages, text_fields=(product_column,))
        orders = filter_valid_messages(decoded, self.settings.strict)
        totals = orders.select("event_time", product_column, "total_amount")
        minute_stats = compute_minute_stats(
            with_watermark(totals, self.settings.watermark_delay), product_column
        )
        checkpoint = stats_checkpoint_path(self.folder)
        if self.settings.record_progress:
            return self.progress.output(minute_stats, self.stats, checkpoint, decoded)
        return to_table(minute_stats, self.stats, checkpoint, StateProfile.PER_WINDOW)


def stats_table(spark: SparkSession, folder: str, product_column: str) -> Table:
    """Return the statistics table for the job in ``folder``."""
    return Table(
        spark,
        f"{folder}/order_stats",
        build_window_stats_schema(product_column),
        [product_column],
    )


def stats_checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoints/order_stats"


def resolve_deployment_folder(
    spark: SparkSession, output_dir: str, fresh_start: bool = False
) -> str:
    """Return the latest run's folder under ``output_dir``, or a new one if ``fresh_start`` is set.

    A fresh start has no checkpoint, so it discards open windows and reads from the source's starting
    offsets. It also uses new tables, since it may re-emit windows written by the previous run.
    """
    run_paths = FileSystem(spark, output_dir).glob(output_dir, "run-[0-9]*")
    suffixes = [path.rpartition("/run-")[2] for path in run_paths]
    latest_run = max(
        (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0
    )
    return f"{output_dir}/run-{latest_run + 1 if fresh_start else max(latest_run, 1)}"

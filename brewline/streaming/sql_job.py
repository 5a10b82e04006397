"""A streaming job defined in SQL over named source and sink tables."""

import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StructType,
)

from brewline.channels import Channel
from brewline.functions.clock import WATERMARK_COLUMN, WATERMARK_DELAY, interval_text
from brewline.operators.decode import filter_valid_messages
from brewline.operators.windows import clock_window, with_watermark, window_bounds
from brewline.sinks.markers import SuccessMarkerWriter, ReplaySuccessMarkerWriter
from brewline.sinks.table import Table
from brewline.streaming.archive import to_quarantine_rows, quarantine_table
from brewline.streaming.runner import (
    StreamOutput,
    QueryGroup,
    StateProfile,
    Trigger,
    processing_time_trigger,
    to_table,
)

log = logging.getLogger(__name__)

ONE_MINUTE_TRIGGER = processing_time_trigger(timedelta(seconds=60))
WINDOW_TIME_COLUMN = "window_time"

_INSERT_PATTERN = re.compile(
    r"\s*INSERT\s+INTO\s+(\w+)\s+(.+)", re.IGNORECASE | re.DOTALL
)
_INTEGRAL_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


class SqlJob:
    """Runs Spark SQL ``INSERT INTO`` statements over named sources and sinks as a single job.
    Checkpoints are stored under ``folder``.

    In ``replay`` mode, success markers are based on the timestamps passed to ``mark_partitions``.
    """

    def __init__(self, spark: SparkSession, folder: str, replay: bool = False):
        self._spark = spark
        self._folder = folder
        self.sinks: dict[str, Table] = {}
        self._outputs: dict[str, StreamOutput] = {}
        self._keeper_type = ReplaySuccessMarkerWriter if replay else SuccessMarkerWriter
        self._marker_keepers: list[SuccessMarkerWriter] = []

    def orders_in(self, messages: DataFrame, channel: Channel) -> DataFrame:
        """Decode and return valid orders for use as a source. Invalid messages are quarantined."""
        rejected_df = to_quarantine_rows(channel.decode(messages, text_fields=()))
        quarantine = quarantine_table(self._spark, self._folder)
        self._add_sink("quarantine", quarantine)
        self._outputs["quarantine"] = to_table(
            rejected_df, quarantine, self._checkpoint("quarantine")
        )
        return filter_valid_messages(channel.decode(messages)).select(
            channel.wire_schema.names
        )

    def declare_source(
        self,
        name: str,
        stream: DataFrame,
        time_column: str = "event_time",
        delay: timedelta = WATERMARK_DELAY,
        window: timedelta | None = None,
    ) -> None:
        """Register a stream as a temp view with a watermark of ``delay`` on ``time_column``.

        If ``window`` is set, each row is assigned a tumbling window of that size, and statements
        group by ``window_start, window_end, window_time``. Otherwise they can use Spark's
        ``window`` function, which treats all timestamps before 1970 as late.
        """
        if window is None:
            stream.withWatermark(
                time_column, interval_text(delay)
            ).createOrReplaceTempView(name)
            return
        tumbling_window = clock_window(window)
        windowed_df = (
            with_watermark(stream, delay, time_column)
            .withColumn(WINDOW_TIME_COLUMN, tumbling_window)
            .drop(WATERMARK_COLUMN)
        )
        windowed_df.select(
            "*", *window_bounds(WINDOW_TIME_COLUMN)
        ).createOrReplaceTempView(name)

    def declare_sink(
        self,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        path: str | None = None,
        marker_delay: timedelta | None = None,
    ) -> Table:
        """Register a Parquet table as a sink. ``schema`` may be a DDL string.

        If ``marker_delay`` is set, each partition gets a success marker that long after creation.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if missing_columns := sorted({*partition_by} - {*schema.names}):
            raise ValueError(
                f"sink {name} is partitioned by {missing_columns}, which it does not have"
            )
        if marker_delay is not None and not partition_by:
            raise ValueError(f"sink {name} has no partitions to mark")
        table = Table(
            self._spark, path or f"{self._folder}/{name}", schema, partition_by
        )
        self._add_sink(name, table)
        if marker_delay is not None:
            self._marker_keepers.append(self._keeper_type(table, marker_delay))
        return table

    def add_insert(
        self, statement: str, state_profile: StateProfile = StateProfile.PER_WINDOW
    ) -> None:
        """Add an ``INSERT INTO <sink> <query>`` statement. Columns are matched by position.

        Pass ``StateProfile.PER_ORDER`` for a query that deduplicates, joins streams or groups by
        customer.
        """
        match = _INSERT_PATTERN.fullmatch(statement)
        if not match:
            raise ValueError(
                "a statement must have the form INSERT INTO <sink> <query>"
            )
        name = match[1].lower()
        if name not in self.sinks:
            raise ValueError(f"no sink is declared as {name}")
        if name in self._outputs:
            raise ValueError(
                f"sink {name} has a statement already; combine them with UNION ALL"
            )
        sink = self.sinks[name]
        df = cast_by_position(self._spark.sql(match[2]), sink.schema)
        if not df.isStreaming:
            raise ValueError(f"the statement for {name} reads no declared source")
        output = to_table(df, sink, self._checkpoint(name), state_profile)
        is_windowed = WATERMARK_COLUMN in df._jdf.queryExecution().analyzed().toString()
        self._outputs[name] = (
            output if is_windowed else replace(output, clock_lead=timedelta(0))
        )

    def start(self, trigger: Trigger = ONE_MINUTE_TRIGGER) -> QueryGroup:
        """Start all queries without blocking. The caller is responsible for success markers."""
        return QueryGroup(self._outputs, trigger)

    def run(
        self, trigger: Trigger = ONE_MINUTE_TRIGGER, now: float | None = None
    ) -> dict[str, dict]:
        """Run until stopped, failed or caught up, periodically writing markers and logging status."""
        queries = self.start(trigger)

        def mark_partitions_and_log() -> None:
            self.mark_partitions(now)
            log.info("job in %s: %s", self._folder, queries.status())

        queries.wait(mark_partitions_and_log)
        mark_partitions_and_log()
        return queries.status()

    def mark_partitions(self, now: float | None = None) -> int:
        """Write success markers to all sink partitions that are due and return the count."""
        return sum(writer.mark_due(now) for writer in self._marker_keepers)

    def _add_sink(self, name: str, table: Table) -> None:
        if self.sinks.setdefault(name.lower(), table) is not table:
            raise ValueError(f"sink {name} is declared already")

    def _checkpoint(self, name: str) -> str:
        return f"{self._folder}/checkpoints/{name}"


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``. Only widening casts are allowed."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"the sink has {len(schema)} columns, the query {len(df.columns)}"
        )
    for source_field, target_field in zip(df.schema, schema):
        if not _can_upcast(source_field.dataType, target_field.dataType):
            actual = source_field.dataType.simpleString()
            expected = target_field.dataType.simpleString()
            raise ValueError(
                f"sink column {target_field.name}: {actual} does not fit {expected}"
            )
    return df.toDF(*schema.names).to(schema)


def _can_upcast(source: DataType, target: DataType) -> bool:
    if source.simpleString() == target.simpleString() or isinstance(source, NullType):
        return True
    if source in _INTEGRAL_TYPES and target in _INTEGRAL_TYPES:
        return _INTEGRAL_TYPES.index(source) < _INTEGRAL_TYPES.index(target)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            target.precision - target.scale >= source.precision - source.scale
        )
        return integer_digits_fit and target.scale >= source.scale
    return isinstance(source, NumericType) and isinstance(target, DoubleType)

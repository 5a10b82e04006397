"""Read stored message logs with the same schema as live sources (``schemas.MESSAGE_SCHEMA``)."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewline.functions.clock import at
from brewline.schemas import SHOP_ORDER_SCHEMA, WEB_ORDER_SCHEMA
from brewline.sources.tables import read_table, stream_table


class LogSpec(NamedTuple):
    """A stored log's partition and position columns, and the schema of its order payloads."""

    partition: str
    position: str
    order_schema: StructType


LOG_SPECS = {
    "topic_messages": LogSpec("topic_partition", "msg_offset", SHOP_ORDER_SCHEMA),
    "shard_records": LogSpec("shard_id", "seq_no", SHOP_ORDER_SCHEMA),
    "web_records": LogSpec("shard_id", "seq_no", WEB_ORDER_SCHEMA),
}

# Maximum number of starting-offset predicates pushed down to a scan.
_OFFSET_BANDS = 64


def to_messages(records_df: DataFrame, name: str) -> DataFrame:
    spec = LOG_SPECS[name]
    return records_df.select(
        F.lit(name).alias("source_table"),
        F.col(spec.partition).cast("string").alias("source_partition"),
        F.col(spec.position).cast("string").alias("log_position"),
        "arrived_at",
        "payload",
    )


def with_topic_position(messages_df: DataFrame) -> DataFrame:
    """Add numeric ``topic_partition`` and ``msg_offset`` columns."""
    return messages_df.withColumns(
        {
            "topic_partition": F.col("source_partition").cast("bigint"),
            "msg_offset": F.col("log_position").cast("bigint"),
        }
    )


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return to_messages(read_table(spark, data_dir, name, spread=True), name)


def stream_log(
    spark: SparkSession,
    data_dir: str,
    name: str,
    joined_at: datetime | None = None,
    stopped_at: datetime | None = None,
    *,
    starts: Mapping[int, int] | None = None,
    portioned: bool = False,
) -> DataFrame:
    """Stream a stored log from the beginning, or from arrival time ``joined_at`` (inclusive).

    ``stopped_at`` is an optional exclusive end time. Tasks map to file splits rather than shards,
    so a hot shard is already distributed across the cluster. ``portioned`` is passed to
    ``stream_table``. ``starts`` sets the starting offset for individual topic partitions.
    """
    records_df = stream_table(spark, data_dir, name, spread=True, portioned=portioned)
    if joined_at is not None:
        records_df = records_df.filter(F.col("arrived_at") >= at(joined_at))
    if stopped_at is not None:
        records_df = records_df.filter(F.col("arrived_at") < at(stopped_at))
    if starts:
        records_df = records_df.filter(_start_offset_filter(LOG_SPECS[name], starts))
    return to_messages(records_df, name)


def _start_offset_filter(spec: LogSpec, starts: Mapping[int, int]) -> Column:
    """Build a filter that lets the scan skip row groups and pages before the starting offsets.

    Partitions with similar offsets share one pushdown predicate, and a map lookup then applies the
    exact offset for each partition.
    """
    partition = F.col(spec.partition)
    offset = F.col(spec.position)
    sorted_partitions = sorted(starts, key=starts.get)
    band_size = -(-len(sorted_partitions) // _OFFSET_BANDS)
    predicate = ~partition.isin(sorted_partitions)
    for band_start in range(0, len(sorted_partitions), band_size):
        band = sorted_partitions[band_start : band_start + band_size]
        predicate |= partition.isin(band) & (offset >= starts[band[0]])
    keys, values = (
        F.lit(list(items)).cast("array<bigint>") for items in (starts, starts.values())
    )
    return predicate & (
        offset >= F.coalesce(F.map_from_arrays(keys, values)[partition], offset)
    )

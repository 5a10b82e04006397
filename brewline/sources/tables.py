"""Batch and streaming readers for the stored input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from brewline.filesystem import FileSystem, escape_glob
from brewline.schemas import (
    BIGINT,
    DAY_PARTITION_COLUMNS,
    SHOP_ORDER_SCHEMA,
    TEXT,
    TIME,
    WEB_ORDER_SCHEMA,
    build_schema,
)
from brewline.session import configure_session, core_count, get_shuffle_partitions

# On-disk sizes: a typical row group, and the minimum input that justifies a separate parsing task.
ROW_GROUP_BYTES = 128 * 2**20
REPARTITION_TASK_BYTES = 2**18

# Approximate number of task waves per rate-limited micro-batch when processing a backlog.
TASK_WAVES_PER_BATCH = 8

_PRICE_TYPE = DecimalType(6, 2)
_SHARD_RECORD_SCHEMA = build_schema(
    seq_no=BIGINT, shard_id=TEXT, partition_key=TEXT, arrived_at=TIME, payload=TEXT
)
_PRODUCER_FIELDS = (*DAY_PARTITION_COLUMNS, "total_amount")

TABLE_SCHEMAS = {
    "topic_messages": build_schema(
        msg_offset=BIGINT,
        topic_partition=BIGINT,
        msg_key=TEXT,
        arrived_at=TIME,
        payload=TEXT,
    ),
    "shard_records": _SHARD_RECORD_SCHEMA,
    "web_records": _SHARD_RECORD_SCHEMA,
    "shop_orders": build_schema(SHOP_ORDER_SCHEMA, arrived_at=TIME),
    "web_orders": build_schema(WEB_ORDER_SCHEMA, arrived_at=TIME),
    "outbox_orders": build_schema(
        **{
            field.name: field.dataType
            for field in SHOP_ORDER_SCHEMA
            if field.name not in _PRODUCER_FIELDS
        }
    ),
    "group_offsets": build_schema(
        group_id=TEXT, topic_partition=BIGINT, next_offset=BIGINT, committed_at=TIME
    ),
    "sink_files": build_schema(path=TEXT, size_bytes=BIGINT, modified_at=TIME),
    "erasure_requests": build_schema(request_id=BIGINT, email=TEXT, requested_at=TIME),
    "price_list": build_schema(coffee=TEXT, unit_price=_PRICE_TYPE),
    "price_changes": build_schema(
        change_id=BIGINT, coffee=TEXT, valid_from=TIME, unit_price=_PRICE_TYPE
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    Set ``spread`` when per-row processing is expensive, such as parsing. A task reads whole row
    groups, so a single file with few row groups is then repartitioned to use the idle cores.
    Directories and large files are never repartitioned.
    """
    reader = configure_session(spark).read.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(f"{escape_glob(data_dir)}/{name}.parquet")
    return repartition_single_file(df, f"{data_dir}/{name}.parquet") if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    portioned: bool = False,
) -> DataFrame:
    """Read an input table as a stream. All data present at startup forms one micro-batch.

    With ``portioned``, a large backlog is split into several micro-batches, so a failure
    reprocesses only one of them. Use it only where no watermark could make their rows late.
    """
    path = f"{data_dir}/{name}.parquet"
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    reader = configure_session(spark).readStream.schema(TABLE_SCHEMAS[name])
    if portioned:
        max_batch_bytes = (
            TASK_WAVES_PER_BATCH * get_shuffle_partitions(spark) * ROW_GROUP_BYTES
        )
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # The file stream source rejects a single file path but accepts a glob that matches it.
    df = reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    return repartition_single_file(df, path) if spread else df


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` to use idle cores if ``path`` is a single file with few row groups."""
    size_bytes = FileSystem(df.sparkSession, path).file_size(path) or 0
    estimated_row_groups = 1 + size_bytes // ROW_GROUP_BYTES
    num_partitions = min(
        core_count(df.sparkSession), size_bytes // REPARTITION_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 4 * estimated_row_groups
        else df
    )

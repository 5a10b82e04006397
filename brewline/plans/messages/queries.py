"""Malformed message handling and log health checks."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.channels import SHOP
from brewline.operators import log_health
from brewline.operators.decode import decode_messages, unreadable
from brewline.schemas import MESSAGE_KEY_COLUMNS
from brewline.sinks import upkeep
from brewline.sinks.table import Table
from brewline.sources.logs import (
    LOG_SPECS,
    to_messages,
    read_log,
    stream_log,
    with_topic_position,
)
from brewline.sources.tables import read_table
from brewline.streaming.archive import (
    OrderArchive,
    to_quarantine_rows,
    quarantine_table,
)
from brewline.streaming.runner import to_table
from brewline.workspace import new_scratch_folder


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Every unreadable message of the three streams, with its position and the reason.

    The payload is kept as it came, so that it can be examined and repaired. The reason is
    ``empty``, ``not_object`` or ``bad_field``, the last with the first field at fault.
    """
    return _with_numeric_position(
        _build_quarantine_table(spark, data_dir, LOG_SPECS, output).read()
    )


def erase_quarantined_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the web quarantine after erasing the payloads of customers with erasure requests.

    Malformed messages contain the same personal data as orders. Customers are matched on any email
    field that can still be extracted.
    """
    quarantine = _build_quarantine_table(spark, data_dir, ["web_records"], output)
    upkeep.erase_quarantined_payloads(
        quarantine, read_table(spark, data_dir, "erasure_requests")
    )
    return _with_numeric_position(quarantine.read())


def replay_repaired_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay repairable quarantined topic messages into the order table and return them.

    Only two errors have an unambiguous fix: ISO-formatted timestamps and quoted numbers. All other
    messages stay in quarantine. The replay is idempotent.
    """
    archive = OrderArchive(spark, SHOP, output or new_scratch_folder(spark, "repair"))
    archive.output(
        stream_log(spark, data_dir, "topic_messages", portioned=True)
    ).catch_up()
    archive.replay_repairable()
    return with_topic_position(archive.repaired.read()).select(
        "topic_partition",
        "msg_offset",
        "uuid",
        "event_time",
        "datereceived",
        "product",
        "number",
        "total_amount",
    )


def strict_read_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset where strict mode would fail in each topic partition, and the backlog after it.

    Useful before enabling ``--strict`` or after a strict job has failed. Returns one row per
    partition, with no blocking offset if all its messages are valid.
    """
    decoded = SHOP.decode(read_log(spark, data_dir, "topic_messages"), text_fields=())
    positions = read_table(spark, data_dir, "topic_messages")
    return log_health.find_blocking_offsets(
        with_topic_position(unreadable(decoded)), positions
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing payload fields and types with the declared schemas.

    Decoding ignores unknown fields, so a new or renamed one would go unnoticed. Returns one row
    per stream, top-level field and JSON type, with first-seen and last-seen times.
    """
    return _union_by_name(
        log_health.profile_schema_drift(
            read_log(spark, data_dir, name), spec.order_schema
        )
        for name, spec in LOG_SPECS.items()
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that would be missing from a replay of the topic.

    Returns one row per gap in a partition, with the adjacent messages' arrival times to date it.
    """
    return log_health.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag at every commit and flag offset rewinds.

    Lag is the difference between the partition's end offset at commit time and the committed
    offset.
    """
    commits = read_table(spark, data_dir, "group_offsets")
    return log_health.consumer_lag(
        commits, read_table(spark, data_dir, "topic_messages")
    )


def shard_load_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly load and hottest partition key of each shard.

    Streams are throttled per shard per second, so each row includes the shard's peak second, its
    share of the hour's load, and its most frequent key.
    """
    return log_health.shard_load(_read_sharded_records(spark, data_dir))


def shard_split_plan(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Plan hash key ranges that balance each sharded stream's load as evenly as its keys allow.

    Returns one row per planned shard, with the hex prefix of its starting hash key.
    """
    return log_health.plan_shard_splits(
        _read_sharded_records(spark, data_dir), num_shards
    )


def audit_archive_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit each topic partition to check that the shop job stored every message exactly once.

    The archive is configured to store message positions with the orders. ``lost``, ``repeated``
    and ``not_in_log`` must all be 0.
    """
    output = output or new_scratch_folder(spark, "audited-archive")
    archive = OrderArchive(spark, SHOP, output, message_columns=MESSAGE_KEY_COLUMNS)
    archive.output(
        stream_log(spark, data_dir, "topic_messages", portioned=True)
    ).catch_up()
    messages = to_messages(
        read_table(spark, data_dir, "topic_messages"), "topic_messages"
    )
    return log_health.reconcile_messages(
        messages, archive.orders.read(), archive.still_quarantined()
    )


def _read_sharded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union_by_name(
        read_table(spark, data_dir, name).withColumn("source_table", F.lit(name))
        for name in ("shard_records", "web_records")
    )


def _build_quarantine_table(
    spark: SparkSession, data_dir: str, log_names: Iterable[str], output: str | None
) -> Table:
    output = output or new_scratch_folder(spark, "quarantine")
    rejected = []
    for name in log_names:
        messages = stream_log(spark, data_dir, name, portioned=True)
        decoded = decode_messages(
            messages, LOG_SPECS[name].order_schema, text_fields=()
        )
        rejected.append(to_quarantine_rows(decoded))
    table = quarantine_table(spark, output)
    to_table(
        _union_by_name(rejected), table, f"{output}/checkpoints/quarantine"
    ).catch_up()
    return table


def _with_numeric_position(messages: DataFrame) -> DataFrame:
    """Cast ``log_position`` to bigint and drop ``arrived_on``.

    Positions in a stored log fit in 64 bits, unlike those of a live sharded stream.
    """
    position = F.col("log_position").cast("bigint")
    return messages.withColumn("log_position", position).drop("arrived_on")


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

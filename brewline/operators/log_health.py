"""Message log health checks: offset gaps, consumer lag, shard load, poison pills, schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType, VariantType

from brewline.functions.clock import hour_start
from brewline.operators.decode import parse_json_objects
from brewline.operators.encode import shard_for_key
from brewline.operators.joins import lookup
from brewline.operators.ordered import (
    time_blocks,
    with_preceding_max,
    with_previous_row,
)
from brewline.schemas import TEXT

# Offsets are sorted in two levels: 2**13 offsets per block and 2**13 blocks per parent block.
OFFSET_BLOCK_BITS = 13

# Shard planning splits the hash range into equal slices, one per four-digit hex prefix.
HASH_SLICES = 16**4

# Maps the first character of a serialized JSON value to its type. Anything else is a number.
_JSON_TYPES = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_offset_gaps(
    messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Return the ranges of missing offsets between messages in each topic partition."""
    offset = F.col("msg_offset")
    offsets = messages.select("topic_partition", offset, "arrived_at")
    blocks = [F.shiftright(offset, bits) for bits in (2 * block_bits, block_bits)]
    lagged = with_previous_row(
        offsets, ["topic_partition"], "msg_offset", blocks, "arrived_at"
    )
    first_missing = F.col("previous.msg_offset") + 1
    return lagged.filter(offset > first_missing).select(
        "topic_partition",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing_offsets"),
        F.col("previous.arrived_at").alias("arrived_before"),
        F.col("arrived_at").alias("arrived_after"),
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the offset lag at each consumer group commit and flag offset rewinds.

    Commits and messages are unioned into one timeline per partition, where a running maximum gives
    the end offset at each commit. This avoids a range join between commits and earlier messages.
    """
    keys = ["group_id", "topic_partition"]
    time_col = "committed_at"
    offsets = commits.groupBy(*keys, time_col).agg(
        F.max("next_offset").alias("next_offset")
    )
    history = with_previous_row(
        offsets, keys, time_col, time_blocks(time_col), "next_offset"
    )
    # Shift arrivals back one microsecond so that a commit with the same timestamp includes them.
    arrivals = messages.selectExpr(
        "topic_partition",
        f"arrived_at - INTERVAL 1 MICROSECOND AS {time_col}",
        "msg_offset + 1 AS reached",
    )
    end_offsets = arrivals.groupBy("topic_partition", time_col).agg(
        F.max("reached").alias("reached")
    )
    timeline = with_preceding_max(
        history.unionByName(end_offsets, allowMissingColumns=True),
        ["topic_partition"],
        time_col,
        "reached",
        "end_offset",
        reduced_from=commits.unionByName(arrivals, allowMissingColumns=True),
    )
    return timeline.filter("reached IS NULL").selectExpr(
        *keys,
        time_col,
        "next_offset",
        "end_offset",
        "if(end_offset < next_offset, 0, end_offset - next_offset) AS offset_lag",
        "coalesce(next_offset < previous.next_offset, false) AS rewound",
    )


def find_blocking_offsets(unreadable: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the offset that blocks a strict consumer, and the backlog, for each topic partition.

    Only ``unreadable`` requires payload parsing; ``messages`` is scanned for its offsets only.
    """
    blockers = unreadable.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("stop_offset"),
        F.min_by("arrived_at", "msg_offset").alias("stop_arrived_at"),
        F.count("*").alias("unreadable_messages"),
    )
    is_blocked = F.coalesce(F.col("msg_offset") >= F.col("stop_offset"), F.lit(False))
    return (
        lookup(
            messages.select("topic_partition", "msg_offset"),
            blockers,
            "topic_partition",
        )
        .groupBy(*blockers.columns)
        .agg(
            F.count_if(~is_blocked).alias("orders_before"),
            F.count_if(is_blocked).alias("messages_blocked"),
        )
        .select(
            "topic_partition",
            "stop_offset",
            "stop_arrived_at",
            "orders_before",
            "messages_blocked",
            F.zeroifnull("unreadable_messages").alias("unreadable_messages"),
        )
    )


def shard_load(records: DataFrame) -> DataFrame:
    """Return the load, peak records per second and hottest key per source_table, hour and shard."""
    hourly = records.withColumn("hour_start", hour_start("arrived_at"))
    keys = ["source_table", "hour_start", "shard_id"]
    payload_bytes = F.zeroifnull(F.octet_length("payload"))
    load = (
        hourly.groupBy(*keys, F.date_trunc("second", "arrived_at"))
        .agg(F.count("*").alias("records"), F.sum(payload_bytes).alias("payload_bytes"))
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.max("records").alias("peak_per_second"),
        )
    )
    top_key = F.min(F.struct((-F.col("count")).alias("rank"), "partition_key"))
    top_keys = (
        hourly.groupBy(*keys, "partition_key")
        .count()
        .groupBy(*keys)
        .agg(
            top_key["partition_key"].alias("top_key"),
            F.max("count").alias("top_key_records"),
        )
    )
    total_records = F.sum("records").over(
        Window.partitionBy("source_table", "hour_start")
    )
    return load.withColumn("load_share", F.col("records") / total_records).join(
        top_keys, keys
    )


def plan_shard_splits(records: DataFrame, num_shards: int) -> DataFrame:
    """Compute hash range split points that balance each source_table across ``num_shards``.

    A single key cannot be split. A hot key with several shards' worth of load leaves those shard
    numbers unused and shows up in ``hottest_slice_share``. Only a different partition key fixes it.
    """
    slices = records.groupBy(
        "source_table", shard_for_key("partition_key", HASH_SLICES).alias("slice")
    )
    # Each window partition contains at most one row per slice.
    source_window = Window.partitionBy("source_table")
    slice_counts = slices.count().withColumns(
        {
            "total": F.sum("count").over(source_window),
            "before": F.sum("count").over(source_window.orderBy("slice"))
            - F.col("count"),
        }
    )
    shard_no = F.expr(f"int(before * {num_shards:d} div total)").alias("shard_no")
    return slice_counts.groupBy("source_table", shard_no).agg(
        F.expr("printf('%04x', min(if(before = 0, 0, slice))) AS first_hash"),
        F.expr("sum(count) AS records"),
        F.expr("sum(count) / max(total) AS load_share"),
        F.expr("max(count) / max(total) AS hottest_slice_share"),
    )


def reconcile_messages(
    logged: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Check, per log partition, that each message was either stored or quarantined exactly once.

    Positions are compared individually because lost and duplicate messages cancel out in totals.
    """
    position_cols = ["source_partition", "log_position"]
    tables = {"logged": logged, "stored": stored, "quarantined": quarantined}
    occurrences = reduce(
        DataFrame.union,
        [
            df.select(*position_cols, F.lit(name).alias("place"))
            for name, df in tables.items()
        ],
    )
    message_counts = occurrences.groupBy(position_cols).agg(
        *[F.count_if(F.col("place") == name).alias(name) for name in tables]
    )
    return message_counts.groupBy("source_partition").agg(
        *[F.sum(name).alias(name) for name in tables],
        F.expr("count_if(stored + quarantined = 0) AS lost"),
        F.expr("count_if(stored + quarantined > 1) AS repeated"),
        F.expr("count_if(logged = 0) AS not_in_log"),
    )


def profile_schema_drift(messages: DataFrame, declared_schema: StructType) -> DataFrame:
    """Return counts and first/last seen times per source_table, top-level field and JSON type.

    Includes every payload that is a JSON object, even if it cannot be parsed as an order.
    """
    parsed = parse_json_objects(messages, MapType(TEXT, VariantType())).select(
        "source_table", "arrived_at", F.map_keys("fields").alias("names"), "fields"
    )
    # The parsed map retains duplicate keys; only the last occurrence is counted.
    names = F.col("names")
    reversed_names = F.when(
        F.size(F.array_distinct(names)) < F.size(names), F.reverse(names)
    )
    fields = parsed.withColumn("backwards", reversed_names).select(
        "source_table",
        "arrived_at",
        "backwards",
        F.posexplode("fields").alias("place", "field_name", "value"),
    )
    last_index = F.array_size("backwards") - F.array_position(
        "backwards", F.col("field_name")
    )
    first_char = F.left(F.to_json("value"), F.lit(1))
    type_cases = [
        F.when(F.col("initial") == char, name) for char, name in _JSON_TYPES.items()
    ]
    return (
        fields.filter(F.col("backwards").isNull() | (F.col("place") == last_index))
        .withColumn("initial", first_char)
        .groupBy(
            "source_table",
            "field_name",
            F.coalesce(*type_cases, F.lit("number")).alias("json_type"),
            F.col("field_name").isin(declared_schema.names).alias("declared"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )

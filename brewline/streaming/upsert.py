"""Tables that upsert each micro-batch instead of appending it.

A batch rewrites only the affected date partitions and commits under its own change id, so
retrying it after a failure is idempotent.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from brewline.functions.clock import MINUTE
from brewline.functions.statistics import merge_summaries, stats_from_summary
from brewline.operators.windows import minute_summaries
from brewline.schemas import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TIME,
    WEB_ORDER_SCHEMA,
    build_schema,
)
from brewline.session import get_shuffle_partitions
from brewline.sinks import upkeep
from brewline.sinks.table import Table
from brewline.streaming.runner import StreamOutput, to_batches
from brewline.workspace import materialize, scratch_folder


class UpsertStatsTable:
    """Per-minute product statistics that include late orders, with no watermark cutoff."""

    _LAYOUT = build_schema(
        window_start=TIME,
        product=TEXT,
        orders=BIGINT,
        amounts=BIGINT,
        least=DecimalType(14, 2),
        greatest=DecimalType(14, 2),
        amount_sum=DecimalType(34, 2),
        square_sum=DecimalType(38, 4),
        revisions=BIGINT,
        window_date=DATE,
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, f"{folder}/minute_summaries", self._LAYOUT, ["window_date"]
        )
        self._checkpoint = f"{folder}/checkpoints/minute_summaries"

    def output(self, orders: DataFrame) -> StreamOutput:
        return to_batches(orders, self.merge, self._checkpoint)

    def merge(self, orders: DataFrame, change_id: str) -> None:
        if self.table.has_applied(change_id):
            return
        batch_summaries = minute_summaries(orders, "product").withColumns(
            {"revisions": F.lit(1), "window_date": F.to_date("window_start")}
        )
        affected_dates = orders.select(F.to_date("event_time").alias("window_date"))
        merged_df = (
            self.table.read_partitions_of(affected_dates)
            .unionByName(batch_summaries)
            .groupBy("window_date", "window_start", "product")
            .agg(*merge_summaries(), F.sum("revisions").alias("revisions"))
        )
        self.table.replace_partitions(merged_df, change_id)

    def read(self) -> DataFrame:
        """Return the statistics. ``revisions`` counts the batches that contributed to each row."""
        window_end = (F.col("window_start") + MINUTE).alias("window_end")
        return self.table.read().select(
            "window_start",
            window_end,
            "product",
            *stats_from_summary(),
            "orders",
            "revisions",
        )


class LatestOrdersTable:
    """Stores the latest version of each web order by arrival time, and how often it was received.

    An id stays in the date partition it was first written to. Retries and updates arrive soon
    after the original, so a batch rewrites only a few recent partitions, whereas bucketing by id
    would make every batch rewrite the whole table. Rows with a null id go to ``without_id``.

    The append-only ``index`` maps each id to its partition date and is hash-bucketed by id. A
    batch reads only the index buckets and order partitions that contain its ids.
    """

    # The version that sorts highest by these columns is current; the other fields break ties.
    _PRECEDENCE = ("last_arrived_at", "event_time", "coffee", "num_ordered")
    _LAYOUT = build_schema(
        WEB_ORDER_SCHEMA,
        first_arrived_at=TIME,
        last_arrived_at=TIME,
        times_received=BIGINT,
        filed_on=DATE,
    )
    _INDEX = build_schema(myuuid=TEXT, filed_on=DATE, id_bucket=INT)
    _MERGES_PER_COMPACTION = 32

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, f"{folder}/current_orders", self._LAYOUT, ["filed_on"]
        )
        self.index = Table(spark, f"{folder}/order_index", self._INDEX, ["id_bucket"])
        self._merges = 0
        self.without_id = Table(
            spark,
            f"{folder}/without_id",
            build_schema(WEB_ORDER_SCHEMA, arrived_at=TIME),
        )
        self._checkpoint = f"{folder}/checkpoints/current_orders"

    def output(self, orders: DataFrame) -> StreamOutput:
        return to_batches(orders, self.merge, self._checkpoint)

    def merge(self, orders: DataFrame, change_id: str) -> None:
        self.without_id.append(orders.filter(F.col("myuuid").isNull()), change_id)
        if self.table.has_applied(change_id):
            return
        versions = orders.filter("myuuid IS NOT NULL").selectExpr(
            *WEB_ORDER_SCHEMA.names,
            "arrived_at AS first_arrived_at",
            "arrived_at AS last_arrived_at",
            "1L AS times_received",
        )
        with scratch_folder(self.table.spark, "upsert") as scratch_dir:
            index_entries = materialize(self._located(versions), "ids", scratch_dir)
            self.index.append(index_entries.filter("is_new"), change_id)
            existing_df = self.table.read_partitions_of(index_entries)
            batch_keys = index_entries.select("myuuid")
            matched_df = existing_df.join(batch_keys, "myuuid", "left_semi")
            merged_df = self._collapse(
                matched_df.unionByName(versions, allowMissingColumns=True)
            )
            unchanged_df = existing_df.join(batch_keys, "myuuid", "left_anti")
            self.table.replace_partitions(
                unchanged_df.unionByName(merged_df), change_id
            )
        self._merges += 1
        if self._merges % self._MERGES_PER_COMPACTION == 0:
            upkeep.compact(self.index)

    def _located(self, versions: DataFrame) -> DataFrame:
        """Return each id in ``versions`` with its bucket and its existing or new partition date."""
        bucket = (
            F.pmod(F.xxhash64("myuuid"), F.lit(self._n_buckets))
            .cast("int")
            .alias("id_bucket")
        )
        index_df = self.index.read_partitions_of(versions.select(bucket)).drop(
            "id_bucket"
        )
        first_arrival_date = F.to_date(F.min("first_arrived_at")).alias("first_day")
        ids_df = versions.groupBy("myuuid").agg(first_arrival_date)
        return ids_df.join(index_df, "myuuid", "left").select(
            "myuuid",
            bucket,
            F.coalesce("filed_on", "first_day").alias("filed_on"),
            F.isnull("filed_on").alias("is_new"),
        )

    @cached_property
    def _n_buckets(self) -> int:
        """Bucket count, fixed at the number of shuffle partitions when the index is created."""
        fs = self.index.fs
        metadata_path = f"{self.index.path}/_buckets"
        if not fs.exists(metadata_path):
            fs.create_text(metadata_path, str(get_shuffle_partitions(self.index.spark)))
        return int(fs.read_text(metadata_path))

    def _collapse(self, versions: DataFrame) -> DataFrame:
        """Deduplicate to one row per id. Partial aggregation keeps the shuffle small for hot keys."""
        other_columns = [
            name
            for name in WEB_ORDER_SCHEMA.names
            if name not in ("myuuid", *self._PRECEDENCE)
        ]
        deduplicated_df = versions.groupBy("myuuid").agg(
            F.max(F.struct(*self._PRECEDENCE, *other_columns)).alias("current"),
            F.coalesce(F.max("filed_on"), F.to_date(F.min("first_arrived_at"))).alias(
                "filed_on"
            ),
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.sum("times_received").alias("times_received"),
        )
        return deduplicated_df.select("*", "current.*").drop("current")

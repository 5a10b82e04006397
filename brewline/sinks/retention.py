"""Retention: drop expired order partitions and their personal data, keeping sales aggregates."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.channels import SHOP, Channel
from brewline.functions.clock import partition_date
from brewline.operators.joins import join_null_safe
from brewline.schemas import DAY_PARTITION_COLUMNS
from brewline.sinks.table import Table
from brewline.sinks.upkeep import warn_about_orphaned_folders


class RetentionManager:
    """Expires day partitions of ``orders``, archiving totals to ``expired_sales`` in ``folder``.

    Aggregates are archived once per order file, before any file is deleted, so runs are idempotent
    and safe to interrupt. Late orders for an expired day are added to its aggregates on the next
    run. Stop the job that appends to the order table before running this.
    """

    def __init__(self, orders: Table, folder: str, channel: Channel = SHOP):
        self._orders, self._channel = orders, channel
        self.figures = Table(
            orders.spark, f"{folder}/expired_sales", self._per_file([]).schema
        )

    def expire(self, before: Column) -> None:
        """Drop partitions dated earlier than ``before``. Those without a valid date are kept."""
        self._orders.recover()
        self.figures.recover()
        expired = self._orders.partitions_of(
            self._orders.files().filter(partition_date() < before)
        )
        if expired:
            join_keys = [*DAY_PARTITION_COLUMNS, "file"]
            archived_files = self.figures.read().select(join_keys)
            self.figures.append(
                join_null_safe(
                    self._per_file(expired), archived_files, join_keys, "left_anti"
                )
            )
            self._orders.drop_partitions(expired)
        warn_about_orphaned_folders(self._orders)

    def report(self) -> DataFrame:
        """Return total sales (expired included) and remaining order counts per day and product."""
        retained = self._per_file(None).withColumn("remaining_orders", F.col("orders"))
        expired = self.figures.read().withColumn("remaining_orders", F.lit(0))
        status = (
            F.when(F.sum("remaining_orders") < F.sum("orders"), "expired")
            .when(partition_date().isNull(), "undated")
            .otherwise("kept")
        )
        metrics = ("orders", "cups", "revenue", "remaining_orders")
        grouped = retained.unionByName(expired).groupBy(
            *DAY_PARTITION_COLUMNS, self._channel.product
        )
        return grouped.agg(
            status.alias("status"), *(F.sum(name).alias(name) for name in metrics)
        )

    def _per_file(self, partitions: Collection[str] | None) -> DataFrame:
        orders = self._orders.read(partitions, file=F.col("_metadata.file_name"))
        return orders.groupBy(
            *DAY_PARTITION_COLUMNS, "file", self._channel.product
        ).agg(
            F.count("*").alias("orders"),
            F.sum(self._channel.quantity).alias("cups"),
            F.sum("total_amount").alias("revenue"),
        )

"""Incremental loading of a daily sales table from order partitions with success markers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions.paths import file_name
from brewline.operators.joins import join_null_safe
from brewline.schemas import BIGINT, DAY_PARTITION_COLUMNS, BOOLEAN, INT, build_schema
from brewline.sinks.table import Table
from brewline.workspace import materialize, scratch_folder


class SalesLoader:
    """Updates ``daily_sales`` in ``folder`` from the marked partitions of an order table.

    ``loads`` records the aggregates from every load, with a checksum of the partition's file names
    in ``content``. Orders arrive as new files, so changes are detected from a file listing without
    reading unmarked or unchanged partitions. Compacting a partition triggers one harmless reload.
    """

    def __init__(self, orders: Table, folder: str, product: str = "product"):
        self._orders, self._product = orders, product
        sales_schema = self._figures(orders.read([])).schema
        column_types = {field.name: field.dataType for field in sales_schema}
        self.sales = Table(
            orders.spark, f"{folder}/daily_sales", sales_schema, DAY_PARTITION_COLUMNS
        )
        loads_schema = build_schema(
            run_no=INT, **column_types, reloaded=BOOLEAN, content=BIGINT
        )
        self.loads = Table(orders.spark, f"{folder}/sales_loads", loads_schema)

    def load(self, run_no: int | None = None) -> None:
        """Load new or changed marked partitions. Runs are recorded last so failures are retried."""
        self.loads.recover()
        if run_no is None:
            run_no = self.loads.read().agg(F.zeroifnull(F.max("run_no")) + 1).first()[0]
        with scratch_folder(self.sales.spark, "sales-load") as scratch:
            pending = materialize(self._due(), "due", scratch)
            sales = self._figures(self._orders.read_partitions_of(pending))
            updates = materialize(
                join_null_safe(sales, pending, DAY_PARTITION_COLUMNS), "loaded", scratch
            )
            if not updates.isEmpty():
                self.sales.replace_partitions(updates)
                self.loads.append(updates.withColumn("run_no", F.lit(run_no)))

    def _due(self) -> DataFrame:
        """Return marked partitions that are new or whose files changed since their last load."""
        files = self._orders.files(self._orders.marked_folders())
        current_checksums = files.groupBy(*DAY_PARTITION_COLUMNS).agg(
            F.bit_xor(F.xxhash64(file_name())).alias("content")
        )
        loads_by_day = self.loads.read().groupBy(*DAY_PARTITION_COLUMNS)
        previous_checksums = loads_by_day.agg(
            F.max_by("content", "run_no").alias("last_content")
        )
        return (
            join_null_safe(
                current_checksums, previous_checksums, DAY_PARTITION_COLUMNS, "left"
            )
            .filter("NOT content <=> last_content")
            .select(
                *DAY_PARTITION_COLUMNS,
                "content",
                F.isnotnull("last_content").alias("reloaded"),
            )
        )

    def _figures(self, orders: DataFrame) -> DataFrame:
        return orders.groupBy(*DAY_PARTITION_COLUMNS, self._product).agg(
            F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")
        )

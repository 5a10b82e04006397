"""An order table whose success markers are based on arrival time instead of wall-clock time.

Replaying a week of orders in minutes therefore produces the same markers as the live job would.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewline.functions.identity import empty_as_null
from brewline.operators.joins import join_null_safe, lookup
from brewline.schemas import DAY_PARTITION_COLUMNS, TEXT, TIME, build_schema
from brewline.sinks.markers import MARKER_DELAY, mark_partitions, list_marked_partitions
from brewline.sinks.table import Table
from brewline.streaming.runner import StreamOutput, to_batches

_ARRIVALS_SCHEMA = build_schema(
    **dict.fromkeys(DAY_PARTITION_COLUMNS, TEXT), first_arrival=TIME, last_arrival=TIME
)


class ArrivalMarkedTable:
    """Manages the ``orders`` table in ``folder``. ``schema`` must include ``arrived_at``.

    An auxiliary table tracks the first and last arrival time per micro-batch and partition, so
    finding the partitions due for a marker never scans the order table.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        folder: str,
        delay: timedelta = MARKER_DELAY,
    ):
        self.orders = Table(spark, f"{folder}/orders", schema, DAY_PARTITION_COLUMNS)
        self._arrivals = Table(spark, f"{folder}/arrivals", _ARRIVALS_SCHEMA)
        self._checkpoint = f"{folder}/checkpoints/orders"
        self._delay = delay

    def output(self, orders: DataFrame) -> StreamOutput:
        return to_batches(orders, self.store, self._checkpoint)

    def store(self, orders: DataFrame, change_id: str) -> None:
        self.orders.append(orders, change_id)
        arrival_ranges = orders.groupBy(
            [empty_as_null(name).alias(name) for name in DAY_PARTITION_COLUMNS]
        ).agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        self._arrivals.append(arrival_ranges, change_id)
        self.mark_due(self._arrivals.read().agg(F.max("last_arrival")).scalar())

    def mark_due(self, as_of: Column) -> None:
        """Mark partitions whose first arrival plus the marker delay is at or before ``as_of``."""
        mark_partitions(self.orders, self._schedule().filter(F.col("due_at") <= as_of))

    def report(self) -> DataFrame:
        """Return each partition's due time, marker status, and total and after-due order counts."""
        partition_columns = list(DAY_PARTITION_COLUMNS)
        orders_with_schedule = lookup(
            self.orders.read(), self._schedule(), *partition_columns
        )
        counts = orders_with_schedule.groupBy(
            *partition_columns, "created_at", "due_at"
        ).agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("arrived_at") > F.col("due_at")).alias("orders_after_due"),
        )
        marked_partitions = list_marked_partitions(self.orders).withColumn(
            "has_marker", F.lit(True)
        )
        return (
            join_null_safe(counts, marked_partitions, partition_columns, "left")
            .fillna({"has_marker": False})
            .select(
                *partition_columns,
                "created_at",
                "due_at",
                "has_marker",
                "orders",
                "orders_after_due",
            )
        )

    def _schedule(self) -> DataFrame:
        created_at = F.min("first_arrival")
        return (
            self._arrivals.read()
            .groupBy(*DAY_PARTITION_COLUMNS)
            .agg(
                created_at.alias("created_at"),
                (created_at + self._delay).alias("due_at"),
            )
        )

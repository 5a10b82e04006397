"""Writing, reading and maintaining the stored order tables."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions.clock import HOUR, at, partition_date
from brewline.functions.pricing import web_total
from brewline.operators import file_listing
from brewline.operators.enrich import enrich_web_orders, mask_channels, unify_channels
from brewline.operators.joins import join_null_safe
from brewline.schemas import (
    DAY_PARTITION_COLUMNS,
    ENRICHED_WEB_ORDER_SCHEMA,
    SHOP_ORDER_SCHEMA,
)
from brewline.sinks import upkeep
from brewline.sinks.retention import RetentionManager
from brewline.sinks.sales_loader import SalesLoader
from brewline.sinks.table import Table
from brewline.sources.replay import Replay
from brewline.sources.tables import read_table, stream_table
from brewline.streaming.marked_table import ArrivalMarkedTable
from brewline.streaming.upsert import LatestOrdersTable
from brewline.workspace import materialize, new_scratch_folder, scratch_folder

BACKLOG_START = datetime(2025, 1, 1, 0, 0, 30)
YEAR_BOUNDARY_RANGE = (date(2024, 12, 28), date(2025, 1, 3))
LOADER_RUN_TIMES = (
    datetime(2024, 12, 23, 8, 0, 30),
    BACKLOG_START,
    datetime(2025, 1, 6),
)
# For demos only. Any published dataset must use its own secret.
DEMO_SECRET = "demo-secret"


def backfill_enriched_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the enriched web order table from stored web orders in one batch.

    Uses the same schema, prices and day partitions as the streaming job, so historical and live
    data are consistent.
    """
    orders = enrich_web_orders(read_table(spark, data_dir, "web_orders"))
    return _write_table(
        orders.select(ENRICHED_WEB_ORDER_SCHEMA.names), output, "orders"
    ).read()


def read_orders_by_date(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_range: tuple[date, date] = YEAR_BOUNDARY_RANGE,
) -> DataFrame:
    """Return daily product totals for a range of received dates, using partition pruning.

    Partition values are unpadded strings, so string comparison is incorrect across months and
    years. They are parsed as dates instead, and partitions without a valid date are excluded.
    """
    orders = read_table(spark, data_dir, "shop_orders").select(SHOP_ORDER_SCHEMA.names)
    return (
        _write_table(orders, output, "orders")
        .read()
        .filter(partition_date().between(*date_range))
        .groupBy(*DAY_PARTITION_COLUMNS, "product")
        .agg(
            F.count("*").alias("orders"),
            F.sum("number").alias("cups"),
            F.sum("total_amount").alias("revenue"),
        )
        .withColumn("received_date", partition_date())
        .select(
            *DAY_PARTITION_COLUMNS,
            "received_date",
            "product",
            "orders",
            "cups",
            "revenue",
        )
    )


def stream_partition_markers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each order partition's success marker and the orders that arrived after it was due.

    Marker timing is based on arrival time, so a replay produces the same markers as the live job:
    one per partition, an hour after its first order.
    """
    orders = stream_table(spark, data_dir, "shop_orders", portioned=True)
    table = ArrivalMarkedTable(
        spark, orders.schema, output or new_scratch_folder(spark, "markers")
    )
    table.output(orders).catch_up()
    return table.report()


def load_marked_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load daily sales based on success markers and return the load history.

    Orders are appended between the ``LOADER_RUN_TIMES``. A final run follows an hour after the last
    scheduled run or the last arrival, whichever is later. Each run loads the marked partitions that
    are new or have received orders since their last load.
    """
    output = output or new_scratch_folder(spark, "sales-loads")
    orders = read_table(spark, data_dir, "shop_orders")
    table = ArrivalMarkedTable(spark, orders.schema, output)
    loader = SalesLoader(table.orders, output)
    run_times = [at(timestamp) for timestamp in LOADER_RUN_TIMES]
    run_times.append(F.greatest(run_times[-1], _get_last_arrival_time(orders)) + HOUR)
    for run_no, run_time in enumerate(run_times, start=1):
        table.store(
            orders.filter(F.col("arrived_at") < run_time), f"before-run-{run_no}"
        )
        table.mark_due(run_time)
        loader.load(run_no)
        orders = orders.filter(F.col("arrived_at") >= run_time)
    return loader.loads.read().drop("content")


def expire_order_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retention_days: int = 10,
) -> DataFrame:
    """Drop order partitions past the retention period and report sales per day and product.

    Retention is measured from the date of the last arrival. Expired days are kept only as
    aggregates without personal or card data; ``remaining_orders`` counts the orders still stored.
    """
    output = output or new_scratch_folder(spark, "retention")
    orders = read_table(spark, data_dir, "shop_orders")
    table = Table(spark, f"{output}/orders", SHOP_ORDER_SCHEMA, DAY_PARTITION_COLUMNS)
    table.append(orders, "first-load")
    retention = RetentionManager(table, output)
    retention.expire(
        before=F.date_sub(F.to_date(_get_last_arrival_time(orders)), retention_days)
    )
    return retention.report()


def partition_markers_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sink partitions are due a success marker or have changed since being marked.

    Uses only a file listing, so it works for partitions no longer managed by a running job.
    """
    return file_listing.marker_status(read_table(spark, data_dir, "sink_files"))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the small files in each sink partition into compaction batches.

    Committing every minute produces many small files. Files under 32 MiB are sorted by write time
    and grouped into batches of about 128 MiB, each to be rewritten as one file.
    """
    return file_listing.plan_compaction_batches(
        read_table(spark, data_dir, "sink_files")
    )


def compact_order_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load an order table in daily batches, compact it, and report file counts per partition.

    Order counts, distinct ids and revenue are computed from the compacted files, to show that only
    the number of files has changed.
    """
    path = f"{output or new_scratch_folder(spark, 'compaction')}/orders"
    table = Table(spark, path, SHOP_ORDER_SCHEMA, DAY_PARTITION_COLUMNS)
    with scratch_folder(spark, "daily-loads") as scratch:
        replay = Replay.by_arrival_date(
            read_table(spark, data_dir, "shop_orders"), scratch
        )
        table.append_all(
            {f"day-{day}": orders for day, orders in replay.batches().items()}
        )

    files_before = materialize(
        _count_partition_files(table, "files_before"), "file-counts"
    )
    upkeep.compact(table)
    totals = (
        table.read()
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("uuid").alias("distinct_ids"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    file_counts = join_null_safe(
        files_before,
        _count_partition_files(table, "files_after"),
        DAY_PARTITION_COLUMNS,
    )
    return join_null_safe(totals, file_counts, DAY_PARTITION_COLUMNS)


def rebuild_late_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backlog_from: datetime = BACKLOG_START,
) -> DataFrame:
    """Merge an outage backlog into the web order table and report each partition before and after.

    Only the day partitions affected by the backlog are rewritten, combining their existing and new
    orders. All other files are left unchanged.
    """
    orders = enrich_web_orders(read_table(spark, data_dir, "web_orders"))
    is_backlog = F.col("arrived_at") >= at(backlog_from)
    path = f"{output or new_scratch_folder(spark, 'rebuild')}/orders"
    table = Table(spark, path, ENRICHED_WEB_ORDER_SCHEMA, DAY_PARTITION_COLUMNS)
    cutoff_label = f"{backlog_from:%Y%m%d-%H%M%S}"
    table.append(orders.filter(~is_backlog), f"until-{cutoff_label}")
    upkeep.merge_backlog(table, orders.filter(is_backlog), f"backlog-{cutoff_label}")

    input_summary = orders.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count_if(~is_backlog).alias("orders_before"),
        F.bool_or(is_backlog).alias("rewritten"),
    )
    merged_summary = (
        table.read()
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("orders_after"),
            F.sum("total_amount").alias("revenue_after"),
        )
    )
    return join_null_safe(
        merged_summary, input_summary, DAY_PARTITION_COLUMNS, "left"
    ).select(
        *DAY_PARTITION_COLUMNS,
        "orders_before",
        "orders_after",
        "rewritten",
        "revenue_after",
    )


def upsert_orders_by_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert web orders by id over three batches, deduplicating retries and applying amendments.

    The latest version by arrival time is kept, regardless of batch boundaries. Orders without an id
    cannot be merged and are written to a separate table.
    """
    output = output or new_scratch_folder(spark, "current-orders")
    replay = Replay.in_equal_spans(
        read_table(spark, data_dir, "web_orders"), 3, f"{output}/replay"
    )
    latest_orders = LatestOrdersTable(spark, output)
    replay.play(latest_orders.output(replay.stream()).start)
    return latest_orders.table.read().select(
        "myuuid",
        "event_time",
        "coffee",
        "num_ordered",
        web_total().alias("total_amount"),
        "first_arrived_at",
        "last_arrived_at",
        "times_received",
    )


def unify_order_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write shop and web orders to one table with a common schema, partitioned by event date.

    The shop job partitions by received date and the web job by event date, so their own tables
    cannot be compared day by day.
    """
    unified = unify_channels(*_read_order_tables(spark, data_dir))
    return _write_table(unified, output, "all_orders", ("event_date",)).read()


def mask_payment_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Write a copy of all orders for analysts, with personal and card data masked.

    Accounts are tokenized so they can still be counted and joined, and card numbers keep their last
    four digits. Anyone who knows ``secret`` can test a guessed account against a token.
    """
    masked = mask_channels(*_read_order_tables(spark, data_dir, spread=True), secret)
    path = f"{output or new_scratch_folder(spark, 'masking')}/masked_orders"
    table = Table(spark, path, masked.schema, ["channel"], cluster_writes=False)
    table.overwrite(masked)
    return table.read()


def erase_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply personal data erasure requests to the stored web orders and return the result.

    Customers are matched by email, ignoring ASCII case and surrounding spaces. Their orders are
    retained so sales totals do not change, but the erased values are removed from every table file.
    """
    orders = read_table(spark, data_dir, "web_orders").withColumns(
        {"erased": F.lit(False), "event_date": F.to_date("event_time")}
    )
    path = f"{output or new_scratch_folder(spark, 'erasure')}/orders"
    table = Table(spark, path, orders.schema, ["event_date"])
    table.append(orders, "first-load")
    upkeep.erase_customers(table, read_table(spark, data_dir, "erasure_requests"))
    return table.read().select(
        "myuuid",
        "event_time",
        "name",
        "email",
        "account",
        "ccnum",
        "country",
        "coffee",
        "num_ordered",
        "erased",
    )


def _write_table(
    df: DataFrame,
    output: str | None,
    name: str,
    partition_by: tuple[str, ...] = DAY_PARTITION_COLUMNS,
) -> Table:
    spark = df.sparkSession
    table = Table(
        spark,
        f"{output or new_scratch_folder(spark, name)}/{name}",
        df.schema,
        partition_by,
    )
    table.overwrite(df)
    return table


def _get_last_arrival_time(orders: DataFrame) -> Column:
    (micros,) = orders.agg(F.unix_micros(F.max("arrived_at"))).first()
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _read_order_tables(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> list[DataFrame]:
    table_names = ("shop_orders", "web_orders")
    return [read_table(spark, data_dir, name, spread=spread) for name in table_names]


def _count_partition_files(table: Table, alias: str) -> DataFrame:
    return upkeep.get_partition_sizes(table).select(
        *table.partition_by, F.col("files").alias(alias)
    )

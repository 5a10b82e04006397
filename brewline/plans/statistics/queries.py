"""Windowed statistics of order totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.channels import SHOP, SHOP_WITH_CENTS, WEB
from brewline.functions.clock import MINUTE
from brewline.functions.pricing import web_total
from brewline.functions.statistics import total_stats
from brewline.operators.decode import filter_valid_messages
from brewline.operators.enrich import cap_event_time
from brewline.operators.windows import (
    compute_minute_stats,
    minute_summaries,
    aggregate_by_window,
    roll_up_stats,
    with_watermark,
)
from brewline.sources.logs import read_log, stream_log
from brewline.sources.replay import Replay
from brewline.sources.tables import read_table, stream_table
from brewline.streaming.aggregations import (
    compute_hourly_total_quantiles,
    compute_cross_channel_stats,
    deduplicate_retries,
)
from brewline.streaming.order_job import stats_table
from brewline.streaming.runner import (
    StateProfile,
    drain_to_files,
    read_committed_files,
    to_files,
)
from brewline.streaming.upsert import UpsertStatsTable
from brewline.workspace import new_scratch_folder

_SHOP_COLUMNS = ("event_time", "product", "total_amount")
_WEB_COLUMNS = ("event_time", "coffee", "num_ordered")


def backfill_stats_by_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the shop statistics table in one batch, including late orders and open windows.

    Use this to seed or repair a table. Writes one row per product and minute. Rerunning overwrites
    the whole table, including rows for products that are no longer in the input.
    """
    return _backfill_stats(
        read_table(spark, data_dir, "shop_orders"), "product", output
    )


def backfill_stats_by_coffee(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Price the web orders and rebuild the web statistics table in one batch.

    Arrival time is ignored, so no orders are dropped as late. Rerunning overwrites the whole table,
    including rows for coffees that are no longer in the input.
    """
    return _backfill_stats(
        _with_total_amount(read_table(spark, data_dir, "web_orders")), "coffee", output
    )


def rollup_stats_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up web statistics by hour and day, per coffee and overall.

    Standard deviations cannot be averaged, so each period's value is computed from exact
    per-minute sums.
    """
    summaries = minute_summaries(
        _with_total_amount(read_table(spark, data_dir, "web_orders")), "coffee"
    )
    return roll_up_stats(summaries, "coffee", "all_coffees")


def stream_stats_late_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream per-minute coffee statistics from daily batches, dropping late orders.

    The table is append-only: each window is written once and never updated. The trade-off is that
    orders arriving after the watermark has closed their window are excluded.
    """
    return _run_daily_append_stats(read_table(spark, data_dir, "web_orders"), output)


def stream_stats_capped_clock(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream coffee statistics from daily batches, capping event time at arrival time.

    Like ``stream_stats_late_drop``, but a future-dated order is counted in its arrival minute, so
    producer clock skew cannot advance the watermark and close windows early.
    """
    return _run_daily_append_stats(
        cap_event_time(read_table(spark, data_dir, "web_orders")), output
    )


def stream_stats_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream product statistics from daily batches, upserting rows as late orders arrive.

    Unlike ``stream_stats_late_drop``, no orders are dropped, but existing rows may change.
    ``revisions`` is the number of batches that contributed to a row.
    """
    output = output or new_scratch_folder(spark, "revised-stats")
    orders = read_table(spark, data_dir, "shop_orders").select(
        *_SHOP_COLUMNS, "arrived_at"
    )
    replay = Replay.by_arrival_date(orders, f"{output}/replay")
    stats = UpsertStatsTable(spark, output)
    replay.play(stats.output(replay.stream()).start)
    return stats.read()


def stream_stats_deduplicated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream per-minute coffee statistics after deduplicating producer retries.

    The deduplication key is order id, event time, coffee and quantity, so an amended quantity
    counts as a separate order. Orders without an id are never deduplicated.
    """
    orders = stream_table(spark, data_dir, "web_orders").select("myuuid", *_WEB_COLUMNS)
    deduplicated = deduplicate_retries(
        with_watermark(orders), "myuuid", "coffee", "num_ordered"
    )
    stats = aggregate_by_window(
        _with_total_amount(deduplicated), "coffee", *_stats_and_count_columns()
    )
    return drain_to_files(
        stats,
        output or new_scratch_folder(spark, "deduplicated"),
        StateProfile.PER_ORDER,
    )


def stream_stats_both_channels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream combined per-minute statistics for shop and web, with order counts per channel.

    A window closes only when both channels' watermarks have passed it, so a faster channel cannot
    cause the other's orders to be dropped as late.
    """
    streams = {}
    for name, channel, log_name in (
        ("shop", SHOP, "topic_messages"),
        ("web", WEB, "web_records"),
    ):
        decoded = channel.decode(
            stream_log(spark, data_dir, log_name), text_fields=(channel.product,)
        )
        streams[name] = filter_valid_messages(decoded).withColumnRenamed(
            channel.product, "product"
        )
    stats = compute_cross_channel_stats(streams)
    return drain_to_files(
        stats,
        output or new_scratch_folder(spark, "both-channels"),
        StateProfile.PER_WINDOW,
    )


def stream_sliding_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream product statistics over five-minute windows that slide every minute.

    One-minute windows are too noisy for a live view. Each order falls in five overlapping windows,
    and each window is emitted once it closes.
    """
    orders = with_watermark(
        stream_table(spark, data_dir, "shop_orders").select(*_SHOP_COLUMNS)
    )
    stats = aggregate_by_window(
        orders, "product", *_stats_and_count_columns(), size=5 * MINUTE, slide=MINUTE
    )
    return drain_to_files(
        stats, output or new_scratch_folder(spark, "sliding"), StateProfile.PER_WINDOW
    )


def stream_approx_total_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream approximate p50, p90 and p99 of shop totals per product and closed hourly window.

    Percentiles are robust to outliers that distort the mean and standard deviation. Each result is
    an observed total with a relative rank error of at most 0.001.
    """
    orders = stream_table(spark, data_dir, "shop_orders").select(*_SHOP_COLUMNS)
    quantiles = compute_hourly_total_quantiles(orders)
    return drain_to_files(
        quantiles,
        output or new_scratch_folder(spark, "quantiles"),
        StateProfile.PER_WINDOW,
    )


def stats_with_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute statistics of shop totals with cents, plus the sum of truncated totals.

    The shop table stores totals as integers. This shows the truncation loss per product and minute,
    to help decide whether to enable ``--keep-cents``.
    """
    messages = read_log(spark, data_dir, "topic_messages")
    orders = filter_valid_messages(
        SHOP_WITH_CENTS.decode(messages, text_fields=("product",))
    )
    truncated_total = F.col("total_amount").cast("bigint")
    return aggregate_by_window(
        orders,
        "product",
        *total_stats(),
        F.sum(truncated_total).alias("sum_whole_amount"),
        F.count_if(truncated_total != F.col("total_amount")).alias("orders_with_cents"),
    )


def _backfill_stats(
    orders: DataFrame, product_column: str, output: str | None
) -> DataFrame:
    spark = orders.sparkSession
    table = stats_table(
        spark, output or new_scratch_folder(spark, "backfill"), product_column
    )
    table.overwrite(compute_minute_stats(orders, product_column))
    return table.read()


def _run_daily_append_stats(web_orders: DataFrame, output: str | None) -> DataFrame:
    output = output or new_scratch_folder(web_orders.sparkSession, "closed-minutes")
    orders = web_orders.select(*_WEB_COLUMNS, "arrived_at")
    replay = Replay.by_arrival_date(orders, f"{output}/replay")
    stats = aggregate_by_window(
        with_watermark(_with_total_amount(replay.stream())),
        "coffee",
        *_stats_and_count_columns(),
    )
    replay.play(to_files(stats, output, StateProfile.PER_WINDOW).start)
    return read_committed_files(stats, output)


def _with_total_amount(web_orders: DataFrame) -> DataFrame:
    return web_orders.withColumn("total_amount", web_total())


def _stats_and_count_columns() -> list[Column]:
    return [*total_stats(), F.count("*").alias("orders")]

"""Backfill late and repaired orders into the closed windows of a stopped job's statistics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.functions.clock import at, minute_end, minute_start
from brewline.operators.windows import compute_minute_stats
from brewline.schemas import TIME, build_schema
from brewline.sinks.table import Table
from brewline.streaming.archive import OrderArchive
from brewline.streaming.order_job import stats_checkpoint_path
from brewline.streaming.runner import read_checkpoint_watermark
from brewline.workspace import materialize, scratch_folder

_RECOUNTS_SCHEMA = build_schema(newest_file=TIME, closed_until=TIME)
# Maximum number of date ranges in a scan predicate.
_MAX_DAY_RANGES = 32


def recount_minutes(
    archive: OrderArchive, stats_table: Table, new_orders: DataFrame
) -> None:
    """Recompute the one-minute windows affected by ``new_orders`` from the order table.

    Windows that the watermark has not closed are left to the streaming job. The scan prunes row
    groups from other days, and the rows of all other windows are unchanged.
    """
    stats_table.recover()
    closed_window_orders = new_orders.filter(
        minute_end() <= _get_stats_watermark(archive)
    )
    with scratch_folder(stats_table.spark, "recount") as scratch_dir:
        windows = closed_window_orders.select(
            minute_start().alias("window_start")
        ).distinct()
        windows = materialize(windows, "minutes", scratch_dir)
        days = windows.select(F.to_date("window_start")).distinct().collect()
        candidate_orders = archive.orders.read().filter(
            _day_range_filter(sorted(day for (day,) in days))
        )
        orders = candidate_orders.join(
            windows, minute_start() == F.col("window_start"), "left_semi"
        )
        recomputed_stats = materialize(
            compute_minute_stats(orders, archive.channel.product), "fresh", scratch_dir
        )
        unchanged_stats = stats_table.read_partitions_of(recomputed_stats).join(
            windows, "window_start", "left_anti"
        )
        stats_table.replace_partitions(unchanged_stats.unionByName(recomputed_stats))


def recount_new_orders(archive: OrderArchive, stats_table: Table) -> None:
    """Recompute the windows that have received new orders or closed since the last recount."""
    archive.orders.recover()
    recounts = Table(
        stats_table.spark,
        f"{archive.folder}/recounts",
        _RECOUNTS_SCHEMA,
        cluster_writes=False,
    )
    last_recount = (
        recounts.read()
        .agg(*(F.max(name).cast("string") for name in _RECOUNTS_SCHEMA.names))
        .first()
    )
    last_modified_at, closed_until = (
        F.lit(timestamp or "0001-01-01").cast(TIME) for timestamp in last_recount
    )
    orders = archive.orders.read(written_at=F.col("_metadata.file_modification_time"))
    newly_written = orders.filter(F.col("written_at") > last_modified_at)
    newly_closed = orders.filter(F.col("event_time") >= minute_start(closed_until))
    recount_minutes(archive, stats_table, newly_written.union(newly_closed))
    high_water_mark = archive.orders.files().agg(
        F.max("modified_at").alias("newest_file")
    )
    recounts.append(
        high_water_mark.withColumn("closed_until", _get_stats_watermark(archive))
    )


def _get_stats_watermark(archive: OrderArchive) -> Column:
    return at(
        read_checkpoint_watermark(
            archive.orders.spark, stats_checkpoint_path(archive.folder)
        )
    )


def _day_range_filter(days: list[date]) -> Column:
    """Build a predicate of event_time ranges that cover the sorted ``days`` and skip the largest gaps."""
    indices_by_gap = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    split_indices = sorted(indices_by_gap[: _MAX_DAY_RANGES - 1])
    predicate = F.lit(False)
    event_time = F.col("event_time")
    for start, stop in (
        zip([0, *split_indices], [*split_indices, len(days)]) if days else ()
    ):
        first_day, last_day = (
            F.lit(days[i].isoformat()).cast(TIME) for i in (start, stop - 1)
        )
        predicate |= (event_time >= first_day) & (
            event_time < last_day + timedelta(days=1)
        )
    return predicate

"""Queries that run the streaming jobs against stored logs."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.channels import SHOP, WEB, Channel
from brewline.functions.clock import HOUR
from brewline.operators.joins import join_null_safe
from brewline.schemas import DAY_PARTITION_COLUMNS, build_window_stats_schema
from brewline.sinks.markers import list_marked_partitions
from brewline.sinks.table import Table
from brewline.sources.logs import read_log, stream_log, with_topic_position
from brewline.sources.replay import Replay
from brewline.sources.tables import read_table, stream_table
from brewline.streaming.archive import OrderArchive
from brewline.streaming.drill import crash_during_next_write
from brewline.streaming.order_job import (
    JobSettings,
    OrderJob,
    MessageSource,
    resolve_deployment_folder,
)
from brewline.streaming.recount import recount_minutes
from brewline.streaming.runner import AVAILABLE_NOW_TRIGGER
from brewline.streaming.sql_file import add_statements
from brewline.streaming.sql_job import SqlJob
from brewline.streaming.takeover import ConsumerGroupTakeover, get_committed_offsets
from brewline.workspace import new_scratch_folder

JOINED_AT = datetime(2024, 12, 23, 8, 0, 30)
STOPPED_AT = datetime(2025, 1, 1, 0, 0, 30)
REDEPLOY_DOWNTIME = timedelta(minutes=2)

SHOP_STATEMENTS_PATH = Path(__file__).with_name("shop_job_statements.sql")

HOURLY_PRODUCT_STATS_SQL = """
    INSERT INTO hourly_stats
    SELECT window_start, window_end, named,
           min(total_amount), max(total_amount), sum(total_amount),
           if(min(total_amount) = max(total_amount), 0, stddev_pop(total_amount))
    FROM (SELECT *, nullif(product, '') AS named FROM shop_order_hours)
    GROUP BY window_start, window_end, window_time, named
"""


def topic_order_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the shop job from the topic's earliest offsets and return minute statistics by product.

    Writes the order, quarantine and statistics tables. Returns one row per product and closed
    minute window, with ``stored_orders`` from the order table so that the two tables can be
    reconciled.
    """
    source = partial(stream_log, spark, data_dir, "topic_messages")
    return _run_job(
        source, SHOP, output or new_scratch_folder(spark, "job")
    ).stats_with_stored_orders()


def shard_order_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined_at: datetime = JOINED_AT,
) -> DataFrame:
    """Run the shop job on the sharded stream, starting from the latest position.

    As on a live stream, records that arrived before ``joined_at`` are skipped. The output tables
    and result are as described in ``topic_order_job``.
    """
    source = partial(stream_log, spark, data_dir, "shard_records", joined_at)
    return _run_job(
        source, SHOP, output or new_scratch_folder(spark, "job")
    ).stats_with_stored_orders()


def web_order_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined_at: datetime = JOINED_AT,
) -> DataFrame:
    """Run the web job from its stream's latest position and return minute statistics by coffee.

    Web orders have no price, so both tables look it up in the menu. Records that arrived before
    ``joined_at`` are skipped. Returns one row per coffee and closed minute window, with
    ``stored_orders`` from the order table.
    """
    source = partial(stream_log, spark, data_dir, "web_records", joined_at)
    return _run_job(
        source, WEB, output or new_scratch_folder(spark, "job")
    ).stats_with_stored_orders()


def topic_order_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every valid topic message in the shop order table, using the declared types.

    The table records what was sent, so retries, late orders and the producer's own date parts are
    preserved. All other messages are quarantined.
    """
    return _run_archive(
        partial(stream_log, spark, data_dir, "topic_messages"), SHOP, output
    )


def shard_order_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined_at: datetime = JOINED_AT,
) -> DataFrame:
    """Archive shop orders from the sharded stream, starting at ``joined_at``.

    The input is heavily skewed toward one shard, but parsing and writing are still distributed
    across the cluster.
    """
    source = partial(stream_log, spark, data_dir, "shard_records", joined_at)
    return _run_archive(source, SHOP, output)


def web_order_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every valid web record in the order table, enriched with price and date columns.

    Orders are partitioned by the date of event_time; the hour is a regular column. Retries and
    late orders are preserved, and malformed records are quarantined.
    """
    return _run_archive(
        partial(stream_log, spark, data_dir, "web_records"), WEB, output
    )


def topic_job_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stopped_at: datetime = STOPPED_AT,
) -> DataFrame:
    """Stop the shop job mid-window and resume it from its checkpoint.

    Shows that restarts are safe: windows that were open at shutdown continue aggregating. Orders
    for closed windows are stored but not aggregated, as ``stored_orders`` shows.
    """
    output = output or new_scratch_folder(spark, "restarted-job")
    messages = read_log(spark, data_dir, "topic_messages")
    replay = Replay.split_at(messages, stopped_at, f"{output}/replay")
    for batch_id in (0, 1):
        replay.deliver_through(batch_id)
        job = OrderJob(replay.stream(), SHOP, output)
        job.run(until_caught_up=True)
    return job.stats_with_stored_orders()


def recount_job_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute the shop job's statistics after replaying repaired messages into its order table.

    The job never rewrites a closed window, so without this backfill the two tables would stay
    inconsistent. Only closed windows that contain a repaired order are recomputed.
    """
    source = partial(stream_log, spark, data_dir, "topic_messages")
    job = _run_job(source, SHOP, output or new_scratch_folder(spark, "recounted-job"))
    job.archive.replay_repairable()
    recount_minutes(job.archive, job.stats, job.archive.repaired.read())
    return job.stats_with_stored_orders()


def web_archive_crash_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crash the web archive job mid-write, restart it, and return the order table's hourly totals.

    The log is replayed in three batches. The first attempt fails with half of its files in place;
    the restarted job must produce the same table as an uninterrupted run.
    """
    output = output or new_scratch_folder(spark, "crash-drill")
    replay = Replay.in_equal_spans(
        read_log(spark, data_dir, "web_records"), 3, f"{output}/replay"
    )
    archive = OrderArchive(spark, WEB, output)
    replay.deliver_through(0)
    crash_during_next_write(archive, replay.stream())
    restarted = archive.output(replay.stream())
    replay.play(restarted.start)
    return (
        archive.orders.read()
        .groupBy(*DAY_PARTITION_COLUMNS, "r_hour")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("myuuid").alias("distinct_ids"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def web_job_stateless_redeploy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stopped_at: datetime = STOPPED_AT,
    downtime: timedelta = REDEPLOY_DOWNTIME,
) -> DataFrame:
    """Run the web job, redeploy it without its state, and return the statistics of both runs.

    Records that arrive during the downtime are lost, as are windows still open at shutdown.
    """
    output = output or new_scratch_folder(spark, "redeployed-job")
    web_source = partial(stream_log, spark, data_dir, "web_records")
    sources = partial(web_source, stopped_at=stopped_at), partial(
        web_source, joined_at=stopped_at + downtime
    )
    run_stats = []
    for run_no, source in enumerate(sources, start=1):
        job = _run_job(
            source, WEB, resolve_deployment_folder(spark, output, fresh_start=True)
        )
        run_stats.append(job.stats.read().select(F.lit(run_no).alias("run_no"), "*"))
    return DataFrame.unionByName(*run_stats)


def resume_from_group_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group_id: str = "source-group",
) -> DataFrame:
    """Archive the orders that a stopped consumer group had not consumed, with their offsets.

    Each partition resumes from the group's latest commit, even if that was a rewind, or from its
    earliest offset if there is none. Progress is recorded in ``next_offsets``.
    """
    takeover = ConsumerGroupTakeover(
        spark, SHOP, output or new_scratch_folder(spark, "takeover")
    )
    starting_offsets = get_committed_offsets(
        read_table(spark, data_dir, "group_offsets"), group_id
    )
    source = partial(stream_log, spark, data_dir, "topic_messages", portioned=True)
    takeover.output(source, starting_offsets).catch_up()
    return with_topic_position(takeover.archive.orders.read()).select(
        "topic_partition",
        "msg_offset",
        "uuid",
        "event_time",
        "product",
        "number",
        "total_amount",
    )


def sql_on_named_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    statement: str = HOURLY_PRODUCT_STATS_SQL,
) -> DataFrame:
    """Populate the ``hourly_stats`` sink from the ``shop_order_stream`` source using SQL.

    ``statement`` is user-supplied. Its columns map to the sink by position, and a schema mismatch
    is rejected before the job starts. The default aggregates closed hourly windows per product.
    The source is also registered as ``shop_order_hours``, which adds hourly window bounds.
    """
    job = SqlJob(spark, output or new_scratch_folder(spark, "sql-job"))
    orders = stream_table(spark, data_dir, "shop_orders")
    job.declare_source("shop_order_stream", orders)
    job.declare_source("shop_order_hours", orders, window=HOUR)
    schema = build_window_stats_schema("product")
    sink = job.declare_sink("hourly_stats", schema, ["product"], marker_delay=HOUR)
    job.add_insert(statement)
    job.run(AVAILABLE_NOW_TRIGGER)
    return sink.read()


def sql_file_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql_path: Path = SHOP_STATEMENTS_PATH,
    stopped_at: datetime = STOPPED_AT,
) -> DataFrame:
    """Run a shop job defined in a SQL file and report its partitions and success markers.

    The file declares the ``orders`` and ``stats`` sinks and populates them from the topic. The
    topic is replayed in two batches, each using its last arrival time as the write time, so the
    markers match those of a live job.
    """
    output = output or new_scratch_folder(spark, "sql-file-job")
    messages = read_log(spark, data_dir, "topic_messages")
    replay = Replay.split_at(messages, stopped_at, f"{output}/replay")
    job = SqlJob(spark, output, replay=True)
    script = sql_path.read_text(encoding="utf-8")
    add_statements(job, script, job.orders_in(replay.stream(), SHOP))
    for batch_id, batch in replay.batches().items():
        (last_arrival,) = batch.agg(F.max("arrived_at").cast("double")).first()
        replay.deliver_through(batch_id)
        job.run(AVAILABLE_NOW_TRIGGER, now=last_arrival)
    orders = _build_partition_report("orders", job.sinks["orders"], "total_amount")
    stats = _build_partition_report("stats", job.sinks["stats"], "sum_total_amount")
    return orders.unionByName(stats, allowMissingColumns=True).select(
        "sink_name",
        *DAY_PARTITION_COLUMNS,
        "product",
        "stored_rows",
        "revenue",
        "has_marker",
    )


def stream_job_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the shop job's progress metrics after each daily batch of topic messages.

    Each message falls into exactly one category: malformed, missing a timestamp, late or counted.
    This accounts for any difference between the input and the statistics.
    """
    output = output or new_scratch_folder(spark, "progress")
    replay = Replay.by_arrival_date(
        read_log(spark, data_dir, "topic_messages"), f"{output}/replay"
    )
    job = OrderJob(replay.stream(), SHOP, output, JobSettings(record_progress=True))
    replay.play(*(job_output.start for job_output in job.outputs().values()))
    return job.progress.table.read()


def _build_partition_report(sink_name: str, sink: Table, amount_col: str) -> DataFrame:
    by_partition = sink.read().groupBy(
        F.lit(sink_name).alias("sink_name"), *sink.partition_by
    )
    totals = by_partition.agg(
        F.count("*").alias("stored_rows"),
        F.sum(amount_col).cast("double").alias("revenue"),
    )
    marked = list_marked_partitions(sink).withColumn("has_marker", F.lit(True))
    return join_null_safe(totals, marked, sink.partition_by, "left").fillna(
        {"has_marker": False}
    )


def _run_job(source: MessageSource, channel: Channel, output: str) -> OrderJob:
    job = OrderJob.reading(source, channel, output)
    job.run(until_caught_up=True)
    return job


def _run_archive(
    source: MessageSource, channel: Channel, output: str | None
) -> DataFrame:
    messages = source(portioned=True)
    spark = messages.sparkSession
    archive = OrderArchive(
        spark, channel, output or new_scratch_folder(spark, "archive")
    )
    archive.output(messages).catch_up()
    return archive.orders.read()

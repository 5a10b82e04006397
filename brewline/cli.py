"""Command-line interface. Run with ``python -m brewline <command>`` or ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.channels import CHANNELS, SHOP, SHOP_WITH_CENTS, WEB, Channel
from brewline.filesystem import FileSystem
from brewline.plans import named_queries
from brewline.plans.tables.queries import mask_payment_data
from brewline.session import build_session, is_single_machine
from brewline.sinks import upkeep
from brewline.sinks.outbox import OutboxPublisher
from brewline.sinks.retention import RetentionManager
from brewline.sinks.sales_loader import SalesLoader
from brewline.sources.logs import stream_log
from brewline.sources.shards import ShardedStream
from brewline.sources.tables import read_table
from brewline.sources.topic import KafkaTopic
from brewline.streaming.archive import OrderArchive
from brewline.streaming.order_job import (
    JobSettings,
    OrderJob,
    MessageSource,
    resolve_deployment_folder,
    stats_table,
)
from brewline.streaming.recount import recount_new_orders
from brewline.streaming.runner import AVAILABLE_NOW_TRIGGER, processing_time_trigger
from brewline.streaming.sql_file import add_statements
from brewline.streaming.sql_job import SqlJob

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("brewline").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        options.run(
            build_session(f"brewline {options.command}", options.web_ui), options
        )


def _run_topic_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest shop orders from a Kafka topic into the order and statistics tables."""
    folder = _resolve_job_folder(spark, options)
    _run_job(
        _build_topic_source(spark, options), _get_shop_channel(options), folder, options
    )


def _run_shard_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest shop orders from a sharded stream into the order and statistics tables."""
    channel = _get_shop_channel(options)
    folder = _resolve_job_folder(spark, options)
    _run_job(
        _build_shard_source(spark, channel, folder, options), channel, folder, options
    )


def _run_web_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Price web orders from a sharded stream and update the order and statistics tables."""
    folder = _resolve_job_folder(spark, options)
    _run_job(_build_shard_source(spark, WEB, folder, options), WEB, folder, options)


def _run_sql_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL file as a single job on orders from a Kafka topic or a sharded stream."""
    channel = CHANNELS[options.channel]
    folder = _resolve_job_folder(spark, options)
    if options.broker:
        source = _build_topic_source(spark, options)
    else:
        source = _build_shard_source(spark, channel, folder, options)
    job = SqlJob(spark, folder)
    orders = job.orders_in(source(portioned=False), channel)
    add_statements(job, options.statements.read_text(encoding="utf-8"), orders)
    trigger = (
        AVAILABLE_NOW_TRIGGER
        if options.until_caught_up
        else processing_time_trigger(options.checkpoint_seconds)
    )
    print(json.dumps({"job_folder": folder, "outputs": job.run(trigger)}))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Price unpublished shop orders and publish them to a Kafka topic or a sharded stream."""
    if options.broker:
        target = KafkaTopic(options.broker, options.topic)
    else:
        target = ShardedStream(options.stream, options.region)

    def send_batch(messages: DataFrame, batch_name: str) -> None:
        log.info("sending %s to %s", batch_name, target.name)
        target.publish(messages)

    publisher = OutboxPublisher(
        spark, options.progress, send_batch, sharded=not options.broker
    )
    publisher.run(read_table(spark, options.data, "outbox_orders"))


def _load_sales(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a job's new or changed order partitions that have a success marker into daily sales."""
    archive = _open_existing_archive(
        spark, CHANNELS[options.channel], options.job_folder
    )
    SalesLoader(archive.orders, archive.folder, archive.channel.product).load()


def _expire_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Expire old partitions of a stopped job's order table, keeping their sales aggregates."""
    archive = _open_existing_archive(
        spark, CHANNELS[options.channel], options.job_folder
    )
    retention = RetentionManager(archive.orders, archive.folder, archive.channel)
    retention.expire(before=F.date_sub(F.current_date(), options.keep_days))


def _compact_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files in a stopped job's tables."""
    archive = _open_existing_archive(
        spark, CHANNELS[options.channel], options.job_folder
    )
    stats = stats_table(spark, archive.folder, archive.channel.product)
    for table in (archive.orders, archive.quarantine, stats):
        upkeep.compact(table)


def _recompute_statistics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute a stopped job's closed one-minute windows to include late and repaired orders."""
    archive = _open_existing_archive(
        spark, CHANNELS[options.channel], options.job_folder
    )
    stats = stats_table(spark, archive.folder, archive.channel.product)
    recount_new_orders(archive, stats)


def _repair_quarantined(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay repairable messages from a job's quarantine into its order table."""
    _open_existing_archive(
        spark, CHANNELS[options.channel], options.job_folder
    ).replay_repairable()


def _apply_erasure_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply erasure requests to a stopped web job's order and quarantine tables."""
    requests_df = read_table(spark, options.data, "erasure_requests")
    _open_existing_archive(spark, WEB, options.job_folder).erase(requests_df)


def _export_masked_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a copy of the orders for analysts, with personal and card data masked."""
    secret = options.secret_file.read_text(encoding="utf-8").strip()
    mask_payment_data(spark, options.data, options.output, secret)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = named_queries()[options.name]
    if options.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} writes no tables; use --save-to for its result"
        )
    result_df = query(
        spark, options.data, **({"output": options.output} if options.output else {})
    )
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show()


def _build_topic_source(
    spark: SparkSession, options: argparse.Namespace
) -> MessageSource:
    topic = KafkaTopic(options.broker, options.topic)
    start_offsets = options.start_offsets
    if options.replay:
        return partial(
            stream_log, spark, options.replay, "topic_messages", starts=start_offsets
        )
    return partial(topic.stream, spark, start_offsets)


def _build_shard_source(
    spark: SparkSession, channel: Channel, folder: str, options: argparse.Namespace
) -> MessageSource:
    if options.replay:
        table_name = "web_records" if channel is WEB else "shard_records"
        return partial(stream_log, spark, options.replay, table_name)
    # The service's retention period bounds the backlog, so no batch size limit is needed.
    messages = ShardedStream(options.stream, options.region).stream_from_latest(
        spark, folder
    )
    return lambda portioned: messages


def _run_job(
    source: MessageSource, channel: Channel, folder: str, options: argparse.Namespace
) -> None:
    settings = JobSettings(
        checkpoint_interval=options.checkpoint_seconds,
        watermark_delay=options.watermark_seconds,
        marker_delay=options.marker_seconds,
        strict=options.strict,
        record_progress=options.record_progress,
    )
    channel = replace(channel, cap_clock=options.cap_clock)
    job = OrderJob.reading(source, channel, folder, settings)
    if job.archive.orders.partition_folders():
        job.archive.orders.check_layout()
    status = job.run(options.until_caught_up)
    print(json.dumps({"job_folder": folder, "outputs": status}))


def _resolve_job_folder(spark: SparkSession, options: argparse.Namespace) -> str:
    output = (
        options.output
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/{options.command}"
    )
    is_local_default = not options.output and FileSystem(spark, output).scheme == "file"
    if is_local_default and not is_single_machine(spark):
        raise SystemExit(
            f"{output} is local to each machine; give a shared folder with --output"
        )
    return resolve_deployment_folder(spark, output.rstrip("/"), options.fresh_start)


def _get_shop_channel(options: argparse.Namespace) -> Channel:
    return SHOP_WITH_CENTS if options.keep_cents else SHOP


def _open_existing_archive(
    spark: SparkSession, channel: Channel, folder: str
) -> OrderArchive:
    archive = OrderArchive(spark, channel, folder)
    archive.orders.check_layout()
    return archive


def _parse_text(value: str) -> str:
    if not value.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return value


def _parse_seconds(value: str) -> timedelta:
    return timedelta(seconds=float(value))


def _parse_days(value: str) -> int:
    if int(value) < 0:
        raise argparse.ArgumentTypeError("must not be negative")
    return int(value)


def _parse_offsets(value: str) -> dict[int, int]:
    pairs = (pair.split("=") for pair in value.split(","))
    return {int(partition): int(offset) for partition, offset in pairs}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brewline")
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web pages meanwhile"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    topic_job = add_command("topic-job", _run_topic_job)
    shard_job = add_command("shard-job", _run_shard_job)
    web_job = add_command("web-job", _run_web_job)
    topic_job.add_argument(
        "--broker", required=True, type=_parse_text, help="host:port,..."
    )
    for subparser in (shard_job, web_job):
        subparser.add_argument(
            "--stream",
            required=True,
            type=_parse_text,
            help="name of the sharded stream",
        )
    for subparser in (topic_job, shard_job):
        subparser.add_argument(
            "--keep-cents", action="store_true", help="store totals as sent"
        )
    for subparser in (topic_job, shard_job, web_job):
        _add_job_options(subparser, output_required=subparser is web_job)

    sql_job = add_command("sql-job", _run_sql_job)
    sql_job.add_argument(
        "statements", type=Path, help="file that declares and fills the sinks"
    )
    _add_run_options(sql_job, output_required=True)

    publish = add_command("publish", _publish)
    publish.add_argument(
        "--progress", required=True, type=_parse_text, help="notes what has been sent"
    )
    for transport_parser in (sql_job, publish):
        transport_group = transport_parser.add_mutually_exclusive_group(required=True)
        transport_group.add_argument("--broker", type=_parse_text, help="host:port,...")
        transport_group.add_argument(
            "--stream", type=_parse_text, help="name of the sharded stream"
        )
    for topic_parser in (topic_job, sql_job, publish):
        topic_parser.add_argument("--topic", default=KafkaTopic.name)
    for consumer_parser in (topic_job, sql_job):
        offsets_help = (
            "partition=offset,... for every partition; -2 is its earliest offset"
        )
        consumer_parser.add_argument(
            "--start-offsets", type=_parse_offsets, help=offsets_help
        )
    for shard_parser in (shard_job, web_job, sql_job, publish):
        shard_parser.add_argument(
            "--region", help="by default, that of the machine's credentials"
        )

    compact = add_command("compact", _compact_tables)
    repair = add_command("repair", _repair_quarantined)
    recount = add_command("recount", _recompute_statistics)
    erase = add_command("erase", _apply_erasure_requests)
    load_sales = add_command("load-sales", _load_sales)
    expire = add_command("expire", _expire_orders)
    expire.add_argument(
        "--keep-days", required=True, type=_parse_days, help="days before today to keep"
    )
    for task_parser in (compact, repair, recount, erase, load_sales, expire):
        task_parser.add_argument("job_folder", type=_parse_text)
    for task_parser in (sql_job, compact, repair, recount, load_sales, expire):
        task_parser.add_argument("--channel", required=True, choices=CHANNELS)

    mask = add_command("mask", _export_masked_orders)
    mask.add_argument(
        "--secret-file", required=True, type=Path, help="holds the tokens' secret"
    )
    mask.add_argument(
        "--output", required=True, type=_parse_text, help="where the copy goes"
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "--output",
        type=_parse_text,
        help="where the tables go, if the query writes any",
    )
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--save-to", help="a new folder for the result; else a sample is shown"
    )
    for data_parser in (publish, erase, mask, query):
        data_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
    subparsers.add_parser("list", help="Show the named queries.")
    return parser


def _add_run_options(parser: argparse.ArgumentParser, output_required: bool) -> None:
    default_interval = JobSettings().checkpoint_interval
    parser.add_argument(
        "--output",
        required=output_required,
        type=_parse_text,
        help="where the tables go",
    )
    parser.add_argument(
        "--fresh-start", action="store_true", help="new checkpoint and new tables"
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="stop when nothing is left"
    )
    parser.add_argument(
        "--replay", metavar="DATA", help="read the log stored in this folder instead"
    )
    parser.add_argument(
        "--checkpoint-seconds", type=_parse_seconds, default=default_interval
    )


def _add_job_options(parser: argparse.ArgumentParser, output_required: bool) -> None:
    defaults = JobSettings()
    _add_run_options(parser, output_required)
    parser.add_argument(
        "--strict", action="store_true", help="stop at an unreadable message"
    )
    parser.add_argument(
        "--cap-clock", action="store_true", help="date no order after its arrival"
    )
    parser.add_argument(
        "--record-progress", action="store_true", help="keep counts per delivery"
    )
    parser.add_argument(
        "--watermark-seconds", type=_parse_seconds, default=defaults.watermark_delay
    )
    parser.add_argument(
        "--marker-seconds", type=_parse_seconds, default=defaults.marker_delay
    )

"""Tests for order job execution, shutdown, failure and recovery."""

import time as clock
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from brewline.channels import SHOP, SHOP_WITH_CENTS, WEB
from brewline.operators.log_health import reconcile_messages
from brewline.sources.logs import stream_log
from brewline.sources.tables import TABLE_SCHEMAS
from brewline.streaming.archive import OrderArchive
from brewline.streaming.drill import crash_during_next_write
from brewline.streaming.order_job import (
    JobSettings,
    OrderJob,
    resolve_deployment_folder,
)
from brewline.streaming.recount import recount_minutes, recount_new_orders
from brewline.streaming.runner import AVAILABLE_NOW_TRIGGER
from brewline.streaming.takeover import ConsumerGroupTakeover
from tests.support import (
    ManualStream,
    data_files,
    delete_last_commit,
    frame,
    make_message_rows,
    messages,
    rows,
    time,
)

SHORT_INTERVAL = timedelta(milliseconds=200)


def make_order(time_of_day: str, total: float = 1) -> dict:
    return {
        "event_time": f"2025-01-01 {time_of_day}",
        "product": "pour",
        "total_amount": total,
        "r_day": 1,
    }


def sums(job: OrderJob) -> list[tuple]:
    return rows(job.stats.read().select("window_start", "sum_total_amount"))


@pytest.fixture
def inbox(spark, folder):
    return ManualStream(spark, folder)


def test_open_windows_and_progress_persist_across_restarts(inbox, folder):
    def restart() -> OrderJob:
        job = OrderJob(inbox.stream, SHOP, folder, JobSettings(record_progress=True))
        job.run(until_caught_up=True)
        return job

    inbox.send(make_order("10:00:10", 1), make_order("10:01:05", 2), "ping")
    assert sums(restart()) == [(time("10:00:00"), 1)]

    inbox.send(
        make_order("10:00:59", 4),
        make_order("10:01:30", 8),
        make_order("10:02:05", 16),
        {},
    )
    job = restart()
    assert sums(job) == [(time("10:00:00"), 1), (time("10:01:00"), 10)]
    assert (
        job.archive.orders.read().count(),
        job.archive.quarantine.read().count(),
    ) == (6, 1)
    assert rows(job.progress.table.read().drop("delivery_date")) == [
        (3, 1, 0, 0, 2, time("10:01:00")),
        (4, 0, 1, 1, 2, time("10:02:00")),
    ]

    tables = [job.archive.orders, job.archive.quarantine, job.stats, job.progress.table]
    files_before = [data_files(table.path) for table in tables]
    restart()
    assert [data_files(table.path) for table in tables] == files_before


def test_crash_before_checkpoint_commit_creates_no_duplicates(inbox, folder):
    job = OrderJob(inbox.stream, SHOP, folder, JobSettings(record_progress=True))
    inbox.send(make_order("10:00:10", 1), make_order("10:01:05", 2), "ping")
    job.run(until_caught_up=True)
    for checkpoint in Path(folder).glob("checkpoints/*"):
        delete_last_commit(checkpoint)

    inbox.send(make_order("10:01:30", 4), make_order("10:02:05", 8))
    job.run(until_caught_up=True)
    assert sums(job) == [(time("10:00:00"), 1), (time("10:01:00"), 6)]
    tables = [job.archive.orders, job.archive.quarantine, job.progress.table]
    assert [table.read().count() for table in tables] == [4, 1, 2]


@pytest.mark.parametrize(
    "cap_clock, counted", [(False, []), (True, [(time("12:00:00"), 3)])]
)
def test_future_event_time_suppresses_stats_unless_capped(
    inbox, folder, cap_clock, counted
):
    job = OrderJob(inbox.stream, replace(SHOP, cap_clock=cap_clock), folder)
    inbox.send(make_order("12:00:00", 1) | {"event_time": "2026-01-01 12:00:00"})
    job.run(until_caught_up=True)
    next_batch = make_message_rows(
        [make_order("12:00:30", 2), make_order("12:01:05", 4)], first_position=1
    )
    inbox.send_rows(
        [message | {"arrived_at": time("12:01:06")} for message in next_batch]
    )
    job.run(until_caught_up=True)
    assert sums(job) == counted


def test_recount_includes_late_orders_and_skips_open_windows(inbox, folder):
    job = OrderJob(inbox.stream, SHOP, folder)
    for batch in (
        [make_order("10:00:10", 1), make_order("10:01:05", 2)],
        [make_order("10:00:20", 4)],
    ):
        inbox.send(*batch)
        job.run(until_caught_up=True)
    assert sums(job) == [(time("10:00:00"), 1)]
    recount_new_orders(job.archive, job.stats)
    inbox.send(make_order("10:02:05", 8))
    job.run(until_caught_up=True)
    assert sums(job) == [(time("10:00:00"), 5), (time("10:01:00"), 2)]


def test_recount_backfills_missing_windows_and_updates_newly_closed_windows(
    inbox, folder
):
    job = OrderJob(inbox.stream, SHOP, folder)
    inbox.send(
        make_order("10:00:10", 1), make_order("10:02:00", "2"), make_order("10:05:00")
    )
    inbox.send(make_order("10:05:01", "8"))
    job.run(until_caught_up=True)
    job.archive.replay_repairable()
    recount_new_orders(job.archive, job.stats)
    assert sums(job) == [(time("10:00:00"), 1), (time("10:02:00"), 2)]
    inbox.send(make_order("10:06:05"))
    job.run(until_caught_up=True)
    recount_new_orders(job.archive, job.stats)
    assert sums(job)[2:] == [(time("10:05:00"), 9)]
    files_before = data_files(job.stats.path)
    recount_new_orders(job.archive, job.stats)
    assert data_files(job.stats.path) == files_before


def test_recount_updates_only_requested_windows(spark, inbox, folder):
    job = OrderJob(inbox.stream, SHOP, folder)
    for _ in range(2):
        inbox.send(
            make_order("10:00:10"), make_order("10:01:10"), make_order("10:05:00")
        )
        job.run(until_caught_up=True)
    new_orders = frame(spark, "event_time timestamp", [(time("10:01:59"),)])
    recount_minutes(job.archive, job.stats, new_orders)
    assert sums(job) == [(time("10:00:00"), 1), (time("10:01:00"), 2)]


def test_progress_matches_stats_regardless_of_batch_size(spark, inbox, folder):
    inbox.send(make_order("10:05:00"))
    inbox.send(make_order("10:00:10", 4))
    reader = spark.readStream.schema(inbox.stream.schema).option(
        "maxFilesPerTrigger", 1
    )
    settings = JobSettings(record_progress=True)
    job = OrderJob(
        inbox.stream, SHOP, folder, settings, reader.parquet(f"{folder}/inbox")
    )
    job.run(until_caught_up=True)
    assert sums(job) == [(time("10:00:00"), 4)]
    assert rows(job.progress.table.read().select("late_orders", "counted_orders")) == [
        (0, 2)
    ]


def test_aggregates_windows_before_unix_epoch(inbox, folder):
    event_times = ["1600-03-01 00:00:59", "1969-07-20 20:17:40", "1969-07-20 20:18:05"]
    inbox.send(
        *(make_order("") | {"event_time": event_time} for event_time in event_times)
    )
    job = OrderJob(inbox.stream, SHOP, folder)
    assert (
        job.run(until_caught_up=True)["order_stats"]["watermark"]
        == "1969-07-20T20:18:00.000Z"
    )
    assert sums(job) == [
        (time("1600-03-01 00:00:00"), 1),
        (time("1969-07-20 20:17:00"), 1),
    ]


def test_running_job_reports_status_marks_partitions_and_stops_all_queries(
    spark, inbox, folder
):
    job = OrderJob(
        inbox.stream,
        SHOP_WITH_CENTS,
        folder,
        JobSettings(checkpoint_interval=SHORT_INTERVAL),
    )
    running_job = job.start()
    inbox.send(make_order("10:00:10", 2.5), make_order("10:01:05"))
    for query in running_job.queries.values():
        query.processAllAvailable()
    status = running_job.status()
    assert [query_status["state"] for query_status in status.values()] == [
        "running",
        "running",
    ]
    assert status["order_stats"]["watermark"] == "2025-01-01T10:01:00.000Z"
    assert sums(job) == [(time("10:00:00"), 2.5)]
    assert (job.mark_partitions(), job.mark_partitions(clock.time() + 3600)) == (0, 2)

    running_job.queries["orders"].stop()
    running_job.wait()
    assert not spark.streams.active


def test_batch_closing_many_windows_writes_one_file_per_product(inbox, folder):
    inbox.send(*(make_order(f"10:{minute:02d}:10") for minute in range(30)))
    job = OrderJob(inbox.stream, SHOP, folder)
    job.run(until_caught_up=True)
    assert (len(sums(job)), len(data_files(job.stats.path))) == (29, 1)


def test_orders_with_invalid_partition_values_are_stored_and_aggregated(inbox, folder):
    # The oversized and malformed values are synthetic test data.
    values = [
        "x" * 247,
        "x" * 248,
        "x" * 1000,
        "/" * 82,
        "/" * 83,
        "é" * 123,
        "é" * 124,
        "a\0b",
    ]
    orders = [
        make_order("10:00:10") | {"product": value, "r_day": value} for value in values
    ]
    inbox.send(*orders, make_order("10:01:05"))
    job = OrderJob(inbox.stream, SHOP, folder)
    job.run(until_caught_up=True)
    assert rows(job.stats.read().select("product")) == sorted(zip(values))
    stored_df = job.archive.orders.read().select("product", "r_day")
    assert rows(stored_df) == sorted([*zip(values, values), ("pour", "1")])
    assert job.archive.quarantine.read().isEmpty()


def test_jobs_checkpoint_every_minute_by_default():
    assert JobSettings().checkpoint_interval == timedelta(seconds=60)


def test_strict_mode_fails_job_and_writes_nothing_on_malformed_message(
    spark, inbox, folder
):
    inbox.send(make_order("10:00:10"), "ping", make_order("10:05:00"))
    job = OrderJob(inbox.stream, SHOP, folder, JobSettings(SHORT_INTERVAL, strict=True))
    with pytest.raises(StreamingQueryException, match="unreadable message"):
        job.run()
    assert not spark.streams.active
    assert job.archive.orders.read().count() == job.stats.read().count() == 0


def test_reuses_latest_deployment_folder_unless_fresh_start(spark, tmp_path):
    output_dir = str(tmp_path)
    assert resolve_deployment_folder(spark, output_dir) == f"{output_dir}/run-1"
    for name in ("run-1", "run-10", "run-9", "run-11-copy"):
        (tmp_path / name).mkdir()
    assert resolve_deployment_folder(spark, output_dir) == f"{output_dir}/run-10"
    assert (
        resolve_deployment_folder(spark, output_dir, fresh_start=True)
        == f"{output_dir}/run-11"
    )


def test_crash_during_write_exposes_no_partial_data_or_duplicates(spark, inbox, folder):
    archive = OrderArchive(spark, SHOP, folder)
    inbox.send(make_order("10:00:00", 1))
    archive.output(inbox.stream).catch_up()

    inbox.send(
        make_order("10:00:00", 2), "ping", make_order("10:00:00", 3) | {"r_day": 2}
    )
    assert crash_during_next_write(archive, inbox.stream)
    assert archive.orders.leftovers()
    assert (len(data_files(archive.orders.path)), archive.orders.read().count()) == (
        2,
        1,
    )

    archive.output(inbox.stream).catch_up()
    assert rows(archive.orders.read().select("total_amount")) == [(1,), (2,), (3,)]
    assert ds.dataset(archive.orders.path).count_rows() == 3
    assert rows(archive.quarantine.read().select("log_position", "payload")) == [
        ("2", "ping")
    ]


def test_repaired_orders_are_written_exactly_once_after_failure(
    spark, inbox, folder, monkeypatch
):
    archive = OrderArchive(spark, SHOP, folder)
    inbox.send(
        {"number": 1}, {"number": "2"}, {"number": "2"}, {"number": "two"}, "ping"
    )
    archive.output(inbox.stream).catch_up()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive.orders, "append", lambda *_: 1 / 0)
        archive.replay_repairable()

    inbox.send({"number": "3"})
    archive.output(inbox.stream).catch_up()
    for _ in range(2):
        archive.replay_repairable()
        assert rows(archive.orders.read().select("number")) == [(1,), (2,), (2,), (3,)]
    assert rows(archive.still_quarantined().select("log_position")) == [("3",), ("4",)]


def test_erasure_removes_pii_from_stored_repaired_and_quarantined_orders(
    spark, inbox, folder
):
    # The customers are synthetic test data.
    erased = {"email": "private@x.test", "name": "Private"}
    retained = {"email": "other@x.test"}
    archive = OrderArchive(spark, WEB, f"{folder}/job")
    inbox.send(
        erased, erased | {"num_ordered": "2"}, str(erased), retained, str(retained)
    )
    archive.output(inbox.stream).catch_up()
    archive.replay_repairable()

    archive.erase(frame(spark, "email string", [("PRIVATE@x.test",)]))
    archive.replay_repairable()
    for path in Path(archive.folder).rglob("*.parquet"):
        assert "private" not in str(pq.ParquetFile(path).read().to_pylist()).lower()
    assert rows(archive.orders.read().select("email")) == [
        (None,),
        (None,),
        ("other@x.test",),
    ]
    assert rows(archive.quarantine.read().select("payload")) == [
        (None,),
        (None,),
        (str(retained),),
    ]


def test_reconciliation_detects_missing_and_duplicate_messages_when_totals_match(spark):
    log_df = messages(spark, [{}] * 4)
    stored_df = log_df.filter("log_position < 3")
    quarantined_df = log_df.filter("log_position = 0")
    assert rows(reconcile_messages(log_df, stored_df, quarantined_df)) == [
        ("0", 4, 3, 1, 1, 1, 0)
    ]
    assert rows(reconcile_messages(stored_df, log_df, log_df.limit(0))) == [
        ("0", 3, 4, 0, 0, 0, 1)
    ]


def test_takeover_resumes_from_committed_offsets_and_records_next_offsets(
    spark, folder
):
    def append_messages(partition: int, first_offset: int, *payloads: str) -> None:
        offset_payloads = enumerate(payloads, first_offset)
        message_rows = [
            (offset, partition, None, time("12:00"), payload)
            for offset, payload in offset_payloads
        ]
        messages_df = frame(spark, TABLE_SCHEMAS["topic_messages"], message_rows)
        messages_df.write.mode("append").parquet(f"{folder}/topic_messages.parquet")

    offsets_schema = "topic_partition bigint, next_offset bigint"
    takeover = ConsumerGroupTakeover(spark, SHOP, folder)
    source = partial(stream_log, spark, folder, "topic_messages")
    append_messages(0, 0, "ping", "{}", "{}", "ping")
    committed_offsets = frame(spark, offsets_schema, [(0, 2), (1, 40)])
    query = takeover.output(source, committed_offsets).start(AVAILABLE_NOW_TRIGGER)
    query.awaitTermination()
    assert rows(takeover.next_offsets()) == [(0, 4), (1, 40)]
    scan = (
        query._jsq.streamingQuery().lastExecution().sparkPlan().collectLeaves().head()
    )
    assert "GreaterThanOrEqual(msg_offset,40)" in scan.metadata().apply("PushedFilters")

    append_messages(0, 4, "{}")
    append_messages(7, 1, "{}")
    takeover.output(source, frame(spark, offsets_schema, [(0, 99)])).catch_up()
    assert rows(takeover.archive.orders.read().select("log_position")) == [
        ("1",),
        ("2",),
        ("4",),
    ]
    assert rows(takeover.archive.quarantine.read().select("log_position")) == [("3",)]
    assert rows(takeover.next_offsets()) == [(0, 5), (1, 40), (7, 2)]

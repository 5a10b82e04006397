"""Tests for stream replay, upsert tables and streaming SQL jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewline.channels import WEB
from brewline.filesystem import FileSystem
from brewline.functions.clock import MINUTE
from brewline.functions.statistics import total_stats
from brewline.operators.decode import decode_messages, filter_valid_messages
from brewline.operators.reconciliation import reconcile
from brewline.operators.windows import aggregate_by_window, with_watermark
from brewline.plans.expected import load_expected_sql
from brewline.plans.jobs.queries import JOINED_AT, web_order_job
from brewline.schemas import (
    DAY_PARTITION_COLUMNS,
    ENRICHED_WEB_ORDER_SCHEMA,
    WEB_ORDER_SCHEMA,
    build_window_stats_schema,
)
from brewline.sources.logs import stream_log
from brewline.sources.replay import Replay
from brewline.sources.tables import TABLE_SCHEMAS, read_table
from brewline.streaming.aggregations import (
    card_velocity,
    compute_cross_channel_stats,
    deduplicate_retries,
)
from brewline.streaming.archive import OrderArchive
from brewline.streaming.runner import (
    IMMEDIATE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    StateProfile,
    drain_to_files,
    read_committed_files,
    to_batches,
    to_files,
)
from brewline.streaming.sql_file import add_statements
from brewline.streaming.sql_job import SqlJob
from brewline.streaming.upsert import LatestOrdersTable, UpsertStatsTable
from tests.support import (
    ManualStream,
    assert_tables_equal,
    data_files,
    query_duckdb,
    delete_last_commit,
    frame,
    rows,
    time,
)

ORDERS_SCHEMA = "event_time timestamp, product string, total_amount int"


@pytest.mark.parametrize("atomic_renames", [True, False])
def test_replay_emits_one_micro_batch_per_batch_key(
    spark, folder, monkeypatch, atomic_renames
):
    monkeypatch.setattr(FileSystem, "renames_atomically", atomic_renames)
    source_df = spark.range(90, numPartitions=6).selectExpr(
        "id", "array(10, -1, 9)[id % 3] AS part"
    )
    replay = Replay(source_df, F.col("part"), folder)
    batch_counts = []
    output = to_batches(
        replay.stream(),
        lambda batch, _: batch_counts.append(rows(batch.groupBy("part").count())),
        f"{folder}/checkpoint",
    )
    replay.play(output.start)
    assert batch_counts == [[(-1, 30)], [(9, 30)], [(10, 30)]]


def test_replay_resumes_after_interruption(spark, folder):
    Replay(spark.range(3), F.col("id"), folder).deliver_through(0)
    resumed = Replay(spark.range(3), F.col("id"), folder)
    batches = []
    output = to_batches(
        resumed.stream(), lambda batch, _: batches.append(rows(batch)), f"{folder}/at"
    )
    resumed.play(output.start)
    assert batches == [[(0,)], [(1,)], [(2,)]]


def test_reconciliation_of_streamed_stats_matches_reference_sql(
    spark, awkward_dir, folder
):
    orders = read_table(spark, awkward_dir, "shop_orders")
    replay = Replay.by_arrival_date(orders, f"{folder}/replay")
    stats = aggregate_by_window(
        with_watermark(replay.stream()), "product", *total_stats()
    )
    replay.play(to_files(stats, folder, StateProfile.PER_WINDOW).start)
    expected = query_duckdb(
        awkward_dir, load_expected_sql("reconcile_stats_with_orders")
    )
    assert_tables_equal(
        reconcile(read_committed_files(stats, folder), orders, "product"), expected
    )


def test_streaming_matches_batch_for_nonstandard_window_size(spark, folder):
    orders = [
        (time(ts), "pour", 1) for ts in ("1969-07-20 20:17", "10:00", "10:10", "12:00")
    ]
    source = ManualStream(spark, folder, StructType.fromDDL(ORDERS_SCHEMA))
    source.send_rows([dict(zip(source.stream.columns, order)) for order in orders])
    stream_df, batch_df = (
        aggregate_by_window(df, "product", *total_stats(), size=11 * MINUTE)
        for df in (
            with_watermark(source.stream),
            frame(spark, ORDERS_SCHEMA, orders[:-1]),
        )
    )
    assert_tables_equal(
        drain_to_files(stream_df, folder, StateProfile.PER_WINDOW), batch_df
    )


def test_retries_are_deduplicated_across_crash_and_restart(spark, tmp_path):
    source = ManualStream(
        spark, str(tmp_path), StructType.fromDDL(f"uuid string, {ORDERS_SCHEMA}")
    )
    deduplicated_df = deduplicate_retries(with_watermark(source.stream), "uuid")
    counts = aggregate_by_window(
        deduplicated_df, "product", F.count("*").alias("orders")
    )
    output = to_files(counts, str(tmp_path), StateProfile.PER_ORDER)

    def process_batch(*orders: tuple) -> None:
        source.send_rows(
            [{"uuid": uuid, "event_time": time(ts)} for uuid, ts in orders]
        )
        output.catch_up()

    process_batch(("a", "10:00:10"), ("b", "10:01:10"), (None, "10:01:10"))
    delete_last_commit(Path(output.checkpoint))
    process_batch(
        ("b", "10:01:10"), (None, "10:01:10"), ("c", "10:01:01"), ("d", "10:02:05")
    )
    result = read_committed_files(counts, str(tmp_path)).select(
        "window_start", "orders"
    )
    assert rows(result) == [(time("10:00:00"), 1), (time("10:01:00"), 4)]


def test_card_velocity_accumulates_across_batches_until_window_closes(spark, folder):
    # The card number is synthetic test data.
    source = ManualStream(spark, folder, WEB_ORDER_SCHEMA)
    batches = [
        ("abc", "10:00:50"),
        ("cde", "10:00:01"),
        ("f", "10:01:05"),
        ("g", "10:00:02"),
    ]
    for order_ids, ts in batches:
        order = {"ccnum": "0000-1111-2222-3333", "account": ts, "event_time": time(ts)}
        source.send_rows([order | {"myuuid": order_id} for order_id in order_ids])
        alerts = drain_to_files(
            card_velocity(source.stream), folder, StateProfile.PER_ORDER
        )
    assert rows(alerts.select("window_start", "orders", "accounts")) == [
        (time("10:00:00"), 5, 2)
    ]


@pytest.fixture
def two_channels(spark, folder):
    sources = [
        ManualStream(spark, f"{folder}/{name}", StructType.fromDDL(ORDERS_SCHEMA))
        for name in "ab"
    ]
    stats = compute_cross_channel_stats(
        {name: source.stream for name, source in zip("ab", sources)}
    )
    return sources, stats.select("a_count", "b_count")


def test_window_stays_open_until_slowest_channel_watermark_passes(two_channels, folder):
    (sources, counts), snapshots = two_channels, []
    query = to_files(counts, folder, StateProfile.PER_WINDOW).start(IMMEDIATE_TRIGGER)
    try:
        for source in sources:
            source.send_rows(
                [{"event_time": time(ts)} for ts in ("10:00:10", "10:05:00")]
            )
            query.processAllAvailable()
            snapshots.append(rows(read_committed_files(counts, folder)))
    finally:
        query.stop()
    assert snapshots == [[], [(1, 1)]]


def test_restarts_between_channel_batches_lose_no_data(two_channels, folder):
    sources, counts = two_channels
    for source in sources:
        source.send_rows([{"event_time": time(ts)} for ts in ("10:00:10", "10:05:00")])
        drain_to_files(counts, folder, StateProfile.PER_WINDOW)
    for source in sources:
        source.send_rows([{"event_time": time("10:05:01")}])
    assert rows(drain_to_files(counts, folder, StateProfile.PER_WINDOW)) == [(1, 1)]


def test_stats_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, folder
):
    stats = UpsertStatsTable(spark, folder)
    previous_day_order = (time("2024-12-31 09:00:00"), "pour", 1)
    stats.merge(
        frame(spark, ORDERS_SCHEMA, [previous_day_order, (time("10:00:01"), None, 2)]),
        "first",
    )
    files_before = data_files(f"{stats.table.path}/window_date=2024-12-31")
    for _ in range(2):
        stats.merge(
            frame(spark, ORDERS_SCHEMA, [(time("10:00:59"), None, 6)]), "second"
        )
    assert rows(stats.read().filter("product IS NULL")) == [
        (time("10:00:00"), time("10:01:00"), None, 2.0, 6.0, 8.0, 2.0, 2, 2)
    ]
    assert (
        files_before
        and data_files(f"{stats.table.path}/window_date=2024-12-31") == files_before
    )


def test_latest_orders_are_independent_of_batching_merge_order_and_retries(
    spark, awkward_dir, folder
):
    orders = read_table(spark, awkward_dir, "web_orders")
    batch_key = F.pmod(F.xxhash64("arrived_at", "num_ordered", "coffee"), F.lit(3))
    latest_orders = LatestOrdersTable(spark, folder)
    for batch_id in (2, 0, 0, 1, 2):
        latest_orders.merge(orders.filter(batch_key == batch_id), f"part-{batch_id}")
    expected = query_duckdb(
        awkward_dir, load_expected_sql("upsert_orders_by_id")
    ).drop_columns("total_amount")
    assert_tables_equal(
        latest_orders.table.read().select(expected.column_names), expected
    )
    assert_tables_equal(
        latest_orders.without_id.read(), orders.filter("myuuid IS NULL")
    )


def test_upsert_reads_only_affected_index_bucket_and_date_partition(spark, folder):
    def make_orders(day: int, *order_ids: str):
        fields = {"arrived_at": time(f"2025-01-0{day} 10:00"), "num_ordered": day}
        return frame(
            spark,
            TABLE_SCHEMAS["web_orders"],
            [fields | {"myuuid": order_id} for order_id in order_ids],
        )

    latest_orders = LatestOrdersTable(spark, folder)
    latest_orders.merge(make_orders(1, "a", "b"), "first")
    latest_orders.merge(make_orders(2, *"cdefghijklmn"), "second")
    (bucket,) = latest_orders.index.partitions_of(
        latest_orders.index.read().filter("myuuid = 'a'")
    )
    for path in [
        *data_files(latest_orders.table.path),
        *data_files(latest_orders.index.path),
    ]:
        if path.parent.name not in (bucket, "filed_on=2025-01-01"):
            # Deliberately corrupt this file so the merge fails if it reads it.
            path.write_text("not parquet")
    latest_orders.merge(make_orders(3, "a"), "third")
    first_day_df = latest_orders.table.read(["filed_on=2025-01-01"])
    merged_df = first_day_df.select("myuuid", "num_ordered", "times_received")
    assert rows(merged_df) == [("a", 3, 2), ("b", 1, 1)]


@pytest.fixture
def sql_job(spark, folder):
    source = ManualStream(spark, folder, StructType.fromDDL(ORDERS_SCHEMA))
    source.send_rows(
        [
            {"event_time": time(ts), "product": "pour", "total_amount": 5}
            for ts in ("10:00:00", "10:00:30", "10:01:05")
        ]
    )
    job = SqlJob(spark, folder)
    job.declare_source("sales", source.stream)
    return job


def test_multiple_inserts_run_as_one_job_and_match_columns_by_position(sql_job):
    schema = StructType.fromDDL("item string, amount double")
    copy_sink = sql_job.declare_sink("copy", schema)
    sums_sink = sql_job.declare_sink("sums", schema, ["item"])
    sql_job.add_insert(
        "insert into COPY select product AS amount, total_amount AS item FROM sales"
    )
    sql_job.add_insert("""INSERT INTO sums
           SELECT product, sum(total_amount) FROM sales
           GROUP BY window(event_time, '1 minute'), 1""")
    sql_job.start(AVAILABLE_NOW_TRIGGER).wait()
    assert rows(copy_sink.read()) == [("pour", 5.0)] * 3
    assert rows(sums_sink.read()) == [("pour", 10.0)]


def test_sql_job_matches_builtin_web_order_job(spark, awkward_dir, folder):
    job = SqlJob(spark, folder)
    decoded_df = decode_messages(
        stream_log(spark, awkward_dir, "web_records", JOINED_AT), WEB_ORDER_SCHEMA
    )
    job.declare_source("web", filter_valid_messages(decoded_df))
    job.declare_source("minutes", filter_valid_messages(decoded_df), window=MINUTE)
    orders_sink = job.declare_sink(
        "orders", ENRICHED_WEB_ORDER_SCHEMA, DAY_PARTITION_COLUMNS
    )
    stats_sink = job.declare_sink(
        "stats", build_window_stats_schema("coffee"), ["coffee"]
    )
    price_sql = (
        "CASE coffee WHEN 'pour' THEN 2.5 WHEN 'latte' THEN 4.5 WHEN 'mocha' THEN 5 END"
    )
    total_sql = f"nvl2({price_sql}, {price_sql} * num_ordered, 0)"
    date_parts = [
        f"string({part}(event_time))" for part in ("year", "month", "day", "hour")
    ]
    columns = [
        *WEB_ORDER_SCHEMA.names[:10],
        f"zeroifnull({price_sql})",
        total_sql,
        *WEB_ORDER_SCHEMA.names[10:],
        *date_parts,
    ]
    job.add_insert(f"INSERT INTO orders SELECT {', '.join(columns)} FROM web")
    job.add_insert(f"""INSERT INTO stats
            SELECT window_start, window_end, sort, min(due), max(due), sum(due), stddev_pop(due)
            FROM (SELECT *, nullif(coffee, '') AS sort, {total_sql} AS due FROM minutes)
            GROUP BY window_start, window_end, window_time, sort""")
    job.start(AVAILABLE_NOW_TRIGGER).wait()

    expected = web_order_job(spark, awkward_dir, f"{folder}/built-in")
    assert_tables_equal(stats_sink.read(), expected.drop("stored_orders"))
    assert_tables_equal(
        orders_sink.read(), OrderArchive(spark, WEB, f"{folder}/built-in").orders.read()
    )


@pytest.mark.parametrize(
    "statement, complaint",
    [
        ("INSERT INTO totals SELECT product FROM sales", "2 columns"),
        (
            "INSERT INTO totals SELECT total_amount, product FROM sales",
            "int does not fit string",
        ),
        (
            "INSERT INTO totals SELECT product, 5 / 2 FROM sales",
            "double does not fit int",
        ),
        ("INSERT INTO totals SELECT product, 1L FROM sales", "bigint does not fit int"),
        ("INSERT INTO totals SELECT 'pour', 1", "no declared source"),
        ("INSERT INTO other SELECT product, total_amount FROM sales", "no sink"),
        ("SELECT product, total_amount FROM sales", "INSERT INTO"),
    ],
)
def test_add_insert_rejects_invalid_statements(sql_job, statement, complaint):
    sql_job.declare_sink("totals", "product string, total int")
    with pytest.raises(ValueError, match=complaint):
        sql_job.add_insert(statement)


def test_sql_script_supports_comments_views_and_embedded_semicolons(spark, sql_job):
    script = """
        -- Totals; by product
        create table marked (note string, total decimal(9,2)) using parquet
        partitioned by (note) options (marker_delay '0 seconds');
        CREATE TEMP VIEW noted AS SELECT 'a; -- b' AS note, 1.5 /* it's ; fixed */ FROM sales;
        INSERT INTO marked SELECT * FROM noted;;
    """
    add_statements(sql_job, script, spark.table("sales"))
    assert sql_job.run(AVAILABLE_NOW_TRIGGER)["marked"]["state"] == "stopped"
    sink = sql_job.sinks["marked"]
    assert (
        rows(sink.read()) == [("a; -- b", 1.5)] * 3 and len(sink.marked_folders()) == 1
    )


@pytest.mark.parametrize(
    "statement, complaint",
    [
        ("CREATE TABLE t (a int) USING parquet PARTITIONED BY (b)", "does not have"),
        (
            "CREATE TABLE t (a int) USING parquet OPTIONS (marker_delay '1 hour')",
            "no partitions",
        ),
        (
            "CREATE TABLE t (a int) USING parquet OPTIONS (path '/other')",
            "expected an interval",
        ),
        ("DROP VIEW sales", "INSERT INTO"),
    ],
)
def test_sql_script_rejects_invalid_or_unsupported_ddl(
    spark, sql_job, statement, complaint
):
    with pytest.raises(ValueError, match=complaint):
        add_statements(sql_job, statement, spark.table("sales"))

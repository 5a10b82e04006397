"""Tests for compaction, backlog merges, PII erasure and success markers. All personal data is synthetic."""

import time as clock
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewline.plans import named_queries
from brewline.plans.statistics.queries import backfill_stats_by_product
from brewline.plans.tables.queries import compact_order_table, rebuild_late_partitions
from brewline.schemas import (
    DAY_PARTITION_COLUMNS,
    ENRICHED_WEB_ORDER_SCHEMA,
    SHOP_ORDER_SCHEMA,
)
from brewline.sinks import upkeep
from brewline.sinks.markers import SuccessMarkerWriter
from brewline.sinks.retention import RetentionManager
from brewline.sinks.sales_loader import SalesLoader
from brewline.sinks.table import Table
from brewline.sources.tables import TABLE_SCHEMAS
from brewline.streaming.archive import quarantine_table
from brewline.streaming.marked_table import ArrivalMarkedTable
from tests.support import (
    ManualStream,
    to_normalized_arrow,
    assert_tables_equal,
    data_files,
    query_duckdb,
    frame,
    rows,
    time,
)

SCHEMA = "day string, amount int"


@pytest.fixture
def table(spark, folder):
    return Table(spark, f"{folder}/table", StructType.fromDDL(SCHEMA), ["day"])


def test_compacting_daily_loads_preserves_all_orders(spark, data_dir):
    result = to_normalized_arrow(compact_order_table(spark, data_dir))
    expected = query_duckdb(
        data_dir,
        """SELECT ${stored_day}, count(*) AS orders, count(DISTINCT uuid) AS distinct_ids,
                  sum(total_amount)::BIGINT AS revenue,
                  count(DISTINCT arrived_at::DATE) AS files_before, 1::BIGINT AS files_after
           FROM shop_orders GROUP BY 1, 2, 3""",
    )
    assert_tables_equal(result, expected)


def test_compaction_distributes_duplicate_rows_and_skips_compact_partitions(
    spark, table
):
    duplicates_df = spark.range(1_000).selectExpr("'busy' AS day", "7 AS amount")
    table.append_all({f"load-{n}": duplicates_df for n in range(12)})
    table.append(frame(spark, SCHEMA, [("quiet", 1)]))
    quiet_files = data_files(f"{table.path}/day=quiet")
    busy_bytes = sum(
        path.stat().st_size for path in data_files(f"{table.path}/day=busy")
    )
    upkeep.compact(table, target_bytes=busy_bytes // 4 + 1)
    assert len(data_files(f"{table.path}/day=busy")) == 4
    assert data_files(f"{table.path}/day=quiet") == quiet_files
    assert rows(table.read().groupBy("day").count()) == [("busy", 12_000), ("quiet", 1)]


def test_compaction_preserves_markers_and_is_idempotent(spark, table):
    for amount in (1, 2):
        table.append(frame(spark, SCHEMA, [("1", amount)]))
    SuccessMarkerWriter(table).mark_due(clock.time() + 3600)
    upkeep.compact(table)
    compacted_files = data_files(table.path)
    upkeep.compact(table)
    assert data_files(table.path) == compacted_files and len(compacted_files) == 1
    assert Path(table.path, "day=1", "_SUCCESS").exists()


def test_merge_backlog_rewrites_only_affected_partitions_and_is_idempotent(
    spark, table
):
    table.append(frame(spark, SCHEMA, [("1", 5), ("2", 6), (None, 7)]))
    unaffected_files = data_files(f"{table.path}/day=1")
    for _ in range(2):
        upkeep.merge_backlog(
            table, frame(spark, SCHEMA, [("2", 6), ("", 8), ("3", 9)]), "backlog"
        )
    assert rows(table.read()) == [
        (None, 7),
        (None, 8),
        ("1", 5),
        ("2", 6),
        ("2", 6),
        ("3", 9),
    ]
    assert data_files(f"{table.path}/day=1") == unaffected_files


@pytest.mark.parametrize("query", [backfill_stats_by_product, rebuild_late_partitions])
def test_rerun_with_same_output_dir_is_idempotent(spark, awkward_dir, folder, query):
    first_result = to_normalized_arrow(query(spark, awkward_dir, folder))
    assert_tables_equal(query(spark, awkward_dir, folder), first_result)


def test_erasure_removes_customer_pii_from_all_files_and_preserves_other_data(
    spark, folder
):
    pii_to_erase = dict.fromkeys(upkeep.PII_FIELDS, "private") | {
        "email": "Private@x.test "
    }
    base_order = {
        "r_year": "2025",
        "r_month": "1",
        "coffee": "pour",
        "total_amount": 2.5,
    }
    orders = [
        base_order | pii_to_erase | {"r_day": "1", "myuuid": "a"},
        base_order
        | {"r_day": "1", "myuuid": "b", "email": "other@x.test", "name": "Stays"},
        base_order | {"r_day": "2", "myuuid": "c", "email": "", "name": "Stays"},
    ]
    table = Table(spark, folder, ENRICHED_WEB_ORDER_SCHEMA, DAY_PARTITION_COLUMNS)
    table.append(frame(spark, ENRICHED_WEB_ORDER_SCHEMA, orders))
    unaffected_files = data_files(f"{folder}/r_year=2025/r_month=1/r_day=2")
    requests_df = frame(
        spark, "email string", zip(["private@X.test", " private@x.test", "", None])
    )

    upkeep.erase_customers(table, requests_df)
    files_after = data_files(folder)
    for path in Path(folder).rglob("*.parquet"):
        assert "private" not in str(pq.ParquetFile(path).read().to_pylist()).lower()
    result_df = table.read().select("myuuid", "name", "total_amount")
    assert rows(result_df) == [
        ("a", None, 2.5),
        ("b", "Stays", 2.5),
        ("c", "Stays", 2.5),
    ]
    assert unaffected_files.items() <= files_after.items()

    upkeep.erase_customers(table, requests_df)
    assert data_files(folder) == files_after


def test_partition_is_marked_one_hour_after_first_file(spark, table):
    table.append(frame(spark, SCHEMA, [("a/b {é}", 1), (None, 2)]))
    marker_writer = SuccessMarkerWriter(table)
    now = clock.time()
    assert [
        marker_writer.mark_due(now + elapsed) for elapsed in (0, 3000, 3600, 9000)
    ] == [0, 0, 2, 0]
    assert [path.stat().st_size for path in Path(table.path).glob("*/_SUCCESS")] == [
        0,
        0,
    ]
    table.append(frame(spark, SCHEMA, [(None, 3)]))
    assert len(table.marked_folders()) == 2
    assert spark.read.parquet(table.path).count() == 3


def test_markers_are_written_as_arrival_time_advances(spark, folder):
    schema = TABLE_SCHEMAS["shop_orders"]
    source = ManualStream(spark, folder, schema)
    table = ArrivalMarkedTable(spark, schema, folder)
    marker_counts = []
    for day, arrival_time in (
        ("1", "10:00"),
        ("2", "10:59:59"),
        ("2", "11:00"),
        ("1", "11:00:01"),
    ):
        source.send_rows([{"r_day": day, "arrived_at": time(arrival_time)}])
        table.output(source.stream).catch_up()
        marker_counts.append(len(table.orders.marked_folders()))
    assert marker_counts == [0, 0, 1, 1]
    report_df = table.report().select("r_day", "has_marker", "orders_after_due")
    assert rows(report_df) == [("1", True, 1), ("2", False, 0)]


def write_single_order_tables(spark, folder: str, day: int, product: str) -> str:
    """Write shop and web order tables with one order each and return their parent directory."""
    timestamp = time(f"2025-01-0{day} 10:00")
    order = {
        "event_time": timestamp,
        "arrived_at": timestamp,
        "account": "a",
        "total_amount": 5,
    }
    order |= {"product": product, "coffee": product}
    order |= {"r_year": "2025", "r_month": "1", "r_day": f"{day}"}
    for name in ("shop_orders", "web_orders"):
        frame(spark, TABLE_SCHEMAS[name], [order]).write.parquet(
            f"{folder}/{day}/{name}.parquet"
        )
    return f"{folder}/{day}"


@pytest.mark.parametrize(
    "name",
    [
        "backfill_stats_by_coffee",
        "backfill_enriched_orders",
        "read_orders_by_date",
        "unify_order_tables",
    ],
)
def test_rerun_on_corrected_input_matches_fresh_run(spark, folder, name):
    query = named_queries()[name]
    corrected_dir = write_single_order_tables(spark, folder, 2, "latte")
    query(
        spark, write_single_order_tables(spark, folder, 1, "Latte"), f"{folder}/output"
    )
    assert_tables_equal(
        query(spark, corrected_dir, f"{folder}/output"), query(spark, corrected_dir)
    )


def test_incremental_load_preserves_sketches_from_earlier_days(spark, folder):
    query = named_queries()["approx_accounts_per_hour"]
    for day in (1, 2):
        estimates_df = query(
            spark,
            write_single_order_tables(spark, folder, day, "pour"),
            f"{folder}/output",
        )
    daily_df = estimates_df.filter("grain = 'day'").selectExpr(
        "day(window_start)", "approx_accounts"
    )
    assert rows(daily_df) == [(1, 1), (2, 1)]


def test_erasure_rewrites_only_affected_quarantine_partitions(spark, folder):
    quarantine = quarantine_table(spark, folder)
    messages = [
        {
            "log_position": f"{day}",
            "reason": "not_object",
            "payload": f'{{"email": "{day}@x.test"',
        }
        | {"arrived_on": time(f"2025-01-0{day}").date()}
        for day in (1, 2)
    ]
    quarantine.append(frame(spark, quarantine.schema, messages))
    unaffected_files = data_files(
        f"{quarantine.path}/reason=not_object/arrived_on=2025-01-01"
    )
    upkeep.erase_quarantined_payloads(
        quarantine, frame(spark, "email string", [("2@x.test",)])
    )
    assert rows(quarantine.read().filter("payload IS NULL").select("log_position")) == [
        ("2",)
    ]
    assert (
        unaffected_files
        and unaffected_files.items() <= data_files(quarantine.path).items()
    )


def make_daily_orders_df(spark, *day_amounts: tuple[str, int]):
    base_order = {
        "r_year": "2025",
        "r_month": "1",
        "product": "pour",
        "number": 1,
        "name": "Private",
    }
    return frame(
        spark,
        SHOP_ORDER_SCHEMA,
        [
            base_order | {"r_day": day, "total_amount": amount}
            for day, amount in day_amounts
        ],
    )


def test_loader_reads_only_changed_marked_partitions(spark, folder):
    orders = Table(spark, f"{folder}/orders", SHOP_ORDER_SCHEMA, DAY_PARTITION_COLUMNS)
    orders.append(make_daily_orders_df(spark, ("1", 1), ("2", 2), ("3", 4)))
    unchanged_dir, changed_dir, unmarked_dir = orders.partition_folders()
    orders.mark([unchanged_dir, changed_dir])
    SalesLoader(orders, folder).load()
    for path in [*data_files(unchanged_dir), *data_files(unmarked_dir)]:
        # Corrupt the file so that the load fails if it is opened.
        path.write_text("not parquet")
    orders.append(make_daily_orders_df(spark, ("2", 8)))
    loader = SalesLoader(orders, folder)
    loader.load()
    assert rows(loader.sales.read().select("r_day", "revenue")) == [("1", 1), ("2", 10)]
    loads_df = loader.loads.read().select("run_no", "r_day", "reloaded")
    assert rows(loads_df) == [(1, "1", False), (1, "2", False), (2, "2", True)]
    files_before = data_files(folder)
    loader.load()
    assert data_files(folder) == files_before


def test_retention_counts_orders_once_despite_crash_and_late_arrivals(
    spark, folder, monkeypatch
):
    orders = Table(spark, f"{folder}/orders", SHOP_ORDER_SCHEMA, DAY_PARTITION_COLUMNS)
    orders.append(make_daily_orders_df(spark, ("1", 1), ("02", 2), ("3", 4), ("x", 8)))
    orders.mark(orders.partition_folders())
    retention = RetentionManager(orders, folder)
    cutoff_date = F.lit("2025-01-03").cast("date")
    retained_files = data_files(f"{orders.path}/r_year=2025/r_month=1/r_day=3")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_drop = orders.drop_partitions
        patch.setattr(
            orders,
            "drop_partitions",
            lambda partitions: original_drop([min(partitions)]) or 1 / 0,
        )
        retention.expire(cutoff_date)
    orders.append(make_daily_orders_df(spark, ("1", 16), ("02", 32)))
    for _ in range(2):
        retention.expire(cutoff_date)
        report_df = retention.report().select(
            "r_day", "status", "revenue", "remaining_orders"
        )
        assert rows(report_df) == [
            ("02", "expired", 34, 0),
            ("1", "expired", 17, 0),
            ("3", "kept", 4, 1),
            ("x", "undated", 8, 1),
        ]
    assert (
        len(list(Path(orders.path).rglob("*.parquet")))
        == len(orders.marked_folders())
        == 2
    )
    assert (
        retained_files.items() <= data_files(orders.path).items()
        and not orders.leftovers()
    )

"""Tests for query plans and for large-data and skew code paths, forced on small inputs."""

import random
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brewline.operators import baselines, monitoring
from brewline.operators.joins import lookup
from brewline.operators.linking import connected_components, find_linked_accounts
from brewline.operators.log_health import find_offset_gaps
from brewline.operators.ordered import (
    with_preceding_max,
    with_preceding_sum,
    with_row_number,
)
from brewline.operators.prices import join_prices_as_of
from brewline.plans import named_queries
from brewline.plans.expected import load_expected_sql
from brewline.session import overridden
from brewline.sinks import upkeep
from brewline.sources.tables import read_table
from brewline.workspace import new_scratch_folder
from tests.support import (
    assert_tables_equal,
    query_duckdb,
    frame,
    get_executed_plan,
    rows,
    time,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


def earlier(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: half share a hot key, a quarter have a null key, and most tie on time."""
    return spark.range(5_000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN string(id % 7) ELSE 'hot' END AS key",
        "if(id % 3 = 0, nullif(hash(id) % 50, 0), 1) AS moment",
        "nullif(hash(id, 1) % 1000, 5) AS value",
    )


def test_blockwise_running_max_matches_window_function(lopsided):
    # Groups of tied timestamps, several per second at the start and hours apart at the end.
    events_df = lopsided.withColumn(
        "at", F.expr("timestamp_micros(bigint(pow(id div 5, 4)))")
    )
    window_spec = Window.partitionBy("key").orderBy(F.unix_micros("at"))
    expected_max = F.max("value").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    result = with_preceding_max(events_df, ["key"], "at", "value", "top")
    assert_tables_equal(result, events_df.withColumn("top", expected_max))
    assert "Join" not in get_executed_plan(result)


def test_range_partitioned_running_sum_matches_window_function(spark, lopsided):
    with overridden(spark, NO_COALESCE_SETTINGS):
        result = with_preceding_sum(
            lopsided, ["key"], ["moment", "id"], F.col("value"), "sum"
        )
    expected_sum = F.sum("value").over(
        earlier(Window.partitionBy("key").orderBy("moment", "id"))
    )
    assert_tables_equal(result, lopsided.withColumn("sum", F.zeroifnull(expected_sum)))


def test_distributed_row_numbers_match_window_function(spark, lopsided, folder):
    sort_columns = [F.col("moment").asc_nulls_last(), F.col("id")]
    with overridden(spark, NO_COALESCE_SETTINGS):
        result = with_row_number(lopsided, sort_columns, "n", folder)
    assert len(result.inputFiles()) == 8
    expected_row_number = (
        F.row_number().over(Window.orderBy(*sort_columns)).cast("bigint") - 1
    )
    assert_tables_equal(result, lopsided.withColumn("n", expected_row_number))


def test_finds_offset_gaps_across_block_boundaries(spark, awkward_dir):
    gaps = find_offset_gaps(
        read_table(spark, awkward_dir, "topic_messages"), block_bits=2
    )
    assert_tables_equal(
        gaps, query_duckdb(awkward_dir, load_expected_sql("topic_offset_gaps"))
    )


def test_anomalies_are_unchanged_with_small_block_size(spark, data_dir):
    revenue_df = monitoring.minute_revenue(read_table(spark, data_dir, "shop_orders"))
    expected = query_duckdb(data_dir, load_expected_sql("minute_revenue_anomalies"))
    assert_tables_equal(
        monitoring.detect_revenue_anomalies(revenue_df, stretch=61), expected
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    revenues = [10] * 20 + [12] * 20 + [100, 10_000, 1_000_000]
    minute_revenue = [
        ("pour", time(f"10:{minute:02d}"), value)
        for minute, value in enumerate(revenues)
    ]
    minute_revenue = frame(
        spark, "product string, window_start timestamp, revenue bigint", minute_revenue
    )
    assert rows(baselines.sigma_clipped_baselines(minute_revenue)) == [
        ("pour", 10, 43, 40, 3, 11.0, 1.0)
    ]


@pytest.mark.parametrize(
    "name", ["late_orders", "marker_delay_sweep", "resume_from_group_offsets"]
)
def test_queries_do_not_require_broadcast_joins(spark, awkward_dir, name):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = named_queries()[name](spark, awkward_dir)
        assert_tables_equal(result, query_duckdb(awkward_dir, load_expected_sql(name)))
    assert "Broadcast" not in get_executed_plan(result)


def test_customer_erasure_is_unchanged_without_broadcast(
    spark, awkward_dir, monkeypatch
):
    erase_without_broadcast = partial(upkeep.erase_customers, broadcast_bytes=0)
    monkeypatch.setattr(upkeep, "erase_customers", erase_without_broadcast)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = named_queries()["erase_customers"](spark, awkward_dir)
    assert_tables_equal(
        result, query_duckdb(awkward_dir, load_expected_sql("erase_customers"))
    )


def test_as_of_price_join_is_unchanged_without_broadcast(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, "web_orders")
    orders = orders.select("myuuid", "event_time", "coffee", "num_ordered")
    price_changes = read_table(spark, awkward_dir, "price_changes")
    with overridden(spark, SKEW_JOIN_SETTINGS):
        priced_df = join_prices_as_of(orders, price_changes, short_history=0)
        assert_tables_equal(
            priced_df,
            query_duckdb(awkward_dir, load_expected_sql("reprice_orders_as_of")),
        )
    assert "Broadcast" not in get_executed_plan(priced_df)


def test_lookup_without_broadcast_uses_skew_join(spark):
    ids_df = spark.range(90_000, numPartitions=8)
    orders = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id))")
    with overridden(spark, SKEW_JOIN_SETTINGS):
        joined_df = lookup(orders, orders.groupBy("key").count(), "key")
        assert len(joined_df.toArrow()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(2_000), 2_000)
    edges = [
        *pairwise(chain),
        *((5_000, leaf) for leaf in range(5_001, 6_000)),
        *(
            (rng.randrange(7_000, 9_000), rng.randrange(7_000, 9_000))
            for _ in range(1_100)
        ),
    ]
    expected: dict[int, set] = {}
    for src, dst in edges:
        if src != dst:
            smaller, larger = sorted(
                (expected.get(src, {src}), expected.get(dst, {dst})), key=len
            )
            larger |= smaller
            expected.update(dict.fromkeys({*smaller, src, dst}, larger))

    actual: dict[int, set] = {}
    for node, component in rows(
        connected_components(frame(spark, "a int, b int", edges))
    ):
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_card_shared_by_many_accounts_forms_one_group(spark):
    orders = spark.range(90_000).selectExpr(
        "lpad(id, 6, '0') AS account",
        "lpad(if(id % 3 = 0, 0, id), 16, '0') AS ccnum",
        "'' AS email",
    )
    group_sizes = (
        find_linked_accounts(orders)
        .groupBy("group_size")
        .agg(F.count("*"), F.min("group_account"))
    )
    assert rows(group_sizes) == [(1, 60_000, "000001"), (30_000, 30_000, "000000")]


@pytest.mark.parametrize(
    "name, unread",
    [
        ("topic_offset_gaps", "payload"),
        ("consumer_lag_history", "payload"),
        ("late_orders", "address"),
        ("daily_sales_report", "address"),
        ("order_silences", "account"),
        ("rollup_stats_hour_day", "myuuid"),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, name, unread):
    plan = get_executed_plan(named_queries()[name](spark, small_dir))
    assert "FileScan parquet" in plan and f"{unread}#" not in plan


def test_top_accounts_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(named_queries()["top_accounts_per_day"](spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert plan.count("FileScan") == 1


def test_only_large_single_file_tables_are_repartitioned(
    spark, given_tables, awkward_dir, monkeypatch
):
    monkeypatch.setattr("brewline.sources.tables.core_count", lambda _: 8)
    input_dirs = [given_tables / "sf0.1", given_tables / "sf0.001", awkward_dir]
    tables = [
        read_table(spark, str(input_dir), "web_records", spread=True)
        for input_dir in input_dirs
    ]
    assert ["Exchange" in get_executed_plan(table) for table in tables] == [
        True,
        False,
        False,
    ]


def test_backlog_is_stored_in_micro_batches_without_making_orders_late(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("brewline.sources.tables.ROW_GROUP_BYTES", 1)
    result = named_queries()["topic_order_job"](spark, awkward_dir, str(tmp_path))
    assert_tables_equal(
        result, query_duckdb(awkward_dir, load_expected_sql("topic_order_job"))
    )
    assert len(list(tmp_path.glob("checkpoints/orders/commits/[0-9]*"))) == 2


def test_scratch_folders_are_under_session_checkpoint_dir(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", folder)
    assert new_scratch_folder(session, "work").startswith(f"{folder}/brewline/work-")

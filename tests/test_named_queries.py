"""Test named queries against reference SQL wherever the result can be expressed in SQL."""

import pytest

from brewline.plans import named_queries
from tests.support import assert_tables_equal, query_duckdb, rows

QUERIES = named_queries()


def test_validation_routes_each_order_to_exactly_one_table(spark, awkward_dir, folder):
    for _ in range(2):
        QUERIES["validate_web_orders"](spark, awkward_dir, folder)
    clean_df, quarantined_df = (
        spark.read.parquet(f"{folder}/validated/outcome={name}")
        for name in ("clean", "quarantine")
    )
    assert_tables_equal(
        clean_df.union(quarantined_df).drop("reasons"),
        query_duckdb(awkward_dir, "FROM web_orders"),
    )
    assert rows(clean_df.select("reasons").distinct()) == [("",)]


def test_pricing_reports_coffees_with_conflicting_prices(
    spark, awkward_dir, folder, caplog
):
    QUERIES["stream_price_from_list"](spark, awkward_dir, folder)
    conflicts_sql = (
        "SELECT coffee FROM price_list GROUP BY 1 HAVING count(DISTINCT unit_price) > 1"
    )
    conflicts_df = spark.read.parquet(f"{folder}/price_conflicts").select("coffee")
    assert_tables_equal(
        conflicts_df,
        query_duckdb(awkward_dir, f"{conflicts_sql} AND coffee IS NOT NULL"),
    )
    assert f"{folder}/price_conflicts" in caplog.text

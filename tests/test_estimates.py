"""Test approximate aggregates and ML models against exact results and held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewline.functions.clock import at
from brewline.operators import forecast, segments, sketches
from brewline.operators.lateness import daily_delay_quantiles
from brewline.plans.customers import queries as customers
from brewline.plans.lateness.queries import approx_delay_quantiles
from brewline.plans.sales import queries as sales
from brewline.plans.statistics.queries import stream_approx_total_quantiles
from brewline.sources.tables import read_table
from tests.support import (
    to_normalized_arrow,
    assert_tables_equal,
    query_duckdb,
    frame,
    records,
    rows,
)


def assert_quantiles(
    result, exact, keys, quantiles: dict[str, float], tolerance: float
) -> None:
    result = to_normalized_arrow(result)
    assert_tables_equal(
        result.drop_columns(list(quantiles)), exact.drop_columns("sample")
    )
    samples = {
        tuple(row[key] for key in keys): sorted(row["sample"]) for row in records(exact)
    }
    for row in records(result):
        sample = samples[tuple(row[key] for key in keys)]
        for name, probability in quantiles.items():
            lower_rank = bisect_left(sample, row[name])
            upper_rank = bisect_right(sample, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + tolerance) * len(sample)
            assert upper_rank >= (probability - tolerance) * len(sample)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """WITH delays AS (
               SELECT channel, arrived_at::DATE AS arrival_date,
                      (epoch_us(arrived_at) - epoch_us(event_time)) // 1000 AS delay
               FROM (SELECT 'shop' AS channel, * FROM shop_orders
                     UNION ALL BY NAME SELECT 'web' AS channel, * FROM web_orders))
           SELECT channel, arrival_date, count(*) AS orders,
                  count(*) FILTER (delay > 5000) AS over_5s,
                  max(delay) AS max_delay_ms, list(delay) AS sample
           FROM delays WHERE delay IS NOT NULL GROUP BY 1, 2""",
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    result = approx_delay_quantiles(spark, data_dir)
    assert_quantiles(result, exact, ["channel", "arrival_date"], quantiles, 0.001)


def test_delay_quantiles_stay_accurate_when_sketches_are_compressed_and_merged(spark):
    orders = spark.range(1_000_000, numPartitions=37).selectExpr(
        "timestamp_millis(2000000) AS arrived_at",
        "timestamp_millis(2000000 - id * 7919 % 1000000) AS event_time",
    )
    (row,) = records(daily_delay_quantiles(orders))
    actual = [row["p50_ms"], row["p95_ms"], row["p99_ms"]]
    assert actual == pytest.approx([500_000, 950_000, 990_000], abs=1_000)


def test_streaming_total_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT ${window:hour}, product, count(*) AS orders, list(total_amount) AS sample
           FROM shop_orders
           WHERE total_amount IS NOT NULL AND window_end <= ${watermark:shop_orders}
           GROUP BY 1, 2, 3""",
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    result = stream_approx_total_quantiles(spark, data_dir)
    assert_quantiles(result, exact, ["window_start", "product"], quantiles, 0.01)


def test_hourly_and_daily_distinct_account_estimates_are_within_tolerance(
    spark, data_dir
):
    exact = query_duckdb(
        data_dir,
        """SELECT grain, date_trunc(grain, event_time) AS window_start, coffee, count(*) AS orders,
                  count(DISTINCT account) AS approx_accounts
           FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM web_orders)
           WHERE event_time IS NOT NULL AND account IS NOT NULL GROUP BY 1, 2, 3""",
    )
    result = to_normalized_arrow(customers.approx_accounts_per_hour(spark, data_dir))
    assert result.schema == exact.schema
    for actual, expected in zip(rows(result), rows(exact), strict=True):
        assert actual[:-1] == expected[:-1]
        assert actual[-1] == pytest.approx(expected[-1], rel=0.05)


def test_high_cardinality_account_estimates_ignore_duplicates_and_row_order(spark):
    orders = spark.range(300_000).selectExpr(
        "timestamp_seconds(id % 3 * 3600) AS event_time",
        "'pour' AS coffee",
        "string(id div 2) AS account",
    )
    estimate, estimate_with_duplicates = (
        rows(
            sketches.estimate_distinct_accounts(
                sketches.build_hourly_account_sketches(df), "day"
            )
        )[0][-1]
        for df in (orders, orders.union(orders).repartition(5))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(150_000, rel=0.05)


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)::BIGINT
           FROM (UNPIVOT (SELECT account, ccnum, ip FROM web_orders) ON account, ccnum, ip)
           GROUP BY 1, 2""",
    )
    counts = {
        (field, value): (count, total) for field, value, count, total in rows(exact)
    }
    heavy_hitters = rows(customers.approx_heavy_keys(spark, data_dir))
    frequent_keys = {
        key for key, (count, total) in counts.items() if count >= 0.01 * total
    }
    assert frequent_keys <= {row[:2] for row in heavy_hitters}
    for field, value, estimate, field_rows in heavy_hitters:
        count, total = counts[field, value]
        assert field_rows == total and count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000, numPartitions=100).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 10200 THEN ''
                WHEN id % 205 = 1 THEN 'rare' ELSE string(id) END AS key"""
    )
    estimates = {
        row[1]: row[2] for row in rows(sketches.find_heavy_hitters(df, ["key"]))
    }
    assert estimates == pytest.approx({"spread": 10_000, "": 10_098}, abs=2_000)


def scatter(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)


def test_segments_converge_with_inertia_no_worse_than_favorite_coffee_baseline(
    spark, data_dir
):
    result = to_normalized_arrow(customers.account_segments(spark, data_dir))
    profiles = query_duckdb(
        data_dir,
        """SELECT account, count(*) AS orders, avg((coffee = 'pour')::INT) AS pour_share,
                  avg((coffee = 'latte')::INT) AS latte_share,
                  avg((coffee = 'mocha')::INT) AS mocha_share, avg(num_ordered) AS mean_cups
           FROM web_orders
           WHERE account IS NOT NULL AND coffee IN ('pour', 'latte', 'mocha')
             AND num_ordered BETWEEN 1 AND 10
           GROUP BY 1""",
    )
    assert_tables_equal(result.drop_columns("segment"), profiles)
    if len(result):
        pdf = result.to_pandas()
        shares = pdf[segments.SHARE_COLUMNS].to_numpy()
        labels = pdf["segment"].to_numpy()
        points = np.column_stack([shares, pdf["mean_cups"] / 10])
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
            axis=1
        )
        assert (nearest_labels == labels).mean() >= 0.95
        assert scatter(points, labels) <= scatter(points, shares.argmax(axis=1))


def test_segments_do_not_depend_on_partitioning(spark, small_dir):
    profiles = segments.account_profiles(read_table(spark, small_dir, "web_orders"))
    assert_tables_equal(
        *(segments.with_segments(profiles.repartition(n)) for n in (1, 7))
    )


def test_identical_account_profiles_form_one_segment(spark):
    input_rows = [(account, "mocha", 2) for account in "abc"]
    orders = frame(spark, "account string, coffee string, num_ordered int", input_rows)
    segmented = segments.with_segments(segments.account_profiles(orders))
    assert rows(segmented.select("segment")) == [(2,)] * 3


def test_forecast_holdout_error_is_within_tolerance_of_baseline(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """WITH hours AS (
               SELECT unnest(['pour', 'latte', 'mocha']) AS coffee, range AS hour_start
               FROM range(TIMESTAMP '2024-12-23', TIMESTAMP '2025-01-06', INTERVAL 1 HOUR)
           ), counts AS (
               SELECT coffee, hour_start, count(event_time) AS actual_orders
               FROM hours
               LEFT JOIN (SELECT *, date_trunc('hour', event_time) AS hour_start FROM web_orders)
               USING (coffee, hour_start) GROUP BY 1, 2)
           SELECT *, avg(actual_orders) FILTER (hour_start < '2025-01-03')
                         OVER (PARTITION BY coffee, hour(hour_start)) AS baseline_orders
           FROM counts QUALIFY hour_start >= '2025-01-03'""",
    )
    result = to_normalized_arrow(sales.forecast_hourly_orders(spark, data_dir))
    assert_tables_equal(result.drop_columns("forecast_orders"), exact)
    pdf = result.to_pandas()
    assert (
        len(pdf) == 216
        and pdf["forecast_orders"].between(0, np.inf, inclusive="left").all()
    )
    baseline_error, forecast_error = (
        ((pdf[name] - pdf["actual_orders"]) ** 2).sum()
        for name in ("baseline_orders", "forecast_orders")
    )
    assert forecast_error <= 1.25 * baseline_error


def test_forecast_has_no_data_leakage(spark, small_dir):
    orders = read_table(spark, small_dir, "web_orders")
    period = (
        sales.TRAINING_START,
        sales.FORECAST_START,
        sales.FORECAST_START + sales.FORECAST_HORIZON,
    )
    with_future, without_future = (
        forecast.forecast_hourly_orders(df, *period).drop("actual_orders")
        for df in (orders, orders.where(F.col("event_time") < at(sales.FORECAST_START)))
    )
    assert rows(with_future) == rows(without_future)

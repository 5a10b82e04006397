"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A Theta sketch keeps the 2**13 smallest hashes: exact below that, about 1.1% error above.
SKETCH_BITS = 13

# Counters per top-k sketch. Bounds the estimation error to less than 0.05% of the row count.
MAX_TRACKED_VALUES = 6_000
# Per-task sketches are first merged in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 64


def build_hourly_account_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a storable Theta sketch of accounts per hour and coffee.

    The sketches are unaffected by row order and duplicates. Accounts are hashed first because the
    sketch would skip empty strings.
    """
    return (
        orders.dropna(subset=["event_time", "account"])
        .groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "coffee")
        .agg(
            F.count("*").alias("orders"),
            F.theta_sketch_agg(F.xxhash64("account"), SKETCH_BITS).alias("accounts"),
        )
    )


def estimate_distinct_accounts(sketches: DataFrame, grain: str) -> DataFrame:
    """Merge hourly sketches to estimate distinct accounts per coffee and ``grain`` (e.g. day)."""
    merged_sketch = F.theta_union_agg("accounts", SKETCH_BITS)
    return sketches.groupBy(
        F.lit(grain).alias("grain"),
        F.date_trunc(grain, "window_start").alias("window_start"),
        "coffee",
    ).agg(
        F.sum("orders").alias("orders"),
        F.theta_sketch_estimate(merged_sketch).alias("approx_accounts"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the frequent values of each string column in one scan, shuffling only sketches.

    A value in at least ``min_share`` of a column's non-null rows is always returned; one with less
    than half that share never is.
    """
    top_k = int(2 / min_share)
    if top_k * 8 > MAX_TRACKED_VALUES:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the summary's error"
        )
    values = df.unpivot([], list(columns), "field_name", "field_value").dropna()
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    partial_sketches = values.groupBy(
        "field_name",
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group"),
    ).agg(
        F.count("*").alias("field_rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col("field_value"), max_tracked
        ).alias("summary"),
    )
    merged_sketches = partial_sketches.groupBy("field_name").agg(
        F.sum("field_rows").alias("field_rows"),
        F.call_function("approx_top_k_combine", F.col("summary"), max_tracked).alias(
            "summary"
        ),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("summary"), F.lit(top_k)
    )
    return (
        merged_sketches.select(
            "field_name",
            F.inline(candidates).alias("field_value", "approx_orders"),
            "field_rows",
        )
        # The threshold is midway between the guaranteed inclusion and exclusion bounds.
        .filter(F.col("approx_orders") >= 0.75 * min_share * F.col("field_rows"))
    )

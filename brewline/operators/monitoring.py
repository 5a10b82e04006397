"""Per-minute order monitoring: activity gaps and anomalies against a rolling baseline.

All operators first aggregate the orders to one row per product and minute.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions.clock import MINUTE, minute_start
from brewline.functions.statistics import deviation_from_sums, is_outlier, whole
from brewline.operators.ordered import with_preceding_sum, with_previous_row

# Number of a product's minutes that are processed together in one task.
BLOCK_MINUTES = 4096


def find_activity_gaps(
    orders: DataFrame, *keys: str, min_gap: timedelta = 15 * MINUTE
) -> DataFrame:
    """Return gaps of at least ``min_gap`` between minutes with orders, for each key."""
    timestamped = orders.filter(F.col("event_time").isNotNull())
    active_minutes = timestamped.select(
        *keys, minute_start().alias("minute")
    ).distinct()
    start = F.col("previous.minute") + MINUTE
    end = F.col("minute")
    return (
        with_previous_row(active_minutes, keys, "minute", [F.to_date("minute")])
        .filter(start + min_gap <= end)
        .select(
            *keys,
            start.alias("silence_start"),
            end.alias("silence_end"),
            F.timestamp_diff("MINUTE", start, end).alias("silent_minutes"),
        )
    )


def minute_revenue(orders: DataFrame) -> DataFrame:
    """Sum non-null totals into ``revenue`` per product and minute. Totals must be integers."""
    return (
        orders.dropna(subset=["event_time", "total_amount"])
        .groupBy("product", minute_start().alias("window_start"))
        .agg(F.sum("total_amount").alias("revenue"))
    )


def detect_revenue_anomalies(
    revenue_df: DataFrame,
    lookback: int = 60,
    min_periods: int = 10,
    z_threshold: int = 3,
    stretch: int = BLOCK_MINUTES,
) -> DataFrame:
    """Return minutes whose revenue is an outlier against the product's previous active minutes.

    Each product's minutes are numbered and split into blocks of ``stretch`` rows. The last
    ``lookback`` rows of each block are copied to the next, so blocks can be scored independently.
    """
    if stretch < lookback:
        raise ValueError("a stretch must be at least as long as the history")
    # Count non-null revenues instead of rows so the numbering reuses the same shuffle.
    increment = F.expr("int(revenue IS NOT NULL)")
    days = [F.to_date("window_start")]
    numbered = with_preceding_sum(
        revenue_df, ["product"], ["window_start"], increment, "number", days
    )
    own_block, last_block = (
        F.floor((F.col("number") + offset) / stretch) for offset in (0, lookback)
    )
    replicated = numbered.withColumn(
        "stretch", F.explode(F.sequence(own_block, last_block))
    )

    revenue = F.col("revenue")
    block_window = Window.partitionBy("product", "stretch").orderBy("number")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    running_sums = replicated.withColumns(
        {
            "total": F.sum(revenue).over(preceding_window),
            "squares": F.sum(whole(revenue) * revenue).over(preceding_window),
        }
    )
    # Subtracting two running sums keeps the cost independent of the lookback length.
    rolling_sums = {
        name: F.col(name) - F.zeroifnull(F.lag(name, lookback).over(block_window))
        for name in ("total", "squares")
    }
    baseline = running_sums.withColumns(
        rolling_sums | {"size": F.least("number", F.lit(lookback))}
    )
    stat_cols = "size", "total", "squares"
    mean = F.try_divide("total", "size")
    stddev = deviation_from_sums(*stat_cols)
    return baseline.filter(
        (F.col("stretch") == own_block)
        & (F.col("size") >= min_periods)
        & (stddev > 0)
        & is_outlier(revenue, *stat_cols, z_threshold)
    ).select(
        "window_start",
        "product",
        revenue.cast("double").alias("sum_total_amount"),
        F.col("size").cast("int").alias("baseline_minutes"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        ((revenue - mean) / stddev).alias("z_score"),
    )

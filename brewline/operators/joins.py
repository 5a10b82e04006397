"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.workspace import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    within: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to a lookup table with one row per key.

    The lookup table is materialized first, so Spark broadcasts it if its actual size is below the
    session's threshold, without shuffling ``df``. Above the threshold both sides are plain
    shuffles, the only plan shape in which adaptive query execution splits skewed partitions.
    """
    return join_null_safe(df, materialize(lookup_df, "lookup", within), keys, how)

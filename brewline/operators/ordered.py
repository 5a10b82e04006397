"""Running aggregates over ordered rows that avoid sorting an entire group in one task.

A standard window processes each group in a single task, which does not scale to a topic partition
or the full order history. These operators split the sort range into blocks and run a window within
each block. The aggregate of the preceding blocks is prepended as a carry-in row, so the data is
shuffled once and never joined. The carry-in is itself a running aggregate over one row per block.

``blocks`` lists the block keys from coarse to fine, such as a timestamp's hour and second. Each
must increase monotonically with the sort order and contain a bounded number of next-level blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from brewline.workspace import materialize

# monotonically_increasing_id uses this many low bits for the row index, below the partition ID.
_ROW_BITS = 33


def time_blocks(time_col: str) -> list[Column]:
    """Return hour and second block keys, limiting each block to a million distinct timestamps."""
    return [F.date_trunc(unit, time_col) for unit in ("hour", "second")]


def with_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    reduced_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the group's maximum ``value_col`` at a strictly earlier ``time_col``.

    Rows with the same timestamp go to one task, so pre-aggregate them. Optionally pass the
    unaggregated rows as ``reduced_from`` to compute block maxima without a second large shuffle.
    """
    window = Window.orderBy(F.unix_micros(time_col)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    blocks = time_blocks(time_col)
    return _running(
        df,
        group_cols,
        blocks,
        window,
        F.max,
        F.col(value_col),
        output_col,
        reduced_from,
    )


def with_reverse_running_min(
    df: DataFrame, minute_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``value_col`` over the current and all later minutes.

    Expects one row per minute.
    """
    reversed_days = [-F.unix_date(F.to_date(minute_col))]
    reversed_window = Window.orderBy(F.desc_nulls_first(minute_col))
    return _running(
        df, [], reversed_days, reversed_window, F.min, F.col(value_col), output_col
    )


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    blocks: Sequence[Column],
    *cols: str,
) -> DataFrame:
    """Add ``previous``: the prior row's ``order_col`` and ``cols``, null for a group's first row.

    ``order_col`` must be non-null and unique within a group.
    """
    row = F.struct(order_col, *cols)
    return _running(
        df,
        group_cols,
        blocks,
        _preceding_rows_window(order_col),
        F.max,
        row,
        "previous",
    )


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    blocks: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the group's preceding rows, 0 for the first.

    ``order_cols`` must be unique within a group and not all null. If ``blocks`` is omitted, range
    partitioning creates evenly sized blocks regardless of skew. Its boundaries are sampled, so the
    result is materialized before being read twice.
    """
    if blocks is None:
        partitioned = df.repartitionByRange(*group_cols, *order_cols)
        df = materialize(
            partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
        )
        blocks = [F.col("_range")]
    summed = _running(
        df,
        group_cols,
        blocks,
        _preceding_rows_window(*order_cols),
        F.sum,
        value,
        output_col,
    )
    return summed.withColumn(output_col, F.zeroifnull(output_col)).drop("_range")


def with_row_number(
    df: DataFrame, order_cols: Sequence[Column], output_col: str, scratch_dir: str
) -> DataFrame:
    """Add ``output_col``: the zero-based global row number, ordered by ``order_cols``.

    Rows are sorted once across the cluster and numbered per partition. The result is materialized
    in ``scratch_dir`` so that recomputation after executor loss cannot change it. Each partition's
    row numbers are then offset by the row count of the preceding partitions.
    """
    sorted_df = df.orderBy(*order_cols).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    materialized = materialize(sorted_df, "sorted", scratch_dir)
    block_df = materialized.withColumn("_block", F.shiftright("_id", _ROW_BITS))
    block_sizes = block_df.groupBy("_block").agg(F.count("*").alias("_rows"))
    block_offset = F.zeroifnull(F.sum("_rows").over(_preceding_rows_window("_block")))
    offsets = block_sizes.select("_block", block_offset.alias("_start"))
    row_number = F.col("_start") + F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    # One row per shuffle partition, so the broadcast size is bounded by config, not data volume.
    return block_df.join(F.broadcast(offsets), "_block").select(
        *df.columns, row_number.alias(output_col)
    )


def _running(
    df: DataFrame,
    group_cols: Sequence[str],
    blocks: Sequence[Column],
    window: WindowSpec,
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
    reduced_from: DataFrame | None = None,
) -> DataFrame:
    block_cols = [f"_block_{depth}" for depth in range(len(blocks))]
    helper_cols = dict(zip(block_cols, blocks)) | {"_value": value}

    def prefix_scan(
        target: DataFrame, source: DataFrame, depth: int, frame: WindowSpec
    ) -> DataFrame:
        """Replace ``_value`` in ``target`` with its running aggregate, using ``depth`` levels."""
        keys = [*group_cols, *block_cols[:depth]]
        target = target.withColumn("_is_own", F.lit(True))
        if depth:
            totals = source.groupBy(*keys).agg(agg_func("_value").alias("_value"))
            carry_in = prefix_scan(
                totals, totals, depth - 1, _preceding_rows_window(keys[-1])
            )
            # The carry-in row has a null sort key, so it sorts first within its block.
            target = target.unionByName(carry_in, allowMissingColumns=True)
        running_agg = agg_func("_value").over(frame.partitionBy(*keys))
        return (
            target.withColumn("_value", running_agg).filter("_is_own").drop("_is_own")
        )

    block_df = df.withColumns(helper_cols)
    source = block_df if reduced_from is None else reduced_from.withColumns(helper_cols)
    result = prefix_scan(block_df, source, len(block_cols), window)
    return result.drop(*block_cols).withColumnRenamed("_value", output_col)


def _preceding_rows_window(*order_cols: str) -> WindowSpec:
    return Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)

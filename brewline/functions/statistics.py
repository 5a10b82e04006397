"""Minimum, maximum, sum and population standard deviation of order totals.

``total_stats`` computes them in one aggregation. When results are merged later (late data, hourly
rollups), a partial aggregate called a *summary* is stored instead. It holds exact decimal sums, so
merging is order-independent and the standard deviation avoids catastrophic cancellation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = Column | str


def total_stats(amount_col: str = "total_amount") -> list[Column]:
    """Return the min, max, sum and standard deviation aggregates. Null amounts are ignored."""
    return _build_stat_columns(
        *(f"{name}({amount_col})" for name in ("min", "max", "sum", "stddev_pop"))
    )


def summarize(amount_col: str = "total_amount") -> list[Column]:
    """Return aggregates that reduce amounts with cent precision to a mergeable summary."""
    decimal_amount = f"CAST({amount_col} AS decimal(14,2))"
    return _aliased_columns(
        orders="count(*)",
        amounts=f"count({amount_col})",
        least=f"min({decimal_amount})",
        greatest=f"max({decimal_amount})",
        amount_sum=f"CAST(sum({decimal_amount}) AS decimal(34,2))",
        square_sum=f"sum({decimal_amount} * {decimal_amount})",
    )


def merge_summaries() -> list[Column]:
    """Return aggregates that merge summaries into one with the same schema."""
    return _aliased_columns(
        orders="sum(orders)",
        amounts="sum(amounts)",
        least="min(least)",
        greatest="max(greatest)",
        amount_sum="CAST(sum(amount_sum) AS decimal(34,2))",
        square_sum="sum(square_sum)",
    )


def stats_from_summary() -> list[Column]:
    """Derive the min, max, sum and standard deviation from a summary row."""
    cents = "CAST(amount_sum * 100 AS decimal(38,0))"
    square_cents = "CAST(square_sum * 10000 AS decimal(38,0))"
    stddev = (
        f"try_divide(sqrt(amounts * {square_cents} - {cents} * {cents}), amounts * 100)"
    )
    return _build_stat_columns("least", "greatest", "amount_sum", stddev)


def whole(number: Number) -> Column:
    """Cast to decimal(38,0) for exact integer arithmetic."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(38,0)")


def scaled_variance(count: Number, total: Number, sum_squares: Number) -> Column:
    """Return the exact population variance of integers, multiplied by their count squared."""
    exact_total = whole(total)
    return whole(count) * whole(sum_squares) - exact_total * exact_total


def deviation_from_sums(count: Number, total: Number, sum_squares: Number) -> Column:
    return F.try_divide(F.sqrt(scaled_variance(count, total, sum_squares)), count)


def is_outlier(
    value: Number, count: Number, total: Number, sum_squares: Number, z_threshold: int
) -> Column:
    """Check whether an integer is more than ``z_threshold`` standard deviations from the mean.

    Both sides are squared and scaled to integers, so floating-point error cannot cause a value
    exactly at the threshold to be flagged.
    """
    scaled_distance = whole(count) * whole(value) - whole(total)
    return scaled_distance * scaled_distance > z_threshold**2 * scaled_variance(
        count, total, sum_squares
    )


def _build_stat_columns(
    min_expr: str, max_expr: str, sum_expr: str, stddev_expr: str
) -> list[Column]:
    return _aliased_columns(
        min_total_amount=f"double({min_expr})",
        max_total_amount=f"double({max_expr})",
        sum_total_amount=f"double({sum_expr})",
        stddev_total_amount=f"if({min_expr} = {max_expr}, 0, {stddev_expr})",
    )


def _aliased_columns(**expressions: str) -> list[Column]:
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]

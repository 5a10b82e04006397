"""Sigma-clipped baselines of per-minute revenue, by product and hour of day.

Sigma clipping repeatedly drops minutes that are too far from the mean of the remaining ones, until
it converges. A group's remaining values always form a range, so each pass needs only one summary
row per group from the previous pass, and no group is ever collected on a single node.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brewline.functions.statistics import deviation_from_sums, is_outlier, whole
from brewline.operators.joins import join_null_safe
from brewline.workspace import materialize, scratch_folder

_GROUP_KEYS = ["product", "hour_of_day"]
_SUM_COLUMNS = ("size", "total", "squares")


def sigma_clipped_baselines(minute_stats: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute the mean and standard deviation of per-minute ``revenue`` after sigma clipping.

    ``revenue`` must be integer-valued.
    """
    minute_revenue = minute_stats.select(
        "product", F.hour("window_start").alias("hour_of_day"), "revenue"
    )
    with scratch_folder(minute_stats.sparkSession, "clipping") as scratch_dir:
        pass_stats = _run_clipping_passes(
            materialize(minute_revenue, "minutes", scratch_dir),
            num_stddevs,
            scratch_dir,
        )
        clipped = pass_stats.groupBy(_GROUP_KEYS).agg(
            F.max("size").alias("all_minutes"),
            F.expr("int(count(*) - 1)").alias("rounds"),
            F.min(F.struct(*_SUM_COLUMNS)).alias("final"),
        )
        clipped = materialize(clipped, "baselines").select("*", "final.*")
    return clipped.select(
        *_GROUP_KEYS,
        "all_minutes",
        F.col("size").alias("kept_minutes"),
        "rounds",
        F.expr("total / size").alias("baseline_mean"),
        deviation_from_sums(*_SUM_COLUMNS).alias("baseline_stddev"),
    )


def _run_clipping_passes(
    minute_revenue: DataFrame, num_stddevs: int, scratch_dir: str
) -> DataFrame:
    """Return statistics per group and pass. Only groups with outliers left enter the next pass."""
    has_outlier = is_outlier("low", *_SUM_COLUMNS, num_stddevs) | is_outlier(
        "high", *_SUM_COLUMNS, num_stddevs
    )
    is_inlier = F.expr("revenue BETWEEN low AND high") & ~is_outlier(
        "revenue", *_SUM_COLUMNS, num_stddevs
    )
    inliers, history = minute_revenue, []
    while True:
        group_stats = inliers.groupBy(_GROUP_KEYS).agg(
            F.count("*").alias("size"),
            F.sum("revenue").alias("total"),
            F.sum(whole("revenue") * F.col("revenue")).alias("squares"),
            F.min("revenue").alias("low"),
            F.max("revenue").alias("high"),
        )
        outlier_metrics = Observation()
        group_stats = group_stats.observe(
            outlier_metrics, F.count_if(has_outlier).alias("groups")
        )
        history.append(materialize(group_stats, f"pass-{len(history)}", scratch_dir))
        if not outlier_metrics.get["groups"]:
            return reduce(DataFrame.union, history)
        inliers = join_null_safe(
            minute_revenue, history[-1].filter(has_outlier), _GROUP_KEYS
        ).filter(is_inlier)

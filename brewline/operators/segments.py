"""Customer segmentation using k-means on each account's product mix and mean order size.

MLlib's k-means initializes from a sample that depends on how the data is partitioned. Segments must
stay stable across table compaction, so this implementation initializes from each account's
favourite coffee and uses integer sums, which are independent of row order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions.pricing import MENU_PRICES
from brewline.operators.quality import QUANTITY_RANGE
from brewline.workspace import materialize, scratch_folder

SHARE_COLUMNS = [f"{coffee}_share" for coffee in MENU_PRICES]
NUM_SEGMENTS = 4

# Training stops when at most this fraction of the accounts would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

# Features are quantized to integer multiples of 1 / _GRID_RESOLUTION.
_GRID_RESOLUTION = 10_000
_FEATURE_COLUMNS = [f"axis_{i}" for i in range(len(SHARE_COLUMNS) + 1)]


def account_profiles(orders: DataFrame) -> DataFrame:
    """Aggregate valid orders per account into an order count, coffee shares and mean cups."""
    valid_orders = orders.filter(
        F.col("account").isNotNull()
        & F.col("coffee").isin(*MENU_PRICES)
        & F.col("num_ordered").between(*QUANTITY_RANGE)
    )
    count = F.count("*")
    shares = [
        F.expr(f"count_if(coffee = '{name}') / count(*) AS {name}_share")
        for name in MENU_PRICES
    ]
    return valid_orders.groupBy("account").agg(
        count.alias("orders"),
        *shares,
        (F.sum("num_ordered") / count).alias("mean_cups"),
    )


@dataclass(frozen=True)
class _ClusterStats:
    """Sufficient statistics for one cluster: size, per-feature sums and sums of squares."""

    size: int
    sums: list[int]
    squares: list[int]

    @property
    def centre(self) -> list[float]:
        return [total / self.size for total in self.sums]

    def scatter(self, axis: int) -> float:
        return (self.size * self.squares[axis] - self.sums[axis] ** 2) / self.size


def with_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segment`` to materialized account profiles.

    Most accounts have few orders, so many share the same feature vector. Training runs on the
    distinct vectors, weighted by account count.
    """
    if num_segments < len(SHARE_COLUMNS):
        raise ValueError("there is at least one segment per coffee on the menu")
    feature_exprs = zip(
        _FEATURE_COLUMNS, [*SHARE_COLUMNS, f"mean_cups / {QUANTITY_RANGE[1]}"]
    )
    features = profiles.selectExpr(
        "*",
        *[
            f"bigint(rint({expr} * {_GRID_RESOLUTION})) AS {col}"
            for col, expr in feature_exprs
        ],
    )
    with scratch_folder(profiles.sparkSession, "segments") as scratch_dir:
        points = features.groupBy(_FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
        segment_sql = _fit_kmeans(
            materialize(points, "points", scratch_dir), num_segments
        )
    return features.selectExpr(*profiles.columns, f"{segment_sql} AS segment")


def _fit_kmeans(points: DataFrame, num_segments: int) -> str:
    """Fit k-means and return a SQL expression that assigns each point to a segment.

    Each iteration is a single scan that collects a few sums per segment. No iteration increases the
    within-cluster variance beyond that of the initial grouping by favourite coffee.
    """
    segment_sql = _argmin_sql(
        {i: f"-{_FEATURE_COLUMNS[i]}" for i in range(len(SHARE_COLUMNS))}
    )
    clusters, _ = _compute_cluster_stats(points, segment_sql, segment_sql)

    while clusters and len(clusters) < num_segments:
        max_scatter, split_id, axis = max(
            (cluster.scatter(axis), cluster_id, axis)
            for cluster_id, cluster in clusters.items()
            for axis in range(len(_FEATURE_COLUMNS))
        )
        if max_scatter == 0:
            break
        split_sql = f"{segment_sql} = {split_id} AND {_FEATURE_COLUMNS[axis]} > {clusters[split_id].centre[axis]}D"
        new_id = min(set(range(num_segments)) - set(clusters))
        segment_sql = f"if({split_sql}, {new_id}, {segment_sql})"
        clusters, _ = _compute_cluster_stats(points, segment_sql, segment_sql)

    num_accounts = sum(cluster.size for cluster in clusters.values())
    while clusters:
        nearest_sql = _nearest_centroid_sql(clusters)
        updated_clusters, num_reassigned = _compute_cluster_stats(
            points, nearest_sql, segment_sql
        )
        if num_reassigned <= CONVERGENCE_THRESHOLD * num_accounts:
            break
        segment_sql, clusters = nearest_sql, updated_clusters
    return segment_sql


def _compute_cluster_stats(
    points: DataFrame, segment_sql: str, previous_sql: str
) -> tuple[dict[int, _ClusterStats], int]:
    """Return cluster statistics under ``segment_sql`` and the number of accounts reassigned
    relative to ``previous_sql``."""
    sums = ", ".join(f"sum(weight * {col})" for col in _FEATURE_COLUMNS)
    squares = ", ".join(f"sum(weight * {col} * {col})" for col in _FEATURE_COLUMNS)
    rows = (
        points.selectExpr(
            "*", f"{segment_sql} AS segment", f"{previous_sql} AS previous"
        )
        .groupBy("segment")
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr(f"array({sums}) AS sums"),
            F.expr(f"array({squares}) AS squares"),
            F.expr("sum(if(segment = previous, 0, weight)) AS moved"),
        )
        .collect()
    )
    clusters = {
        row.segment: _ClusterStats(row.size, row.sums, row.squares) for row in rows
    }
    return clusters, sum(row.moved for row in rows)


def _nearest_centroid_sql(clusters: dict[int, _ClusterStats]) -> str:
    """Build a SQL expression for the ID of the cluster with the nearest centroid."""
    return _argmin_sql(
        {
            cluster_id: " + ".join(
                f"pow({col} - {coord}D, 2)"
                for col, coord in zip(_FEATURE_COLUMNS, cluster.centre)
            )
            for cluster_id, cluster in sorted(clusters.items())
        }
    )


def _argmin_sql(scores: dict[int, str]) -> str:
    """Build a SQL expression for the key with the lowest score; ties go to the smallest key."""
    pairs = [
        f"struct({score} AS score, {key} AS number)" for key, score in scores.items()
    ]
    return f"array_min(array({', '.join(pairs)})).number"

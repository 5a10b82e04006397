"""Near-duplicate embedding detection via an exact cosine self-join with dual cover tree traversal.

Distinct vectors are sorted by nearest landmark and partitioned into equal-sized cells, each with
its own cover tree. A hierarchy of bounding balls is built over the cells. Spark traverses the
hierarchy top-down with joins, then tasks traverse the trees of the remaining cell pairs. Both
stages prune ball pairs entirely beyond the distance threshold, and count pairs entirely within it
by weight without enumerating their point pairs. This keeps large groups of duplicates cheap.
Cell pairs are batched into square tiles, so each tree is shuffled once per tile, not per pair.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors have no
tight bounding balls, so the cost is quadratic in the vector count, as for any exact method.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.cover_tree import (
    MARGIN,
    CoverTree,
    normalize_vectors,
    find_similar_node_pairs,
    cosine_to_distance,
    rescale_vectors,
)
from brewline.llm.groups import assign_component_ids, local_connected_components
from brewline.llm.rows import bounded_sample
from brewline.llm.tasks import prepare_executors
from brewline.operators.joins import lookup
from brewline.operators.ordered import with_preceding_sum
from brewline.session import core_count
from brewline.workspace import materialize, scratch_folder

# Each ball above the cells covers 2 ** _FANOUT_BITS consecutive balls of the level below.
_FANOUT_BITS = 5
_BALL_KEYS = ["dims", "level", "ball"]
_CELL_SCHEMA = """dims int, ball bigint, node bigint, weight bigint, radius double,
    centre array<double>, members array<bigint>, tree binary"""

# Limits per tile side on cell count and vector bytes. A single cell may exceed the byte limit.
_MAX_TILE_CELLS = 32
_MAX_TILE_BYTES = 32 * 2**20
_TILE_KEYS = ["dims", "row", "column"]


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    cell_size: int = 2048,
    n_landmarks: int = 1024,
) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) by similarity, returning one row per input row.

    Two rows are linked if and only if their double-precision cosine similarity is at least
    ``threshold``. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    minimum ID in the connected component, and ``kept`` is true if that is the row's own ID.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other.
    ``component_id`` is null only if the component has no non-null ID. ``cell_size`` and
    ``n_landmarks`` (the maximum number of sampled landmarks) affect partitioning, not the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    prepare_executors(vectors.sparkSession)
    rows = vectors.select(
        "vec_id", _valid_vector_or_null(F.col("embedding")).alias("vector")
    )
    grouped_by_vector = rows.filter("vector IS NOT NULL").groupBy("vector")
    points = grouped_by_vector.agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("leader")
    )
    points = materialize(
        points.withColumn("node", F.monotonically_increasing_id()), "points"
    )
    with scratch_folder(vectors.sparkSession, "cover-trees") as scratch_dir:
        assigned_df = _assign_cells(points, threshold, cell_size, n_landmarks)
        edges = materialize(
            _build_similarity_edges(assigned_df, threshold, cell_size, scratch_dir),
            "links",
        )
    degrees = edges.groupBy("node").agg((F.sum("reached") - 1).alias("n_links"))
    components = assign_component_ids(points, edges.select("node", "neighbour"))
    results = (
        points.select("node", "vector").join(degrees, "node").join(components, "node")
    )
    component_id = F.coalesce("leader", "vec_id")
    return lookup(rows, results, "vector").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _valid_vector_or_null(embedding: Column) -> Column:
    """Cast the embedding to double precision, returning null unless it is finite and nonzero."""
    vector = embedding.cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _assign_cells(
    points: DataFrame, threshold: float, cell_size: int, n_landmarks: int
) -> DataFrame:
    """Add each vector's dimension (``dims``) and its ``cell`` among vectors of that dimension."""
    sample = bounded_sample(points.select("vector"), n_landmarks).toArrow()["vector"]
    landmarks = {}
    for indices, matrix in _group_by_dimension(sample.combine_chunks()):
        # Store landmarks in cover tree order so that nearby landmarks get adjacent indices.
        tree = CoverTree.build(
            matrix, indices, np.ones_like(indices), cosine_to_distance(threshold)
        )
        landmarks[matrix.shape[1]] = normalize_vectors(tree.vectors)

    @F.arrow_udf("double")
    def compute_sort_key(vectors: pa.Array) -> pa.Array:
        """Return the nearest landmark's index plus a fraction that increases with distance."""
        sort_keys = np.zeros(len(vectors))
        for indices, matrix in _group_by_dimension(vectors):
            if matrix.shape[1] in landmarks:
                cosines = (
                    normalize_vectors(rescale_vectors(matrix))
                    @ landmarks[matrix.shape[1]].T
                )
                sort_keys[indices] = (
                    cosines.argmax(axis=1) + (1 - cosines.max(axis=1)) / 2
                )
        # Round to mask floating-point differences between machines.
        return pa.array(sort_keys.round(4))

    keyed_df = points.select(
        "node",
        "weight",
        "vector",
        F.size("vector").alias("dims"),
        compute_sort_key("vector").alias("place"),
    )
    ranked_df = with_preceding_sum(
        keyed_df, ["dims"], ["place", "node"], F.lit(1), "rank"
    )
    return ranked_df.withColumn("cell", F.expr(f"rank div {cell_size}"))


def _build_similarity_edges(
    assigned_df: DataFrame, threshold: float, cell_size: int, scratch_dir: str
) -> DataFrame:
    """Return rows of ``node``, matched weight (``reached``) and a same-component ``neighbour``."""
    max_distance = cosine_to_distance(threshold)

    def build_tree(cell: pa.Table) -> pa.Table:
        return _build_cell_row(cell.sort_by("rank"), max_distance)

    def traverse_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, candidates = {}, {}
        for batch in batches:
            for cell in batch.to_pylist():
                trees[cell["ball"]] = CoverTree.from_bytes(cell["tree"])
                candidates[cell["ball"]] = cell["partners"]
        for cell_id, tree in trees.items():
            for candidate_id in candidates[cell_id]:
                yield _edges_between_cells(tree, trees[candidate_id], threshold)

    trees_df = assigned_df.groupBy("dims", "cell").applyInArrow(
        build_tree, _CELL_SCHEMA
    )
    cells = materialize(trees_df.withColumn("level", F.lit(0)), "cells", scratch_dir)
    max_cell_id = cells.agg(F.max("ball")).first()[0] or 0
    full_matches, candidate_pairs = _traverse_ball_pairs(
        _build_ball_levels(cells, max_cell_id, scratch_dir), max_distance, scratch_dir
    )
    tile_side = _tile_side(
        max_cell_id + 1, cell_size, core_count(assigned_df.sparkSession)
    )
    tile_edges = (
        _assign_cells_to_tiles(candidate_pairs, tile_side)
        .join(cells.select("dims", "ball", "tree"), ["dims", "ball"])
        .groupBy(*_TILE_KEYS)
        .applyInArrow(traverse_tile, "node bigint, reached bigint, neighbour bigint")
    )
    return tile_edges.unionByName(_edges_from_ball_pairs(full_matches, cells))


def _tile_side(n_cells: int, cell_size: int, n_cores: int) -> Column:
    """Return the cells per tile side, targeting about two tiles per core within the size limits."""
    target_side = min(math.ceil(n_cells / math.sqrt(4 * n_cores)), _MAX_TILE_CELLS)
    return F.expr(
        f"greatest(least({_MAX_TILE_BYTES // (8 * cell_size)} div dims, {target_side}), 1)"
    )


def _assign_cells_to_tiles(pairs: DataFrame, tile_side: Column) -> DataFrame:
    """Return one row per tile and required cell, listing the cell's right-side ``partners``."""
    tile_cells = pairs.withColumn("side", tile_side).selectExpr(
        *("dims", "left div side AS row", "right div side AS column"),
        "stack(2, left, right, right, NULL) AS (ball, partner)",
    )
    return tile_cells.groupBy(*_TILE_KEYS, "ball").agg(
        F.collect_list("partner").alias("partners")
    )


def _build_cell_row(cell: pa.Table, max_distance: float) -> pa.Table:
    ((_, matrix),) = _group_by_dimension(cell["vector"].combine_chunks())
    tree = CoverTree.build(
        matrix, cell["node"].to_numpy(), cell["weight"].to_numpy(), max_distance
    )
    return pa.table(
        {
            "dims": cell["dims"][:1],
            "ball": cell["cell"][:1],
            "node": tree.ids[:1],
            "weight": tree.node_weights[:1],
            "radius": tree.radius[:1],
            "centre": list(normalize_vectors(tree.vectors[:1])),
            "members": [tree.ids],
            "tree": [tree.to_bytes()],
        }
    )


def _build_ball_levels(
    cells: DataFrame, max_cell_id: int, scratch_dir: str
) -> list[DataFrame]:
    """Build the ball hierarchy bottom-up from the cells until a level's balls share one parent."""
    levels = [cells.drop("members", "tree")]
    while max_cell_id >> _FANOUT_BITS * len(levels):
        children = F.sort_array(
            F.collect_list(F.struct("ball", "node", "radius", "centre"))
        )
        parents = levels[-1].groupBy(
            "dims", F.shiftright("ball", _FANOUT_BITS).alias("ball")
        )
        first_child = F.col("children")[0]
        extents = F.transform(
            "children",
            lambda child: _centre_distance(first_child, child) + child["radius"],
        )
        balls = parents.agg(
            children.alias("children"), F.sum("weight").alias("weight")
        ).select(
            *("dims", "ball", "weight", F.lit(len(levels)).alias("level")),
            *(first_child["node"].alias("node"), first_child["centre"].alias("centre")),
            F.array_max(extents).alias("radius"),
        )
        levels.append(materialize(balls, f"balls-{len(levels)}", scratch_dir))
    return levels


def _traverse_ball_pairs(
    levels: list[DataFrame], max_distance: float, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the fully matched ball pairs and the cell pairs that still need tree traversal."""
    candidate_pairs = (
        levels[-1].selectExpr("dims", "0L AS left", "0L AS right").distinct()
    )
    full_matches = []
    for depth, balls in enumerate(reversed(levels)):
        children = balls.select(
            "dims", F.shiftright("ball", _FANOUT_BITS), F.struct("*")
        )
        left, right = F.col("one"), F.col("other")
        radii = left["radius"] + right["radius"] + MARGIN
        pairs = (
            candidate_pairs.join(children.toDF("dims", "left", "one"), ["dims", "left"])
            .join(children.toDF("dims", "right", "other"), ["dims", "right"])
            .filter(
                (left["ball"] <= right["ball"])
                & (_centre_distance(left, right) - radii <= max_distance)
            )
            .select(
                *(
                    F.col(side).dropFields("centre").alias(side)
                    for side in ("one", "other")
                ),
                (_centre_distance(left, right) + radii <= max_distance).alias(
                    "is_whole"
                ),
            )
        )
        pairs = materialize(pairs, f"pairs-{depth}", scratch_dir)
        full_matches.append(pairs.filter("is_whole"))
        candidate_pairs = pairs.filter("NOT is_whole").selectExpr(
            "one.dims", "one.ball AS left", "other.ball AS right"
        )
    return reduce(DataFrame.unionByName, full_matches), candidate_pairs


def _edges_from_ball_pairs(full_matches: DataFrame, cells: DataFrame) -> DataFrame:
    """Link fully matched balls via their centres, giving each point the matched balls' weight."""
    reversed_pairs = full_matches.filter("one.ball != other.ball").selectExpr(
        "other AS one", "one AS other"
    )
    matched_weights = (
        full_matches.select("one", "other")
        .union(reversed_pairs)
        .groupBy(
            "one.dims", "one.level", "one.ball", F.col("one.node").alias("neighbour")
        )
        .agg(F.sum("other.weight").alias("reached"))
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(63 // _FANOUT_BITS))).alias("level")
    ancestors = cells.select("dims", F.col("ball").alias("cell"), levels).withColumn(
        "ball", F.expr(f"shiftright(cell, {_FANOUT_BITS} * level)")
    )
    edges_to_centres = (
        ancestors.join(matched_weights, _BALL_KEYS)
        .join(
            cells.select("dims", F.col("ball").alias("cell"), "members"),
            ["dims", "cell"],
        )
        .select(F.explode("members").alias("node"), "reached", "neighbour")
    )
    return edges_to_centres.union(
        full_matches.select("one.node", F.lit(0), "other.node")
    )


def _edges_between_cells(
    left_tree: CoverTree, right_tree: CoverTree, threshold: float
) -> pa.RecordBatch:
    """Return each linked point's matched weight in the other cell and its local component root."""
    trees = (left_tree, right_tree)
    n_left = len(left_tree.ids)
    totals = [np.zeros(len(tree.start), np.int64) for tree in trees]
    edges = [np.empty((2, 0), np.int32)]
    for left, right in find_similar_node_pairs(left_tree, right_tree, threshold):
        np.add.at(totals[0], left, right_tree.node_weights[right])
        np.add.at(totals[1], right, left_tree.node_weights[left])
        edges.append(
            np.array(
                [left_tree.start[left], n_left + right_tree.start[right]], np.int32
            )
        )
    ids = np.concatenate([left_tree.ids, right_tree.ids])
    matched_weights = np.zeros(len(ids), np.int64)
    for tree, node_totals, offset in zip(trees, totals, (0, n_left)):
        nodes = np.flatnonzero(node_totals)
        points = offset + tree.points_of(nodes)
        point_nodes = np.repeat(nodes, tree.size[nodes])
        np.add.at(matched_weights, points, node_totals[point_nodes])
        edges.append(np.array([points, offset + tree.start[point_nodes]], np.int32))
    neighbours = ids[local_connected_components(len(ids), *np.hstack(edges))]
    is_linked = matched_weights > 0
    if left_tree.ids[0] == right_tree.ids[0]:
        # Avoid double-counting edges when a cell is paired with itself.
        matched_weights[n_left:] = 0
    batch = pa.record_batch(
        {"node": ids, "reached": matched_weights, "neighbour": neighbours}
    )
    return batch.filter(is_linked)


def _centre_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between the centres of two balls."""
    squared_diffs = F.zip_with(
        left["centre"], right["centre"], lambda x, y: (x - y) * (x - y)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, vector matrix) for each distinct vector dimension."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, vectors.take(indices).flatten().to_numpy().reshape(
            len(indices), length
        )

import numpy as np
import pytest

from brewline.llm.cover_tree import (
    CoverTree,
    normalize_vectors,
    find_similar_node_pairs,
    cosine_to_distance,
)
from brewline.llm.embeddings import cluster_embeddings
from brewline.llm.queries import embedding_duplicates
from tests.llm.corpus import components, stored
from tests.support import frame, rows

SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(seed, count, dims):
    """Generate clusters with widely varying spread, some too wide for the similarity threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dims))
    scales = np.array([0, 1e-9, 0.01, 0.1, 0.3, 0.4, 1, 5])
    cluster_ids = rng.integers(8, size=count)
    return centres[cluster_ids] + scales[cluster_ids, None] * rng.normal(
        size=(count, dims)
    )


def brute_force_duplicate_groups(vectors, threshold):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    groups = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum() - 1, groups[n], groups[n] == n)
        for n in range(len(vectors))
    ]


def build_cover_tree(vectors, threshold=0.9):
    ids = np.arange(len(vectors))
    return CoverTree.build(
        vectors, ids, np.ones_like(ids), cosine_to_distance(threshold)
    )


def test_query_matches_brute_force(spark, corpus_dir):
    vectors = np.array(
        [row[1] for row in stored(corpus_dir, "embeddings", "vec_id", "embedding")]
    )
    assert rows(
        embedding_duplicates(spark, corpus_dir)
    ) == brute_force_duplicate_groups(vectors, 0.9)


@pytest.mark.parametrize(
    "dims, cell_size, threshold", [(3, 2, 0.98), (24, 50, 0.9), (24, 2048, 0.9)]
)
def test_clustering_returns_exact_neighbour_counts_and_groups(
    spark, dims, cell_size, threshold
):
    vectors = make_clustered_vectors(dims, 900, dims)
    input_df = frame(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = cluster_embeddings(input_df, threshold, cell_size, n_landmarks=16)
    assert rows(result_df) == brute_force_duplicate_groups(vectors, threshold)


def test_finds_near_duplicates_of_unclustered_vectors_across_tiles(spark):
    rng = np.random.default_rng(7)
    originals = rng.normal(size=(400, 32))
    vectors = np.vstack(
        [originals, originals + 0.45 * rng.normal(size=originals.shape)]
    )
    input_df = frame(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = cluster_embeddings(input_df, cell_size=23, n_landmarks=1)
    assert rows(result_df) == brute_force_duplicate_groups(vectors, 0.9)


def test_handles_edge_case_vectors_null_ids_and_duplicate_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    input_rows = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1.0, 1.0]),
            (20, [1.0, 1.0]),
            (21, [1e300, 1e300]),
            (None, [1e-310, 1e-310]),
        ],
        *[(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (None, [5.0])],
    ]
    assert rows(cluster_embeddings(frame(spark, SCHEMA, input_rows))) == [
        *[(None, 0, None, True), (None, 3, 20, False)],
        *((n, 0, n, True) for n in range(12)),
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)],
        *[(22, 0, 22, True), (23, 0, 23, True)],
    ]


@pytest.mark.parametrize("dims", [1, 2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.999])
def test_dual_tree_traversal_yields_each_similar_pair_once(dims, threshold):
    left, right = np.split(make_clustered_vectors(dims, 500, dims), [200])
    left_tree = build_cover_tree(left, threshold)
    right_tree = build_cover_tree(right, threshold)
    pair_counts = np.zeros((len(left), len(right)), int)
    for pairs in find_similar_node_pairs(
        left_tree, CoverTree.from_bytes(right_tree.to_bytes()), threshold
    ):
        for a, b in np.transpose(pairs)[:, :, None]:
            pair_counts[
                np.ix_(
                    left_tree.ids[left_tree.points_of(a)],
                    right_tree.ids[right_tree.points_of(b)],
                )
            ] += 1
    assert np.array_equal(
        pair_counts, normalize_vectors(left) @ normalize_vectors(right).T >= threshold
    )


def test_cosine_threshold_is_exact_and_inclusive():
    axis_tree = build_cover_tree(np.array([[1.0, 0, 0, 0]]))
    assert list(
        find_similar_node_pairs(
            axis_tree, build_cover_tree(np.array([[9.0, 3, 3, 1]])), 0.9
        )
    )
    assert not list(
        find_similar_node_pairs(
            axis_tree, build_cover_tree(np.array([[9.0, 3, 3, 1 + 1e-12]])), 0.9
        )
    )


def test_cover_tree_satisfies_nesting_separation_and_radius_invariants():
    tree = build_cover_tree(make_clustered_vectors(0, 400, 4))
    for node in np.flatnonzero(tree.radius > 1e-3):
        children = tree.children(np.array([node]))
        centres = tree.centres(children)
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.start[children[0]] == tree.start[node]
        assert tree.size[children].sum() == tree.size[node]
        assert tree.radius[children].max() < min(distances.min(), tree.radius[node])


def test_near_duplicate_cluster_is_matched_without_enumerating_pairs():
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(50, 64)), 1 + 0.05 * rng.normal(size=(1000, 64))]
    )
    for tree in (build_cover_tree(vectors), build_cover_tree(vectors[50:])):
        assert (
            sum(len(left) for left, _ in find_similar_node_pairs(tree, tree, 0.9)) < 100
        )

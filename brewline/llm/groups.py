"""Connected component helpers for grouping near duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.operators.joins import lookup
from brewline.operators.linking import connected_components


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum index in its component, given edges ``left``-``right``.

    Tasks emit only the edge from each node to its label, which preserves connectivity.
    """
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum ``leader`` in its connected component."""
    node_labels = nodes.select("node", "leader")
    components = connected_components(edges)
    min_labels = (
        components.join(node_labels, "node")
        .groupBy("component")
        .agg(F.min("leader").alias("least"))
    )
    return node_labels.join(
        lookup(components, min_labels, "component"), "node", "left"
    ).select("node", F.coalesce("least", "leader").alias("leader"))

"""Near-duplicate detection with SimHash, using pigeonhole blocking to find candidate pairs.

Two fingerprints within Hamming distance ``k`` match on all but at most ``k`` blocks. Each one is
bucketed by every combination that omits ``k`` blocks, and compared only within those buckets.
See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brewline.llm.groups import assign_component_ids, local_connected_components
from brewline.llm.rows import row_key, unique_column_name
from brewline.llm.tasks import apply_text_udf, batch_slices, prepare_executors
from brewline.operators.joins import lookup
from brewline.workspace import materialize, scratch_folder

FINGERPRINT_BITS = 64
SEED = 42

_BUCKET_KEYS = ["mask", "bits"]
_MEMBER_BATCH_SIZE = 2**14
# Matches about 256 KB of text, extended to the next word boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the shingles' XXH64 hashes."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words``
    words forms one shingle, and null or blank text has fingerprint 0. Fingerprints within Hamming
    distance ``max_distance`` are connected. ``component_id`` is the smallest id in the connected
    component, or null if all its ids are null. Duplicate rows get identical results.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clustered = lookup(
        fingerprints, _cluster_fingerprints(fingerprints, max_distance), "node"
    )
    component_id = F.col("leader.row.doc_id").alias("component_id")
    return clustered.select(
        "row.doc_id", F.col("node").alias("fingerprint"), component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster: the smallest id, nulls last."""
    key = unique_column_name(docs, "_key")
    clustered = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    leaders = materialize(
        clustered.select(F.col("leader.row").alias(key)).distinct(), "leaders"
    )
    # If a heavily duplicated row skews this join, Spark can split it and deduplicate each split.
    leader_docs = docs.withColumn(key, row_key("text")).join(leaders, key, "left_semi")
    return leader_docs.dropDuplicates([key]).drop(key)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int = 3,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return edges that span each near-duplicate component of the distinct ``node`` values.

    A bucket key uses ``key_blocks`` of ``key_blocks + max_distance`` blocks. Buckets larger than
    ``max_bucket`` are split recursively: their remaining bits form ``max_distance + 1`` blocks,
    and a near-duplicate pair must match on one of them. No pairs are lost, and splitting terminates
    because a bucket with ``n`` remaining bits has at most ``2 ** n`` members.
    """
    if max_bucket < 2**max_distance:
        raise ValueError("max_bucket must be at least 2 ** max_distance")
    spark = fingerprints.sparkSession
    prepare_executors(spark)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            for batch_slice in batch_slices(
                buckets.value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
            ):
                yield _spanning_edges(buckets[batch_slice], max_distance)

    masks = F.lit(_key_masks(key_blocks + max_distance, key_blocks)).cast(
        "array<bigint>"
    )
    bucketed = _assign_buckets(fingerprints, masks)
    bounded_buckets = []
    with scratch_folder(spark, "buckets") as scratch:
        for depth in count():
            bucket_sizes = bucketed.groupBy(*_BUCKET_KEYS).count()
            oversized = bucket_sizes.filter(F.col("count") > max_bucket).select(
                *_BUCKET_KEYS, _refine_masks(max_distance + 1).alias("finer")
            )
            oversized = materialize(oversized, f"crowded-{depth}", scratch)
            if oversized.isEmpty():
                break
            bounded_buckets.append(bucketed.join(oversized, _BUCKET_KEYS, "left_anti"))
            rebucketed = _assign_buckets(
                bucketed.join(oversized, _BUCKET_KEYS), F.col("finer")
            ).distinct()
            bucketed = materialize(rebucketed, f"filed-{depth}", scratch)
        entries = reduce(DataFrame.unionByName, bounded_buckets, bucketed)
        buckets = entries.repartition(*_BUCKET_KEYS).groupBy(*_BUCKET_KEYS)
        members = buckets.agg(F.collect_list("node").alias("members")).filter(
            "size(members) > 1"
        )
        edges = members.select("members").mapInArrow(
            verify_candidates, "node bigint, neighbour bigint"
        )
        # A retried task may produce different edges, so materialize them before any shuffle.
        return materialize(edges, "links")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's key as ``row`` and its fingerprint as ``node``."""
    node = apply_text_udf(docs, lambda text: fingerprint(text, shingle_words), "bigint")
    return materialize(
        docs.select(row_key("text").alias("row"), node.alias("node")), "simhash"
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Deduplicate the fingerprints, then map each ``node`` to the ``leader`` of its cluster."""
    sort_key = F.struct(F.isnull("row.doc_id").alias("nameless"), "row")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("leader")), "nodes"
    )
    return assign_component_ids(nodes, find_near_duplicate_edges(nodes, max_distance))


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the text's shingles in batches of bounded size."""
    words, n_words = [], 0
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + new_words
        n_words += len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])


def _key_masks(n_blocks: int, key_blocks: int) -> list[int]:
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(n_blocks: int) -> Column:
    """Split the unset bits of ``mask`` into ``n_blocks`` blocks and extend ``mask`` with each."""
    unset_bits = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(mask, bit) = 0)"
    )
    block_bits = f"filter({unset_bits}, (bit, place) -> place % {n_blocks} = block)"
    extended_mask = (
        f"aggregate({block_bits}, mask, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {n_blocks - 1}), block -> {extended_mask})")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints.select("node", F.explode(masks).alias("mask"))
    return entries.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))


def _spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Check Hamming distances within each bucket and return at most one edge per fingerprint."""
    members = buckets.flatten().to_numpy().view(np.uint64)
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices, pairs = np.arange(len(members)), []
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(members[indices] ^ members[indices + offset])
            <= max_distance
        ]
        pairs.append([matches, matches + offset])
    nodes, node_indices = np.unique(members.view(np.int64), return_inverse=True)
    neighbours = nodes[
        local_connected_components(len(nodes), *node_indices[np.hstack(pairs)])
    ]
    has_edge = nodes != neighbours
    return pa.record_batch({"node": nodes[has_edge], "neighbour": neighbours[has_edge]})

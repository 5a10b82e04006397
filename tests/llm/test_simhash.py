import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from brewline.llm.queries import simhash_duplicates
from brewline.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from brewline.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    generate_text,
    stored,
    write_tables,
)
from tests.support import frame, rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]


def brute_force_duplicate_groups(data_dir):
    documents = stored(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in documents}
    groups = components(fingerprints, find_near_duplicate_pairs(fingerprints))
    return [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    assert rows(simhash_duplicates(spark, corpus_dir)) == brute_force_duplicate_groups(
        corpus_dir
    )


def test_handles_edge_case_long_and_overlapping_texts(spark, folder):
    words = generate_text(1, 900).split()
    overlapping = [" ".join(words[start : start + 600]) for start in range(0, 200, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two\twords",
        generate_text(2, 120_000),
        " " * 300_000 + "one",
        *overlapping,
    ]
    write_tables(folder, documents=[(50 - n, text) for n, text in enumerate(texts)])
    assert rows(simhash_duplicates(spark, folder)) == brute_force_duplicate_groups(
        folder
    )


@pytest.mark.parametrize("max_bucket", [24, 1024])
def test_splitting_oversized_buckets_preserves_connected_components(spark, max_bucket):
    rng = random.Random(0)
    base_hash = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(1, 5)) for _ in range(500)]
    values = {base_hash ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    nodes = frame(spark, "node bigint", [(node,) for node in fingerprints])
    edges = rows(find_near_duplicate_edges(nodes, 3, max_bucket=max_bucket))
    expected = components(fingerprints, find_near_duplicate_pairs(fingerprints))
    assert components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    input_rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a.upper()),
        (5, b),
        (None, c),
        (None, c),
    ]
    input_rows += [(9, ""), (8, None)]
    deduplicated = drop_near_duplicates(
        frame(spark, "doc_id bigint, text string", input_rows)
    )
    assert sorted(rows(deduplicated), key=str) == sorted(
        [(5, a), (5, b), (None, c), (8, None)], key=str
    )


def test_deduplicating_a_hot_key_uses_skew_join(spark):
    docs = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id < 100, id, NULL) AS doc_id",
        "if(id < 100, md5(string(id)), 'the same text') AS text",
        "sha2(string(id), 256) AS extra",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with overridden(spark, skew_join_conf):
        deduplicated = drop_near_duplicates(docs)
        assert len(deduplicated.collect()) == 101
    assert "skew=true" in deduplicated._jdf.queryExecution().executedPlan().toString()

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from brewline.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from brewline.llm.queries import benchmark_contamination
from brewline.llm.tables import read_corpus_table
from brewline.llm.window_join import WindowFilter
from brewline.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_text,
    stored,
    make_texts_df,
    write_tables,
)
from tests.support import frame, records, rows

PASSAGE = generate_text(1, 20)
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (2, PASSAGE),
    (10, f"Other start, then: {PASSAGE}"),
    (3, "Short ÉTÉ item"),
    (4, "one"),
    (None, "nameless question"),
    (5, None),
    (6, "?!"),
    (7, "internationalisation"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"é before {PASSAGE.upper().replace(' ', ', ')}. After",
    " ".join(PASSAGE.split()[:12]),
    " ".join(PASSAGE.split()[3:16]),
    " ".join(reversed(PASSAGE.split())),
    "short été item, SHORT ÉTÉ ITEM one",
    "a nameless question on internationalization",
    f"one {generate_text(2, 19)}",
    f"one {generate_text(2, 20)}",
    f"{generate_text(3, 100_000)} {PASSAGE}",
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(data_dir):
    ngram_index = defaultdict(set)
    for item_id, text in stored(data_dir, "benchmark", "item_id", "text"):
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(
            matched_ids
        ), digest, 20 * len(hit_positions) >= len(words) > 0


def test_query_matches_brute_force(spark, corpus_dir):
    assert rows(benchmark_contamination(spark, corpus_dir)) == list(
        brute_force_contamination(corpus_dir)
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_edge_case_items_and_texts_match_brute_force(spark, folder, items):
    write_tables(folder, documents=list(enumerate(TEXTS)), benchmark=items)
    assert rows(benchmark_contamination(spark, folder)) == list(
        brute_force_contamination(folder)
    )


def test_join_fallback_above_broadcast_limit_matches_broadcast(spark):
    docs = make_texts_df(spark, TEXTS)
    benchmark = frame(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    broadcast_df, joined_df = (
        with_contamination(
            docs.union(docs), benchmark, max_broadcast_bytes=max_bytes
        ).orderBy("doc_id")
        for max_bytes in (2**20, 250)
    )
    assert "Join" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert records(joined_df) == records(broadcast_df)


@pytest.mark.parametrize("bound", [1, 1000])
def test_join_matches_broadcast_regardless_of_filter_saturation(
    spark, small_dir, bound
):
    tables = [
        read_corpus_table(spark, small_dir, name) for name in ("documents", "benchmark")
    ]
    expected = records(with_contamination(*tables).orderBy("doc_id"))
    joined_df = with_contamination(*tables, max_broadcast_bytes=bound).orderBy("doc_id")
    assert "Join" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert records(joined_df) == expected and any(row["n_hit"] for row in expected)


def test_window_filter_fits_size_limit_with_full_recall_and_few_false_positives(spark):
    indexed_text, unseen_text = (generate_text(seed, 5012).encode() for seed in (4, 5))
    hashes = Words(indexed_text).window_hashes(13).view(np.int64).tolist()
    windows_df = frame(
        spark, "size int, hash bigint", [(13, window_hash) for window_hash in hashes]
    )
    window_filter = WindowFilter.of(windows_df, max_bytes=20_000)
    assert window_filter.slots.nbytes <= 20_000
    assert (
        len(window_filter.candidates(indexed_text)) == 5000
        and len(window_filter.candidates(unseen_text)) < 10
    )


def test_removes_contaminated_spans_or_documents(spark):
    texts = [f"Ünï 🙂 {PASSAGE}. Rest", "clean", None, "one"]
    docs = make_texts_df(spark, texts)
    benchmark = frame(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    assert rows(drop_contaminated(docs, benchmark)) == [(1, "clean"), (2, None)]
    expected_texts = ["Ünï 🙂 Rest", "clean", None, ""]
    assert rows(remove_contaminated_spans(docs, benchmark)) == list(
        enumerate(expected_texts)
    )

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewline.llm import suffix_runs
from brewline.llm.queries import repeated_strings
from brewline.llm.repeats import remove_duplicate_substrings
from brewline.llm.suffix_runs import merge_runs, deserialize_run, serialize_run
from brewline.llm.suffix_sample import CHUNK_BYTES, Suffix, SuffixSample, core_lengths
from brewline.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    stored,
    make_texts_df,
    write_tables,
)
from tests.support import frame, get_executed_plan, rows


def brute_force_repeats(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(b[offset : offset + length]) for offset in range(len(b) - length + 1)]
        for b in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for content, doc_windows in zip(encoded, windows):
        duplicate_mask = np.zeros(len(content), bool)
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[offset : offset + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        yield spans, np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()


def assert_repeats_match_brute_force(spark, texts, length, **options):
    result_df = remove_duplicate_substrings(
        make_texts_df(spark, texts), length, **options
    )
    actual = (
        result_df.select("doc_id", "removed", "kept")
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [(row["removed"], row["kept"]) for row in actual] == list(
        brute_force_repeats(texts, length)
    )


def brute_force_passages(texts, n_words):
    """Yield the word spans covered by repeated n-grams for each text."""
    tokenized = [tuple(re.findall(r"[^ \t-\r]+", text or "")) for text in texts]
    windows = [
        [w[offset : offset + n_words] for offset in range(len(w) - n_words + 1)]
        for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows):
        duplicate_mask = np.zeros(len(words), bool)
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[offset : offset + n_words] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield [{"start": start, "end": end} for start, end in boundaries.tolist()]


def assert_passages_match_brute_force(spark, texts, n_words, **options):
    result_df = remove_duplicate_substrings(
        make_texts_df(spark, texts), passage_words=n_words, **options
    )
    actual = (
        result_df.select("doc_id", "passages").toArrow().sort_by("doc_id")["passages"]
    )
    assert actual.to_pylist() == list(brute_force_passages(texts, n_words))


def test_query_matches_brute_force(spark, corpus_dir):
    ids, texts = zip(*stored(corpus_dir, "documents", "doc_id", "text"))
    sizes = [len(text.encode()) for text in texts]
    passage_word_counts = [
        sum(s["end"] - s["start"] for s in passages)
        for passages in brute_force_passages(texts, 50)
    ]
    assert rows(repeated_strings(spark, corpus_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        + (n_words, bool(spans or n_words))
        for doc_id, size, (spans, remaining), n_words in zip(
            ids, sizes, brute_force_repeats(texts, 400), passage_word_counts
        )
    ]


def test_query_reports_passage_above_word_threshold_but_too_short_to_remove(
    spark, folder
):
    passage = generate_text(8, 55)
    assert len(passage) < 390
    texts = [
        f"{generate_text(n, 80)} {n} {passage} {n} {generate_text(n + 100, 80)}"
        for n in (20, 21)
    ]
    write_tables(folder, documents=list(enumerate([*texts, generate_text(22, 200)])))
    result_df = repeated_strings(spark, folder)
    actual_df = result_df.select(
        "doc_id", "n_removed", "n_passage_words", "has_repeats"
    )
    assert rows(actual_df) == [(0, 0, 55, True), (1, 0, 55, True), (2, 0, 0, False)]


def test_passages_near_word_threshold_and_across_chunk_boundaries(spark):
    long_text = generate_text(9, 70_000)
    chunk_boundary = CHUNK_BYTES // 8
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        " ".join(long_text.split()[chunk_boundary - 1 : chunk_boundary + 50]),
    ]
    for size in (49, 50, 51, 93):
        passage = generate_text(size, size)
        texts += [
            f"{generate_text(size + 100, 60)} < {passage} >",
            passage.replace(" ", "\t\n"),
        ]
    texts += [
        f"{generate_text(1, 30)} {'é' * 9}{letter} {generate_text(2, 30)}"
        for letter in "ab"
    ]
    assert_passages_match_brute_force(spark, texts, 50)


@pytest.mark.parametrize("n_words, crowd", [(1, 4096), (12, 2), (50, 4)])
def test_densely_overlapping_passages_with_small_sorted_runs(spark, n_words, crowd):
    rng = random.Random(n_words)
    base_words = rng.choices(["a", "bb"], k=900)
    starts_by_doc = [
        [rng.randrange(len(base_words)) for _ in range(3)] for _ in range(60)
    ]
    texts = [
        " ".join(
            w for start in starts for w in base_words[start : start + rng.randrange(90)]
        )
        for starts in starts_by_doc
    ]
    assert_passages_match_brute_force(
        spark, texts, n_words, run_suffixes=50, crowd=crowd
    )


def test_edge_case_texts_and_repeats_near_byte_threshold(spark):
    texts = list(EDGE_CASE_TEXTS)
    for size in (399, 400, 401, 735, 737):
        passage = generate_text(size, 300)[:size]
        texts += [
            f"{generate_text(size + 1000, 90)}<{passage}>{generate_text(size + 2000, 90)}",
            passage,
        ]
    texts += [
        f"é{generate_text(1, 100)}ä",
        f"©{generate_text(1, 100)}ö",
        f"{generate_text(2, 90)}|{generate_text(2, 90)}",
    ]
    assert_repeats_match_brute_force(spark, texts, 400)


@pytest.mark.parametrize(
    "length, crowd", [(1, 4096), (12, 2), (17, 4096), (17, 3), (60, 4)]
)
def test_dense_partial_overlaps_with_small_sorted_runs(spark, length, crowd):
    rng = random.Random(length)
    base_text = "".join(rng.choices("ab", k=900))
    starts_by_doc = [
        [rng.randrange(len(base_text)) for _ in range(3)] for _ in range(60)
    ]
    texts = [
        "".join(base_text[start : start + rng.randrange(90)] for start in starts)
        for starts in starts_by_doc
    ]
    assert_repeats_match_brute_force(spark, texts, length, run_suffixes=50, crowd=crowd)


def test_finds_repeat_across_chunk_boundary(spark):
    long_text = generate_text(3, 110_000)
    assert len(long_text) > 2 * CHUNK_BYTES
    assert_repeats_match_brute_force(
        spark, [long_text, long_text[CHUNK_BYTES - 200 : CHUNK_BYTES + 450]], 400
    )


def test_frequent_passages_match_brute_force_and_leave_no_hot_keys(spark):
    passages = generate_text(4, 50), generate_text(5, 120)
    texts = [
        f"{generate_text(n, 70)} {passages[n % 2]} {generate_text(-n - 9000, 70)}"
        for n in range(10, 410)
    ]
    assert_repeats_match_brute_force(spark, texts, 400, crowd=20)
    hot_keys_by_level = []
    for level, _ in enumerate(core_lengths(400)):
        sample = SuffixSample(400, hot_keys_by_level)
        for doc_id, text in enumerate(texts):
            sample.add(doc_id, 0, text.encode(), 0)
        key_counts = Counter(key for key, _ in sample.levels[level])
        hot_keys_by_level.append(
            {key for key, count in key_counts.items() if count > 20}
        )
    assert hot_keys_by_level[0] and not hot_keys_by_level[-1]


def test_long_single_character_run_collapses_to_one_suffix_and_span():
    sample = SuffixSample(400, [])
    sample.add(7, 0, b"a" * 50_000, 0)
    assert (len(sample.levels[0]), sample.repeats) == (1, [(7, 0, 0, 50_000)])


def test_duplicate_rows_count_as_repeats_and_null_ids_are_not_merged(spark):
    duplicate_text = generate_text(6, 100)
    unique_text = generate_text(7, 100)
    docs = frame(
        spark,
        "doc_id bigint, text string",
        [(None, duplicate_text), (None, duplicate_text), (None, unique_text)],
    )
    assert rows(remove_duplicate_substrings(docs).select("kept")) == [
        (b"",),
        (b"",),
        (unique_text.encode(),),
    ]


def test_detection_and_removal_reuse_one_text_shuffle(spark, corpus_dir):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = repeated_strings(spark, corpus_dir)
        result_df.collect()
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#\w+\], Exchange hash",
        get_executed_plan(result_df),
    )


def pack_and_merge_runs(runs):
    serialized_runs = [
        serialize_run([Suffix(text, text[::-1], 0, 0, 0) for text in run])
        for run in runs
    ]
    return merge_runs([deserialize_run(run) for run in serialized_runs])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=40).map(str.encode), min_size=1), min_size=1
    )
)
def test_merge_returns_sorted_suffixes_with_lcp_lengths(runs):
    sorted_texts = sorted(text for run in runs for text in run)
    lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_texts], sorted_texts)
    ]
    actual = [
        (lcp, suffix.ahead, suffix.behind[::-1])
        for lcp, suffix in pack_and_merge_runs(runs)
    ]
    assert actual == list(zip(lcps, sorted_texts, sorted_texts))


def test_merge_scans_common_prefix_only_once_per_run(monkeypatch):
    runs = [
        [b"x" * 300 + b"%04d" % (7 * n + run) for n in range(100)] for run in range(7)
    ]
    merged = pack_and_merge_runs(runs)
    original_common_prefix = suffix_runs.common_prefix
    scan_lengths = []

    def spy_common_prefix(left, right, known_lcp):
        scan_lengths.append(original_common_prefix(left, right, known_lcp) - known_lcp)
        return known_lcp + scan_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(merged)) == 700
    assert sum(length >= 300 for length in scan_lengths) == 6

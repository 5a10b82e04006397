from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from brewline.llm.mixing import assign_cyclic_weights, plan_mix
from brewline.llm.queries import source_mix, plan_standard_mix
from tests.llm.corpus import SCHEMAS, generate_text, stored
from tests.support import frame, get_executed_plan, records, rows


def count_words(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(sizes: dict) -> dict:
    """Compute the target word count per source, cycling through weights 1, 2, 3 in name order.

    Cap each target at three times the source size and redistribute the excess until all fit.
    """
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_usage_matches_targets(usage_df, documents):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += count_words(text)
    targets = compute_redistributed_targets(sizes)
    actual = records(usage_df)
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in actual
    ) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in documents
    )
    for row in actual:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        epochs = row["target"] // max(row["source_size"], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )


@pytest.fixture(scope="module")
def uneven():
    counts = {"hot": 150, "B": 40, "a": 2, "é": 9, "": 1, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    documents = [
        (n, f" {generate_text(n, 5 + n % 60)}\n", source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [(900, None, "blank"), (901, " ", "hot"), (None, "no id", "B")]
    return documents + edge_case_rows + documents[150:153]


@pytest.fixture(scope="module")
def uneven_docs(spark, uneven):
    input_rows = [
        (n, text, "en", source, len(text or "")) for n, text, source in uneven
    ]
    return frame(spark, SCHEMAS["documents"], input_rows)


@pytest.fixture(scope="module")
def uneven_mix(uneven_docs):
    return plan_standard_mix(uneven_docs)


def test_query_meets_targets_without_python_udfs(spark, corpus_dir):
    usage_df = source_mix(spark, corpus_dir)
    assert_usage_matches_targets(
        usage_df, stored(corpus_dir, "documents", "doc_id", "text", "source")
    )
    assert not any(
        operator in get_executed_plan(usage_df)
        for operator in ("Python", "Arrow", "Cartesian", "Nested")
    )


def test_handles_capped_null_and_empty_sources_and_duplicate_rows(uneven_mix, uneven):
    assert_usage_matches_targets(uneven_mix.usage(), uneven)


def test_schedule_is_deterministic_regardless_of_partitioning(uneven_mix, uneven_docs):
    repartitioned_mix = plan_standard_mix(
        uneven_docs.orderBy(F.desc("text")).repartition(5)
    )
    assert rows(repartitioned_mix.schedule()) == rows(uneven_mix.schedule())


def test_mixed_document_word_counts_match_usage(uneven_mix, uneven):
    originals = {doc_id: text for doc_id, text, _ in uneven}
    word_counts = Counter()
    truncated_counts = Counter()
    for row in records(uneven_mix.documents()):
        assert originals[row["doc_id"]].startswith(row["text"])
        assert row["n_chars"] == len(row["text"])
        word_counts[row["doc_id"]] += count_words(row["text"])
        truncated_counts[row["source"]] += row["text"] != originals[row["doc_id"]]
    assert word_counts == +Counter(
        dict(rows(uneven_mix.usage().groupBy("doc_id").sum("taken")))
    )
    assert max(truncated_counts.values()) == 1


def test_blocks_have_equal_size_and_every_prefix_preserves_proportions(spark):
    weights = {"a": 5.0, "b": 3.0, "c": 2.0, "unwanted": 0.0}
    names = [*weights, "unlisted"]
    input_rows = [(n, generate_text(n, 20 + n % 50), names[n % 5]) for n in range(500)]
    docs = frame(spark, "doc_id bigint, text string, source string", input_rows)
    weights_df = frame(spark, "source string, weight double", weights.items())
    slots = defaultdict(list)
    for segment in records(
        plan_mix(docs, weights_df, share=0.5, block_words=8).schedule()
    ):
        slots[segment["slot"], segment["source"]].append(
            (segment["position"], segment["n_words"])
        )
    block_counts = Counter()
    partial_block_counts = Counter()
    for count, ((_, source), segments) in enumerate(sorted(slots.items()), 1):
        positions = [
            pos
            for start, size in sorted(segments)
            for pos in range(start, start + size)
        ]
        assert positions == list(range(len(positions))) and len(positions) <= 8
        block_counts[source] += 1
        partial_block_counts[source] += len(positions) < 8
        assert all(
            abs(block_counts[name] - count * weight / 10) < 4
            for name, weight in weights.items()
        )
    assert (
        set(block_counts) == {"a", "b", "c"} and max(partial_block_counts.values()) <= 1
    )
    assert len({slot for slot, _ in slots}) == len(slots) > 1000


def test_splitting_heavily_duplicated_rows_does_not_change_results(spark):
    input_rows = [(n, generate_text(n, 5 + n), "ab"[n % 2], "extra") for n in range(30)]
    input_rows += [(None, generate_text(50, 7), "a", "hot")] * 41 + [
        (3, generate_text(51, 4), "b", "few")
    ] * 4
    input_rows += [(None, None, None, None)] * 9
    docs = frame(
        spark, "doc_id bigint, text string, source string, _key string", input_rows
    )
    weights_df = assign_cyclic_weights(docs, [3, 1])
    unsplit_mix, split_mix = (
        plan_mix(docs, weights_df, share=1.7, crowd=skew_threshold)
        for skew_threshold in (100, 4)
    )
    assert rows(split_mix.usage()) == rows(
        unsplit_mix.usage()
    ) and split_mix.usage().count() == len(input_rows)
    mixed_df = split_mix.documents()
    assert mixed_df.dtypes == docs.dtypes and rows(mixed_df) == rows(
        unsplit_mix.documents()
    )
    assert mixed_df.filter("_key = 'hot'").count() > 41

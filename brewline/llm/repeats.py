"""Remove long duplicate substrings using a distributed merge sort of suffixes.

Each task sorts the sampled suffixes of its texts into front-coded runs, one per prefix bucket.
Spark shuffles the runs, and a loser tree merges each bucket's runs into one partition of a sparse
suffix array with longest common prefix (LCP) values. Duplicates are detected from that array.

A suffix with a unique prefix (its "core") cannot be part of a duplicate, so cores are counted first
and those suffixes are pruned before the shuffle. Fingerprints are only used to select and partition
suffixes. Removal is based on comparing the actual bytes, so the result is exact.

Duplicate word passages are detected with a second suffix array whose symbols are word hashes.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.rows import hash_fraction, unique_column_name
from brewline.llm.spans import SPANS_SCHEMA, merge_spans, empty_spans, replace_spans
from brewline.llm.suffix_runs import (
    Run,
    compute_lcp_array,
    merge_runs,
    deserialize_run,
    serialize_run,
)
from brewline.llm.suffix_sample import (
    CHUNK_BYTES,
    WORD_HASH_BYTES,
    Span,
    Suffix,
    SuffixSample,
    core_lengths,
    stretches,
    encode_symbols,
)
from brewline.llm.tasks import prepare_executors, text_bytes
from brewline.session import get_shuffle_partitions
from brewline.workspace import materialize, scratch_folder

# A core is skewed if it occurs at least this often in the text sample used to plan the shuffle.
_SIGHTINGS = 32
_MAX_SKEWED_CORES = 2**18

_SPAN_SCHEMA = "doc bigint, mark bigint, start bigint, end bigint"
_RUN_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "run": pa.binary(), "repeats": pa.binary()}
)


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 400,
    run_suffixes: int = 2**16,
    crowd: int = 2**12,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``removed``, the maximal byte spans covered by duplicates, and ``kept``, the other bytes.

    A duplicate is a substring of ``length`` UTF-8 bytes that also starts at another position in any
    document, including its own. Every occurrence is removed, so duplicate rows lose all their text
    unless it is shorter than ``length``. A null text keeps no bytes, and null ids are treated like
    any other id. ``kept`` is binary because a span may end inside a multi-byte character.

    A passage of many short words is not removed if it has fewer than ``length`` bytes. If
    ``passage_words`` is set, the ``passages`` column reports the maximal 0-based word spans covered
    by duplicate sequences of that many words. Words are split on ASCII whitespace and compared by
    their 64-bit hashes. This does not affect what is removed.

    ``run_suffixes`` is the approximate number of suffixes a task sorts or merges at a time.
    ``crowd`` is the approximate skew threshold above which a group of suffixes with the same prefix
    is split. Neither affects the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    prepare_executors(docs.sparkSession)
    spans_col = unique_column_name(docs, "_found")

    def with_duplicate_spans(
        df: DataFrame, output_col: str, n_symbols: int, symbol_width: int
    ) -> DataFrame:
        spans = _find_duplicate_spans(
            docs, n_symbols * symbol_width, symbol_width, run_suffixes, crowd
        )
        joined = _with_spans(df, _merge_spans_by_text(spans), spans_col, "left")
        return joined.withColumn(output_col, F.coalesce(spans_col, empty_spans())).drop(
            spans_col
        )

    annotated = with_duplicate_spans(docs, "removed", length, 1)
    if passage_words:
        annotated = with_duplicate_spans(
            annotated, "passages", passage_words, WORD_HASH_BYTES
        )
    return annotated.withColumn(
        "kept", replace_spans(text_bytes(), F.col("removed"), "binary", b"")
    )


def _text_key() -> list[Column]:
    """Return a composite hash key that identifies a text even if its id is null or duplicated."""
    return [F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("mark")]


def _merge_spans_by_text(spans: DataFrame) -> DataFrame:
    merged = merge_spans(F.collect_set(F.struct("start", "end")))
    return spans.groupBy("doc", "mark").agg(merged.alias("spans"))


def _with_spans(
    docs: DataFrame, spans_by_text: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join each text's spans as ``output_col``. These joins all reuse one shuffle of the texts."""
    id_hash_col = unique_column_name(docs, "_doc")
    text_hash_col = unique_column_name(docs, "_mark")
    join_condition = [
        key == F.col(name)
        for key, name in zip(_text_key(), (id_hash_col, text_hash_col))
    ]
    return docs.join(
        spans_by_text.toDF(id_hash_col, text_hash_col, output_col), join_condition, how
    ).drop(id_hash_col, text_hash_col)


def _find_duplicate_spans(
    docs: DataFrame, length: int, symbol_width: int, run_suffixes: int, crowd: int
) -> DataFrame:
    """Return overlapping spans, in symbol offsets, whose union covers exactly the duplicates."""
    spark = docs.sparkSession
    columns = [*_text_key(), text_bytes().alias("text")]
    max_encoded_length = F.length(text_bytes()).cast("bigint") * symbol_width
    full_region = F.array(F.struct(F.lit(0), max_encoded_length)).cast(SPANS_SCHEMA)
    full_texts = docs.select(*columns, full_region.alias("regions"))
    candidate_regions, n_suffixes = _find_candidate_regions(
        full_texts, length, symbol_width
    )
    candidate_docs = _with_spans(
        docs.select("doc_id", "text"), candidate_regions, "regions", "inner"
    )
    core_length = core_lengths(length, symbol_width)[0]
    n_partitions = get_shuffle_partitions(spark)
    n_buckets = n_partitions * (n_suffixes // (n_partitions * run_suffixes) + 1)
    skewed_cores = spark.sparkContext.broadcast(
        _estimate_skewed_cores(full_texts, length, symbol_width, run_suffixes, crowd)
    )

    def sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sample in _iter_suffix_samples(
            batches, length, symbol_width, skewed_cores.value, run_suffixes
        ):
            yield _build_bucket_runs(sample, n_buckets)

    def merge_bucket(table: pa.Table) -> pa.Table:
        spans = [
            np.frombuffer(packed.as_py(), "<i8").reshape(-1, 4)
            for packed in table["repeats"]
        ]
        if runs := [deserialize_run(run.as_py()) for run in table["run"].drop_null()]:
            spans.append(
                _matched_spans(
                    *_filter_shared_prefixes(merge_runs(runs), core_length),
                    length,
                    symbol_width,
                )
            )
        id_hash, text_hash, start, end = np.concatenate(spans).T
        return pa.table(
            [id_hash, text_hash, start // symbol_width, end // symbol_width],
            Span._fields,
        )

    # Sort the texts deterministically so that a retried task reproduces the lost runs exactly.
    return (
        candidate_docs.select(*columns, "regions")
        .sortWithinPartitions("doc", "mark")
        .mapInArrow(sort_into_runs, "bucket int, run binary, repeats binary")
        .withColumn("task", F.col("bucket") % n_partitions)
        .repartitionById(n_partitions, "task")
        .groupBy("task", "bucket")
        .applyInArrow(merge_bucket, _SPAN_SCHEMA)
    )


def _find_candidate_regions(
    texts: DataFrame, length: int, symbol_width: int
) -> tuple[DataFrame, int]:
    """Return each text's spans of windows with a non-unique core, and their total anchor count."""
    core_length = core_lengths(length, symbol_width)[0]

    def extract_core_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span_arrays = [np.empty((5, 0), np.int64)]
            for id_hash, text_hash, chunk, offset in _iter_region_chunks(
                batch, length, symbol_width
            ):
                cores, starts, _, ends = stretches(
                    chunk, length, core_length, symbol_width
                )
                span_arrays.append(
                    np.broadcast_arrays(
                        id_hash, text_hash, offset + starts, offset + ends, cores
                    )
                )
            yield pa.record_batch(list(np.hstack(span_arrays)), [*Span._fields, "core"])

    with scratch_folder(texts.sparkSession, "cores") as scratch_dir:
        core_spans = texts.mapInArrow(
            extract_core_spans, f"{_SPAN_SCHEMA}, core bigint"
        )
        core_spans = materialize(core_spans, "stretches", scratch_dir)
        duplicate_cores = materialize(
            core_spans.groupBy("core").count().filter("count > 1"),
            "shared",
            scratch_dir,
        )
        regions = _merge_spans_by_text(
            core_spans.join(duplicate_cores, "core", "left_semi")
        )
        return (
            materialize(regions, "regions"),
            duplicate_cores.agg(F.sum("count")).first()[0] or 0,
        )


def _estimate_skewed_cores(
    texts: DataFrame, length: int, symbol_width: int, run_suffixes: int, crowd: int
) -> list[set[int]]:
    """Estimate from a sample of texts which cores would overload a bucket at each level.

    This only affects load balancing. A core missed here is still sorted and matched exactly.
    """
    skewed_cores: list[set[int]] = []

    def count_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sample in _iter_suffix_samples(
            batches, length, symbol_width, skewed_cores, run_suffixes
        ):
            counts = Counter(core for core, _ in sample.levels[len(skewed_cores)])
            columns = [
                pa.array(list(values), pa.int64())
                for values in (counts, counts.values())
            ]
            yield pa.record_batch(columns, ["core", "seen"])

    with scratch_folder(texts.sparkSession, "crowded-cores") as scratch_dir:
        sampled_texts = texts.filter(hash_fraction("doc", "mark") < _SIGHTINGS / crowd)
        sampled_texts = materialize(sampled_texts, "texts", scratch_dir)
        for _ in core_lengths(length, symbol_width)[:-1]:
            counts = sampled_texts.mapInArrow(count_cores, "core bigint, seen bigint")
            totals = counts.groupBy("core").agg(F.sum("seen").alias("seen"))
            frequent_cores = totals.filter(F.col("seen") >= min(crowd, _SIGHTINGS))
            top_cores = (
                frequent_cores.orderBy(F.desc("seen"), "core")
                .limit(_MAX_SKEWED_CORES)
                .collect()
            )
            if not top_cores:
                break
            skewed_cores.append({row.core for row in top_cores})
    return skewed_cores


def _iter_suffix_samples(
    batches: Iterator[pa.RecordBatch],
    length: int,
    symbol_width: int,
    skewed_cores: Sequence[Set[int]],
    sample_size: int,
) -> Iterator[SuffixSample]:
    """Yield the suffixes of a partition's texts in samples of about ``sample_size``."""
    sample = SuffixSample(length, skewed_cores, symbol_width)
    for batch in batches:
        for chunk in _iter_region_chunks(batch, length, symbol_width):
            sample.add(*chunk)
            if len(sample) >= sample_size:
                yield sample
                sample = SuffixSample(length, skewed_cores, symbol_width)
    yield sample


def _iter_region_chunks(
    batch: pa.RecordBatch, length: int, symbol_width: int
) -> Iterator[tuple[int, int, bytes, int]]:
    """Yield bounded (id hash, text hash, bytes, offset) chunks covering each region window once."""
    for row in zip(*batch.columns):
        id_hash, text_hash, text, regions = (value.as_py() for value in row)
        encoded = encode_symbols(text, symbol_width)
        for start, end in map(dict.values, regions):
            for offset in range(
                start, min(end, len(encoded)) - length + 1, CHUNK_BYTES
            ):
                chunk_end = min(offset + CHUNK_BYTES + length - symbol_width, end)
                yield id_hash, text_hash, encoded[offset:chunk_end], offset


def _build_bucket_runs(sample: SuffixSample, n_buckets: int) -> pa.RecordBatch:
    """Build one row per bucket, with its run and any duplicate spans the sample already found."""
    buckets = defaultdict(lambda: ([], []))
    for level in sample.levels:
        for core, suffix in level:
            # Drop the low bits, which are the least random in a polynomial fingerprint.
            buckets[(core >> 8) % n_buckets][0].append(suffix)
    for span in sample.repeats:
        buckets[sum(span) % n_buckets][1].append(span)
    rows = [
        {
            "bucket": bucket,
            "run": serialize_run(suffixes) if suffixes else None,
            "repeats": np.array(duplicate_spans, "<i8").tobytes(),
        }
        for bucket, (suffixes, duplicate_spans) in buckets.items()
    ]
    return pa.RecordBatch.from_pylist(rows, _RUN_SCHEMA)


def _filter_shared_prefixes(
    merged_run: Run, min_lcp: int
) -> tuple[np.ndarray, list[Suffix]]:
    """Return LCPs and suffixes of entries sharing at least ``min_lcp`` bytes with a neighbour."""
    lcps, suffixes, previous = [], [], None
    for lcp, suffix in merged_run:
        if lcp >= min_lcp:
            if not suffixes or suffixes[-1] is not previous:
                lcps.append(0)
                suffixes.append(previous)
            lcps.append(lcp)
            suffixes.append(suffix)
        previous = suffix
    return np.array(lcps), suffixes


def _matched_spans(
    lcps: np.ndarray, suffixes: list[Suffix], length: int, symbol_width: int
) -> np.ndarray:
    """Return the span covered by each suffix's duplicate windows, given sorted suffixes and LCPs.

    The window starting ``lookback`` bytes before a suffix is a duplicate if another suffix matches
    on both the preceding ``lookback`` bytes and the rest of the window. Suffixes match forward when
    they lie in the same LCP interval, and backward when the same holds after sorting by their
    reversed preceding bytes.
    """
    n_suffixes = len(suffixes)
    reversed_contexts = [suffix.behind[::-1] for suffix in suffixes]
    context_order = sorted(range(n_suffixes), key=reversed_contexts.__getitem__)
    context_lcps = np.array(
        compute_lcp_array([reversed_contexts[index] for index in context_order])
    )
    context_ranks = np.argsort(context_order)
    min_lookbacks = np.full(n_suffixes, length)
    max_lookbacks = np.full(n_suffixes, -1)
    for lookback in range(0, context_lcps.max() + 1 if n_suffixes else 0, symbol_width):
        group_ids = np.cumsum(lcps < length - lookback) * (n_suffixes + 1)
        group_ids += np.cumsum(context_lcps < lookback)[context_ranks]
        group_order = np.argsort(group_ids, kind="stable")
        ties = np.flatnonzero(np.diff(group_ids[group_order]) == 0)
        duplicate_indices = group_order[np.concatenate([ties, ties + 1])]
        min_lookbacks[duplicate_indices] = np.minimum(
            min_lookbacks[duplicate_indices], lookback
        )
        max_lookbacks[duplicate_indices] = lookback
    bounds = zip(suffixes, max_lookbacks.tolist(), min_lookbacks.tolist())
    spans = [
        suffix.span(upper, length - lower)
        for suffix, upper, lower in bounds
        if upper >= 0
    ]
    return np.array(spans, np.int64).reshape(-1, 4)

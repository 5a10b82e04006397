"""Benchmark contamination detection and removal using a broadcast index of n-gram hashes."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.rows import row_key, unique_column_name, with_struct_fields
from brewline.llm.spans import SPANS_SCHEMA, empty_spans, total_length, replace_spans
from brewline.llm.tasks import apply_text_udf, text_bytes
from brewline.llm.window_join import find_hits_by_join
from brewline.llm.words import Words, word_count

_HIT_ARRAY_FIELDS = ("item_ids", "word_spans", "spans")
_HITS_SCHEMA = f"struct<n_words: bigint, item_ids: array<string>, word_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}>"
# Per-item overhead added to the text size, so many tiny items cannot exceed the broadcast limit.
_ITEM_OVERHEAD_BYTES = 64


class BenchmarkWindowIndex:
    """Hash index of benchmark windows (word n-grams), storing the item text to verify hits."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int):
        self._item_ids = []
        self._texts = []
        self._sizes = set()
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 3), np.int32)]
        for item_id, text in items:
            words = Words(text)
            if size := min(window_words, len(words)):
                hashes.append(words.window_hashes(size))
                item_indices = np.full(len(hashes[-1]), len(self._texts))
                location_columns = [
                    item_indices,
                    words.bounds[:-size],
                    words.bounds[size:],
                ]
                locations.append(np.stack(location_columns, axis=1, dtype=np.int32))
                self._item_ids.append(item_id)
                self._texts.append(words.joined)
                self._sizes.add(size)
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = np.concatenate(locations)[order]
        # A prefilter on the leading hash bits rejects most windows with a single lookup.
        prefix_bits = len(hashes).bit_length() + 3
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def scan(self, text: bytes) -> dict:
        """Return the text's word count, matched item IDs, and matched word and character spans."""
        words = Words(text)
        hit_mask = np.zeros(len(words) + 2, bool)
        items_by_window: dict[bytes, set[int]] = {}
        for start, size, hash_index in self._candidates(words):
            window = words.window(start, size)
            if window not in items_by_window:
                items_by_window[window] = self._items_with(window, hash_index)
            if items_by_window[window]:
                hit_mask[start + 1 : start + size + 1] = True
        if not any(items_by_window.values()):
            return {"n_words": len(words)} | dict.fromkeys(_HIT_ARRAY_FIELDS, ())
        word_spans = np.flatnonzero(hit_mask[1:] != hit_mask[:-1]).reshape(-1, 2)
        char_spans = words.character_starts(word_spans)
        item_ids = {
            self._item_ids[item] for items in items_by_window.values() for item in items
        }
        return {
            "n_words": len(words),
            "item_ids": sorted(item_ids - {None}),
            "word_spans": list(map(tuple, word_spans.tolist())),
            "spans": list(map(tuple, char_spans.tolist())),
        }

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (start word, size, first hash index) for each window whose hash is indexed."""
        for size in self._sizes:
            hashes = words.window_hashes(size)
            starts = np.flatnonzero(self._occupied[hashes >> self._shift])
            hash_indices = np.searchsorted(self._hashes, hashes[starts])
            is_hit = self._hashes.take(hash_indices, mode="clip") == hashes[starts]
            for start, hash_index in zip(
                starts[is_hit].tolist(), hash_indices[is_hit].tolist()
            ):
                yield start, size, hash_index

    def _items_with(self, window: bytes, hash_index: int) -> set[int]:
        end_index = np.searchsorted(
            self._hashes, self._hashes[hash_index], side="right"
        )
        locations = self._places[hash_index:end_index].tolist()
        return {
            item
            for item, start, end in locations
            if self._texts[item][start:end] == window
        }


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    A document word is a hit if it falls within a matching window. Adds ``n_words``, ``n_hit``,
    ``item_ids`` (sorted as strings), ``word_spans`` (runs of hits as word offsets), ``spans`` (the
    same runs in code points, extending to the next word), and ``contaminated`` (true if there are
    hits and they make up at least ``min_percent`` of the words).

    Null texts have no words, so such documents are clean and such items match nothing. Items with
    a null ID produce hits but are omitted from ``item_ids``; duplicate items are listed once.
    Duplicate documents get identical results.

    The broadcast index holds at most ``max_broadcast_bytes`` of item text and uses about seven
    times that in memory. For larger benchmarks, only a hash filter of four times that limit is
    broadcast, and candidate hits are verified with a join. Both strategies give the same result.
    """
    hits_col = unique_column_name(docs, "_hits")
    hits_df = _with_hits(docs, benchmark, hits_col, window_words, max_broadcast_bytes)
    n_hit = total_length(F.col("word_spans"))
    contaminated = _is_contaminated(F.col(hits_col), min_percent)
    flattened_df = with_struct_fields(hits_df, F.col(hits_col))
    return flattened_df.withColumns(
        {"n_hit": n_hit, "contaminated": contaminated}
    ).drop(hits_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by ``with_contamination``, leaving the rest unchanged."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("whole"))
    clean_df = with_contamination(packed_df, benchmark, **kwargs).filter(
        "NOT contaminated"
    )
    return clean_df.select("whole.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Remove every span matching the benchmark from the text, keeping all rows of ``docs``."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("whole"))
    clean_text = replace_spans(F.col("text"), F.col("spans"), "string", "")
    clean_row = F.col("whole").withField("text", clean_text).alias("whole")
    return (
        with_contamination(packed_df, benchmark, **kwargs)
        .select(clean_row)
        .select("whole.*")
    )


def _is_contaminated(hits: Column, min_percent: int) -> Column:
    n_hit = total_length(hits["word_spans"])
    return (n_hit > 0) & (100 * n_hit >= min_percent * hits["n_words"])


def _with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window_words: int,
    max_bytes: int,
) -> DataFrame:
    """Add the benchmark hits as a struct column named ``hits_col``."""
    item_id = F.col("item_id").cast("string")
    items_df = benchmark.select(item_id, text_bytes().alias("text")).distinct()
    estimated_bytes = F.zeroifnull(F.sum(F.length("text") + _ITEM_OVERHEAD_BYTES))
    if items_df.agg(estimated_bytes).first()[0] <= max_bytes:
        rows = ((item.item_id, bytes(item.text)) for item in items_df.collect())
        index_bc = docs.sparkSession.sparkContext.broadcast(
            BenchmarkWindowIndex(rows, window_words)
        )
        return docs.withColumn(
            hits_col,
            apply_text_udf(docs, lambda text: index_bc.value.scan(text), _HITS_SCHEMA),
        )
    join_key = unique_column_name(docs, "_key")
    n_words_col = unique_column_name(docs, "_words")
    hits_df = find_hits_by_join(docs, items_df, window_words, 4 * max_bytes).toDF(
        join_key, hits_col
    )
    hits = F.struct(
        F.col(n_words_col).alias("n_words"),
        F.coalesce(F.col(hits_col)["item_ids"], F.array()).alias("item_ids"),
        *(
            F.coalesce(F.col(hits_col)[field], empty_spans()).alias(field)
            for field in _HIT_ARRAY_FIELDS[1:]
        ),
    )
    keyed_df = docs.withColumns({join_key: row_key("text"), n_words_col: word_count()})
    return (
        keyed_df.join(hits_df, join_key, "left")
        .withColumn(hits_col, hits)
        .drop(join_key, n_words_col)
    )

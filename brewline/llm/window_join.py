"""Match word windows (n-grams) against a benchmark that is too large to broadcast.

Only a Bloom filter of the window hashes is broadcast, sized by the caller. A single corpus scan
selects the candidate windows that pass the filter, and a join on the window text verifies them. A
more saturated filter sends more false positives into the join, but never changes the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.rows import row_key
from brewline.llm.spans import merge_spans
from brewline.llm.tasks import apply_text_udf, prepare_executors
from brewline.llm.words import Words
from brewline.operators.joins import lookup
from brewline.workspace import materialize, scratch_folder

# Each hash sets one bit per multiplier, indexed by the high bits of their product.
_HASH_MULTIPLIERS = np.random.PCG64(3).random_raw(6) | np.uint64(1)

_SPAN_SCHEMA = "struct<start: bigint, end: bigint>"
_WINDOWS_SCHEMA = "array<struct<window: binary, size: int, hash: bigint>>"
_CANDIDATES_SCHEMA = (
    f"array<struct<window: binary, word_span: {_SPAN_SCHEMA}, span: {_SPAN_SCHEMA}>>"
)


@dataclass(frozen=True)
class WindowFilter:
    """Bloom filter over word windows, storing ``2 ** bits`` bits in 64-bit ``slots``.

    ``sizes`` holds the distinct window lengths, in words.
    """

    sizes: tuple[int, ...]
    bits: int
    slots: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, max_bytes: int) -> "WindowFilter":
        """Build a filter from ``windows`` (size, hash), combining each slot's bitmasks in Spark."""
        prepare_executors(windows.sparkSession)
        index_bits = max((8 * max_bytes).bit_length() - 1, 6)

        def compute_bitmasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for multiplier in _HASH_MULTIPLIERS:
                    slots_and_masks = _places(
                        batch["hash"].to_numpy().view(np.uint64), multiplier, index_bits
                    )
                    yield pa.record_batch(
                        [array.view(np.int64) for array in slots_and_masks],
                        ["slot", "flag"],
                    )

        bitmasks = windows.select("hash").mapInArrow(
            compute_bitmasks, "slot bigint, flag bigint"
        )
        slot_masks = (
            bitmasks.groupBy("slot").agg(F.bit_or("flag").alias("flags")).toArrow()
        )
        slots = np.zeros(2 ** (index_bits - 6), np.uint64)
        slots[slot_masks["slot"].to_numpy()] = (
            slot_masks["flags"].to_numpy().view(np.uint64)
        )
        sizes = windows.agg(F.collect_set("size")).first()[0]
        return cls(tuple(sorted(sizes)), index_bits, slots)

    def candidates(self, text: bytes) -> list[tuple]:
        """Return the windows that pass the filter, each with its word and code point spans."""
        words, matches = Words(text), []
        for size in self.sizes:
            if len(starts := self._passing(words.window_hashes(size))):
                word_spans = np.column_stack([starts, starts + size])
                for word_span, char_span in zip(
                    word_spans.tolist(), words.character_starts(word_spans).tolist()
                ):
                    matches.append(
                        (
                            words.window(word_span[0], size),
                            tuple(word_span),
                            tuple(char_span),
                        )
                    )
        return matches

    def _passing(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        for multiplier in _HASH_MULTIPLIERS:
            if len(indices):
                slots, bitmasks = _places(hashes[indices], multiplier, self.bits)
                indices = indices[self.slots[slots] & bitmasks > 0]
        return indices


def find_hits_by_join(
    docs: DataFrame, items: DataFrame, window_words: int, filter_bytes: int
) -> DataFrame:
    """Return the ``row_key`` and hits of each text sharing a window with ``items`` (item_id, text).

    Hits are a struct of the sorted ``item_ids`` and the covered ``word_spans`` and ``spans``.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "benchmark-windows") as scratch_dir:
        windows_col = apply_text_udf(
            items, lambda text: _extract_windows(text, window_words), _WINDOWS_SCHEMA
        )
        windows = materialize(
            items.select("item_id", F.inline(windows_col)), "windows", scratch_dir
        )
        bloom_filter = spark.sparkContext.broadcast(
            WindowFilter.of(windows, filter_bytes)
        )
        candidates_col = apply_text_udf(
            docs, lambda text: bloom_filter.value.candidates(text), _CANDIDATES_SCHEMA
        )
        # With plain inline, Spark would infer a non-empty filter that scans each text again.
        candidates = (
            docs.select(row_key("text").alias("key"), candidates_col.alias("passed"))
            .select("key", F.inline_outer("passed"))
            .filter("window IS NOT NULL")
        )
        items_by_window = windows.groupBy("window").agg(
            F.sort_array(F.collect_set("item_id")).alias("ids")
        )
        verified = lookup(
            candidates, items_by_window, "window", how="inner", within=scratch_dir
        )
        aggregates = (
            F.collect_set(name).alias(name) for name in ("ids", "word_span", "span")
        )
        hits = F.struct(
            F.sort_array(F.array_distinct(F.flatten("ids"))).alias("item_ids"),
            merge_spans(F.col("word_span")).alias("word_spans"),
            merge_spans(F.col("span")).alias("spans"),
        )
        matches_by_text = verified.groupBy("key").agg(*aggregates)
        return materialize(matches_by_text.select("key", hits.alias("hits")), "hits")


def _extract_windows(text: bytes, window_words: int) -> list[tuple[bytes, int, int]]:
    """Return (text, size, hash) per window. An item shorter than the window size is used whole."""
    words = Words(text)
    size = min(window_words, len(words))
    hashes = words.window_hashes(size).view(np.int64).tolist() if size else []
    return [
        (words.window(start, size), size, window_hash)
        for start, window_hash in enumerate(hashes)
    ]


def _places(
    hashes: np.ndarray, multiplier: np.uint64, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot index and its bitmask within that slot."""
    bit_indices = hashes * multiplier >> np.uint64(64 - index_bits)
    return bit_indices >> np.uint64(6), np.uint64(1) << (bit_indices & np.uint64(63))

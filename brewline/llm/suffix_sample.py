"""Minimizer sampling of the suffixes to sort to find all duplicate substrings of a given length.

Each substring of that length (a window) is assigned an anchor: the start of its minimizer (core),
the shorter substring with the smallest fingerprint. This depends only on the window's content, so
identical windows have anchors at the same offset, and adjacent windows usually share an anchor.
Only suffixes at anchors are sorted. Each extends to the end of its last window and includes left
context back to the start of its first window.

A text is a sequence of fixed-``width`` symbols: either raw bytes or word hashes. Windows and cores
are aligned to symbol boundaries, but all lengths and positions are in bytes.
"""

from collections.abc import Iterator, Sequence, Set
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_digest

WORD_HASH_BYTES = 8

# Long texts are sampled in overlapping chunks so that positions fit in a fingerprint's low bits.
CHUNK_BYTES = 2**18
_POSITION_MASK = np.uint64(2**32 - 1)

_HASH_CONSTANTS = np.random.PCG64(1).random_raw(256 + 32)
_BYTE_VALUES = _HASH_CONSTANTS[:256]
_MULTIPLIERS = _HASH_CONSTANTS[256:] | np.uint64(1)


class Span(NamedTuple):
    doc: int
    mark: int
    start: int
    end: int


class Suffix(NamedTuple):
    """A suffix and its left context at ``position`` in the text keyed by ``doc`` and ``mark``."""

    ahead: bytes
    behind: bytes
    doc: int
    mark: int
    position: int

    def span(self, bytes_before: int, bytes_after: int) -> Span:
        return Span(
            self.doc,
            self.mark,
            self.position - bytes_before,
            self.position + bytes_after,
        )


def encode_symbols(text: bytes, width: int) -> bytes:
    """Return a 64-bit hash per word if ``width`` is ``WORD_HASH_BYTES``, else the text as is."""
    return (
        b"".join(map(xxh3_64_digest, text.split()))
        if width == WORD_HASH_BYTES
        else text
    )


def core_lengths(length: int, width: int = 1) -> list[int]:
    """Return the core length for each level, increasing up to the full window length."""
    max_offsets = [length // width * 21 // 25]
    while max_offsets[-1]:
        max_offsets.append(max_offsets[-1] // 8)
    return [length - max_offset * width for max_offset in max_offsets]


class SuffixSample:
    """Sampled suffixes grouped by level, each paired with the fingerprint of its core.

    Suffixes with identical ``ahead`` and ``behind`` are recorded in ``repeats`` and deduplicated.
    If a core is in its level's ``hot_cores`` set, its windows are resampled with the next level's
    longer, more selective cores. At the last level the core is the full window, so even a passage
    that appears in every document yields only one suffix per core.
    """

    def __init__(self, length: int, hot_cores: Sequence[Set[int]], width: int = 1):
        self._length = length
        self._width = width
        self._cores = core_lengths(length, width)
        self._crowded = hot_cores
        self._seen: dict[tuple[int, bytes, bytes], Suffix] = {}
        self._seen_twice: set[Suffix] = set()
        self.levels: list[list[tuple[int, Suffix]]] = [[] for _ in self._cores]
        self.repeats: list[Span] = []

    def __len__(self) -> int:
        return len(self._seen) + len(self.repeats)

    def add(
        self, doc: int, mark: int, chunk: bytes, offset: int, level: int = 0
    ) -> None:
        """Sample ``chunk``, which starts at ``offset`` in its text and spans at least one window."""
        hot_cores = self._crowded[level] if level < len(self._crowded) else ()
        window_runs = stretches(chunk, self._length, self._cores[level], self._width)
        for core_hash, start, anchor, end in window_runs.T.tolist():
            suffix = Suffix(
                chunk[anchor:end], chunk[start:anchor], doc, mark, offset + anchor
            )
            first_seen = self._seen.setdefault(
                (level, suffix.ahead, suffix.behind), suffix
            )
            if first_seen is not suffix:
                if first_seen not in self._seen_twice:
                    self._seen_twice.add(first_seen)
                    self._add_repeat(first_seen)
                self._add_repeat(suffix)
            elif core_hash in hot_cores:
                self.add(doc, mark, chunk[start:end], offset + start, level + 1)
            else:
                self.levels[level].append((core_hash, suffix))

    def _add_repeat(self, suffix: Suffix) -> None:
        """Record a duplicate span, merging it into the previous one if it overlaps or adjoins it."""
        span = suffix.span(len(suffix.behind), len(suffix.ahead))
        last = self.repeats[-1] if self.repeats else None
        if last and last[:2] == span[:2] and last.start <= span.start <= last.end:
            self.repeats[-1] = Span(*last[:3], max(last.end, span.end))
        else:
            self.repeats.append(span)


def stretches(
    chunk: bytes, length: int, core_length: int, width: int = 1
) -> np.ndarray:
    """Return the core fingerprint, start, anchor and end of each run of same-anchor windows."""
    symbols = np.frombuffer(chunk, f"<u{width}")
    hashes = symbols if width == WORD_HASH_BYTES else _BYTE_VALUES.take(symbols)
    for step, multiplier in zip(_doubling_steps(core_length // width), _MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps((length - core_length) // width + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    ends = np.append(starts[1:] * width + (length - width), len(chunk))
    anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    return np.array(
        [hashes[anchors].view(np.int64), starts * width, anchors * width, ends]
    )


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each item covers ``window_size`` items."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        yield step
        covered += step

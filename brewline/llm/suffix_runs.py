"""Sorted runs of suffixes: front coding for the shuffle, and merging with an LCP loser tree.

A run yields (LCP, suffix) pairs, where LCP is the length of the longest common prefix with the
previous suffix. See Bingmann, Sanders and Schimek, "Communication-Efficient String
Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

from brewline.llm.suffix_sample import Suffix

Run = Iterator[tuple[int, Suffix]]

# Per suffix: LCP, length of the tail after the LCP, left context length, doc, mark and position.
_NUM_FIELDS = 6
_EXHAUSTED = (-1, None)


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes already match."""
    if one[known : known + 1] != other[known : known + 1]:
        return known
    min_length = min(len(one), len(other))
    for end in (min(known + 16, min_length), min_length):
        difference = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
        if difference:
            return end - (difference.bit_length() + 7) // 8
        known = end
    return min_length


def compute_lcp_array(strings: Sequence[bytes]) -> list[int]:
    """Return the LCP of each string with its predecessor, and 0 for the first."""
    return [common_prefix(*pair) for pair in pairwise([b"", *strings])]


def serialize_run(suffixes: Sequence[Suffix]) -> bytes:
    """Sort the suffixes and serialize them with front coding and zstandard compression."""
    sorted_suffixes = sorted(suffixes, key=lambda suffix: suffix.ahead)
    keys, contexts, *locations = zip(*sorted_suffixes)
    lcps = compute_lcp_array(keys)
    tails = [key[lcp:] for key, lcp in zip(keys, lcps)]
    fields = np.array(
        [lcps, list(map(len, tails)), list(map(len, contexts)), *locations], "<i8"
    )
    texts = (text for pair in zip(contexts, tails) for text in pair)
    return zstandard.compress(
        b"".join([len(sorted_suffixes).to_bytes(8), fields.tobytes(), *texts])
    )


def deserialize_run(serialized: bytes) -> Run:
    content = zstandard.decompress(serialized)
    fields = np.frombuffer(
        content, "<i8", _NUM_FIELDS * int.from_bytes(content[:8]), offset=8
    )
    end, key = 8 + fields.nbytes, b""
    for lcp, tail_length, context_length, doc, mark, position in zip(
        *fields.reshape(_NUM_FIELDS, -1).tolist()
    ):
        start = end
        anchor = end + context_length
        end = end + context_length + tail_length
        key = key[:lcp] + content[anchor:end]
        yield lcp, Suffix(key, content[start:anchor], doc, mark, position)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge one or more sorted runs, skipping comparisons of bytes known to be equal.

    Each tree node stores the losing run and the LCP of its head with the winning head. After the
    winner is emitted, the LCPs of its successor and of all losers on its path are relative to that
    suffix. The larger LCP therefore wins without a byte comparison, and ties are compared starting
    at the LCP offset.
    """
    heads = [next(run, _EXHAUSTED)[1] for run in runs]
    losers: list[int | None] = [None] * len(runs)
    lcps = [0] * len(runs)

    def sift_up(run: int, lcp: int) -> tuple[int, int] | None:
        """Sift a run's head up to the root, or store the current winner at the first empty node."""
        node = run + len(runs)
        while node := node // 2:
            stored_run, stored_lcp = losers[node], lcps[node]
            if stored_run is None:
                losers[node], lcps[node] = run, lcp
                return None
            if stored_lcp > lcp:
                losers[node], lcps[node], run, lcp = run, lcp, stored_run, stored_lcp
            elif stored_lcp == lcp >= 0:
                key = heads[run].ahead
                stored_key = heads[stored_run].ahead
                lcps[node] = pair_lcp = common_prefix(key, stored_key, lcp)
                if stored_key[pair_lcp : pair_lcp + 1] < key[pair_lcp : pair_lcp + 1]:
                    losers[node], run = run, stored_run
        return run, lcp

    # Only the last run inserted finds every node on its path occupied and returns a winner.
    *_, (winner, lcp) = [
        sift_up(run, 0 if head else -1) for run, head in enumerate(heads)
    ]
    while lcp >= 0:
        yield lcp, heads[winner]
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner, lcp)

"""Fuzzy matching of short license notices, tolerating typos and corrupted text.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match contains at least one
exact seed. A single Aho-Corasick pass finds the seeds of all notices, and the ``regex`` library's
fuzzy matching runs only around those hits. Texts and notices are first normalized to lowercase
words, so punctuation and line breaks do not count as edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from brewline.llm.rows import with_struct_fields
from brewline.llm.tasks import apply_text_udf
from brewline.llm.words import Words


class LicenseNotice(NamedTuple):
    """A license label, a phrase that identifies it, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_errors: int


# Names of the four most common license families.
BASE_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("mit", "mit license", 0),
)

# Additional license names and opening phrases of standard notices. Each phrase allows fewer edits
# than it would take to replace the word that identifies the license.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("apache", "licensed under the apache license version 2 0", 4),
    LicenseNotice("apache", "spdx license identifier apache", 2),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("bsd", "spdx license identifier bsd", 1),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by", "licensed under cc by", 1),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("gpl", "gnu gpl", 0),
    LicenseNotice("gpl", "spdx license identifier gpl", 0),
    LicenseNotice("isc", "isc license", 0),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "mit licence", 0),
    LicenseNotice(
        "mit", "permission is hereby granted free of charge to any person", 4
    ),
    LicenseNotice("mit", "spdx license identifier mit", 1),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
)

_LICENSE_SCAN_SCHEMA = """struct<n_words: bigint, licenses: array<struct<label: string, phrase: string,
    errors: int, similarity: double, first_word: bigint, start: bigint, end: bigint>>>"""


class _Match(NamedTuple):
    """A notice match delimited by the spaces at ``start`` and ``end`` in the normalized text."""

    errors: int
    start: int
    end: int
    notice: LicenseNotice


class NoticeMatcher:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._patterns = {}
        seed_index = defaultdict(list)
        for raw_notice in notices:
            notice = raw_notice._replace(
                phrase=Words(raw_notice.phrase.encode()).joined.decode().strip()
            )
            if len(notice.phrase) <= notice.max_errors:
                raise ValueError(f"{raw_notice} would match any text")
            self._patterns[notice] = [
                regex.compile(
                    rf" (?=[^ ])(?:{regex.escape(notice.phrase)}){{e<={errors}}}(?<! ) "
                )
                for errors in range(notice.max_errors + 1)
            ]
            padded_phrase = f" {notice.phrase} "
            bounds = (
                np.linspace(0, len(padded_phrase), notice.max_errors + 2)
                .astype(int)
                .tolist()
            )
            for start, end in pairwise(bounds):
                seed_index[padded_phrase[start:end]].append((notice, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, notice_offsets in seed_index.items():
            self._seeds.add_word(seed, notice_offsets)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matches sorted by position."""
        words = Words(text)
        normalized = " " + words.joined.decode(errors="replace")
        matches = _select_best_matches(set(self._matches(normalized)), len(normalized))
        if not matches:
            return len(words), []
        spaces = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), "<u4") == ord(" ")
        )
        results = []
        for errors, start, end, (label, phrase, _) in matches:
            start_word, end_word = np.searchsorted(spaces, [start, end]).tolist()
            span = words.in_characters(
                np.array([words.starts[start_word], words.ends[end_word - 1]])
            )
            results.append(
                (
                    label,
                    phrase,
                    errors,
                    1 - errors / len(phrase),
                    start_word,
                    *span.tolist(),
                )
            )
        return len(words), results

    def _matches(self, normalized: str) -> Iterator[_Match]:
        """Yield the notice's matches with the lowest edit distance around each seed hit."""
        seed_hits = self._seeds.iter(normalized) if self._patterns else ()
        candidates = {
            (notice, seed_end - offset)
            for seed_end, notice_offsets in seed_hits
            for notice, offset in notice_offsets
        }
        for notice, position in candidates:
            start = max(position - notice.max_errors, 0)
            end = position + len(notice.phrase) + 2 + notice.max_errors
            for errors, pattern in enumerate(self._patterns[notice]):
                hits = list(pattern.finditer(normalized, start, end, overlapped=True))
                yield from (
                    _Match(errors, hit.start(), hit.end() - 1, notice) for hit in hits
                )
                if hits:
                    break


def with_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of notice matches aligned to word boundaries.

    Each match has the notice's ``label`` and ``phrase``, ``errors`` (character insertions,
    deletions and substitutions), ``similarity`` (1 - errors / phrase length), the zero-based
    ``first_word``, and ``start`` and ``end`` in code points. All exact matches are reported. A
    fuzzy match is dropped if it overlaps a selected match with fewer errors; ties keep the earlier.

    Null and empty texts have no words and no licenses. Matching depends only on the text, so
    duplicate rows get identical results.
    """
    notices = tuple(notices)
    _get_notice_matcher(notices)
    return with_struct_fields(
        docs,
        apply_text_udf(
            docs,
            lambda text: _get_notice_matcher(notices).scan(text),
            _LICENSE_SCAN_SCHEMA,
        ),
    )


@cache
def _get_notice_matcher(notices: tuple[LicenseNotice, ...]) -> NoticeMatcher:
    return NoticeMatcher(notices)


def _select_best_matches(matches: set[_Match], text_length: int) -> list[_Match]:
    covered_mask = np.zeros(text_length, bool)
    selected = []
    for match in sorted(matches):
        if not match.errors or not covered_mask[match.start : match.end].any():
            covered_mask[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match[1:])

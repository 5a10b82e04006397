"""Word tokenization for phrase matching that ignores case and punctuation."""

from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count() -> Column:
    """Count the words in the ``text`` column as defined by ``Words``, returning 0 for null."""
    return F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("bigint")


class Words:
    """A text split into runs of ASCII letters, digits and non-ASCII characters.

    Only A-Z is lowercased. ``starts`` and ``ends`` hold each word's byte offsets in the text.
    """

    def __init__(self, text: bytes):
        self.folded = text.translate(_NORMALIZATION_TABLE)
        self._padded = np.frombuffer(b" " + self.folded + b" ", np.uint8)
        self._inside = self._padded != _SPACE
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def joined(self) -> bytes:
        """All words, each followed by one space."""
        return self._padded[1:][self._inside[1:] | self._inside[:-1]].tobytes()

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start offset of each word in ``joined``, followed by the total length."""
        return np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])

    def window(self, start: int, size: int) -> bytes:
        """Return the slice of ``joined`` covering ``size`` words from word index ``start``."""
        return self.joined[self.bounds[start] : self.bounds[start + size]]

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash each window of ``size`` words. Hashes can collide, so matches must be verified."""
        return self._hash_sums[size:] - self._hash_sums[:-size]

    def character_starts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the words' code point offsets. Index ``len(self)`` maps to the end of the text."""
        return self.in_characters(
            np.append(self.starts, len(self.folded))[word_indices]
        )

    def in_characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the text to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._padded[1:] >> 6 == 0b10)

    @cached_property
    def _hash_sums(self) -> np.ndarray:
        """Prefix sums, starting at 0, of a hash of each word's length and first eight bytes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.folded), "<u8", self.folded + bytes(8), strides=1
        )
        word_prefixes = uint64_view[self.starts] & _PREFIX_MASKS.take(
            lengths, mode="clip"
        )
        hashes = (word_prefixes + lengths.astype(np.uint64)) * _HASH_MULTIPLIER
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum((hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER, out=sums[1:])
        return sums

"""Encode text as token IDs using a ``tokenizers`` library tokenizer definition."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from brewline.llm.tasks import BATCH_BYTES, batch_slices

_BYTES_PER_CALL = 2**12
_MAX_CACHE_BYTES = 6 * 2**20

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_VISIBLE = np.array([0x21 <= byte <= 0x7E for byte in range(256)])
# Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
_STARTS_VISIBLE = _IS_VISIBLE | [
    0xC3 <= byte <= 0xE0 or byte >= 0xE4 for byte in range(256)
]


class Encoder:
    """Encodes whole texts, without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.BinaryArray) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text. Texts must be non-null, valid UTF-8."""
        return self._by_library(text.as_py() for text in texts)

    def _by_library(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            yield np.array(encoding.ids, np.uint32)


class PiecewiseEncoder(Encoder):
    """Caching encoder for plain byte-level BPE that produces the same IDs several times faster.

    Such a tokenizer never merges across the start of a word, a line break or a period. Texts are
    split into pre-tokens at those boundaries, and only cache misses are sent to the tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._known = self._known_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.BinaryArray) -> Iterator[np.ndarray]:
        for batch_slice in batch_slices(
            pc.binary_length(texts).to_numpy(), BATCH_BYTES
        ):
            pretokens = _pretokenize(texts[batch_slice].to_pylist())
            ids = pa.ListArray.from_arrays(
                pretokens.offsets, self._ids_of(pretokens.values)
            )
            for packed_ids in pc.binary_join(ids, b""):
                yield np.frombuffer(packed_ids.as_py(), np.uint32)

    def _ids_of(self, pretokens: pa.BinaryArray) -> pa.BinaryArray:
        # Dictionary indices follow first-occurrence order, so cached entries keep their indices.
        encoded = pa.concat_arrays([self._known, pretokens]).dictionary_encode()
        num_cached = len(self._known)
        ids = self._known_ids
        if len(encoded.dictionary) > num_cached:
            ids = pa.concat_arrays(
                [ids, self._encode_pieces(encoded.dictionary[num_cached:])]
            )
        self._remember(encoded.dictionary, ids, encoded.indices[num_cached:].to_numpy())
        return ids.take(encoded.indices[num_cached:])

    def _remember(
        self, pretokens: pa.BinaryArray, ids: pa.BinaryArray, used_indices: np.ndarray
    ) -> None:
        """Update the cache. While it is too large, halve usage counts and evict entries at zero."""
        counts = np.bincount(used_indices, minlength=len(pretokens))
        counts[: len(self._uses)] += self._uses
        while pretokens.nbytes + ids.nbytes > _MAX_CACHE_BYTES:
            keep_mask = counts > 1
            pretokens = pretokens.filter(keep_mask)
            ids = ids.filter(keep_mask)
            counts = counts[keep_mask] // 2
        self._known, self._known_ids, self._uses = pretokens, ids, counts

    def _encode_pieces(self, pretokens: pa.BinaryArray) -> pa.BinaryArray:
        """Encode pre-tokens, batching those that start a word and splitting IDs by byte offset."""
        content = b"".join(pretokens.to_pylist())
        data = np.frombuffer(content + b"\0\0", np.uint8)
        offsets = np.append(0, np.cumsum(pc.binary_length(pretokens).to_numpy()))
        starts_word = (data[offsets] == ord(" ")) & _STARTS_VISIBLE[data[offsets + 1]]
        batch_offsets = offsets[
            ~starts_word | (np.diff(offsets // _BYTES_PER_CALL, prepend=-1) > 0)
        ].tolist()
        texts = (content[start:end] for start, end in pairwise(batch_offsets))
        ids = np.concatenate(list(self._by_library(texts)))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return _split_at_offsets(ids.tobytes(), token_offsets * ids.itemsize)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose pre-token cache is reused across tasks."""
    return (
        PiecewiseEncoder if _is_plain_byte_bpe(json.loads(definition)) else Encoder
    )(definition)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that tokens match the text byte for byte and no added token can span a split point."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            set(token["content"]) & set(" \n.,") for token in config["added_tokens"]
        )
    )


def _pretokenize(texts: list[bytes]) -> pa.ListArray:
    """Split each text into pre-tokens that can be encoded independently."""
    content = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(content + b"\0\0", np.uint8)
    starts_visible = _STARTS_VISIBLE[data]
    is_line_break = (data[1:] == ord("\n")) & _IS_VISIBLE[data[:-1]]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (data[:-1] == ord(" ")) & starts_visible[1:]
    is_boundary[1:] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & _IS_LETTER[
        data[:-1]
    ]
    is_boundary[1:] |= is_line_break
    is_boundary[2:] |= is_line_break[:-1] & starts_visible[2:]
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    list_offsets = np.searchsorted(split_offsets, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, _split_at_offsets(content, split_offsets)
    )


def _split_at_offsets(content: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

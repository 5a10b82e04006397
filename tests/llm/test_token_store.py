import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brewline.llm.queries import TOKENIZER_NAME, token_files
from brewline.llm.token_store import TokenStore, write_tokens
from brewline.llm.tokenizing import encoder_for
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, stored, make_texts_df
from tests.support import frame, records, rows

FRAGMENTS = [*" \n\t\r.,'s1é漢🙂  　\x85\x1f\0", "  ", "the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / TOKENIZER_NAME)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return encoder_for(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_token_bytes(tokenizer, text, end_id=0):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text"):
        token_bytes = encode_token_bytes(tokenizer, text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert rows(token_files(spark, corpus_dir)) == expected


@settings(max_examples=1500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.binary()))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name, end_id", [(TOKENIZER_NAME, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip(spark, folder, tokenizer_dir, name, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    input_rows = [
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    input_rows.append((99, generate_text(0, 100_000)))
    docs = frame(spark, "doc_id bigint, text string", input_rows[::-1])
    store = write_tokens(docs, f"{folder}/a b%20[c]", str(tokenizer_dir / name), end_id)
    actual = [row[1:] for row in rows(store.read().select("start", "doc_id", "ids"))]
    assert actual == [
        (doc_id, encode_token_bytes(tokenizer, text, end_id))
        for doc_id, text in input_rows
    ]


def test_store_supports_random_access_and_detects_corruption(
    spark, folder, tokenizer, tokenizer_file
):
    texts = [generate_text(n, 30) for n in range(1500)]
    store = write_tokens(
        make_texts_df(spark, texts), folder, tokenizer_file, dictionary_bytes=2**14
    )
    index = records(store.index().orderBy("doc_id"))
    serialized = [
        np.frombuffer(encode_token_bytes(tokenizer, text), "<u4").astype("<u2")
        for text in texts
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(ids.tobytes())) for ids in serialized
    )
    assert sum(entry["length"] for entry in index) < 0.9 * size_without_dictionary

    # Simulate corruption of a single document.
    with open(f"{folder}/shards/{index[8]['file']}", "r+b") as shard:
        assert shard.read(40) == store.manifest.header
        shard.seek(index[8]["offset"] + index[8]["length"] // 2)
        shard.write(b"damage")
    adjacent_docs = store.read(F.col("doc_id").isin(7, 9)).select("doc_id", "ids")
    assert rows(adjacent_docs) == [
        (n, encode_token_bytes(tokenizer, texts[n])) for n in (7, 9)
    ]
    with pytest.raises(Exception, match="decompression error"):
        store.read().collect()
    with pytest.raises(FileExistsError):
        write_tokens(make_texts_df(spark, texts), folder, tokenizer_file)
    Path(folder, ".dictionary.zstd.crc").unlink()
    Path(folder, "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, folder)

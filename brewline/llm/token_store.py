"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

The dictionary lets even short documents compress well, and per-document frames allow random
access. A store is a folder containing:

``dictionary.zstd``
    The dictionary, trained on serialized token id arrays.
``shards/*.tokens``
    ``MAGIC``, the dictionary's SHA-256, then a zstandard frame of little-endian ids per document.
    Shards are range-partitioned by ``doc_id``, and their frames are sorted by it, ascending.
``index/``
    Parquet with one row per document: shard, file, frame offset and length, token count and token
    offset. Only files listed in the index belong to the store, so orphan files from failed or
    retried tasks are never read.
``manifest.json``
    The id type, end-of-document id, and the dictionary and tokenizer hashes. Written last.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewline.filesystem import FileSystem, escape_glob
from brewline.llm.rows import bounded_sample
from brewline.llm.tasks import batch_slices, prepare_executors, text_bytes
from brewline.llm.tokenizing import encoder_for

MAGIC = b"BRWTOK01"

# Only short documents benefit from the dictionary, so it is trained on those.
SHORT_TEXT_BYTES = 8192

_HEADER_BYTES = len(MAGIC) + hashlib.sha256().digest_size
_TOKEN_BATCH_SIZE = 2**21
_INDEX_ENTRY_SCHEMA = "shard int, file string, offset bigint, length bigint, start bigint, n_tokens bigint"


@dataclass(frozen=True)
class Manifest:
    id_type: str
    end_id: int
    dictionary_sha256: str
    tokenizer_sha256: str

    @property
    def header(self) -> bytes:
        return MAGIC + bytes.fromhex(self.dictionary_sha256)


class TokenStore:
    """Reader for a completed store. Both Spark and ``pyarrow.fs`` need access to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        fs = FileSystem(spark, folder)
        self._spark = spark
        self._folder = fs.qualified(folder)
        self.manifest = Manifest(**json.loads(fs.read_text(f"{folder}/manifest.json")))
        self._dictionary = fs.read_bytes(f"{folder}/dictionary.zstd")
        if _sha256(self._dictionary) != self.manifest.dictionary_sha256:
            raise ValueError(
                f"the dictionary in {folder} is not the one its manifest names"
            )

    def index(self) -> DataFrame:
        """Return the index, with ``start`` converted to a global token offset across shards."""
        entries = self._spark.read.parquet(f"{escape_glob(self._folder)}/index")
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        shard_offsets = totals.select(
            "shard", F.zeroifnull(F.sum("total").over(preceding_shards)).alias("base")
        )
        # Safe to broadcast: one row per shuffle partition, regardless of data volume.
        joined = entries.join(F.broadcast(shard_offsets), "shard")
        return joined.withColumn("start", F.col("base") + F.col("start")).select(
            *entries.columns
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

        ``predicate`` filters the index, for example by a list of ids, so only matching frames are
        fetched. Reading fails on a corrupt frame or a shard written with a different dictionary.
        """
        prepare_executors(self._spark)
        folder = self._folder
        manifest = self.manifest
        dictionary = self._dictionary

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for entries in chain.from_iterable(map(_group_contiguous_entries, batches)):
                frames = _read_frames(folder, manifest, entries)
                ids = [
                    np.frombuffer(codec.decompress(frame), manifest.id_type)
                    for frame in frames
                ]
                counts = pa.array(map(len, ids), pa.int64())
                uint32_ids = pa.array(
                    [tokens.astype("<u4").tobytes() for tokens in ids], pa.binary()
                )
                doc_offsets = entries.select(["doc_id", "start"])
                yield doc_offsets.append_column("n_tokens", counts).append_column(
                    "ids", uint32_ids
                )

        entries = self.index() if predicate is None else self.index().filter(predicate)
        schema = entries.select("doc_id", "start", "n_tokens").schema.add(
            "ids", "binary"
        )
        return entries.mapInArrow(decode, schema)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    dictionary_bytes: int = 2**17,
    max_training_docs: int = 2000,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the result to a new store in ``folder``.

    Null text is treated as empty and produces only ``end_id``. All rows are stored, including
    duplicates. Rows are sorted by id, nulls first, with ties broken by text hash. The dictionary
    is trained on at most ``max_training_docs`` short texts, and is empty if there are too few
    samples. ``tokenizer_file`` is read on the driver.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    fs = FileSystem(spark, folder)
    if fs.names(folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    folder = fs.qualified(folder)
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_config = spark.sparkContext.broadcast(source.read())
    encoder = encoder_for(tokenizer_config.value)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"

    def tokenize(texts: pa.Array) -> Iterator[np.ndarray]:
        encoded = encoder_for(tokenizer_config.value).encode(texts)
        return (np.append(ids, end_id).astype(id_type) for ids in encoded)

    valid_text = F.make_valid_utf8(text_bytes().cast("string")).cast("binary")
    texts = docs.select("doc_id", valid_text.alias("text"))
    short_texts = texts.select("text").filter(F.length("text") <= SHORT_TEXT_BYTES)
    sample = (
        bounded_sample(short_texts, max_training_docs)
        .toArrow()["text"]
        .combine_chunks()
    )
    dictionary = _train_dictionary(
        [ids.tobytes() for ids in tokenize(sample)], dictionary_bytes
    )
    manifest = Manifest(
        id_type, end_id, _sha256(dictionary), _sha256(tokenizer_config.value.encode())
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            with _ShardWriter(folder, manifest, dictionary) as writer:
                for batch in chain([first_batch], batches):
                    yield writer.append(batch["doc_id"], tokenize(batch["text"]))

    fs.create_bytes(f"{folder}/dictionary.zstd", dictionary)
    fs.make_folder(f"{folder}/shards")
    sort_keys = ["doc_id", "mark"]
    hashed_texts = texts.withColumn("mark", F.xxhash64("text"))
    sorted_texts = hashed_texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_INDEX_ENTRY_SCHEMA}"
    )
    sorted_texts.mapInArrow(write_shard, schema).write.parquet(f"{folder}/index")
    fs.create_text(f"{folder}/manifest.json", json.dumps(asdict(manifest), indent=2))
    return TokenStore(spark, folder)


class _ShardWriter:
    """Writer for the current task's shard. Each task attempt writes a uniquely named file."""

    def __init__(self, folder: str, manifest: Manifest, dictionary: bytes):
        self._shard = TaskContext.get().partitionId()
        self._name = f"{self._shard:06d}-{uuid.uuid4().hex}.tokens"
        self._codec = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        fs, path = _resolve_shard_path(folder, self._name)
        self._file = fs.open_output_stream(path, compression=None, buffer_size=2**20)
        self._file.write(manifest.header)
        self._offset, self._start = _HEADER_BYTES, 0

    def __enter__(self) -> "_ShardWriter":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def append(
        self, doc_ids: pa.Array, documents: Iterator[np.ndarray]
    ) -> pa.RecordBatch:
        """Write one frame per document and return the corresponding index entries."""
        entries = []
        for ids in documents:
            length = self._file.write(self._codec.compress(ids.tobytes()))
            entries.append((self._offset, length, self._start, len(ids)))
            self._offset, self._start = self._offset + length, self._start + len(ids)
        shard = pa.repeat(pa.scalar(self._shard, pa.int32()), len(entries))
        numeric_cols = np.array(entries, np.int64).reshape(-1, 4).T
        names = ["doc_id", "shard", "file", "offset", "length", "start", "n_tokens"]
        return pa.record_batch(
            [doc_ids, shard, pa.repeat(self._name, len(shard)), *numeric_cols], names
        )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b""


def _group_contiguous_entries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into bounded batches whose frames are contiguous in a single file."""
    offsets = batch["offset"].to_numpy()
    file_names = batch["file"].to_numpy(zero_copy_only=False)
    ends = offsets + batch["length"].to_numpy()
    is_contiguous = (offsets[1:] == ends[:-1]) & (file_names[1:] == file_names[:-1])
    boundaries = (np.flatnonzero(~is_contiguous) + 1).tolist()
    for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
        run = batch[start:end]
        yield from (
            run[batch_slice]
            for batch_slice in batch_slices(
                run["n_tokens"].to_numpy(), _TOKEN_BATCH_SIZE
            )
        )


def _read_frames(
    folder: str, manifest: Manifest, entries: pa.RecordBatch
) -> list[bytes]:
    fs, path = _resolve_shard_path(folder, entries["file"][0].as_py())
    ends = np.cumsum(entries["length"].to_numpy()).tolist()
    with fs.open_input_file(path) as shard:
        if shard.read(_HEADER_BYTES) != manifest.header:
            raise ValueError(
                f"{path} was not written with the dictionary of this store"
            )
        content = shard.read_at(ends[-1], entries["offset"][0].as_py())
    return [content[start:end] for start, end in zip([0, *ends], ends)]


def _resolve_shard_path(folder: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(quote(f"{folder}/shards/{name}", safe="/:@"))


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()

"""Checkpoint pipeline stage results so that a failed run can resume."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewline.filesystem import FileSystem, escape_glob
from brewline.workspace import materialize

log = logging.getLogger(__name__)


class StageCache:
    """A cache in ``folder`` for stage results derived from the files or folders in ``inputs``.

    Each stage attempt writes to its own Parquet folder. ``<stage>.json`` is written last as a
    commit marker, recording the successful attempt, its row count and its duration in seconds.
    Nothing is ever deleted from the cache.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[str]):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)
        self._inputs = _listing_checksum(spark, inputs)

    def get(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached result of ``stage``, computing it first if no run has completed it.

        Raises ``ValueError`` if the input files have changed since the result was cached.
        """
        path = f"{self._folder}/{stage}.json"
        if not self._files.exists(path):
            self._files.create_text(
                path, json.dumps(self._attempt(stage, compute), indent=2)
            )
        metadata = json.loads(self._files.read_text(path))
        if metadata["inputs"] != self._inputs:
            raise ValueError(
                f"{path} was made from other input files; use a new folder"
            )
        log.info(
            "%s: %d rows, made in %.0f seconds",
            stage,
            metadata["rows"],
            metadata["seconds"],
        )
        reader = self._spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(escape_glob(f"{self._folder}/{metadata['attempt']}"))

    def _attempt(self, stage: str, compute: Callable[[], DataFrame]) -> dict:
        attempt_id = f"{stage}-{uuid.uuid4().hex}"
        start_time = time.monotonic()
        result = materialize(compute(), attempt_id, self._folder)
        return {
            "attempt": attempt_id,
            "rows": result.count(),
            "seconds": round(time.monotonic() - start_time, 1),
            "inputs": self._inputs,
            "schema": result.schema.jsonValue(),
        }


def _listing_checksum(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Checksum the files' paths, sizes and modification times without reading their content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load([escape_glob(path) for path in paths])
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]

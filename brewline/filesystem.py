"""File operations that the DataFrame API does not provide, for any Hadoop file system.

Only ``OwnFolder`` and ``WrittenFileTracker`` can delete files, and only those this run created.
"""

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

PARALLEL_MOVES = 32


def escape_glob(path: str) -> str:
    """Escape a path so that Spark and Hadoop do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parent_of(path: str) -> str:
    return path.rpartition("/")[0]


def basename(path: str) -> str:
    return path.rpartition("/")[2]


def extract_write_id(file_path: str) -> str | None:
    """Extract the UUID that Spark includes in the name of every part file from the same write."""
    match = re.match(r"part-\d+-([0-9a-f-]{36})", basename(file_path))
    return match and match[1]


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    @property
    def renames_atomically(self) -> bool:
        """Whether folder renames are atomic. Object stores copy file by file."""
        return self.scheme in ("file", "hdfs", "viewfs")

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, which resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None for a folder."""
        status = self._fs.getFileStatus(self._path(path))
        return status.getLen() if status.isFile() else None

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return sorted paths matching ``pattern`` under ``folder``, prefixed with ``folder``."""
        return [f"{folder}/{name}" for name in self.names(folder, pattern)]

    def names(self, folder: str, pattern: str) -> list[str]:
        """Return sorted paths matching ``pattern`` under ``folder``, relative to ``folder``."""
        statuses = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in statuses or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move_files(self, targets: Mapping[str, str]) -> None:
        """Move files to their targets in parallel. Safe to retry after a crash.

        Existing targets are skipped: object stores rename by copying and then deleting, so a crash
        can leave a file in both locations.
        """

        def move_file(source: str) -> None:
            if not self.exists(targets[source]):
                self.rename(source, targets[source])

        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(pool.map(self.make_folder, set(map(parent_of, targets.values()))))
            list(pool.map(move_file, targets))

    def touch(self, path: str) -> bool:
        """Create an empty file if it does not exist. Return whether it was created."""
        return self._fs.createNewFile(self._path(path))

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        try:
            with closing(self._fs.open(self._path(path))) as stream:
                return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if self.exists(path):
                raise
            raise FileNotFoundError(path) from error

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{parent_of(path)}/.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._path(temp_path))) as stream:
            stream.write(bytearray(content))
        self.rename(temp_path, path)

    def own_folder(self, parent: str, prefix: str) -> "OwnFolder":
        return OwnFolder(self, parent, prefix)


class OwnFolder:
    """A uniquely named folder owned by the current run."""

    def __init__(self, fs: FileSystem, parent: str, prefix: str):
        self._files = fs
        self._location = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._location

    def remove(self) -> None:
        self._files._fs.delete(self._files._path(self._location), True)


class WrittenFileTracker:
    """Tracks the data files and markers this run wrote to folders that may contain other files."""

    def __init__(self, fs: FileSystem):
        self._files = fs
        self._write_ids: set[str] = set()
        self._touched: set[str] = set()

    def claim(self, write_id: str) -> None:
        self._write_ids.add(write_id)

    def touch(self, path: str) -> None:
        if self._files.touch(path):
            self._touched.add(path)

    def remove(self, folder: str, pattern: str) -> bool:
        """Delete matching files only if this run wrote them all. Return whether any were deleted."""
        paths = self._files.glob(folder, pattern)
        if not all(
            path in self._touched or extract_write_id(path) in self._write_ids
            for path in paths
        ):
            return False
        for path in paths:
            self._delete(path)
        return bool(paths)

    def remove_folder(self, folder: str) -> bool:
        """Delete a non-empty folder if this run wrote all of its contents."""
        if emptied := self.remove(folder, "*"):
            self._delete(folder)
        return emptied

    def _delete(self, path: str) -> None:
        if not self._files._fs.delete(
            self._files._path(path), False
        ) and self._files.exists(path):
            raise OSError(f"could not remove {path}")

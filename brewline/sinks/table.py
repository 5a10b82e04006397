"""Partitioned Parquet tables with idempotent writes.

Tables are plain ``column=value`` directories. Spark's streaming file sink would tie them to its
metadata log: other engines would see the files of failed tasks, and no other job could append to,
compact or delete from them.

A backfill overwrites the table and can simply be rerun after a failure. Retrying an append would
duplicate rows, and an interrupted rewrite would lose its own input, so both use a three-step commit
protocol that accesses only the affected partitions:

1. Spark writes the rows to a hidden staging directory. A failure here is invisible to readers.
2. A small commit record, named after the commit, marks it as pending.
3. The staged files are moved into place and the record is marked done. This step is idempotent.

A table supports one writer at a time, except that appends may run concurrently.

A partition value that is not a valid directory name is replaced by its digest. The original value
is stored in a hidden lookup table, from which ``read`` restores it.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from brewline.filesystem import (
    FileSystem,
    WrittenFileTracker,
    escape_glob,
    basename,
    parent_of,
    extract_write_id,
)
from brewline.functions.paths import (
    DIGEST_PREFIX,
    SUCCESS_MARKER,
    parent_path,
    safe_partition_value,
    partition_name,
)
from brewline.schemas import BIGINT, TEXT, TIME, build_schema
from brewline.session import (
    WRITE_SETTINGS,
    configure_session,
    overridden,
    get_shuffle_partitions,
)

MAX_PARALLEL_APPENDS = 8

# With fewer shuffle buckets, several large partitions would often hash to the same one.
_MIN_BUCKETS = 64

# Rebalancing requires adaptive query execution, which Spark disables for stateful streams.
_REBALANCE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

# File creation has a fixed overhead, so even small partitions benefit from their own task.
_TASK_PER_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
}

# Staged files already have their final size, so copying must not split or merge them.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

_DATA_FILE_GLOB = "[!._]*"
_LONG_VALUES_SCHEMA = build_schema(_digest=TEXT, _value=TEXT)


class _PendingCommit(NamedTuple):
    """A commit record: the staging directory and the existing partitions it replaces."""

    name: str
    staged: str
    replaced: list[str]
    write_id: str | None = None


class Table:
    """A Parquet table stored at ``path``.

    By default, rows are shuffled into a few well-sized files per partition. Pass
    ``cluster_writes=False`` to skip the shuffle when each task already holds many rows from only a
    few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        cluster_writes: bool = True,
    ):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self.schema = build_schema(schema)
        self.partition_by = tuple(partition_by)
        self.fs = FileSystem(spark, self.path)
        self._cluster_writes = cluster_writes
        self._settings = WRITE_SETTINGS | _REBALANCE_SETTINGS
        if partition_by:
            self._settings |= _TASK_PER_PARTITION_SETTINGS
        self._folders = "/".join(f"{name}=*" for name in partition_by)
        self._data_files = f"{self._folders}/{_DATA_FILE_GLOB}".lstrip("/")
        self._text_keys = [
            name for name in partition_by if self.schema[name].dataType == TEXT
        ]
        self._staging = f"{self.path}/_staging"
        self._dropped = f"{self.path}/_dropped"
        self._pending = f"{self.path}/_changes/pending"
        self._done = f"{self.path}/_changes/done"
        self._long_values = f"{self.path}/_changes/long-values"
        self._own = WrittenFileTracker(self.fs)

    def read(
        self, partitions: Collection[str] | None = None, **metadata_cols: Column
    ) -> DataFrame:
        """Read the table, or the given ``partitions``, with the declared types ('02' stays '02').

        Partial commits are never visible: pending appends are excluded, and pending replacements
        are read in full using their staged files. ``metadata_cols`` adds columns derived from
        Spark's ``_metadata``.
        """
        pending_commits = self._unfinished()
        staged_dfs = []
        for commit in pending_commits:
            if commit.replaced:
                staged_files = self._waiting_files(commit)
                if partitions is not None:
                    staged_files = [
                        file for file in staged_files if parent_of(file) in partitions
                    ]
                staged_dfs.append(self._scan(self._folder_of(commit), staged_files))
                if not self.fs.exists(self._cleared_note(commit)):
                    requested_partitions = (
                        self.partitions() if partitions is None else partitions
                    )
                    partitions = {*requested_partitions} - {*commit.replaced}
        table_df = self._scan(self.path, partitions)
        # An append may have started or finished while the files were being listed.
        for commit in pending_commits + self._unfinished():
            if commit.write_id and not commit.replaced:
                table_df = table_df.filter(
                    ~F.col("_metadata.file_name").contains(commit.write_id)
                )
        extra_cols = [column.alias(name) for name, column in metadata_cols.items()]
        projections = (
            df.select(*self.schema.names, *extra_cols) for df in [table_df, *staged_dfs]
        )
        return self._with_long_values(reduce(DataFrame.union, projections))

    def read_partitions_of(self, df: DataFrame, **metadata_cols: Column) -> DataFrame:
        """Read the table partitions that appear in ``df``, without listing any others."""
        return self.read(self.partitions_of(df), **metadata_cols)

    def partitions(self) -> list[str]:
        """The names of the stored partitions, such as ``r_year=2025/r_month=1/r_day=2``."""
        return self.fs.names(self.path, self._folders)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names in ``df``.

        This collects one row per partition, which is less than the driver holds to plan a scan.
        """
        partition_cols = [
            column.cast("string") for column in self._folder_values.values()
        ]
        partition_rows = (
            df.select(*self.partition_by).distinct().select(partition_cols).collect()
        )
        return {
            "/".join(map(partition_name, self.partition_by, row))
            for row in partition_rows
        }

    def check_layout(self) -> None:
        """Raise an error if the table is missing or does not match the declared schema.

        Rewriting a table with the wrong schema would silently drop its undeclared columns.
        """
        actual_fields, expected_fields = (
            {
                (f.name, None if f.name in self.partition_by else f.dataType)
                for f in schema
            }
            for schema in (
                self.spark.read.parquet(escape_glob(self.path)).schema,
                self.schema,
            )
        )
        if mismatched_cols := sorted(
            {name for name, _ in actual_fields ^ expected_fields}
        ):
            raise ValueError(
                f"{self.path} differs from its declared layout in {mismatched_cols}"
            )

    def leftovers(self) -> list[str]:
        """List orphaned directories: staging output of failed runs and soft-deleted partitions.

        They are invisible to readers and may be deleted after ``recover`` if no writer is active.
        """
        return self.fs.glob(self._staging, "*") + self.fs.glob(self._dropped, "*")

    def partition_folders(self) -> list[str]:
        return self.fs.glob(self.path, self._folders)

    def marked_folders(self) -> list[str]:
        """List the partition directories that contain a success marker."""
        return list(
            map(parent_of, self.fs.glob(self.path, f"{self._folders}/{SUCCESS_MARKER}"))
        )

    def mark(self, partition_dirs: Iterable[str]) -> None:
        """Write a success marker to each of the given partition directories."""
        for partition_dir in partition_dirs:
            partition = "/".join(partition_dir.split("/")[-len(self.partition_by) :])
            self._own.touch(f"{self.path}/{partition}/{SUCCESS_MARKER}")

    def files(self, dirs: Sequence[str] | None = None) -> DataFrame:
        """List the data files in the table, or only in ``dirs``, with their partition values."""
        partition_types = {
            name: self.schema[name].dataType for name in self.partition_by
        }
        listing_schema = build_schema(
            path=TEXT,
            modificationTime=TIME,
            length=BIGINT,
            content=BinaryType(),
            **partition_types,
        )
        if dirs is None:
            has_files = (
                self.partition_folders()
                if self.partition_by
                else self.fs.exists(self.path)
            )
            dirs = [self.path] if has_files else []
        # With no input paths, the binaryFile reader would treat partition columns as data columns.
        reader = self.spark.read.format("binaryFile" if dirs else "parquet").schema(
            listing_schema
        )
        listing_df = _read_paths(reader, self.path, dirs)
        files_df = listing_df.select(
            *self.partition_by,
            parent_path().alias("folder"),
            "path",
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
        return self._with_long_values(files_df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df`` in a single write.

        Partitions absent from ``df`` are dropped. If ``df`` is derived from this table, use
        ``replace_partitions`` instead.
        """
        self._require_partitions()
        self.recover()
        old_files = self.fs.names(self.path, self._data_files)
        marked_dirs = self.marked_folders()
        self._write(df, self.path, self._cluster_writes, mode="overwrite")
        self.mark(marked_dirs)
        stale_files = {*old_files} & {*self._files_written(df, self.path)}
        self.drop_partitions(set(map(parent_of, stale_files)))

    def drop_partitions(self, partitions: Iterable[str]) -> None:
        """Drop the given partitions, including their success markers.

        Partitions written by this run are deleted. Others are only soft-deleted; see ``leftovers``.
        """
        trash_dir = f"{self._dropped}/{uuid.uuid4().hex}"
        for partition in partitions:
            partition_dir = f"{self.path}/{partition}"
            if self.fs.exists(partition_dir) and not self._own.remove_folder(
                partition_dir
            ):
                self.fs.move_files({partition_dir: f"{trash_dir}/{partition}"})

    def replace_partitions(
        self, df: DataFrame, commit_name: str | None = None, *, arranged: bool = False
    ) -> None:
        """Overwrite the partitions that appear in ``df``, without losing data if interrupted.

        Repeated calls with the same ``commit_name`` have no effect. Set ``arranged`` to skip the
        shuffle when ``df`` is already partitioned for writing.
        """
        self._require_partitions()
        self.recover()
        self._stage_and_commit(
            df, commit_name, self._cluster_writes and not arranged, replace=True
        )

    def append(self, df: DataFrame, commit_name: str | None = None) -> None:
        """Append ``df``. Repeated calls with the same ``commit_name`` add no rows."""
        self._finish_replacements()
        self._stage_and_commit(df, commit_name, self._cluster_writes, replace=False)

    def append_all(self, batches: Mapping[str, DataFrame]) -> None:
        """Append several DataFrames concurrently, using each one's key as its commit name."""
        self._finish_replacements()
        appends = [
            partial(self.append, df, commit_name) for commit_name, df in batches.items()
        ]
        run_parallel_appends(self.spark, appends)

    def has_applied(self, commit_name: str) -> bool:
        """Return whether the commit has been applied, completing it first if it is pending."""
        if self.fs.exists(f"{self._pending}/{commit_name}"):
            self._finish(self._recorded(commit_name))
        return self.fs.exists(f"{self._done}/{commit_name}")

    def recover(self) -> None:
        """Complete all pending commits left by interrupted writes."""
        for commit in self._unfinished():
            self._finish(commit)

    def _finish_replacements(self) -> None:
        """Complete pending replacements now, as doing so later would delete newly appended rows."""
        for commit in self._unfinished():
            if commit.replaced:
                self._finish(commit)

    def _stage_and_commit(
        self, df: DataFrame, name: str | None, cluster: bool, replace: bool
    ) -> None:
        if name and self.has_applied(name):
            return
        staging_dir = self.fs.own_folder(self._staging, "rows")
        self._write(df, staging_dir.path, cluster, mode="errorifexists")
        files = self._files_written(df, staging_dir.path)
        if write_id := extract_write_id(files[0]) if files else None:
            self._own.claim(write_id)
        replaced = (
            self._existing(self.path, set(map(parent_of, files))) if replace else []
        )
        self._commit(
            _PendingCommit(
                name or uuid.uuid4().hex, basename(staging_dir.path), replaced, write_id
            )
        )
        staging_dir.remove()

    def _commit(self, commit: _PendingCommit) -> None:
        self.fs.create_text(
            f"{self._pending}/{commit.name}", json.dumps(commit._asdict())
        )
        self._finish(commit)

    def _finish(self, commit: _PendingCommit) -> None:
        """Clear the replaced partitions and move the staged files into the table."""
        if commit.replaced and not self.fs.exists(self._cleared_note(commit)):
            self.fs.create_text(
                self._cleared_note(commit), json.dumps(self._clear(commit))
            )
        self._move_in(self._folder_of(commit), self._waiting_files(commit))
        self.fs.make_folder(self._done)
        self.fs.rename(f"{self._pending}/{commit.name}", f"{self._done}/{commit.name}")

    def _clear(self, commit: _PendingCommit) -> list[str]:
        """Remove the replaced partitions' old rows and return the staged files copied to do so.

        Files written by this run are deleted directly. Spark overwrites any partition containing
        older files with the rows of its smallest staged file, so only that file is re-encoded.
        """
        staging_dir = self._folder_of(commit)
        copied_files = []
        for partition in commit.replaced:
            if not self._own.remove(f"{self.path}/{partition}", _DATA_FILE_GLOB):
                files = self.fs.glob(f"{staging_dir}/{partition}", _DATA_FILE_GLOB)
                copied_files.append(
                    f"{partition}/{basename(min(files, key=self.fs.file_size))}"
                )
        if copied_files:
            markers = (f"{parent_of(file)}/{SUCCESS_MARKER}" for file in copied_files)
            marked_dirs = list(map(parent_of, self._existing(self.path, markers)))
            with overridden(self.spark, _TASK_PER_FILE_SETTINGS):
                self._save(
                    self._scan(staging_dir, copied_files),
                    self.path,
                    cluster=False,
                    mode="overwrite",
                )
            self.mark(marked_dirs)
        return copied_files

    def _move_in(self, staging_dir: str, files: Sequence[str]) -> None:
        self.fs.move_files(
            {f"{staging_dir}/{file}": f"{self.path}/{file}" for file in files}
        )

    def _folder_of(self, commit: _PendingCommit) -> str:
        return f"{self._staging}/{commit.staged}"

    def _cleared_note(self, commit: _PendingCommit) -> str:
        return f"{self._folder_of(commit)}/_cleared"

    def _waiting_files(self, commit: _PendingCommit) -> list[str]:
        """List the staged files whose rows are not in the table yet."""
        files = self.fs.names(self._folder_of(commit), self._data_files)
        if commit.replaced and self.fs.exists(self._cleared_note(commit)):
            return sorted(
                {*files} - {*json.loads(self.fs.read_text(self._cleared_note(commit)))}
            )
        return files

    def _recorded(self, commit_name: str) -> _PendingCommit:
        return _PendingCommit(
            **json.loads(self.fs.read_text(f"{self._pending}/{commit_name}"))
        )

    def _unfinished(self) -> list[_PendingCommit]:
        pending_commits = []
        for commit_name in self.fs.names(self._pending, "[!.]*"):
            # A concurrent job may complete its commit between the listing and the read.
            with suppress(FileNotFoundError):
                pending_commits.append(self._recorded(commit_name))
        return pending_commits

    def _existing(self, root: str, subpaths: Iterable[str]) -> list[str]:
        return [
            subpath
            for subpath in sorted(subpaths)
            if self.fs.exists(f"{root}/{subpath}")
        ]

    def _scan(self, root: str, subpaths: Iterable[str] | None) -> DataFrame:
        """Read ``root``, or only its given ``subpaths``, without resolving partition digests."""
        existing_subpaths = self._existing(root, [""] if subpaths is None else subpaths)
        reader = self.spark.read.format("parquet").schema(self.schema)
        return _read_paths(
            reader, root, [f"{root}/{subpath}" for subpath in existing_subpaths]
        )

    def _write(self, df: DataFrame, path: str, cluster: bool, mode: str) -> None:
        """Write ``df`` with the columns, column order and types of the declared schema."""
        if missing_cols := set(self.schema.names) - set(df.columns):
            raise ValueError(f"the rows lack the columns {sorted(missing_cols)}")
        self._save(
            df.to(self.schema).withColumns(self._folder_values), path, cluster, mode
        )

    def _save(self, df: DataFrame, path: str, cluster: bool, mode: str) -> None:
        with overridden(df.sparkSession, self._settings):
            df = cluster_by_partition(df, *self.partition_by) if cluster else df
            writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*self.partition_by).parquet(path)

    def _files_written(self, df: DataFrame, root: str) -> list[str]:
        """List the data files under ``root`` and save the original values of partition digests."""
        files = self.fs.names(root, self._data_files)
        for name in self._text_keys:
            if any(f"{name}={DIGEST_PREFIX}" in file for file in files):
                pairs_df = df.select(self._folder_values[name], name).toDF(
                    *_LONG_VALUES_SCHEMA.names
                )
                lookup_df = pairs_df.filter(
                    F.col("_digest") != F.col("_value")
                ).distinct()
                lookup_df.write.parquet(f"{self._long_values}/{uuid.uuid4().hex}")
        return files

    def _with_long_values(self, df: DataFrame) -> DataFrame:
        """Restore the original partition values from their digests.

        Rows without a digest bypass the join, so partition pruning still applies to them.
        """
        if not self._text_keys or not self.fs.exists(self._long_values):
            return df
        reader = self.spark.read.schema(_LONG_VALUES_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        lookup_df = reader.parquet(escape_glob(self._long_values))
        digest_conditions = (
            F.col(name).startswith(DIGEST_PREFIX) for name in self._text_keys
        )
        has_digest = reduce(lambda acc, cond: acc | cond, digest_conditions).eqNullSafe(
            True
        )
        restored_df = df.filter(has_digest)
        for name in self._text_keys:
            joined_df = restored_df.join(
                lookup_df.distinct(), F.col(name) == F.col("_digest"), "left"
            )
            restored_df = joined_df.withColumn(name, F.coalesce("_value", name)).select(
                df.columns
            )
        return df.filter(~has_digest).union(restored_df)

    @cached_property
    def _folder_values(self) -> dict[str, Column]:
        return {
            name: safe_partition_value(name) if name in self._text_keys else F.col(name)
            for name in self.partition_by
        }

    def _require_partitions(self) -> None:
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")


def run_parallel_appends(
    spark: SparkSession, appends: Iterable[Callable[[], None]]
) -> None:
    """Run appends concurrently in the given session, overlapping computation with commits."""
    settings = WRITE_SETTINGS | _REBALANCE_SETTINGS | _TASK_PER_PARTITION_SETTINGS
    with overridden(spark, settings), ThreadPoolExecutor(MAX_PARALLEL_APPENDS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(append)) for append in appends
        ]
    for future in futures:
        future.result()


def cluster_by_partition(df: DataFrame, *partition_by: str) -> DataFrame:
    """Shuffle by the partition columns so each partition is written as a few well-sized files.

    Rebalancing coalesces small partitions into one task and splits large ones across several.
    """
    num_buckets = max(
        get_shuffle_partitions(df.sparkSession), _MIN_BUCKETS if partition_by else 1
    )
    return df.hint("rebalance", num_buckets, *partition_by)


def _read_paths(
    reader: DataFrameReader, base_path: str, paths: Sequence[str]
) -> DataFrame:
    """Load ``paths``, which may be empty, discovering partitions relative to ``base_path``."""
    options = {"basePath": base_path} if paths else {}
    return reader.load([escape_glob(path) for path in paths], **options)

"""Success markers: empty files that signal to downstream jobs that a partition is ready.

A marker is written a fixed delay after the partition is created and is kept if more rows arrive.
"""

import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions.clock import HOUR
from brewline.sinks.table import Table

MARKER_DELAY = HOUR


class SuccessMarkerWriter:
    """Writes a success marker to each partition once its oldest file is ``delay`` old.

    Only unmarked folders are scanned, and only when a marker could be due: a partition created
    after a scan cannot be due until at least ``delay`` after that scan.
    """

    def __init__(self, table: Table, delay: timedelta = MARKER_DELAY):
        self._table = table
        self._delay = delay.total_seconds()
        self._next_look = 0.0

    def mark_due(self, now: float | None = None) -> int:
        """Mark the partitions due at ``now`` (epoch seconds) and return the number marked."""
        now = time.time() if now is None else now
        if now < self._next_look:
            return 0
        due_times = {
            folder: created_at + self._delay
            for folder, created_at in self._creation_times()
        }
        due_folders = [folder for folder, due_at in due_times.items() if due_at <= now]
        self._table.mark(due_folders)
        pending_due_times = [due_at for due_at in due_times.values() if due_at > now]
        self._next_look = min([now + self._delay, *pending_due_times])
        return len(due_folders)

    def _creation_times(self) -> list[tuple[str, float]]:
        folders = _list_unmarked_folders(self._table)
        if not folders:
            return []
        min_modified_at = F.min("modified_at").cast("double")
        return (
            self._table.files(folders).groupBy("folder").agg(min_modified_at).collect()
        )


class ReplaySuccessMarkerWriter(SuccessMarkerWriter):
    """Marker writer for replays, where simulated time differs from file modification times.
    Partition age starts when ``mark_due`` first sees it, so it must be called after every batch.
    """

    def __init__(self, table: Table, delay: timedelta = MARKER_DELAY):
        super().__init__(table, delay)
        self._first_seen: dict[str, float] = {}

    def mark_due(self, now: float | None = None) -> int:
        now = time.time() if now is None else now
        unmarked = _list_unmarked_folders(self._table)
        self._first_seen = {
            folder: self._first_seen.get(folder, now) for folder in unmarked
        }
        return super().mark_due(now)

    def _creation_times(self) -> list[tuple[str, float]]:
        return list(self._first_seen.items())


def mark_partitions(table: Table, partitions: DataFrame) -> None:
    """Write a success marker to each existing partition whose values appear in ``partitions``."""
    folders = (f"{table.path}/{name}" for name in table.partitions_of(partitions))
    table.mark(filter(table.fs.exists, folders))


def list_marked_partitions(table: Table) -> DataFrame:
    """Return the partition values of the folders that contain a success marker."""
    return table.files(table.marked_folders()).select(*table.partition_by).distinct()


def _list_unmarked_folders(table: Table) -> list[str]:
    return sorted(set(table.partition_folders()) - set(table.marked_folders()))

"""Fault injection for testing crash recovery on a job's target file system."""

from collections.abc import Sequence
from copy import copy

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from brewline.sinks.table import Table
from brewline.streaming.archive import OrderArchive


class _CrashingTable(Table):
    """A table that fails mid-commit, after moving half of its staged files into place."""

    crashed = False

    def _move_in(self, staging_dir: str, files: Sequence[str]) -> None:
        super()._move_in(staging_dir, files[: len(files) // 2])
        self.crashed = True
        raise RuntimeError("deliberate crash for a recovery drill")


def crash_during_next_write(archive: OrderArchive, messages: DataFrame) -> bool:
    """Run the archive query and inject a crash during its next write to the order table.

    Return whether a micro-batch triggered the crash. Any other failure is propagated.
    """
    orders = archive.orders
    crashing_archive = copy(archive)
    crashing_archive.orders = _CrashingTable(
        orders.spark, orders.path, orders.schema, orders.partition_by
    )
    try:
        crashing_archive.output(messages).catch_up()
    except StreamingQueryException:
        if not crashing_archive.orders.crashed:
            raise
    return crashing_archive.orders.crashed

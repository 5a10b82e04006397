"""Resume consuming a topic from a stopped consumer group's committed offsets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.channels import Channel
from brewline.schemas import BIGINT, build_schema
from brewline.sinks.table import Table
from brewline.sources.logs import with_topic_position
from brewline.streaming.archive import OrderArchive
from brewline.streaming.runner import StreamOutput

_OFFSETS_SCHEMA = build_schema(topic_partition=BIGINT, next_offset=BIGINT)


def get_committed_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return the group's last committed offset per partition, even if an earlier one was higher."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    group_commits = commits.filter(F.col("group_id") == group_id)
    return group_commits.groupBy("topic_partition").agg(
        latest_commit["next_offset"].alias("next_offset")
    )


class ConsumerGroupTakeover:
    """Archives a topic from the given starting offsets and tracks its progress.

    Starting offsets are persisted on first use, so the group's later commits do not affect restarts.
    """

    def __init__(self, spark: SparkSession, channel: Channel, folder: str):
        position_columns = ("source_partition", "log_position")
        self.archive = OrderArchive(
            spark, channel, folder, message_columns=position_columns
        )
        self._starts = Table(spark, f"{folder}/start_offsets", _OFFSETS_SCHEMA)
        self._reached = Table(spark, f"{folder}/next_offsets", _OFFSETS_SCHEMA)

    def output(
        self, source_factory: Callable[..., DataFrame], starts: DataFrame
    ) -> StreamOutput:
        """Build the archive output from ``source_factory(starts=...)``, skipping earlier offsets.

        Partitions missing from ``starts`` are read from the earliest offset.
        """
        self._starts.append(starts, "takeover")
        messages = source_factory(starts=dict(self._starts.read().collect()))
        return self.archive.output(
            with_topic_position(messages), then=self._record_offsets
        )

    def next_offsets(self) -> DataFrame:
        """Return the next offset to archive for each partition."""
        offsets_df = self._starts.read().unionByName(self._reached.read())
        return offsets_df.groupBy("topic_partition").agg(
            F.max("next_offset").alias("next_offset")
        )

    def _record_offsets(self, messages: DataFrame, change_id: str) -> None:
        next_offset = (F.max("msg_offset") + 1).alias("next_offset")
        self._reached.append(
            messages.groupBy("topic_partition").agg(next_offset), change_id
        )

"""Progress metrics per micro-batch: input counts, dropped message counts and the watermark.

Spark's built-in progress report counts late rows after aggregation and omits orders without an
event time. These metrics count individual messages in the same micro-batches as the statistics
query, so ``late_orders`` is exactly the number of late orders dropped from the statistics.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions.clock import at, minute_end
from brewline.schemas import BIGINT, DATE, TIME, build_schema
from brewline.sinks.table import Table
from brewline.streaming.runner import (
    StreamOutput,
    StateProfile,
    read_checkpoint_watermark,
    to_batches,
)

PROGRESS_SCHEMA = build_schema(
    delivery_date=DATE,
    messages=BIGINT,
    unreadable=BIGINT,
    no_event_time=BIGINT,
    late_orders=BIGINT,
    counted_orders=BIGINT,
    watermark_time=TIME,
)


class ProgressLog:
    """Manages the ``progress`` table in ``folder``. Each micro-batch is dated by its latest arrival."""

    def __init__(self, spark: SparkSession, folder: str, delay: timedelta):
        self.table = Table(
            spark, f"{folder}/progress", PROGRESS_SCHEMA, cluster_writes=False
        )
        self._delay = delay

    def output(
        self,
        minute_stats: DataFrame,
        stats_table: Table,
        checkpoint: str,
        decoded: DataFrame,
    ) -> StreamOutput:
        """Build an output that appends ``minute_stats`` to ``stats_table`` and records input metrics.

        Both inputs are unioned into one stream, so they share micro-batches and a watermark.
        """
        decode_results = decoded.selectExpr(
            "arrived_at", "reason", "if(reason IS NULL, event_time, NULL) AS event_time"
        )

        def write_batch(batch_df: DataFrame, change_id: str) -> None:
            try:
                # This action also executes an already written micro-batch, to commit its state.
                has_messages = (
                    batch_df.persist().agg(F.bool_or(F.isnull("window_end"))).first()[0]
                )
                stats_table.append(batch_df.filter("window_end IS NOT NULL"), change_id)
                if has_messages:
                    metrics = self._status(
                        batch_df.filter("window_end IS NULL"), checkpoint
                    )
                    self.table.append(metrics, change_id)
            finally:
                batch_df.unpersist()

        combined = minute_stats.unionByName(decode_results, allowMissingColumns=True)
        return to_batches(combined, write_batch, checkpoint, StateProfile.PER_WINDOW)

    def _status(self, decode_results: DataFrame, checkpoint: str) -> DataFrame:
        committed_watermark = read_checkpoint_watermark(self.table.spark, checkpoint)
        current_watermark = read_checkpoint_watermark(
            self.table.spark, checkpoint, committed=False
        )
        late_count = F.count_if(minute_end() <= at(committed_watermark))
        return decode_results.agg(
            F.expr("to_date(max(arrived_at)) AS delivery_date"),
            F.expr("count(*) AS messages"),
            F.expr("count(reason) AS unreadable"),
            F.expr("count(*) - count(reason) - count(event_time) AS no_event_time"),
            late_count.alias("late_orders"),
            (F.count("event_time") - late_count).alias("counted_orders"),
            F.greatest(at(current_watermark), F.max("event_time") - self._delay).alias(
                "watermark_time"
            ),
        )

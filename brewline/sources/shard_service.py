"""Kinesis client wrapper that handles pagination, rate limits and expired shard iterators."""

import time
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta

# Kinesis limits per shard and per request.
READ_CALLS_PER_SECOND = 5
MAX_RECORDS_PER_READ = 10_000
MAX_RECORDS_PER_WRITE = 500
MAX_BYTES_PER_WRITE = 5 * 2**20

THROTTLING_ERROR_CODES = frozenset(
    {"ProvisionedThroughputExceededException", "LimitExceededException"}
)
EXPIRED_ITERATOR_ERROR_CODE = "ExpiredIteratorException"

# Delays between retries. Once they are exhausted, the task fails and Spark retries it.
BACKOFF_SECONDS = (0.2, 0.5, 1, 2, 5, 5, 10, 10, 20)

_EPOCH = datetime.fromtimestamp(0, UTC)


def create_client(region: str | None):
    """Create a Kinesis client using the host's default credentials."""
    try:
        import boto3
    except ImportError as error:
        raise ImportError(
            "live sharded streams need boto3: install brewline[shards]"
        ) from error
    return boto3.client("kinesis", region_name=region)


class ShardService:
    def __init__(
        self, client, stream: str, pause: Callable[[float], None] = time.sleep
    ):
        self._client = client
        self._stream = stream
        self._pause = pause

    def retention_ms(self) -> int:
        summary = self._call("describe_stream_summary", StreamName=self._stream)
        return summary["StreamDescriptionSummary"]["RetentionPeriodHours"] * 3_600_000

    def shard_ids(self) -> list[str]:
        """List all shards that may hold records, including closed ones, parents before children."""
        page = self._call("list_shards", StreamName=self._stream)
        shards = list(page["Shards"])
        while page.get("NextToken"):
            page = self._call("list_shards", NextToken=page["NextToken"])
            shards += page["Shards"]
        shards.sort(
            key=lambda shard: int(
                shard["SequenceNumberRange"]["StartingSequenceNumber"]
            )
        )
        return [shard["ShardId"] for shard in shards]

    def pages_between(
        self, shard_id: str, start_ms: int, end_ms: int
    ) -> Iterator[list[dict]]:
        """Yield ordered pages of records between a shard's positions at two timestamps.

        Arrival times are approximate and may not increase with the sequence number. ``end_ms`` is
        therefore resolved to a sequence number, so consecutive ranges have no gaps or overlaps.
        """
        end_page = next(self._pages_from(shard_id, end_ms, page_size=1), None)
        end_sequence_number = int(end_page[0]["SequenceNumber"]) if end_page else None

        def is_past_end(record: dict) -> bool:
            if end_sequence_number is None:
                return record["ApproximateArrivalTimestamp"] >= _millis_to_datetime(
                    end_ms
                )
            return int(record["SequenceNumber"]) >= end_sequence_number

        for page in self._pages_from(shard_id, start_ms, MAX_RECORDS_PER_READ):
            end_index = next(
                (i for i, record in enumerate(page) if is_past_end(record)), None
            )
            if end_index != 0:
                yield page[:end_index]
            if end_index is not None:
                return

    def put(self, records: Iterable[tuple[str, bytes]]) -> None:
        """Write keyed records in batches within the request limits, retrying failed records."""
        batch, batch_bytes = [], 0
        for key, data in records:
            record_bytes = len(key.encode()) + len(data)
            is_full = (
                len(batch) == MAX_RECORDS_PER_WRITE
                or batch_bytes + record_bytes > MAX_BYTES_PER_WRITE
            )
            if batch and is_full:
                self._put_all(batch)
                batch, batch_bytes = [], 0
            batch.append({"PartitionKey": key, "Data": data})
            batch_bytes += record_bytes
        if batch:
            self._put_all(batch)

    def _put_all(self, records: list[dict]) -> None:
        for delay in BACKOFF_SECONDS:
            results = self._call(
                "put_records", StreamName=self._stream, Records=records
            )["Records"]
            records = [
                record
                for record, result in zip(records, results)
                if result.get("ErrorCode")
            ]
            if not records:
                return
            self._pause(delay)
        raise RuntimeError(f"{self._stream} keeps refusing {len(records)} records")

    def _pages_from(
        self, shard_id: str, start_ms: int, page_size: int
    ) -> Iterator[list[dict]]:
        """Yield non-empty pages until caught up, or until the shard ends after a split or merge."""
        position = {
            "ShardIteratorType": "AT_TIMESTAMP",
            "Timestamp": _millis_to_datetime(start_ms),
        }
        iterator = self._iterator(shard_id, position)
        while iterator:
            try:
                page = self._call(
                    "get_records", ShardIterator=iterator, Limit=page_size
                )
            except Exception as error:
                if _get_error_code(error) != EXPIRED_ITERATOR_ERROR_CODE:
                    raise
                iterator = self._iterator(shard_id, position)
                continue
            if page["Records"]:
                yield page["Records"]
                position = {
                    "ShardIteratorType": "AFTER_SEQUENCE_NUMBER",
                    "StartingSequenceNumber": page["Records"][-1]["SequenceNumber"],
                }
            elif page["MillisBehindLatest"] == 0:
                return
            iterator = page.get("NextShardIterator")
            self._pause(1 / READ_CALLS_PER_SECOND)

    def _iterator(self, shard_id: str, position: dict) -> str:
        shard_params = {"StreamName": self._stream, "ShardId": shard_id}
        return self._call("get_shard_iterator", **shard_params, **position)[
            "ShardIterator"
        ]

    def _call(self, operation: str, **kwargs) -> dict:
        client_method = getattr(self._client, operation)
        for delay in BACKOFF_SECONDS:
            try:
                return client_method(**kwargs)
            except Exception as error:
                if _get_error_code(error) not in THROTTLING_ERROR_CODES:
                    raise
            self._pause(delay)
        return client_method(**kwargs)


def _millis_to_datetime(millis: int) -> datetime:
    return _EPOCH + timedelta(milliseconds=millis)


def _get_error_code(error: Exception) -> str | None:
    return (getattr(error, "response", None) or {}).get("Error", {}).get("Code")

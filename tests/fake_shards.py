"""An in-memory sharded stream of synthetic records that simulates the real service's quirks.

It throttles requests, expires iterators, returns empty pages mid-shard, paginates shard listings,
has arrival times that are out of sequence order, and splits a shard at second 45.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

from brewline.sources.shard_service import ShardService
from brewline.sources.shards import ShardedStream, ShardSource

# Shard id -> (starting sequence number, open time, record arrival times), with times in seconds.
SHARDS = {
    "right": (3 * 10**55, 45, [55]),
    "left": (2 * 10**55, 45, [50, 60]),
    "parent": (9 * 10**54, 0, [5, 10, 20, 22, 21, 30, 40]),
}

# Every third and every fifth get_records call fails.
INJECTED_ERRORS = {
    3: "ProvisionedThroughputExceededException",
    5: "ExpiredIteratorException",
}


class FakeClientError(Exception):
    def __init__(self, code: str):
        self.response = {"Error": {"Code": code}}


class FakeClient:
    def __init__(self, now: int, outbox: str | None = None):
        self.now, self.outbox = now, outbox
        self.calls = 0
        self.refusals, self.written = set(), []

    def describe_stream_summary(self, StreamName):
        return {"StreamDescriptionSummary": {"RetentionPeriodHours": 1}}

    def list_shards(self, StreamName=None, NextToken=None):
        assert (StreamName is None) != (NextToken is None)
        shard_ids = [
            shard_id
            for shard_id, (_, opened_at, _) in SHARDS.items()
            if opened_at <= self.now
        ]
        index = int(NextToken or 0)
        sequence_range = {"StartingSequenceNumber": str(SHARDS[shard_ids[index]][0])}
        return {
            "Shards": [
                {"ShardId": shard_ids[index], "SequenceNumberRange": sequence_range}
            ],
            "NextToken": str(index + 1) if index + 1 < len(shard_ids) else None,
        }

    def get_shard_iterator(self, StreamName, ShardId, ShardIteratorType, **position):
        start_seq, _, arrivals = SHARDS[ShardId]
        if ShardIteratorType == "AFTER_SEQUENCE_NUMBER":
            offset = int(position["StartingSequenceNumber"]) - start_seq + 1
        else:
            start_time = position["Timestamp"].timestamp()
            offset = next(
                (
                    n
                    for n, arrived_at in enumerate(arrivals)
                    if arrived_at >= start_time
                ),
                len(arrivals),
            )
        return {"ShardIterator": f"{ShardId} {offset}"}

    def get_records(self, ShardIterator, Limit):
        self.calls += 1
        for interval, code in INJECTED_ERRORS.items():
            if self.calls % interval == 0:
                self.refusals.add(code)
                raise FakeClientError(code)
        if self.calls % 7 == 0:
            return {
                "Records": [],
                "NextShardIterator": ShardIterator,
                "MillisBehindLatest": 9,
            }
        shard_id, offset = ShardIterator.split()
        start_seq, _, arrivals = SHARDS[shard_id]
        page = [
            {
                "SequenceNumber": str(start_seq + n),
                "ApproximateArrivalTimestamp": datetime.fromtimestamp(arrived_at, UTC),
                "Data": f"{shard_id} {n}".encode(),
            }
            for n, arrived_at in enumerate(arrivals)
            if int(offset) <= n < int(offset) + min(2, Limit) and arrived_at <= self.now
        ]
        is_closed = shard_id == "parent" and self.now >= 45 and not page
        next_iterator = None if is_closed else f"{shard_id} {int(offset) + len(page)}"
        return {
            "Records": page,
            "NextShardIterator": next_iterator,
            "MillisBehindLatest": 0,
        }

    def put_records(self, StreamName, Records):
        assert (
            len(Records) <= 500
            and sum(len(record["Data"]) for record in Records) <= 5 * 2**20
        )
        results = []
        for index, record in enumerate(Records):
            if index % 4 == 3:
                results.append({"ErrorCode": "ProvisionedThroughputExceededException"})
                continue
            results.append({})
            self.written.append((record["PartitionKey"], record["Data"]))
            if self.outbox:
                Path(self.outbox, record["PartitionKey"]).write_bytes(record["Data"])
        return {"Records": results}


class FakeSource(ShardSource):
    def service(self) -> ShardService:
        client = FakeClient(int(self.options["now"]), self.options.get("outbox"))
        return ShardService(client, self.options["stream"], pause=lambda seconds: None)

    def now_ms(self) -> int:
        return int(self.options["now"]) * 1000


@dataclass(frozen=True)
class FakeStream(ShardedStream):
    now: int = 0
    outbox: str = ""
    source = FakeSource

    def options(self) -> dict[str, str]:
        return super().options() | {"now": str(self.now), "outbox": self.outbox}

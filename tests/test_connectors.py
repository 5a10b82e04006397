"""Tests for the live connectors, using fakes. Addresses and records are synthetic."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from brewline.schemas import MESSAGE_SCHEMA
from brewline.sources.shard_service import ShardService
from brewline.sources.shards import ShardedStream, ShardReader, ShardSource
from brewline.sources.topic import EARLIEST_OFFSET, KafkaTopic
from brewline.streaming.runner import drain_to_files
from tests.fake_shards import FakeClient, FakeSource, FakeStream, FakeClientError
from tests.support import frame, rows, time


@pytest.mark.parametrize(
    "brokers, secured",
    [
        ("a.test:9098", True),
        ("a.test:9092,b.test:9098", True),
        ("a.test:9098,b.test:9092", False),
        ("9098.test:9092", False),
    ],
)
def test_sasl_is_enabled_only_if_broker_list_ends_with_secure_port(brokers, secured):
    options = KafkaTopic(brokers).connection_options()
    assert options.pop("kafka.bootstrap.servers") == brokers
    assert len(options) == (4 if secured else 0)
    assert options.get("kafka.security.protocol") == ("SASL_SSL" if secured else None)


@pytest.mark.parametrize("connector", [KafkaTopic, ShardedStream])
@pytest.mark.parametrize("missing", [None, "", " "])
def test_connector_requires_address(connector, missing):
    with pytest.raises(ValueError, match="required"):
        connector(missing)


@pytest.mark.parametrize(
    "starts, offsets",
    [(None, "earliest"), ({0: 7, 1: EARLIEST_OFFSET}, '{"orders": {"0": 7, "1": -2}}')],
)
def test_kafka_source_sets_consumer_group_and_starting_offsets(
    spark, monkeypatch, starts, offsets
):
    captured_options = {}

    def fake_records(_topic, _spark, options):
        captured_options.update(options)
        schema = "value binary, topic string, partition int, offset bigint, timestamp timestamp"
        return frame(spark, schema, [("é".encode(), "orders", 1, 9, time("10:00:00"))])

    monkeypatch.setattr(KafkaTopic, "records", fake_records)
    messages = KafkaTopic("a.test:9098").stream(spark, starts)
    assert rows(messages) == [("orders", "1", "9", time("10:00:00"), "é")]
    assert messages.columns == MESSAGE_SCHEMA.names
    assert (
        captured_options["kafka.group.id"],
        captured_options["startingOffsets"],
    ) == ("source-group", offsets)
    assert captured_options["kafka.security.protocol"] == "SASL_SSL"


def service(client: FakeClient) -> ShardService:
    return ShardService(client, "orders", pause=lambda seconds: None)


def read(client: FakeClient, shard_id: str, start: int, end: int) -> list[bytes]:
    pages = service(client).pages_between(shard_id, start * 1000, end * 1000)
    return [record["Data"] for page in pages for record in page]


def test_parent_shards_are_listed_before_children_across_pages():
    assert service(FakeClient(now=100)).shard_ids() == ["parent", "left", "right"]


@pytest.mark.parametrize("cut", range(0, 50, 3))
def test_adjacent_time_ranges_return_each_record_once_in_order(cut):
    client = FakeClient(now=100)
    payloads = read(client, "parent", 0, cut) + read(client, "parent", cut, 100)
    assert payloads == [f"parent {n}".encode() for n in range(7)]
    assert client.refusals == {
        "ProvisionedThroughputExceededException",
        "ExpiredIteratorException",
    }


def test_non_retryable_errors_propagate(monkeypatch):
    def raise_access_denied(**_):
        raise FakeClientError("AccessDeniedException")

    client = FakeClient(now=100)
    monkeypatch.setattr(client, "get_records", raise_access_denied)
    with pytest.raises(FakeClientError):
        read(client, "parent", 0, 100)


def test_writes_respect_request_limits_and_retry_failed_records():
    client = FakeClient(now=0)
    records = [(f"key{n}", b"x" * (900_000 if n < 8 else 10)) for n in range(1_200)]
    service(client).put(records)
    assert sorted(client.written) == sorted(records)


def test_backlog_is_partitioned_into_bounded_time_ranges():
    options = {
        "stream": "orders",
        "start_ms": "0",
        "task_span_ms": "40000",
        "now": "100",
    }
    partitions = ShardReader(FakeSource(options)).partitions(
        {"until_ms": 0}, {"until_ms": 95_000}
    )
    parent_ranges = [
        (part.start_ms, part.end_ms) for part in partitions if part.shard_id == "parent"
    ]
    assert parent_ranges == [(0, 40_000), (40_000, 80_000), (80_000, 95_000)]


def test_live_source_uses_wall_clock_time():
    now = datetime.fromtimestamp(ShardSource({}).now_ms() / 1000, UTC)
    assert abs(datetime.now(UTC) - now) < timedelta(minutes=1)


def test_stream_starts_at_latest_follows_shard_split_and_detects_data_loss(
    spark, folder
):
    def run_stream(now: int) -> list[str]:
        messages = FakeStream("orders", now=now).stream_from_latest(spark, folder)
        return [
            payload
            for (payload,) in rows(drain_to_files(messages, folder).select("payload"))
        ]

    assert run_stream(now=15) == []
    assert run_stream(now=35) == ["parent 2", "parent 3", "parent 4"]
    assert run_stream(now=100) == [
        "left 0",
        "left 1",
        *(f"parent {n}" for n in range(2, 7)),
        "right 0",
    ]
    with pytest.raises(StreamingQueryException, match="expired"):
        run_stream(now=10_000)


def test_executors_publish_every_message_with_valid_partition_key(spark, tmp_path):
    messages = frame(spark, "key string, payload string", [("a", "é"), ("", "no key")])
    FakeStream("orders", outbox=str(tmp_path)).publish(messages)
    keys_by_payload = {
        path.read_text(encoding="utf-8"): path.name for path in tmp_path.iterdir()
    }
    assert keys_by_payload["é"] == "a" and len(keys_by_payload["no key"]) == 32

"""Tests that parse published messages with Python's json module and compare them to source orders."""

import hashlib
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brewline.channels import SHOP
from brewline.operators.decode import decode_messages, unreadable
from brewline.plans.customers.queries import linked_accounts
from brewline.plans.publishing import queries
from brewline.schemas import SHOP_ORDER_SCHEMA, WEB_ORDER_SCHEMA
from brewline.sinks.messages import MessageFileSink
from brewline.sinks.outbox import OutboxPublisher
from brewline.sources.tables import TABLE_SCHEMAS
from tests.support import assert_tables_equal, query_duckdb, frame, records, rows

PRICES = {"pour": 2.5, "latte": 4.5, "mocha": 5.0}
PRODUCER_FIELDS = ("r_year", "r_month", "r_day", "total_amount")


def expected_shop_payload(order: dict) -> list[tuple]:
    received_at = order["datereceived"]
    quantity = order["number"]
    fields = dict(order, total_amount=0)
    if order["product"] in PRICES:
        fields["total_amount"] = (
            None if quantity is None else PRICES[order["product"]] * quantity
        )
    for date_part in ("year", "month", "day"):
        fields[f"r_{date_part}"] = received_at and getattr(received_at, date_part)
    for name in ("event_time", "datereceived"):
        fields[name] = order[name] and order[name].isoformat(" ", "seconds")
    return [(name, fields[name]) for name in SHOP_ORDER_SCHEMA.names]


def test_topic_messages_are_sequentially_keyed_decodable_and_published_once(
    spark, data_dir, folder
):
    orders = records(
        query_duckdb(
            data_dir, "FROM outbox_orders ORDER BY event_time NULLS LAST, uuid"
        )
    )
    queries.publish_orders_to_topic(spark, data_dir, folder)
    result = queries.publish_orders_to_topic(spark, data_dir, folder)
    published = sorted(records(result), key=lambda message: int(message["msg_key"]))
    assert [message["msg_key"] for message in published] == [
        str(n) for n in range(len(orders))
    ]
    for message, order in zip(published, orders):
        payload = json.loads(message["payload"])
        assert list(payload.items()) == expected_shop_payload(order)
        for name in ("uuid", "event_time", *PRODUCER_FIELDS):
            assert message[name] == payload[name]
    assert unreadable(SHOP.decode(result.select("payload"))).isEmpty()


def test_records_are_sharded_by_partition_key_and_published_once_across_restarts(
    spark, data_dir, folder
):
    orders_by_id = {
        order["uuid"]: order
        for order in records(query_duckdb(data_dir, "FROM outbox_orders"))
    }
    queries.publish_orders_to_shards(spark, data_dir, folder)
    published = records(queries.publish_orders_to_shards(spark, data_dir, folder))
    assert sorted(record["partition_key"] for record in published) == sorted(
        orders_by_id
    )
    for record in published:
        key, payload = record["partition_key"], json.loads(record["payload"])
        assert record["shard_no"] == int(hashlib.md5(key.encode()).hexdigest()[0], 16)
        assert list(payload.items()) == expected_shop_payload(orders_by_id[key])
        assert all(
            record[name] == payload[name] for name in ("datereceived", *PRODUCER_FIELDS)
        )


def test_replayed_web_orders_decode_to_stored_values(spark, data_dir):
    result = queries.replay_web_orders_as_messages(spark, data_dir)
    expected = query_duckdb(
        data_dir,
        """SELECT coalesce(myuuid, '') AS partition_key, * EXCLUDE (arrived_at)
                  REPLACE (date_trunc('millisecond', event_time) AS event_time)
           FROM web_orders""",
    )
    decoded_df = decode_messages(
        result.select("partition_key", "payload"), WEB_ORDER_SCHEMA
    )
    assert_tables_equal(decoded_df.select(expected.column_names), expected)
    without_payload_df = result.drop("payload")
    assert_tables_equal(without_payload_df, expected.select(without_payload_df.columns))
    for message in records(result):
        payload = json.loads(message["payload"])
        event_time = message["event_time"]
        assert list(payload) == WEB_ORDER_SCHEMA.names
        assert payload["event_time"] == (
            event_time and event_time.isoformat(" ", "milliseconds")
        )


def test_each_publisher_run_sends_pending_orders_with_keys_starting_at_zero(
    spark, data_dir
):
    expected = query_duckdb(
        data_dir,
        """SELECT *, (row_number() OVER run - 1)::VARCHAR AS msg_key FROM outbox_orders
           WINDOW run AS (PARTITION BY coalesce(datereceived < '2024-12-29', false)
                          ORDER BY event_time NULLS LAST, uuid)
           ORDER BY uuid""",
    )
    published = records(queries.resume_publishing(spark, data_dir).orderBy("uuid"))
    for message, order in zip(published, records(expected), strict=True):
        assert message["msg_key"] == order["msg_key"]
        assert list(json.loads(message["payload"]).items()) == expected_shop_payload(
            order
        )


@pytest.mark.parametrize("got_through", [False, True])
def test_interrupted_publish_loses_no_orders_when_outbox_grows(
    spark, folder, got_through
):
    topic = MessageFileSink(spark, f"{folder}/topic")

    def make_outbox(order_ids: str):
        return frame(spark, TABLE_SCHEMAS["outbox_orders"], zip(order_ids))

    def send_and_fail(messages, batch_name):
        if got_through:
            topic.publish(messages, batch_name)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        OutboxPublisher(spark, folder, send_and_fail).run(make_outbox("bc"))
    OutboxPublisher(spark, folder, topic.publish).run(make_outbox("abc"))
    published_df = topic.read().selectExpr("get_json_object(payload, '$.uuid')", "key")
    assert rows(published_df) == [("a", "0"), ("b", "0"), ("c", "1")]


@pytest.mark.parametrize(
    "query",
    [queries.publish_orders_to_topic, queries.resume_publishing, linked_accounts],
)
def test_workspace_retains_no_card_or_email_columns(
    spark, small_dir, folder, monkeypatch, query
):
    monkeypatch.setattr(
        "brewline.workspace.shared_root", lambda _: f"{folder}/workspace"
    )
    output_args = [] if query is linked_accounts else [f"{folder}/output"]
    assert query(spark, small_dir, *output_args).count()
    for path in Path(folder, "workspace").rglob("*.parquet"):
        assert not {"creditcardinfo", "ccnum", "email", "token"} & {
            *pq.read_schema(path).names
        }

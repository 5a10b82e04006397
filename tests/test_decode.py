"""Tests for payload decoding. All payloads, valid or malformed, are synthetic."""

import json
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from brewline.channels import SHOP, SHOP_WITH_CENTS, WEB
from brewline.operators.decode import filter_valid_messages
from tests.awkward_tables import EDGE_CASE_PAYLOADS
from tests.support import messages, get_executed_plan, records, time


def decode_payloads(spark, payloads, channel=SHOP, **options) -> list[dict]:
    decoded = records(channel.decode(messages(spark, payloads), **options))
    return sorted(decoded, key=lambda row: int(row["log_position"]))


def test_amounts_are_truncated_toward_zero_unless_cents_are_kept(spark):
    payloads = [{"total_amount": amount} for amount in (22.5, -22.5, 20.0, 7)]
    assert [row["total_amount"] for row in decode_payloads(spark, payloads)] == [
        22,
        -22,
        20,
        7,
    ]
    with_cents = decode_payloads(spark, payloads, SHOP_WITH_CENTS)
    assert [row["total_amount"] for row in with_cents] == [22.5, -22.5, 20.0, 7.0]


def test_numbers_in_string_fields_are_not_zero_padded(spark):
    (row,) = decode_payloads(spark, [{"r_year": 2025, "r_month": 1, "r_day": "02"}])
    assert (row["r_year"], row["r_month"], row["r_day"]) == ("2025", "1", "02")


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    values = ["1.50", "12345678901234567890.5", "1e3", "-0", "-0.0E+07"]
    values += ['[1.10,{"a":"2.50, ","b":2.0}]']
    payloads = [
        f'{{"name":"a\\": 1.50,", "tel": {value} ,"numb\\u0065r":2.50}}'
        for value in values
    ]
    actual = [
        (row["name"], row["tel"], row["number"])
        for row in decode_payloads(spark, payloads)
    ]
    assert actual == [('a": 1.50,', value, 2) for value in values]


def test_only_event_time_is_truncated_to_milliseconds(spark):
    timestamp = "2025-01-01 10:00:00.123999"
    (row,) = decode_payloads(
        spark, [{"event_time": timestamp, "datereceived": timestamp}]
    )
    assert (row["event_time"], row["datereceived"]) == (
        time("10:00:00.123"),
        time(timestamp),
    )


def test_invalid_payloads_report_reason_and_first_bad_field(spark):
    cases = [
        (None, "empty", None),
        (" \t\n", "empty", None),
        ("ping", "not_object", None),
        ("{} and more", "not_object", None),
        ('{"uuid":"forged"},{"__end":""}]} not json at all', "not_object", None),
        ('{"tel": 1.5, 2.5: 1}', "not_object", None),
        ('{"tel": 1.5, "aba": 01.5}', "not_object", None),
        ({"event_time": 1.5}, "bad_field", "event_time"),
        ({"total_amount": "5", "event_time": 5}, "bad_field", "event_time"),
        ({"number": 2**31}, "bad_field", "number"),
        ({"number": None, "unknown": [1]}, None, None),
    ]
    decoded = decode_payloads(spark, [payload for payload, _, _ in cases])
    assert [(row["reason"], row["bad_field"]) for row in decoded] == [
        case[1:] for case in cases
    ]


def test_json_object_detection_matches_python_parser(spark):
    def is_json_object(text) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except (TypeError, ValueError):
            return False

    nested = {"tel": [1, {"x": None}], "more": {"y": True}}
    valid_json = json.dumps({"name": 'a "b"\n', "number": -1.5} | nested)
    rng = random.Random(7)
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(5_000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"{}[]\",:\\' \n0-.e/"])
            text = text[:pos] + inserted + text[pos + rng.choice([0, 0, 1, 1, 5, 99]) :]
        payloads.append(text)
    for row in decode_payloads(spark, payloads):
        assert (row["reason"] in (None, "bad_field")) == is_json_object(
            row["payload"]
        ), row["payload"]


def test_pruning_text_fields_does_not_change_validation_result(spark):
    full = decode_payloads(spark, EDGE_CASE_PAYLOADS)
    pruned = decode_payloads(spark, EDGE_CASE_PAYLOADS, text_fields=())
    assert [row["reason"] for row in pruned] == [row["reason"] for row in full]


def test_repair_accepts_only_iso_timestamps_and_quoted_numbers(spark):
    iso_time = "2025-01-01T10:00:00.5Z"
    payloads = [
        {"event_time": iso_time, "number": "-007.9", "name": iso_time},
        {"number": "two"},
        {"number": "1e3"},
        {"number": "2147483648"},
        {"event_time": "2025-01-01T10:00:00+01:00"},
    ]
    repaired, *rejected = decode_payloads(spark, payloads, repair=True)
    assert (repaired["event_time"], repaired["number"]) == (time("10:00:00.5"), -7)
    assert (repaired["reason"], repaired["name"]) == (None, iso_time)
    assert [row["reason"] for row in rejected] == ["bad_field"] * 4


def test_total_is_zero_for_unknown_coffee_and_null_for_known_coffee_without_quantity(
    spark,
):
    payloads = [
        {"coffee": "latte", "num_ordered": 3},
        {"coffee": "latte"},
        {"coffee": "Latte"},
        {},
    ]
    actual = [
        (row["unit_price"], row["total_amount"])
        for row in decode_payloads(spark, payloads, WEB)
    ]
    assert actual == [(4.5, 13.5), (4.5, None), (0.0, 0.0), (0.0, 0.0)]


def test_strict_mode_error_includes_log_position_but_not_payload(spark):
    assert (
        filter_valid_messages(
            SHOP.decode(messages(spark, [{}, {"extra": 1}])), strict=True
        ).count()
        == 2
    )
    with pytest.raises(SparkRuntimeException) as exc_info:
        filter_valid_messages(
            SHOP.decode(messages(spark, [{}, "private text"])), strict=True
        ).count()
    assert '"log_position":"1"' in str(exc_info.value)
    assert "private text" not in str(exc_info.value)


@pytest.mark.parametrize("channel", [SHOP, WEB])
def test_codegen_method_size_stays_below_jit_limit(spark, capsys, channel):
    channel.decode(messages(spark, [{}])).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_payload_is_parsed_once_regardless_of_downstream_filters(spark):
    orders = filter_valid_messages(SHOP.decode(messages(spark, [{}]))).filter(
        "number > 1 AND product = 'pour'"
    )
    assert get_executed_plan(orders).count("from_json") == 1

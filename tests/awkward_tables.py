"""The smallest test dataset, extended with rows that cover the queries' edge cases.

All names, emails, accounts, card numbers and malformed payloads here are synthetic test data.
"""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brewline.sources.tables import TABLE_SCHEMAS
from tests.support import time

INT_MAX = 2**31 - 1
MIB = 2**20
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)

EDGE_CASE_PRODUCTS = [
    None,
    "",
    " ",
    "latte ",
    "Latte",
    "a/b=c%20d",
    "café ☕",
    "{x}*?",
    "..",
    "007",
]
# These values cannot be used directly as partition directory names.
EDGE_CASE_PRODUCTS += [
    "x" * 1000,
    "漢" * 84,
    "/" * 84,
    "a\0b",
    "__HIVE_DEFAULT_PARTITION__",
    "__SHA256_0",
]

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\f",
    "null",
    "5",
    '"text"',
    "[]",
    "[{}]",
    "{}",
    " \n{} ",
    "{} trailing",
    "{}{}",
    "{},{}",
    "{},null",
    "{}]",
    "{'name': 'x'}",
    '{"name": "x",}',
    '{"name": "cut',
    '{"name": "raw\nbreak"}',
    '{"name": "open\n, "number": 1}',
    '{"extra": NaN}',
    '{"extra": 01}',
    '{"extra": "\\q"}',
    '{"extra": {"a": 1, "a": [2]}, "extra": false, "": null}',
    '{"name": {"first":"A"}, "address": [1,true], "tel": true, "phone": 12}',
    '{"name": "first", "name": "last", "Name": "other"}',
    '{"number": "x", "number": 3, "num_ordered": "x", "num_ordered": 3}',
    '{"number": 3, "number": "x", "num_ordered": 3, "num_ordered": "x"}',
    '{"number": 3, "number": null, "r_year": "", "r_month": "a/b", "r_day": 2.5}',
    '{"datereceived": "2025-01-01T10:00:00.123456Z", "number": "-007.9", "total_amount": "2.50"}',
    '{"datereceived": "2025-01-01T10:00:00Z", "number": "+1"}',
    '{"datereceived": 5, "number": "two"}',
]
EDGE_CASE_TIMES = [
    "2025-01-01 10:00:59.999999",
    "2025-01-01 10:00:00.5",
    "2025-01-01 10:00:00.",
    "2025-01-01 10:00:00.1234567",
    "2025-01-01 10:00:00\n",
    " 2025-01-01 10:00:00",
    "2025-01-01T10:00:00",
    "2025-01-01 10:00:00Z",
    "2025-01-01t10:00:00z",
    "2025-1-1 10:00:00",
    "2025-02-30 10:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 23:59:60",
    "0000-01-01 00:00:00",
    "1969-07-20 20:17:40",
    "1970-01-01 00:00:00",
    "2024-02-29 23:59:59",
    "2025-01-01",
    "",
    1735725600,
]
EDGE_CASE_NUMBERS = [
    *(0, -0.5, 22.5, -22.5, 1e-7, 1e22, INT_MAX + 0.5, INT_MAX + 1, -INT_MAX - 1),
    *("5", "", True, [], {}),
]
# Invalid payloads, with and without the email of a customer who requested erasure.
PAYLOADS_WITH_EMAILS = [
    '{"email": "Gone@example.test", "name": "cut',
    '{"email" : " gone@example.test',
    "{'email': 'gone@example.test'}",
    '[{"email": "stays@example.test"}, {"email": "\\u00c9@x.test"}]',
    '{"email": "not.gone@example.test", "event_time": "gone@example.test"}',
    '{"email": "", "event_time": 5}',
]

# (event time, arrival time) pairs at minute, watermark and job start/stop boundaries.
BOUNDARY_TIMES = [
    ("2024-12-23 08:00:29", "2024-12-23 08:00:29.999999"),
    ("2024-12-23 08:00:29", "2024-12-23 08:00:30"),
    ("2024-12-26 00:00:05", "2024-12-25 23:59:59.999999"),
    ("2024-12-25 23:59:30", "2024-12-25 23:59:59.999999"),
    ("2024-12-25 23:59:59.999", "2024-12-26 00:00:00"),
    ("2024-12-26 00:00:00", "2024-12-26 00:00:00"),
    ("2024-12-28 00:00:04.999999", "2024-12-27 23:59:59"),
    ("2024-12-27 23:59:10", "2024-12-28 00:00:01"),
    ("2025-01-01 00:00:10", "2025-01-01 00:00:29.999999"),
    ("2025-01-01 00:00:20", "2025-01-01 00:00:30"),
    ("2024-12-31 23:59:50", "2025-01-01 00:00:10"),
    ("2024-12-31 23:59:51", "2025-01-01 00:02:29.999999"),
    ("2024-12-31 23:59:52", "2025-01-01 00:02:30"),
    ("2000-01-01 00:00:00", "2024-12-22 10:00:00"),
    ("1969-12-31 22:58:59", "2024-12-22 10:00:00"),
    ("2025-01-06 09:59:59", "2025-01-06 10:00:00"),
    ("2025-01-06 10:00:05", "2025-01-06 10:00:06"),
]


def write_edge_case_tables(source: Path, target: Path) -> str:
    extra_rows = {
        "topic_messages": _topic_messages(),
        "shard_records": _shard_records("product", "number"),
        "web_records": _shard_records("coffee", "num_ordered"),
        "shop_orders": _shop_orders(),
        "web_orders": _web_orders(),
        "outbox_orders": [
            row | {"uuid": f"é{n}"} for n, row in enumerate(_outbox_orders())
        ],
        "group_offsets": _group_offsets(),
        "sink_files": _sink_files(),
        "erasure_requests": _erasure_requests(),
        "price_list": [
            {"coffee": "", "unit_price": Decimal("0.10")},
            {"coffee": "pour"},
        ],
        "price_changes": _price_changes(),
    }
    for name in TABLE_SCHEMAS:
        base_table = pq.read_table(source / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows[name], base_table.schema)
        # Write a directory of files, unlike the single-file source tables.
        (target / f"{name}.parquet").mkdir()
        pq.write_table(base_table, target / f"{name}.parquet" / "given.parquet")
        pq.write_table(extra_table, target / f"{name}.parquet" / "added.parquet")
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return str(target)


def _payloads(product_field: str, quantity_field: str) -> list[tuple]:
    defaults = {
        "event_time": "2025-01-01 10:00:00",
        product_field: "latte",
        quantity_field: 2,
    }
    defaults["total_amount"] = 9.0
    overrides = [
        *({"event_time": value} for value in EDGE_CASE_TIMES),
        *({quantity_field: value} for value in EDGE_CASE_NUMBERS),
        *({"total_amount": value} for value in EDGE_CASE_NUMBERS),
        *({product_field: value} for value in EDGE_CASE_PRODUCTS),
        {"note": "long " * 30_000, "name": 'quote " and \\ and \n and 😀'},
    ]
    noon = time("12:00:00")
    return [
        *(
            (json.dumps(defaults | {"event_time": event_time}), time(arrived_at))
            for event_time, arrived_at in BOUNDARY_TIMES
        ),
        *((json.dumps(defaults | override), noon) for override in overrides),
        *((payload, noon) for payload in EDGE_CASE_PAYLOADS + PAYLOADS_WITH_EMAILS),
        ("{}", time("2024-12-20 00:00:00")),
        ("ping", time("2025-01-09 00:00:00")),
    ]


def _topic_messages() -> list[dict]:
    messages = [
        {
            "topic_partition": 70,
            "msg_offset": 2**20 - 40 + 2 * n,
            "arrived_at": arrived_at,
            "payload": payload,
        }
        for n, (payload, arrived_at) in enumerate(_payloads("product", "number"))
    ]
    valid_message = {
        "topic_partition": 71,
        "arrived_at": time("12:00:00"),
        "payload": "{}",
    }
    return messages + [
        valid_message | {"msg_offset": offset} for offset in (-3, 0, 1, 2**40)
    ]


def _shard_records(product_field: str, quantity_field: str) -> list[dict]:
    return [
        {
            "shard_id": "shard-é",
            "seq_no": n,
            "partition_key": ["b", "B", "", "é"][n % 4],
            "arrived_at": arrived_at,
            "payload": payload,
        }
        for n, (payload, arrived_at) in enumerate(
            _payloads(product_field, quantity_field)
        )
    ]


def _shop_orders() -> list[dict]:
    defaults = {
        "uuid": "again",
        "event_time": time("10:00:00"),
        "arrived_at": time("10:00:01"),
        "datereceived": time("10:00:00"),
        "r_year": "2025",
        "r_month": "1",
        "r_day": "1",
        "product": "pour",
        "number": 3,
        "total_amount": 7,
    }
    days = [
        "01",
        "0001",
        "00001",
        "",
        None,
        " 1",
        "1\n",
        "32",
        "+1",
        "1.0",
        "١",
        "a/b",
        "{1}",
    ]
    cards = [
        "12345678901",
        "x\n123456789012 9999999999999",
        "1234 5678 9012 3456",
        "",
        "١" * 16,
    ]
    # With nine equal sums, the tenth is exactly three standard deviations from the mean.
    threshold_totals = [0] * 9 + [10]
    # Sums whose outliers are removed over successive iterations, plus one at its baseline's threshold.
    layered_outlier_totals = (
        [9, 11] * 5 + [13] + [10] * 30 + [100, 10**4, 10**6] + [10] * 70 + [11]
    )
    overrides = [
        {},
        {},
        {"name": ""},
        {"uuid": ""},
        {"uuid": "", "event_time": time("10:00:00.000001")},
        dict.fromkeys(set(defaults) - {"arrived_at"}),
        *({"r_day": value} for value in days),
        *({"product": value} for value in EDGE_CASE_PRODUCTS),
        *({"creditcardinfo": value, "bankaccount": value} for value in cards),
        *(
            {"event_time": time(event_time), "arrived_at": time(arrived_at)}
            for event_time, arrived_at in BOUNDARY_TIMES
        ),
        *(
            {"datereceived": time("23:59:59") - timedelta(days=days_ago)}
            for days_ago in (-1, 0, 5, 6)
        ),
        *[{"product": "mocha", "number": INT_MAX, "total_amount": INT_MAX}] * 3,
        {"number": -3, "total_amount": -7},
        {"product": "untotalled", "total_amount": None},
        {"event_time": time("2025-01-06 11:00:05"), "total_amount": None},
        {"r_year": "due", "arrived_at": time("2025-01-06 09:00:06")},
        {"r_year": "due", "arrived_at": time("2025-01-06 10:00:06")},
        {"r_year": "not due", "arrived_at": time("2025-01-06 09:00:06.000001")},
        *(
            {
                "product": name,
                "total_amount": total,
                "event_time": time("03:00:00") + n * MINUTE,
            }
            for name, totals in (
                ("limit", threshold_totals),
                ("layered", layered_outlier_totals),
            )
            for n, total in enumerate(totals)
        ),
    ]
    return [defaults | override for override in overrides]


def _outbox_orders() -> list[dict]:
    return [row for row in _shop_orders() if row["number"] != INT_MAX]


def _web_orders() -> list[dict]:
    defaults = {
        "myuuid": "again",
        "event_time": time("10:00:00"),
        "arrived_at": time("10:00:01"),
        "name": "Made Up",
        "country": "Nowhere",
        "coffee": "latte",
        "account": "acct",
        "num_ordered": 2,
        "ccnum": "0000-1111-2222-3333",
        "ccexpiry": "01/2025",
        "ccsecurecode": "007",
    }
    cards = [
        "0000 1111 2222 3333",
        "0000-1111-2222-3333\n",
        "0000-1111-2222-333",
        "",
        None,
    ]
    emails = ["Gone@Example.test", " gone@example.test ", "\tgone@example.test"]
    emails += ["É@x.test", "é@x.test"]
    last_closed_minute = {
        "event_time": time("2025-01-06 10:30:00"),
        "ccnum": "5555.5555.5555.5555",
    }
    overrides = [
        {},
        {},
        {"num_ordered": 3},
        {"num_ordered": None},
        {"num_ordered": None},
        {"myuuid": None},
        {"myuuid": None},
        {"myuuid": "", "account": "", "ip": ""},
        {"myuuid": "tie", "coffee": None},
        {"myuuid": "tie", "event_time": None},
        {
            "address": 'a "quoted"\nline \\ 😀 \x00',
            "event_time": time("10:00:00.123999"),
        },
        dict.fromkeys(set(defaults) - {"arrived_at"}),
        *({"coffee": value, "num_ordered": None} for value in EDGE_CASE_PRODUCTS),
        *({"num_ordered": value} for value in (0, -1, 10, 11, INT_MAX, INT_MAX)),
        *({"ccnum": value, "myuuid": f"card{n}"} for n, value in enumerate(cards)),
        *(
            {"ccexpiry": value}
            for value in ("12/2024", "13/2030", "1/2030", "01/30", "01/2030\n")
        ),
        *({"ccsecurecode": value} for value in ("12", "1234", "١٢٣", "123\n")),
        *(
            {"email": value, "ccnum": None, "account": f"mail{n}"}
            for n, value in enumerate(emails)
        ),
        *(
            {"email": value, "ccnum": None, "account": f"no{n}"}
            for n, value in enumerate("  xx")
        ),
        *(
            {"event_time": time(event_time), "arrived_at": time(arrived_at)}
            for event_time, arrived_at in BOUNDARY_TIMES
        ),
        *(
            last_closed_minute | {"myuuid": f"burst{n}", "account": None}
            for n in range(5)
        ),
        {"event_time": time("2025-01-06 10:31:05"), "ccnum": None, "myuuid": None},
        {"event_time": time("2024-11-01 00:00:00"), "num_ordered": 0},
        *(
            {
                "account": f"chain{node * 37 % 101:03d}",
                "ccnum": f"{n:016d}",
                "myuuid": f"c{n}",
            }
            for n in range(60)
            for node in (n, n + 1)
        ),
    ]
    return [defaults | override for override in overrides]


def _group_offsets() -> list[dict]:
    commits = [
        ("source-group", 70, 2**20 + 50, "2024-12-21 00:00:00"),
        ("source-group", 70, 2**20 - 31, "2024-12-23 08:00:30"),
        ("source-group", 70, 2**20 - 35, "2024-12-23 08:00:30"),
        ("Source-Group", 70, 2**21, "2025-01-02 00:00:00"),
        ("audit-group", 70, 0, "2024-01-01 00:00:00"),
        ("source-group", 99, 5, "2024-12-24 00:00:00"),
    ]
    return [
        dict(
            group_id=group,
            topic_partition=partition,
            next_offset=offset,
            committed_at=time(committed_at),
        )
        for group, partition, offset, committed_at in commits
    ]


def _sink_files() -> list[dict]:
    now = time("2025-02-01 12:00:00")
    files = [
        ("bare", 1, now),
        ("/rooted", 2, now),
        ("due/part", 5, now - 3600 * SECOND),
        ("waiting/part", 0, now - 3599 * SECOND),
        ("waiting/_SUCCESS.tmp", 0, now),
        ("marked/é", 5, now),
        ("marked/", 5, now),
        ("marked/_SUCCESS", 0, now),
        ("hidden/.part", 5, now),
        ("_under/part", 5, now),
        ("full/large", 32 * MIB, now),
        *((f"full/part-{n:02d}", 16 * MIB, now - n % 2 * SECOND) for n in range(17)),
    ]
    return [
        {"path": path, "size_bytes": size, "modified_at": modified_at}
        for path, size, modified_at in files
    ]


def _erasure_requests() -> list[dict]:
    emails = [" GONE@example.TEST", "gone@example.test", "É@X.TEST", " ", "", None]
    return [{"request_id": 1000 + n, "email": email} for n, email in enumerate(emails)]


def _price_changes() -> list[dict]:
    changes = [
        ("latte", "10:00", "4.15"),
        ("latte", "10:00", "4.05"),
        ("", "00:00", "0.00"),
    ]
    return [
        dict(
            change_id=1000 + n,
            coffee=coffee,
            valid_from=time(valid_from),
            unit_price=Decimal(price),
        )
        for n, (coffee, valid_from, price) in enumerate(changes)
    ]

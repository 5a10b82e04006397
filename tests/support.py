"""Helpers to build small inputs and to compare results."""

import json
import math
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewline.plans.expected import expand_sql
from brewline.schemas import MESSAGE_SCHEMA
from brewline.sources.tables import TABLE_SCHEMAS


def time(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2025-01-01."""
    return datetime.fromisoformat(text if "-" in text else f"2025-01-01 {text}")


def frame(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Timestamps are UTC regardless of local time zone."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_message_rows(payloads, first_position: int = 0) -> list[dict]:
    """Build one message row per payload: a string, None, or a dict to serialize as JSON."""
    return [
        {
            "source_table": "test",
            "source_partition": "0",
            "log_position": str(position),
            "arrived_at": time("12:00:00"),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for position, payload in enumerate(payloads, first_position)
    ]


def messages(spark: SparkSession, payloads) -> DataFrame:
    return frame(spark, MESSAGE_SCHEMA, make_message_rows(payloads))


class ManualStream:
    """A file-based streaming source that tests feed one batch at a time."""

    def __init__(
        self, spark: SparkSession, base_dir: str, schema: StructType = MESSAGE_SCHEMA
    ):
        self._path = Path(base_dir, "inbox")
        self._path.mkdir(parents=True)
        self._schema = to_arrow_schema(schema)
        self._sent = 0
        self.stream = spark.readStream.schema(schema).parquet(str(self._path))

    def send_rows(self, new_rows: list[dict]) -> None:
        temp_path = self._path / ".draft"
        pq.write_table(pa.Table.from_pylist(new_rows, self._schema), temp_path)
        temp_path.rename(self._path / f"{self._sent}.parquet")
        self._sent += len(new_rows)

    def send(self, *payloads) -> None:
        self.send_rows(make_message_rows(payloads, self._sent))


def to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema(
            (
                field.name,
                pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        )
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    return to_normalized_arrow(result).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted with nulls first and float columns as the last sort keys."""
    table = to_normalized_arrow(result)
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    sort_indices = sorted(range(table.num_columns), key=lambda i: is_float[i])
    tuples = [tuple(record.values()) for record in table.to_pylist()]
    return sorted(
        tuples, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = to_normalized_arrow(actual)
    expected = to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    return _connect_duckdb(data_dir).sql(expand_sql(statement)).to_arrow_table()


def data_files(table_dir: str) -> dict[Path, int]:
    """Map each data file visible to Parquet readers to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table_dir).rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(table_dir).parts)
    }


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a micro-batch."""
    last_commit = max(
        checkpoint.glob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

"""Tests for Table write idempotency, crash recovery and plain Parquet compatibility."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewline.filesystem import FileSystem, extract_write_id
from brewline.functions.clock import partition_date
from brewline.schemas import DAY_PARTITION_COLUMNS
from brewline.session import overridden
from brewline.sinks.table import Table
from tests.awkward_tables import EDGE_CASE_PRODUCTS
from tests.support import data_files, frame, rows, time

SCHEMA = "day string, amount int"


class SimulatedCrash(Exception):
    pass


def crash(*_):
    raise SimulatedCrash


def crash_on_rename_to(patch, target_substring: str) -> None:
    original_rename = FileSystem.rename

    def failing_rename(fs, source, target):
        return (
            crash()
            if target_substring in target
            else original_rename(fs, source, target)
        )

    patch.setattr(FileSystem, "rename", failing_rename)


@pytest.fixture
def table(spark, folder):
    return Table(spark, f"{folder}/table", StructType.fromDDL(SCHEMA), ["day"])


def test_table_is_empty_initially_and_after_empty_append(spark, table):
    assert rows(table.read()) == []
    table.append(frame(spark, SCHEMA, []))
    assert rows(table.read()) == [] and rows(table.files()) == []


def test_partition_values_round_trip_as_strings(spark, table):
    table.append(
        frame(spark, SCHEMA, [(value, n) for n, value in enumerate(EDGE_CASE_PRODUCTS)])
    )
    assert set(rows(table.read())) == {
        (value or None, n) for n, value in enumerate(EDGE_CASE_PRODUCTS)
    }
    partition_values_df = table.files(table.partition_folders()).select("day")
    assert set(rows(partition_values_df)) == {
        (value or None,) for value in EDGE_CASE_PRODUCTS
    }


def test_named_append_is_idempotent(spark, table):
    for change_name in ("first", "first", "second"):
        table.append(frame(spark, SCHEMA, [("1", 5)]), change_name)
    assert rows(table.read()) == [("1", 5)] * 2
    assert table.leftovers() == []


def test_append_rejects_missing_column(spark, table):
    with pytest.raises(ValueError, match="amount"):
        table.append(frame(spark, "day string", [("1",)]))


def test_check_layout_detects_schema_mismatch(spark, table):
    table.append(frame(spark, SCHEMA, [("1", 5)]))
    table.check_layout()
    for mismatched_ddl in ("day string, amount double", "day string, total int"):
        with pytest.raises(ValueError, match="amount"):
            Table(
                spark, table.path, StructType.fromDDL(mismatched_ddl), ["day"]
            ).check_layout()


def test_append_interrupted_before_commit_is_invisible_to_readers(
    spark, table, monkeypatch
):
    new_df = frame(spark, SCHEMA, [("1", 5), ("2", 6)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "create_text", crash)
        table.append(new_df, "delivery")
    assert rows(table.read()) == [] and len(table.leftovers()) == 1
    table.append(new_df, "delivery")
    assert (
        ds.dataset(table.path).count_rows()
        == spark.read.parquet(table.path).count()
        == 2
    )


def test_partial_append_is_invisible_until_completed(spark, table, monkeypatch):
    new_df = frame(spark, SCHEMA, [("1", 5), ("2", 6)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_rename_to(patch, "day=2")
        table.append(new_df, "delivery")
    assert len(data_files(table.path)) == 1 and rows(table.read()) == []
    table.append(new_df, "delivery")
    assert rows(table.read()) == [("1", 5), ("2", 6)]


def test_read_tolerates_write_completing_concurrently(spark, table, monkeypatch):
    table.append(frame(spark, SCHEMA, [("1", 5)]), "delivery")
    monkeypatch.setattr(FileSystem, "names", lambda *_: ["delivery"])
    assert rows(table.read()) == [("1", 5)]


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, table.schema, table.partition_by)


@pytest.mark.parametrize("same_run", [True, False])
def test_replace_partitions_preserves_markers_and_other_partitions(
    spark, table, same_run
):
    table.append(frame(spark, SCHEMA, [("1", 5), ("2", 6), (None, 7)]))
    table.mark(marked_dirs := table.partition_folders())
    unaffected_files = data_files(f"{table.path}/day=1")
    writer = table if same_run else reopen_table(table)
    writer.replace_partitions(frame(spark, SCHEMA, [("2", 8), ("", 9), ("3", 10)]))
    assert rows(table.read()) == [(None, 9), ("1", 5), ("2", 8), ("3", 10)]
    assert (
        data_files(f"{table.path}/day=1") == unaffected_files
        and table.marked_folders() == marked_dirs
    )


def test_merge_lists_only_affected_partitions(spark, table, monkeypatch):
    table.append(frame(spark, SCHEMA, [("1", 5), ("2", 6)]))
    # Add a conflicting directory so that Spark fails if it lists the whole table.
    Path(table.path, "other=1").mkdir()
    Path(table.path, "other=1", "part").write_text("not parquet")
    list_names, listed_paths = FileSystem.names, []
    monkeypatch.setattr(
        FileSystem,
        "names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    new_df = frame(spark, SCHEMA, [("2", 7)])
    writer = reopen_table(table)
    writer.replace_partitions(writer.read_partitions_of(new_df).union(new_df))
    assert (
        rows(table.read(["day=2"])) == [("2", 6), ("2", 7)]
        and table.path not in listed_paths
    )


def test_rewrite_reencodes_at_most_one_file_per_partition(spark, table):
    table.append(frame(spark, SCHEMA, [("1", 5)]))
    six_partition_df = spark.range(60, numPartitions=6).selectExpr(
        "'1' AS day", "int(id) AS amount"
    )
    for writer, expected_counts in ((table, [6]), (reopen_table(table), [1, 5])):
        writer.replace_partitions(six_partition_df, arranged=True)
        files_per_write = Counter(
            extract_write_id(path.name) for path in data_files(table.path)
        )
        assert sorted(files_per_write.values()) == expected_counts
        assert rows(table.read()) == rows(six_partition_df)


def test_overwrite_moves_previous_run_partitions_out_of_table(spark, table):
    table.overwrite(frame(spark, SCHEMA, [("Latte", 5), ("latte", 5)]))
    reopen_table(table).overwrite(frame(spark, SCHEMA, [("latte", 10)]))
    assert (
        rows(table.read()) == [("latte", 10)]
        and ds.dataset(table.path).count_rows() == 1
    )
    (orphan_dir,) = table.leftovers()
    assert len(data_files(f"{orphan_dir}/day=Latte")) == 1
    reopen_table(table).overwrite(frame(spark, SCHEMA, []))
    assert rows(table.read()) == []


def test_drop_deletes_only_partitions_written_entirely_by_current_run(spark, table):
    table.append(frame(spark, SCHEMA, [("own", 1), ("shared", 2)]))
    table.mark(table.partition_folders())
    reopen_table(table).append(frame(spark, SCHEMA, [("shared", 3)]))
    table.drop_partitions(table.partitions())
    (orphan_dir,) = table.leftovers()
    assert table.partitions() == []
    assert [path.parent.name for path in data_files(orphan_dir)] == ["day=shared"] * 2


def test_replace_partitions_handles_edge_case_partition_values(spark, table):
    for amount in (1, 2):
        new_df = frame(spark, SCHEMA, [(day, amount) for day in EDGE_CASE_PRODUCTS])
        reopen_table(table).replace_partitions(new_df)
    assert rows(table.read_partitions_of(new_df)) == rows(table.read())
    assert set(rows(table.read())) == {(day or None, 2) for day in EDGE_CASE_PRODUCTS}


@pytest.mark.parametrize("dies_at", ["day=3", "done"])
def test_recovery_completes_replacement_that_adds_partitions(
    spark, table, monkeypatch, dies_at
):
    table.append(frame(spark, SCHEMA, [("1", 5)]))
    new_rows = [("1", 6), ("2", 7), ("3", 8)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_rename_to(patch, f"/{dies_at}/")
        reopen_table(table).replace_partitions(frame(spark, SCHEMA, new_rows))
    assert rows(table.read()) == new_rows
    table.recover()
    assert rows(table.read()) == new_rows
    assert ds.dataset(table.path).count_rows() == 3


def test_append_writes_timestamp_statistics_and_preserves_session_config(spark, folder):
    orders_df = frame(spark, "event_time timestamp", [(time("10:00:00"),)])
    conf_before = spark.conf.getAll
    Table(spark, folder, orders_df.schema).append(orders_df)
    (path,) = data_files(folder)
    assert pq.read_metadata(path).row_group(0).column(0).statistics.has_min_max
    assert spark.conf.getAll == conf_before


def test_replacement_interrupted_after_deleting_old_files_loses_no_data(
    spark, table, monkeypatch
):
    table.append(frame(spark, SCHEMA, [("1", 5), ("2", 6)]))

    def delete_old_files_and_crash(*_):
        for path in data_files(f"{table.path}/day=2"):
            path.unlink()
        raise SimulatedCrash

    doubled_df = (
        table.read().filter("day = '2'").withColumn("amount", F.col("amount") * 2)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_clear", delete_old_files_and_crash)
        table.replace_partitions(doubled_df, "doubling")
    assert rows(table.read()) == [("1", 5), ("2", 12)]
    table.replace_partitions(doubled_df, "doubling")
    assert sorted(ds.dataset(table.path).to_table()["amount"].to_pylist()) == [5, 12]


def test_rows_appended_after_interrupted_replacement_survive_recovery(
    spark, table, monkeypatch
):
    table.append(frame(spark, SCHEMA, [("1", 5)]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_clear", crash)
        table.replace_partitions(frame(spark, SCHEMA, [("1", 6)]))
    table.append(frame(spark, SCHEMA, [("1", 7)]))
    table.recover()
    assert rows(table.read()) == [("1", 6), ("1", 7)]


def test_append_splits_only_skewed_partitions_across_tasks(spark, table):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 1000 = 0, 'small', 'hot') AS day", "hash(id) AS amount"
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.append(skewed_df)
    assert len(data_files(f"{table.path}/day=hot")) >= 4
    assert len(data_files(f"{table.path}/day=small")) == 1


def test_date_range_filter_prunes_partitions(spark, folder):
    daily_rows = [
        ("2024", "12", "31", 1),
        ("2025", "1", "02", 2),
        ("2025", "1", "10", 3),
        ("2025", "2", "30", 4),
    ]
    orders_df = frame(
        spark, "r_year string, r_month string, r_day string, n int", daily_rows
    )
    table = Table(spark, folder, orders_df.schema, DAY_PARTITION_COLUMNS)
    table.append(orders_df)
    for pruned_partition in ("r_month=1/r_day=10", "r_month=2"):
        for path in data_files(f"{folder}/r_year=2025/{pruned_partition}"):
            # Corrupt the file so that the query fails if it is opened.
            Path(path).write_text("not parquet")
    in_range_df = table.read().filter(
        partition_date().between(date(2024, 12, 30), date(2025, 1, 3))
    )
    assert rows(in_range_df) == daily_rows[:2]

"""Tests for the CLI. Broker and stream names are placeholders."""

import json
from pathlib import Path

import pytest

from brewline.cli import main
from brewline.plans import named_queries
from brewline.plans.expected import load_expected_sql
from brewline.plans.jobs.queries import SHOP_STATEMENTS_PATH
from brewline.sources.shards import ShardedStream
from brewline.sources.topic import KafkaTopic
from tests.support import assert_tables_equal, query_duckdb, rows


@pytest.mark.parametrize(
    "arguments, missing",
    [
        (["topic-job"], "--broker"),
        (["topic-job", "--broker", " "], "--broker"),
        (["shard-job"], "--stream"),
        (["web-job", "--stream", "web"], "--output"),
        (["web-job", "--output", "somewhere"], "--stream"),
    ],
)
def test_job_exits_when_required_argument_is_missing(capsys, arguments, missing):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code != 0
    assert missing in capsys.readouterr().err.splitlines()[-1]


def test_list_prints_every_named_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(named_queries())


def test_query_saves_result_as_parquet(spark, small_dir, folder):
    main(
        [
            "query",
            "daily_sales_report",
            "--data",
            small_dir,
            "--save-to",
            f"{folder}/report",
        ]
    )
    expected = query_duckdb(small_dir, load_expected_sql("daily_sales_report"))
    assert_tables_equal(spark.read.parquet(f"{folder}/report"), expected)


def test_query_writes_tables_to_output_dir(spark, small_dir, folder):
    main(["query", "backfill_stats_by_coffee", "--data", small_dir, "--output", folder])
    expected = query_duckdb(small_dir, load_expected_sql("backfill_stats_by_coffee"))
    assert_tables_equal(
        spark.read.parquet(f"{folder}/order_stats").select(expected.column_names),
        expected,
    )
    with pytest.raises(SystemExit, match="writes no tables"):
        main(["query", "daily_sales_report", "--data", small_dir, "--output", folder])


def test_masking_reads_secret_from_file(spark, small_dir, tmp_path):
    # Dummy secret used only in this test.
    (tmp_path / "secret").write_text("not-the-demo-one\n")
    secret_args = ["--secret-file", f"{tmp_path}/secret"]
    main(["mask", "--data", small_dir, "--output", str(tmp_path), *secret_args])
    masked = spark.read.parquet(f"{tmp_path}/masked_orders/channel=web").select(
        "account_token"
    )
    token_sql = "sha256('not-the-demo-one:' || nullif(account, ''))"
    assert_tables_equal(
        masked,
        query_duckdb(small_dir, f"SELECT {token_sql} AS account_token FROM web_orders"),
    )


def test_job_rejects_keep_cents_when_table_has_integer_totals(spark, small_dir, folder):
    job_args = ["topic-job", "--broker", "a.test:9098", "--output", folder]
    job_args += ["--replay", small_dir, "--until-caught-up"]
    main(job_args)
    with pytest.raises(ValueError, match="total_amount"):
        main([*job_args, "--keep-cents"])


def test_job_resumes_after_maintenance_commands(spark, awkward_dir, folder, capsys):
    job_args = ["web-job", "--stream", "web", "--output", folder]
    job_args += ["--replay", awkward_dir, "--until-caught-up"]
    main(job_args)
    report = json.loads(capsys.readouterr().out)
    assert set(report["outputs"]) == {"orders", "order_stats"}
    job_dir = report["job_folder"]

    def count_rows(table: str) -> int:
        return spark.read.parquet(f"{job_dir}/{table}").count()

    initial_count = count_rows("orders")
    assert initial_count + count_rows("quarantine") == len(
        query_duckdb(awkward_dir, "FROM web_records")
    )
    for command in ("repair", "recount", "compact"):
        main([command, job_dir, "--channel", "web"])
    main(["erase", job_dir, "--data", awkward_dir])
    main(job_args)
    assert (
        count_rows("orders") == initial_count + count_rows("repaired") > initial_count
    )
    with pytest.raises(ValueError, match="declared layout"):
        main(["compact", job_dir, "--channel", "shop"])


def test_job_requires_explicit_output_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("brewline.cli.is_single_machine", lambda _: False)
    with pytest.raises(SystemExit, match="--output"):
        main(["topic-job", "--broker", "a.test:9098"])


def test_sql_job_runs_only_if_all_statements_are_valid(
    spark, small_dir, tmp_path, capsys
):
    job_args = [
        "--broker",
        "a.test:9098",
        "--channel",
        "shop",
        "--output",
        f"{tmp_path}/job",
    ]
    job_args += ["--replay", small_dir, "--until-caught-up"]
    invalid_sql_path = tmp_path / "misfit.sql"
    invalid_sql_path.write_text(
        SHOP_STATEMENTS_PATH.read_text().replace("named, min(total_amount),", "named,")
    )
    with pytest.raises(ValueError, match="7 columns"):
        main(["sql-job", str(invalid_sql_path), *job_args])
    assert not Path(tmp_path, "job").exists()

    main(["sql-job", str(SHOP_STATEMENTS_PATH), *job_args])
    report = json.loads(capsys.readouterr().out)
    assert set(report["outputs"]) == {"orders", "stats", "quarantine"}
    expected = query_duckdb(
        small_dir, load_expected_sql("topic_order_job")
    ).drop_columns("stored_orders")
    job_dir = report["job_folder"]
    tables = {
        name: spark.read.parquet(f"{job_dir}/{name}") for name in report["outputs"]
    }
    assert_tables_equal(tables["stats"].select(expected.column_names), expected)
    n_messages = len(query_duckdb(small_dir, "FROM topic_messages"))
    assert tables["orders"].count() + tables["quarantine"].count() == n_messages


@pytest.mark.parametrize(
    "option, target", [("--broker", KafkaTopic), ("--stream", ShardedStream)]
)
def test_publish_is_idempotent(spark, small_dir, folder, monkeypatch, option, target):
    published_counts = []
    monkeypatch.setattr(
        target, "publish", lambda _, messages: published_counts.append(messages.count())
    )
    for _ in range(2):
        main(["publish", "--data", small_dir, option, "a.test", "--progress", folder])
    assert published_counts == [len(query_duckdb(small_dir, "FROM outbox_orders"))]


def test_loaded_sales_totals_are_retained_after_orders_expire(spark, small_dir, folder):
    job_args = [
        "web-job",
        "--stream",
        "web",
        "--output",
        folder,
        "--marker-seconds",
        "0",
    ]
    main([*job_args, "--replay", small_dir, "--until-caught-up"])
    dated_orders = spark.read.parquet(f"{folder}/run-1/orders").filter(
        "r_year IS NOT NULL"
    )
    totals = rows(dated_orders.selectExpr("count(*)", "sum(total_amount)"))
    main(["load-sales", f"{folder}/run-1", "--channel", "web"])
    main(["expire", f"{folder}/run-1", "--channel", "web", "--keep-days", "30"])
    for name in ("daily_sales", "expired_sales"):
        sales = spark.read.parquet(f"{folder}/run-1/{name}").filter(
            "r_year IS NOT NULL"
        )
        assert rows(sales.selectExpr("sum(orders)", "sum(revenue)")) == totals
    assert not list(Path(folder).glob("run-1/orders/r_year=2*/*/*"))

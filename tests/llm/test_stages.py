import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from brewline.llm.stages import StageCache
from brewline.llm.token_store import TokenStore
from tests.llm.corpus import generate_text, write_tables
from tests.support import rows


def never(*arguments):
    raise AssertionError("a finished stage was computed again")


@pytest.fixture
def open_results(spark, tmp_path):
    (tmp_path / "input [1]").write_text("first")
    return lambda: StageCache(spark, f"{tmp_path}/work", [f"{tmp_path}/input [1]"])


def test_failed_stage_is_recomputed_and_completed_stage_is_cached(spark, open_results):
    failing_df = spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id")
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        open_results().get("numbers", lambda: failing_df)
    assert rows(open_results().get("numbers", lambda: spark.range(2))) == [(0,), (1,)]
    assert rows(open_results().get("numbers", never)) == [(0,), (1,)]


def test_cache_is_rejected_when_inputs_change(spark, open_results, tmp_path):
    assert rows(open_results().get("numbers", lambda: spark.range(0))) == []
    (tmp_path / "input [1]").write_text("second")
    with pytest.raises(ValueError, match="other input files"):
        open_results().get("numbers", never)


def test_pipeline_resumes_after_last_completed_stage(
    spark, folder, monkeypatch, capsys
):
    documents = [(n, generate_text(n % 5, 60), "xx", "a") for n in range(6)] + [
        (6, "404", "xx", "a")
    ]
    data_dir = write_tables(folder, documents=documents)
    work_dir = f"{folder}/work"
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, output=data_dir, work=work_dir)
    *completed_stages, last_stage = corpus_pipeline.STAGES
    records = [
        json.loads(Path(work_dir, f"{name}.json").read_text())
        for name, _ in completed_stages
    ]
    assert [record["rows"] for record in records] == [6, 5, 5, 5]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, never) for name, _ in completed_stages), last_stage],
    )
    corpus_pipeline.main(
        ["--data", data_dir, "--output", f"{folder}/tokens", "--work", work_dir]
    )
    assert capsys.readouterr().out.startswith("5 documents")
    tokens_df = TokenStore(spark, f"{folder}/tokens").read()
    assert rows(tokens_df.select("doc_id")) == [(n,) for n in range(5)]

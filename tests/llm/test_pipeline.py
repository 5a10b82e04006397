import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brewline.llm import queries
from brewline.llm.tables import read_documents
from brewline.session import overridden
from brewline.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables
from tests.support import records, rows

QUERIES = [
    queries.repeated_strings,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.document_languages,
    queries.license_notices,
    queries.document_quality,
    queries.token_files,
]
CONFLICTING_COLUMNS = (
    """_key _copy _record _hits _more _owner _found _takes _words whole key row node
leader mark origin size count weight vector score n_words spans kept removed held_out
statistics quality""".split()
)
QUESTION = generate_text(1000, 30)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_rows = [(n, generate_text(n, 300), "xx", "ab"[n % 2], 0) for n in range(40)]
    clean_rows.append((40, f"{generate_text(40, 900)} {QUESTION}", None, "a", 0))
    dropped_by_stage = {
        "language_id": [(50, "404 ?!", "xx", "a"), (51, None, None, None)],
        "simhash_near_dedup": [
            (52, clean_rows[3][1].upper(), "xx", "b"),
            (53, f"{clean_rows[40][1]} ka"),
        ],
        "benchmark_decontamination": [
            (54, f"{generate_text(54, 100)} {QUESTION}", "xx", "b")
        ],
    }
    remaining = clean_rows + [
        row for stage_rows in dropped_by_stage.values() for row in stage_rows
    ]
    write_tables(folder, documents=remaining, benchmark=[(1, QUESTION)])
    docs = read_documents(spark, folder)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == expected_dtypes
        if name in dropped_by_stage:
            remaining = [row for row in remaining if row not in dropped_by_stage[name]]
            assert rows(docs.select("doc_id", "text")) == [row[:2] for row in remaining]
    word_counts, mixed_rows = Counter(), records(docs)
    for row in mixed_rows:
        word_counts[row["source"]] += len(row["text"].split())
    assert word_counts == {"a": 4310, "b": 8620}
    result = records(corpus_pipeline.run(spark, folder).orderBy("start"))
    assert [row["doc_id"] for row in result] == sorted(
        row["doc_id"] for row in mixed_rows
    )
    end_offsets = [row["start"] + row["n_tokens"] for row in result]
    assert [row["start"] for row in result] == [0, *end_offsets[:-1]]


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, folder, query):
    result_df = query(spark, write_tables(folder))
    assert not rows(result_df) and "void" not in dict(result_df.dtypes).values()


@pytest.fixture(scope="module")
def odd_dirs(spark, tmp_path_factory):
    """Write a corpus containing nulls and duplicate rows to two directories.

    The second copy has extra columns whose names conflict with internal column names.
    """
    documents = [(n, text, "xx", "a", 1) for n, text in enumerate(EDGE_CASE_TEXTS)]
    documents += [
        (None,) * 5,
        (None, generate_text(1, 99)),
        *[(20, generate_text(2, 99), "xx", "b", None)] * 2,
    ]
    vectors = [(n, [1.0, n % 3]) for n in range(len(documents) - 2)] + [
        (None, None),
        (1, [1.0, 1]),
    ]
    tables = {
        "benchmark": [(1, "one")],
        "labels": [(0, 0), (20, 1)],
        "embeddings": vectors,
    }
    baseline_dir = write_tables(
        str(tmp_path_factory.mktemp("plain")), documents=documents, **tables
    )
    extended_dir = str(tmp_path_factory.mktemp("extended"))
    for name in ("documents", *tables):
        df = spark.read.parquet(f"{baseline_dir}/{name}.parquet")
        extra_columns = {
            column: F.create_map(F.lit("extra"), F.lit(1))
            for column in CONFLICTING_COLUMNS
        }
        extra_columns = {
            column: value
            for column, value in extra_columns.items()
            if column not in df.columns
        }
        df.withColumns(extra_columns).write.parquet(f"{extended_dir}/{name}.parquet")
    return baseline_dir, extended_dir


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_all_edge_case_rows_and_ignore_extra_columns(
    spark, odd_dirs, query
):
    baseline_rows, extended_rows = (
        rows(query(spark, data_dir)) for data_dir in odd_dirs
    )
    assert len(baseline_rows) == len(EDGE_CASE_TEXTS) + 4
    assert extended_rows == [pytest.approx(row) for row in baseline_rows]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, odd_dirs, name, stage
):
    baseline_df, extended_df = (
        stage(spark, read_documents(spark, data_dir), data_dir) for data_dir in odd_dirs
    )
    assert rows(extended_df.select(*baseline_df.columns)) == rows(baseline_df) != []
    if name != "token_output":
        assert extended_df.dtypes == read_documents(spark, odd_dirs[1]).dtypes


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix_sources]
)
def test_stage_shuffles_text_column_only_once(spark, odd_dirs, capsys, stage):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stage(spark, read_documents(spark, odd_dirs[0]), odd_dirs[0]).explain(
            "formatted"
        )
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )

"""From a raw corpus to the token files of a training mix.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the previous stage's
output; ``sf_dir`` contains the ``documents`` and ``benchmark`` tables. All stages but the last
preserve their input columns. Every stage accepts nulls, duplicate rows and empty tables, and
handles them as documented by its operator.
"""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brewline.llm.decontamination import drop_contaminated
from brewline.llm.language import fit_language_model, filter_known_languages
from brewline.llm.queries import plan_standard_mix, token_report
from brewline.llm.simhash import drop_near_duplicates
from brewline.llm.stages import StageCache
from brewline.llm.tables import read_corpus_table, read_documents
from brewline.session import build_session
from brewline.workspace import materialize, scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``."""
    return filter_known_languages(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return plan_standard_mix(docs).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each document's position, length and checksum."""
    return token_report(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage.

    Token files are written to ``output``, which must be empty and defaults to a new directory in
    the shared workspace. If ``work`` is set, intermediate results are cached there, and a rerun
    on the same tables skips the completed stages.
    """
    docs = read_documents(spark, sf_dir)
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    *intermediate_stages, (last_name, last_stage) = STAGES
    with (
        nullcontext(work) if work else scratch_folder(spark, "corpus-pipeline")
    ) as work_dir:
        cache = StageCache(spark, work_dir, input_paths)
        for name, stage in intermediate_stages:
            docs = cache.get(name, partial(stage, spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir, output), last_name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="empty folder for the token files"
    )
    parser.add_argument("--work", help="folder that keeps finished stages for a rerun")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("brewline").setLevel(logging.INFO)
    report_df = run(build_session("corpus-pipeline"), args.data, args.output, args.work)
    n_documents, n_tokens = report_df.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    print(f"{n_documents} documents with {n_tokens} tokens are in {args.output}")


if __name__ == "__main__":
    main()

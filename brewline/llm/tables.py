"""Readers for the corpus Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from brewline.filesystem import escape_glob
from brewline.session import configure_session
from brewline.sources.tables import repartition_single_file


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return configure_session(spark).read.parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning single-file input to use all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return repartition_single_file(documents, f"{data_dir}/documents.parquet")

"""Named queries that run each operator over a full stored table with production settings.

Every query is a function ``(spark, data_dir) -> DataFrame`` that returns one row per input row.
Large outputs are reduced to counts and digests so that runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.llm.decontamination import with_contamination
from brewline.llm.embeddings import cluster_embeddings
from brewline.llm.language import fit_language_model, with_language
from brewline.llm.licenses import BASE_NOTICES, with_licenses
from brewline.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from brewline.llm.quality import fit_quality_model, with_quality, with_text_statistics
from brewline.llm.repeats import remove_duplicate_substrings
from brewline.llm.secret_scan import (
    LEARNED_KIND,
    SECRET_RULES,
    fit_secret_model,
    with_secrets,
)
from brewline.llm.simhash import cluster_by_simhash
from brewline.llm.spans import total_length
from brewline.llm.tables import read_corpus_table, read_documents
from brewline.llm.tasks import text_bytes
from brewline.llm.token_store import write_tokens
from brewline.workspace import materialize, new_scratch_folder

PASSAGE_WORDS = 50
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "byte_bpe_50k.json"


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate 400-byte substrings and a digest of the remainder.

    ``n_passage_words`` counts the words in duplicate 50-word passages, including passages with too
    few bytes to be removed. ``has_repeats`` flags documents with either kind of duplicate.
    """
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_length(F.col("removed")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        total_length(F.col("passages")).alias("n_passage_words"),
        (_count("removed") + _count("passages") > 0).alias("has_repeats"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix the same size as the corpus."""
    return plan_standard_mix(read_documents(spark, data_dir)).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_contamination(read_documents(spark, data_dir), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster (Hamming distance <= 3)."""
    clusters = cluster_by_simhash(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at cosine similarity >= 0.9."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _fold_id(4) == 2)
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of exact matches of base license names."""
    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "licenses",
        lambda match: match["phrase"].isin(base_phrases) & (match["errors"] == 0),
    )
    return with_licenses(read_documents(spark, data_dir)).select(
        *("doc_id", "n_words"),
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(F.col("licenses.label")).alias("labels"),
        F.zeroifnull(F.array_max("licenses.similarity")).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents' labels from training."""
    is_held_out = _fold_id(3) == 1
    features_df = with_text_statistics(read_documents(spark, data_dir)).select(
        "doc_id", "statistics"
    )
    features_df = materialize(features_df, "statistics")
    training_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = with_quality(
        features_df, fit_quality_model(features_df, training_labels)
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids, then read back each document's offset, token count and checksum."""
    return token_report(read_documents(spark, data_dir), output)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights 1, 2, 3, 1, ... in name order and at most three epochs."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def token_report(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as byte-level BPE token ids, then read back a summary of each document."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    store = write_tokens(
        docs, output or new_scratch_folder(docs.sparkSession, "tokens"), tokenizer_path
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train on labelled ``findings`` and list each document's secrets as kind:start:end."""

    def count_secrets(kind: str) -> Column:
        return _count(F.filter("secrets", lambda secret: secret["kind"] == kind))

    def format_secrets(secrets: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", *(secret[field] for field in fields)),
        )
        return F.array_join(formatted, ",")

    rule_matches = F.filter("secrets", lambda secret: secret["kind"] != LEARNED_KIND)
    return with_secrets(docs, fit_secret_model(findings)).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in SECRET_RULES),
        F.sha2(format_secrets(rule_matches), 256).alias("base_sha256"),
        format_secrets(F.col("secrets")).alias("spans"),
    )


def _fold_id(n_folds: int) -> Column:
    """Assign a document to a fold by the CRC32 of its id, which other tools can reproduce."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n_folds


def _count(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

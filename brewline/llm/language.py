"""Language identification with hyperdimensional profiles.

Each letter maps to a random bipolar (+1/-1) vector. A trigram is encoded by rotating its letter
vectors by position and multiplying them (binding). A text's profile is the sum of its trigram
vectors (bundling), and a language's prototype is the sum of its training profiles. See Joshi,
Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.rows import hash_fraction, with_struct_fields
from brewline.llm.tasks import apply_text_udf, prepare_executors, text_bytes
from brewline.operators.joins import lookup

UNDETERMINED = "und"
DIMENSIONS = 4096
NGRAM_SIZE = 3
MAX_LANGUAGES = 2048

# Four times the typical cosine similarity of unrelated profiles, about 1 / sqrt(DIMENSIONS).
CHANCE_SCORE = 4 / math.sqrt(DIMENSIONS)

# Symbol 0 separates words. Letters beyond the lower half of the range hash into the upper half.
_SYMBOL_BITS = 14
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, n_grams: bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their L2-normalized prototypes, one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float, int]:
        trigrams, weights = _weighted_trigrams(text)
        if not len(trigrams) or not self.languages:
            return UNDETERMINED, 0.0, len(trigrams)
        profile = _sum_trigram_vectors(trigrams, weights).astype(np.float64)
        cosines = self.prototypes @ profile / np.linalg.norm(profile)
        best = cosines.argmax()
        return (
            self.languages[best],
            min(max(float(cosines[best]), 0.0), 1.0),
            len(trigrams),
        )


def fit_language_model(
    docs: DataFrame, texts_per_language: int = 10_000
) -> LanguageModel:
    """Fit one prototype per ``lang`` on a sample of up to roughly ``texts_per_language`` texts.

    Rows with a null language or no letters are ignored. Profiles are integer vectors, summed per
    partition and then globally, so the model does not depend on how the rows are partitioned.
    """
    prepare_executors(docs.sparkSession)
    labelled_df = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"),
        text_bytes().alias("text"),
        hash_fraction("doc_id", "text").alias("lot"),
    )
    counts_df = labelled_df.groupBy("lang").count()
    if counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    is_sampled = F.col("lot") * F.col("count") < texts_per_language
    sample_df = lookup(labelled_df, counts_df, "lang").filter(is_sampled)
    profiles_df = (
        sample_df.select("lang", "text")
        .mapInArrow(_sum_profiles, "lang string, profile array<bigint>")
        .select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "profile"
            )
        )
    )
    table = profiles_df.toArrow().sort_by("lang")
    profiles = (
        table["profile"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    )
    norms = np.linalg.norm(profiles, axis=1, keepdims=True)
    return LanguageModel(tuple(table["lang"].to_pylist()), profiles / norms)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its cosine ``score`` (0 to 1) and ``n_grams`` (distinct trigram count).

    Predictions depend only on the text, so duplicate rows get identical results. The prediction
    is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties
    resolve to the first language in the model.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = CHANCE_SCORE,
    min_grams: int = 50,
) -> DataFrame:
    """Drop rows that match none of the model's languages, leaving the rest unchanged.

    A text is dropped if it has no letters, or if it has at least ``min_grams`` distinct trigrams
    and scores below ``min_score``. Shorter texts are kept because they score low in any language.
    An empty model cannot score texts, so it drops only those with no letters.
    """
    prediction = _predict_language(docs, model)
    meets_min_score = prediction["score"] >= (min_score if model.languages else 0)
    return docs.filter(
        (prediction["n_grams"] > 0)
        & (meets_min_score | (prediction["n_grams"] < min_grams))
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs, lambda text: model_bc.value.predict(text), _PREDICTION_SCHEMA
    )


def _sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    profiles: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            trigrams, weights = _weighted_trigrams(text.as_py())
            if len(trigrams):
                profiles[lang] = profiles.get(lang, 0) + _sum_trigram_vectors(
                    trigrams, weights
                )
    if profiles:
        yield pa.record_batch(
            {"lang": list(profiles), "profile": list(profiles.values())}
        )


def _weighted_trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct integer-encoded trigrams and their weights, ``1 + floor(log4(count))``."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
    )
    symbols = _build_symbol_table().take(code_points)
    symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) > 0)].astype(
        np.int64
    )
    trigrams = symbols[NGRAM_SIZE - 1 :].copy()
    for position in range(1, NGRAM_SIZE):
        trigrams |= (
            symbols[NGRAM_SIZE - 1 - position : -position] << _SYMBOL_BITS * position
        )
    trigrams, counts = np.unique(trigrams, return_counts=True)
    return trigrams, (np.frexp(counts)[1] + 1) // 2


def _sum_trigram_vectors(trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of trigram vectors. Signs are stored as bits, so binding is XOR."""
    trigrams = np.repeat(trigrams, weights)
    negative_counts = np.zeros(DIMENSIONS, np.int64)
    # Process 255 vectors at a time so the bit counts fit in uint8.
    for start in range(0, len(trigrams), 255):
        chunk, encoded = trigrams[start : start + 255], 0
        for position, vectors in enumerate(_rotated_letter_vectors()):
            encoded ^= vectors.take(
                chunk >> _SYMBOL_BITS * position & len(vectors) - 1, axis=0
            )
        negative_counts += np.unpackbits(encoded, axis=1).sum(axis=0, dtype=np.uint8)
    return len(trigrams) - 2 * negative_counts


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to the symbol of its lowercase letter, or to 0 for non-letters."""
    half = 2 ** (_SYMBOL_BITS - 1)
    table = np.zeros(sys.maxunicode + 1, np.uint16)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        lower = ord(letter.lower()[0])
        table[ord(letter)] = lower if lower < half else half + lower % half
    return table


@cache
def _rotated_letter_vectors() -> list[np.ndarray]:
    random_bits = np.random.PCG64(2).random_raw((2**_SYMBOL_BITS, DIMENSIONS // 64))
    vectors = random_bits.astype("<u8").view(np.uint8)
    return [np.roll(vectors, position, axis=1) for position in range(NGRAM_SIZE)]

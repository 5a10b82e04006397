"""Quality classifier using regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over transformed features. Its covariance is shrunk toward the
pooled covariance and a scaled identity matrix, which keeps the fit stable with few labels or
constant features. See Friedman, "Regularized Discriminant Analysis" (1989).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.tasks import apply_text_udf, prepare_executors

# Weights for shrinking each class covariance toward the pooled covariance, then the identity.
POOLING = 0.2
SHRINKAGE = 0.1

# Non-ASCII bytes count as lowercase letters. Unlisted bytes count as symbols.
_BYTE_CLASSES = {
    "small": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": b" \t\x0b\x0c\r",
    "line_break": b"\n",
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
}
_BYTE_CLASS_LOOKUP = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _number

FEATURE_NAMES = (
    *(f"{name}_share" for name in [*_BYTE_CLASSES, "symbol"][1:]),
    "stutter_share",
    "repeated_word_share",
    "repeated_line_share",
    "log_words",
    "log_word_length",
    "log_compressed_share",
)


def text_statistics(text: bytes) -> np.ndarray:
    """Compute the features in ``FEATURE_NAMES``, transformed to be closer to normally distributed.

    Proportions use the variance-stabilising arcsine square root transform. Counts and ratios are
    log-transformed. ``stutter_share`` is the fraction of words that repeat the preceding word.
    """
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    byte_class_counts = np.bincount(_BYTE_CLASS_LOOKUP, histogram)
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    n_words = max(len(words), 1)
    proportions = [
        *byte_class_counts[1:] / max(len(text), 1),
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        (len(words) - len(set(words))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    ratios = [
        len(words) + 1,
        (len(text) + 1) / n_words,
        len(zstandard.compress(text, 1)) / (len(text) + 1),
    ]
    return np.concatenate([np.arcsin(np.sqrt(proportions)), np.log(ratios)])


@dataclass(frozen=True)
class ClassDensity:
    """Prior and Gaussian of one class. The covariance is stored as its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        squared_distance = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return (
            self.log_prior
            + np.log(np.diag(self.inverse_factor)).sum()
            - squared_distance / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float = POOLING, shrinkage: float = SHRINKAGE
    ) -> "QualityModel":
        """Fit the model from each class's summed outer products of ``[1, *features]``.

        Features are standardised first. Each class also gets one pseudo-observation with the global
        mean and unit covariance, so the model is defined even for a class with no examples.
        """
        total_moments = moments.sum(axis=0)
        n_total = max(total_moments[0, 0], 1)
        global_mean = total_moments[0, 1:] / n_total
        std_devs = np.sqrt(
            np.maximum(np.diag(total_moments)[1:] / n_total - global_mean**2, 1e-4)
        )
        scale = np.outer(std_devs, std_devs)
        identity = np.eye(len(global_mean))
        counts, sums = moments[:, 0, 0], moments[:, 0, 1:]
        scatter_matrices = [
            (class_moments[1:, 1:] - np.outer(class_sum, class_sum) / max(count, 1))
            / scale
            + identity
            for class_moments, class_sum, count in zip(moments, sums, counts)
        ]
        pooled_cov = sum(scatter_matrices) / (counts.sum() + 2)
        densities = []
        for scatter, class_sum, count in zip(scatter_matrices, sums, counts):
            blended_cov = (1 - pooling) * scatter / (count + 1) + pooling * pooled_cov
            shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * np.diag(
                blended_cov
            ).mean() * identity
            inverse_factor = np.linalg.inv(np.linalg.cholesky(shrunk_cov)) / std_devs
            mean = (class_sum + global_mean) / (count + 1)
            densities.append(ClassDensity(mean, inverse_factor, np.log(count + 1)))
        return cls(*densities)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of ``features``."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``. Materialize the result if it is used for both training and scoring."""
    return docs.withColumn(
        "statistics", apply_text_udf(docs, text_statistics, "array<double>")
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Train on the ``with_text_statistics`` rows labelled 0 or 1 in ``labels`` (doc_id, quality).

    Spark aggregates the moments, so only one small matrix per class is collected. Labels with a
    null id or any other value are ignored, duplicate labels count once, and a document with both
    labels counts in both classes. With no labels, every text scores 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").select(
        "doc_id", F.col("quality").cast("int")
    )
    training_df = features_df.select("doc_id", "statistics").join(
        valid_labels.distinct(), "doc_id"
    )
    augmented = F.array_prepend("statistics", 1.0)
    outer_product = F.flatten(
        F.transform(augmented, lambda x: F.transform(augmented, lambda y: x * y))
    )
    moment_sums = (
        training_df.select("quality", F.posexplode(outer_product))
        .groupBy("quality", "pos")
        .sum("col")
    )
    dim = len(FEATURE_NAMES) + 1
    moments = np.zeros((2, dim * dim))
    for quality, position, total in moment_sums.collect():
        moments[quality, position] = total
    return QualityModel.from_moments(moments.reshape(2, dim, dim), pooling, shrinkage)


def with_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 when the score is at least 0.5.

    Scores depend only on the text statistics. A null text scores the same as an empty one, and
    duplicate rows get identical scores.
    """
    prepare_executors(features_df.sparkSession)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            model.scores(features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES)))
        )

    scored_df = features_df.withColumn("score", score("statistics"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

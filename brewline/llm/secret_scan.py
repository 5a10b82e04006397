"""Detect credentials in text with regex rules, plus a character CNN for what the rules miss.

Permissive patterns extract candidate secrets. The CNN scores each candidate with its context, the
score is calibrated to a probability, and the decision threshold is lowered as needed to meet a
target recall.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from brewline.llm.char_cnn import CONTEXT_CHARS, CharCnn, encode_windows, sigmoid
from brewline.llm.rows import bounded_sample
from brewline.llm.spans import replace_spans
from brewline.llm.tasks import apply_text_udf, prepare_executors, text_bytes

# Maps kind to (pattern, minimum length). A match whose capture group meets the minimum length is
# always reported as a secret, regardless of the model's score.
SECRET_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
LEARNED_KIND = "learned"

# Group 1 captures the candidate: either a quoted or unquoted value after a colon or equals sign
# (including passwords in URLs), or a long token with a digit or a lower-to-uppercase transition.
_VALUE_PATTERN = r"""[:=] *["']?([A-Za-z0-9+_.!#$%^&*?~-]{8,}=*)(?![A-Za-z0-9+/_-])"""
_TOKEN_PATTERN = r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))([\w+/-]+(?:\.[\w-]{8,})*=*)"
_CANDIDATE_PATTERNS = [
    re.compile(pattern, re.ASCII) for pattern in (_VALUE_PATTERN, _TOKEN_PATTERN)
]

# Every rule match and every candidate contains a match of this pattern, which Arrow evaluates
# without backtracking. Most texts do not match and can skip the full scan.
PREFILTER_PATTERN = r"[:=] *[!-~]{8}|AKIA|[0-9a-f]{32}|(\d|[a-z][A-Z])[\w+/-]{7}|[\w+/-]{7}(\d|[a-z][A-Z])"

_SECRET_KINDS = (*SECRET_RULES, LEARNED_KIND)
_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
_CANDIDATE_SCHEMA = (
    "struct<start: bigint, end: bigint, before: string, value: string, after: string>"
)
_CANDIDATE_BATCH_SIZE = 4096


class Candidate(NamedTuple):
    start: int
    end: int
    before: str
    value: str
    after: str


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float


@dataclass(frozen=True)
class SecretModel:
    """A character CNN with its Platt scaling parameters and decision threshold."""

    network: CharCnn
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the probability that the value is a secret for each (before, value, after)."""
        return sigmoid(
            self.slope * _predict_logits(self.network, examples) + self.intercept
        )


def find_secrets(text: str, model: SecretModel | None) -> list[Secret]:
    """Return rule matches, plus model detections that the rule matches do not fully cover."""
    secrets = list(find_rule_matches(text))
    if model and (candidates := find_candidates(text)):
        covered = np.zeros(len(text), bool)
        for secret in secrets:
            covered[secret.start : secret.end] = True
        probs = model.probabilities([candidate[2:] for candidate in candidates])
        for (start, end, *_), prob in zip(candidates, probs.tolist()):
            if prob >= model.threshold and not covered[start:end].all():
                secrets.append(Secret(LEARNED_KIND, start, end, prob))
    return sorted(
        secrets, key=lambda secret: (secret.start, _SECRET_KINDS.index(secret.kind))
    )


def find_rule_matches(text: str) -> Iterator[Secret]:
    """Yield each rule's leftmost non-overlapping matches that meet its minimum length."""
    for kind, (pattern, min_chars) in SECRET_RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_chars:
                yield Secret(kind, *match.span(), 1.0)


def find_candidates(text: str) -> list[Candidate]:
    """Return candidate secrets ordered by position, excluding any nested in another candidate."""
    spans = {
        match.span(1)
        for pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    candidates = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not candidates or end > candidates[-1].end:
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append(Candidate(start, end, before, text[start:end], after))
    return candidates


def extract_secret_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate with its context. Add an ``is_secret`` label for training."""
    candidates = apply_text_udf(
        docs,
        lambda text: find_candidates(_decode_utf8(text)),
        f"array<{_CANDIDATE_SCHEMA}>",
    )
    return docs.select("doc_id", F.inline(candidates))


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.95,
    max_threshold: float = 0.9,
    max_findings: int = 16_000,
    steps: int = 700,
    seed: int = 0,
) -> SecretModel:
    """Train on at most ``max_findings`` distinct rows of (before, value, after, is_secret).

    Rows are split into five folds: three for training, one for Platt scaling and one for threshold
    selection. The threshold is the highest value up to ``max_threshold`` that achieves
    ``min_recall`` on similar findings with 95% confidence. If there are too few positives for that
    confidence level, the threshold accepts all held-out positives.

    Rows with a null value or label are dropped, and null context is treated as empty. Raises
    ``ValueError`` if fewer than five positive or five negative examples remain.
    """
    context_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("before", "after")
    ]
    labelled = findings.select(
        "value", *context_cols, F.col("is_secret").cast("boolean")
    ).dropna()
    rows = sorted(
        bounded_sample(labelled, max_findings).collect(), key=lambda row: row.is_secret
    )
    examples = [(row.before, row.value, row.after) for row in rows]
    labels = np.array([row.is_secret for row in rows], bool)
    if min(labels.sum(), (~labels).sum()) < 5:
        raise ValueError(
            "training takes at least five secrets and five harmless findings"
        )
    fold = np.arange(len(rows)) % 5
    windows, example_indices = encode_windows(examples)
    train_mask = fold[example_indices] < 3
    network = CharCnn.fit(
        windows[train_mask], labels[example_indices[train_mask]], steps, seed
    )
    logits = _predict_logits(network, examples)
    slope, intercept = fit_platt_scaling(logits[fold == 3], labels[fold == 3])
    positive_scores = sigmoid(slope * logits[(fold == 4) & labels] + intercept)
    threshold = min(recall_threshold(positive_scores, min_recall), max_threshold)
    return SecretModel(network, slope, intercept, threshold)


def with_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Add a ``secrets`` column with each secret's kind, span in code points and probability.

    Secrets are sorted by start and kind. Matches of ``SECRET_RULES`` have the rule's kind and
    probability 1. If a model is given, its detections have kind ``learned``. Null or empty text has
    no secrets. The result depends only on the text, so duplicate rows get identical results.
    """
    prepare_executors(docs.sparkSession)
    result_type = to_arrow_type(DataType.fromDDL(_SECRETS_SCHEMA))

    @F.arrow_udf(_SECRETS_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        prefilter_matches = pc.match_substring_regex(
            texts, PREFILTER_PATTERN
        ).to_pylist()
        pairs = zip(texts, prefilter_matches)
        secrets = [
            find_secrets(_decode_utf8(text.as_py()), model) if matched else ()
            for text, matched in pairs
        ]
        return pa.array(secrets, result_type)

    return docs.withColumn("secrets", scan_batch(text_bytes()))


def redact_secrets(scanned_docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
    """Replace the secrets found by ``with_secrets`` with ``replacement`` and drop ``secrets``."""
    redacted = replace_spans(F.col("text"), F.col("secrets"), "string", replacement)
    return scanned_docs.withColumn("text", redacted).drop("secrets")


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept to smoothed labels using damped Newton steps."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([logits, np.ones(len(logits))])
    weights = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-3 * np.eye(2)
        weights -= 0.5 * np.linalg.solve(hessian, features.T @ (probs - targets))
    return float(weights[0]), float(weights[1])


def recall_threshold(
    positive_scores: np.ndarray, min_recall: float, alpha: float = 0.05
) -> float:
    """Return the highest of ``positive_scores`` that achieves ``min_recall`` as a threshold.

    The k-th lowest score is too high only if fewer than k samples fall in the bottom
    ``1 - min_recall`` of the true distribution. That binomial probability is bounded by ``alpha``.
    """
    total = len(positive_scores)
    misses = 0
    cumulative_prob = 0.0
    while misses < total and 0 < min_recall < 1:
        log_prob = misses * math.log1p(-min_recall) + (total - misses) * math.log(
            min_recall
        )
        cumulative_prob += math.exp(math.log(math.comb(total, misses)) + log_prob)
        if cumulative_prob > alpha:
            break
        misses += 1
    return float(np.sort(positive_scores)[max(misses - 1, 0)])


def _predict_logits(
    network: CharCnn, examples: Sequence[tuple[str, str, str]]
) -> np.ndarray:
    """Return the maximum logit across each example's windows."""
    logits = np.full(len(examples), -np.inf)
    for offset in range(0, len(examples), _CANDIDATE_BATCH_SIZE):
        windows, example_indices = encode_windows(
            examples[offset : offset + _CANDIDATE_BATCH_SIZE]
        )
        np.maximum.at(logits, offset + example_indices, network.logits(windows))
    return logits


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")

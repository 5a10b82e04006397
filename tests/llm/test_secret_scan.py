"""Tests for secret scanning. All credentials in these tests are fake."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewline.llm.char_cnn import CharCnn, encode_windows, sigmoid
from brewline.llm.queries import secret_report
from brewline.llm.secret_scan import (
    PREFILTER_PATTERN,
    find_candidates,
    fit_secret_model,
    fit_platt_scaling,
    recall_threshold,
    redact_secrets,
    find_rule_matches,
    extract_secret_candidates,
    with_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_texts_df
from tests.support import frame, rows

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
FRAGMENTS = [
    "Token",
    "api_KEY",
    "paſsword",
    "toKen",
    "=",
    ": ",
    '"',
    "'",
    " ",
    "é",
    "AKIA",
    "aB",
]
FRAGMENTS += ["0123456789abcdef", "QRSTUV", "word", ".", "/", "-", "@", "\n", "7"]
fragment_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def reference_scan(text):
    names = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def make_synthetic_findings(seed, count):
    """Yield labelled findings where only random values assigned to credential names are secrets."""
    rng = random.Random(seed)
    for n in range(count):
        name = rng.choice(["auth", "credentials", "commit"])
        is_random = rng.random() < 0.7
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 60))
        )
        value = key if is_random else generate_text(n, 4).replace(" ", "_")
        yield f"{generate_text(n, 3)} {name} = ", value, f" {generate_text(-n, 5)}", is_random and name != "commit"


@pytest.fixture(scope="module")
def findings(spark):
    incomplete_rows = [
        (None, "no_context_at_all", None, False),
        ("a", None, "b", True),
        ("a", "b", "c"),
    ]
    return frame(
        spark, FINDINGS_SCHEMA, [*make_synthetic_findings(0, 3000), *incomplete_rows]
    )


@pytest.fixture(scope="module")
def model(findings):
    return fit_secret_model(findings, min_recall=0.98, steps=200)


@settings(max_examples=2000, deadline=None, database=None)
@given(fragment_texts)
def test_rules_match_reference_and_prefilter_has_no_false_negatives(text):
    assert sorted(
        (match[:3] for match in find_rule_matches(text)), key=lambda s: s[1]
    ) == reference_scan(text)
    assert re.search(PREFILTER_PATTERN, text, re.ASCII) or not (
        reference_scan(text) or find_candidates(text)
    )


def test_report_includes_all_rule_matches(spark, findings):
    key = "0123456789abcdef" * 2
    texts = [
        *EDGE_CASE_TEXTS,
        f'🙂 TOKEN = "{key}" AKIA{"Z" * 12} AKIA{"Z" * 11} secret=short {key[1:]}',
    ]
    texts.append(f"{generate_text(1, 100_000)} passwd:'{'x' * 100_000}'")
    report = rows(secret_report(make_texts_df(spark, texts), findings))
    for text, row in zip(texts, report, strict=True):
        expected_spans = reference_scan(text or "")
        formatted_spans = [":".join(map(str, span)) for span in expected_spans]
        counts = [
            sum(span[0] == kind for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:5]) == [
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in row[5].split(",") if span[:1] in ("a", "h")
        ] == formatted_spans


def test_recall_and_calibration_on_held_out_findings(model):
    held_out = list(make_synthetic_findings(1, 2000))
    labels = np.array([row[3] for row in held_out])
    probabilities = model.probabilities([row[:3] for row in held_out])
    assert (probabilities[labels] >= model.threshold).mean() >= 0.98
    assert (probabilities[~labels] >= model.threshold).mean() <= 0.01
    assert np.mean((probabilities - labels) ** 2) < 0.01


def test_redacts_both_rule_matches_and_model_only_detections(spark, model):
    key = "q7Xw2LmZ9tRb4VnK8sYd3HcF"
    texts = [
        f"é kalo auth = {key} mine commit = {key} suta password={'f' * 32}",
        "plain",
        None,
    ]
    docs = make_texts_df(spark, texts)
    assert rows(extract_secret_candidates(docs).select("value")) == [
        ("f" * 32,),
        (key,),
        (key,),
    ]
    redacted = [
        f"é kalo auth = [SECRET] mine commit = {key} suta [SECRET]",
        "plain",
        None,
    ]
    assert rows(redact_secrets(with_secrets(docs, model))) == list(enumerate(redacted))
    assert rows(with_secrets(docs).select("secrets.kind")) == [
        ([],),
        ([],),
        (["assign", "hex"],),
    ]


def test_training_rejects_single_class_findings(findings):
    with pytest.raises(ValueError, match="at least five"):
        fit_secret_model(findings.filter("is_secret"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn(
        *(param.astype(float) for param in vars(CharCnn.untrained(rng)).values())
    )
    windows, finding_indices = encode_windows(
        row[:3] for row in make_synthetic_findings(2, 6)
    )
    labels = finding_indices % 2

    def compute_loss(param_overrides):
        logits = CharCnn(**vars(network) | param_overrides).logits(windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in vars(network.gradients(windows, labels)).items():
        value = getattr(network, name)
        delta = 1e-8 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss({name: value + delta}) - compute_loss({name: value - delta})
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=0
        )


def test_platt_scaling_recovers_coefficients_and_threshold_meets_target_recall():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = rng.random(len(logits)) < sigmoid(0.5 * logits - 1)
    assert fit_platt_scaling(logits, labels) == pytest.approx((0.5, -1), abs=0.06)
    thresholds = np.array([recall_threshold(rng.random(300), 0.9) for _ in range(1000)])
    assert 0.01 < (thresholds > 0.1).mean() < 0.07

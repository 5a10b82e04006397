import zlib

import numpy as np
import pytest

from brewline.llm.quality import QualityModel, text_statistics
from brewline.llm.queries import document_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, stored, write_tables
from tests.support import rows


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 3 == 1


def compute_moments(features_by_class):
    design_matrices = [np.column_stack([np.ones(len(x)), x]) for x in features_by_class]
    return np.array([x.T @ x for x in design_matrices])


def test_held_out_accuracy_and_scores_match_local_fit(spark, corpus_dir):
    labels = dict(stored(corpus_dir, "labels", "doc_id", "quality"))
    documents = stored(corpus_dir, "documents", "doc_id", "text")
    features = {n: text_statistics(text.encode()) for n, text in documents}
    predictions = rows(document_quality(spark, corpus_dir))
    assert [row[:2] for row in predictions] == [(n, is_held_out(n)) for n in features]
    for label in (0, 1):
        held_out = [
            row[3] for row in predictions if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(np.array(held_out) == label) > 0.9
    train_labels = {n: label for n, label in labels.items() if not is_held_out(n)}
    features_by_class = [
        [features[n] for n in train_labels if train_labels[n] == label]
        for label in (0, 1)
    ]
    local_scores = QualityModel.from_moments(compute_moments(features_by_class)).scores(
        np.array([*features.values()])
    )
    assert [row[2] for row in predictions] == pytest.approx(local_scores, abs=1e-6)


def test_scores_match_posterior_of_gaussians_differing_only_in_covariance():
    rng = np.random.default_rng(0)
    covariances = np.array([[[4, 3], [3, 9]], [[1, -0.5], [-0.5, 2]]])
    features_by_class = [
        rng.multivariate_normal([5, -2], cov, 200_000) for cov in covariances
    ]
    model = QualityModel.from_moments(
        compute_moments(features_by_class), pooling=0, shrinkage=0
    )
    offsets = rng.normal(0, 2, (50, 2))
    negative_density, positive_density = (
        np.exp(-np.vecdot(offsets @ np.linalg.inv(cov), offsets) / 2)
        / np.linalg.det(cov) ** 0.5
        for cov in covariances
    )
    assert model.scores(offsets + [5, -2]) == pytest.approx(
        positive_density / (positive_density + negative_density), abs=0.01
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 1), (1, 1)],
        [(3, 1), (3, 1), (3, 0), (9, 0), (4, None), (None, 1), (5, 7)],
    ],
)
def test_scores_are_valid_for_edge_case_texts_and_few_labels(spark, folder, labels):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    write_tables(folder, documents=list(enumerate(texts)), labels=labels)
    predictions = rows(document_quality(spark, folder))
    assert len(predictions) == len(texts) and predictions[0][2:] == predictions[1][2:]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in predictions
    )
    assert labels or [row[2] for row in predictions] == pytest.approx(
        [0.5] * len(texts)
    )

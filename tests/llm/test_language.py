import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewline.llm.language import (
    fit_language_model,
    filter_known_languages,
    with_language,
)
from brewline.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    stored,
    make_texts_df,
    write_tables,
)
from tests.support import frame, rows

# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {
    "forward": "kal mon rit",
    "backward": "lak nom tir",
    "greek": "λο γος κα",
    "han": "漢 字 文",
}
SCHEMA = "doc_id bigint, text string, lang string"


def make_labelled_documents(docs_per_language):
    languages = list(SYLLABLES) * docs_per_language
    return [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (None, None, "null"),
        (1, "123", "digits"),
        (2, "unlabelled text", None),
    ]
    return frame(spark, SCHEMA, make_labelled_documents(10) + invalid_rows)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_held_out_accuracy(spark, corpus_dir):
    labels = dict(stored(corpus_dir, "documents", "doc_id", "lang"))
    predictions = rows(document_languages(spark, corpus_dir))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert (
        np.mean([labels[n] == lang for n, held_out, lang, _ in predictions if held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    documents = [
        (n, text, "leak" if zlib.crc32(b"%d" % n) % 4 == 2 else lang)
        for n, text, lang in make_labelled_documents(20)
    ]
    predictions = rows(
        document_languages(spark, write_tables(folder, documents=documents))
    )
    assert [lang for _, _, lang, _ in predictions] == [
        lang for *_, lang in make_labelled_documents(20)
    ]


def test_training_ignores_invalid_rows_and_is_independent_of_partitioning(
    training, model
):
    refitted_model = fit_language_model(training.orderBy(F.desc("text")).repartition(7))
    assert refitted_model.languages == model.languages == tuple(sorted(SYLLABLES))
    assert np.array_equal(refitted_model.prototypes, model.prototypes)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "x", "²Ⅷ_🙂", "1 " * 200_000 + "ΛΟΓΟΣ"]
    predictions = rows(with_language(make_texts_df(spark, texts), model))
    for _, text, lang, score, _ in predictions:
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")
    assert predictions[-1][2] == "greek"


def test_filter_rejects_unknown_scripts_but_keeps_short_texts(spark, model):
    unknown_script_text = generate_text(0, 200, "да нет мир как что это он мы")
    texts = [
        generate_text(99, 200, SYLLABLES["forward"]),
        "Zq.",
        unknown_script_text,
        "404",
        None,
    ]
    filtered_df = filter_known_languages(make_texts_df(spark, texts), model)
    assert rows(filtered_df) == list(enumerate(texts[:2]))


def test_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(spark):
    docs = frame(spark, SCHEMA, [(1, generate_text(1, 200), None), (2, "404", None)])
    assert rows(
        filter_known_languages(docs, fit_language_model(docs)).select("doc_id")
    ) == [(1,)]

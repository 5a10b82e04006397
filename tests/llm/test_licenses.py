import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewline.llm.licenses import NOTICES, LicenseNotice, NoticeMatcher
from brewline.llm.queries import license_notices
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, stored, write_tables
from tests.support import rows

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICE_SEARCH = NoticeMatcher(NOTICES)
EDITS = st.tuples(st.integers(0, 26), st.integers(0, 1), st.text("ae xé", max_size=1))


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def assert_baseline_is_exact(spark, data_dir):
    actual = rows(license_notices(spark, data_dir))
    documents = stored(data_dir, "documents", "doc_id", "text")
    for (doc_id, text), row in zip(documents, actual, strict=True):
        words = split_words(text)
        matches = [
            (start, label)
            for phrase, label in zip(
                map(str.split, LICENSE_NAMES), LICENSE_NAMES.values()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[:6] == (
            doc_id,
            len(words),
            len(matches),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row[6].split(",")) and bool(labels) <= row[7] <= 1
    return actual


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_query_matches_brute_force_and_does_not_flag_plain_prose(spark, corpus_dir):
    actual = assert_baseline_is_exact(spark, corpus_dir)
    for (_, text), row in zip(
        stored(corpus_dir, "documents", "doc_id", "text"), actual
    ):
        assert not row[6] or re.search("(?i)licen|rights|cc by", text)


def test_handles_edge_cases_adjacent_notices_and_long_texts(spark, folder):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by cc cc by by MIT\n\nLicense;Apache   License",
        "submit license, mit licensed, écc by, apache licenses apache license",
        "漢字 🙂 GNU General Public License",
        f"{generate_text(1, 100_000)} mit license",
        "cc by " * 3000,
    ]
    assert_baseline_is_exact(
        spark, write_tables(folder, documents=list(enumerate(texts)))
    )


# The misspellings are synthetic test data.
@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "É🙂 the GNU Genral Public Licence, v3",
            [("gpl", 2, "GNU Genral Public Licence")],
        ),
        ("an ApacheLicense!", [("apache", 1, "ApacheLicense")]),
        ("Mozílla Public-\nLicense", [("mpl", 1, "Mozílla Public-\nLicense")]),
        ("under the MIT Lisense.", [("mit", 1, "under the MIT Lisense")]),
        (
            "GNU Lesser General Public License",
            [("lgpl", 0, "GNU Lesser General Public License")],
        ),
        ("CC BY-NC 4.0", [("cc-by", 0, "CC BY"), ("cc-by-nc", 0, "CC BY-NC")]),
        ("under the zlib license, a permit license", []),
    ],
)
def test_fuzzy_matches_report_edit_distance_and_span(text, expected):
    _, matches = NOTICE_SEARCH.scan(text.encode())
    assert [
        (label, distance, text[start:end])
        for label, _, distance, _, _, start, end in matches
    ] == expected


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(EDITS, max_size=4))
def test_seeded_search_matches_brute_force_edit_distance(edits):
    text = "ape an apache license sense"
    for offset, n_deleted, inserted in edits:
        text = text[:offset] + inserted + text[offset + n_deleted :]
    words = text.split()
    ngrams = [
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    min_distance = min(edit_distance("apache license", ngram) for ngram in ngrams)
    _, matches = NoticeMatcher([LicenseNotice("apache", "Apache License", 2)]).scan(
        text.encode()
    )
    assert [match[2] for match in matches] == (
        [min_distance] if min_distance <= 2 else []
    )

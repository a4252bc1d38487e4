"""Tests for license notice detection. Misspellings in the notices are intentional."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kennelworks.llm.licenses import LicenseNotice, NoticeScanner, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    split_words,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(deadline=None, database=None, max_examples=600)
@given(
    max_edits=st.integers(0, 3),
    mutations=st.lists(
        st.tuples(
            st.integers(0, 24),
            st.integers(0, 1),
            st.sampled_from(["", " ", "e", "é", "-"]),
        ),
        max_size=4,
    ),
)
def test_notice_matches_iff_a_word_span_is_within_max_edits(max_edits, mutations):
    phrase = "free to be reused"
    text = "so free to be reused now"
    for pos, num_removed, inserted in mutations:
        text = text[:pos] + inserted + text[pos + num_removed :]
    words = split_words(text)
    min_distance = min(
        edit_distance(phrase, " ".join(words[a:b]))
        for b in range(len(words) + 1)
        for a in range(b)
    )
    matches = (
        NoticeScanner([LicenseNotice("free", phrase, max_edits)])
        .scan(pa.array([text]))[0]
        .as_py()["matches"]
    )
    assert [match["edits"] for match in matches] == (
        [min_distance] if min_distance <= max_edits else []
    )
    for match in matches:
        assert (
            edit_distance(
                phrase, " ".join(split_words(text[match["start"] : match["end"]]))
            )
            == min_distance
        )


def test_match_offsets_refer_to_original_text(spark):
    text = "Été 😀: ALL  rights\nreserved. Released under the Apahe Licence!"
    (row,) = scan_licenses(make_documents_df(spark, [(1, text)])).collect()
    assert [
        (match.label, match.first_word, text[match.start : match.end], match.edits)
        for match in row.matches
    ] == [
        ("reserved", 2, "ALL  rights\nreserved", 0),
        ("proprietary", 2, "ALL  rights\nreserved", 0),
        ("apache", 6, "under the Apahe Licence", 2),
    ]
    assert (row.n_words, row.labels, row.score) == (
        10,
        ["apache", "proprietary", "reserved"],
        1.0,
    )


def test_exact_phrases_match_every_whole_word_occurrence():
    scanner = NoticeScanner(
        [LicenseNotice("cc-by", "CC-BY"), LicenseNotice("echo", "no no")]
    )
    scans = scanner.scan(
        pa.array(["cc by cc-by", "acc by cc byé", "cc", "by", "no no no"])
    ).to_pylist()
    assert [[match["first_word"] for match in scan["matches"]] for scan in scans] == [
        [0, 2],
        [],
        [],
        [],
        [0, 1],
    ]


def test_edge_case_documents_are_fully_scanned(spark):
    documents_df = with_clashing_columns(
        make_documents_df(
            spark, [*edge_case_documents(), (1, random_text(5, 50_000) + " cc by")]
        )
    )
    expected = [
        (doc_id, len(split_words(text)), [], 0.0)
        for doc_id, text in edge_case_documents()
    ] + [(1, 50_002, ["cc-by"], 1.0)]
    assert_same_rows(scan_licenses(documents_df).drop("matches"), expected)
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_rejects_notice_that_would_match_any_text():
    with pytest.raises(ValueError, match="more characters"):
        NoticeScanner([LicenseNotice("any", "ab", 2)])

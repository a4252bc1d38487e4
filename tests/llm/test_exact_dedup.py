"""Tests for exact deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from kennelworks.llm.exact_dedup import (
    FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
    flag_duplicate_candidates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.plans import explain_plan

DOCUMENTS = [
    *(
        (100 * size + copy, random_text(size + 10, 5))
        for size in (1, 2, 3, 4, 5, 15, 16, 17, 32, 33)
        for copy in range(size)
    ),
    (1, "a b"),
    (2, "a\t b\n"),
    (3, "a\r\n\vb"),
    (None, "a   b"),
    (4, "a b"),
    (5, "A b"),
    (6, "😀 "),
    (7, " 😀\f"),
    *edge_case_documents(),
]


def group_by_text(documents):
    """Group rows by text, ignoring ASCII whitespace. Order each group by longest text, then by id with nulls last."""
    groups = defaultdict(list)
    for row in sorted(
        documents, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    return groups


@pytest.mark.parametrize("filter_words", [FILTER_WORDS, 1])
def test_duplicates_match_brute_force_even_with_saturated_filter(spark, filter_words):
    expected = [
        (
            doc_id,
            rows[0][0],
            len(rows),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in group_by_text(DOCUMENTS).items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert_same_rows(
        find_exact_duplicates(
            with_clashing_columns(make_documents_df(spark, DOCUMENTS)), filter_words
        ),
        expected,
    )


def test_keeps_top_ranked_duplicate_and_its_columns_without_python_udfs(spark):
    documents = with_clashing_columns(make_documents_df(spark, DOCUMENTS))
    deduplicated = drop_exact_duplicates(documents)
    assert not re.search(
        "Python|Arrow", explain_plan(deduplicated)
    ) and "row_number(), 1, Partial" in explain_plan(deduplicated)
    assert_same_rows(
        assert_columns_preserved(deduplicated, documents),
        [rows[0] for rows in group_by_text(DOCUMENTS).values()],
    )


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(90_000).selectExpr(
        "id >= 60000 AS single", "string(IF(id < 30000, 0, IF(single, id, id DIV 2))) d"
    )
    flagged_rates = dict(
        flag_duplicate_candidates(df, "d")
        .selectExpr("single", "int(maybe_repeated) f")
        .groupBy("single")
        .avg()
        .collect()
    )
    assert flagged_rates[False] == 1 and flagged_rates[True] < 0.01


def test_empty_input_returns_no_duplicates(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).count()
        == drop_exact_duplicates(make_documents_df(spark, [])).count()
        == 0
    )

"""Tests for benchmark decontamination against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kennelworks.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from kennelworks.llm.suffix_array import SuffixArray
from kennelworks.operators.frames import literal_table
from tests.comparing import assert_same_rows
from tests.llm.brute_force import benchmark_hits
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.plans import explain_plan

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 1, 2, 70_000]), max_size=60),
        min_size=1,
        max_size=4,
    )
)
def test_suffixes_are_sorted(texts):
    symbols = [symbol for text in texts for symbol in (*text, 0)]
    expected = sorted(
        range(len(symbols)), key=lambda start: symbols[start : symbols.index(0, start)]
    )
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 700, "shard_bytes": 2000}])
def test_hits_and_item_ids_match_brute_force(spark, limits):
    rng = random.Random(1)
    documents = [
        (doc_id, random_text(doc_id, rng.randrange(60), vocabulary=5))
        for doc_id in range(80)
    ] + edge_case_documents()
    items = [
        (item_id, random_text(100 + item_id, rng.randrange(3, 9), vocabulary=5).upper())
        for item_id in range(8, 22)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, "low, id"),
        (None, "ab " * 30),
        items[0],
        (4, random_text(1, 60_000)[-99:]),
    ]
    result = find_contamination(
        make_documents_df(spark, documents),
        literal_table(spark, items, ITEMS_SCHEMA),
        window=4,
        **limits,
    )
    assert_same_rows(
        result.drop("longest"),
        [
            (doc_id, *benchmark_hits(text, tuple(items), 4))
            for doc_id, text in documents
        ],
    )


def test_finds_longest_match_within_document_boundaries(spark):
    item_words = [f"w{i}" for i in range(30)]
    documents = make_documents_df(
        spark,
        [
            (1, " ".join(["a", *item_words[:10], "b", "c", *item_words[12:27]])),
            (2, " ".join(item_words[:9])),
            (3, " ".join(item_words[9:18])),
        ],
        partitions=1,
    )
    benchmark = literal_table(
        spark,
        [(7, " ".join(item_words)), (8, "x c w12 w13 y"), (9, "unseen")],
        ITEMS_SCHEMA,
    )
    result = find_contamination(documents, benchmark).orderBy("doc_id")
    assert [row.longest and tuple(row.longest) for row in result.collect()] == [
        (15, 13, "7", 12),
        None,
        None,
    ]
    assert_same_rows(
        find_longest_matches(documents, benchmark),
        [("7", 15, 1, 13, 12), ("8", 3, 1, 12, 1)],
    )


def test_drops_only_contaminated_rows_without_shuffle(spark):
    leaked_text = random_text(77, 12)
    documents = with_clashing_columns(
        make_documents_df(
            spark,
            [
                *edge_case_documents(),
                (1, f"{random_text(5, 50_000)}\n{leaked_text.title()}!"),
            ],
        )
    )
    decontaminated = drop_contaminated(
        documents,
        with_clashing_columns(
            literal_table(spark, [(1, leaked_text.title())], ITEMS_SCHEMA)
        ),
    )
    assert_same_rows(
        assert_columns_preserved(decontaminated, documents), edge_case_documents()
    )
    assert "Exchange" not in explain_plan(decontaminated)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), literal_table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    result = find_contamination(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        literal_table(spark, [], ITEMS_SCHEMA),
    )
    assert_same_rows(result, [(1, 2, [], [], None), (2, 0, [], [], None)])

"""Tests for the Jaccard join and its signatures against a brute-force reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kennelworks.llm.jaccard_join import JaccardJoin
from kennelworks.llm.partenum import BAND_BITS, PartEnum, ShingleSets
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SPACED_WORD,
    assert_columns_preserved,
    apply_random_edits,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    split_words,
)


@settings(deadline=None, database=None, max_examples=500)
@given(
    threshold=st.sampled_from(
        [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
    ),
    subparts=st.integers(2, 4),
    common=st.integers(1, 150),
    split=st.floats(0, 1),
    seed=st.integers(0, 10**6),
)
def test_sets_at_threshold_share_more_signatures_than_either_can_prune(
    threshold, subparts, common, split, seed
):
    num_differing = int(common / threshold) - common
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, common + num_differing, np.uint64
    )
    first = hashes[: common + int(split * num_differing)]
    second = hashes[int(split * num_differing) :]
    shingle_sets = ShingleSets(
        np.concatenate([first, second]), np.array([len(first), len(second)])
    )
    scheme = PartEnum(threshold, subparts)
    set_indices, signatures = map(np.concatenate, zip(*scheme.signatures(shingle_sets)))
    band = next(scheme.bands(shingle_sets.sizes))[1].max()
    shared_signatures = np.intersect1d(
        signatures[set_indices == 0], signatures[set_indices == 1]
    )
    prunable_counts = np.concatenate(
        [
            prunable_counts[bands == band]
            for _, bands, prunable_counts in scheme.bands(shingle_sets.sizes)
        ]
    )
    assert (
        len(prunable_counts) == 2
        and np.count_nonzero(shared_signatures % 2**BAND_BITS == band)
        > prunable_counts.max()
    )


def brute_force(documents, width, threshold):
    """Return the sorted documents, their shingle sets, the similar index pairs, and each document's connected component."""
    documents = sorted(documents, key=lambda row: (row[0] is None, row[0] or 0))
    tokenized_texts = [split_words(text, SPACED_WORD) for _, text in documents]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for words in tokenized_texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= Fraction(str(threshold))
        * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = list(range(len(shingle_sets)))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return documents, shingle_sets, edges, component_ids


def near_duplicate_documents():
    """Generate clusters of varying text length, a transitive chain, a large cluster with outliers, and texts sharing only boilerplate."""
    rng, texts = random.Random(0), []
    for cluster, num_words in enumerate((2, 5, 11, 12, 21, 40, 62, 95, 300, 1500)):
        texts += [
            apply_random_edits(
                random_text(cluster + 20, num_words),
                variant,
                rng.randrange(2 + num_words // 30),
            )
            for variant in range(7)
        ]
    texts += [
        " ".join(random_text(40, 200).split()[start : start + 100])
        for start in range(0, 100, 4)
    ]
    texts += [
        apply_random_edits(random_text(41, 100), variant, rng.choice([1, 1, 2, 3]))
        for variant in range(90)
    ]
    texts += [
        random_text(42, 30) + " " + random_text(100 + variant, 20)
        for variant in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, threshold, block_sets", [(3, 0.9, 6), (5, 0.8, 256)])
def test_groups_and_links_match_brute_force(spark, width, threshold, block_sets):
    _, shingle_sets, edges, component_ids = brute_force(
        near_duplicate_documents(), width, threshold
    )
    join = JaccardJoin(
        make_documents_df(spark, near_duplicate_documents()),
        width,
        threshold,
        block_sets,
    )
    assert_same_rows(
        join.groups(),
        [
            (doc_id, len(shingles), shingle_sets.index(shingles), component_ids[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )
    assert_same_rows(
        join.links(),
        [
            (b, a)
            for a, b in edges
            if shingle_sets.index(shingle_sets[a]) == a
            and shingle_sets.index(shingle_sets[b]) == b
        ],
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_text(7, 12).split()
    boundary_documents = [
        (1, " ".join(words)),
        (2, "\n".join(words[:11])),
        (3, " ".join(words[:10])),
        (4, "ONE\ttwo"),
        (5, "one two."),
    ]
    documents, shingle_sets, _, component_ids = brute_force(
        edge_case_documents() + boundary_documents, 3, 0.9
    )
    input_df = with_clashing_columns(make_documents_df(spark, documents[::-1]))
    join = JaccardJoin(input_df, 3, 0.9)
    expected = [
        (doc_id, len(shingle_sets[index]), documents[component_ids[index]][0])
        for index, (doc_id, _) in enumerate(documents)
    ]
    assert {(2, 9, 1), (3, 8, 3), (9005, 1, 4), (9001, 0, 9001)} <= set(expected)
    assert_same_rows(join.groups().drop("representative_id"), expected)
    assert_same_rows(
        assert_columns_preserved(join.deduplicated(), input_df),
        [documents[index] for index in set(component_ids)],
    )


def test_empty_input_returns_no_groups(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert (
        join.groups().count()
        == join.links().count()
        == join.deduplicated().count()
        == 0
    )

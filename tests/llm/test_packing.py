"""Tests for vector best-fit sequence packing."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kennelworks.llm.packing import (
    SequenceCapacity,
    pack_best_fit,
    build_sequences,
    tokenize_and_split,
    pack_pieces,
)
from kennelworks.operators.frames import literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.mark.parametrize("rule", ["norm", "dot"])
@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 11), max_size=40))
def test_assigns_each_piece_to_best_fitting_sequence(rule, lengths):
    capacity = SequenceCapacity(16, 4, 128, weights=(1.0, 0.5, 0.25))
    residuals = []
    expected_offsets = []
    for length in lengths:
        demand = (length, 1, length**2)

        def fit_cost(index: int) -> float:
            terms = zip(capacity.weights, residuals[index], demand, capacity.limits)
            return sum(
                w * ((r - d) ** 2 if rule == "norm" else -r * d) / limit**2
                for w, r, d, limit in terms
            )

        candidates = [
            index
            for index, residual in enumerate(residuals)
            if all(r >= d for r, d in zip(residual, demand))
        ]
        chosen = pack_best_fit(np.array(lengths), capacity, rule)[0][
            len(expected_offsets)
        ]
        if candidates:
            assert chosen in candidates and fit_cost(chosen) == min(
                map(fit_cost, candidates)
            )
        else:
            assert chosen == len(residuals)
            residuals.append(capacity.limits)
        expected_offsets.append(16 - residuals[chosen][0])
        residuals[chosen] = tuple(r - d for r, d in zip(residuals[chosen], demand))
    assert (
        pack_best_fit(np.array(lengths, int), capacity, rule)[1].tolist()
        == expected_offsets
    )


def test_edge_case_documents_round_trip_through_sequences(
    spark, tokenizer_path, token_ids
):
    documents = [
        *edge_case_documents(),
        (1, "a " * 511),
        (2, "a " * 512),
        *((10 + n, random_text(n, 5 * n)) for n in range(40)),
    ]
    capacity = SequenceCapacity(tokens=512, documents=3)
    pieces_df = tokenize_and_split(
        with_clashing_columns(make_documents_df(spark, documents)),
        tokenizer_path,
        0,
        capacity,
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df, ["row", "group", "position", "offset"]),
        capacity,
        group_size=200,
    )
    sequences = {row.sequence_id: row for row in build_sequences(packed_df).collect()}
    assert all(
        len(row.ids) <= 4 * 512 and len(row.doc_ids) <= 3 for row in sequences.values()
    )

    def read_piece_ids(row):
        return np.frombuffer(sequences[row.sequence_id].ids, "<u4")[
            row.offset : row.offset + row.length
        ].tolist()

    encoded = [(doc_id, token_ids(text) + [0]) for doc_id, text in documents]
    assert_same_rows(
        [
            (row.doc_id, row.piece, row.start, read_piece_ids(row))
            for row in packed_df.collect()
        ],
        [
            (doc_id, start // 512, start, ids[start : start + 512])
            for doc_id, ids in encoded
            for start in range(0, len(ids), 512)
        ],
    )


def test_grouped_packing_is_near_optimal(spark):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6.3, 0.9)) + 1, 2048) for _ in range(6000)]
    pieces_df = literal_table(
        spark, [(7, 0, length) for length in lengths], PIECES_SCHEMA
    )
    sequences = defaultdict(list)
    for row in pack_pieces(pieces_df, group_size=2000).orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert offsets == [row.offset for row in rows] and total <= 2048
    assert sum(map(len, sequences.values())) == 6000 and len(
        sequences
    ) <= 1.005 * math.ceil(sum(lengths) / 2048)


def test_attention_limit_caps_piece_length(spark, tokenizer_path):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, [(1, "a " * 24)]),
        tokenizer_path,
        0,
        SequenceCapacity(tokens=64, attention=100),
    )
    assert [row.length for row in pieces_df.orderBy("piece").collect()] == [10, 10, 5]


def test_empty_input_produces_no_sequences(spark, tokenizer_path):
    assert (
        build_sequences(
            pack_pieces(
                tokenize_and_split(make_documents_df(spark, []), tokenizer_path, 0)
            )
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="fits no sequence"):
        pack_pieces(literal_table(spark, [(1, 0, length)], PIECES_SCHEMA))

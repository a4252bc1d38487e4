"""Tests for the operators with production settings on full sample tables, and for the pipeline that chains them."""

from __future__ import annotations

import hashlib
import math
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kennelworks.llm import queries
from kennelworks.llm.licenses import EXACT_NOTICES
from kennelworks.statements import render_statement
from kennelworks.storage import materialize
from tests.comparing import assert_same_rows
from tests.llm.brute_force import benchmark_hits, remove_repeated_spans
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.records import read_rows


@pytest.fixture(scope="module")
def documents(sample_tables):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_tables, "documents")
    )


def crc_of(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", ["exact_copies", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, sample_tables, name):
    with duckdb.connect() as connection:
        connection.read_parquet(str(sample_tables / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_rows(
            getattr(queries, name)(spark, str(sample_tables)),
            connection.sql(render_statement(name)).fetchall(),
        )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_tables):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_tables, "labels")}
    scored = queries.toxicity_scores(spark, str(large_tables)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    y_true, y_pred = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in scored
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.95 and y_pred[y_true == 1].mean() >= 0.9


def test_benchmark_overlap_matches_brute_force(spark, sample_tables, documents):
    items = [tuple(row.values()) for row in read_rows(sample_tables, "benchmark")]
    expected = []
    for doc_id, text in documents:
        num_words, hits, matched_items = benchmark_hits(text, tuple(items), 10)
        expected.append(
            (
                doc_id,
                num_words,
                len(hits),
                len(matched_items),
                hashlib.sha256(",".join(matched_items).encode()).hexdigest(),
                bool(hits),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, str(sample_tables)).drop("longest_match"),
        expected,
    )


def test_exact_license_phrases_match_brute_force(spark, sample_tables, documents):
    phrases = {notice.label: notice.phrase.split() for notice in EXACT_NOTICES}
    expected = []
    for doc_id, text in documents:
        words = split_words(text)
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.license_notices(spark, str(sample_tables)).drop("labels", "score"),
        expected,
    )


def test_shard_assignment_covers_every_document(spark, sample_tables, documents):
    rows = queries.shard_assignment(spark, str(sample_tables)).collect()
    encoded = [(doc_id, text.encode()) for doc_id, text in documents]
    assert_same_rows(
        [row[:4] for row in rows],
        [(doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in encoded],
    )
    assert {row.shard for row in rows} == set(range(40)) and all(
        row.grown_shard in (row.shard, 40) for row in rows
    )


def test_repeated_passages_match_brute_force(spark, sample_tables, documents):
    assert_same_rows(
        queries.repeated_passages(spark, str(sample_tables)),
        [
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
            for doc_id, size, spans, deduplicated in remove_repeated_spans(documents)
        ],
    )


def test_packed_and_written_token_ids_match_tokenizer(
    spark, sample_tables, documents, token_ids
):
    encoded = {doc_id: token_ids(text) for doc_id, text in documents}
    starts = np.cumsum([0, *(len(ids) + 1 for ids in encoded.values())]).tolist()
    assert_same_rows(
        queries.token_round_trip(spark, str(sample_tables)),
        [
            (doc_id, start, len(ids) + 1, crc_of([*ids, 2]))
            for (doc_id, ids), start in zip(encoded.items(), starts)
        ],
    )
    pieces = {
        (doc_id, start): [*ids, 0][start : start + 2048]
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids) + 1, 2048)
    }
    packed = queries.packed_sequences(spark, str(sample_tables)).collect()
    assert_same_rows(
        [row[:5] for row in packed],
        [
            (doc_id, start // 2048, start, len(ids), crc_of(ids))
            for (doc_id, start), ids in pieces.items()
        ],
    )
    assert len({row.sequence_id for row in packed}) <= 1.01 * math.ceil(
        starts[-1] / 2048
    )


@pytest.fixture
def side_tables(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(60, 15)]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [1, 2], "toxic": [1, 0]}), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_each_pipeline_stage_removes_only_targeted_documents(
    spark, side_tables, token_ids
):
    # The abusive sentence is synthetic test data.
    test_documents = [
        (1, random_text(50, 40) + " you pathetic moron"),
        (2, random_text(51, 200)),
        (3, random_text(51, 200) + "\n"),
        (4, apply_random_edits(random_text(51, 200), 0, 2)),
        (5, f"{random_text(52, 30)} {random_text(60, 15)}"),
        (6, random_text(60, 9)),
    ]
    df = input_df = with_clashing_columns(
        make_documents_df(spark, test_documents + edge_case_documents())
    )
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 5, 6], [3, 6]]
    ):
        df = materialize(stage(spark, df, side_tables))
        retained_rows = assert_columns_preserved(df, input_df)
        assert (
            sorted(
                doc_id
                for doc_id, text in retained_rows
                if (doc_id, text) in test_documents
            )
            == expected_ids
        )
    assert {text for _, text in edge_case_documents() if text} <= {
        text for _, text in retained_rows
    }
    pieces = corpus_pipeline.STAGES[-1][1](spark, df, side_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids(text)) + 1 for _, text in retained_rows
    )


def test_pipeline_handles_empty_input(spark, side_tables):
    make_documents_df(spark, []).write.parquet(f"{side_tables}/documents.parquet")
    assert corpus_pipeline.run(spark, side_tables).count() == 0

"""Tests for substring deduplication against a brute-force reference, and for the suffix index levels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kennelworks.llm import substring_dedup, suffix_index
from kennelworks.llm.substring_dedup import (
    deduplicate_substrings,
    deduplicate_substrings_in_batch,
)
from kennelworks.llm.suffix_index import SuffixIndex
from tests.comparing import assert_same_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.plans import explain_plan


def collect_as_tuples(df):
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(deduplicated))
        for doc_id, size, spans, deduplicated in df.collect()
    ]


def overlapping_documents(count):
    """Generate documents that mix random words with excerpts of a few shared passages, many about 100 bytes long."""
    rng = random.Random(count)
    passages = [random_text(seed, 60) for seed in range(50, 54)]

    def sample_excerpt():
        start = rng.randrange(100)
        return rng.choice(passages)[start : start + rng.choice([60, 85, 90, 95, 250])]

    return [
        (
            3 * i,
            random_text(i + 100, rng.randrange(20)).join(
                sample_excerpt() for _ in range(3)
            ),
        )
        for i in range(count)
    ]


def test_edge_cases_and_shared_passages_match_brute_force(spark):
    min_length_passage = "".join(f"{i:04}" for i in range(25))
    documents = [
        *overlapping_documents(60),
        *edge_case_documents(),
        (20_000, apply_random_edits(random_text(1, 60_000), 0, 500)),
        (500, f"<{min_length_passage}>"),
        (501, f"[{min_length_passage}]"),
        (502, f"({min_length_passage[:-1]})"),
        (503, min_length_passage[:50]),
        (504, min_length_passage[50:]),
    ]
    result_df = deduplicate_substrings(
        with_clashing_columns(make_documents_df(spark, documents))
    )
    assert_same_rows(collect_as_tuples(result_df), remove_repeated_spans(documents))


def test_frequent_prefixes_from_small_alphabet_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWD", 3)
    rng = random.Random(0)
    documents = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(80)
    ]
    result_df = deduplicate_substrings(
        make_documents_df(spark, documents), length=15, prefix=8, batches=2
    )
    assert_same_rows(collect_as_tuples(result_df), remove_repeated_spans(documents, 15))


def test_empty_input_produces_no_rows(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).count() == 0


def test_reopened_index_deduplicates_new_batch(spark, tmp_path):
    documents = overlapping_documents(80)
    index_dir = str(tmp_path / "an index")
    index, level_ranges = SuffixIndex(spark, index_dir, buckets=3), []
    for start in (0, 20, 40):
        index.add(
            make_documents_df(spark, documents[start : start + 20]).toDF("key", "text")
        )
        level_ranges.append([(level.first, level.last) for level in index.levels])
    assert level_ranges == [[(0, 0)], [(0, 0), (1, 1)], [(0, 1), (2, 2)]]
    assert len(list((tmp_path / "an index").iterdir())) == 2

    (
        tmp_path / "an index" / "batches-0-2-length-100-prefix-32-buckets-3-unfinished"
    ).mkdir()
    index, indexed_df = SuffixIndex(spark, index_dir), make_documents_df(
        spark, documents[:60]
    )
    result_df = deduplicate_substrings_in_batch(
        index, make_documents_df(spark, documents[60:]), indexed_df
    )
    assert_same_rows(
        collect_as_tuples(result_df), remove_repeated_spans(documents)[60:]
    )
    index.add(make_documents_df(spark, []).toDF("key", "text"))
    assert [
        (level.first, level.last) for level in SuffixIndex(spark, index_dir).levels
    ] == [(0, 3), (4, 4)]
    with pytest.raises(ValueError, match="above those of the earlier"):
        deduplicate_substrings_in_batch(
            index, make_documents_df(spark, documents[:1]), indexed_df
        )
    with pytest.raises(ValueError, match="has length 100"):
        SuffixIndex(spark, index_dir, length=50)


def test_level_scans_avoid_shuffle_and_duplicates_do_not_skew_buckets(
    spark, monkeypatch
):
    plans, original_store = [], suffix_index.store
    monkeypatch.setattr(
        suffix_index,
        "store",
        lambda df: plans.append(explain_plan(df)) or original_store(df),
    )
    index = SuffixIndex(spark, buckets=8)
    for doc_ids in (range(4000), range(4000, 4100)):
        index.add(
            make_documents_df(
                spark,
                [
                    (doc_id, random_text(1, 30).encode()[:100].decode())
                    for doc_id in doc_ids
                ],
            ).toDF("key", "text")
        )
    join_plans = [plan for plan in plans if "SortMergeJoin" in plan]
    assert len(join_plans) == 2 and not any("Exchange" in plan for plan in join_plans)
    bucket_sizes = [
        size
        for _, size in index.levels[0]
        .suffixes.groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert sum(bucket_sizes) == 4000 and max(bucket_sizes) < 700

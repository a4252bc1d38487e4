"""Tests for sharding with rendezvous hashing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kennelworks.llm.sharding import (
    assign_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    edge_case_documents,
    with_clashing_columns,
)

NUM_KEYS = 60_000


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(F.col("id"), {0: 1, 5: 2, 9: 3}))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {0: NUM_KEYS / 6, 5: NUM_KEYS / 3, 9: NUM_KEYS / 2}, rel=0.03
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    move_counts = dict(
        find_shard_moves(spark.range(NUM_KEYS), 9, 10, key="id")
        .groupBy("to_shard")
        .count()
        .collect()
    )
    assert move_counts == pytest.approx({9: NUM_KEYS / 10}, rel=0.05)


def test_records_move_only_from_removed_or_downweighted_shard(spark):
    for new_weights in ({0: 1, 2: 1}, {0: 1, 1: 0.5, 2: 1}):
        assert_same_rows(
            find_shard_moves(spark.range(3000), 3, new_weights, key="id")
            .select("from_shard")
            .distinct(),
            [(1,)],
        )


def test_slots_are_contiguous_and_assignment_depends_only_on_key(spark):
    documents = [*edge_case_documents(), *((i % 150, f"text {i}") for i in range(300))]
    input_df = with_clashing_columns(make_documents_df(spark, documents))
    assigned_df = assign_shards(input_df, 4)
    assert_same_rows(
        assert_columns_preserved(assigned_df.select("record.*"), input_df), documents
    )
    rows = assigned_df.select("shard", "slot", "record.doc_id").collect()
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {doc_id for doc_id, _ in documents}
    )
    for shard in range(4):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots and slots == list(range(len(slots)))
    assert_same_rows(
        assign_shards(make_documents_df(spark, documents[::-1], 1), 4).select(
            "shard", "slot", "record.doc_id"
        ),
        rows,
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        make_documents_df(spark, edge_case_documents()), str(tmp_path / "shards"), 2
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("record.*"),
        edge_case_documents(),
    )


def test_empty_input_produces_no_assignments(spark):
    assert assign_shards(make_documents_df(spark, []), 3).count() == 0


@pytest.mark.parametrize("shards", [0, {}, {0: 0.0}, {0: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError, match="at least one shard"):
        shard_for_key(F.col("doc_id"), shards)

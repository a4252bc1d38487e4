"""Test the general-purpose operators against plain Python and NumPy reference results."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kennelworks.functions.numbers import log_gamma, rounded_ratio
from kennelworks.operators import joins, ranking
from kennelworks.operators.components import connected_components, build_star_edges
from kennelworks.operators.distributions import histogram
from kennelworks.operators.fingerprints import deduplicate
from kennelworks.operators.frames import literal_table
from kennelworks.operators.sampling import sample_entities
from kennelworks.storage import materialize
from tests.brute_force import components
from tests.comparing import assert_same_rows
from tests.records import day


def test_rounded_ratio_rounds_half_up(spark):
    df = literal_table(
        spark, [(1005, 1000), (1, 8), (2, 3), (0, 5), (1, 0)], "a bigint, b bigint"
    )
    rounded_df = df.select(rounded_ratio(F.col("a"), F.col("b"), 2))
    assert [value for (value,) in rounded_df.collect()] == [1.01, 0.13, 0.67, 0.0, None]


def test_log_gamma(spark):
    points = [1e-6, 0.5, 3.0, 7.25, 1e3, 1e12]
    values = (
        literal_table(spark, [(x,) for x in points], "x double")
        .select(log_gamma(F.col("x")))
        .collect()
    )
    assert [value for (value,) in values] == pytest.approx(
        [math.lgamma(x) for x in points], rel=1e-9
    )


@pytest.mark.parametrize(
    "values", [[], [70, 70], [70, 75, 80, 169, 170], [-3, 0, 2, 7, 37]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=20)
    result_df = histogram(
        literal_table(spark, [(value,) for value in [*values, None]], "days bigint"),
        "days",
        20,
    )
    assert_same_rows(
        result_df,
        [
            (
                index,
                float(edges[index]),
                float(edges[index + 1]),
                round(edges[index]),
                int(counts[index]),
            )
            for index in range(20)
        ],
    )


@pytest.fixture(
    params=["broadcast", "shuffled", "hot keys broadcast", "hot keys salted"]
)
def join_strategy(request, monkeypatch):
    """Lower the size thresholds so that small tables exercise the join strategies used for large ones."""
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "BROADCAST_HASHES", 3)
    if request.param.startswith("hot keys"):
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    if request.param == "hot keys broadcast":
        monkeypatch.setattr(
            joins, "fits_broadcast", lambda lookup_df: lookup_df.count() <= 3
        )


@pytest.mark.usefixtures("join_strategy")
def test_all_join_strategies_return_same_rows(spark):
    key_counts = Counter(
        {"hot": 30, None: 20, "hot and unknown": 10, "warm": 6, "rare": 2, "unknown": 1}
    )
    rows = [(key, i) for i, key in enumerate(key_counts.elements())]
    lookup = {"hot": 1, None: 2, "warm": 3, "rare": 4, "unused": 5}
    df = literal_table(spark, rows, "id string, number int")
    lookup_df = materialize(literal_table(spark, lookup.items(), "id string, fact int"))
    expected = {
        "inner": [(*row, lookup[row[0]]) for row in rows if row[0] in lookup],
        "left": [(*row, lookup.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in lookup],
        "left_anti": [row for row in rows if row[0] not in lookup],
    }
    for how, expected_rows in expected.items():
        assert_same_rows(joins.lookup_join(df, lookup_df, ["id"], how), expected_rows)
    assert_same_rows(
        joins.prefilter_by_batch_keys(df, lookup_df, ["id"]), expected["left_semi"]
    )


def test_deduplicate_keeps_distinct_rows_with_same_concatenation(spark):
    distinct_rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = literal_table(spark, distinct_rows * 3, "a string, b string")
    assert_same_rows(deduplicate(df, ["a", "b"]), distinct_rows)
    assert_same_rows(deduplicate(df, ["a", "b"], reads=["b"]), distinct_rows)


@pytest.mark.parametrize("limit, covered", [(3, [2, 5, None]), (2, [2, 3, 5, None])])
def test_pushdown_filter_uses_in_list_or_range(spark, monkeypatch, limit, covered):
    monkeypatch.setattr(joins, "LISTED_VALUES", limit)
    batch_df, df = (
        literal_table(spark, zip(values), "a int")
        for values in ([2, 5, 5, None], [1, 2, 3, 5, 6, None])
    )
    assert_same_rows(
        df.filter(joins.build_pushdown_filter(batch_df, "a")), zip(covered)
    )


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    group_sizes = {"large": 300, None: 40, "small": 2}
    expected = [
        (label, -row_num, row_num)
        for label, size in group_sizes.items()
        for row_num in range(1, size + 1)
    ]
    shuffled_rows = random.Random(3).sample(
        [row[:2] for row in expected], len(expected)
    )
    df = literal_table(session, shuffled_rows, "label string, value int")
    assert_same_rows(
        ranking.add_row_numbers(df, [F.desc("value")], within=["label"]), expected
    )


def test_duplicate_events_are_sequenced_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_PIECE", 3)
    events = (
        [(day(1), "Stray")]
        + [(day(5), "Stray")] * 7
        + [(day(5), None)]
        + [(None, "Stray")] * 4
    )
    gaps = [None, 4] + [0] * 7 + [None] * 4
    df = literal_table(
        spark,
        [("A1", *event) for event in reversed(events)],
        "id string, day date, kind string",
    )
    assert_same_rows(
        ranking.sequence_events(df, ["id"], "day", "kind"),
        [
            ("A1", seq_num, *event, gap)
            for seq_num, (event, gap) in enumerate(zip(events, gaps), start=1)
        ],
    )


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(5)
    edges = {(node + 1, node) for node in range(120)} | {
        tuple(rng.sample(range(200, 500), 2)) for _ in range(140)
    }
    result = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    ).collect()
    groups = [
        {row.item for row in result if row.component == label}
        for label in {row.component for row in result}
    ]
    assert sorted(map(sorted, groups)) == sorted(map(sorted, components(edges)))
    assert len(result) == sum(map(len, groups))


def test_shared_key_produces_star_edges_instead_of_all_pairs(spark):
    nodes_df = spark.range(1000).selectExpr("id", "'same' AS key")
    assert_same_rows(
        build_star_edges(nodes_df, "id", ["key"]),
        [(node, 0) for node in range(1, 1000)],
    )


def test_sample_includes_forced_entities_and_ignores_row_order(spark):
    df = spark.range(300).selectExpr(
        "string(id div 3) AS id", "id IN (0, 4, 8, 12, 16) AS rare"
    )
    sample = sample_entities(df, "id", F.col("rare"), size=20, seed=42).collect()
    assert len(sample) == 20 and {row.id for row in sample if row.forced} == {
        "0",
        "1",
        "2",
        "4",
        "5",
    }
    assert_same_rows(
        sample_entities(df.repartition(5), "id", F.col("rare"), size=20, seed=42),
        sample,
    )
    assert set(
        sample_entities(df, "id", F.col("rare"), size=20, seed=43).collect()
    ) != set(sample)
    assert sample_entities(df, "id", F.col("rare"), size=2, seed=42).count() == 5

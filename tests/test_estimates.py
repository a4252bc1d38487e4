"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from kennelworks.datasets import DATASETS
from kennelworks.plans.estimates import sketches
from tests.comparing import assert_same_rows, statement_rows
from tests.records import read_rows


def approx_cardinality(distinct_count: int):
    return pytest.approx(distinct_count, rel=0.05, abs=2)


def test_percentiles_are_within_rank_error_bounds(spark, any_tables):
    stays = statement_rows(any_tables, "animal_stays", "animal_type, length_of_stay")
    lengths = {
        segment: [days for species, days in stays if segment in ("all", species)]
        for segment in ("all", "Dog", "Cat")
    }
    estimates = sketches.approx_stay_percentiles(spark, any_tables).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [
            (segment, percentile, len(days))
            for segment, days in lengths.items()
            if days
            for percentile in (50, 95, 99)
        ],
    )
    for segment, percentile, stay_count, estimate in estimates:
        assert estimate in lengths[segment]
        assert (
            sum(days < estimate for days in lengths[segment])
            <= (percentile / 100 + 0.002) * stay_count + 1
        )
        assert (
            sum(days <= estimate for days in lengths[segment])
            >= (percentile / 100 - 0.002) * stay_count - 1
        )


def test_column_cardinalities(spark, any_tables):
    expected = {}
    for dataset in DATASETS:
        rows = read_rows(any_tables, dataset.raw_table)
        for column in dataset.raw_columns:
            values = [row[column] for row in rows if row[column] is not None]
            expected[dataset.name, column] = (
                len(values),
                approx_cardinality(len(set(values))),
            )
    assert {
        row[:2]: row[2:]
        for row in sketches.approx_column_cardinality(spark, any_tables).collect()
    } == expected


def test_distinct_animal_counts_roll_up_from_stored_monthly_sketches(
    spark, warehouse, any_tables
):
    ids_by_period = defaultdict(list)
    for animal_id, intake_date in statement_rows(
        any_tables, "silver_intakes", "animal_id, intake_date"
    ):
        if animal_id is not None and intake_date is not None:
            for period in (
                ("month", intake_date.replace(day=1)),
                ("year", intake_date.replace(month=1, day=1)),
                ("all", None),
            ):
                ids_by_period[period].append(animal_id)
    expected = {
        period: (len(ids), approx_cardinality(len(set(ids))))
        for period, ids in ids_by_period.items()
    }
    estimates_df = sketches.approx_distinct_animals(spark, any_tables, warehouse)
    for df in (
        estimates_df,
        sketches.estimate_animals_per_period(
            warehouse.read(sketches.MONTHLY_ANIMALS_TABLE)
        ),
    ):
        assert {row[:2]: row[2:] for row in df.collect()} == expected


def assert_frequent_values(spark, tables_dir):
    rows = read_rows(tables_dir, "raw_intakes")
    estimates = sketches.approx_frequent_values(spark, tables_dir).collect()
    for column in sketches.HIGH_CARDINALITY_COLUMNS:
        counts = Counter(row[column] for row in rows if row[column] is not None)
        estimates_by_value, non_null = {
            row.value: row for row in estimates if row.column_name == column
        }, counts.total()
        assert {
            value for value, count in counts.items() if count >= 0.005 * non_null
        } <= set(estimates_by_value)
        for value, row in estimates_by_value.items():
            assert counts[value] >= 0.0025 * non_null and row.non_null == non_null
            assert abs(row.approx_count - counts[value]) <= max(1, 0.0025 * non_null)


def test_frequent_values(spark, any_tables):
    assert_frequent_values(spark, any_tables)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, large_tables):
    assert_frequent_values(spark, large_tables)

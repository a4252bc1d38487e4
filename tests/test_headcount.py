"""Tests for the headcount estimate against synthetic shelter data with a known census."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from kennelworks.plans.capacity.headcount import monthly_headcount
from tests.comparing import assert_same_rows, statement_rows
from tests.records import day, intake, outcome, write_tables


def last_day_of_month(month: date) -> date:
    return (
        date(month.year, 12, 31)
        if month.month == 12
        else month.replace(month=month.month + 1) - timedelta(1)
    )


def test_estimate_is_within_five_percent_despite_missing_records(spark, tmp_path):
    rng = random.Random(0)
    recorded_days = range(1, 1097)
    stays = [
        (start, start + int(rng.expovariate(1 / 25)))
        for start in range(-300, 1097)
        for _ in range(12)
    ]

    def sample_records(factory, day_index):
        return [
            factory(f"A{i}", stay[day_index])
            for i, stay in enumerate(stays)
            if stay[day_index] in recorded_days and rng.random() > 0.03
        ]

    write_tables(
        tmp_path,
        raw_intakes=sample_records(intake, 0),
        raw_outcomes=sample_records(outcome, 1),
    )
    monthly_rows = monthly_headcount(spark, tmp_path).collect()
    assert len(monthly_rows) == 36
    for row in monthly_rows:
        census = sum(
            day(start) <= last_day_of_month(row.month) < day(end)
            for start, end in stays
        )
        assert (
            row.headcount == pytest.approx(census, rel=0.05)
            and row.probably_lost > census
        )


def test_includes_months_without_events(spark, tmp_path):
    write_tables(
        tmp_path, raw_intakes=[intake("A1", 31)], raw_outcomes=[outcome("A1", 90)]
    )
    assert_same_rows(
        monthly_headcount(spark, tmp_path),
        [
            (day(1), 1, 0.0, 0.0, 0.0, 1),
            (day(32), 1, 0.0, 0.0, 0.0, 1),
            (day(60), 0, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_completed_stay_counts_are_exact_and_estimates_are_non_negative(
    spark, any_tables
):
    stays = statement_rows(any_tables, "animal_stays", "intake_date, outcome_date")
    for row in monthly_headcount(spark, any_tables).collect():
        month_end = last_day_of_month(row.month)
        assert (
            row.in_completed_stays
            == sum(start <= month_end < end for start, end in stays)
            and min(row[1:]) >= 0
        )

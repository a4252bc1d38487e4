"""Test intake-outcome pairing against hand-computed cases and a brute-force reference implementation."""

from __future__ import annotations

import random
from collections.abc import Collection
from datetime import datetime

from kennelworks.datasets import INTAKES, OUTCOMES
from kennelworks.operators.cleaning import clean
from kennelworks.operators.pairing import STAY_ATTRIBUTES, pair_stays
from kennelworks.plans.models.tables import animal_stays
from kennelworks.plans.stays.visitors import stays_by_clock_time
from tests.comparing import assert_same_rows
from tests.records import day, intake, outcome, make_raw_df, write_tables


def build_stays(spark, intakes, outcomes, attributes=STAY_ATTRIBUTES):
    clean_dfs = (
        clean(make_raw_df(spark, ds, rows), ds)
        for ds, rows in ((INTAKES, intakes), (OUTCOMES, outcomes))
    )
    return pair_stays(*clean_dfs, attributes)


def mutually_nearest(starts: Collection, ends: Collection) -> set[tuple]:
    pairs = {(start, end) for start in starts for end in ends if start <= end}
    return {
        (start, end)
        for start, end in pairs
        if end == min(e for s, e in pairs if s == start)
        and start == max(s for s, e in pairs if e == end)
    }


def test_pairing_matches_hand_computed_cases(spark):
    cases = {
        "plain": ([1], [3], [(1, 3)]),
        "the later intake wins": ([1, 2], [3], [(2, 3)]),
        "the loser is not paired again": ([1, 2], [3, 5], [(2, 3)]),
        "an extra outcome": ([1], [3, 5], [(1, 3)]),
        "left before it came": ([5], [3], []),
        "in and out on one day": ([4, 4], [4], [(4, 4)]),
        "a day's intake takes its outcome": ([1, 4], [4, 6], [(4, 4)]),
        "undated events": ([None, 1], [2, None], [(1, 2)]),
        None: ([1], [2], []),
    }
    stays_df = build_stays(
        spark,
        [
            intake(animal_id, start)
            for animal_id, (starts, _, _) in cases.items()
            for start in starts
        ],
        [
            outcome(animal_id, end)
            for animal_id, (_, ends, _) in cases.items()
            for end in ends
        ],
    )
    assert_same_rows(
        stays_df.select("animal_id", "intake_date", "outcome_date", "length_of_stay"),
        [
            (animal_id, day(s), day(e), e - s)
            for animal_id, (*_, pairs) in cases.items()
            for s, e in pairs
        ],
    )


def test_random_histories_match_brute_force(spark):
    rng = random.Random(7)
    histories = {
        f"A{n}": [rng.choices(range(1, 12), k=rng.randrange(7)) for _ in range(2)]
        for n in range(400)
    }
    stays_df = build_stays(
        spark,
        [
            intake(animal_id, start)
            for animal_id, (starts, _) in histories.items()
            for start in starts
        ],
        [
            outcome(animal_id, end)
            for animal_id, (_, ends) in histories.items()
            for end in ends
        ],
    )
    assert_same_rows(
        stays_df.select("animal_id", "intake_date", "outcome_date"),
        [
            (animal_id, day(s), day(e))
            for animal_id, days in histories.items()
            for s, e in mutually_nearest(*days)
        ],
    )


def test_same_day_ties_resolve_to_smallest_row_with_nulls_last(spark):
    intakes = [
        intake(animal_type=None, breed="Akita"),
        intake(animal_type="Cat", breed=None, color="Black"),
        intake(animal_type="Cat", breed="Manx", intake_type="Stray", color="Blue"),
        intake(
            animal_type="Cat", breed="Manx", intake_type="Public Assist", color="White"
        ),
    ]
    outcomes = [
        outcome(outcome_type=None, outcome_subtype="A"),
        outcome(),
        outcome(outcome_subtype="Z"),
    ]
    stays_df = build_stays(spark, intakes, outcomes, [*STAY_ATTRIBUTES, "color"])
    result_df = stays_df.select(
        "animal_type", "breed_standardized", "color", "outcome_type", "outcome_subtype"
    )
    assert_same_rows(result_df, [("Cat", "Manx", "White", "Adoption", "Z")])


def test_timestamp_pairing_matches_brute_force_around_midnight(spark, tmp_path):
    rng = random.Random(11)

    def make_timestamps(fractions: list[str]) -> list[str]:
        times = rng.choices(
            ["00:00:00", "00:00:01", "02:30:00", "12:00:00", "23:59:59"],
            k=rng.randrange(9),
        )
        return [
            f"{day(rng.randrange(71, 75))}T{time}{rng.choice(fractions)}"
            for time in times
        ]

    histories = {
        f"A{n}": (
            make_timestamps([".000", ".000001", ".5", ".999999"]),
            make_timestamps([""]),
        )
        for n in range(400)
    }
    write_tables(
        tmp_path,
        raw_intakes=[
            intake(animal_id, datetime=ts)
            for animal_id, (starts, _) in histories.items()
            for ts in starts
        ],
        raw_outcomes=[
            outcome(animal_id, datetime=ts)
            for animal_id, (_, ends) in histories.items()
            for ts in ends
        ],
    )
    assert_same_rows(
        stays_by_clock_time(spark, tmp_path),
        [
            (animal_id, start, end, "Adoption", (end - start).total_seconds() / 3600)
            for animal_id, history in histories.items()
            for start, end in mutually_nearest(
                *([datetime.fromisoformat(ts) for ts in events] for events in history)
            )
        ],
    )


def test_stays_are_published_as_view_and_table(spark, warehouse, tmp_path):
    df = animal_stays(
        spark,
        write_tables(tmp_path, raw_intakes=[intake()], raw_outcomes=[outcome(on=3)]),
        warehouse,
    )
    assert_same_rows(
        spark.sql("SELECT animal_id, length_of_stay FROM animal_stays"), [("A1", 2)]
    )
    assert_same_rows(warehouse.read("animal_stays"), df)

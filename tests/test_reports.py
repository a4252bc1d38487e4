"""Test reports against hand-calculated results, using small inputs that cover each rule's boundary values."""

from __future__ import annotations

import math
from datetime import date

import pytest

from kennelworks.catalog import jobs
from tests.comparing import assert_same_rows
from tests.records import day, intake, outcome, write_tables

JAN, FEB, MAR, MAY = (date(2022, month, 1) for month in (1, 2, 3, 5))


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given raw records."""

    def run_job(job_name, intakes=(), outcomes=(), **tables):
        return jobs()[job_name](
            spark,
            write_tables(
                tmp_path, raw_intakes=intakes, raw_outcomes=outcomes, **tables
            ),
        )

    return run_job


def stays(*specs):
    """Build intakes and outcomes for stays starting on day 1 from (days, outcome type, intake overrides) tuples."""
    return (
        [intake(f"A{i}", 1, **overrides) for i, (_, _, overrides) in enumerate(specs)],
        [
            outcome(f"A{i}", 1 + days, outcome_type=outcome_type)
            for i, (days, outcome_type, _) in enumerate(specs)
        ],
    )


def test_december_uplift_requires_all_three_months_and_counts_only_adoptions(report):
    # Days 305-334 are November 2022, 335-365 December and 366-396 January. The next winter has no January data.
    adoption_days = [
        304,
        305,
        334,
        335,
        336,
        337,
        338,
        339,
        365,
        366,
        396,
        397,
        670,
        700,
    ]
    others = [
        outcome("B1", 340, outcome_type="Rto-Adopt"),
        outcome("B2", 341, outcome_type=None),
    ]
    outcomes = [
        *(outcome(f"A{d}", d) for d in adoption_days),
        *others,
        outcome("B3", 370, outcome_type="Transfer"),
    ]
    assert_same_rows(
        report("december_adoption_uplift", outcomes=outcomes),
        [(2022, 2, 6, 2, 200.0, 6 / 8, 4 / 5)],
    )


def test_colors_under_ten_stays_are_omitted_but_count_toward_breed_rate(report):
    black, tan = {"color": "Black"}, {"color": "Tan"}
    records = stays(
        *[(1, "Adoption", black)] * 4,
        *[(1, "Transfer", black)] * 6,
        *[(1, "Adoption", tan)] * 9,
    )
    assert_same_rows(
        report("adoption_by_breed_and_color", *records),
        [("Dog", "Pug", "Black", 10, 4, 0.4, 13 / 19)],
    )


def test_adoption_curve_keeps_censored_animals_at_risk_through_last_day(report):
    intakes, outcomes = stays(
        (2, "Adoption", {}), (2, "Transfer", {}), (1, "Died", {}), (5, "Adoption", {})
    )
    open_intakes = [
        intake("five days", 1),
        intake("four days", 2),
        intake("bird", 1, animal_type="Bird"),
    ]
    assert_same_rows(
        report("time_to_adoption_curve", intakes + open_intakes, outcomes),
        [
            ("Dog", 2, 5, 1, 0.8),
            ("Dog", 5, 2, 1, 0.4),
        ],
    )


def test_breed_slash_rule_precedes_aliases_and_color_exception_is_case_sensitive(
    report,
):
    breeds = [
        "Black/Tan Hound",
        "black/tan Hound",
        "Queensland Heeler/Pug",
        "QUEENSLAND HEELER mix",
        None,
    ]
    assert_same_rows(
        report(
            "breed_standardization",
            [intake(breed=name) for name in breeds],
            [outcome(breed=None)],
        ),
        [
            (breeds[0], 1, "Black-Tan Hound", "Black-Tan Hound"),
            (breeds[1], 1, breeds[1], "black Mix"),
            (breeds[2], 1, breeds[2], "Queensland Heeler Mix"),
            (breeds[3], 1, breeds[3], "Australian Cattle Dog Mix"),
            (None, 2, None, None),
        ],
    )


def test_breed_mapping_selects_lowest_priority_then_lowest_rule_id(report):
    columns = ("rule_id", "priority", "animal_type", "needles", "canonical")
    rules = [
        (1, 9, None, ["pug"], "Late"),
        (3, 5, "Dog", ["PU", "g"], "Tied"),
        (2, 5, "Dog", ["pug"], "Winner"),
    ]
    intakes = [intake(), intake(), intake(animal_type="Cat"), intake(breed="Puli")]
    assert_same_rows(
        report(
            "breed_rule_mapping",
            intakes,
            breed_rules=[dict(zip(columns, rule)) for rule in rules],
        ),
        [
            ("Dog", "Pug", 2, 2, "Winner"),
            ("Cat", "Pug", 1, 1, "Late"),
            ("Dog", "Puli", 1, None, "Puli"),
        ],
    )


def test_rule_merging_two_breeds_replaces_segment(report):
    rule = {"rule_id": 1, "priority": 1, "needles": ["pu"], "canonical": "Small"}
    records = stays(
        *[(2, "Adoption", {"breed": "Pug"})] * 10,
        *[(1, "Transfer", {"breed": "Puli"})] * 6,
    )
    assert_same_rows(
        report("breed_rule_trial", *records, breed_rules=[rule]),
        [
            ("Dog", "Pug", "deleted", 10, None, 10, None, 1.0, None, 2.0, None),
            ("Dog", "Small", "inserted", None, 16, None, 10, None, 0.625, None, 2.0),
        ],
    )


def test_capacity_fills_missing_months_per_type_and_uses_calendar_lookbacks(report):
    intakes = [
        intake("A1", 31),
        intake("A2", 1),
        intake("A3", 60),
        intake("A4", 366),
        intake("A5", None),
    ]
    capacity_df = report(
        "capacity_by_animal_type", intakes, [outcome(on=32, animal_type=None)]
    )
    assert capacity_df.count() == 26
    assert_same_rows(
        capacity_df.filter(
            "month(month) <= 3 AND (animal_type = 'Dog' OR outcomes > 0)"
        ),
        [
            ("Dog", JAN, 2, 0, 2, 2, None, None),
            ("Dog", FEB, 0, 0, 0, 2, None, None),
            ("Dog", MAR, 1, 0, 1, 3, 1.0, None),
            ("Dog", date(2023, 1, 1), 1, 0, 1, 4, 1 / 3, 2),
            (None, FEB, 0, 1, -1, -1, None, None),
        ],
    )


def test_detects_gaps_between_active_months_per_breed(report):
    intakes = [
        intake(on=31),
        intake(on=152),
        intake(on=1, breed=None),
        intake(on=60, breed=None),
    ]
    assert_same_rows(
        report("segment_month_gaps", intakes, [outcome(on=32)]),
        [
            ("Dog", "Pug", MAR, MAY, 3),
            ("Dog", None, FEB, FEB, 1),
        ],
    )


def test_hourly_workload_treats_midnight_as_unknown_and_deduplicates(report):
    # Day 2 is a Sunday and day 3 a Monday.
    times = [
        "00:00:00.000",
        "00:00:00.001",
        "00:59:59.999",
        "01:00:00.000",
        "01:00:00.0",
    ]
    assert_same_rows(
        report(
            "hourly_workload",
            [intake(on=3, at=t) for t in times],
            [outcome(on=2, at="23:59:59")],
        ),
        [
            (1, None, 1, 0),
            (1, 0, 2, 0),
            (1, 1, 1, 0),
            (7, 23, 0, 1),
        ],
    )


def test_filter_options_include_only_long_stays(report):
    records = stays(
        (70, "Transfer", {}),
        (71, None, {"animal_type": "Cat"}),
        (69, "Died", {"animal_type": "Bird"}),
    )
    assert_same_rows(
        report("long_stay_filter_options", *records),
        [
            ("animal_type", "Cat", 1),
            ("animal_type", "Dog", 2),
            ("outcome_type", "Transfer", 1),
        ],
    )


def test_histogram_bins_include_lower_bound_and_last_bin_includes_upper_bound(report):
    bins_df = report(
        "long_stay_histogram",
        *stays(*((days, "Adoption", {}) for days in (69, 70, 71, 72, 73, 100))),
    )
    assert bins_df.count() == 20
    assert_same_rows(
        bins_df.filter("animals > 0"),
        [
            (0, 70.0, 71.5, 70, 2),
            (1, 71.5, 73.0, 72, 1),
            (2, 73.0, 74.5, 73, 1),
            (19, 98.5, 100.0, 98, 1),
        ],
    )


def test_sample_bias_includes_values_missing_from_sample(report):
    # Animals with a null breed are never sampled.
    bias_df = report(
        "fixture_sample_bias",
        [intake("A1"), *[intake("A2", animal_type="Cat", breed=None)] * 3],
    )
    assert_same_rows(
        bias_df.filter("column_name IN ('animal_type', 'breed')"),
        [
            ("animal_type", "Dog", 1, 1, 0.25, 1.0),
            ("animal_type", "Cat", 3, 0, 0.75, 0.0),
            ("breed", "Pug", 1, 1, 1.0, 1.0),
        ],
    )


def test_flow_shares_are_computed_per_intake_group(report):
    records = stays(
        (1, "Adoption", {}),
        (4, "Adoption", {}),
        (7, None, {}),
        (9, "Died", {"intake_condition": "Sick"}),
        (1, "Died", {"animal_type": "Bird"}),
    )
    assert_same_rows(
        report("intake_outcome_flows", *records),
        [
            ("Dog", "Stray", None, "Adoption", 2, 2.5, 2 / 3),
            ("Dog", "Stray", None, None, 1, 7.0, 1 / 3),
            ("Dog", "Stray", "Sick", "Died", 1, 9.0, 1.0),
        ],
    )


def test_column_profile_counts_empty_strings_and_breaks_ties_by_code_point(report):
    profile_df = report(
        "raw_column_profile",
        [intake(name=name) for name in ("rex", "rex", "Tom", "Tom", "", None)],
    )
    assert_same_rows(
        profile_df.filter("column_name = 'name'"),
        [
            ("intakes", "name", 5, 1, 3, "Tom", 2),
            ("outcomes", "name", 0, 0, 0, None, None),
        ],
    )


def test_values_rank_by_count_then_code_point(report):
    counts_df = report(
        "raw_value_counts",
        [intake(breed=name) for name in ("pug", "pug", "akita", "Pug ", None)],
    )
    assert_same_rows(
        counts_df.filter("column_name = 'breed'").drop("dataset", "column_name"),
        [
            ("pug", 2, 1),
            ("Pug ", 1, 2),
            ("akita", 1, 3),
        ],
    )


def test_breed_patterns_ignore_case_but_respect_whitespace_and_anchors(report):
    variants_df = report(
        "breed_pattern_variants",
        [intake(breed=name) for name in ("LAB Mix", "Black Lab Mix", "Husky/husky")],
    )
    assert variants_df.count() == 18
    assert_same_rows(
        variants_df.filter("row_count > 0"),
        [("^lab ", "LAB Mix", 1), ("husky", "Husky/husky", 1)],
    )


def test_age_profile_includes_top_thirty_values_and_all_containing_days(report):
    ages = [f"{years} years" for years in range(10, 41)] + ["9 DAYS"]
    profile_df = report(
        "age_text_profile", [intake(age_upon_intake=age) for age in ages]
    )
    assert_same_rows(
        profile_df.filter("position >= 30"),
        [
            ("intakes", "39 years", 1, 30, False),
            ("intakes", "9 DAYS", 1, 32, True),
        ],
    )


def test_two_null_datetimes_count_as_mismatch(report):
    pairs = [("a", "a"), ("a", "a "), ("a", None), (None, None)]
    intakes = [intake(datetime=first, datetime2=second) for first, second in pairs]
    assert_same_rows(report("datetime_column_agreement", intakes), [(4, 3, False)])


def test_null_breed_does_not_suppress_unmatched_breeds(report):
    intakes = [intake(breed=name) for name in ("Pug", "pug", "pug")]
    outcomes = [outcome(), outcome(breed=None)]
    assert_same_rows(
        report("one_sided_breeds", intakes, outcomes), [("pug", "intakes", 2)]
    )


def test_validation_counts_silver_rows_and_dogs_and_cats_without_age_group(report):
    intakes = [
        intake(),
        intake(at="11:00:00.000"),
        intake("A2", age_upon_intake="5"),
        intake(None, animal_type="Bird"),
    ]
    metrics = dict(
        report("silver_validation_report", intakes)
        .filter("model = 'silver_intakes'")
        .drop("model")
        .collect()
    )
    expected = {
        "rows": 3,
        "duplicate_rows": 0,
        "dog_cat_without_age_group": 1,
        "non_null:animal_id": 2,
    }
    assert len(metrics) == 18 and expected.items() <= metrics.items()


def test_age_parsing_returns_status_and_days(report):
    expected_by_age = {
        "12 months": ("parsed", 360),
        "-1 YEARS": ("parsed", -365),
        "+999999 day old": ("parsed", 999_999),
        "1000000 days": ("unreadable", None),
        "2  weeks": ("no_unit", None),
        None: ("no_unit", None),
    }
    parsed_df = report(
        "age_text_to_days", [intake(age_upon_intake=age) for age in expected_by_age]
    )
    assert_same_rows(
        parsed_df, [(age, 1, *expected) for age, expected in expected_by_age.items()]
    )


def test_age_group_lower_bounds_are_inclusive(report):
    age_groups = {
        "364 days": "Puppy",
        "1 year": "Young",
        "1094 days": "Young",
        "3 years": "Adult",
        "8 years": "Senior",
    }
    crosstab_df = report(
        "age_group_crosstab",
        [intake(age_upon_intake=age) for age in [*age_groups, None]],
    )
    assert_same_rows(
        crosstab_df,
        [
            ("silver_intakes", age, age_group, 1)
            for age, age_group in age_groups.items()
        ],
    )


def test_derives_separate_age_group_from_birth_date(report):
    outcomes = [
        outcome(on=400, date_of_birth=f"{day(400 - age)}T00:00:00")
        for age in (-1, 0, 364, 365, 1094)
    ]
    assert_same_rows(
        report("age_versus_birth_date", outcomes=outcomes),
        [
            ("Dog", "Young", "Unborn", 1, 731.0),
            ("Dog", "Young", "Puppy", 2, 548.0),
            ("Dog", "Young", "Young", 2, 364.5),
        ],
    )


def test_null_event_date_fails_two_gold_checks(report):
    checks_df = report("gold_checks", [intake(on=31), intake(on=32), intake(on=None)])
    assert checks_df.count() == 12
    assert_same_rows(
        checks_df.filter("NOT passed").select("test_name", "failures"),
        [
            ("month_not_null", 1),
            ("no_month_gaps", 1),
        ],
    )


def test_row_is_listed_once_per_failed_check(report):
    intakes = [
        intake(None, age_upon_intake="-1 days"),
        intake("A2", age_upon_intake="0 days", intake_type=None),
    ]
    assert_same_rows(
        report(
            "check_failing_rows",
            intakes * 2,
            [outcome(on=None, outcome_type="adoption")],
        ),
        [
            ("silver_intakes", "animal_id_not_null", None, JAN, None),
            ("silver_intakes", "age_in_days_min", None, JAN, "-1 days"),
            ("silver_outcomes", "type_accepted", "A1", None, "adoption"),
        ],
    )


def test_same_day_ambiguity_requires_distinct_records_in_same_dataset(report):
    intakes = [intake(on=d, name=name) for d in (1, 2) for name in ("Rex", "Roy")] + [
        intake("A2", 5)
    ] * 2
    assert_same_rows(
        report("same_day_ambiguities", intakes, [outcome(on=3), outcome("A2", 5)]),
        [
            ("A1", day(1), 2, 0, False),
            ("A1", day(2), 2, 0, True),
        ],
    )


def test_stay_summary_uses_interpolated_quartiles_and_sample_stddev(report):
    assert_same_rows(
        report(
            "stay_length_summary", *stays(*((days, None, {}) for days in (0, 1, 3, 8)))
        ),
        [
            ("all", 4, 3.0, math.sqrt(38 / 3), 0, 0.75, 2.0, 4.25, 8),
            ("negative", 0, *[None] * 7),
        ],
    )


def test_rollup_distinguishes_null_group_from_subtotal(report):
    totals = (2, 1, 0.5, 69.5, 69.95)
    assert_same_rows(
        report("long_stay_rollup", *stays((69, None, {}), (70, None, {"breed": None}))),
        [
            ("all", None, None, None, *totals),
            ("type", "Dog", None, None, *totals),
            ("type_age", "Dog", "Young", None, *totals),
            ("type_breed", "Dog", None, "Pug", 1, 0, 0.0, 69.0, 69.0),
            ("type_breed", "Dog", None, None, 1, 1, 1.0, 70.0, 70.0),
        ],
    )


def test_cohort_day_thresholds_are_inclusive(report):
    outcome_types = [
        "Adoption",
        "Transfer",
        "Return to Owner",
        "Euthanasia",
        "Rto-Adopt",
        None,
    ]
    intakes, outcomes = stays(
        *(
            (days, type_, {})
            for days, type_ in zip((7, 8, 30, 31, 70, 71), outcome_types)
        )
    )
    assert_same_rows(
        report(
            "intake_cohort_outcomes",
            [*intakes, intake("B1", 31), intake("B2", 32)],
            outcomes,
        ),
        [
            (JAN, 7, 6, 1, 3, 5, 1, 1, 1, 1, 2),
            (FEB, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_events_are_numbered_by_date_and_type_with_nulls_last(report):
    intakes = [
        intake(on=None),
        intake(on=4, intake_type=None),
        intake(on=4),
        intake(on=1),
        intake(None),
    ]
    assert_same_rows(
        report("event_sequence", intakes).drop("dataset", "animal_id"),
        [
            (1, day(1), "Stray", None),
            (2, day(4), "Stray", 3),
            (3, day(4), None, 0),
            (4, None, "Stray", None),
        ],
    )

"""Tests for the cleaning rules against known expected results. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from kennelworks.datasets import INTAKES, OUTCOMES
from kennelworks.functions.ages import age_status
from kennelworks.operators.cleaning import clean, get_rejected_rows
from kennelworks.plans.models.tables import silver_intakes
from tests.comparing import assert_same_rows
from tests.records import day, intake, outcome, make_raw_df, write_tables


def test_standardizes_breed_names(spark):
    expected = [
        ("Pug/Chihuahua/Boxer", "Pug/Chihuahua/Boxer", "Pug Mix"),
        ("/Pug", "/Pug", " Mix"),
        (
            "American Pit Bull Terrier/Boxer",
            "American Pit Bull Terrier/Boxer",
            "American Pit Bull Terrier Mix",
        ),
        (
            "Mixed American Pit Bull Terrier",
            "Mixed American Pit Bull Terrier",
            "Pit Bull Mix",
        ),
        ("AMERICAN PIT BULL TERRIER", "AMERICAN PIT BULL TERRIER", "Pit Bull"),
        ("Queensland Heeler Mix", "Queensland Heeler Mix", "Australian Cattle Dog Mix"),
        ("Queensland Heeler", "Queensland Heeler", "Australian Cattle Dog"),
        ("Oriental Sh Mix", "Oriental Sh Mix", "Oriental Shorthair Mix"),
        ("Oriental Sh", "Oriental Sh", "Oriental Sh"),
        ("Black/Tan Hound", "Black-Tan Hound", "Black-Tan Hound"),
        ("Black/Tan Hound/Beagle", "Black-Tan Hound/Beagle", "Black-Tan Hound Mix"),
        ("black/tan hound", "black/tan hound", "black Mix"),
        (" pug ", " pug ", " pug "),
        (None, None, None),
    ]
    cleaned_df = clean(
        make_raw_df(
            spark,
            INTAKES,
            (intake(breed=row[0], animal_type="Other") for row in expected),
        ),
        INTAKES,
    )
    assert_same_rows(
        cleaned_df.select("breed", "breed_cleaned", "breed_standardized"), expected
    )


def test_parses_ages_into_days_and_age_groups(spark):
    expected = [
        ("Dog", "12 months", 360, "Puppy"),
        ("Dog", "1 year", 365, "Young"),
        ("Cat", "3 WEEKS", 21, "Kitten"),
        ("Cat", "1094 days", 1094, "Young"),
        ("Cat", "+3 years old", 1095, "Adult"),
        ("Dog", "2919 days", 2919, "Adult"),
        ("Dog", "8 years", 2920, "Senior"),
        ("Dog", "999999 years", 364_999_635, "Senior"),
        ("Dog", "-1 years", -365, "Puppy"),
        ("Bird", "1 year", 365, None),
        ("dog", "1 year", 365, None),
        (None, "1 year", 365, None),
        ("Dog", "1  year", None, None),
        ("Dog", "5", None, None),
        ("Dog", None, None, None),
    ]
    raw_df = make_raw_df(
        spark,
        INTAKES,
        (
            intake(animal_type=species, age_upon_intake=age)
            for species, age, _, _ in expected
        ),
    )
    assert_same_rows(
        clean(raw_df, INTAKES).select(
            "animal_type", "age_upon_intake", "age_in_days", "age_group"
        ),
        expected,
    )


def test_age_is_unreadable_only_for_known_unit_with_invalid_number(spark):
    ages_by_status = {
        "parsed": ["0 days", "-2 Months", "007 week "],
        "unreadable": [
            "two years",
            "2.5 years",
            " years",
            "1000000 days",
            "٣ days",
            "+ days",
        ],
        "no_unit": [
            None,
            "",
            "years",
            "2 yearss",
            "2 years\n",
            "2\tdays",
            " 2 years",
            "4 decades",
        ],
    }
    expected = [
        (age, status) for status, ages in ages_by_status.items() for age in ages
    ]
    raw_df = make_raw_df(
        spark, INTAKES, (intake(age_upon_intake=age) for age, _ in expected)
    )
    assert_same_rows(
        raw_df.select("age_upon_intake", age_status(F.col("age_upon_intake"))), expected
    )


def test_timestamps_must_be_valid_and_match_dataset_format(spark):
    valid = {
        "0001-01-01T00:00:00.0": date(1, 1, 1),
        "1582-10-10T12:00:00.000": date(1582, 10, 10),
        "2020-02-29T23:59:59.999999": date(2020, 2, 29),
        "2022-03-13T02:30:00.000": date(2022, 3, 13),
        "9999-12-31T23:59:59.000": date(9999, 12, 31),
        None: None,
    }
    invalid = [
        "",
        "2022-02-01T10:00:00",
        "2022-02-01T10:00:00.",
        "2022-02-01T10:00:00.1234567",
        "2022-02-01T10:00:00.000Z",
        "2022-02-01T10:00:00.000\n",
        "2022-02-01 10:00:00.000",
        "2021-02-29T10:00:00.000",
        "2022-02-01T24:00:00.000",
        "2022-02-01T10:00:60.000",
        "0000-01-01T00:00:00.000",
        "2022-2-01T10:00:00.000",
    ]
    raw_df = make_raw_df(
        spark,
        INTAKES,
        (intake(datetime=text, name=text) for text in [*valid, *invalid]),
    )
    assert_same_rows(
        clean(raw_df, INTAKES).select("name", "intake_date"), valid.items()
    )
    assert_same_rows(
        get_rejected_rows(raw_df, INTAKES).select("reason", "bad_value"),
        [("datetime", text) for text in invalid],
    )


def test_rejected_outcome_reports_first_invalid_field(spark):
    raw_df = make_raw_df(
        spark,
        OUTCOMES,
        [
            outcome(
                "A1",
                at="10:00:00.000",
                date_of_birth="long ago",
                age_upon_outcome="two years",
            ),
            outcome("A2", date_of_birth="long ago", age_upon_outcome="two years"),
            outcome("A3", age_upon_outcome="two years"),
            outcome("A4", age_upon_outcome="-2 years", outcome_type="Escaped"),
        ],
    )
    assert_same_rows(
        get_rejected_rows(raw_df, OUTCOMES).select("animal_id", "reason", "bad_value"),
        [
            ("A1", "datetime", "2022-01-01T10:00:00.000"),
            ("A2", "date_of_birth", "long ago"),
            ("A3", "age", "two years"),
        ],
    )


def test_deduplicates_records_ignoring_time_of_day(spark):
    rows = [
        intake(),
        intake(),
        intake(at="23:00:00.000", datetime2="x"),
        intake(name=""),
        intake(on=2),
    ]
    cleaned_df = clean(make_raw_df(spark, INTAKES, rows), INTAKES)
    assert_same_rows(
        cleaned_df.select("name", "intake_date"),
        [(None, day(1)), ("", day(1)), (None, day(2))],
    )


def test_rerun_overwrites_cleaned_and_rejected_rows(spark, warehouse, tmp_path):
    for run in ("first", "second"):
        rows = [intake(run), intake(run, datetime="noon"), intake(run, datetime="noon")]
        silver_intakes(spark, write_tables(tmp_path / run, raw_intakes=rows), warehouse)
    assert_same_rows(
        warehouse.read("silver_intakes").select("animal_id"), [("second",)]
    )
    assert_same_rows(
        warehouse.read("rejected_intakes").select("animal_id", "reason"),
        [("second", "datetime")] * 2,
    )

"""Tests that every check type detects bad data and that staff-declared checks follow their specs."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from kennelworks.datasets import DATASETS
from kennelworks.operators.checks import (
    AcceptedValues,
    NoMonthGaps,
    RowCount,
    Unique,
    failing_rows,
    run_checks,
)
from kennelworks.operators.frames import literal_table
from kennelworks.plans.models.definitions import MODELS
from kennelworks.plans.quality.data_tests import (
    conditional_checks,
    declared_checks,
    silver_checks,
    stay_checks,
    stay_gold_failing_rows,
)
from tests.comparing import assert_same_rows, statement_rows
from tests.records import day, intake, outcome, read_rows, write_tables

JANUARY = date(2022, 1, 1)
MARCH = date(2022, 3, 1)

# For each model: a schema, rows that a correct build cannot produce, and the expected failure count per check.
BROKEN_MODELS = {
    "silver_intakes": (
        "animal_id string, intake_type string, age_in_days int, age_group string",
        [
            (None, "stray", -1, "Pup"),
            ("A1", "stray", 0, "Pup"),
            ("A1", None, None, None),
        ],
        {
            "row_count": 1,
            "animal_id_not_null": 1,
            "type_accepted": 1,
            "age_in_days_min": 1,
            "age_group_in_set": 2,
        },
    ),
    "animal_stays": (
        "animal_id string, intake_date date, outcome_date date, outcome_type string, length_of_stay bigint",
        [("A1", day(1), day(1), "Sold", 0)] * 3 + [(None, None, None, None, -1)] * 2,
        {
            "grain_unique": 2,
            "length_of_stay_min": 2,
            "animal_id_not_null": 2,
            "intake_date_not_null": 2,
            "outcome_date_not_null": 2,
            "outcome_type_accepted": 1,
        },
    ),
    "gold_adoption_metrics": (
        "total_stays bigint, adoption_rate double",
        [(9, -0.1), (10, 1.1), (10, 1.0), (None, None)],
        {"total_stays_min": 1, "adoption_rate_range": 2},
    ),
    "gold_long_stay_animals": (
        "length_of_stay bigint",
        [(69,), (70,)],
        {"length_of_stay_min": 1},
    ),
    "gold_capacity_trends": (
        "month date, intakes bigint, outcomes bigint, net_flow bigint, cumulative_net_change bigint",
        [
            (JANUARY, -1, -1, 0, 0),
            (MARCH, 0, 0, 0, 0),
            (MARCH, 0, 0, 0, 0),
            (None,) * 5,
            (None,) * 5,
        ],
        {
            "month_not_null": 2,
            "intakes_not_null": 2,
            "outcomes_not_null": 2,
            "net_flow_not_null": 2,
            "cumulative_net_change_not_null": 2,
            "intakes_min": 1,
            "outcomes_min": 1,
            "month_unique": 1,
            "no_month_gaps": 1,
        },
    ),
}


@pytest.mark.parametrize("model", BROKEN_MODELS)
def test_each_model_check_detects_invalid_data(spark, model):
    schema, rows, failures = BROKEN_MODELS[model]
    results_df = run_checks(literal_table(spark, rows, schema), MODELS[model].checks)
    assert_same_rows(
        results_df, [(name, count, False) for name, count in failures.items()]
    )
    failing_df = failing_rows(literal_table(spark, rows, schema), MODELS[model].checks)
    group_row_counts = {
        "type_accepted": 2,
        "grain_unique": 5,
        "outcome_type_accepted": 3,
        "month_unique": 2,
    }
    assert_same_rows(
        failing_df.groupBy("test_name").count(),
        [(name, (failures | group_row_counts)[name]) for name in failures],
    )


def test_failing_stay_and_gold_rows_are_returned_and_stored(spark, warehouse, tmp_path):
    write_tables(
        tmp_path,
        raw_intakes=[intake("A1", 1), intake("A2", None)],
        raw_outcomes=[outcome("A1", 95, outcome_type="Sold ")],
    )
    assert_same_rows(
        stay_gold_failing_rows(spark, tmp_path, warehouse),
        [
            (
                "animal_stays",
                "outcome_type_accepted",
                "A1",
                "Dog",
                "Pug",
                day(1),
                "Sold ",
            ),
            ("gold_capacity_trends", "month_not_null", None, None, None, None, None),
            ("gold_capacity_trends", "no_month_gaps", None, None, None, None, "3/4"),
        ],
    )
    assert warehouse.read("failing_animal_stays").first().length_of_stay == 94


def test_every_check_type_supports_filter_conditions(spark, tmp_path):
    write_tables(
        tmp_path,
        raw_intakes=[
            intake("A1", 1, name="Rex"),
            intake("A1", 70, name="Roy"),
            intake("A1", 40),
        ],
    )
    results_df = conditional_checks(
        spark,
        tmp_path,
        {
            "silver_intakes": [
                Unique("once", ["animal_id"], only="name LIKE 'R%'"),
                AcceptedValues(
                    "named", ["name"], ["Rex"], only="intake_date < '2022-03-11'"
                ),
                RowCount("few", [], high=0, only="name <> 'Rex' AND age_in_days > 730"),
            ],
            "gold_capacity_trends": [
                NoMonthGaps("unbroken", ["month"], only="month(month) <> 2")
            ],
        },
    )
    assert_same_rows(
        results_df.drop("model"),
        [
            ("once", 2, 1, False),
            ("named", 2, 0, True),
            ("few", 0, 0, True),
            ("unbroken", 2, 1, False),
        ],
    )


def test_stored_model_is_checked_without_rebuilding(spark, warehouse, empty_tables):
    schema, rows, failures = BROKEN_MODELS["animal_stays"]
    warehouse.replace("animal_stays", literal_table(spark, rows, schema))
    assert_same_rows(
        stay_checks(spark, empty_tables, warehouse).select("test_name", "failures"),
        failures.items(),
    )


def test_empty_check_list_returns_no_results(spark):
    assert run_checks(spark.range(3), []).collect() == []


def test_excludes_checks_by_tag(spark, empty_tables):
    results = silver_checks(spark, empty_tables, exclude_tags=["full_data"]).collect()
    assert len(results) == 8 and all(result.passed for result in results)


def expected_failures(spec, rows):
    columns = spec["column_names"]
    bounds = spec["bounds"] or {}
    rows = [
        row for row in rows if spec["only_animal_type"] in (None, row["animal_type"])
    ]
    values = [tuple(row[name] for name in columns) for row in rows]

    def is_out_of_bounds(value):
        low, high = bounds.get("low"), bounds.get("high")
        return value is not None and (
            low is not None and value < low or high is not None and value > high
        )

    match spec["kind"]:
        case "not_null":
            return sum(None in value for value in values)
        case "unique":
            return sum(count > 1 for count in Counter(values).values())
        case "accepted_values":
            return len(
                {value[0] for value in values} - {None, *(spec["allowed"] or ())}
            )
        case "between":
            return sum(is_out_of_bounds(value[0]) for value in values)
        case "row_count":
            return int(is_out_of_bounds(len(rows)))


def test_declared_checks_match_brute_force(spark, sample_tables):
    tables = {
        dataset.name: [
            dict(zip(dataset.silver_columns, row))
            for row in statement_rows(sample_tables, dataset.silver_table)
        ]
        for dataset in DATASETS
    }
    expected = []
    for spec in read_rows(sample_tables, "check_specs"):
        failures = (
            None
            if spec["tag"] == "full_data"
            else expected_failures(spec, tables[spec["target_table"]])
        )
        expected.append(
            (
                spec["check_id"],
                {None: "skipped", 0: "passed"}.get(failures, "failed"),
                failures,
            )
        )
    assert_same_rows(declared_checks(spark, sample_tables), expected)


def test_check_spec_edge_cases(spark, tmp_path):
    cases = [
        (
            {"kind": "not_null", "column_names": ["name"], "target_table": "kennels"},
            "invalid",
            None,
        ),
        ({"kind": "sorted", "column_names": ["name"]}, "invalid", None),
        ({"kind": "sorted", "column_names": [], "tag": "full_data"}, "skipped", None),
        ({"kind": "not_null", "column_names": []}, "invalid", None),
        ({"kind": "unique", "column_names": ["name", None]}, "invalid", None),
        ({"kind": "unique", "column_names": ["NAME"]}, "invalid", None),
        ({"kind": "between", "column_names": ["intake_date"]}, "invalid", None),
        ({"kind": "accepted_values", "column_names": ["age_in_days"]}, "invalid", None),
        ({"kind": "accepted_values", "column_names": ["name"]}, "failed", 1),
        (
            {
                "kind": "accepted_values",
                "column_names": ["animal_id", "kennel"],
                "allowed": ["A1", None],
            },
            "failed",
            2,
        ),
        (
            {"kind": "unique", "column_names": ["name", "name", "intake_date"]},
            "failed",
            1,
        ),
        (
            {"kind": "not_null", "column_names": ["name"], "only_animal_type": "dog"},
            "passed",
            0,
        ),
        (
            {"kind": "between", "column_names": ["age_in_days"], "tag": "advice"},
            "passed",
            0,
        ),
        (
            {
                "kind": "between",
                "column_names": ["age_in_days"],
                "bounds": {"low": 2**40},
            },
            "failed",
            3,
        ),
        (
            {"kind": "row_count", "column_names": [], "bounds": {"low": 3, "high": 3}},
            "passed",
            0,
        ),
        (
            {
                "kind": "row_count",
                "column_names": [],
                "bounds": {"low": 1},
                "target_table": "outcomes",
            },
            "failed",
            1,
        ),
    ]
    specs = [
        {"check_id": check_id, "target_table": "intakes"} | spec
        for check_id, (spec, _, _) in enumerate(cases)
    ]
    write_tables(
        tmp_path,
        raw_intakes=[intake("A1", name="Rex"), intake("A2"), intake("A3")],
        check_specs=specs,
    )
    assert_same_rows(
        declared_checks(spark, tmp_path),
        [(check_id, *case[1:]) for check_id, case in enumerate(cases)],
    )

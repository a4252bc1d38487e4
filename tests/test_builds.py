"""Tests for model builds: dependency order, data test gating, restarts, and reading built models."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from kennelworks.catalog import jobs
from kennelworks.datasets import DATASETS
from kennelworks.plans.dashboard import views
from kennelworks.plans.models import builds
from kennelworks.plans.models.definitions import MODELS
from kennelworks.plans.models.dictionary import (
    COLUMN_DESCRIPTIONS,
    model_dictionary,
    model_lineage,
)
from kennelworks.plans.models.tables import run_sql
from kennelworks.shelter import Shelter
from kennelworks.storage import MissingInputError
from kennelworks.warehouse import Warehouse
from tests.brute_force import parse_csv
from tests.comparing import assert_matches_statement, assert_same_rows, statement_rows
from tests.records import intake, outcome, make_raw_df, read_rows, write_tables
from tests.stops import stopped_after

DASHBOARD_VIEWS = [
    name for name, job in jobs().items() if job.__module__ == views.__name__
]


@pytest.fixture(scope="module")
def built(spark, awkward_tables, tmp_path_factory):
    """Return a warehouse whose first refresh was interrupted halfway and then rerun."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    with stopped_after("animal_stays"):
        builds.warehouse_refresh(spark, awkward_tables, warehouse)
    assert not warehouse.exists("gold_adoption_metrics")
    builds.warehouse_refresh(spark, awkward_tables, warehouse)
    return Warehouse(spark, warehouse.root)


@pytest.mark.parametrize("model", MODELS)
def test_restarted_refresh_writes_complete_model(built, awkward_tables, model):
    assert_matches_statement(built.read(model), awkward_tables, model)


@pytest.mark.parametrize(
    "name", ["unmatched_events", "daily_census", "adhoc_top_segments"]
)
def test_reports_require_only_built_models(spark, built, awkward_tables, name):
    assert_matches_statement(
        jobs()[name](spark, Shelter(spark, built=built)), awkward_tables, name
    )


@pytest.mark.parametrize("name", DASHBOARD_VIEWS)
def test_dashboard_view_reads_only_from_warehouse(
    spark, built, warehouse, awkward_tables, empty_tables, name
):
    assert_matches_statement(
        jobs()[name](spark, empty_tables, built), awkward_tables, name
    )
    with pytest.raises(MissingInputError, match="Table 'gold_.*kennelworks build"):
        jobs()[name](spark, awkward_tables, warehouse)


def test_sql_reads_every_model_by_name(spark, built, awkward_tables):
    row_count_query = " UNION ALL ".join(
        f"SELECT '{model}', count(*) FROM {model}" for model in MODELS
    )
    expected = statement_rows(awkward_tables, "warehouse_refresh", "model, row_count")
    assert_same_rows(
        run_sql(Shelter(spark, built=built), row_count_query, limit=10), expected
    )
    assert (
        run_sql(
            Shelter(spark, built=built), "SELECT * FROM silver_intakes", limit=3
        ).count()
        == 3
    )


def test_data_dictionary_describes_and_profiles_every_column(
    spark, built, empty_tables
):
    expected = []
    for model in MODELS:
        model_df = built.read(model)
        rows = model_df.collect()
        for position, (column, dtype) in enumerate(model_df.dtypes, start=1):
            non_null = sum(row[column] is not None for row in rows)
            expected.append(
                (
                    model,
                    column,
                    position,
                    dtype,
                    COLUMN_DESCRIPTIONS[column],
                    non_null,
                    len(rows) - non_null,
                )
            )
    assert_same_rows(model_dictionary(spark, empty_tables, built), expected)


def test_refresh_fails_before_writing_on_missing_table_or_column(
    spark, warehouse, empty_tables, tmp_path
):
    pq.write_table(
        pq.read_table(empty_tables / "raw_intakes.parquet"),
        tmp_path / "raw_intakes.parquet",
    )
    with pytest.raises(MissingInputError, match="'raw_outcomes' was not found"):
        builds.warehouse_refresh(spark, tmp_path, warehouse)
    outcomes = pq.read_table(empty_tables / "raw_outcomes.parquet")
    pq.write_table(outcomes.drop_columns("breed"), tmp_path / "raw_outcomes.parquet")
    with pytest.raises(MissingInputError, match="lacks the columns: breed"):
        builds.warehouse_refresh(spark, tmp_path, warehouse)
    assert not warehouse.exists("silver_intakes")


def checked_build(warehouse, intakes, outcomes):
    raw = {
        dataset: make_raw_df(warehouse.spark, dataset, rows)
        for dataset, rows in zip(DATASETS, (intakes, outcomes))
    }
    return builds.build_and_test_models(raw, warehouse, exclude_tags=["full_data"])


def test_failure_skips_downstream_models(warehouse):
    report = checked_build(warehouse, [intake(), intake(None)], [outcome()])
    assert [result.status for result in report.results] == ["failed", "passed"] + [
        "skipped"
    ] * 4
    assert list(filter(warehouse.exists, MODELS)) == [
        "silver_intakes",
        "silver_outcomes",
    ]
    with pytest.raises(builds.BuildFailedError, match="silver_intakes failed"):
        report.raise_on_failure()


def test_failure_does_not_affect_independent_models(warehouse):
    report = checked_build(warehouse, [intake(on=1)], [outcome(on=80)])
    assert [result for result in report.results if result.status != "passed"] == [
        ("gold_capacity_trends", "failed", 2, 1)
    ]


def expected_build(files, source, tables_dir):
    """Yield the expected build report rows for one source, using Python's CSV reader and the reference SQL."""
    raw_tables = {
        dataset.raw_table: [
            dict(zip(dataset.raw_columns, row))
            for file in files
            if (file["source_name"], file["dataset"]) == (source, dataset.name)
            for row in parse_csv(file["csv_text"], dataset.raw_columns)[0]
        ]
        for dataset in DATASETS
    }
    write_tables(tables_dir, **raw_tables)
    results = [
        row
        for layer in ("silver", "stay", "gold")
        for row in statement_rows(tables_dir, f"{layer}_checks")
    ]
    failing = [
        model
        for model, test, _, passed in results
        if not passed and (source, test) != ("fixture", "row_count")
    ]
    blocked = set()
    for name, model in MODELS.items():
        if blocked.intersection(model.inputs):
            result = ("skipped", None, None)
        else:
            result = (
                "failed" if name in failing else "passed",
                len(statement_rows(tables_dir, name)),
                failing.count(name),
            )
        if result[0] != "passed":
            blocked.add(name)
        yield source, name, *result


def test_build_from_csv_reports_each_source(spark, any_tables, tmp_path):
    files = read_rows(any_tables, "csv_exports")
    expected = [
        row
        for source in ("full", "fixture")
        for row in expected_build(files, source, tmp_path / source)
    ]
    assert_same_rows(builds.checked_build_from_csv(spark, any_tables), expected)


def test_build_from_csv_can_raise_on_failure(spark, empty_tables):
    with pytest.raises(builds.BuildFailedError):
        builds.checked_build_from_csv(
            spark, empty_tables, excluded_tags={"full": ()}, raise_on_failure=True
        )


def test_lineage_matches_build_dependencies(spark, warehouse, tmp_path):
    write_tables(
        tmp_path, raw_intakes=[intake(), intake()], raw_outcomes=[outcome(on=71)]
    )
    raw = ["raw_intakes", "raw_outcomes"]
    silver = ["silver_intakes", "silver_outcomes"]
    adoption, capacity, long_stays = gold = [
        "gold_adoption_metrics",
        "gold_capacity_trends",
        "gold_long_stay_animals",
    ]
    assert all(
        row.description for row in model_lineage(spark, tmp_path, warehouse).collect()
    )
    assert_same_rows(
        warehouse.read("model_catalog").drop("description"),
        [
            (
                raw[0],
                "bronze",
                "source",
                [],
                [],
                ["animal_stays", *gold, silver[0]],
                2,
                0,
            ),
            (
                raw[1],
                "bronze",
                "source",
                [],
                [],
                ["animal_stays", *gold, silver[1]],
                1,
                0,
            ),
            (
                silver[0],
                "silver",
                "table",
                raw[:1],
                raw[:1],
                ["animal_stays", *gold],
                1,
                5,
            ),
            (
                silver[1],
                "silver",
                "table",
                raw[1:],
                raw[1:],
                ["animal_stays", *gold],
                1,
                5,
            ),
            (
                "animal_stays",
                "intermediate",
                "view",
                silver,
                raw + silver,
                [adoption, long_stays],
                1,
                6,
            ),
            (
                adoption,
                "gold",
                "table",
                ["animal_stays"],
                ["animal_stays", *raw, *silver],
                [],
                0,
                2,
            ),
            (
                long_stays,
                "gold",
                "table",
                ["animal_stays"],
                ["animal_stays", *raw, *silver],
                [],
                1,
                1,
            ),
            (capacity, "gold", "table", silver, raw + silver, [], 2, 9),
        ],
    )

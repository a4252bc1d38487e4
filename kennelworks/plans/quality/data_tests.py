"""Run the data tests defined on the models and those that staff declare in a config table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS, INTAKES, LONG_STAY_DAYS, OUTCOMES, Dataset
from kennelworks.functions.ages import LIFE_STAGES
from kennelworks.operators import checks
from kennelworks.operators.frames import labelled_union, literal_table, union_all
from kennelworks.plans.models.builds import check_models
from kennelworks.plans.models.definitions import FULL_DATA, GOLD, SILVER, STAYS, Model
from kennelworks.plans.models.tables import build_missing_models, read_or_derive_model
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source, union_silver_models
from kennelworks.sources.tables import MAX_SETTINGS_ROWS, collect_settings_rows
from kennelworks.warehouse import Warehouse

FAILING_ROWS_TABLE = "failing_rows"

SPECS_TABLE = "check_specs"
SPEC_COLUMNS = (
    "check_id",
    "target_table",
    "kind",
    "column_names",
    "allowed",
    "bounds",
    "only_animal_type",
    "tag",
)

# Checks that apply only to a filtered subset of a model's rows.
CONDITIONAL_CHECKS = {
    INTAKES.silver_table: (
        checks.InSet(
            "known_stage", ["age_group"], LIFE_STAGES, only="age_group IS NOT NULL"
        ),
        checks.NotNull(
            "pet_stage", ["age_group"], only="animal_type IN ('Dog', 'Cat')"
        ),
        checks.Unique(
            "one_per_day",
            ["animal_id", "intake_date"],
            only="intake_type <> 'Wildlife' AND intake_condition <> 'Feral'",
        ),
    ),
    OUTCOMES.silver_table: (
        checks.Between(
            "born_age", ["age_in_days"], low=0, only="date_of_birth <= outcome_date"
        ),
    ),
    STAYS.name: (
        checks.NotNull(
            "explained_outcome",
            ["outcome_subtype"],
            only=f"outcome_type = 'Euthanasia' OR length_of_stay >= {LONG_STAY_DAYS}",
        ),
    ),
}


def _run_on_silver(
    shelter: Shelter, dataset: Dataset, tests: Sequence[checks.Check]
) -> DataFrame:
    return checks.run_checks(
        shelter.silver(
            dataset, reads=sorted({"animal_type", *checks.get_checked_columns(tests)})
        ),
        tests,
    )


def silver_checks(
    spark: SparkSession, source: Source, exclude_tags: Collection[str] = ()
) -> DataFrame:
    """Run the data tests on both silver tables: row count, IDs, accepted types, ages and life stages.

    One row per table and test. The row count test is tagged 'full_data' so it can be skipped with
    ``exclude_tags`` when the input is a sample.
    """
    shelter = Shelter.at(spark, source)

    def run_dataset_checks(dataset: Dataset) -> DataFrame:
        return _run_on_silver(
            shelter,
            dataset,
            checks.exclude_checks_by_tag(SILVER[dataset].checks, exclude_tags),
        )

    return union_silver_models(run_dataset_checks)


def stay_checks(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the data tests on the stored stays: grain, required values, length of stay and outcome type.

    One row per test. If pairing is correct, only the outcome type test can fail, since that value comes
    from the source. The stays are built first if missing from the warehouse.
    """
    warehouse = warehouse or Warehouse(spark)
    build_missing_models(Shelter.at(spark, source), warehouse, [STAYS])
    return check_models(warehouse, [STAYS])


def gold_checks(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the data tests on the three stored gold tables: value ranges, required values and contiguous months.

    One row per table and test. A missing month matters because the running total would skip it.
    Tables missing from the warehouse are built first.
    """
    warehouse = warehouse or Warehouse(spark)
    build_missing_models(Shelter.at(spark, source), warehouse, [STAYS, *GOLD])
    return check_models(warehouse, GOLD)


def check_failing_rows(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the silver rows that fail a test, with the invalid value, for staff to correct.

    One row per silver row and failed test: a null ID, a type outside the accepted values or a negative
    age. Overwrites the ``failing_rows`` table.
    """
    shelter = Shelter.at(spark, source)

    def get_failing_rows(dataset: Dataset) -> DataFrame:
        # Map each test that catches data entry errors to the column that needs correcting.
        column_by_test = {
            "animal_id_not_null": "animal_id",
            "type_accepted": dataset.type_column,
            "age_in_days_min": dataset.age_column,
        }
        tests = [
            check for check in SILVER[dataset].checks if check.name in column_by_test
        ]
        # Deduplicate after filtering so that only the few failing rows are shuffled.
        failing_df = checks.failing_rows(shelter.cleaned(dataset), tests).distinct()
        bad_value = F.coalesce(
            *(
                F.when(F.col("test_name") == test, F.col(column))
                for test, column in column_by_test.items()
            )
        )
        return failing_df.select(
            "test_name",
            "animal_id",
            F.col(dataset.date_column).alias("event_date"),
            bad_value.alias("bad_value"),
        )

    return (warehouse or Warehouse(spark)).replace(
        FAILING_ROWS_TABLE, union_silver_models(get_failing_rows)
    )


def stay_gold_failing_rows(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the rows that fail tests in the stays and gold tables, for debugging a failed build.

    One row per model row and failed test, with its key columns and ``bad_value``. A gap in the months
    produces one row, such as '7/9' for seven rows in nine months. The full rows overwrite the
    ``failing_<model>`` table. Models missing from the warehouse are built first.
    """
    warehouse, models = warehouse or Warehouse(spark), [STAYS, *GOLD]
    build_missing_models(Shelter.at(spark, source), warehouse, models)
    key_schema = {
        "animal_id": "string",
        "animal_type": "string",
        "breed_standardized": "string",
        "row_date": "date",
    }

    def write_failing_rows(model: Model) -> DataFrame:
        failing_df = checks.failing_rows(warehouse.read(model.name), model.checks)
        stored_df = warehouse.replace(f"failing_{model.name}", failing_df)
        renamed_df = stored_df.withColumnsRenamed(
            {"intake_date": "row_date", "month": "row_date"}
        )
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in key_schema.items()
            if name not in renamed_df.columns
        }
        return renamed_df.withColumns(missing_columns).selectExpr(
            f"'{model.name}' AS model", "test_name", *key_schema, "bad_value"
        )

    return union_all(
        run_concurrently(
            spark, [partial(write_failing_rows, model) for model in models]
        )
    )


def conditional_checks(
    spark: SparkSession,
    source: Source,
    tests: Mapping[str, Sequence[checks.Check]] = CONDITIONAL_CHECKS,
) -> DataFrame:
    """Run data tests that apply only to rows matching a filter condition.

    ``tests`` maps model names to tests of any type; ``only`` can be any predicate on the model's columns.
    One row per test, with its ``rows_tested`` and ``failures``.
    """
    shelter = Shelter.at(spark, source)
    results = {
        model: checks.compute_check_metrics(
            read_or_derive_model(shelter, model), model_tests
        )
        for model, model_tests in tests.items()
    }
    return labelled_union("model", results)


def _check_from_spec(spec: Row, column_types: Mapping[str, str]) -> checks.Check | None:
    """Build a check from a spec row, or return None if its kind or columns are invalid for the table."""
    name = str(spec.check_id)
    columns = spec.column_names
    data_types = [column_types.get(column) for column in columns]
    row_filter = (
        None
        if spec.only_animal_type is None
        else F.col("animal_type") == spec.only_animal_type
    )
    low, high = (spec.bounds.low, spec.bounds.high) if spec.bounds else (None, None)
    match spec.kind, data_types:
        case "row_count", _:
            return checks.RowCount(name, [], low, high, only=row_filter)
        case "not_null", [_, *_] if all(data_types):
            return checks.NotNull(name, columns, only=row_filter)
        case "unique", [_, *_] if all(data_types):
            return checks.Unique(name, columns, only=row_filter)
        case "accepted_values", ["string", *_]:
            allowed_values = [
                value for value in spec.allowed or () if value is not None
            ]
            return checks.AcceptedValues(
                name, columns[:1], allowed_values, only=row_filter
            )
        case "between", ["int", *_]:
            return checks.Between(name, columns[:1], low, high, only=row_filter)
    return None


def declared_checks(
    spark: SparkSession,
    source: Source,
    exclude_tags: Collection[str] = (FULL_DATA,),
    max_tests: int = MAX_SETTINGS_ROWS,
) -> DataFrame:
    """Run the tests that staff declare in the ``check_specs`` table against the silver tables.

    Each test's status is 'passed', 'failed', 'skipped' (excluded by tag) or 'invalid' (cannot run as specified).
    The tests are compiled into a single query, so declaring more than ``max_tests`` raises an error.
    """
    shelter = Shelter.at(spark, source)
    schemas = {
        dataset.name: dict(shelter.cleaned(dataset).dtypes) for dataset in DATASETS
    }
    checks_by_table: dict[str, list[checks.Check]] = {}
    not_run_results = []
    for spec in collect_settings_rows(
        shelter.table(SPECS_TABLE, SPEC_COLUMNS), SPECS_TABLE, max_tests
    ):
        if spec.tag in exclude_tags:
            not_run_results.append((spec.check_id, "skipped", None))
        elif spec.target_table in schemas and (
            check := _check_from_spec(spec, schemas[spec.target_table])
        ):
            checks_by_table.setdefault(spec.target_table, []).append(check)
        else:
            not_run_results.append((spec.check_id, "invalid", None))

    result_dfs = (
        _run_on_silver(shelter, dataset, checks_by_table[dataset.name]).selectExpr(
            "bigint(test_name) AS check_id",
            "IF(passed, 'passed', 'failed') AS status",
            "failures",
        )
        for dataset in DATASETS
        if dataset.name in checks_by_table
    )
    return union_all(
        [
            literal_table(
                spark,
                not_run_results,
                "check_id bigint, status string, failures bigint",
            ),
            *result_dfs,
        ]
    )

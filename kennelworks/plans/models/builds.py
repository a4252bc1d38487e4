"""Build and test all models.

Every table is overwritten atomically, so an interrupted build leaves no partially written tables
and is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kennelworks.datasets import DATASETS, Dataset
from kennelworks.operators.checks import run_checks, exclude_checks_by_tag
from kennelworks.operators.cleaning import get_rejected_rows
from kennelworks.operators.frames import aggregate, labelled_union, literal_table
from kennelworks.plans.ingest.bronze import FIXTURE, FULL, load_exports
from kennelworks.plans.models.definitions import FULL_DATA, MODELS, BUILD_STAGES, Model
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source
from kennelworks.warehouse import Warehouse

logger = logging.getLogger(__name__)

RESULTS_TABLE = "test_results"

# Tags of the tests that do not apply to each CSV source.
EXCLUDED_TAGS = {FULL: (), FIXTURE: (FULL_DATA,)}


class BuildFailedError(RuntimeError):
    """Raised when the data fails its tests."""


class ModelResult(NamedTuple):
    model: str
    status: str
    row_count: int | None = None
    tests_failed: int | None = None


@dataclass(frozen=True)
class BuildReport:
    """The status of each model in a build-and-test run: 'passed', 'failed' or 'skipped'."""

    results: Sequence[ModelResult]

    def raise_on_failure(self) -> None:
        problems = [
            f"{result.model} {result.status}"
            for result in self.results
            if result.status != "passed"
        ]
        if problems:
            raise BuildFailedError(f"The build failed: {', '.join(problems)}.")

    def as_table(self, spark: SparkSession) -> DataFrame:
        return literal_table(
            spark,
            self.results,
            "model string, status string, row_count bigint, tests_failed int",
        )


def require_no_rejected_rows(raw_tables: Mapping[Dataset, DataFrame]) -> None:
    """Raise ``BuildFailedError`` if cleaning would reject any raw row. Intended for all-or-nothing loads."""
    for dataset, df in raw_tables.items():
        for row in get_rejected_rows(df, dataset).take(1):
            raise BuildFailedError(
                f"The raw {dataset.name} have an unreadable {row.reason}: {row.bad_value!r}."
            )


def build_models(raw_tables: Mapping[Dataset, DataFrame], warehouse: Warehouse) -> None:
    """Rebuild all models in dependency order, without testing them."""
    tables = {dataset.bronze_table: df for dataset, df in raw_tables.items()}

    def build_model(model: Model) -> None:
        tables[model.name] = model.store(
            warehouse, *(tables[name] for name in model.inputs)
        )

    for stage in BUILD_STAGES:
        run_concurrently(
            warehouse.spark, [partial(build_model, model) for model in stage]
        )


def check_models(
    warehouse: Warehouse,
    models: Iterable[Model] = MODELS.values(),
    exclude_tags: Collection[str] = (),
) -> DataFrame:
    """Run the data tests on stored models. Returns ``model``, ``test_name``, ``failures`` and ``passed``."""
    return labelled_union(
        "model",
        {
            model.name: run_checks(
                warehouse.read(model.name),
                exclude_checks_by_tag(model.checks, exclude_tags),
            )
            for model in models
        },
    )


def build_and_test_models(
    raw_tables: Mapping[Dataset, DataFrame],
    warehouse: Warehouse,
    exclude_tags: Collection[str] = (),
) -> BuildReport:
    """Build and test each model in dependency order, skipping any model downstream of a failure."""
    valid_tables = {dataset.bronze_table: df for dataset, df in raw_tables.items()}

    def build_and_test(model: Model) -> ModelResult:
        if not all(name in valid_tables for name in model.inputs):
            return ModelResult(model.name, "skipped")
        model_df = model.store(
            warehouse, *(valid_tables[name] for name in model.inputs)
        )
        failed_checks_df = run_checks(
            model_df, exclude_checks_by_tag(model.checks, exclude_tags)
        ).filter("NOT passed")
        row_count, failures = run_concurrently(
            warehouse.spark, [model_df.count, failed_checks_df.collect]
        )
        for failure in failures:
            logger.warning(
                "%s failed its test %s: %d failures",
                model.name,
                failure.test_name,
                failure.failures,
            )
        if not failures:
            valid_tables[model.name] = model_df
        return ModelResult(
            model.name, "failed" if failures else "passed", row_count, len(failures)
        )

    results: list[ModelResult] = []
    for stage in BUILD_STAGES:
        results += run_concurrently(
            warehouse.spark, [partial(build_and_test, model) for model in stage]
        )
    return BuildReport(results)


def build_checked_from_exports(
    shelter: Shelter,
    source_name: str,
    warehouse: Warehouse,
    exclude_tags: Collection[str] = (),
) -> BuildReport:
    """Overwrite both bronze tables from one source's CSV files, then build and test the models."""
    load_tasks = [
        partial(load_exports, shelter, source_name, dataset, warehouse)
        for dataset in DATASETS
    ]
    return build_and_test_models(
        dict(zip(DATASETS, run_concurrently(shelter.spark, load_tasks))),
        warehouse,
        exclude_tags,
    )


def warehouse_refresh(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    exclude_tags: Collection[str] = (),
) -> DataFrame:
    """Rebuild all models from the raw tables, then run the tests and save the results. Failed tests do not raise.

    Returns each model's row count and how many of its tests ran and failed; ``test_results`` has the
    details. Nothing is written if a raw table or column is missing.
    """
    shelter, warehouse = Shelter.at(spark, source), warehouse or Warehouse(spark)
    build_models({dataset: shelter.raw(dataset) for dataset in DATASETS}, warehouse)
    results_df = warehouse.replace(
        RESULTS_TABLE, check_models(warehouse, exclude_tags=exclude_tags)
    )
    test_counts_df = aggregate(
        results_df,
        ["model"],
        tests_run="int(count(*))",
        tests_failed="int(count_if(NOT passed))",
    )
    row_counts = {
        name: aggregate(warehouse.read(name), row_count="count(*)") for name in MODELS
    }
    return labelled_union("model", row_counts).join(test_counts_df, "model")


def checked_build_from_csv(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    excluded_tags: Mapping[str, Collection[str]] = EXCLUDED_TAGS,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Build and test the models end to end for each CSV source, in a separate warehouse section.

    This is the continuous integration job. ``excluded_tags`` maps each source to build to the tags of
    the tests to exclude. Returns one row per source and model with its status: 'passed', 'failed',
    or 'skipped' if it was not written because an upstream model did not pass.
    """
    shelter, warehouse = Shelter.at(spark, source), warehouse or Warehouse(spark)
    reports = run_concurrently(
        spark,
        [
            partial(
                build_checked_from_exports, shelter, name, warehouse.section(name), tags
            )
            for name, tags in excluded_tags.items()
        ],
    )
    if raise_on_failure:
        for report in reports:
            report.raise_on_failure()
    return labelled_union(
        "source_name",
        {name: report.as_table(spark) for name, report in zip(excluded_tags, reports)},
    )

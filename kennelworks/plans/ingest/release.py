"""Publish a new test sample only after it passes validation (write-audit-publish)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS
from kennelworks.operators.frames import aggregate, labelled_union
from kennelworks.operators.joins import lookup_join
from kennelworks.plans.ingest import fixture
from kennelworks.plans.ingest.bronze import FIXTURE, load_folder
from kennelworks.plans.models.builds import BuildFailedError
from kennelworks.plans.models.definitions import SILVER, STAYS
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

RELEASE_CHECKS_TABLE = "fixture_release_checks"


def _count_mismatched_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    signed_df = left_df.withColumn("side", F.lit(1)).unionByName(
        right_df.withColumn("side", F.lit(-1))
    )
    count_diffs_df = aggregate(signed_df, left_df.columns, surplus="abs(sum(side))")
    return aggregate(count_diffs_df, actual="zeroifnull(sum(surplus))", expected="0L")


def _compare_models(
    shelter: Shelter, animals_df: DataFrame, folder: str, test_warehouse: Warehouse
) -> DataFrame:
    """Compare models built from the exported files with models built from the sampled animals' raw records.

    An animal's rows in these models depend only on its own records, so unsampled animals can be skipped.
    """
    load_tasks = [
        partial(load_folder, folder, FIXTURE, dataset, test_warehouse, large_files=True)
        for dataset in DATASETS
    ]
    bronze_dfs = run_concurrently(shelter.spark, load_tasks)
    actual = {
        SILVER[dataset].name: SILVER[dataset].store(test_warehouse, df)
        for dataset, df in zip(DATASETS, bronze_dfs)
    }
    expected = {
        model.name: materialize(
            model.build(
                lookup_join(
                    shelter.raw(dataset), animals_df, ["animal_id"], "left_semi"
                )
            )
        )
        for dataset, model in SILVER.items()
    }
    actual[STAYS.name], expected[STAYS.name] = STAYS.store(
        test_warehouse, *actual.values()
    ), STAYS.build(*expected.values())
    mismatches_df = labelled_union(
        "check_name",
        {name: _count_mismatched_rows(actual[name], expected[name]) for name in actual},
    )
    return mismatches_df.withColumn("passed", F.expr("actual = expected"))


def fixture_release(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    size: int = fixture.SAMPLE_ANIMALS,
    seed: int = fixture.SAMPLE_SEED,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Export a candidate test sample, validate it end to end, and publish it only if every check passes.

    Runs the four checks from ``fixture_sample_verify``. Three more load the exported files, build the silver
    and stays tables, and count the rows that differ from the full models. Both files are ``published``
    atomically, so a failed or interrupted run leaves the previous sample intact. Failed checks are logged,
    and raise ``BuildFailedError`` if ``raise_on_failure`` is set.
    """
    shelter, warehouse = Shelter.at(spark, source), warehouse or Warehouse(spark)
    animals_df = fixture.sample_animals(shelter, size, seed)

    def write_and_validate(folder: str) -> None:
        fixture.write_sample(shelter, animals_df, folder)
        checks_df = fixture.verify_export(
            shelter, fixture.count_export_rows(warehouse, folder), size
        )
        checks_df = checks_df.unionByName(
            _compare_models(
                shelter, animals_df, folder, warehouse.section("fixture-candidate")
            )
        )
        fixture.report_failures(
            warehouse.replace(RELEASE_CHECKS_TABLE, checks_df), raise_on_failure=True
        )

    published = True
    try:
        warehouse.publish(fixture.EXPORT, write_and_validate)
    except BuildFailedError:
        if raise_on_failure:
            raise
        published = False
    return warehouse.read(RELEASE_CHECKS_TABLE).withColumn(
        "published", F.lit(published)
    )

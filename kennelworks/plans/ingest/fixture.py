"""Export a small sample of animals with their complete raw histories, for testing builds.

The sample is deliberately not representative: it always includes the rare Black/Tan breeds, so
that the cleaning rule for the slash in their names is tested.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS, INTAKES, Dataset
from kennelworks.functions.breeds import BLACK_AND_TAN
from kennelworks.functions.times import (
    parse_date_prefix,
    truncate_to_month,
    months_spanned,
)
from kennelworks.operators.frames import aggregate, labelled_union, sum_by
from kennelworks.operators.joins import lookup_join
from kennelworks.operators.profiles import count_combinations, value_counts
from kennelworks.operators.sampling import sample_entities
from kennelworks.plans.ingest.bronze import FIXTURE
from kennelworks.plans.models.builds import BuildFailedError
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source, union_datasets
from kennelworks.sources.csv_files import read_written_csv, write_csv
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

logger = logging.getLogger(__name__)

EXPORT = "fixture_export"
CHECKS_TABLE = "fixture_checks"

# The default sample size, and a fixed seed so that every export samples the same animals.
SAMPLE_ANIMALS = 3000
SAMPLE_SEED = 42

COMPARED_COLUMNS = ("animal_type", "intake_type", "intake_condition", "breed")


def _is_rare_breed() -> Column:
    return F.col("breed").contains(BLACK_AND_TAN)


def sample_animals(shelter: Shelter, size: int, seed: int) -> DataFrame:
    with_breed_df = shelter.raw(INTAKES).filter("breed IS NOT NULL")
    return materialize(
        sample_entities(with_breed_df, "animal_id", _is_rare_breed(), size, seed)
    )


def write_sample(shelter: Shelter, animals: DataFrame, folder: str) -> None:
    """Write all raw rows for the given animals as CSV, in the folder layout of the 'fixture' source."""

    def write_dataset(dataset: Dataset) -> None:
        # Use the file row index as a tiebreaker, so the sort can spread many duplicates across partitions.
        indexed_df = shelter.raw(dataset).select("*", "_metadata.row_index")
        sample_df = lookup_join(indexed_df, animals, ["animal_id"], "left_semi")
        sorted_df = sample_df.orderBy(
            "animal_id", F.asc_nulls_last("datetime"), "row_index"
        ).drop("row_index")
        write_csv(sorted_df, posixpath.join(folder, FIXTURE, dataset.name))

    run_concurrently(
        shelter.spark, [partial(write_dataset, dataset) for dataset in DATASETS]
    )


def export_sample(
    shelter: Shelter, warehouse: Warehouse, size: int, seed: int
) -> DataFrame:
    """Overwrite the export with all raw rows for the sampled animals, and return those animals."""
    animals_df = sample_animals(shelter, size, seed)
    warehouse.publish(EXPORT, partial(write_sample, shelter, animals_df))
    return animals_df


def read_export(
    warehouse: Warehouse, dataset: Dataset, folder: str | None = None
) -> DataFrame:
    """Read the published CSV files, or those in ``folder`` if given, with every column as a string."""
    path = posixpath.join(folder or warehouse.location(EXPORT), FIXTURE, dataset.name)
    return read_written_csv(warehouse.spark, path, dataset.raw_columns)


def count_export_rows(warehouse: Warehouse, folder: str | None = None) -> DataFrame:
    """Scan the exported files once and materialize their ``row_count`` per dataset, animal and month."""
    month = truncate_to_month(parse_date_prefix(F.col("datetime"))).alias("month")
    records_df = union_datasets(
        lambda dataset: read_export(warehouse, dataset, folder).select(
            "animal_id", month
        )
    )
    return materialize(count_combinations(records_df, records_df.columns))


def report_failures(checks_df: DataFrame, raise_on_failure: bool) -> None:
    """Log each failed check and optionally raise. The stored results are small enough to collect."""
    failures = [
        f"{check.check_name} is {check.actual}, not {check.expected}"
        for check in checks_df.filter("NOT passed").collect()
    ]
    for failure in failures:
        logger.warning("The sample failed a check: %s", failure)
    if failures and raise_on_failure:
        raise BuildFailedError(
            f"The sample failed its checks: {'; '.join(sorted(failures))}."
        )


def _month_coverage(counts_df: DataFrame) -> DataFrame:
    months_df = counts_df.select("month").distinct()
    return months_df.agg(
        F.count("month").alias("actual"),
        F.zeroifnull(months_spanned("month")).alias("expected"),
    )


def verify_export(shelter: Shelter, counts_df: DataFrame, size: int) -> DataFrame:
    """Check the export's row counts for sample size, inclusion of required animals and month coverage."""
    counts_by_dataset = {
        dataset: counts_df.filter(F.col("dataset") == dataset.name)
        for dataset in DATASETS
    }
    exported_ids_df = counts_by_dataset[INTAKES].select("animal_id").dropna().distinct()
    required_ids_df = (
        shelter.raw(INTAKES)
        .filter(_is_rare_breed())
        .select("animal_id")
        .dropna()
        .distinct()
    )
    checks = {
        "size": aggregate(exported_ids_df, actual="count(*)", expected=f"{size}L"),
        "coverage": aggregate(
            required_ids_df.join(exported_ids_df, "animal_id", "left_anti"),
            actual="count(*)",
            expected="0",
        ),
        **{
            f"{dataset.event}_months": _month_coverage(counts_by_dataset[dataset])
            for dataset in DATASETS
        },
    }
    return labelled_union("check_name", checks).withColumn(
        "passed", F.expr("actual = expected")
    )


def fixture_sample_export(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    size: int = SAMPLE_ANIMALS,
    seed: int = SAMPLE_SEED,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Export the test sample as CSV, save its check results, and return exported row counts per animal.

    Animals with a Black/Tan breed are always included and flagged ``forced``; seeded sampling adds others
    up to ``size``. All their raw intakes and outcomes are written unchanged, so they pair into the same
    stays as in the full data. The export folder can be loaded as the 'fixture' source. Failed checks are
    logged, and raise ``BuildFailedError`` if ``raise_on_failure`` is set.
    """
    shelter = Shelter.at(spark, source)
    warehouse = warehouse or Warehouse(spark)
    animals_df = export_sample(shelter, warehouse, size, seed)
    counts_df = count_export_rows(warehouse)
    report_failures(
        warehouse.replace(CHECKS_TABLE, verify_export(shelter, counts_df, size)),
        raise_on_failure,
    )
    count_exprs = {
        f"{dataset.event}_rows": f"sum(IF(dataset = '{dataset.name}', row_count, 0))"
        for dataset in DATASETS
    }
    return aggregate(
        animals_df.unionByName(counts_df, allowMissingColumns=True),
        ["animal_id"],
        forced="any(forced)",
        **count_exprs,
    )


def fixture_sample_verify(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    size: int = SAMPLE_ANIMALS,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Verify the exported test sample, exporting it first if the warehouse has none.

    Runs four checks against the CSV files: the number of animals, that no required animal is missing,
    and that neither file has a gap between its first and last month, which would fail the capacity
    table's test. Failed checks are logged, and raise ``BuildFailedError`` if ``raise_on_failure`` is set.
    """
    shelter = Shelter.at(spark, source)
    warehouse = warehouse or Warehouse(spark)
    if not warehouse.exists(EXPORT):
        export_sample(shelter, warehouse, size, SAMPLE_SEED)
    checks_df = warehouse.replace(
        CHECKS_TABLE, verify_export(shelter, count_export_rows(warehouse), size)
    )
    report_failures(checks_df, raise_on_failure)
    return checks_df


def fixture_sample_bias(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Compare value distributions in the test sample and the full intakes, including values the sample lacks.

    Returns one row per column and non-null value, with its row count and share of the column's non-null
    rows in both the sample and the full data. The sample is exported first if the warehouse has none.
    """
    shelter = Shelter.at(spark, source)
    warehouse = warehouse or Warehouse(spark)
    if not warehouse.exists(EXPORT):
        export_sample(shelter, warehouse, SAMPLE_ANIMALS, SAMPLE_SEED)
    group_keys = ["column_name", "value"]
    full_df = value_counts(shelter.raw(INTAKES), columns).selectExpr(
        *group_keys, "row_count AS full_rows", "0 AS sample_rows"
    )
    sample_df = value_counts(read_export(warehouse, INTAKES), columns)
    counts_df = materialize(
        sum_by(
            [
                full_df,
                sample_df.selectExpr(
                    *group_keys, "0 AS full_rows", "row_count AS sample_rows"
                ),
            ],
            group_keys,
        )
    )
    totals_df = aggregate(
        counts_df,
        ["column_name"],
        in_full="sum(full_rows)",
        in_sample="sum(sample_rows)",
    )
    return counts_df.join(totals_df, "column_name").selectExpr(
        *counts_df.columns,
        "try_divide(full_rows, in_full) AS full_share",
        "try_divide(sample_rows, in_sample) AS sample_share",
    )

"""Data quality reports on the cleaning of raw records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import COMPANION_TYPES, DATASETS, OUTCOMES, Dataset
from kennelworks.functions.ages import age_in_days, age_status, life_stage
from kennelworks.functions.times import date_part
from kennelworks.operators.cleaning import flag_malformed, get_rejected_rows
from kennelworks.operators.fingerprints import fingerprint
from kennelworks.operators.frames import aggregate, aggregate_to_rows, union_all
from kennelworks.operators.metrics import filter_dogs_and_cats
from kennelworks.operators.profiles import count_combinations
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source, union_datasets, union_silver_models
from kennelworks.warehouse import Warehouse


def rejected_rows(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the quarantine tables with the full raw rows whose timestamp, birth date or age is unparseable.

    Rows are written to ``rejected_intakes`` and ``rejected_outcomes``, including duplicates. Returns each
    row's ID, first ``reason`` and invalid value. Nulls and implausible values do not cause rejection.
    """
    shelter, warehouse = Shelter.at(spark, source), warehouse or Warehouse(spark)

    def write_quarantine(dataset: Dataset) -> DataFrame:
        return warehouse.replace(
            dataset.rejected_table, get_rejected_rows(shelter.raw(dataset), dataset)
        )

    rejected_dfs = dict(
        zip(
            DATASETS,
            run_concurrently(
                spark, [partial(write_quarantine, dataset) for dataset in DATASETS]
            ),
        )
    )
    return union_datasets(
        lambda dataset: rejected_dfs[dataset].select("animal_id", "reason", "bad_value")
    )


def layer_row_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile row counts across layers: each raw row is rejected, an exact duplicate, merged, paired or unpaired.

    One row per dataset, where ``clean_rows = raw_rows - rejected - exact_duplicates - merged``.
    ``merged`` counts rows that only become duplicates after cleaning. Each stay pairs one clean row from
    each dataset.
    """
    shelter = Shelter.at(spark, source)

    def compute_row_counts(dataset: Dataset) -> DataFrame:
        raw_df = flag_malformed(shelter.raw(dataset), dataset).withColumn(
            "as_raw", fingerprint(dataset.raw_columns)
        )
        dated_df = raw_df.withColumns(
            {
                date_col: date_part(F.col(raw_col))
                for raw_col, date_col in dataset.time_columns
            }
        )
        fingerprinted_df = dated_df.withColumn(
            "as_cleaned", fingerprint(dataset.identity_columns)
        )
        counts_df = count_combinations(
            fingerprinted_df, ["unreadable", "as_cleaned", "as_raw"]
        )
        return aggregate(
            aggregate(
                counts_df,
                ["unreadable", "as_cleaned"],
                copies="sum(row_count)",
                variants="count(*)",
            ),
            raw_rows="sum(copies)",
            rejected="sum(copies) FILTER (WHERE unreadable)",
            exact_duplicates="sum(copies - variants) FILTER (WHERE NOT unreadable)",
            merged="sum(variants - 1) FILTER (WHERE NOT unreadable)",
            clean_rows="count_if(NOT unreadable)",
        )

    stay_count = shelter.stays().select(F.count("*")).scalar()
    return (
        union_datasets(compute_row_counts)
        .fillna(0)
        .withColumn("paired", stay_count)
        .selectExpr("*", "clean_rows - paired AS unpaired")
    )


def silver_validation_report(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the silver tables: row count, non-null counts, remaining duplicates and missing life stages.

    One row per table and ``measure``, with one 'non_null:' measure per column. 'duplicate_rows' must be
    0, and 'dog_cat_without_age_group' counts the ages that could not be mapped to a life stage.
    """
    shelter = Shelter.at(spark, source)
    is_missing_age_group = F.col("animal_type").isin(*COMPANION_TYPES) & F.isnull(
        "age_group"
    )

    def build_report(dataset: Dataset) -> DataFrame:
        measures = {
            "rows": F.count("*"),
            "duplicate_rows": F.count("*")
            - F.count_distinct(fingerprint(dataset.silver_columns)),
            "dog_cat_without_age_group": F.count_if(is_missing_age_group),
            **{f"non_null:{name}": F.count(name) for name in dataset.silver_columns},
        }
        return aggregate_to_rows(shelter.silver(dataset), measures, "measure", "amount")

    return union_silver_models(build_report)


def age_text_to_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct age string with its value in days and its parse status.

    One row per string across both raw tables. The status is 'parsed', 'unreadable' (a known unit follows a
    non-integer value, so its rows are rejected) or 'no_unit' (its rows are kept with a null age).
    """
    shelter = Shelter.at(spark, source)
    ages_df = union_all(
        shelter.raw(dataset).select(F.col(dataset.age_column).alias("age_text"))
        for dataset in DATASETS
    )
    age_text = F.col("age_text")
    return count_combinations(ages_df, ["age_text"]).withColumns(
        {"status": age_status(age_text), "age_in_days": age_in_days(age_text)}
    )


def age_group_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Count silver rows by age string and assigned life stage.

    This shows the life stage boundaries, e.g. '12 months' is a puppy while '1 year' is young. Rows with a
    null age or life stage are excluded.
    """
    shelter = Shelter.at(spark, source)

    def count_age_groups(dataset: Dataset) -> DataFrame:
        columns = [dataset.age_column, "age_group"]
        counts_df = count_combinations(shelter.silver(dataset, reads=columns), columns)
        return counts_df.withColumnRenamed(dataset.age_column, "age_text")

    return union_silver_models(count_age_groups).dropna()


def age_versus_birth_date(spark: SparkSession, source: Source) -> DataFrame:
    """Compare dog and cat life stages derived from the age string with those derived from the birth date.

    One row per animal type and life stage pair in the outcomes, with the mean absolute error in days. A
    birth date after the outcome date maps to the stage 'Unborn'.
    """
    columns = ["animal_type", "age_in_days", "age_group", *OUTCOMES.date_columns]
    outcomes_df = filter_dogs_and_cats(
        Shelter.at(spark, source).silver(OUTCOMES, reads=columns)
    )
    ages_df = outcomes_df.withColumn(
        "true_age", F.datediff("outcome_date", "date_of_birth")
    ).filter("true_age IS NOT NULL")
    true_age = F.col("true_age")
    birth_age_group = F.when(true_age < 0, "Unborn").otherwise(
        life_stage(F.col("animal_type"), true_age)
    )
    return aggregate(
        ages_df,
        ["animal_type", "age_group", birth_age_group.alias("birth_age_group")],
        row_count="count(*)",
        mean_abs_error_days="avg(abs(age_in_days - true_age))",
    )

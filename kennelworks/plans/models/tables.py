"""Build individual models and query them with SQL."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kennelworks.datasets import DATASETS, INTAKES, LONG_STAY_DAYS, OUTCOMES
from kennelworks.operators.metrics import ADOPTION_ATTRIBUTES, long_stays
from kennelworks.plans.models.definitions import (
    ADOPTION_METRICS,
    CAPACITY_TRENDS,
    LONG_STAYS,
    MODELS,
    SILVER,
    BUILD_STAGES,
    STAYS,
    Model,
)
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source
from kennelworks.warehouse import Warehouse

LARGEST_SEGMENTS_SQL = """
    SELECT * FROM gold_adoption_metrics
    ORDER BY total_stays DESC, animal_type, breed_standardized NULLS LAST
"""


def silver_intakes(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the silver intakes with typed, standardized, deduplicated rows, and quarantine malformed rows.

    Breed names are standardized, the age string is parsed into ``age_in_days`` and a life stage, and the
    timestamp is truncated to ``intake_date``, so records that differ only in time of day are deduplicated.
    Rows with an unparseable timestamp or age are written to ``rejected_intakes`` with the reason. Null IDs
    and dates are retained so the data tests can report them.
    """
    return SILVER[INTAKES].store(
        warehouse or Warehouse(spark), Shelter.at(spark, source).raw(INTAKES)
    )


def silver_outcomes(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the silver outcomes with typed, standardized, deduplicated rows, and quarantine malformed rows.

    Breeds and ages are cleaned as for intakes; the outcome timestamp and birth date are parsed as dates. Rows
    with an unparseable timestamp, birth date or age are written to ``rejected_outcomes`` with the reason.
    """
    return SILVER[OUTCOMES].store(
        warehouse or Warehouse(spark), Shelter.at(spark, source).raw(OUTCOMES)
    )


def animal_stays(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Pair intakes and outcomes into completed stays, using each event at most once.

    Each intake is matched to the first outcome on or after its date, unless the animal has another intake
    by then. Unmatched events are excluded. Ties between same-day records are broken by taking the smallest
    record, so the result is deterministic.

    The stays are registered as the temp view ``animal_stays``, and written as a table if a warehouse is given.
    """
    shelter = Shelter.at(spark, source)
    stays_df = STAYS.build(shelter.cleaned(INTAKES), shelter.cleaned(OUTCOMES))
    if warehouse:
        stays_df = warehouse.replace(STAYS.name, stays_df)
    stays_df.createOrReplaceTempView(STAYS.name)
    return stays_df


def gold_adoption_metrics(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the gold table of adoption rate and mean days to adoption per dog and cat breed.

    Only the 'Adoption' outcome counts as an adoption; every completed stay counts toward the total. Breeds
    with fewer than ten stays are excluded because their rates would be too noisy.
    """
    return ADOPTION_METRICS.store(
        warehouse or Warehouse(spark),
        Shelter.at(spark, source).stays(ADOPTION_ATTRIBUTES),
    )


def gold_long_stay_animals(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    threshold: int = LONG_STAY_DAYS,
) -> DataFrame:
    """Overwrite the gold table of completed stays that lasted at least ``threshold`` days.

    One row per stay, across all animal types and outcomes. Animals still in care are excluded;
    ``stream_long_stay_alerts`` tracks those.
    """
    stays_df = Shelter.at(spark, source).stays()
    return (warehouse or Warehouse(spark)).replace(
        LONG_STAYS.name, long_stays(stays_df, threshold)
    )


def gold_capacity_trends(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the gold table of monthly intake and outcome counts, net flow and cumulative net change.

    All cleaned events are counted, paired or not, and months without events are omitted. The running total
    starts from zero, so it only shows a trend; ``monthly_headcount`` estimates the number of animals in
    care. Intakes and outcomes with null dates get one null-month row per dataset.
    """
    shelter = Shelter.at(spark, source)
    event_dfs = (
        shelter.silver(dataset, reads=[dataset.date_column]) for dataset in DATASETS
    )
    return CAPACITY_TRENDS.store(warehouse or Warehouse(spark), *event_dfs)


def build_missing_models(
    shelter: Shelter, warehouse: Warehouse, models: Collection[Model]
) -> None:
    """Build any of ``models`` missing from the warehouse. Downstream models read the stored upstream tables."""
    builders = {
        INTAKES.silver_table: silver_intakes,
        OUTCOMES.silver_table: silver_outcomes,
        STAYS.name: animal_stays,
        ADOPTION_METRICS.name: gold_adoption_metrics,
        LONG_STAYS.name: gold_long_stay_animals,
        CAPACITY_TRENDS.name: gold_capacity_trends,
    }
    spark = shelter.spark
    source = Shelter(shelter.spark, shelter.folder, shelter.built or warehouse)
    for stage in BUILD_STAGES:
        missing_models = [
            model.name
            for model in stage
            if model in models and not warehouse.exists(model.name)
        ]
        run_concurrently(
            spark,
            [
                partial(builders[name], spark, source, warehouse)
                for name in missing_models
            ],
        )


def read_or_derive_model(shelter: Shelter, name: str) -> DataFrame:
    """Read a model from the warehouse if it is built, otherwise derive it from the source tables.

    With a warehouse-only source nothing is derived, since a build may have skipped the model after a failed test.
    """
    if shelter.folder is None or shelter.is_built(name):
        return shelter.built.read(name)
    for dataset in DATASETS:
        if name == dataset.silver_table:
            return shelter.silver(dataset)
    model = MODELS[name]
    return (
        shelter.stays()
        if model is STAYS
        else model.build(
            *(read_or_derive_model(shelter, table) for table in model.inputs)
        )
    )


def register_models(shelter: Shelter) -> None:
    """Register a temp view for each model `read_or_derive_model` can return, and drop the other models' views."""
    for name in MODELS:
        if shelter.folder is None and not shelter.is_built(name):
            shelter.spark.catalog.dropTempView(name)
        else:
            read_or_derive_model(shelter, name).createOrReplaceTempView(name)


def run_sql(shelter: Shelter, sql: str, limit: int) -> DataFrame:
    """Run a SQL query that references models by name and return the first ``limit`` rows."""
    register_models(shelter)
    try:
        return shelter.spark.sql(sql).limit(limit)
    except AnalysisException as error:
        table_name = (
            (error.getMessageParameters() or {})
            .get("relationName", "")
            .strip("`")
            .lower()
        )
        if table_name in MODELS and shelter.built is not None:
            raise shelter.built.missing(table_name) from error
        raise


def adhoc_top_segments(
    spark: SparkSession,
    source: Source,
    sql: str = LARGEST_SEGMENTS_SQL,
    limit: int = 20,
) -> DataFrame:
    """Run an ad hoc SQL query on the models; the default lists the breeds with the most stays.

    The query references models as tables, and its first ``limit`` rows are returned. Only the models it
    reads are computed.
    """
    return run_sql(Shelter.at(spark, source), sql, limit)

"""Data dictionary and lineage for users who query the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS
from kennelworks.operators.frames import (
    aggregate,
    labelled_union,
    literal_table,
    aggregate_to_rows,
)
from kennelworks.plans.models.definitions import MODELS, STAYS
from kennelworks.plans.models.tables import build_missing_models
from kennelworks.shelter import Shelter, Source
from kennelworks.warehouse import Warehouse

CATALOG_TABLE = "model_catalog"
_CATALOG_SCHEMA = (
    "model string, layer string, stored_as string, description string, "
    "parents array<string>, upstream array<string>, downstream array<string>, tests int"
)

# Keyed by column name, since a column has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "animal_id": "The animal's id, which it keeps from visit to visit.",
    "animal_type": "Dog, Cat, Bird, Livestock or Other, as typed.",
    "intake_type": "How the animal came in.",
    "intake_condition": "Its health on arrival.",
    "sex_upon_intake": "Its sex on arrival, and whether it was altered.",
    "sex_upon_outcome": "Its sex on leaving, and whether it was altered.",
    "age_upon_intake": "Its age on arrival, as typed.",
    "age_upon_outcome": "Its age on leaving, as typed.",
    "found_location": "Where it was found, as typed.",
    "color": "One coat color, or two with a slash.",
    "name": "Its name, if it has one.",
    "breed": "The breed as typed.",
    "breed_cleaned": "The breed with only those slashes left that mark a cross.",
    "breed_standardized": "The breed with crosses turned into mixes and aliases unified.",
    "age_in_days": "The age text in days, at 30 to a month and 365 to a year.",
    "age_group": "The life stage of a dog or cat; in a stay, the one on arrival.",
    "date_of_birth": "The recorded birth date, often an estimate.",
    "intake_date": "The day of arrival.",
    "load_month": "The delivery that brought the row; null if it came with the last full build.",
    "outcome_date": "The day of leaving.",
    "outcome_type": "How the animal left.",
    "outcome_subtype": "Detail on how it left, as typed.",
    "length_of_stay": "Nights in care; 0 if it left on the day it came.",
    "total_stays": "The breed's completed stays.",
    "adoptions": "Those that ended in 'Adoption'.",
    "adoption_rate": "Adoptions per completed stay, to three decimals.",
    "avg_days_to_adoption": "The mean length of the stays that ended in adoption, to one decimal.",
    "month": "The first day of the month; null for undated events.",
    "intakes": "The month's cleaned intakes, paired or not.",
    "outcomes": "The month's cleaned outcomes, paired or not.",
    "net_flow": "Intakes minus outcomes.",
    "cumulative_net_change": "The net flow since the records began, which is not a headcount.",
}


def _entries(df: DataFrame) -> DataFrame:
    column_metadata = {
        name: F.struct(
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.lit(COLUMN_DESCRIPTIONS.get(name)).cast("string").alias("meaning"),
            F.expr(f"count({name}) AS non_null"),
            F.expr(f"count_if({name} IS NULL) AS null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    }
    return aggregate_to_rows(df, column_metadata, "column_name", "facts").select(
        "column_name", "facts.*"
    )


def model_dictionary(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the position, data type, description, and non-null and null counts of every stored model column.

    One row per model and column. Models missing from the warehouse are built first.
    """
    warehouse = warehouse or Warehouse(spark)
    build_missing_models(Shelter.at(spark, source), warehouse, MODELS.values())
    return labelled_union(
        "model", {name: _entries(warehouse.read(name)) for name in MODELS}
    )


def model_lineage(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Catalog each raw table and model with its layer, row count, test count, and upstream and downstream tables.

    Entries are generated from the same definitions the build uses, and overwrite the ``model_catalog`` table.
    The stays model is published as a view. Models missing from the warehouse are built first.
    """
    shelter, warehouse = Shelter.at(spark, source), warehouse or Warehouse(spark)
    build_missing_models(shelter, warehouse, MODELS.values())
    bronze_to_raw = {dataset.bronze_table: dataset.raw_table for dataset in DATASETS}
    parents = dict.fromkeys(bronze_to_raw.values(), ())
    upstream = dict.fromkeys(bronze_to_raw.values(), ())
    for name, model in MODELS.items():
        parents[name] = [bronze_to_raw.get(table, table) for table in model.inputs]
        upstream[name] = {
            table for parent in parents[name] for table in (parent, *upstream[parent])
        }

    def build_entry(
        name: str, layer: str, stored_as: str, description: str, test_count: int
    ) -> tuple:
        downstream = [other for other in upstream if name in upstream[other]]
        return (
            name,
            layer,
            stored_as,
            description,
            *map(sorted, (parents[name], upstream[name], downstream)),
            test_count,
        )

    entries = [
        build_entry(
            dataset.raw_table,
            "bronze",
            "source",
            f"The {dataset.name} as text: one row per delivered record.",
            0,
        )
        for dataset in DATASETS
    ] + [
        build_entry(
            name,
            model.layer,
            "view" if model is STAYS else "table",
            model.description,
            len(model.checks),
        )
        for name, model in MODELS.items()
    ]
    metadata_df = literal_table(spark, entries, _CATALOG_SCHEMA)
    tables = {dataset.raw_table: shelter.raw(dataset) for dataset in DATASETS}
    tables |= {name: warehouse.read(name) for name in MODELS}
    row_counts_df = labelled_union(
        "model",
        {name: aggregate(df, row_count="count(*)") for name, df in tables.items()},
    )
    catalog_df = metadata_df.join(row_counts_df, "model").select(
        *metadata_df.columns[:-1], "row_count", "tests"
    )
    return warehouse.replace(CATALOG_TABLE, catalog_df)

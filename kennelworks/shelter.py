"""A shelter's source tables and the layers derived from them, as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from kennelworks.datasets import DATASETS, INTAKES, OUTCOMES, Dataset
from kennelworks.operators.cleaning import clean, clean_without_dedup
from kennelworks.operators.fingerprints import deduplicate
from kennelworks.operators.frames import labelled_union
from kennelworks.operators.pairing import (
    STAY_ATTRIBUTES,
    EventTransform,
    catch_all_ids,
    completed_stays,
    visit_days,
)
from kennelworks.sources.tables import read_table
from kennelworks.warehouse import Warehouse

STAYS_TABLE = "animal_stays"


class Shelter:
    """Provides jobs with access to the source tables in ``folder``.

    Cleaned rows and stays are derived from the raw tables on demand, unless they are already
    materialized in the ``built`` warehouse. If no folder is given, that warehouse's bronze tables
    are used as the raw tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | None = None,
        built: Warehouse | None = None,
    ):
        self.spark = spark
        self.folder = None if folder is None else str(folder)
        self.built = built
        self._tables: dict[tuple[str, ...], DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, source: Source) -> Shelter:
        return source if isinstance(source, Shelter) else cls(spark, source)

    def table(self, name: str, columns: Sequence[str]) -> DataFrame:
        cache_key = (name, *columns)
        if cache_key not in self._tables:
            self._tables[cache_key] = read_table(self.spark, self.folder, name, columns)
        return self._tables[cache_key]

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return the raw records as string columns, including duplicates."""
        if self.folder is None and self.built is not None:
            return self.built.read(dataset.bronze_table).select(*dataset.raw_columns)
        return self.table(dataset.raw_table, dataset.raw_columns)

    def silver(self, dataset: Dataset, reads: Sequence[str] | None = None) -> DataFrame:
        """Return cleaned, deduplicated rows. Pass the required columns as ``reads`` to avoid shuffling the rest."""
        if self.is_built(dataset.silver_table):
            return self.built.read(dataset.silver_table).select(*dataset.silver_columns)
        if reads is None:
            return clean(self.raw(dataset), dataset)
        return deduplicate(self.cleaned(dataset), dataset.identity_columns, reads)

    def cleaned(self, dataset: Dataset) -> DataFrame:
        """Return cleaned rows that may include duplicates, saving a shuffle when deduplication is not needed."""
        if self.is_built(dataset.silver_table):
            return self.silver(dataset)
        return clean_without_dedup(self.raw(dataset), dataset)

    def visit_days(
        self,
        attributes: Sequence[str] = STAY_ATTRIBUTES,
        gather: EventTransform | None = None,
    ) -> DataFrame:
        """Return one row per animal and event date. Counts may include duplicate records."""
        return visit_days(
            self.cleaned(INTAKES), self.cleaned(OUTCOMES), attributes, gather
        )

    def stays(
        self,
        attributes: Sequence[str] = STAY_ATTRIBUTES,
        gather: EventTransform | None = None,
    ) -> DataFrame:
        """Return one row per completed stay, with its dates, its length and at least the given attributes."""
        if set(attributes) <= set(STAY_ATTRIBUTES) and self.is_built(STAYS_TABLE):
            return self.built.read(STAYS_TABLE)
        return completed_stays(self.visit_days(attributes, gather))

    def catch_all_ids(self) -> list[str]:
        """Return the heavily skewed IDs in the tables underlying `cleaned`. Only the ID column is read."""
        return catch_all_ids(
            (
                self.silver(dataset)
                if self.is_built(dataset.silver_table)
                else self.raw(dataset)
            )
            for dataset in DATASETS
        )

    def is_built(self, table: str) -> bool:
        return self.built is not None and self.built.exists(table)


Source = str | PathLike | Shelter


def union_datasets(build_df: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union the results for intakes and outcomes, labelled by a ``dataset`` column."""
    return labelled_union(
        "dataset", {dataset.name: build_df(dataset) for dataset in DATASETS}
    )


def union_silver_models(build_df: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union the results for each silver table, with the table name in a ``model`` column."""
    return labelled_union(
        "model", {dataset.silver_table: build_df(dataset) for dataset in DATASETS}
    )

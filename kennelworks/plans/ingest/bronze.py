"""Load raw CSV exports into the bronze tables, with every column as a string.

Bronze preserves the data as delivered, so nothing is cast, trimmed or deduplicated. Exports
arrive either as files in a folder or in the ``csv_exports`` table, which has one row per file.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import INTAKES, OUTCOMES, Dataset
from kennelworks.session import shuffle_partitions
from kennelworks.shelter import Shelter, Source
from kennelworks.sources import csv_files
from kennelworks.storage import Location, MissingInputError
from kennelworks.warehouse import StagedWrite, Warehouse

EXPORTS_TABLE = "csv_exports"
EXPORT_TYPES = {
    "file_id": "bigint",
    "source_name": "string",
    "dataset": "string",
    "csv_text": "string",
}

# The full dataset and the small test fixture. Every load must specify one of them.
FULL, FIXTURE = SOURCE_NAMES = ("full", "fixture")

_PART_EXPR = "IF(record IS NULL, 'loaded', 'malformed')"


def _validate_source_name(source_name: str) -> None:
    if source_name not in SOURCE_NAMES:
        raise ValueError(
            f"Unknown source '{source_name}'; choose one of: {', '.join(SOURCE_NAMES)}."
        )


def _replace_bronze(
    warehouse: Warehouse, dataset: Dataset, staged: StagedWrite
) -> DataFrame:
    warehouse.replace(
        dataset.malformed_table,
        staged.part("malformed", ["file_id", *csv_files.MALFORMED_COLUMNS]),
    )
    return warehouse.replace(
        dataset.bronze_table, staged.part("loaded", dataset.raw_columns)
    )


def load_files(
    files_df: DataFrame, dataset: Dataset, warehouse: Warehouse
) -> DataFrame:
    """Overwrite a bronze table with the records parsed from ``files_df`` (``file_id``, ``csv_text``) and return it.

    Records with more fields than their header go to the dataset's malformed table instead.
    """
    with warehouse.staging(
        csv_files.parse_files(files_df, dataset.raw_columns), F.expr(_PART_EXPR)
    ) as staged:
        return _replace_bronze(warehouse, dataset, staged)


def load_large_files(
    paths: list[str], dataset: Dataset, warehouse: Warehouse
) -> DataFrame:
    """Like `load_files`, for CSV files of any size. Each file is split across tasks, even with multiline fields."""
    with (
        csv_files.parsing_large_files(
            warehouse.spark, paths, dataset.raw_columns
        ) as records_df,
        warehouse.staging(
            records_df, F.expr(f"IF(piece IS NULL, {_PART_EXPR}, 'pieces')")
        ) as staged,
    ):
        staged.add(
            csv_files.assemble_multiline_records(
                staged.rows.filter("part = 'pieces'"), dataset.raw_columns
            ),
            F.expr(_PART_EXPR),
        )
        return _replace_bronze(warehouse, dataset, staged)


def load_folder(
    folder: str,
    source_name: str,
    dataset: Dataset,
    warehouse: Warehouse,
    *,
    large_files: bool = False,
) -> DataFrame:
    """Overwrite a bronze table from the CSV files of one source, 'full' or 'fixture'.

    Reads the files or folders in ``<folder>/<source_name>`` with 'intakes' or 'outcomes' in their
    name. Files can be any size: if one is too large to read whole, or ``large_files`` is set,
    every file is split across tasks.
    """
    _validate_source_name(source_name)
    spark = warehouse.spark
    export_dir = Location(warehouse.spark, folder, source_name)
    paths = [
        posixpath.join(export_dir.path, name)
        for name in export_dir.names()
        if dataset.name in name
    ]
    if not paths:
        raise MissingInputError(
            f"No file with '{dataset.name}' in its name was found in {export_dir.path}."
        )
    if large_files or not csv_files.can_read_whole_files(spark, paths):
        return load_large_files(paths, dataset, warehouse)
    return load_files(csv_files.read_whole_files(spark, paths), dataset, warehouse)


def load_exports(
    shelter: Shelter, source_name: str, dataset: Dataset, warehouse: Warehouse
) -> DataFrame:
    """Overwrite a bronze table from the files in ``csv_exports`` for one source, 'full' or 'fixture'."""
    _validate_source_name(source_name)
    exports_df = shelter.table(EXPORTS_TABLE, list(EXPORT_TYPES))
    files_df = exports_df.filter(
        (F.col("source_name") == source_name) & (F.col("dataset") == dataset.name)
    )
    # Skip the shuffle when the table already has enough input files to use the whole cluster.
    has_enough_files = len(exports_df.inputFiles()) >= shuffle_partitions(shelter.spark)
    return load_files(
        files_df if has_enough_files else csv_files.repartition_files(files_df),
        dataset,
        warehouse,
    )


def bronze_load_intakes(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the bronze intakes table from the full CSV exports, keeping duplicates.

    Fields are mapped to columns by each file's header. Short records are padded with nulls, and
    records with too many fields go to ``malformed_intakes`` with their file ID. Returns the new table.
    """
    return load_exports(
        Shelter.at(spark, source), FULL, INTAKES, warehouse or Warehouse(spark)
    )


def bronze_load_outcomes(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the bronze outcomes table from the full CSV exports, keeping duplicates.

    Fields are mapped to columns by each file's header. Short records are padded with nulls, and
    records with too many fields go to ``malformed_outcomes`` with their file ID. Returns the new table.
    """
    return load_exports(
        Shelter.at(spark, source), FULL, OUTCOMES, warehouse or Warehouse(spark)
    )

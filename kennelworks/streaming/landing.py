"""Streaming ingestion of CSV files into the bronze tables."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.batches import AVAILABLE_NOW, TriggerConfig, Sink, run_streams
from kennelworks.datasets import DATASETS
from kennelworks.operators.frames import aggregate
from kennelworks.plans.ingest.bronze import EXPORT_TYPES, EXPORTS_TABLE
from kennelworks.shelter import Shelter, Source
from kennelworks.sources.csv_files import (
    MALFORMED_COLUMNS,
    parse_files,
    repartition_files,
)
from kennelworks.sources.tables import file_stream, stream_table
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

LOG_TABLE = "load_log"
MALFORMED_TABLE = "malformed_records"

_DATASETS = {dataset.name: dataset for dataset in DATASETS}
_FILE_METADATA_COLUMNS = ("file_id", "source_name", "dataset")
_ALL_COLUMNS = tuple(
    dict.fromkeys(name for dataset in DATASETS for name in dataset.raw_columns)
)

# Source names are free text, so each bronze table's staged records are keyed by a hash.
_TARGET_KEY_EXPR = "sha2(to_json(struct(source_name, dataset)), 256)"


def _build_load_log(files: DataFrame, records_df: DataFrame) -> DataFrame:
    null_count_cases = " ".join(
        f"WHEN '{dataset.name}' THEN "
        + " + ".join(f"int({name} IS NULL)" for name in dataset.raw_columns)
        for dataset in DATASETS
    )
    record_stats_df = records_df.selectExpr(
        *_FILE_METADATA_COLUMNS,
        "record IS NULL AS loaded",
        f"CASE dataset {null_count_cases} END AS nulls",
    )
    return aggregate(
        record_stats_df.unionByName(
            files.select(*_FILE_METADATA_COLUMNS), allowMissingColumns=True
        ),
        _FILE_METADATA_COLUMNS,
        loaded_records="count_if(loaded)",
        rejected_records="count_if(NOT loaded)",
        null_fields="sum(IF(loaded, nulls, 0))",
    )


def land_files(warehouse: Warehouse, files: DataFrame, label: str) -> None:
    """Append the files' records to the bronze tables in their source's section, then log each file.

    A single job parses and writes the whole batch, regardless of the number of sources. The load log is
    computed from the staged rows and written last, so a logged file is always fully loaded.
    """
    records_df = parse_files(
        repartition_files(files), _ALL_COLUMNS, _FILE_METADATA_COLUMNS
    )
    with warehouse.staging(
        records_df, F.expr(f"IF(record IS NULL, {_TARGET_KEY_EXPR}, 'malformed')")
    ) as staged:
        load_log_df = materialize(_build_load_log(files, staged.rows))
        warehouse.append(
            MALFORMED_TABLE,
            staged.part("malformed", [*_FILE_METADATA_COLUMNS, *MALFORMED_COLUMNS]),
            label,
        )
        for source_name, dataset_name, target_key in (
            load_log_df.selectExpr("source_name", "dataset", _TARGET_KEY_EXPR)
            .distinct()
            .toLocalIterator()
        ):
            partition = staged.part(
                target_key, ["file_id", *_DATASETS[dataset_name].raw_columns]
            )
            warehouse.section(source_name).append(
                _DATASETS[dataset_name].bronze_table, partition, label
            )
    warehouse.append(LOG_TABLE, load_log_df, label)


def _stream_landing_files(
    spark: SparkSession, folder: str, pace: TriggerConfig
) -> DataFrame:
    """Stream the CSV files in ``<folder>/<source name>/``, extracting the dataset from each file name."""
    reader = file_stream(spark, pace.files_per_batch)
    path = F.col("_metadata.file_path")
    return reader.text(
        posixpath.join(folder, "*"), wholetext=True, pathGlobFilter="*.csv"
    ).select(
        path.alias("file_id"),
        F.split_part(path, F.lit("/"), F.lit(-2)).alias("source_name"),
        F.regexp_extract("_metadata.file_name", "|".join(_DATASETS), 0).alias(
            "dataset"
        ),
        F.col("value").alias("csv_text"),
    )


def stream_csv_landing(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    csv_folder: str = "",
) -> DataFrame:
    """Ingest each incoming CSV file exactly once and return the log of loaded and rejected record counts.

    Files arrive as rows of ``csv_exports`` or are moved into ``<csv_folder>/<source name>/``. They are
    parsed with the same rules as the batch load and appended to the bronze table for their source and
    dataset. Files for unknown datasets are ignored. Files with no records still get a log row.
    """
    shelter = Shelter.at(spark, source)
    section = (warehouse or Warehouse(spark)).section("landing")
    if csv_folder:
        incoming_df = _stream_landing_files(spark, csv_folder, pace)
    else:
        incoming_df = stream_table(
            spark, shelter.folder, EXPORTS_TABLE, EXPORT_TYPES, pace.files_per_batch
        )
    files_df = incoming_df.filter(F.col("dataset").isin(*_DATASETS))
    run_streams(section, pace, Sink(LOG_TABLE, files_df, partial(land_files, section)))
    return section.read(LOG_TABLE)

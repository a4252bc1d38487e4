"""Readers for source tables at ``<folder>/<name>.parquet``, either a single file or a folder of files."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kennelworks.storage import Location, MissingInputError

# Default row limit for manually maintained rule and test tables, whose rows become query plan expressions.
MAX_SETTINGS_ROWS = 10_000


def _locate_table(spark: SparkSession, folder: str | None, name: str) -> Location:
    if folder is None:
        raise MissingInputError(
            f"Source table '{name}' is needed, but no folder of source tables was given."
        )
    location = Location(spark, folder, f"{name}.parquet")
    if not location.exists():
        raise MissingInputError(
            f"Source table '{name}' was not found at {location.path}."
        )
    return location


def read_table(
    spark: SparkSession, folder: str | None, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of a source table. Raise `MissingInputError` naming any missing table or columns."""
    df = spark.read.parquet(_locate_table(spark, folder, name).path)
    actual_columns = df.columns
    missing = [column for column in columns if column not in actual_columns]
    if missing:
        raise MissingInputError(
            f"Source table '{name}' in {folder} lacks the columns: {', '.join(missing)}."
        )
    return df if actual_columns == list(columns) else df.select(*columns)


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for new files of any age. By default, Spark skips those a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    folder: str | None,
    name: str,
    column_types: Mapping[str, str],
    files_per_batch: int,
) -> DataFrame:
    """Read a source table as a stream that processes each file once. Its folder may initially be empty."""
    location = _locate_table(spark, folder, name)
    if any(not entry.startswith((".", "_")) for entry in location.names()):
        # Validate the columns first, because a stream would silently read a missing column as null.
        read_table(spark, folder, name, list(column_types))
    # A file stream requires a folder or a glob, so pass a single file as a glob pattern.
    path = (
        location.path
        if location.is_folder()
        else posixpath.join(folder, f"{{{name}.parquet}}")
    )
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )
    return file_stream(spark, files_per_batch).schema(schema).parquet(path)


def collect_settings_rows(
    settings_df: DataFrame, name: str, limit: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect a settings table to the driver. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = settings_df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Table '{name}' holds settings and has over {limit} rows; raise the job's limit to use it."
        )
    return rows

"""Shared helpers for document tables, which have ``doc_id``, ``text`` and arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennelworks.operators.ranking import add_row_numbers
from kennelworks.session import using_settings
from kennelworks.storage import materialize

_KNOWN_COLUMNS = ("doc_id", "text")

STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(rows: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files and read it back."""
    with using_settings(rows.sparkSession, STORAGE_CONF):
        return materialize(rows, lasting=lasting)


def wrap_documents(docs_df: DataFrame) -> DataFrame:
    """Keep ``doc_id`` and ``text``, and nest the remaining columns in ``others`` to avoid name collisions."""
    names = [
        name if name.lower() in _KNOWN_COLUMNS else f"column_{i}"
        for i, name in enumerate(docs_df.columns)
    ]
    extras = [name for name in names if name.startswith("column_")]
    return docs_df.toDF(*names).select(
        "doc_id", "text", (F.struct(*extras) if extras else F.lit(0)).alias("others")
    )


def unwrap_documents(wrapped_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the original columns of rows produced by ``wrap_documents(original_df)``."""
    return wrapped_df.select(
        *(
            F.col(
                name if name.lower() in _KNOWN_COLUMNS else f"others.column_{i}"
            ).alias(name)
            for i, name in enumerate(original_df.columns)
        )
    )


def has_unique_ids(docs_df: DataFrame) -> bool:
    return (
        docs_df.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .isEmpty()
    )


def with_unique_keys(docs_df: DataFrame) -> DataFrame:
    """Wrap documents and add a unique ``key`` column that preserves ``doc_id`` order.

    The key is ``doc_id`` itself if all IDs are unique and non-null. Otherwise it is a row number
    ordered by ``doc_id`` (nulls last), with ties broken by the text hash.
    """
    wrapped_df = wrap_documents(docs_df)
    if has_unique_ids(wrapped_df):
        return wrapped_df.withColumn("key", F.col("doc_id").cast("long"))
    numbered_df = add_row_numbers(
        wrapped_df, [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    )
    return numbered_df.withColumnRenamed("position", "key")

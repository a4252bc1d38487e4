"""Merge monthly deliveries of new intake records into the silver table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.batches import SINGLE_BATCH, process_new_files, stream_feed
from kennelworks.datasets import INTAKES, Dataset
from kennelworks.functions.times import truncate_to_month
from kennelworks.operators.cleaning import (
    clean,
    parse_valid_rows,
    get_rejected_rows,
    standardize,
)
from kennelworks.operators.frames import aggregate
from kennelworks.operators.joins import null_safe_join
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

DELIVERIES_TABLE = "merged_deliveries"


def _sort_by_date(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Sort deduplicated silver rows by date. The secondary hash key lets a skewed date span multiple partitions."""
    return rows.orderBy(dataset.date_column, F.xxhash64(*dataset.identity_columns))


def merge_deliveries(
    warehouse: Warehouse, dataset: Dataset, records: DataFrame, label: str | None = None
) -> None:
    """Append rows missing from the silver table, each tagged with the earliest month in which it was received.

    This is equivalent to merging the monthly deliveries in order, but takes a single pass for any number of them.
    ``merged_deliveries`` logs the number of records processed per write label and load month.
    """
    table = dataset.silver_table
    identity_columns = dataset.identity_columns
    records = records.withColumn(
        "load_month", truncate_to_month(F.to_date("received_at"))
    )
    deduplicated = aggregate(
        parse_valid_rows(records, dataset, ["load_month"]),
        identity_columns,
        load_month="min(load_month)",
    )
    delivery_counts = aggregate(
        records,
        [F.lit(label).cast("string").alias("label"), "load_month"],
        records="count(*)",
    )
    incoming, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(materialize, deduplicated),
            partial(
                warehouse.upsert,
                f"rejected_{dataset.feed_table}",
                get_rejected_rows(records, dataset),
                ["record_id"],
                label,
            ),
            partial(warehouse.append, DELIVERIES_TABLE, delivery_counts, label),
        ],
    )
    existing = warehouse.touched_by(
        table, incoming, [dataset.date_column, *identity_columns]
    ).select(*identity_columns)
    new_rows = standardize(
        null_safe_join(incoming, existing, identity_columns, "left_anti"),
        dataset,
        ["load_month"],
    )
    warehouse.append(
        table, new_rows, label, tidy=partial(_sort_by_date, dataset=dataset)
    )


def silver_incremental_merge(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the intake feed into the silver intakes table; ``load_month`` identifies each row's delivery.

    The table is built from the raw intakes if it is missing, and is never rebuilt. The merge is insert-only,
    so a resent record is a no-op and a correction becomes an additional row. Unparseable feed records go to
    ``rejected_intake_feed``. Each run reads only new feed files and, because the table is sorted by date,
    only the stored rows near their dates. Returns the full table.
    """
    shelter = Shelter.at(spark, source)
    warehouse = warehouse or Warehouse(spark)
    if not warehouse.exists(INTAKES.silver_table):
        warehouse.replace(
            INTAKES.silver_table,
            _sort_by_date(clean(shelter.raw(INTAKES), INTAKES), INTAKES),
        )
    feed = stream_feed(shelter, INTAKES, SINGLE_BATCH)
    process_new_files(
        shelter,
        warehouse,
        INTAKES.silver_table,
        feed,
        partial(merge_deliveries, warehouse, INTAKES),
    )
    intakes = warehouse.read(INTAKES.silver_table)
    return (
        intakes
        if "load_month" in intakes.columns
        else intakes.withColumn("load_month", F.lit(None).cast("date"))
    )

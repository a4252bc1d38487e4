"""Upsert late-arriving and corrected outcome records into a stored copy of the raw outcomes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.batches import SINGLE_BATCH, process_new_files, stream_feed
from kennelworks.datasets import OUTCOMES
from kennelworks.operators.frames import aggregate
from kennelworks.operators.ranking import top_n_per_group
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

CORRECTED_TABLE = "corrected_outcomes"
UNIDENTIFIED_TABLE = "unidentified_outcomes"

# An event is identified by the raw string values of these columns. The stored table is sorted by the first.
EVENT_KEY = ["datetime", "animal_id"]

# These columns order the versions of an event; the greatest is the latest.
VERSION_COLUMNS = ("received_at", "record_id")


def copy_raw_outcomes(raw_outcomes: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the corrected table. Raw rows have a null version, so any feed record supersedes them."""
    null_version_exprs = (
        "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
        "CAST(NULL AS BIGINT) AS record_id",
    )
    # Records are already roughly in time order, so sorting within partitions is enough and avoids a shuffle.
    sorted_outcomes = raw_outcomes.sortWithinPartitions(EVENT_KEY[0])
    warehouse.replace(
        CORRECTED_TABLE,
        sorted_outcomes.selectExpr("*", *null_version_exprs, "'kept' AS change_type"),
    )


def apply_corrections(
    warehouse: Warehouse, feed: DataFrame, label: str | None = None
) -> None:
    """Upsert the latest version of each event in ``feed``, replacing all stored rows for that event.

    The table stores each row's version and only newer versions are applied, so the feed can be split into
    any batches, arrive out of order or be replayed. Records with an incomplete event key are quarantined.
    """
    has_event_key = F.isnotnull("animal_id") & F.isnotnull("datetime")
    ranked = top_n_per_group(
        feed.filter(has_event_key),
        EVENT_KEY,
        [F.desc(name) for name in VERSION_COLUMNS],
        1,
    )
    latest_records, _ = run_concurrently(
        warehouse.spark,
        [
            partial(materialize, ranked.drop("position")),
            partial(
                warehouse.upsert,
                UNIDENTIFIED_TABLE,
                feed.filter(~has_event_key),
                ["record_id"],
                label,
            ),
        ],
    )

    version_expr = f"struct({', '.join(VERSION_COLUMNS)})"
    stored_versions = aggregate(
        warehouse.touched_by(CORRECTED_TABLE, latest_records, EVENT_KEY),
        EVENT_KEY,
        stored_version=f"max({version_expr})",
        was_raw="any(change_type <> 'inserted')",
    )
    newer_records = latest_records.join(stored_versions, EVENT_KEY, "left").filter(
        f"stored_version IS NULL OR {version_expr} > stored_version"
    )
    changes = newer_records.selectExpr(
        *latest_records.columns, "IF(was_raw, 'updated', 'inserted') AS change_type"
    )
    warehouse.upsert(CORRECTED_TABLE, changes, EVENT_KEY, label)


def outcome_corrections_upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the outcome feed to the raw outcomes, marking each row 'kept', 'updated' or 'inserted'.

    The raw table is not modified: the first run copies it to ``corrected_outcomes``, where the latest
    feed record for an animal ID and timestamp replaces all rows for that event. No cleaning is applied.
    Feed records without an ID or timestamp go to ``unidentified_outcomes``. Each run reads only new feed
    files and the stored rows near their timestamps. Returns the full table.
    """
    shelter = Shelter.at(spark, source)
    warehouse = warehouse or Warehouse(spark)
    if not warehouse.exists(CORRECTED_TABLE):
        copy_raw_outcomes(shelter.raw(OUTCOMES), warehouse)
    feed = stream_feed(shelter, OUTCOMES, SINGLE_BATCH)
    process_new_files(
        shelter, warehouse, CORRECTED_TABLE, feed, partial(apply_corrections, warehouse)
    )
    return warehouse.read(CORRECTED_TABLE).select(
        *OUTCOMES.raw_columns, "record_id", "change_type"
    )

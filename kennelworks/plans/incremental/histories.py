"""Stored per-animal histories of visit days, used to recompute an animal's stays when a new record arrives.

The histories are sorted by animal ID, so a batch reads only the parts of the table that contain its animals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kennelworks.batches import TriggerConfig, stream_feed
from kennelworks.datasets import DATASETS
from kennelworks.operators.cleaning import clean_without_dedup
from kennelworks.operators.pairing import (
    STAY_ATTRIBUTES,
    STAY_KEY,
    completed_stays,
    merge_visit_days,
    visit_events,
)
from kennelworks.shelter import STAYS_TABLE, Shelter
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse, as_upsert

VISIT_DAYS_TABLE = "visit_days"


def stream_visit_events(
    shelter: Shelter,
    trigger: TriggerConfig,
    attributes: Sequence[str] = STAY_ATTRIBUTES,
) -> DataFrame:
    intakes, outcomes = (
        clean_without_dedup(stream_feed(shelter, dataset, trigger), dataset)
        for dataset in DATASETS
    )
    return visit_events(intakes, outcomes, attributes)


def initialize_histories(
    warehouse: Warehouse, visit_days: DataFrame, label: str | None = None
) -> DataFrame:
    return warehouse.replace(VISIT_DAYS_TABLE, visit_days.orderBy("animal_id"), label)


def merge_events_into_histories(
    warehouse: Warehouse, events: DataFrame, label: str
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to the stored histories and return the affected animals' stays before and after it."""
    visit_days = merge_visit_days(events).sortWithinPartitions("animal_id")
    new_days = warehouse.append(
        VISIT_DAYS_TABLE,
        visit_days,
        label,
        tidy=lambda df: merge_visit_days(df).orderBy("animal_id"),
    )
    if not warehouse.exists(VISIT_DAYS_TABLE, before=label):
        return completed_stays(new_days.limit(0)), completed_stays(new_days)
    existing_days = materialize(
        merge_visit_days(
            warehouse.touched_by(
                VISIT_DAYS_TABLE, new_days, ["animal_id"], before=label
            )
        )
    )
    # Both inputs are pre-aggregated, so even a catch-all ID has at most two rows per day, and all steps can share one shuffle by ID.
    return completed_stays(existing_days), completed_stays(
        merge_visit_days(existing_days.unionByName(new_days).repartition("animal_id"))
    )


def apply_stay_changes(
    changes: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Insert, update or delete stored stays according to each row's ``change_type``."""
    warehouse.upsert(STAYS_TABLE, as_upsert(changes), STAY_KEY, label)

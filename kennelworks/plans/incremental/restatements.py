"""Restate stored stays and monthly metrics to reflect new and late-arriving records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.batches import SINGLE_BATCH, process_new_files, stream_feed
from kennelworks.datasets import DATASETS, Dataset
from kennelworks.functions.times import truncate_to_month
from kennelworks.operators.cleaning import parse_valid_rows
from kennelworks.operators.fingerprints import fingerprint
from kennelworks.operators.frames import aggregate, sum_by, union_all
from kennelworks.operators.joins import (
    to_change_records,
    null_safe_join,
    diff_snapshots,
)
from kennelworks.operators.metrics import compute_monthly_flow
from kennelworks.operators.pairing import (
    STAY_KEY,
    completed_stays,
    preaggregate_hot_ids,
    pair_visit_days,
)
from kennelworks.plans.incremental.histories import (
    VISIT_DAYS_TABLE,
    apply_stay_changes,
    stream_visit_events,
    merge_events_into_histories,
    initialize_histories,
)
from kennelworks.plans.models.definitions import CAPACITY_TRENDS, STAYS
from kennelworks.session import using_settings
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

STAY_CHANGES_TABLE = "animal_stay_changes"
COUNTED_TABLE = "counted_events"
COUNTS_TABLE = "monthly_event_counts"

# A labelled initial write does not count as a rebuild, so the table keeps the state it was built from.
_START = "start"

# Pairing leaves the old and new stays co-partitioned by ID. This lets Spark join them on ID and date without a shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}

_EVENT_COLUMNS = ["day", "is_intake", "row"]
_COUNT_KEY = ["month", "is_intake", "added"]


def _state_section(warehouse: Warehouse, table: str) -> Warehouse:
    """Return the warehouse section holding a table's incremental state. Rebuilding the table starts a new section."""
    return warehouse.section(f"{table}-{warehouse.generation(table)}")


def stays_incremental_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recompute stays for only the animals in the feeds and return the resulting changes.

    A late-arriving record can shorten, split or remove an existing stay, so the animal's full history is
    paired again. Returns one row per stay 'inserted', 'updated' or 'deleted' (with its old values) since
    the stays were built from the raw tables, so a rerun returns the same result.

    Only the first run reads the raw tables. Later runs read new feed files and the stored histories of
    the affected animals, and log the old and new version of each changed stay.
    """
    shelter, warehouse = Shelter.at(spark, source), warehouse or Warehouse(spark)
    state = _state_section(warehouse, STAYS.name)

    def repartition_by_id_range(events: DataFrame) -> DataFrame:
        return preaggregate_hot_ids(events, shelter.catch_all_ids()).repartitionByRange(
            "animal_id"
        )

    if not state.exists(VISIT_DAYS_TABLE):
        # Merging visit days, sorting the histories and pairing the initial stays all share one shuffle.
        visit_days = shelter.visit_days(gather=repartition_by_id_range)
        initialize_histories(
            state,
            visit_days if warehouse.exists(STAYS.name) else pair_visit_days(visit_days),
        )
    if not warehouse.exists(STAYS.name):
        warehouse.replace(
            STAYS.name, completed_stays(state.read(VISIT_DAYS_TABLE)), _START
        )

    def refresh_stays(events: DataFrame, label: str) -> None:
        diff = diff_snapshots(
            *merge_events_into_histories(state, events, label), STAY_KEY
        ).withColumn("applied_at", F.current_timestamp())
        with using_settings(state.spark, _COPARTITIONED_JOIN_SETTINGS):
            logged_changes = state.append(STAY_CHANGES_TABLE, diff, label)
        apply_stay_changes(to_change_records(logged_changes), warehouse, label)

    process_new_files(
        shelter,
        warehouse,
        STAYS.name,
        stream_visit_events(shelter, SINGLE_BATCH),
        refresh_stays,
    )
    if not state.exists(STAY_CHANGES_TABLE):
        return warehouse.read(STAYS.name).selectExpr("'' AS change_type", "*").limit(0)
    net_changes = aggregate(
        state.read(STAY_CHANGES_TABLE),
        STAY_KEY,
        old="min_by(old, applied_at)",
        new="max_by(new, applied_at)",
    )
    return to_change_records(net_changes.filter("NOT (old <=> new)"))


def _fingerprint_events(read_records: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Return each valid record's ``day``, ``is_intake`` flag and a fingerprint of its cleaned values (``row``)."""
    return union_all(
        parse_valid_rows(read_records(dataset), dataset).select(
            F.col(dataset.date_column).alias("day"),
            F.lit(dataset.event == "intake").alias("is_intake"),
            fingerprint(dataset.identity_columns).alias("row"),
        )
        for dataset in DATASETS
    )


def _monthly_counts(events: DataFrame, added: bool) -> DataFrame:
    keyed_events = events.withColumns(
        {"month": truncate_to_month("day"), "added": F.lit(added)}
    )
    return aggregate(
        keyed_events,
        _COUNT_KEY,
        intakes="count_if(is_intake)",
        outcomes="count_if(NOT is_intake)",
    )


def capacity_restatement(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restate the monthly capacity table with the feed records and report how each month changed.

    Resent records are deduplicated, while a correction counts as an additional row. Each month is 'new', 'restated'
    or 'unchanged' relative to the raw tables; a late-arriving record also restates all later months through the
    running total. Changed months, including the null-month rows, are upserted into the stored table.

    Only the first run reads the raw tables. It stores a fingerprint of each counted record, sorted by
    day, so later runs read only new feed files and the fingerprints for the affected days.
    """
    shelter, warehouse = Shelter.at(spark, source), warehouse or Warehouse(spark)
    table = CAPACITY_TRENDS.name
    state = _state_section(warehouse, CAPACITY_TRENDS.name)
    if not state.exists(COUNTS_TABLE):
        counted_events = state.replace(
            COUNTED_TABLE,
            _fingerprint_events(shelter.raw).distinct().orderBy(*_EVENT_COLUMNS),
        )
        state.replace(COUNTS_TABLE, _monthly_counts(counted_events, added=False))
    if not warehouse.exists(table):
        warehouse.replace(table, compute_monthly_flow(state.read(COUNTS_TABLE)), _START)

    def restate_capacity(events: DataFrame, label: str) -> None:
        events = materialize(events.distinct())
        new_events = null_safe_join(
            events,
            state.touched_by(COUNTED_TABLE, events, _EVENT_COLUMNS),
            _EVENT_COLUMNS,
            "left_anti",
        )
        appended_events = state.append(
            COUNTED_TABLE,
            new_events,
            label,
            tidy=lambda df: df.orderBy(*_EVENT_COLUMNS),
        )
        counts = sum_by(
            [state.read(COUNTS_TABLE), _monthly_counts(appended_events, added=True)],
            _COUNT_KEY,
        )
        after = compute_monthly_flow(state.replace(COUNTS_TABLE, counts, label))
        # The two undated rows share a null key, so all rows for a month are always upserted together.
        changed_months = after.subtract(warehouse.read(table)).select("month")
        warehouse.upsert(
            table,
            null_safe_join(after, changed_months, ["month"], "left_semi"),
            ["month"],
            label,
        )

    event_stream = _fingerprint_events(
        lambda dataset: stream_feed(shelter, dataset, SINGLE_BATCH)
    )
    process_new_files(shelter, warehouse, table, event_stream, restate_capacity)

    counts = state.read(COUNTS_TABLE).filter("month IS NOT NULL")
    before = compute_monthly_flow(counts.filter("NOT added"))
    after = compute_monthly_flow(counts)
    baseline = before.select(
        "month", F.struct("intakes", "outcomes", "cumulative_net_change").alias("old")
    )
    return after.join(baseline, "month", "left").selectExpr(
        *after.columns,
        "intakes - zeroifnull(old.intakes) AS added_intakes",
        "outcomes - zeroifnull(old.outcomes) AS added_outcomes",
        """CASE WHEN old IS NULL THEN 'new'
                WHEN old = struct(intakes, outcomes, cumulative_net_change) THEN 'unchanged'
                ELSE 'restated' END AS status""",
    )

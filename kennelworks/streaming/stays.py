"""Streaming jobs that maintain stays, adoption metrics and alerts from the live feeds.

A record that arrives years late can still shorten, split or remove a stay, so an animal's history
can never expire. It is stored in tables rather than in per-key streaming state: each micro-batch
is first reduced with map-side aggregation, to handle the skew from a catch-all id, and then only
the histories of the animals in that batch are reprocessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    run_streams,
    stream_feed,
)
from kennelworks.datasets import DATASETS, INTAKES, LONG_STAY_DAYS, OUTCOMES, Dataset
from kennelworks.functions.times import date_part
from kennelworks.operators.cleaning import flag_malformed
from kennelworks.operators.frames import aggregate, sum_by, union_all
from kennelworks.operators.joins import get_changed_rows
from kennelworks.operators.metrics import (
    ADOPTION_ATTRIBUTES,
    SEGMENT,
    adoption_metrics,
    adoption_totals,
)
from kennelworks.operators.pairing import STAY_KEY, completed_stays
from kennelworks.plans.incremental.histories import (
    apply_stay_changes,
    stream_visit_events,
    merge_events_into_histories,
    initialize_histories,
)
from kennelworks.plans.models.definitions import ADOPTION_METRICS, STAYS
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse, as_upsert

TOTALS_TABLE = "adoption_totals"
LAST_SEEN_TABLE = "last_seen"
OPEN_VISITS_TABLE = "open_visits"
LATEST_RECEIPT_TABLE = "latest_receipt"
ALERTS_TABLE = "long_stay_alerts"


def stream_animal_stays(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Pair feed records into stays incrementally, updating stored stays for late-arriving records.

    After every micro-batch, the table in the 'live-stays' section equals ``animal_stays`` over all feed
    records so far, regardless of arrival order. An outcome may arrive before its intake.
    """
    section = (warehouse or Warehouse(spark)).section("live-stays")

    def process_batch(events: DataFrame, label: str) -> None:
        old_stays, new_stays = merge_events_into_histories(section, events, label)
        apply_stay_changes(
            get_changed_rows(old_stays, new_stays, STAY_KEY), section, label
        )

    run_streams(
        section,
        pace,
        Sink(
            STAYS.name,
            stream_visit_events(Shelter.at(spark, source), pace),
            process_batch,
        ),
    )
    return section.read(STAYS.name)


def stream_adoption_metrics(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Initialize adoption metrics from the raw tables and update them incrementally from the feeds.

    Each micro-batch retracts its animals' old stays from the stored totals and adds their new ones, so a
    feed outcome can close a raw intake, and a breed can drop back below the minimum. The tables are in
    the 'live-adoption' section.
    """
    shelter = Shelter.at(spark, source)
    section = (warehouse or Warehouse(spark)).section("live-adoption")

    def write_metrics(totals: DataFrame, label: str | None = None) -> None:
        section.replace(
            ADOPTION_METRICS.name,
            adoption_metrics(section.replace(TOTALS_TABLE, totals, label)),
            label,
        )

    def process_batch(events: DataFrame, label: str) -> None:
        old_totals, new_totals = map(
            adoption_totals, merge_events_into_histories(section, events, label)
        )
        retractions = old_totals.withColumns(
            {name: -F.col(name) for name in old_totals.columns if name not in SEGMENT}
        )
        totals = sum_by(
            [section.read(TOTALS_TABLE, before=label), retractions, new_totals], SEGMENT
        )
        write_metrics(totals.filter("total_stays > 0"), label)

    if not section.exists(ADOPTION_METRICS.name):
        history = initialize_histories(section, shelter.visit_days(ADOPTION_ATTRIBUTES))
        write_metrics(adoption_totals(completed_stays(history)))
    run_streams(
        section,
        pace,
        Sink(
            ADOPTION_METRICS.name,
            stream_visit_events(shelter, pace, ADOPTION_ATTRIBUTES),
            process_batch,
        ),
    )
    return section.read(ADOPTION_METRICS.name)


def _to_feed_events(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one event per record. Malformed records get a null id, but their received date still counts."""

    def to_events(records: DataFrame, dataset: Dataset) -> DataFrame:
        return flag_malformed(records, dataset).select(
            F.expr("IF(unreadable, NULL, animal_id) AS animal_id"),
            date_part(F.col("datetime")).alias(dataset.date_column),
            F.to_date("received_at").alias("received_date"),
        )

    return to_events(intakes, INTAKES).unionByName(
        to_events(outcomes, OUTCOMES), allowMissingColumns=True
    )


def _latest(sightings: DataFrame) -> DataFrame:
    max_date_exprs = {
        name: f"max({name})"
        for name in ("intake_date", "outcome_date", "received_date")
    }
    return aggregate(sightings, ["animal_id"], **max_date_exprs)


def _latest_by_id(sightings: DataFrame) -> DataFrame:
    return _latest(sightings).orderBy("animal_id")


def _open_visits(latest_dates: DataFrame) -> DataFrame:
    in_care = "animal_id IS NOT NULL AND intake_date IS NOT NULL AND (outcome_date >= intake_date) IS NOT TRUE"
    return latest_dates.filter(in_care).select("animal_id", "intake_date")


def stream_long_stay_alerts(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: int = LONG_STAY_DAYS,
) -> DataFrame:
    """Maintain alerts for animals in care for at least ``threshold`` days, as of the feeds' latest received date.

    An animal is in care if its latest intake, in the raw tables or the feeds, has no outcome on or
    after it. An outcome or a newer intake retracts its alert, however late it arrives. The tables are in
    the 'live-alerts' section.
    """
    shelter = Shelter.at(spark, source)
    section = (warehouse or Warehouse(spark)).section("live-alerts")

    def process_batch(sightings: DataFrame, label: str) -> None:
        batch_dates = section.append(
            LAST_SEEN_TABLE, _latest(sightings), label, tidy=_latest_by_id
        )
        valid_dates = batch_dates.filter("animal_id IS NOT NULL")
        previous_dates = materialize(
            _latest(
                section.touched_by(
                    LAST_SEEN_TABLE, valid_dates, ["animal_id"], before=label
                )
            )
        )
        changes = get_changed_rows(
            _open_visits(previous_dates),
            _open_visits(_latest(previous_dates.unionByName(valid_dates))),
            ["animal_id"],
        )
        section.upsert(OPEN_VISITS_TABLE, as_upsert(changes), ["animal_id"], label)
        received_dates = [
            batch_dates.select("received_date"),
            *(
                [section.read(LATEST_RECEIPT_TABLE)]
                if section.exists(LATEST_RECEIPT_TABLE)
                else []
            ),
        ]
        latest_received = aggregate(
            union_all(received_dates), received_date="max(received_date)"
        )
        as_of_date = section.replace(
            LATEST_RECEIPT_TABLE, latest_received, label
        ).scalar()
        # Recompute all open visits, since days in care also grow for animals outside this batch.
        open_visits = section.read(OPEN_VISITS_TABLE).withColumns(
            {
                "alert_date": F.date_add("intake_date", threshold),
                "days_in_care": F.datediff(as_of_date, "intake_date"),
            }
        )
        section.replace(
            ALERTS_TABLE, open_visits.filter(F.col("days_in_care") >= threshold), label
        )

    if not section.exists(OPEN_VISITS_TABLE):
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        history = _to_feed_events(
            *(
                shelter.raw(dataset).withColumn("received_at", null_timestamp)
                for dataset in DATASETS
            )
        )
        initial_dates = section.replace(LAST_SEEN_TABLE, _latest_by_id(history))
        section.replace(OPEN_VISITS_TABLE, _open_visits(initial_dates))
    event_stream = _to_feed_events(
        *(stream_feed(shelter, dataset, pace) for dataset in DATASETS)
    )
    run_streams(section, pace, Sink(ALERTS_TABLE, event_stream, process_batch))
    return section.read(ALERTS_TABLE)

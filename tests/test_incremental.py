"""Tests that incremental jobs produce the same tables regardless of feed batching or interruptions."""

from __future__ import annotations

import pytest

from kennelworks.datasets import DATASETS, OUTCOMES
from kennelworks.plans.incremental.corrections import outcome_corrections_upsert
from kennelworks.plans.incremental.deliveries import silver_incremental_merge
from kennelworks.plans.incremental.restatements import (
    capacity_restatement,
    stays_incremental_refresh,
)
from kennelworks.plans.models.tables import animal_stays, silver_intakes
from kennelworks.streaming.stays import stream_adoption_metrics, stream_long_stay_alerts
from kennelworks.warehouse import Warehouse
from tests.comparing import assert_matches_statement, assert_same_rows, sql_rows
from tests.odd_records import edge_case_tables
from tests.plans import counting_rows_read, counting_rows_shuffled
from tests.records import add_file, day, intake, outcome, as_feed_record, write_tables
from tests.stops import stopped_after


@pytest.fixture(scope="module")
def caught_up_tables(tmp_path_factory):
    """Write the edge-case tables with each feed appended to its raw table."""
    tables = edge_case_tables()
    raw_tables = {
        dataset.raw_table: tables[dataset.raw_table] + tables[dataset.feed_table]
        for dataset in DATASETS
    }
    return write_tables(tmp_path_factory.mktemp("caught-up"), **raw_tables)


def test_interrupted_merge_resumes_and_merges_each_delivery_once(
    spark, warehouse, awkward_tables
):
    for table in ("merged_deliveries", "silver_intakes"):
        with stopped_after(table):
            silver_incremental_merge(spark, awkward_tables, warehouse)
    merged_df = silver_incremental_merge(spark, awkward_tables, warehouse)
    assert_matches_statement(merged_df, awkward_tables, "silver_incremental_merge")
    deliveries_query = "SELECT date_trunc('month', received_at)::DATE, count(*) FROM intake_feed GROUP BY ALL"
    assert_same_rows(
        warehouse.read("merged_deliveries").drop("label"),
        sql_rows(awkward_tables, deliveries_query),
    )


def test_merges_new_row_despite_hash_collision(spark, tmp_path):
    # Spark's hash function skips nulls, so these two rows collide.
    write_tables(
        tmp_path,
        raw_intakes=[intake(color="Amber")],
        intake_feed=[as_feed_record(intake(name="Amber"), 1, on=1)],
    )
    assert_same_rows(
        silver_incremental_merge(spark, tmp_path).select("color", "name"),
        [("Amber", None), (None, "Amber")],
    )


def test_merge_reprocesses_month_after_late_records_or_table_rebuild(
    spark, warehouse, tmp_path
):
    write_tables(
        tmp_path,
        raw_intakes=[intake("A1")],
        intake_feed=[as_feed_record(intake("A2"), 1, on=40)],
    )
    silver_incremental_merge(spark, tmp_path, warehouse)
    late_records = [
        intake("A1"),
        intake("A2"),
        intake("A3"),
        intake("A4", age_upon_intake="two years"),
    ]
    add_file(
        tmp_path,
        "intake_feed",
        [as_feed_record(record, 2 + i, on=41) for i, record in enumerate(late_records)],
    )

    expected = [("A1", None), ("A2", day(32)), ("A3", day(32))]
    assert_same_rows(
        silver_incremental_merge(spark, tmp_path, warehouse).select(
            "animal_id", "load_month"
        ),
        expected,
    )
    silver_intakes(spark, tmp_path, warehouse)
    assert_same_rows(
        silver_incremental_merge(spark, tmp_path, warehouse).select(
            "animal_id", "load_month"
        ),
        expected,
    )
    assert_same_rows(
        warehouse.read("rejected_intake_feed").select("animal_id", "reason"),
        [("A4", "age")],
    )


def test_upsert_handles_out_of_order_and_duplicate_corrections(
    spark, warehouse, awkward_tables, tmp_path
):
    tables = edge_case_tables()
    feed = sorted(
        tables[OUTCOMES.feed_table],
        key=lambda row: (row["received_at"], row["record_id"]),
    )
    newer_dir, older_dir = (
        write_tables(
            tmp_path / name, raw_outcomes=tables[OUTCOMES.raw_table], outcome_feed=batch
        )
        for name, batch in (("newer", feed[300:]), ("older", feed[:400]))
    )
    with stopped_after("corrected_outcomes", writes=2):
        outcome_corrections_upsert(spark, newer_dir, warehouse)
    outcome_corrections_upsert(spark, newer_dir, warehouse)
    assert_matches_statement(
        outcome_corrections_upsert(spark, older_dir, warehouse),
        awkward_tables,
        "outcome_corrections_upsert",
    )
    null_key_rows = sql_rows(
        awkward_tables, "FROM outcome_feed WHERE animal_id IS NULL OR datetime IS NULL"
    )
    assert_same_rows(warehouse.read("unidentified_outcomes"), null_key_rows)


def test_refresh_interrupted_after_each_write_reports_same_changes(
    spark, warehouse, awkward_tables, caught_up_tables
):
    for table in (
        "visit_days",
        "animal_stays",
        "visit_days",
        "animal_stay_changes",
        "animal_stays",
    ):
        with stopped_after(table):
            stays_incremental_refresh(spark, awkward_tables, warehouse)
    for _ in range(2):
        changes_df = stays_incremental_refresh(spark, awkward_tables, warehouse)
        assert_matches_statement(
            changes_df, awkward_tables, "stays_incremental_refresh"
        )
    assert_matches_statement(
        warehouse.read("animal_stays"), caught_up_tables, "animal_stays"
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (stays_incremental_refresh, "animal_stays"),
        (capacity_restatement, "gold_capacity_trends"),
    ],
)
def test_feeds_in_two_batches_produce_same_report_and_table(
    spark, warehouse, caught_up_tables, tmp_path, job, table
):
    tables = edge_case_tables()
    feeds = [dataset.feed_table for dataset in DATASETS]
    job(
        spark,
        write_tables(tmp_path, **tables | {feed: tables[feed][::2] for feed in feeds}),
        warehouse,
    )
    for feed in feeds:
        add_file(tmp_path, feed, tables[feed][1::2])
    assert_matches_statement(job(spark, tmp_path, warehouse), tmp_path, job.__name__)
    assert_matches_statement(warehouse.read(table), caught_up_tables, table)


@pytest.mark.parametrize(
    "job",
    [
        stays_incremental_refresh,
        capacity_restatement,
        outcome_corrections_upsert,
        silver_incremental_merge,
        stream_adoption_metrics,
        stream_long_stay_alerts,
    ],
)
def test_single_new_record_scans_small_fraction_of_history(spark, tmp_path, job):
    session = spark.newSession()
    animal_indices = range(6000)
    session.conf.set("parquet.page.row.count.limit", "100")
    warehouse = Warehouse(session, tmp_path / "warehouse")
    intakes, outcomes = (
        [factory(f"A{i}", i // 10) for i in animal_indices]
        for factory in (intake, outcome)
    )
    write_tables(
        tmp_path,
        raw_intakes=intakes[:5000],
        raw_outcomes=outcomes[:5000],
        intake_feed=[
            as_feed_record(intakes[i], i, on=600) for i in animal_indices[5000:]
        ],
        outcome_feed=[
            as_feed_record(outcomes[i], i, on=600) for i in animal_indices[5000:]
        ],
    )
    job(session, tmp_path, warehouse)
    add_file(
        tmp_path,
        "intake_feed",
        [as_feed_record(intake("A1234", 123, name="Rex"), 1, on=601)],
    )
    add_file(
        tmp_path,
        "outcome_feed",
        [as_feed_record(outcome("A1234", 123, name="Rex"), 1, on=601)],
    )
    with counting_rows_read(session) as rows_read:
        job(session, tmp_path, warehouse)
        # The corrections job returns its full table, which requires scanning the keys of earlier corrections.
        assert (
            0 < rows_read() - (1000 if job is outcome_corrections_upsert else 0) < 600
        )


def test_refresh_merges_pairs_and_diffs_visit_days_in_one_shuffle(
    spark, warehouse, tmp_path
):
    animal_count = 1000
    intakes, outcomes = (
        [factory(f"A{i}", event_day) for i in range(2 * animal_count)]
        for factory, event_day in ((intake, 1), (outcome, 3))
    )
    write_tables(
        tmp_path,
        raw_intakes=intakes[:animal_count],
        raw_outcomes=outcomes[:animal_count],
    )
    with counting_rows_shuffled(spark) as rows_shuffled:
        stays_incremental_refresh(spark, tmp_path, warehouse)
        assert 0 < rows_shuffled() < 2.1 * animal_count

    for feed, records in (("intake_feed", intakes), ("outcome_feed", outcomes)):
        add_file(
            tmp_path,
            feed,
            [
                as_feed_record(record, i, on=9)
                for i, record in enumerate(records[animal_count:])
            ],
        )
    with counting_rows_shuffled(spark) as rows_shuffled:
        changes_df = stays_incremental_refresh(spark, tmp_path, warehouse)
        # Five rows are shuffled per animal: two for the write, two for pairing, and its ID for the history lookup.
        assert 0 < rows_shuffled() < 5.1 * animal_count
    assert_matches_statement(changes_df, tmp_path, "stays_incremental_refresh")


def test_refreshes_previously_built_stays(
    spark, warehouse, awkward_tables, caught_up_tables
):
    animal_stays(spark, awkward_tables, warehouse)
    changes_df = stays_incremental_refresh(spark, awkward_tables, warehouse)
    assert_matches_statement(changes_df, awkward_tables, "stays_incremental_refresh")
    assert_matches_statement(
        warehouse.read("animal_stays"), caught_up_tables, "animal_stays"
    )


def test_late_records_shorten_and_replace_stays(spark, tmp_path):
    animal_ids = ["shortened", "replaced", "resent", "untouched"]
    write_tables(
        tmp_path,
        raw_intakes=[intake(animal_id, 1) for animal_id in animal_ids],
        raw_outcomes=[outcome(animal_id, 9) for animal_id in animal_ids],
        intake_feed=[
            as_feed_record(intake("replaced", 4), 1, on=50),
            as_feed_record(intake("resent", 1), 2, on=50),
        ],
        outcome_feed=[as_feed_record(outcome("shortened", 3), 1, on=50)],
    )
    assert_same_rows(
        stays_incremental_refresh(spark, tmp_path).select(
            "change_type", "animal_id", "length_of_stay"
        ),
        [
            ("updated", "shortened", 2),
            ("deleted", "replaced", 8),
            ("inserted", "replaced", 5),
        ],
    )


def test_interrupted_capacity_restatement_matches_full_rebuild(
    spark, warehouse, awkward_tables, caught_up_tables
):
    for table in (
        "counted_events",
        "gold_capacity_trends",
        "counted_events",
        "monthly_event_counts",
    ):
        with stopped_after(table):
            capacity_restatement(spark, awkward_tables, warehouse)
    for _ in range(2):
        assert_matches_statement(
            capacity_restatement(spark, awkward_tables, warehouse),
            awkward_tables,
            "capacity_restatement",
        )
        assert_matches_statement(
            warehouse.read("gold_capacity_trends"),
            caught_up_tables,
            "gold_capacity_trends",
        )
    assert warehouse.read("gold_capacity_trends").filter("month IS NULL").count() == 2

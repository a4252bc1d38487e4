"""Test that streaming jobs match batch results regardless of arrival order, micro-batch size and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from kennelworks.batches import TriggerConfig
from kennelworks.catalog import jobs
from kennelworks.datasets import DATASETS
from kennelworks.statements import statement_files
from kennelworks.streaming.feeds import (
    stream_silver_outcomes,
    stream_weekly_intake_windows,
)
from kennelworks.streaming.landing import stream_csv_landing
from kennelworks.streaming.stays import stream_adoption_metrics, stream_long_stay_alerts
from kennelworks.warehouse import Warehouse
from tests.brute_force import parse_csv
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.odd_records import edge_case_tables
from tests.records import (
    add_file,
    day,
    intake,
    outcome,
    read_rows,
    as_feed_record,
    write_tables,
)
from tests.stops import stopped_after

STREAMED_TABLES = ("intake_feed", "outcome_feed", "csv_exports")

# Job name -> (table written mid-batch, ordinal of the write to that table that occurs in the second micro-batch).
CRASH_POINTS = {
    "stream_silver_outcomes": ("silver_outcomes", 2),
    "stream_capacity_trends": ("gold_capacity_trends", 2),
    "stream_weekly_intake_windows": ("weekly_intakes", 2),
    "stream_feed_quality": ("feed_quality", 2),
    "stream_animal_stays": ("visit_days", 2),
    "stream_adoption_metrics": ("adoption_totals", 3),
    "stream_long_stay_alerts": ("open_visits", 3),
    "stream_csv_landing": ("malformed_records", 2),
}


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    monkeypatch.setattr("kennelworks.warehouse.MAX_FOLDERS", 2)


def run_batches_with_restart(spark, job_name, input_dir, warehouse):
    """Stream each edge-case feed in random order across three files, crashing in the second batch and restarting."""
    tables = edge_case_tables()
    for table in STREAMED_TABLES:
        random.Random(job_name).shuffle(tables[table])
    write_tables(
        input_dir, **tables | {table: tables[table][0::3] for table in STREAMED_TABLES}
    )

    def add_files_and_run(file_index):
        for table in STREAMED_TABLES:
            add_file(input_dir, table, tables[table][file_index::3])
        return jobs()[job_name](
            spark,
            input_dir,
            Warehouse(spark, warehouse.root),
            TriggerConfig(files_per_batch=1),
        )

    with stopped_after(*CRASH_POINTS[job_name]):
        add_files_and_run(1)
    return add_files_and_run(2)


@pytest.mark.parametrize(
    "name", [name for name in CRASH_POINTS if name in statement_files()]
)
def test_restarted_stream_matches_reference_sql(
    spark, warehouse, awkward_tables, tmp_path, name
):
    assert_matches_statement(
        run_batches_with_restart(spark, name, tmp_path, warehouse), awkward_tables, name
    )


def test_csv_files_are_ingested_exactly_once(
    spark, warehouse, awkward_tables, tmp_path
):
    log_df = run_batches_with_restart(spark, "stream_csv_landing", tmp_path, warehouse)
    expected_log = []
    landing = warehouse.section("landing")
    for dataset in DATASETS:
        expected_bronze = {"full": [], "fixture": []}
        for file in read_rows(awkward_tables, "csv_exports"):
            if file["dataset"] == dataset.name:
                rows, malformed_count = parse_csv(file["csv_text"], dataset.raw_columns)
                null_count = sum(row.count(None) for row in rows)
                expected_log.append(
                    (
                        file["file_id"],
                        file["source_name"],
                        dataset.name,
                        len(rows),
                        malformed_count,
                        null_count,
                    )
                )
                expected_bronze[file["source_name"]] += [
                    (file["file_id"], *row) for row in rows
                ]
        for source, rows in expected_bronze.items():
            assert_same_rows(landing.section(source).read(dataset.bronze_table), rows)
    assert_same_rows(log_df, expected_log)
    assert landing.read("malformed_records").count() == sum(
        entry[4] for entry in expected_log
    )


def test_csv_files_are_ingested_from_directory(spark, warehouse, tmp_path):
    def write_csv(relative_path, text):
        path = tmp_path / "inbox" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    ingest = partial(
        stream_csv_landing,
        spark,
        tmp_path,
        warehouse,
        csv_folder=str(tmp_path / "inbox"),
    )
    write_csv("full/may_intakes.csv", "name,animal_id\nRex,A1\nTom,A2,too many\n")
    write_csv("full/licences.csv", "tag\n17\n")
    ingest()
    write_csv("fixture/outcomes.csv", "animal_id\nA3\n")
    assert_same_rows(
        ingest().drop("file_id"),
        [("full", "intakes", 1, 1, 10), ("fixture", "outcomes", 1, 0, 11)],
    )
    bronze_df = warehouse.section("landing").section("full").read("bronze_intakes")
    assert_same_rows(bronze_df.select("animal_id", "name"), [("A1", "Rex")])


def test_file_with_old_modification_time_is_not_skipped(spark, warehouse, tmp_path):
    write_tables(tmp_path, outcome_feed=[as_feed_record(outcome("A1"), 1, on=1)])
    stream_silver_outcomes(spark, tmp_path, warehouse)
    add_file(tmp_path, "outcome_feed", [as_feed_record(outcome("A2"), 2, on=1)])
    a_year_ago = time.time() - 365 * 86_400
    os.utime(
        tmp_path / "outcome_feed.parquet" / "part-0001.parquet",
        (a_year_ago, a_year_ago),
    )
    assert stream_silver_outcomes(spark, tmp_path, warehouse).count() == 2


@pytest.mark.parametrize("name", CRASH_POINTS)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    for dataset in DATASETS:
        add_file(tmp_path, dataset.raw_table, [])
    for table in STREAMED_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert jobs()[name](spark, tmp_path).collect() == []


def test_polling_stream_processes_new_files(spark, warehouse, tmp_path):
    def wait_for_batch(label):
        deadline = time.monotonic() + 120
        while not section.has_label("silver_outcomes", label):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    section = warehouse.section("live-outcomes")
    write_tables(
        tmp_path,
        outcome_feed=[
            as_feed_record(outcome("A1"), record_id, on=1) for record_id in range(500)
        ],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_silver_outcomes,
            spark,
            tmp_path,
            warehouse,
            TriggerConfig(poll_every="1 second"),
        )
        try:
            wait_for_batch("batch-0")
            duplicate = as_feed_record(outcome("A1"), 500, on=900)
            new_record = as_feed_record(outcome("A2"), 501, on=2)
            add_file(tmp_path, "outcome_feed", [duplicate, new_record])
            wait_for_batch("batch-1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result().select("animal_id"), [("A1",), ("A2",)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_long_stay_alert_is_raised_at_threshold_and_retracted_by_late_outcome(
    spark, warehouse, tmp_path
):
    run_stream = partial(stream_long_stay_alerts, spark, tmp_path, warehouse)
    write_tables(
        tmp_path,
        raw_intakes=[intake("A1", 1)],
        intake_feed=[as_feed_record(intake("A2", 70), 1, on=70)],
    )
    assert run_stream().collect() == []
    add_file(
        tmp_path,
        "outcome_feed",
        [as_feed_record(outcome("A1", datetime="yesterday"), 1, on=71)],
    )
    assert_same_rows(run_stream(), [("A1", day(1), day(71), 70)])
    add_file(tmp_path, "outcome_feed", [as_feed_record(outcome("A1", 1), 2, on=72)])
    assert run_stream().collect() == []


def test_breed_is_removed_from_metrics_when_it_drops_below_ten_stays(
    spark, warehouse, tmp_path
):
    animal_ids = [f"A{i}" for i in range(10)]
    outcomes = [
        as_feed_record(outcome(animal_id, 5), i, on=5)
        for i, animal_id in enumerate(animal_ids)
    ]
    write_tables(tmp_path, raw_intakes=map(intake, animal_ids), outcome_feed=outcomes)
    assert_same_rows(
        stream_adoption_metrics(spark, tmp_path, warehouse),
        [("Dog", "Pug", 10, 10, 1.0, 4.0)],
    )
    add_file(
        tmp_path,
        "intake_feed",
        [as_feed_record(intake("A0", 2, breed="Boxer"), 1, on=900)],
    )
    assert stream_adoption_metrics(spark, tmp_path, warehouse).collect() == []


def test_late_and_invalid_records_are_quarantined(spark, warehouse, tmp_path):
    write_tables(
        tmp_path,
        intake_feed=[
            as_feed_record(intake("A1"), 1, on=4, at="10:00:00"),
            as_feed_record(intake("A2"), 2, on=4, at="10:00:01"),
        ],
        outcome_feed=[
            as_feed_record(outcome(), 1, on=1),
            as_feed_record(outcome(date_of_birth="spring"), 2, on=1),
        ],
    )
    windows_df = stream_weekly_intake_windows(spark, tmp_path, warehouse)
    assert_same_rows(
        windows_df, [(day(start), day(start + 6), "Dog", 1) for start in range(-5, 2)]
    )
    assert_same_rows(
        warehouse.section("live-weeks").read("too_late_intakes").select("record_id"),
        [(2,)],
    )
    assert stream_silver_outcomes(spark, tmp_path, warehouse).count() == 1
    rejected_df = warehouse.section("live-outcomes").read("rejected_outcomes")
    assert_same_rows(rejected_df.select("record_id", "reason"), [(2, "date_of_birth")])

"""Tests for CSV ingestion and export. The malformed files are synthetic."""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kennelworks.datasets import DATASETS, INTAKES, OUTCOMES
from kennelworks.operators import joins
from kennelworks.operators.frames import literal_table
from kennelworks.plans.ingest import bronze, fixture
from kennelworks.plans.ingest.release import fixture_release
from kennelworks.plans.models.builds import BuildFailedError
from kennelworks.shelter import Shelter
from kennelworks.sources import csv_files
from kennelworks.storage import MissingInputError
from kennelworks.warehouse import Warehouse
from tests.brute_force import parse_csv
from tests.comparing import assert_same_rows
from tests.plans import counting_rows_read, counting_rows_shuffled
from tests.records import intake, outcome, read_rows, write_tables

BRONZE_LOADERS = {
    INTAKES: bronze.bronze_load_intakes,
    OUTCOMES: bronze.bronze_load_outcomes,
}


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_bronze_load_matches_python_csv_reader(spark, warehouse, any_tables, dataset):
    parsed = {
        file["file_id"]: parse_csv(file["csv_text"], dataset.raw_columns)
        for file in read_rows(any_tables, "csv_exports")
        if (file["source_name"], file["dataset"]) == ("full", dataset.name)
    }
    bronze_df = BRONZE_LOADERS[dataset](spark, any_tables, warehouse)
    assert bronze_df.dtypes == [(name, "string") for name in dataset.raw_columns]
    assert_same_rows(bronze_df, [row for rows, _ in parsed.values() for row in rows])
    assert_same_rows(
        warehouse.read(dataset.malformed_table).groupBy("file_id").count(),
        [
            (file_id, malformed_count)
            for file_id, (_, malformed_count) in parsed.items()
            if malformed_count
        ],
    )


def test_parser_handles_quoting_null_tokens_and_ragged_rows(spark):
    text = (
        'b,x,a\r\n"1,""2""\n\n3",-,\\\n"NULL",-, NA\n \t\n""\n4,5,6,\n7,"8,9",5" tall'
    )
    files_df = literal_table(spark, [(1, text)], "file_id bigint, csv_text string")
    parsed_df = csv_files.parse_files(files_df, ["a", "b", "c"])
    assert_same_rows(
        parsed_df.filter("record IS NULL").select("a", "b", "c"),
        [
            ("\\", '1,"2"\n\n3', None),
            (" NA", None, None),
            (None, None, None),
            ('5" tall', "7", None),
        ],
    )
    assert_same_rows(
        parsed_df.filter("record IS NOT NULL").drop("a", "b", "c"), [(1, 4, "4,5,6,")]
    )


def test_large_quoted_field_is_not_truncated(spark):
    note = 'said "sit",\n' * 50_000
    text = 'id,note\n1,"' + note.replace('"', '""') + '"\n'
    files_df = literal_table(spark, [(1, text)], "file_id bigint, csv_text string")
    assert_same_rows(
        csv_files.parse_files(files_df, ["id", "note"]), [(1, "1", note, None, None)]
    )


@pytest.mark.parametrize("large_files", [False, True])
def test_load_folder_ingests_matching_files(spark, tmp_path, large_files):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    warehouse = Warehouse(session, tmp_path / "warehouse")
    lines = [
        "name,kennel,animal_id",
        '" Rex, ""Jr""",4,A1',
        "None,5",
        "",
        "  ",
        "Tom,6,A3,",
        "a\\b,7,N/A",
    ]
    text = "\N{ZERO WIDTH NO-BREAK SPACE}" + "\r\n".join(
        lines + [f"Zoë,8,B{i}" for i in range(200)]
    )
    (tmp_path / "full").mkdir()
    for name in ("north_intakes.csv", "south_intakes.csv", "north_outcomes.csv"):
        (tmp_path / "full" / name).write_bytes(text.encode())

    bronze_df = bronze.load_folder(
        str(tmp_path), "full", INTAKES, warehouse, large_files=large_files
    )
    assert_same_rows(bronze_df, parse_csv(text, INTAKES.raw_columns)[0] * 2)
    malformed = [
        (Path(row.file_id).name, row.record)
        for row in warehouse.read("malformed_intakes").collect()
    ]
    assert sorted(malformed) == [
        ("north_intakes.csv", "Tom,6,A3,"),
        ("south_intakes.csv", "Tom,6,A3,"),
    ]


def test_multiline_fields_are_parsed_across_split_boundaries(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    notes = [
        "plain",
        'a "b"\r\n\n \nc',
        "animal_id,found_location,name\nA9,here,Rex\n" * 20,
        '"\n',
        "\r",
        "a\rb,",
    ]
    with (tmp_path / "export.csv").open("w", newline="") as file:
        records = ([f"A{i}", *pair] for i, pair in enumerate(product(notes, repeat=2)))
        csv.writer(file).writerows(
            [
                [],
                ["animal_id", "found_location", "name"],
                *records,
                ["A", "too\nmany", "", ""],
            ]
        )
    warehouse = Warehouse(session, tmp_path / "warehouse")
    bronze_df = bronze.load_large_files(
        [str(tmp_path / "export.csv")], INTAKES, warehouse
    )
    assert_same_rows(
        bronze_df,
        parse_csv((tmp_path / "export.csv").read_bytes().decode(), INTAKES.raw_columns)[
            0
        ],
    )
    assert [row.record for row in warehouse.read("malformed_intakes").collect()] == [
        'A,"too\nmany",,'
    ]


def test_large_file_is_scanned_in_two_passes(spark, warehouse, tmp_path):
    text = "animal_id,name\n" + "A1,Rex\n" * 1000 + 'A2,"Rex\nJr"\n'
    (tmp_path / "export.csv").write_text(text)
    with counting_rows_read(spark) as rows_read, counting_rows_shuffled(
        spark
    ) as rows_shuffled:
        bronze_df = bronze.load_large_files(
            [str(tmp_path / "export.csv")], INTAKES, warehouse
        )
        assert 2000 < rows_read() < 2100 and rows_shuffled() < 1100
    assert_same_rows(bronze_df, parse_csv(text, INTAKES.raw_columns)[0])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
@pytest.mark.parametrize(
    "text, expected",
    [
        ("", []),
        ("animal_id,name\n", []),
        ("animal_id,name\n" + 'A1,"Rex\n\nJr"\n' * 9, [("A1", "Rex\n\nJr")] * 9),
        ("animal_id,name\n" + ',\n\nNULL,"\n"\n' * 9, [(None, None), (None, "\n")] * 9),
    ],
    ids=["empty", "only a header", "only repeated notes", "nulls"],
)
def test_split_files_preserve_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, text, expected, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "25")
    (tmp_path / "export.csv").write_text(text)
    bronze.load_large_files(
        [str(tmp_path / "export.csv")],
        INTAKES,
        Warehouse(session, tmp_path / "warehouse"),
    )
    reopened = Warehouse(spark, tmp_path / "warehouse")
    assert reopened.read("bronze_intakes").columns == list(INTAKES.raw_columns)
    assert_same_rows(
        reopened.read("bronze_intakes").select("animal_id", "name"), expected
    )
    assert reopened.read("malformed_intakes").isEmpty()


def test_large_file_loads_fully_when_parallelism_drops_between_passes(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.leafNodeDefaultParallelism"
    materialize = csv_files.materialize
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set(conf_key, "7")

    def materialize_and_reduce_parallelism(splits_df):
        materialized_df = materialize(splits_df)
        session.conf.set(conf_key, "5")
        return materialized_df

    monkeypatch.setattr(csv_files, "materialize", materialize_and_reduce_parallelism)
    text = "animal_id,name\n" + "".join(f'A{i},"Rex\nJr"\n' for i in range(1000))
    (tmp_path / "export.csv").write_text(text)
    warehouse = Warehouse(session, tmp_path / "warehouse")
    bronze_df = bronze.load_large_files(
        [str(tmp_path / "export.csv")], INTAKES, warehouse
    )
    assert_same_rows(bronze_df, parse_csv(text, INTAKES.raw_columns)[0])
    assert session.conf.get("spark.sql.files.minPartitionNum") is None


def test_file_over_size_limit_is_split_automatically(warehouse, tmp_path, monkeypatch):
    (tmp_path / "full").mkdir()
    (tmp_path / "full" / "intakes.csv").write_text("animal_id\n" + "A1\n" * 50)
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100)
    monkeypatch.delattr(csv_files, "read_whole_files")
    assert bronze.load_folder(str(tmp_path), "full", INTAKES, warehouse).count() == 50


def test_unsplittable_file_raises_without_writing_bronze_table(warehouse, tmp_path):
    (tmp_path / "full").mkdir()
    (tmp_path / "full" / "intakes.csv").write_text(
        'animal_id,found_location\nA1,In a 5" pipe\nA2,By the mill\n'
    )
    with pytest.raises(PySparkException, match="inside an unquoted field"):
        bronze.load_folder(str(tmp_path), "full", INTAKES, warehouse, large_files=True)
    assert not warehouse.exists("bronze_intakes")


def test_load_raises_on_unknown_source_or_missing_files(spark, warehouse, empty_tables):
    with pytest.raises(ValueError, match="full, fixture"):
        bronze.load_exports(Shelter(spark, empty_tables), "latest", INTAKES, warehouse)
    with pytest.raises(MissingInputError, match="No file with 'intakes'"):
        bronze.load_folder(str(empty_tables), "fixture", INTAKES, warehouse)


def test_export_is_sorted_and_preserves_raw_values(spark, warehouse, awkward_tables):
    fixture.fixture_sample_export(spark, awkward_tables, warehouse, size=250)
    ids = {
        row.animal_id
        for row in fixture.fixture_sample_export(
            spark, awkward_tables, warehouse, 90
        ).collect()
    }
    assert len(ids) == 90
    for dataset in DATASETS:
        raw_rows = [
            tuple(row.values()) for row in read_rows(awkward_tables, dataset.raw_table)
        ]
        assert_same_rows(
            fixture.read_export(warehouse, dataset),
            [row for row in raw_rows if row[0] in ids],
        )
        sort_keys = []
        for path in sorted(
            Path(warehouse.location(fixture.EXPORT), "fixture", dataset.name).glob(
                "*.csv"
            )
        ):
            with path.open(newline="", encoding="utf-8") as file:
                sort_keys += [
                    (row["animal_id"], row["datetime"])
                    for row in csv.DictReader(file)
                    if row["datetime"]
                ]
        assert sort_keys and sort_keys == sorted(sort_keys)

    reloaded_df = bronze.load_folder(
        warehouse.location(fixture.EXPORT), "fixture", INTAKES, warehouse
    )
    assert reloaded_df.count() == fixture.read_export(warehouse, INTAKES).count()


def test_verification_reports_each_failed_check_for_stale_export(
    spark, warehouse, tmp_path
):
    intakes = [
        intake("A1", 1),
        intake("A2", 65),
        intake("A2", datetime="2022-02-30T10:00:00.000"),
    ]
    before_dir = write_tables(
        tmp_path / "before", raw_intakes=intakes, raw_outcomes=[outcome("A1", 2)]
    )
    after_dir = write_tables(
        tmp_path / "after",
        raw_intakes=[*intakes, intake("A3", breed="Black/Tan Hound")],
    )
    fixture.export_sample(Shelter(spark, before_dir), warehouse, size=3, seed=42)
    assert_same_rows(
        fixture.fixture_sample_verify(spark, after_dir, warehouse, size=3),
        [
            ("size", 2, 3, False),
            ("coverage", 1, 0, False),
            ("intake_months", 2, 3, False),
            ("outcome_months", 1, 1, True),
        ],
    )


def test_sample_is_published_only_if_round_trip_checks_pass(spark, warehouse, tmp_path):
    tables = {
        "raw_intakes": [intake("A1", found_location='Mill,\n"west"\r')],
        "raw_outcomes": [outcome("A1", 3)],
    }
    checks = fixture_release(
        spark, write_tables(tmp_path / "good", **tables), warehouse, size=1
    ).collect()
    assert len(checks) == 7 and all(
        check.passed and check.published for check in checks
    )

    # The loader parses the subtype "None" as null, so the outcome and its stay fail the round-trip checks.
    export_path, tables["raw_outcomes"] = warehouse.location(fixture.EXPORT), [
        outcome("A1", 3, outcome_subtype="None")
    ]
    checks = fixture_release(
        spark, write_tables(tmp_path / "bad", **tables), warehouse, size=2
    )
    assert_same_rows(
        checks.filter("NOT passed OR published").drop("passed", "published"),
        [
            ("size", 1, 2),
            ("silver_outcomes", 2, 0),
            ("animal_stays", 2, 0),
        ],
    )
    with pytest.raises(BuildFailedError, match="size is 1, not 2"):
        fixture_release(
            spark, tmp_path / "good", warehouse, size=2, raise_on_failure=True
        )
    assert warehouse.location(fixture.EXPORT) == export_path

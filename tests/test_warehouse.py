"""Test that warehouse tables stay consistent after interrupted writes and replays."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kennelworks import warehouse as warehouse_module
from kennelworks.operators.frames import literal_table
from kennelworks.session import run_concurrently
from kennelworks.storage import (
    Location,
    MissingInputError,
    materialize,
    shared_folder,
    temporary_results,
)
from kennelworks.warehouse import Warehouse
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, "id string, size int")


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingInputError, match="'kennels' was not found"):
        warehouse.read("kennels")


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, rows):
    snapshot_df = warehouse.replace("kennels", rows(("a", 1)))
    warehouse.replace("kennels", rows(("b", 2)))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(
        Warehouse(warehouse.spark, warehouse.root).read("kennels"), [("b", 2)]
    )


def test_failed_write_is_not_committed_and_retry_is_idempotent(spark, warehouse, rows):
    warehouse.replace("kennels", rows(("a", 1)))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id)", "IF(id = 3, raise_error('stopped'), 0) AS size"
    )
    with pytest.raises(PySparkException):
        warehouse.append("kennels", failing_df, "batch-0")
    assert not warehouse.has_label("kennels", "batch-0")
    assert_same_rows(warehouse.read("kennels"), [("a", 1)])

    for _ in range(2):
        warehouse.append("kennels", rows(("b", 2)), "batch-0")
    assert_same_rows(warehouse.read("kennels"), [("a", 1), ("b", 2)])
    assert_same_rows(warehouse.read("kennels", before="batch-0"), [("a", 1)])


def test_labels_are_preserved_by_compaction_and_cleared_by_replace(warehouse, rows):
    warehouse.append("kennels", rows(("a", 1)), "may")
    warehouse.compact("kennels")
    assert warehouse.has_label("kennels", "may")
    warehouse.replace("kennels", rows(("b", 2)))
    warehouse.append("kennels", rows(("a", 1)), "may")
    assert_same_rows(warehouse.read("kennels"), [("a", 1), ("b", 2)])


def test_upserts_replace_insert_and_delete_by_key(spark, warehouse, rows):
    warehouse.replace(
        "kennels", rows(("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5))
    )
    warehouse.upsert("kennels", rows(("a", 10), (None, 30), ("d", 6)), ["id"])
    changes_df = literal_table(
        spark,
        [("b", 4, True), ("d", 60, False)],
        "id string, size int, _deleted boolean",
    )
    warehouse.upsert("kennels", changes_df, ["id"])
    expected = [("a", 10), (None, 30), ("c", 5), ("d", 60)]
    assert_same_rows(Warehouse(spark, warehouse.root).read("kennels"), expected)

    warehouse.append("kennels", rows(("b", 7)))
    assert_same_rows(warehouse.read("kennels"), [*expected, ("b", 7)])


def test_upserts_are_compacted_to_stay_within_folder_limit(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 3)
    for size in range(6):
        warehouse.upsert("kennels", rows(("a", size), (f"new {size}", 0)), ["id"])
    df = warehouse.read("kennels")
    assert len({Path(file).parent for file in df.inputFiles()}) <= 3
    assert_same_rows(df, [("a", 5), *((f"new {size}", 0) for size in range(6))])


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_compacting_small_writes_does_not_rewrite_large_base(
    spark, warehouse, rows, monkeypatch, write
):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 4)
    base_df = warehouse.replace(
        "kennels", spark.range(5000).selectExpr("md5(string(id)) AS id", "-1 AS size")
    )
    for size in range(7):
        getattr(warehouse, write)(
            "kennels", rows((str(size), size)), *([["id"]] if write == "upsert" else [])
        )
    for folder in warehouse.superseded():
        shutil.rmtree(folder)
    df = warehouse.read("kennels")
    assert set(base_df.inputFiles()) < set(df.inputFiles())
    assert len(list(Path(warehouse.root, "kennels").iterdir())) <= 4
    assert_same_rows(df.filter("size >= 0"), [(str(size), size) for size in range(7)])


def test_file_operations_per_batch_do_not_grow_with_batch_count(
    warehouse, rows, monkeypatch
):
    def count_operations(method):
        def wrapper(location):
            result = method(location)
            op_counts[-1] += 1 + (len(result) if isinstance(result, list) else 0)
            return result

        return wrapper

    # Stub out writes and scans, since this test measures only metadata operations.
    stub_df = SimpleNamespace(
        schema=None, write=SimpleNamespace(parquet=lambda path: None)
    )
    op_counts = []
    monkeypatch.setattr(Warehouse, "_scan", lambda *_: stub_df)
    for name in ("exists", "names", "size", "touch"):
        monkeypatch.setattr(Location, name, count_operations(getattr(Location, name)))
    with warehouse.as_only_writer():
        for batch_id in range(400):
            op_counts.append(0)
            assert not warehouse.has_label("visits", f"batch-{batch_id}")
            warehouse.append("visits", stub_df, f"batch-{batch_id}")
        assert warehouse.has_label("visits", "batch-0")
    window_size = 4 * (warehouse_module.MAX_FOLDERS - 1)
    assert (
        sum(op_counts[-window_size:])
        == sum(op_counts[2 : 2 + window_size])
        < 3 * window_size
    )


def test_staged_partition_has_only_selected_columns_and_may_be_empty(
    spark, warehouse, rows
):
    with warehouse.staging(rows(("a", 1), ("b", 2)), F.col("id")) as staged:
        for table in ("a", "c"):
            warehouse.replace(table, staged.part(table, ["size"]))
    reader = Warehouse(spark, warehouse.root)
    assert [list(map(tuple, reader.read(table).collect())) for table in ("a", "c")] == [
        [(1,)],
        [],
    ]
    assert sorted(path.name for path in Path(warehouse.root).iterdir()) == ["a", "c"]


def test_cleanup_removes_only_temporary_results(spark, rows):
    retained_df = materialize(rows(("a", 1)))
    with temporary_results():
        (temp_df,) = run_concurrently(spark, [lambda: materialize(retained_df)])
    assert [
        Location(spark, df.inputFiles()[0]).exists() for df in (retained_df, temp_df)
    ] == [True, False]


def test_replay_is_idempotent_after_deleting_superseded_folders(warehouse, rows):
    section = warehouse.section("../north side")
    section.append("visits", rows(("v", 1)), "may")
    section.replace("kennels", rows(("a", 1)))
    section.append("kennels", rows(("b", 2)), "may")
    section.compact("kennels")
    section.append("kennels", rows(("c", 3)), "june")
    section.compact("kennels")

    folders = warehouse.superseded()
    assert [Path(folder).name for folder in folders] == [
        "00000001-replace",
        "00000002-append-may",
    ]
    for folder in folders:
        assert Path(folder).resolve().is_relative_to(warehouse.root)
        shutil.rmtree(folder)
    section.append("kennels", rows(("c", 3)), "june")
    assert_same_rows(section.read("kennels", before="june"), [("a", 1), ("b", 2)])
    assert_same_rows(section.read("kennels"), [("a", 1), ("b", 2), ("c", 3)])


def test_materialize_writes_to_shared_folder(spark, rows):
    materialized_df = materialize(rows(("a", 1)))
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, [("a", 1)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=spark_context
    )
    assert shared_folder(configured_spark) == "hdfs:///scratch"

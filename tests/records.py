"""Helpers for building synthetic shelter records and writing them as source tables."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kennelworks.datasets import DATASETS, INTAKES, OUTCOMES, Dataset

_RECEIPT_FIELDS = [("record_id", pa.int64()), ("received_at", pa.timestamp("us"))]
_STRING_LIST = pa.list_(pa.string())


def _text_fields(names: Iterable[str]) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


SCHEMAS = {
    **{
        dataset.raw_table: pa.schema(_text_fields(dataset.raw_columns))
        for dataset in DATASETS
    },
    **{
        dataset.feed_table: pa.schema(
            _RECEIPT_FIELDS + _text_fields(dataset.raw_columns)
        )
        for dataset in DATASETS
    },
    "csv_exports": pa.schema(
        [("file_id", pa.int64()), *_text_fields(["source_name", "dataset", "csv_text"])]
    ),
    "breed_rules": pa.schema(
        [
            ("rule_id", pa.int64()),
            ("priority", pa.int32()),
            ("animal_type", pa.string()),
            ("needles", _STRING_LIST),
            ("canonical", pa.string()),
        ]
    ),
    "check_specs": pa.schema(
        [
            ("check_id", pa.int64()),
            *_text_fields(["target_table", "kind"]),
            ("column_names", _STRING_LIST),
            ("allowed", _STRING_LIST),
            ("bounds", pa.struct([("low", pa.int64()), ("high", pa.int64())])),
            *_text_fields(["only_animal_type", "tag"]),
        ]
    ),
}


def day(day_number: int) -> datetime.date:
    """Convert a day number to a date, where day 1 is 2022-01-01."""
    return datetime.date(2021, 12, 31) + datetime.timedelta(day_number)


def intake(
    animal_id: str | None = "A1",
    on: int | None = 1,
    at: str = "10:00:00.000",
    **values: str | None,
) -> dict:
    defaults = {
        "animal_id": animal_id,
        "animal_type": "Dog",
        "intake_type": "Stray",
        "age_upon_intake": "2 years",
        "breed": "Pug",
        "datetime": None if on is None else f"{day(on)}T{at}",
    }
    return dict.fromkeys(INTAKES.raw_columns) | defaults | values


def outcome(
    animal_id: str | None = "A1",
    on: int | None = 1,
    at: str = "16:00:00",
    **values: str | None,
) -> dict:
    defaults = {
        "animal_id": animal_id,
        "animal_type": "Dog",
        "outcome_type": "Adoption",
        "age_upon_outcome": "2 years",
        "breed": "Pug",
        "datetime": None if on is None else f"{day(on)}T{at}",
    }
    return dict.fromkeys(OUTCOMES.raw_columns) | defaults | values


def as_feed_record(
    record: Mapping, record_id: int, on: int, at: str = "18:00:00"
) -> dict:
    """Return the record with the feed metadata fields `record_id` and `received_at` added."""
    return {
        "record_id": record_id,
        "received_at": datetime.datetime.fromisoformat(f"{day(on)}T{at}"),
        **record,
    }


def make_raw_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[dataset.raw_table])
    )


def add_file(source_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a source table, simulating a feed delivery."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(table_dir / f"part-{part_number:04d}.parquet")


def write_tables(source_dir: Path, **tables: Iterable[Mapping]) -> Path:
    """Write every source table, creating an empty table for any that is not provided."""
    for table in SCHEMAS:
        add_file(source_dir, table, tables.get(table, ()))
    return source_dir


def read_rows(source_dir: Path, table: str) -> list[dict]:
    return pq.read_table(source_dir / f"{table}.parquet").to_pylist()

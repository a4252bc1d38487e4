"""Named Parquet tables with writes that are safe under job failures and retries.

Overwriting a folder in place corrupts the table if a job fails midway, and appending to
one duplicates rows when the job is rerun. Each write therefore goes to a new numbered folder::

    <root>/silver_intakes/00000001-replace/
    <root>/silver_intakes/00000002-append-batch-7/

and is committed only once its ``_SUCCESS`` marker exists. No table is ever overwritten or deleted;
``Warehouse.superseded`` lists what a retention job may remove. Each table must have one writer at
a time; readers need no coordination.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from os import PathLike
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kennelworks.journal import Journal, JournalEntry
from kennelworks.operators.joins import (
    build_pushdown_filter,
    lookup_join,
    prefilter_by_batch_keys,
)
from kennelworks.storage import Location, MissingInputError, ManagedFolder, scratch_path

logger = logging.getLogger(__name__)

# Once a table spans this many folders, the small ones are compacted.
MAX_FOLDERS = 32

_SECTION = "section-"
_REMEMBERED_SCHEMAS = 500

# Sidecar file with the table schema, for data files that have more columns than their table.
_SCHEMA_FILE = "_schema.json"

# Column metadata that marks the key columns of an upsert.
_UPSERT_KEY_METADATA = "upsert_key"

DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StagedPart:
    """A staged partition that is written to a table by moving its files."""

    folder: ManagedFolder
    name: str
    rows: DataFrame

    def move_to(self, path: str) -> None:
        if Location(self.rows.sparkSession, self.folder.path, self.name).exists():
            self.folder.hand_over(self.name, path)
        Location(self.rows.sparkSession, path, _SCHEMA_FILE).create(
            self.rows.schema.json().encode()
        )


@dataclass(frozen=True)
class StagedWrite:
    """Rows for several tables, staged in one pass. They are readable until a partition is moved to its table."""

    folder: ManagedFolder
    rows: DataFrame

    def add(self, rows: DataFrame, partition_col: Column) -> None:
        """Append rows to the staged partitions. They are committed with them, but do not appear in ``self.rows``."""
        rows.withColumn("part", partition_col).write.partitionBy("part").parquet(
            self.folder.path, mode="append"
        )

    def part(self, name: str, columns: Sequence[str]) -> StagedPart:
        return StagedPart(self.folder, f"part={name}", self.rows.select(*columns))


class Warehouse:
    """The tables under a ``root`` folder, which defaults to a new one in the cluster's shared folder.

    A write with a ``label`` is idempotent: if the table already has a write with that label, the call
    writes nothing. Jobs label their writes by batch, so a replay cannot duplicate rows. Replacing a
    table without a label resets it, and earlier labels can be reused.
    """

    def __init__(self, spark: SparkSession, root: str | PathLike | None = None):
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark)
        self._journals: dict[str, Journal] | None = None
        # Cache the schemas of this instance's writes to avoid a schema inference job on read.
        self._schemas: dict[str, StructType] = {}

    def section(self, name: str) -> Warehouse:
        """Return a nested warehouse for the tables of one source or one stream."""
        section = Warehouse(
            self.spark, posixpath.join(self.root, _SECTION + quote(name, safe=""))
        )
        section._journals = self._journals
        return section

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Cache each table's listing within the block, so write cost does not grow with the number of earlier writes."""
        previous_journals, self._journals = self._journals, (
            {} if self._journals is None else self._journals
        )
        try:
            yield
        finally:
            self._journals = previous_journals

    def exists(self, table: str, *, before: str | None = None) -> bool:
        return bool(self._journal(table).live(before))

    def missing(self, table: str) -> MissingInputError:
        return MissingInputError(
            f"Table '{table}' was not found in the warehouse at {self.root}. Run the job that writes it "
            "first: 'kennelworks load' for the bronze tables, 'kennelworks build' for the models."
        )

    def has_label(self, table: str, label: str) -> bool:
        return self._journal(table).labelled(label) is not None

    def generation(self, table: str) -> int:
        """Return a number that changes whenever the table is reset."""
        return self._journal(table).generation

    def read(self, table: str, *, before: str | None = None) -> DataFrame:
        """Read the current table, or its state ``before`` the write with that label.

        The result is a snapshot, unaffected by later writes.
        """
        return self._resolve(self._required_writes(table, before))

    def touched_by(
        self,
        table: str,
        batch: DataFrame,
        key: Sequence[str],
        *,
        before: str | None = None,
    ) -> DataFrame:
        """Return the rows whose key occurs in a materialized ``batch``, possibly with a few false positives.

        If the table's writes are sorted by the first key column, predicate pushdown avoids a full scan.
        """
        rows = self._resolve(
            self._required_writes(table, before), build_pushdown_filter(batch, key[0])
        )
        return prefilter_by_batch_keys(rows, batch, key)

    def replace(
        self, table: str, rows: DataFrame | StagedPart, label: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows``, and return them as stored."""
        return self._scan([self._store(table, "replace", label, rows)])

    def append(
        self,
        table: str,
        rows: DataFrame | StagedPart,
        label: str | None = None,
        tidy: DataFrameTransform | None = None,
    ) -> DataFrame:
        """Append rows to the table, and return them as stored.

        Small appends are compacted periodically. ``tidy`` may merge and sort their rows during compaction.
        """
        live_writes = self._journal(table).live()
        if live_writes and live_writes[-1].mode == "upsert":
            # Merge-on-read applies upserts to all other rows, which must therefore be older.
            self.compact(table)
        self._fold_if_fragmented(table, tidy)
        return self._scan([self._store(table, "append", label, rows)])

    def upsert(
        self, table: str, rows: DataFrame, key: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same key. Key comparison is null-safe.

        A row with ``_deleted`` set to true is a tombstone for its key. Only the given rows are written;
        they are merged with the rest of the table on read.
        """
        if "_deleted" not in rows.columns:
            rows = rows.withColumn("_deleted", F.lit(False))
        if not self.exists(table):
            self._store(
                table, "append", label, rows.filter("NOT _deleted").drop("_deleted")
            )
            return
        self._fold_if_fragmented(table, lambda df: df.orderBy(*key))
        versioned_rows = rows.withColumn(
            "_write", F.lit(self._journal(table).next_number)
        )
        self._store(
            table,
            "upsert",
            label,
            _with_metadata(versioned_rows, key, {_UPSERT_KEY_METADATA: True}),
        )

    @contextmanager
    def staging(self, rows: DataFrame, partition_col: Column) -> Iterator[StagedWrite]:
        """Stage rows for several tables in one write. ``partition_col`` gives each row's alphanumeric partition name."""
        folder = ManagedFolder(self.spark, self.root, "staging-")
        partitioned_rows = rows.withColumn("part", partition_col)
        try:
            partitioned_rows.write.partitionBy("part").parquet(folder.path)
            yield StagedWrite(
                folder,
                self.spark.read.schema(partitioned_rows.schema).parquet(folder.path),
            )
        finally:
            folder.remove()

    def compact(self, table: str) -> DataFrame:
        """Compact the table's appends and upserts into one folder for faster reads."""
        return self._scan([self._store(table, "compact", None, self.read(table))])

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Publish a non-table artifact, such as an export, by calling ``write_fn`` with a new folder path.

        If it raises an error, the previously published version remains current.
        """
        return self._write(name, "replace", None, write_fn).path

    def location(self, name: str) -> str:
        """Return the folder of an artifact's latest version, or of a table's latest full write."""
        return self._required_writes(name)[0].path

    def superseded(self) -> list[str]:
        """List the obsolete folders, including those in sections, that can be deleted once current readers finish."""
        folders = []
        for name in Location(self.spark, self.root).names():
            if name.startswith(_SECTION):
                folders += self.section(
                    unquote(name.removeprefix(_SECTION))
                ).superseded()
            else:
                folders += [write.path for write in self._journal(name).superseded()]
        return folders

    def _journal(self, table: str) -> Journal:
        folder = posixpath.join(self.root, table)
        journals = {} if self._journals is None else self._journals
        if folder not in journals:
            journals[folder] = Journal(self.spark, folder)
        return journals[folder]

    def _fold_if_fragmented(self, table: str, tidy: DataFrameTransform | None) -> None:
        """Compact a fragmented table's newest folders. Include an older one only if it does not exceed their total size."""
        live_writes = self._journal(table).live()
        if len(live_writes) < MAX_FOLDERS:
            return
        sizes = [Location(self.spark, write.path).size() for write in live_writes]
        start = min(len(live_writes) // 2, len(live_writes) - 2)
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        modes = {write.mode for write in live_writes[start:]}
        if start > 0 and len(modes) > 1:
            start = next(
                index
                for index, write in enumerate(live_writes)
                if write.mode == "upsert"
            )
        if start == 0:
            mode, rows = "compact", self._resolve(live_writes)
        else:
            mode = live_writes[-1].mode
            rows = self._scan(live_writes[start:])
        rows = _latest_per_key(rows) if mode == "upsert" else rows
        self._store(
            table,
            mode,
            None,
            tidy(rows) if tidy else rows,
            live_writes[start].first if start else None,
        )

    def _store(
        self,
        table: str,
        mode: str,
        label: str | None,
        rows: DataFrame | StagedPart,
        first: int | None = None,
    ) -> JournalEntry:
        write = self._journal(table).labelled(label)
        if write is None:
            rows, write_fn = (
                (rows.rows, rows.move_to)
                if isinstance(rows, StagedPart)
                else (rows, rows.write.parquet)
            )
            write = self._write(table, mode, label, write_fn, first)
            self._schemas = dict(list(self._schemas.items())[-_REMEMBERED_SCHEMAS:]) | {
                write.path: rows.schema
            }
        return write

    def _write(
        self,
        table: str,
        mode: str,
        label: str | None,
        write_fn: Callable[[str], None],
        first: int | None = None,
    ) -> JournalEntry:
        journal = self._journal(table)
        write = journal.begin(mode, label, first)
        write_fn(write.path)
        journal.finish(write)
        logger.info("Wrote %s", write.path)
        return write

    def _scan(
        self, writes: Sequence[JournalEntry], predicate: Column | None = None
    ) -> DataFrame:
        """Read the writes using the last one's schema. Columns added later are null in earlier writes."""
        schema = self._schemas.get(writes[-1].path) or self._stored_schema(writes[-1])
        rows = self.spark.read.schema(schema).parquet(*(write.path for write in writes))
        return rows if predicate is None else rows.filter(predicate)

    def _stored_schema(self, write: JournalEntry) -> StructType:
        schema_file = Location(self.spark, write.path, _SCHEMA_FILE)
        if schema_file.exists():
            return StructType.fromJson(json.loads(schema_file.read()))
        return self.spark.read.parquet(write.path).schema

    def _resolve(
        self, writes: Sequence[JournalEntry], predicate: Column | None = None
    ) -> DataFrame:
        """Merge the upserts in ``writes`` into the base rows. ``predicate`` is a filter on the upsert key."""
        base_rows = self._scan(
            [write for write in writes if write.mode != "upsert"], predicate
        )
        upserts = [write for write in writes if write.mode == "upsert"]
        if not upserts:
            return base_rows
        changes = self._scan(upserts, predicate)
        key = _upsert_key_columns(changes)
        latest_rows = _latest_per_key(changes) if upserts[1:] else changes
        latest_rows = _with_metadata(
            latest_rows.filter("NOT _deleted").drop("_write", "_deleted"), key, {}
        )
        return lookup_join(
            base_rows, changes.select(*key), key, "left_anti"
        ).unionByName(latest_rows)

    def _required_writes(
        self, table: str, before: str | None = None
    ) -> list[JournalEntry]:
        live_writes = self._journal(table).live(before)
        if not live_writes:
            raise self.missing(table)
        return live_writes


def as_upsert(changes: DataFrame) -> DataFrame:
    """Convert rows with a ``change_type`` to the input format of `Warehouse.upsert`."""
    return changes.withColumn("_deleted", F.col("change_type") == "deleted").drop(
        "change_type"
    )


def _upsert_key_columns(changes: DataFrame) -> list[str]:
    return [
        field.name for field in changes.schema if _UPSERT_KEY_METADATA in field.metadata
    ]


def _latest_per_key(changes: DataFrame) -> DataFrame:
    recency_rank = F.rank().over(
        Window.partitionBy(*_upsert_key_columns(changes)).orderBy(F.desc("_write"))
    )
    return changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _with_metadata(
    rows: DataFrame, columns: Sequence[str], metadata: dict
) -> DataFrame:
    for name in columns:
        rows = rows.withMetadata(name, metadata)
    return rows

"""Commit log that tracks a table's versioned directories and resolves its current snapshot."""

from __future__ import annotations

import posixpath
import re
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import SparkSession

from kennelworks.storage import Location

_FOLDER_NAME_PATTERN = re.compile(
    r"([0-9]{8})(?:-from-([0-9]{8}))?-(replace|compact|append|upsert)(?:-(.+))?"
)
_SUCCESS_MARKER = "_SUCCESS"


class JournalEntry(NamedTuple):
    """A write directory covering versions ``first`` through ``number``, which are usually equal."""

    path: str
    number: int
    first: int
    mode: str
    label: str | None

    @property
    def is_whole_table(self) -> bool:
        return self.mode in ("replace", "compact")

    @property
    def is_rebuild(self) -> bool:
        return self.mode == "replace" and self.label is None


class Journal:
    """A table's writes, committed or not, oldest first. The directory listing and marker checks are cached."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark, self._folder = spark, table_path
        self.writes: list[JournalEntry] = []
        self._by_label: dict[str | None, list[JournalEntry]] = {}
        self._finished: dict[int, bool] = {}
        for match in filter(
            None,
            map(_FOLDER_NAME_PATTERN.fullmatch, Location(spark, table_path).names()),
        ):
            self._add(match)

    def begin(
        self, mode: str, label: str | None, first_version: int | None = None
    ) -> JournalEntry:
        name = (
            f"{self.next_number:08d}"
            + (f"-from-{first_version:08d}" if first_version else "")
            + f"-{mode}"
        )
        return self._add(
            _FOLDER_NAME_PATTERN.fullmatch(f"{name}-{label}" if label else name)
        )

    def finish(self, entry: JournalEntry) -> None:
        Location(self._spark, entry.path, _SUCCESS_MARKER).touch()
        self._finished[entry.number] = True

    @property
    def next_number(self) -> int:
        return self.writes[-1].number + 1 if self.writes else 1

    @property
    def generation(self) -> int:
        """Version of the latest committed rebuild, or 0 if there is none."""
        return next(
            (
                entry.number
                for entry in reversed(self._by_label.get(None, []))
                if self._is_finished(entry)
            ),
            0,
        )

    def labelled(self, label: str | None) -> JournalEntry | None:
        """Return the committed write with this label, or None if there is none since the last rebuild."""
        entry = (
            next(
                filter(self._is_finished, reversed(self._by_label.get(label, []))), None
            )
            if label
            else None
        )
        return entry if entry and entry.number > self.generation else None

    def live(self, before: str | None = None) -> list[JournalEntry]:
        """Return the committed writes in the current snapshot, or in the one preceding the label ``before``."""
        cutoff_entry = self.labelled(before)
        live_entries = []
        upper_bound = cutoff_entry.number if cutoff_entry else self.next_number
        while (
            index := bisect_left(
                self.writes, upper_bound, key=lambda entry: entry.number
            )
        ) > 0:
            entry = self.writes[index - 1]
            upper_bound = entry.number
            if self._is_finished(entry):
                live_entries.insert(0, entry)
                upper_bound = 0 if entry.is_whole_table else entry.first
        return live_entries

    def superseded(self) -> list[JournalEntry]:
        """Return obsolete writes. The latest labelled write and its preceding snapshot are retained for replay."""
        last_batch = next(
            (
                entry
                for entry in reversed(self.writes)
                if entry.label and self._is_finished(entry)
            ),
            None,
        )
        retained_entries = self.live()
        if last_batch and self.labelled(last_batch.label):
            retained_entries += [last_batch, *self.live(before=last_batch.label)]
        retained_versions = {entry.number for entry in retained_entries}
        max_version = max(retained_versions, default=0)
        return [
            entry
            for entry in self.writes
            if entry.number < max_version and entry.number not in retained_versions
        ]

    def _add(self, match: re.Match) -> JournalEntry:
        entry = JournalEntry(
            posixpath.join(self._folder, match[0]),
            int(match[1]),
            int(match[2] or match[1]),
            match[3],
            match[4],
        )
        self.writes.append(entry)
        if entry.label or entry.is_rebuild:
            self._by_label.setdefault(entry.label, []).append(entry)
        return entry

    def _is_finished(self, entry: JournalEntry) -> bool:
        if entry.number not in self._finished:
            self._finished[entry.number] = Location(
                self._spark, entry.path, _SUCCESS_MARKER
            ).exists()
        return self._finished[entry.number]

"""Brute-force reference implementations for checking job results."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence

from kennelworks.sources.csv_files import NULL_TOKENS


def components(edges: Iterable[Sequence]) -> list[set]:
    groups: list[set] = []
    for edge in edges:
        merged = set(edge).union(
            *(group for group in groups if not group.isdisjoint(edge))
        )
        groups = [group for group in groups if group.isdisjoint(edge)] + [merged]
    return groups


def parse_csv(text: str, columns: Sequence[str]) -> tuple[list[tuple], int]:
    """Parse text with Python's CSV reader and return the valid records and the malformed record count."""
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    )
    header, *records = [
        fields for fields in reader if len(fields) > 1 or "".join(fields).strip()
    ] or [[]]
    row_dicts = [
        dict(zip(header, fields)) for fields in records if len(fields) <= len(header)
    ]
    valid_records = [
        tuple(
            None if row.get(name) in NULL_TOKENS else row.get(name) for name in columns
        )
        for row in row_dicts
    ]
    return valid_records, len(records) - len(valid_records)

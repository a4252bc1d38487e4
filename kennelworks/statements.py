"""Reference SQL statements for validating job results against a second engine.

Each job whose result can be expressed exactly in SQL has a ``.sql`` file next to its code, written for
DuckDB against the source tables. The statements favour readability over scalability.
A ``${name}`` placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map the name of every statement in the package to its file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_statement(name: str) -> str:
    """Return the named statement with its placeholders recursively expanded into subqueries.

    ``${name: table -> other}`` also replaces ``table`` with ``other`` in the included statement.
    """

    def expand_placeholder(match: re.Match) -> str:
        sql = render_statement(match[1])
        for table, replacement in re.findall(r"(\w+) -> (\w+)", match[2]):
            sql = re.sub(rf"\b{table}\b", replacement, sql)
        return f"(\n{sql})"

    return re.sub(
        r"\$\{(\w+)([^}]*)\}",
        expand_placeholder,
        statement_files()[name].read_text(encoding="utf-8"),
    )

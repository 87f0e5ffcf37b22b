"""Check SQL for DuckDB, one file per query, named after the query.

Each file states what its query returns, over the input tables registered
as views under their table names. Tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``<name>.sql`` in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

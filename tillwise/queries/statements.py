"""Reference SQL for the queries, in DuckDB's dialect.

The statements favor readability over scalability and serve as an independent check on the Spark code. They expect the
input tables to be registered as views. A ``$name`` placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _texts() -> dict[str, str]:
    folders = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    sql_files = (
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def has_statement(name: str) -> bool:
    return name in _texts()


def statement(name: str, **overrides: str) -> str:
    """Return the SQL for ``name`` with placeholders expanded. ``overrides`` maps statement names to replacement SQL."""
    if name in overrides:
        return overrides[name]
    return re.sub(
        r"\$(\w+)",
        lambda match: f"(\n{statement(match[1], **overrides)})",
        _texts()[name],
    )

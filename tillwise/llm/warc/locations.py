"""Resolve Spark file paths to PyArrow file systems so that tasks can access the files directly."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(location: str) -> str:
    scheme, _, rest = location.partition(":")
    return f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def file_system_of(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and the path within it. Credentials come from the executor's environment."""
    return fs.FileSystem.from_uri(to_arrow_uri(location))

"""Rule tables and lookups as ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when

from tillwise.functions.measures import as_column


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the result of the first matching rule, or ``default`` if none matches."""
    case = None
    for condition, result in rules:
        case = when(condition, result) if case is None else case.when(condition, result)
    return lit(default) if case is None else case.otherwise(default)


def all_matches(rules: Iterable[tuple[Column, object]]) -> Column:
    """Return an array of the results of all matching rules."""
    return array_compact(
        array(*(when(condition, result) for condition, result in rules))
    )


def lookup(
    column: Column | str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up the column's value in ``mapping`` by exact match. Null and unmapped values return ``default``."""
    key_col = as_column(column)
    return first_match(
        ((key_col == key, value) for key, value in mapping.items()), default
    )

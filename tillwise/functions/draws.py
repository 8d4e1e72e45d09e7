"""Deterministic pseudorandom values derived from a seed and a row key.

``rand`` depends on partitioning and row order, so a task retry or a different file layout could change its results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return 64 pseudorandom bits. Different ``salt`` values give independent results for the same key."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """A number strictly between 0 and 1."""
    return (
        shiftrightunsigned(random_bits(seed, salt, *key_columns), 12) + 0.5
    ) / float(2**52)

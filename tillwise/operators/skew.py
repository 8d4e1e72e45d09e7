"""Aggregation and join helpers for tables with skewed keys.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. It does
not handle window functions or joins to an aggregate on the same key. These helpers cover those two cases.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, xxhash64

from tillwise.session import SHUFFLE_PARTITIONS, borrowing, recommended_settings

NUM_SALTS = 64
ROWS_PER_TASK = 250_000


def get_shuffle_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None) or recommended_settings(
        spark
    ).get(SHUFFLE_PARTITIONS)
    return int(num_partitions or spark.conf.get(SHUFFLE_PARTITIONS))


def scaled_shuffle_settings(
    df: DataFrame, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that tunes shuffles for tasks that buffer rows in several sorts and hash tables.

    The shuffle partition count scales with ``row_count``, and AQE coalesces only very small partitions.
    """
    num_partitions = max(get_shuffle_partitions(df), row_count // ROWS_PER_TASK)
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return borrowing(df.sparkSession, settings)


def deterministic_salt(*columns: str, salts: int = NUM_SALTS) -> Column:
    """Return a hash-based salt in ``[0, salts)`` that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(salts)).cast("int")


def add_group_totals(
    df: DataFrame,
    key: str,
    *totals: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, without shuffling a whole group to one task.

    The totals are aggregated map-side, replicated for each salt in the group, and joined back on key and salt, a join
    that AQE can split further. ``spread_by`` is the column to salt on and should vary within a group. Rows with a null
    key, and rows of groups that fail ``having``, get nulls. ``df`` is scanned twice.
    """
    salted = df.withColumn("_salt", deterministic_salt(spread_by))
    group_totals = salted.groupBy(key).agg(*totals, collect_set("_salt").alias("_salt"))
    if having is not None:
        group_totals = group_totals.filter(having)
    return salted.join(
        group_totals.withColumn("_salt", explode("_salt")), [key, "_salt"], "left"
    ).drop("_salt")


def repartition_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance a table that was just grouped or joined on its key, so AQE can split skewed partitions when joining."""
    return lookup.hint("rebalance")


def distinct_keys(keys: DataFrame) -> DataFrame:
    """Return the distinct non-null values of a single-column DataFrame, rebalanced for a skew join."""
    return repartition_for_skew_join(keys.dropna().distinct())


def add_match_flag(
    df: DataFrame, column: str, unique_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Flag the rows whose ``column`` is in ``unique_keys``, a single-column DataFrame that must have no duplicates."""
    lookup = unique_keys.toDF("_matched")
    joined = df.join(lookup, col(column) == col("_matched"), "left")
    return joined.withColumn(flag_column, col("_matched").isNotNull()).drop("_matched")

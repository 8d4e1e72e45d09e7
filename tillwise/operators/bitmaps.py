"""Exact sets of 64-bit ids, stored as bitmap tables using Spark's built-in bitmap aggregates.

Each ``(id_block, bitmap)`` row covers a range of 32,768 consecutive ids. Merging with ``BITMAP_UNION_AGG`` is
order-independent and idempotent, so there is no need to track which ids have already been added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    col,
    conv,
    shiftright,
    substring,
    zeroifnull,
)

# Spark's bitmaps have 2**15 bits.
BLOCK_BITS = 15
BITMAP_UNION_AGG = {"bitmap": "bitmap_or_agg(bitmap)"}


def id_block(column: str) -> Column:
    return shiftright(col(column).cast("long"), BLOCK_BITS).alias("id_block")


def _bit_position(column: str) -> Column:
    return col(column).bitwiseAND(2**BLOCK_BITS - 1)


def to_bitmaps(df: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Aggregate the non-null ids in ``column`` into bitmaps per group. Map-side aggregation handles skewed groups."""
    grouped = df.dropna(subset=column).groupBy(*group_cols, id_block(column))
    return grouped.agg(bitmap_construct_agg(_bit_position(column)).alias("bitmap"))


def among(df: DataFrame, column: str, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value is in ``bitmaps``, which must have one row per block."""
    return _filter_by_bit(df, column, bitmaps, 1)


def not_among(df: DataFrame, column: str, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value is null or not in ``bitmaps``."""
    return _filter_by_bit(df, column, bitmaps, 0)


def _filter_by_bit(
    df: DataFrame, column: str, bitmaps: DataFrame, expected_bit: int
) -> DataFrame:
    position = _bit_position(column).cast("int")
    byte = conv(
        F.hex(substring("bitmap", shiftright(position, 3) + 1, 1)), 16, 10
    ).cast("int")
    joined_df = df.select("*", id_block(column)).join(bitmaps, "id_block", "left")
    return joined_df.filter(
        zeroifnull(bit_get(byte, position % 8)) == expected_bit
    ).select(df.columns)

"""Tiled generation of item pairs, so that no single task holds a large group or produces all of its pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    pmod,
    sort_array,
    xxhash64,
)

from tillwise.operators.skew import get_shuffle_partitions

TILE_WIDTH = 256


def count_blocks(
    items: DataFrame, group_keys: Sequence[str] = ("order_id",), scale: int = 1
) -> DataFrame:
    """Count the ``blocks`` of ``scale * TILE_WIDTH`` items per group, keeping only groups that need more than one."""
    block_count = ceil(count("*") / (scale * TILE_WIDTH)).cast("int").alias("blocks")
    return items.groupBy(*group_keys).agg(block_count).filter("blocks > 1")


def build_tiles(
    items: DataFrame, blocks: DataFrame, group_keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return one row per pair of blocks in a group, with ``group_keys`` and the sorted arrays ``left`` and ``right``.

    Items are hashed into blocks, and each block is also paired with itself. ``blocks`` is the ``count_blocks`` output
    for these groups or coarser ones, materialized so that Spark knows its size. A typical basket produces one tile,
    and a single-item group produces none.
    """
    joined = items.join(blocks, blocks.columns[:-1], "left").fillna({"blocks": 1})
    block_items = joined.groupBy(
        *group_keys,
        "blocks",
        pmod(xxhash64("item"), "blocks").cast("int").alias("block"),
    )
    block_items = block_items.agg(
        sort_array(collect_list("item")).alias("items")
    ).filter("blocks > 1 OR size(items) > 1")
    replicated_blocks = block_items.withColumn(
        "other", expr("explode(sequence(0, blocks - 1))")
    ).withColumns(
        {"tile_row": least("block", "other"), "tile_column": greatest("block", "other")}
    )
    # Tiles are small but expand into many rows, so set an explicit partition count to prevent AQE coalescing.
    tile_keys = [*group_keys, "tile_row", "tile_column"]
    return (
        replicated_blocks.repartition(get_shuffle_partitions(items), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            min_by("items", "block").alias("left"),
            max_by("items", "block").alias("right"),
        )
        .filter("tile_row = tile_column OR left[0] != right[0]")
        .select(*group_keys, "left", "right")
    )


def generate_item_pairs(
    items: DataFrame, blocks: DataFrame, group_keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return ``group_keys`` with every pair of distinct items in the group, ordered as ``item_a < item_b``."""
    return (
        build_tiles(items, blocks, group_keys)
        .select(
            *group_keys,
            expr("left[0] != right[0]").alias("apart"),
            explode("left").alias("one"),
            "right",
        )
        .select(*group_keys, "apart", "one", explode("right").alias("other"))
        .filter("apart OR one < other")
        .select(
            *group_keys,
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
    )

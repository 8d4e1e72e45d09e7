"""Item co-occurrence counts for wide baskets, computed without enumerating their pairs.

Items that appear in exactly the same wide baskets form an equivalence class (``kind``), identified by its smallest
item. Two items have the same co-occurrence count as their classes, so classes are compared instead of items, and each
task prunes its results before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillwise.operators import tiles
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.skew import get_shuffle_partitions, add_group_totals
from tillwise.sources.scratch import materialize

# Classes are compared by matrix multiplication, which is more efficient on larger tiles.
_TILE_SCALE = 4


def find_wide_baskets(block_counts: DataFrame) -> DataFrame | None:
    """Return the ``order_id`` of each wide basket in the ``count_blocks`` output, or None if there are none.

    The per-item cost of pairing grows with basket size, while that of a wide basket list grows with the number of wide
    baskets. The size threshold therefore starts at the tile width and doubles until the number of baskets above it is
    at most the threshold itself.
    """
    histogram = dict(
        block_counts.groupBy(length(F.bin(col("blocks") - 1))).count().collect()
    )
    for exponent in range(max(histogram, default=0)):
        if (
            sum(
                count
                for log2_blocks, count in histogram.items()
                if log2_blocks > exponent
            )
            <= tiles.TILE_WIDTH << exponent
        ):
            return block_counts.filter(col("blocks") > 2**exponent).select("order_id")
    return None


class WideBaskets:
    """Inverted index of baskets: ``items`` maps each ``item`` to its class (``kind``) and basket ids (``wide``)."""

    def __init__(self, basket_items: DataFrame):
        baskets_by_item = materialize(
            basket_items.groupBy("item").agg(
                sort_array(collect_list("order_id")).alias("wide")
            )
        )
        class_id = F.min("item").alias("kind")
        num_blocks = ceil(F.count("*") / tiles.TILE_WIDTH).alias("parts")
        self.items = materialize(
            add_group_totals(
                baskets_by_item, "wide", class_id, num_blocks, spread_by="item"
            )
        )
        self._kinds = self.items.filter("item = kind").drop("item")

    def add_to(self, counts: DataFrame, item_columns: Sequence[str]) -> DataFrame:
        """Increment each row's ``orders`` by the number of wide baskets containing every item in ``item_columns``."""
        for column in item_columns:
            counts = counts.join(
                self.items.select("item", "wide").toDF(column, f"{column}_wide"),
                column,
                "left",
            )
        shared_count = array_size(
            reduce(array_intersect, (f"{column}_wide" for column in item_columns))
        )
        return counts.select(
            *item_columns, (col("orders") + zeroifnull(shared_count)).alias("orders")
        )

    def partners(self, k: int, class_ids: DataFrame | None = None) -> DataFrame:
        """Return the top ``k`` items by shared wide baskets for each class, as ``(kind, partner, orders, place)``.

        A class's own items are included. Ties are broken by the smaller item, so only the ``k`` smallest items of the
        top ``k`` classes are candidates.
        """
        overlaps = self._overlaps(keep=k)
        overlaps = (
            overlaps
            if class_ids is None
            else overlaps.join(class_ids.toDF("kind"), "kind", "left_semi")
        )
        top_classes = top_k_per_group(overlaps, ["kind"], k, desc("orders"), "other")
        smallest_items = top_k_per_group(
            self.items.selectExpr("kind AS other", "item AS partner"),
            ["other"],
            k,
            "partner",
        )
        candidates = (
            top_classes.drop("place")
            .join(smallest_items, "other")
            .select("kind", "partner", "orders")
        )
        return top_k_per_group(candidates, ["kind"], k, desc("orders"), "partner")

    def frequent_sets(self, min_orders: int) -> Iterator[DataFrame]:
        """Yield the itemsets ``item_1 < item_2 < ...`` in at least ``min_orders`` wide baskets, for sizes 2, 3, etc."""
        overlaps = materialize(
            self._overlaps(min_orders).join(self._kinds.select("kind", "parts"), "kind")
        )
        left = overlaps.join(self.items.drop("parts"), "kind").withColumn(
            "part", pmod(xxhash64("item"), "parts")
        )
        right = overlaps.join(
            self.items.selectExpr("kind AS other", "item", "wide"), "other"
        )
        right = right.withColumn("part", expr("explode(sequence(0, parts - 1))"))
        join_keys = ["kind", "other", "part"]
        item_struct = struct("item", "wide")
        left = left.select(*join_keys, item_struct.alias("item_a")).repartition(
            get_shuffle_partitions(overlaps), *join_keys
        )
        pairs = left.join(
            right.select(*join_keys, item_struct.alias("item_b")), join_keys
        ).filter("item_a.item < item_b.item")
        prefix = []
        while True:
            suffix = [
                col("item_a.item").alias(f"item_{len(prefix) + 1}"),
                col("item_b.item").alias("item"),
            ]
            itemsets = pairs.select(
                *prefix,
                *suffix,
                array_intersect("item_a.wide", "item_b.wide").alias("wide"),
            )
            itemsets, prefix = (
                materialize(itemsets.filter(size("wide") >= min_orders)),
                itemsets.columns[:-2],
            )
            yield itemsets.drop("wide")
            extensions = itemsets.select(*prefix, item_struct.alias("item"))
            pairs = tiles.generate_item_pairs(
                extensions, materialize(tiles.count_blocks(extensions, prefix)), prefix
            )

    def _overlaps(self, min_orders: int = 1, keep: int | None = None) -> DataFrame:
        """Return ``(kind, other, orders)`` for class pairs that share at least ``min_orders`` baskets.

        Both directions and self-pairs are included. If ``keep`` is set, each tile emits at most that many rows per
        class, ranked by highest count and then by smallest class id.
        """

        def build_incidence_matrix(
            basket_lists: pa.ListArray, basket_ids: pa.Array
        ) -> np.ndarray:
            matrix = np.zeros((len(basket_lists), len(basket_ids) + 1), np.float32)
            row_indices = np.repeat(
                np.arange(len(basket_lists)), pc.list_value_length(basket_lists)
            )
            matrix[
                row_indices,
                pc.index_in(basket_lists.flatten(), basket_ids)
                .fill_null(-1)
                .to_numpy(),
            ] = 1
            return matrix[:, :-1]

        def select_top_overlaps(
            class_ids: pa.Array, other_ids: pa.Array, counts: np.ndarray
        ) -> pa.RecordBatch:
            scores = counts * len(other_ids) - np.arange(len(other_ids))
            kth = max(len(other_ids) - (keep or len(other_ids)), 0)
            row_indices, column_indices = np.nonzero(
                (counts >= min_orders) & (scores >= np.partition(scores, kth)[:, [kth]])
            )
            arrays = [
                class_ids.take(row_indices),
                other_ids.take(column_indices),
                counts[row_indices, column_indices],
            ]
            return pa.record_batch(arrays, names=["kind", "other", "orders"])

        def compute_tile_overlaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_pair in (
                tile for batch in batches for tile in zip(batch["left"], batch["right"])
            ):
                (left_ids, left_baskets), (right_ids, right_baskets) = (
                    block.values.flatten() for block in block_pair
                )
                common_baskets = pa.array(
                    np.intersect1d(left_baskets.flatten(), right_baskets.flatten())
                )
                counts = (
                    build_incidence_matrix(left_baskets, common_baskets)
                    @ build_incidence_matrix(right_baskets, common_baskets).T
                ).astype(np.int64)
                yield select_top_overlaps(left_ids, right_ids, counts)
                if left_ids[0] != right_ids[0]:
                    yield select_top_overlaps(right_ids, left_ids, counts.T)

        eligible = self._kinds.filter(size("wide") >= min_orders)
        self_pairs = eligible.selectExpr(
            "kind", "kind AS other", "bigint(size(wide)) AS orders"
        )
        basket_classes = eligible.select(
            explode("wide").alias("order_id"), struct("kind", "wide").alias("item")
        )
        tiles_df = tiles.build_tiles(
            basket_classes,
            materialize(tiles.count_blocks(basket_classes, scale=_TILE_SCALE)),
        )
        return (
            tiles_df.mapInArrow(compute_tile_overlaps, self_pairs.schema)
            .union(self_pairs)
            .distinct()
        )

"""Exact item co-occurrence counts for baskets of any size.

Three techniques limit the cost:

* Pairs are generated in blocks (see ``tiles``), so that no task holds all of a large basket.
* When only frequent itemsets are needed, items and subsets below the minimum support are pruned before pairing.
* Wide baskets (see ``wide_baskets``) skip pair generation unless all pairs are requested.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.tiles import count_blocks, generate_item_pairs
from tillwise.operators.wide_baskets import WideBaskets, find_wide_baskets
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize

# Key columns that identify one list in ``Baskets.partner_lists``.
LIST_KEY = ["item", "of_kind"]


class Baskets:
    """Market baskets, materialized once as distinct ``(order_id, item)`` rows for reuse across counting passes.

    ``keep`` lists additional order-level columns to include in ``members``.
    """

    def __init__(self, sales: DataFrame, item: str, keep: Sequence[str] = ()):
        self.members = materialize(
            sales.select("order_id", col(item).alias("item"), *keep).distinct()
        )
        item_counts = self.members.groupBy("item").agg(count("*").alias("baskets"))
        self.items, self._blocks = run_concurrently(
            sales.sparkSession,
            [
                lambda: materialize(item_counts),
                lambda: materialize(count_blocks(self.members)),
            ],
        )

    @cached_property
    def _by_width(self) -> tuple[DataFrame, WideBaskets | None]:
        """The members of the regular baskets, and the wide baskets if there are any."""
        members = self.members.select("order_id", "item")
        wide_ids = find_wide_baskets(self._blocks)
        if wide_ids is None:
            return members, None
        return members.join(wide_ids, "order_id", "left_anti"), WideBaskets(
            members.join(wide_ids, "order_id", "left_semi")
        )

    def total(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        return self.members.agg(count_distinct("order_id")).scalar()

    def with_item_baskets(self, df: DataFrame, *columns: str) -> DataFrame:
        """For each of ``columns``, add ``<column>_baskets``: the number of baskets containing that item."""
        for column in columns:
            df = df.join(self.items.toDF(column, f"{column}_baskets"), column)
        return df

    def count_pairs(self, members: DataFrame) -> DataFrame:
        """Return ``(item_a, item_b, orders)`` for each co-occurring pair in the given subset of ``self.members``."""
        return (
            generate_item_pairs(members, self._blocks)
            .groupBy("item_a", "item_b")
            .agg(count("*").alias("orders"))
        )

    def frequent_sets(self, min_orders: int, max_size: int) -> list[DataFrame]:
        """Return the itemsets found in at least ``min_orders`` baskets, for each size from 2 to ``max_size``.

        The table for size n has ``item_1 < ... < item_n`` and ``orders``. The search is level-wise, as in Agrawal and
        Srikant's AprioriTid (VLDB 1994): within a regular basket, two frequent itemsets that differ only in their last
        item are joined into a candidate. Any frequent itemset not generated this way is frequent in wide baskets alone.
        """
        occurrences, wide = self._by_width
        frequent = self.items.filter(col("baskets") >= min_orders)
        wide_itemsets = wide and wide.frequent_sets(min_orders)
        prefix, levels = [], []
        for size in range(2, max_size + 1):
            frequent_occurrences = occurrences.join(
                frequent, [*prefix, "item"], "left_semi"
            )
            occurrences = generate_item_pairs(
                frequent_occurrences, self._blocks, ["order_id", *prefix]
            )
            prefix.append(f"item_{size - 1}")
            occurrences = occurrences.toDF("order_id", *prefix, "item")
            is_reused = size < max_size
            occurrences = materialize(occurrences) if is_reused else occurrences
            counts = occurrences.groupBy(*prefix, "item").agg(
                count("*").alias("orders")
            )
            counts = (
                _complete_counts(counts, next(wide_itemsets), wide) if wide else counts
            )
            frequent = counts.filter(col("orders") >= min_orders)
            frequent = materialize(frequent) if is_reused else frequent
            levels.append(frequent.withColumnRenamed("item", f"item_{size}"))
        return levels

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """Return the rows of ``count_pairs`` with at least ``min_orders`` orders."""
        return self.frequent_sets(min_orders, max_size=2)[0].toDF(
            "item_a", "item_b", "orders"
        )

    def contenders(self, k: int, min_orders: int = 1) -> DataFrame:
        """Return candidate ``(item, partner, orders)`` rows with at least ``min_orders`` orders.

        The candidates include each item's top ``k`` partners, with ties broken by partner.
        """
        members, wide = self._by_width
        if min_orders > 1:
            members = members.join(
                self.items.filter(col("baskets") >= min_orders), "item", "left_semi"
            )
        counts = _symmetrize_pairs(self.count_pairs(members))
        if wide:
            candidates = wide.items.join(wide.partners(k + 1), "kind").filter(
                "item != partner"
            )
            counts = _complete_counts(
                counts, candidates.select("item", "partner"), wide
            )
        return counts.filter(col("orders") >= min_orders)

    def closest_partners(self, k: int) -> DataFrame:
        """Return each item's top ``k`` co-occurring items as ``(item, partner, orders, place)``, ties broken by partner."""
        return top_k_per_group(
            self.contenders(k), ["item"], k, desc("orders"), "partner"
        )

    @cached_property
    def _ordinary_partners(self) -> DataFrame:
        members, wide = self._by_width
        counts = self.count_pairs(members)
        return _symmetrize_pairs(
            materialize(wide.add_to(counts, ["item_a", "item_b"]) if wide else counts)
        )

    def lists_for(self, owner_column: str) -> DataFrame:
        """Return the keys of the partner lists that cover each owner's items, each with its ``source`` item.

        ``owner_column`` is one of the ``keep`` columns. An item-level list holds partners from regular baskets.
        Partners from wide baskets are in the list for the item's ``kind``, which is returned once per owner and
        omitted if all of those baskets belong to that owner.
        """
        item_lists = self.members.selectExpr(
            owner_column, "item", "false AS of_kind", "item AS source"
        ).distinct()
        if not (wide := self._by_width[1]):
            return item_lists
        other_basket_count = F.max(F.size("wide")) - count_if(
            array_contains("wide", col("order_id"))
        )
        owner_items = (
            self.members.join(wide.items, "item")
            .groupBy(owner_column, "kind", "item")
            .agg(other_basket_count.alias("of_others"))
        )
        return item_lists.union(
            owner_items.filter("of_others > 0")
            .groupBy(owner_column, "kind")
            .agg(lit(True), F.min("item"))
        )

    def partner_lists(self, list_keys: DataFrame | None, k: int) -> DataFrame:
        """Return the top ``k`` ``(partner, orders, place)`` per distinct ``LIST_KEY`` in ``list_keys`` (all if None).

        A ``kind`` list counts wide baskets only, so if a partner appears in two lists, the higher count is correct.
        """
        item_partners = self._ordinary_partners
        kinds = None
        if list_keys is not None:
            item_partners = item_partners.join(
                list_keys.filter("NOT of_kind"), "item", "left_semi"
            )
            kinds = list_keys.filter("of_kind").select("item")
        top_partners = top_k_per_group(
            item_partners,
            ["item"],
            k,
            desc("orders"),
            "partner",
            salted=list_keys is not None,
        )
        top_partners = top_partners.withColumn("of_kind", lit(False))
        wide = self._by_width[1]
        if not wide:
            return top_partners
        return top_partners.union(
            wide.partners(k, kinds).withColumn("of_kind", lit(True))
        )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)", "orders"
    )


def _complete_counts(
    counts: DataFrame, candidates: DataFrame, wide: WideBaskets
) -> DataFrame:
    """Return total counts across regular and wide baskets for the itemsets in ``counts`` or ``candidates``."""
    combined_df = counts.unionByName(candidates.withColumn("orders", lit(0)))
    return wide.add_to(
        combined_df.groupBy(candidates.columns).agg(F.sum("orders").alias("orders")),
        candidates.columns,
    )

"""Personalized product recommendations based on basket co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwise.operators.frames import union_all
from tillwise.operators.pairs import LIST_KEY, Baskets
from tillwise.operators.ranking import top_k_per_group, with_row_numbers
from tillwise.operators.skew import get_shuffle_partitions
from tillwise.operators.tiles import count_blocks
from tillwise.session import SMALL_SPLIT_SETTINGS, borrowing
from tillwise.sources.scratch import materialize

_DEPTH_GROWTH_FACTOR = 16
# A customer's candidates are scored in blocks. This is the number of purchases per block, in tile widths.
_BLOCK_SCALE = 2
_CANDIDATES_PER_TASK = 2_000_000


def recommend(
    sales: DataFrame, k: int = 3, products: DataFrame | None = None
) -> DataFrame:
    """Recommend to each buyer the top ``k`` product names they have not purchased.

    Candidates are ranked by the number of baskets they share with a purchased product, reported as ``because_of``.
    Ties are broken by ascending name. Names are encoded as order-preserving integers, and only those are shuffled.
    If ``products``, the table that supplied the names in ``sales``, is given, names are not read from ``sales`` at all.
    """
    if products is None:
        catalog = materialize(sales.select("product_name").distinct())
        join_key = "product_name"
    else:
        catalog = products.selectExpr("id AS product_id", "name AS product_name")
        join_key = "product_id"
    name_index = with_row_numbers(
        catalog.select("product_name").dropna().distinct(), "item", "product_name"
    )
    item_lookup = materialize(
        catalog.join(name_index, "product_name").select(
            join_key, col("item").cast("int")
        )
    )
    with borrowing(sales.sparkSession, SMALL_SPLIT_SETTINGS):
        encoded_sales = sales.select("order_id", "customer_id", join_key).join(
            item_lookup, join_key
        )
        recommendations = _generate_candidates(
            Baskets(encoded_sales, "item", keep=["customer_id"]), k
        )
    for index_col, name_col in (
        ("source", "because_of"),
        ("partner", "suggested_name"),
    ):
        recommendations = recommendations.join(
            name_index.toDF(name_col, index_col), index_col
        )
    return recommendations.select(
        "customer_id", "place", "suggested_name", "because_of", "orders"
    )


def _generate_candidates(baskets: Baskets, k: int) -> DataFrame:
    """Return each customer's top ``k`` candidates as ``(customer_id, partner, source, orders, place)``.

    Joining every purchase to all its partners (co-purchased products) would cross join the buyers of a best seller
    with the whole catalog. Instead, partner lists are read best first to a limited depth, which is increased only for
    customers whose top ``k`` could still be improved by the rest of a list.
    """
    block_counts = materialize(
        count_blocks(baskets.members, ["customer_id"], _BLOCK_SCALE)
    )
    customer_lists = materialize(baskets.lists_for("customer_id"))
    purchased = customer_lists.filter("NOT of_kind").selectExpr(
        "customer_id", "item AS partner", "bigint(NULL) AS orders"
    )
    sort_key = struct((-col("orders")).alias("orders"), "partner")
    pending = customer_lists.withColumn(
        "to_beat", lit(None).cast("struct<orders: bigint, partner: int>")
    )
    depth = 2 * k
    pending_keys = None
    previous_candidates = []
    results = []
    while True:
        partner_lists = baskets.partner_lists(pending_keys, depth).groupBy(LIST_KEY)
        partner_lists = materialize(
            partner_lists.agg(sort_array(collect_list(sort_key)).alias("offers"))
        )
        qualifying_offers = F.filter(
            "offers", lambda offer: isnull("to_beat") | (offer <= col("to_beat"))
        )
        candidates = pending.join(partner_lists, LIST_KEY).select(
            "customer_id", "source", qualifying_offers.alias("offers")
        )
        exclusions = purchased.select(
            "customer_id",
            lit(None).cast("int").alias("source"),
            array(sort_key).alias("offers"),
        )
        num_partitions = (
            max(
                get_shuffle_partitions(customer_lists),
                customer_lists.count() * 2 * k // _CANDIDATES_PER_TASK,
            )
            if pending_keys is None
            else None
        )
        top_candidates = materialize(
            _select_top_candidates(
                union_all([candidates, exclusions, *previous_candidates]),
                block_counts,
                k,
                num_partitions,
            )
        )

        last_entries = partner_lists.filter(size("offers") == depth).select(
            *LIST_KEY, array_max("offers").alias("last_read")
        )
        thresholds = top_candidates.filter(col("place") == k).select(
            "customer_id", sort_key.alias("to_beat")
        )
        truncated_lists = (
            pending.drop("to_beat")
            .join(last_entries, LIST_KEY)
            .join(thresholds, "customer_id", "left")
        )
        pending = materialize(
            truncated_lists.filter("to_beat IS NULL OR last_read < to_beat").select(
                pending.columns
            )
        )
        if pending.isEmpty():
            return union_all([*results, top_candidates])
        pending_customers, pending_keys = (
            materialize(pending.select(key).distinct())
            for key in ("customer_id", LIST_KEY)
        )
        results.append(
            top_candidates.join(pending_customers, "customer_id", "left_anti")
        )
        purchased = materialize(
            purchased.join(pending_customers, "customer_id", "left_semi")
        )
        provisional = top_candidates.join(pending_customers, "customer_id", "left_semi")
        previous_candidates = [
            provisional.select("customer_id", "source", array(sort_key).alias("offers"))
        ]
        depth = depth * _DEPTH_GROWTH_FACTOR


def _select_top_candidates(
    candidate_lists: DataFrame,
    block_counts: DataFrame,
    k: int,
    num_partitions: int | None,
) -> DataFrame:
    """Select each customer's top ``k`` candidates from their ``offers`` arrays.

    Input order counts are negated, and a null count excludes that partner. Each array is shuffled as a single row,
    except for the high-volume customers in ``block_counts``, whose arrays are split into blocks by partner.
    """

    def get_block_id(offer: Column) -> Column:
        return pmod(offer["partner"], col("blocks"))

    # High-volume customers have hundreds of purchases each, so there are few enough to broadcast. A shuffle join would
    # send all of a customer's rows to one task.
    candidate_lists = candidate_lists.join(
        broadcast(block_counts), "customer_id", "left"
    )
    is_single_block = isnull("blocks")
    partition_cols = ["customer_id", "block"]
    block_ids = when(is_single_block, array(lit(0))).otherwise(
        array_distinct(transform("offers", get_block_id))
    )
    block_offers = when(is_single_block, col("offers")).otherwise(
        F.filter("offers", lambda offer: get_block_id(offer) == col("block"))
    )
    split_lists = candidate_lists.withColumn("block", explode(block_ids)).withColumn(
        "offers", block_offers
    )
    packed = split_lists.select(
        *partition_cols, "source", "offers.partner", "offers.orders"
    )
    packed = (
        packed.repartition(num_partitions, *partition_cols)
        if num_partitions
        else packed.repartition(*partition_cols)
    )
    candidates = packed.select(
        *partition_cols, "source", inline(arrays_zip("partner", "orders"))
    )
    deduplicated = candidates.groupBy(*partition_cols, "partner").agg(
        F.min(struct("orders", "source")).alias("strongest")
    )
    scored = deduplicated.selectExpr(
        "customer_id", "partner", "strongest.source", "-strongest.orders AS orders"
    )
    return top_k_per_group(
        scored.dropna(subset="orders"), ["customer_id"], k, desc("orders"), "partner"
    )

"""Market basket analysis. A basket is the set of distinct products in an order; quantities are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, desc, lit

from tillwise.functions.measures import safe_divide
from tillwise.operators.components import connected_components
from tillwise.operators.frames import union_all
from tillwise.operators.pairs import Baskets
from tillwise.operators.ranking import top_k
from tillwise.operators.skew import add_group_totals
from tillwise.sources.scratch import materialize

_POPULAR_NAMES_PER_PAIR = 10


def product_pairs(sales: DataFrame) -> DataFrame:
    """Count the ``orders`` containing each pair of co-occurring product names."""
    baskets = Baskets(sales, "product_name")
    return baskets.count_pairs(baskets.members).toDF("name_a", "name_b", "orders")


def top_pairs(sales: DataFrame, k: int = 8) -> DataFrame:
    """Return the ``k`` most frequent pairs of ``product_pairs`` without counting every pair.

    The k-th highest pair count among the most popular names is a lower bound on the true k-th highest. A name whose
    support is below that bound cannot be in a top-k pair, which prunes most of the catalog. Usually only the popular
    names remain, so no second pass is needed.
    """
    baskets = Baskets(sales, "product_name")
    num_popular = _POPULAR_NAMES_PER_PAIR * k
    top_items = baskets.items.orderBy(desc("baskets"), "item").take(num_popular + 1)
    is_popular = col("item").isin([row.item for row in top_items[:num_popular]])
    pairs = materialize(baskets.count_pairs(baskets.members.filter(is_popular)))
    top_pairs = pairs.orderBy(desc("orders")).take(k)
    min_support = top_pairs[-1].orders if top_pairs and len(top_pairs) == k else 1
    if len(top_items) > num_popular and top_items[num_popular].baskets >= min_support:
        pairs = (
            baskets.contenders(k, min_support)
            .filter("item < partner")
            .toDF(*pairs.columns)
        )
    return top_k(pairs, k, desc("orders"), "item_a", "item_b").select(
        col("item_a").alias("name_a"),
        col("item_b").alias("name_b"),
        "place",
        concat_ws(" + ", "item_a", "item_b").alias("label"),
        "orders",
    )


def cross_sell_suggestions(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequently co-purchased names for each product name.

    ``confidence`` is the fraction of the product's baskets that also contain the suggestion. ``lift`` is the confidence
    divided by the fraction of all baskets that contain the suggestion.
    """
    baskets = Baskets(sales, "product_name")
    confidence = safe_divide("orders", "item_baskets")
    return baskets.with_item_baskets(
        baskets.closest_partners(k), "item", "partner"
    ).select(
        col("item").alias("product_name"),
        "place",
        col("partner").alias("suggested_name"),
        "orders",
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("partner_baskets", baskets.total())).alias(
            "lift"
        ),
    )


def frequent_bundles(
    sales: DataFrame, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` product ids found in at least ``min_orders`` baskets, with exact counts."""
    itemsets_by_size = Baskets(sales, "product_id").frequent_sets(min_orders, max_size)
    return union_all(
        df.select(
            concat_ws(",", *df.columns[:size]).alias("bundle"),
            lit(size).alias("bundle_size"),
            "orders",
        )
        for size, df in enumerate(itemsets_by_size, start=2)
    )


def product_groups(
    products: DataFrame, sales: DataFrame, min_orders: int = 5, min_lift: int = 2
) -> DataFrame:
    """Group the catalog into connected components of the co-purchase graph.

    Two products are linked if they co-occur in at least ``min_orders`` baskets with a lift of at least ``min_lift``.
    Each group is identified by its lowest product id, and an unlinked product forms a singleton group.
    """
    baskets = Baskets(sales, "product_id")
    pairs = baskets.with_item_baskets(
        baskets.frequent_pairs(min_orders), "item_a", "item_b"
    )
    # Use decimals: multiplying two counts can overflow 64 bits, and doubles could misround a lift at the threshold.
    lift_numerator = col("orders").cast("decimal(18,0)") * baskets.total().cast(
        "decimal(18,0)"
    )
    lift_denominator = col("item_a_baskets").cast("decimal(18,0)") * col(
        "item_b_baskets"
    ).cast("decimal(18,0)")
    components = connected_components(
        pairs.filter(lift_numerator >= lift_denominator * min_lift), "item_a", "item_b"
    )
    grouped_df = products.join(components.toDF("id", "root"), "id", "left").select(
        col("id").alias("product_id"), coalesce("root", "id").alias("group_id")
    )
    result_df = add_group_totals(
        grouped_df, "group_id", count("*").alias("group_size"), spread_by="product_id"
    )
    return result_df.select("product_id", "group_id", "group_size")

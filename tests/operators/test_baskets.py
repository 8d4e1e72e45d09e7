"""Check basket counts against brute force. The tile width is reduced so that small test baskets count as wide."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from tests import builders as build
from tests.support import planned_writes, rows, count_shuffles
from tillwise.operators import baskets, recommendations, tiles
from tillwise.queries.products import customer_recommendations
from tillwise.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_WIDTH", 4)


def make_sales_df(spark, basket_items):
    lines = [
        (order_id, item, f"{item:03d}")
        for order_id, items in enumerate(basket_items)
        for item in items
    ]
    return spark.createDataFrame(
        lines, "order_id long, product_id long, product_name string"
    )


def random_baskets(seed: int, num_wide: int) -> list[list[int]]:
    rng = random.Random(seed)
    narrow_baskets = [
        [int(25 * rng.random() ** 2) for _ in range(rng.randrange(1, 5))]
        for _ in range(80)
    ]
    return narrow_baskets + [
        rng.sample(range(40), rng.randrange(12, 30)) for _ in range(num_wide)
    ]


def count_itemsets(basket_items, size: int) -> Counter:
    return Counter(
        itemset
        for items in basket_items
        for itemset in combinations(sorted(set(items)), size)
    )


def test_pair_counts_ignore_duplicate_lines_and_single_product_baskets(spark):
    pairs_df = baskets.product_pairs(make_sales_df(spark, [[1, 1, 2], [1, 2, 3], [3]]))
    assert rows(pairs_df) == [("001", "002", 2), ("001", "003", 1), ("002", "003", 1)]


def test_tiles_cover_every_pair_once_at_every_basket_size(spark, tiny_tiles):
    basket_items = [list(range(size)) for size in range(1, 15)]
    expected = [
        (f"{a:03d}", f"{b:03d}", orders)
        for (a, b), orders in sorted(count_itemsets(basket_items, 2).items())
    ]
    assert rows(baskets.product_pairs(make_sales_df(spark, basket_items))) == expected


@pytest.mark.parametrize(("wide", "k"), [(0, 8), (2, 1), (6, 8), (1, 500)])
def test_top_pairs_match_brute_force(spark, tiny_tiles, wide, k):
    basket_items = random_baskets(k, wide)
    top_pairs = sorted(
        count_itemsets(basket_items, 2).items(), key=lambda entry: (-entry[1], entry[0])
    )[:k]
    expected = [
        (rank, f"{a:03d} + {b:03d}", orders)
        for rank, ((a, b), orders) in enumerate(top_pairs, start=1)
    ]
    assert (
        rows(
            baskets.top_pairs(make_sales_df(spark, basket_items), k),
            "place",
            "label",
            "orders",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("popular_orders", "expected"),
    [(0, ("008 + 009", 3)), (3, ("008 + 009", 3)), (4, ("100 + 101", 4))],
)
def test_top_pair_can_consist_of_infrequent_products(
    spark, tiny_tiles, popular_orders, expected
):
    single_item_baskets = [[item] for item in range(100, 130)] * 6
    basket_items = (
        single_item_baskets
        + [[100, 101]] * popular_orders
        + [[8, 9], [8, 9], list(range(20))]
    )
    assert rows(
        baskets.top_pairs(make_sales_df(spark, basket_items), k=1), "label", "orders"
    ) == [expected]


@pytest.mark.parametrize("wide", [0, 1, 3, 7])
def test_cross_sells_are_exact_with_any_number_of_wide_baskets(spark, tiny_tiles, wide):
    basket_items = random_baskets(wide, wide)
    pair_counts = count_itemsets(basket_items, 2)
    item_counts = count_itemsets(basket_items, 1)
    expected = []
    for (item,) in sorted(item_counts):
        partners = sorted(
            (-orders, sum(pair) - item)
            for pair, orders in pair_counts.items()
            if item in pair
        )
        for rank, (neg_count, partner) in enumerate(partners[:3], start=1):
            confidence = -neg_count / item_counts[(item,)]
            lift = confidence / (item_counts[(partner,)] / len(basket_items))
            expected.append(
                (f"{item:03d}", rank, f"{partner:03d}", -neg_count, confidence, lift)
            )
    assert (
        rows(baskets.cross_sell_suggestions(make_sales_df(spark, basket_items)))
        == expected
    )


@pytest.mark.parametrize(("wide", "min_orders"), [(0, 2), (3, 3), (7, 5), (1, 1)])
def test_frequent_itemsets_are_exact_with_any_number_of_wide_baskets(
    spark, tiny_tiles, wide, min_orders
):
    basket_items = random_baskets(wide, wide)
    expected = sorted(
        (",".join(map(str, itemset)), size, orders)
        for size in (2, 3, 4)
        for itemset, orders in count_itemsets(basket_items, size).items()
        if orders >= min_orders
    )
    assert (
        rows(baskets.frequent_bundles(make_sales_df(spark, basket_items), min_orders))
        == expected
    )


def test_basket_with_five_billion_pairs_is_counted_without_pair_expansion(spark):
    wide_basket_df = spark.range(100_000).selectExpr(
        "-1L AS order_id", "id AS product_id", "format_string('%03d', id)"
    )
    sales = make_sales_df(spark, [[5, 6, 7]] * 9).union(wide_basket_df)
    assert rows(baskets.frequent_bundles(sales), "bundle", "orders") == [
        ("5,6", 10),
        ("5,6,7", 10),
        ("5,7", 10),
        ("6,7", 10),
    ]
    suggestions = (
        baskets.cross_sell_suggestions(sales)
        .groupBy("product_name")
        .agg(sort_array(collect_list("suggested_name")).alias("names"))
    )
    assert dict(
        rows(suggestions.filter("product_name IN ('001', '005', '99999')"))
    ) == {
        "001": ["000", "002", "003"],
        "005": ["000", "006", "007"],
        "99999": ["000", "001", "002"],
    }


def test_top_pairs_do_not_expand_wide_basket_even_if_no_pair_repeats(spark):
    sales = spark.range(100_000).selectExpr(
        "1L AS order_id", "format_string('%06d', id) AS product_name"
    )
    assert rows(baskets.top_pairs(sales, k=2), "label", "orders") == [
        ("000000 + 000001", 1),
        ("000000 + 000002", 1),
    ]


@pytest.mark.parametrize("wide", [0, 4])
def test_recommendations_match_brute_force(spark, tiny_tiles, wide):
    basket_items = random_baskets(wide, wide)
    pair_counts = count_itemsets(basket_items, 2)
    expected = []
    for customer in range(7):
        owned = {item for items in basket_items[customer::7] for item in items}
        edges = [
            (-n, dst, src)
            for pair, n in pair_counts.items()
            for src, dst in (pair, pair[::-1])
            if src in owned
        ]
        best_edges = {
            dst: (neg_count, dst, src)
            for neg_count, dst, src in sorted(edges, reverse=True)
            if dst not in owned
        }
        for rank, (neg_count, dst, src) in enumerate(
            sorted(best_edges.values())[:2], start=1
        ):
            expected.append((customer, rank, f"{dst:03d}", f"{src:03d}", -neg_count))
    sales = make_sales_df(spark, basket_items).withColumn(
        "customer_id", col("order_id") % 7
    )
    assert rows(recommendations.recommend(sales, k=2)) == expected


def test_recommendations_merge_same_name_products_without_shuffling_names_with_purchases(
    spark, tmp_path
):
    purchases = [(1, 0), (1, 1), (1, 2), (2, 3)]
    tables = {
        CUSTOMERS: map(build.customer, (1, 2)),
        PRODUCTS: [
            build.product(key, name=name)
            for key, name in enumerate(["Tea", "Émail", "Zinc", "Tea"])
        ],
        ORDERS: [build.order(key, customer_id=key) for key in (1, 2)],
        ORDER_ITEMS: [
            build.line(key, order_id=order, product_id=item)
            for key, (order, item) in enumerate(purchases)
        ],
    }
    with planned_writes(spark) as plans:
        result_df = customer_recommendations(
            spark, build.write_tables(tmp_path, tables)
        )
    assert rows(result_df) == [(2, 1, "Zinc", "Tea", 1), (2, 2, "Émail", "Tea", 1)]
    assert count_shuffles(plans, "order_id", "product_name") == 0
    assert count_shuffles(plans, "customer_id", "block", "partner") == 1


@pytest.mark.parametrize(
    ("other_baskets", "expected"),
    [(10, [(1, 1, 3), (2, 1, 3), (3, 1, 3)]), (9, [(1, 1, 1), (2, 2, 1), (3, 3, 1)])],
)
def test_products_are_grouped_transitively_when_lift_is_at_least_two(
    spark, other_baskets, expected
):
    sales = make_sales_df(spark, [[1, 2]] * 5 + [[2, 3]] * 5 + [[4]] * other_baskets)
    assert rows(baskets.product_groups(spark.range(1, 6), sales)) == [
        *expected,
        (4, 4, 1),
        (5, 5, 1),
    ]

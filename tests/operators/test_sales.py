"""Check the sales fact and its financial, regional and BI aggregates against hand-computed results."""

import re

import pytest

from tests import builders as build
from tests.builders import customer, day, line, order, make_shop
from tests.support import assert_same_rows, planned_writes, rows, settings
from tillwise.operators import finance, geography, mart, sales, skew
from tillwise.operators.labels import build_display_labels
from tillwise.schema import CUSTOMERS
from tillwise.sources.files import read_shop


def test_sales_fact_requires_matching_product_order_customer_and_exact_status(spark):
    orders = [
        order(1),
        order(2, status="Completed "),
        order(3, status="completed"),
        order(4, customer_id=9),
    ]
    lines = [line(key, order_id=key) for key in (1, 2, 3, 4, 5)] + [
        line(6, product_id=9),
        line(7),
    ]
    shop = make_shop(spark, orders=orders, lines=lines)
    assert rows(sales.sales_fact(shop), "item_id") == [(1,), (7,)]
    assert rows(sales.sales_fact(shop, statuses=None), "item_id") == [
        (1,),
        (2,),
        (3,),
        (7,),
    ]
    assert rows(sales.filter_completed_lines(shop.order_items, shop.orders), "id") == [
        (1,),
        (4,),
        (6,),
        (7,),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_line_order_and_product_sales_match_fact_table(
    spark, awkward_dir, broadcast_limit
):
    shop = read_shop(spark, awkward_dir)
    fact_df = sales.sales_fact(shop)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(
            sales.sales_by_line(shop),
            fact_df.drop("product_name", "category", "brand", "lifecycle"),
        )
        assert_same_rows(sales.sales_by_order(shop), sales.order_totals(fact_df))
        assert_same_rows(
            sales.aggregate_sales_by_product(shop),
            sales.aggregate_fact_by_product(fact_df),
        )


def test_region_is_derived_from_state_with_fallback_to_stored_region(spark):
    customers = [
        customer(1, region="Norte"),
        customer(2, state="XX", region="Sul"),
        customer(3, state="sp", region=None),
    ]
    result_df = sales.add_derived_region(build.make_df(spark, CUSTOMERS, customers))
    assert rows(result_df, "id", "stored_region", "region") == [
        (1, "Norte", "Sudeste"),
        (2, "Sul", "Sul"),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        ({}, [1, 2, 3, 4]),
        ({"start": day("2024-01-02"), "end": day("2024-01-03")}, [2, 3]),
        ({"regions": ["Sul"]}, [1, 3]),
        ({"regions": []}, [3]),
    ],
)
def test_filter_uses_inclusive_date_bounds_and_keeps_null_regions(
    spark, selection, kept
):
    records = [
        (key, day(f"2024-01-0{key}"), region)
        for key, region in enumerate(["Sul", "sul", None, ""], start=1)
    ]
    input_df = spark.createDataFrame(records, "id int, order_date date, region string")
    assert [
        key for (key,) in rows(sales.filter_sales(input_df, **selection), "id")
    ] == kept


def test_kpis_ignore_discounts_and_orders_without_lines(spark):
    shop = make_shop(
        spark, orders=[order(1), order(2)], lines=[line(1, discount_applied="10")]
    )
    assert rows(finance.financial_kpis(sales.sales_by_order(shop))) == [
        (200, 100, 50.0, 1, 200.0, 1)
    ]


def test_margin_is_zero_unless_revenue_is_positive(spark):
    shop = make_shop(spark, lines=[line(1, unit_price="-5")])
    assert rows(finance.financial_kpis(sales.sales_by_order(shop))) == [
        (-5, -105, 0.0, 1, -5.0, 1)
    ]


def test_maximum_amounts_sum_without_precision_loss(spark):
    lines = [
        line(
            key, quantity=2**31 - 1, unit_price="99999999.99", unit_cost="-99999999.99"
        )
        for key in range(3)
    ]
    kpis = finance.financial_kpis(
        sales.sales_by_order(make_shop(spark, lines=lines))
    ).first()
    assert (kpis.revenue * 100, kpis.profit * 100) == (
        3 * (2**31 - 1) * 9999999999,
        6 * (2**31 - 1) * 9999999999,
    )


def test_daily_metrics_count_distinct_customers(spark):
    orders = [order(1), order(2), order(3, order_date="2024-01-02")]
    lines = [
        line(1, unit_price=100, quantity=2),
        line(2, order_id=2, unit_price=50, quantity=3),
        line(3, order_id=3),
    ]
    daily_df = finance.daily_metrics(
        sales.sales_by_order(make_shop(spark, orders=orders, lines=lines))
    )
    assert rows(daily_df) == [
        (day("2024-01-01"), 350, 2, 1, 175.0),
        (day("2024-01-02"), 200, 1, 1, 200.0),
    ]


def test_states_are_sorted_by_revenue_then_name(spark):
    prices = {"SP": 10, "RJ": 30, "BA": 10}
    shop = make_shop(
        spark,
        customers=[customer(key, state=state) for key, state in enumerate(prices)],
        orders=[order(key, customer_id=key) for key in range(3)],
        lines=[
            line(key, order_id=key, unit_price=price)
            for key, price in enumerate(prices.values())
        ],
    )
    order_sales = sales.sales_by_order(shop)
    assert [row.state for row in geography.state_summary(order_sales).collect()] == [
        "RJ",
        "BA",
        "SP",
    ]
    assert rows(geography.top_states(order_sales, k=2), "place", "state") == [
        (1, "RJ"),
        (2, "BA"),
    ]


def test_mart_includes_all_statuses_and_groups_by_stored_region(spark):
    shop = make_shop(
        spark,
        customers=[customer(1, region="Norte")],
        orders=[order(1), order(2, status="Cancelled", order_date="2024-01-31")],
        lines=[line(1), line(2, order_id=2)],
    )
    assert rows(mart.build_monthly_sales_mart(mart.build_mart_lines(shop))) == [
        (day("2024-01-01"), "Audio", "Norte", "SP", "Online", 400, 200)
    ]
    assert rows(
        mart.build_monthly_sales_mart(mart.build_mart_lines(shop, ["Completed"])),
        "revenue",
    ) == [(200,)]


def test_display_labels(spark):
    shop = make_shop(spark, products=[build.product(1, name="Notebook")])
    assert rows(build_display_labels(shop), "label") == [
        ("Ana (Gold)",),
        ("Notebook - Acme",),
        ("Order 1 - Completed",),
        ("Order 1 - Notebook",),
    ]


@pytest.mark.parametrize("count", [200, 400])
def test_subtotal_partition_count_scales_with_row_count(spark, monkeypatch, count):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    shop = make_shop(
        spark,
        orders=map(order, range(count)),
        lines=[line(key, order_id=key) for key in range(count)],
    )
    with planned_writes(spark) as plans:
        subtotals = mart.bi_subtotals(mart.build_mart_lines(shop))
    partition_counts = re.findall(
        r"hashpartitioning\((?:order|customer)_id.*?, (\d+)\)", "".join(plans.values())
    )
    assert set(map(int, partition_counts)) == {count // 10}
    assert rows(
        subtotals.filter("grouped_by = ''"), "revenue", "orders", "customers"
    ) == [(200 * count, count, 1)]

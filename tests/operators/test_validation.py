"""Tests for the schema validation rules. All invalid values are synthetic."""

from tests import builders as build
from tests.builders import (
    make_delivery,
    raw_customer,
    raw_line,
    raw_order,
    raw_product,
    make_shop,
)
from tests.support import rows
from tillwise.operators import audit, validation
from tillwise.schema import INTAKE_CUSTOMERS, ORDER_ITEMS, PRODUCTS


def test_valid_delivery_has_no_violations(spark):
    delivery = make_delivery(
        spark,
        [raw_customer(1, name="")],
        [raw_product(1, lifecycle=None, cost="-1")],
        [raw_order(1)],
        [raw_line(1)],
    )
    for check in (
        validation.check_required,
        validation.check_domains,
        validation.check_unique,
    ):
        assert check(delivery.by_name()).isEmpty()
    assert validation.check_ranges(delivery.order_items).isEmpty()


def test_required_check_flags_null_columns_without_defaults(spark):
    missing = validation.check_required(
        make_delivery(spark, *[[{"row_id": 1}]] * 4).by_name()
    )
    assert dict(rows(missing.groupBy("table_name").count())) == {
        "intake_customers": 8,
        "intake_products": 6,
        "intake_orders": 6,
        "intake_order_items": 5,
    }


def test_range_check_flags_only_well_formed_numbers(spark):
    failing = [
        {"quantity": "0"},
        {"unit_price": "-1"},
        {"unit_cost": "-0.01"},
        {"discount_applied": "-5"},
    ]
    passing = [
        {"unit_price": "-0.00"},
        {"quantity": "-1.0"},
        {"discount_applied": "-1000"},
    ]
    delivery = make_delivery(
        spark,
        lines=[raw_line(key, **fields) for key, fields in enumerate(failing + passing)],
    )
    assert rows(validation.check_ranges(delivery.order_items)) == [
        (0, "quantity_gt_0", "0"),
        (1, "unit_price_gte_0", "-1"),
        (2, "unit_cost_gte_0", "-0.01"),
        (3, "discount_gte_0", "-5"),
    ]


def test_length_is_counted_in_code_points(spark):
    delivery = make_delivery(
        spark,
        [
            raw_customer(1, name="\U0001f600" * 100),
            raw_customer(2, name="x" * 100 + " "),
        ],
    )
    assert rows(validation.check_domains(delivery.by_name())) == [
        ("intake_customers", 2, "name", "length")
    ]


def test_unique_check_includes_invalid_rows_and_ignores_null_keys(spark):
    raw_customers = [
        raw_customer(1, id=7, segment="gold"),
        raw_customer(2, id=7),
        raw_customer(3, id=None),
        raw_customer(4, id=None),
        raw_customer(5),
    ]
    validated = validation.add_validation_errors(
        make_delivery(spark, raw_customers).customers, INTAKE_CUSTOMERS
    )
    assert rows(validated, "row_id", "problems") == [
        (1, "segment: choice"),
        (2, "id: unique"),
        (3, "id: required"),
        (4, "id: required"),
        (5, None),
    ]


def test_foreign_key_check_accepts_stored_or_delivered_parents_even_if_invalid(spark):
    orders = [
        raw_order(key, customer_id=parent_id)
        for key, parent_id in enumerate([1, 2, 3, None])
    ]
    delivery = make_delivery(
        spark,
        [raw_customer(2, name=None)],
        orders=orders,
        lines=[raw_line(9, order_ref="REF-1", product_id=5)],
    )
    assert rows(
        validation.check_foreign_keys(delivery, *make_shop(spark)[:2]),
        "row_id",
        "column_name",
    ) == [
        (2, "customer_id"),
        (9, "order_ref"),
        (9, "product_id"),
    ]


def test_defaults_fill_nulls_and_missing_columns_of_stored_tables(spark):
    products = build.make_df(
        spark,
        PRODUCTS,
        [build.product(1, lifecycle=None), build.product(2, lifecycle="")],
    )
    with_defaults = validation.apply_defaults(products, PRODUCTS)
    assert rows(with_defaults, "id", "lifecycle") == [(1, "Stable"), (2, "")]
    assert rows(validation.apply_defaults(with_defaults, PRODUCTS)) == rows(
        with_defaults
    )
    lines = make_shop(spark).order_items
    migrated = validation.apply_defaults(lines.drop("discount_applied"), ORDER_ITEMS)
    assert (migrated.dtypes, rows(migrated)) == (lines.dtypes, rows(lines))


def test_temporal_check_allows_equal_dates_and_reports_each_violated_rule(spark):
    orders = [
        build.order(1, order_date="2023-01-01"),
        build.order(2, order_date="2022-12-30", delivery_date="2022-12-29"),
        build.order(
            3, customer_id=9, order_date="2022-01-05", delivery_date="2022-01-01"
        ),
    ]
    shop = make_shop(spark, orders=orders)
    assert rows(audit.find_temporal_violations(shop.orders, shop.customers)) == [
        (2, "delivery_before_order", 1),
        (2, "order_before_signup", 2),
        (3, "delivery_before_order", 4),
    ]

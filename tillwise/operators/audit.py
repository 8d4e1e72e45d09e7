"""Data quality checks on stored tables, for issues that silently drop rows from reports and for inconsistent dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, lit

from tillwise.functions.measures import safe_divide
from tillwise.functions.regions import region_of_state
from tillwise.functions.rules import all_matches
from tillwise.operators.frames import union_all
from tillwise.operators.skew import add_match_flag
from tillwise.schema import (
    ALLOWED_VALUES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Shop,
)


def _audit_rules() -> dict[str, dict[str, Column]]:
    """Return violation conditions by table and rule name, to evaluate on the output of ``_with_reference_checks``."""

    def is_disallowed(column: str) -> Column:
        return ~col(column).isin(*ALLOWED_VALUES[column])

    return {
        CUSTOMERS: {
            "unlisted_segment": is_disallowed("segment"),
            "unknown_state": region_of_state("state").isNull(),
        },
        PRODUCTS: {"unlisted_lifecycle": is_disallowed("lifecycle")},
        ORDERS: {
            "unlisted_status": is_disallowed("status"),
            "unlisted_channel": is_disallowed("channel"),
            "missing_customer": ~col("has_customer"),
            "no_lines": ~col("has_lines"),
        },
        ORDER_ITEMS: {
            "missing_order": ~col("has_order"),
            "missing_product": ~col("has_product"),
        },
    }


def _with_reference_checks(shop: Shop) -> Shop:
    orders = add_match_flag(
        shop.orders, "customer_id", shop.customers.select("id"), "has_customer"
    )
    orders = add_match_flag(
        orders, "id", shop.order_items.select("order_id").distinct(), "has_lines"
    )
    lines = add_match_flag(
        shop.order_items, "order_id", shop.orders.select("id"), "has_order"
    )
    lines = add_match_flag(
        lines, "product_id", shop.products.select("id"), "has_product"
    )
    return shop._replace(orders=orders, order_items=lines)


def find_violations(shop: Shop) -> DataFrame:
    """Return ``(table_name, id, rule)`` for every disallowed value, broken foreign key and order without line items."""
    tables = _with_reference_checks(shop).by_name()
    return union_all(
        tables[table].select(
            lit(table).alias("table_name"),
            "id",
            explode(
                all_matches((is_violated, rule) for rule, is_violated in rules.items())
            ).alias("rule"),
        )
        for table, rules in _audit_rules().items()
    )


def build_audit_scorecard(shop: Shop, violations: DataFrame) -> DataFrame:
    """Count the checked and violating rows for each ``find_violations`` rule, including rules with no violations."""
    tables = shop.by_name()
    row_counts = union_all(
        tables[table]
        .agg(count("*").alias("checked"))
        .select(
            explode(lit(list(rules))).alias("rule"),
            lit(table).alias("table_name"),
            "checked",
        )
        for table, rules in _audit_rules().items()
    )
    violation_counts = violations.groupBy("rule").agg(
        count("*").alias("violations"), F.min("id").alias("first_id")
    )
    scorecard = row_counts.join(violation_counts, "rule", "left").fillna(
        {"violations": 0}
    )
    return scorecard.select(
        *row_counts.columns,
        "violations",
        safe_divide("violations", "checked").alias("share"),
        "first_id",
    )


def find_temporal_violations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders of any status placed before the customer's signup date or delivered before the order date."""
    date_diffs = orders.join(
        customers.selectExpr("id AS customer_id", "created_at"), "customer_id", "left"
    ).select(
        col("id").alias("order_id"),
        datediff("created_at", "order_date").alias("order_before_signup"),
        datediff("order_date", "delivery_date").alias("delivery_before_order"),
    )
    return date_diffs.unpivot("order_id", None, "rule", "days_early").filter(
        col("days_early") > 0
    )

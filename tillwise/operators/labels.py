"""Display labels for stored rows, used in lists and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from tillwise.operators.frames import union_with_source
from tillwise.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Shop


def _order_label(order_id_column: str, detail_column: str) -> Column:
    return concat(
        lit("Order "), col(order_id_column).cast("string"), lit(" - "), detail_column
    )


def build_display_labels(shop: Shop) -> DataFrame:
    """Return ``(table_name, id, label)`` for every stored row, except lines whose product is missing."""
    lines = shop.order_items.join(
        shop.products.selectExpr("id AS product_id", "name"), "product_id"
    )
    label_specs = [
        (CUSTOMERS, shop.customers, concat("name", lit(" ("), "segment", lit(")"))),
        (PRODUCTS, shop.products, concat("name", lit(" - "), "brand")),
        (ORDERS, shop.orders, _order_label("id", "status")),
        (ORDER_ITEMS, lines, _order_label("order_id", "name")),
    ]
    return union_with_source(
        {
            table: df.select("id", label.alias("label"))
            for table, df, label in label_specs
        }
    )

"""Names, schemas and constraints of all input tables."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
INSTANT = TimestampType()
QUANTITY = IntegerType()
PRICE = DecimalType(10, 2)
DISCOUNT = DecimalType(5, 2)
MONEY = DecimalType(38, 2)

CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
INTAKE_CUSTOMERS = "intake_customers"
INTAKE_PRODUCTS = "intake_products"
INTAKE_ORDERS = "intake_orders"
INTAKE_ORDER_ITEMS = "intake_order_items"
LINE_FEED = "order_line_feed"
ORDER_UPDATES = "order_updates"
DELETE_REQUESTS = "delete_requests"
MARKET_EVENTS = "market_events"

# In dependency order: parent tables before child tables.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
INTAKE_TABLES = (INTAKE_CUSTOMERS, INTAKE_PRODUCTS, INTAKE_ORDERS, INTAKE_ORDER_ITEMS)

# Values allowed by the order database, by column.
ALLOWED_VALUES = {
    "segment": ("Gold", "Silver", "Bronze"),
    "lifecycle": ("Stable", "Viral", "Obsolete"),
    "status": ("Completed", "Pending", "Cancelled", "Returned"),
    "channel": ("Online", "Store", "Phone", "App"),
}

# Maximum string length of each column in the order database, in code points.
MAX_LENGTHS = {
    "name": 100,
    "email": 254,
    "city": 50,
    "state": 30,
    "region": 30,
    "category": 50,
    "brand": 50,
}

# Default values for columns that a record omits.
DEFAULTS = {"lifecycle": "Stable", "discount_applied": "0"}

UNIQUE_KEYS = {
    INTAKE_CUSTOMERS: ("id", "email"),
    INTAKE_PRODUCTS: ("id",),
    INTAKE_ORDERS: ("order_ref",),
    INTAKE_ORDER_ITEMS: (),
}


def _build_schema(nullable: Collection[str] = (), **columns: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype, name in nullable) for name, dtype in columns.items()]
    )


def _build_intake_schema(**columns: DataType) -> StructType:
    return _build_schema(nullable=columns, row_id=ID, **columns)


SCHEMAS = {
    CUSTOMERS: _build_schema(
        id=ID,
        name=TEXT,
        email=TEXT,
        segment=TEXT,
        city=TEXT,
        state=TEXT,
        region=TEXT,
        created_at=DAY,
        nullable={"region"},
    ),
    PRODUCTS: _build_schema(
        id=ID,
        name=TEXT,
        category=TEXT,
        brand=TEXT,
        cost=PRICE,
        suggested_price=PRICE,
        lifecycle=TEXT,
    ),
    ORDERS: _build_schema(
        id=ID,
        customer_id=ID,
        order_date=DAY,
        delivery_date=DAY,
        status=TEXT,
        channel=TEXT,
    ),
    ORDER_ITEMS: _build_schema(
        id=ID,
        order_id=ID,
        product_id=ID,
        quantity=QUANTITY,
        unit_price=PRICE,
        unit_cost=PRICE,
        discount_applied=DISCOUNT,
    ),
    INTAKE_CUSTOMERS: _build_intake_schema(
        id=ID,
        name=TEXT,
        email=TEXT,
        segment=TEXT,
        city=TEXT,
        state=TEXT,
        region=TEXT,
        created_at=TEXT,
    ),
    INTAKE_PRODUCTS: _build_intake_schema(
        id=ID,
        name=TEXT,
        category=TEXT,
        brand=TEXT,
        cost=TEXT,
        suggested_price=TEXT,
        lifecycle=TEXT,
    ),
    INTAKE_ORDERS: _build_intake_schema(
        order_ref=TEXT,
        customer_id=ID,
        order_date=TEXT,
        delivery_date=TEXT,
        status=TEXT,
        channel=TEXT,
    ),
    INTAKE_ORDER_ITEMS: _build_intake_schema(
        order_ref=TEXT,
        product_id=ID,
        quantity=TEXT,
        unit_price=TEXT,
        unit_cost=TEXT,
        discount_applied=TEXT,
    ),
    LINE_FEED: _build_schema(
        item_id=ID,
        order_id=ID,
        customer_id=ID,
        product_id=ID,
        quantity=QUANTITY,
        unit_price=PRICE,
        sold_at=INSTANT,
        published_at=INSTANT,
        nullable={"customer_id", "product_id", "quantity", "unit_price", "sold_at"},
    ),
    ORDER_UPDATES: _build_schema(
        update_id=ID,
        changed_at=INSTANT,
        order_id=ID,
        customer_id=ID,
        order_date=DAY,
        delivery_date=DAY,
        status=TEXT,
        channel=TEXT,
    ),
    DELETE_REQUESTS: _build_schema(
        request_id=ID,
        requested_at=INSTANT,
        customer_id=ID,
        order_id=ID,
        product_id=ID,
        nullable={"customer_id", "order_id", "product_id"},
    ),
    MARKET_EVENTS: _build_schema(
        event_id=ID,
        kind=TEXT,
        start_date=DAY,
        end_date=DAY,
        nullable={"kind", "start_date", "end_date"},
    ),
}

# Each column name has the same type in all stored tables. Its raw string values must parse to that type.
STORED_TYPES = {
    field.name: field.dataType for table in SHOP_TABLES for field in SCHEMAS[table]
}


class Shop(NamedTuple):
    """The four stored tables. IDs are unique, but referential integrity is not guaranteed."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(SHOP_TABLES, self))


class Delivery(NamedTuple):
    """The four tables of a raw delivery, with unvalidated string values and ``row_id`` giving the arrival order."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(INTAKE_TABLES, self))

"""Sales: the order lines whose product, order and customer exist, and whose order is completed.

Four views are provided so that each report shuffles only what it needs. ``sales_fact`` has one fully denormalized row
per line. ``sales_by_line`` omits the catalog attributes, which avoids shuffling lines by product. ``sales_by_order``
and ``aggregate_sales_by_product`` aggregate lines before joining dimension attributes. ``order_totals`` and
``aggregate_fact_by_product`` derive those last two views from an existing fact table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit

from tillwise.functions.measures import line_profit, line_revenue, to_money, sum_columns
from tillwise.functions.regions import STATES_BY_REGION, region_of_state
from tillwise.operators.frames import scalar_subquery
from tillwise.operators.placement import TASK_COLUMN, KeyPartitioner
from tillwise.operators.ranking import with_row_numbers
from tillwise.schema import Shop

COMPLETED = "Completed"

_CATALOG_COLUMNS = ("product_name", "category", "brand", "lifecycle")
FACT_COLUMNS = (
    *(
        "item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "delivery_date",
        "channel",
    ),
    *_CATALOG_COLUMNS,
    *("customer_name", "segment", "city", "state", "stored_region", "region"),
    *("quantity", "unit_price", "unit_cost", "discount_applied", "revenue", "profit"),
)
_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "channel",
    "state",
    "stored_region",
    "region",
)
_PRODUCT_COLUMNS = ("product_id", "product_name")


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("status") == COMPLETED)


def filter_completed_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines of completed orders, with the schema unchanged. The product and customer need not exist."""
    completed_order_ids = filter_completed_orders(orders).select(
        col("id").alias("order_id")
    )
    return order_items.join(completed_order_ids, "order_id", "left_semi").select(
        order_items.columns
    )


def add_line_measures(lines: DataFrame) -> DataFrame:
    """Add each line's ``revenue`` and ``profit``."""
    return lines.withColumns({"revenue": line_revenue(), "profit": line_profit()})


def add_derived_region(
    customers: DataFrame,
    states_by_region: Mapping[str, Sequence[str]] = STATES_BY_REGION,
) -> DataFrame:
    """Rename ``region`` to ``stored_region`` and derive ``region`` from the state, falling back to the stored value."""
    renamed = customers.withColumnRenamed("region", "stored_region")
    return renamed.withColumn(
        "region", coalesce(region_of_state("state", states_by_region), "stored_region")
    )


def _select_products(shop: Shop) -> DataFrame:
    return shop.products.selectExpr(
        "id AS product_id", "name AS product_name", "category", "brand", "lifecycle"
    )


def _filter_lines_with_product(shop: Shop) -> DataFrame:
    return shop.order_items.join(
        shop.products.selectExpr("id AS product_id"), "product_id", "left_semi"
    )


def _join_orders_to_customers(
    shop: Shop, statuses: Collection[str] | None = (COMPLETED,)
) -> DataFrame:
    """Join orders to customers. Doing this before joining the lines avoids shuffling the lines by customer."""
    orders = (
        shop.orders
        if statuses is None
        else shop.orders.filter(col("status").isin(*statuses))
    )
    customers = add_derived_region(shop.customers).withColumnsRenamed(
        {"id": "customer_id", "name": "customer_name"}
    )
    return orders.withColumnRenamed("id", "order_id").join(customers, "customer_id")


def _line_aggregates() -> list[Column]:
    return [
        *sum_columns("revenue", "profit"),
        F.sum("quantity").alias("units"),
        to_money(F.sum("unit_price")).alias("price_sum"),
        count("*").alias("line_count"),
    ]


def join_order_lines(
    shop: Shop,
    statuses: Collection[str] | None = None,
    placement: KeyPartitioner | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return ``FACT_COLUMNS``, ``status`` and the ``kept`` columns for lines whose product, order and customer exist.

    With a ``placement`` on ``order_id``, lines are shuffled only once and co-partitioned with their products and orders.
    """
    lines = shop.order_items.withColumnRenamed("id", "item_id")
    products = _select_products(shop)
    orders = _join_orders_to_customers(shop, statuses)
    partition_cols = []
    if placement:
        products = placement.supply(products, lines, "product_id")
        lines = placement.place(lines)
        orders = placement.place(orders)
        partition_cols = [TASK_COLUMN]
    lines = lines.join(products, [*partition_cols, "product_id"]).join(
        orders, [*partition_cols, "order_id"]
    )
    return add_line_measures(lines).select(*FACT_COLUMNS, "status", *kept)


def sales_fact(
    shop: Shop,
    statuses: Collection[str] | None = (COMPLETED,),
    placement: KeyPartitioner | None = None,
) -> DataFrame:
    """Return one row per sale with ``FACT_COLUMNS``. Pass ``statuses=None`` to include orders of any status."""
    return join_order_lines(shop, statuses, placement).drop("status")


def sales_by_line(shop: Shop) -> DataFrame:
    """Return the rows of ``sales_fact`` without the product's name, category, brand and lifecycle."""
    lines = _filter_lines_with_product(shop).withColumnRenamed("id", "item_id")
    columns = [column for column in FACT_COLUMNS if column not in _CATALOG_COLUMNS]
    return add_line_measures(
        lines.join(_join_orders_to_customers(shop), "order_id")
    ).select(columns)


def aggregate_lines_by_order(shop: Shop) -> DataFrame:
    """Aggregate lines with an existing product by ``order_id``, regardless of the order's status or existence."""
    return (
        add_line_measures(_filter_lines_with_product(shop))
        .groupBy("order_id")
        .agg(*_line_aggregates())
    )


def sales_by_order(shop: Shop) -> DataFrame:
    """Return one row per order that has sales, with its date, customer, location and sales totals."""
    return (
        _join_orders_to_customers(shop)
        .select(*_ORDER_COLUMNS)
        .join(aggregate_lines_by_order(shop), "order_id")
    )


def aggregate_sales_by_product(shop: Shop) -> DataFrame:
    """Return one row per product that has sales, with its name and sales totals."""
    lines = shop.order_items.join(
        _join_orders_to_customers(shop), "order_id", "left_semi"
    )
    totals = add_line_measures(lines).groupBy("product_id").agg(*_line_aggregates())
    return _select_products(shop).select(*_PRODUCT_COLUMNS).join(totals, "product_id")


def order_totals(sales: DataFrame) -> DataFrame:
    """Compute the result of ``sales_by_order`` from a fact table."""
    return sales.groupBy(*_ORDER_COLUMNS).agg(*_line_aggregates())


def aggregate_fact_by_product(sales: DataFrame) -> DataFrame:
    """Compute the result of ``aggregate_sales_by_product`` from a fact table."""
    return sales.groupBy(*_PRODUCT_COLUMNS).agg(*_line_aggregates())


def filter_shop_by_orders(shop: Shop, condition: Column) -> Shop:
    """Restrict the shop to orders matching ``condition`` and their lines, so that no other lines are aggregated.

    Ids increase over time, so the id range of the matching orders is computed eagerly to let the scan skip most other
    lines.
    """
    orders = shop.orders.filter(condition)
    lines_in_range = shop.order_items.filter(
        col("order_id").between(*orders.agg(F.min("id"), F.max("id")).first())
    )
    lines = lines_in_range.join(
        orders.selectExpr("id AS order_id"), "order_id", "left_semi"
    )
    return shop._replace(orders=orders, order_items=lines)


def filter_shop_by_dates(
    shop: Shop, start: date | None = None, end: date | None = None
) -> Shop:
    """Apply ``filter_shop_by_orders`` for dates from ``start`` to ``end`` inclusive. None means unbounded."""
    return (
        filter_shop_by_orders(shop, build_sales_predicate(start, end))
        if start or end
        else shop
    )


def build_sales_predicate(
    start: date | None = None,
    end: date | None = None,
    regions: Collection[str] | None = None,
) -> Column:
    """Build the date and region predicate used by ``filter_sales``."""
    predicate = lit(True)
    if start is not None:
        predicate &= col("order_date") >= start
    if end is not None:
        predicate &= col("order_date") <= end
    if regions is not None:
        predicate &= col("region").isNull() | col("region").isin(*regions)
    return predicate


def filter_sales(
    sales: DataFrame,
    start: date | None = None,
    end: date | None = None,
    regions: Collection[str] | None = None,
) -> DataFrame:
    """Filter sales or orders by date, from ``start`` to ``end`` inclusive, and by ``regions``. None disables a filter.

    Rows with a null region pass any region filter, even an empty one, as the dashboard has no option to select them.
    Partition pruning is also applied if the table is partitioned by ``order_month``.
    """
    if "order_month" in sales.columns:
        sales = (
            sales.filter(col("order_month") >= start.replace(day=1)) if start else sales
        )
        sales = sales.filter(col("order_month") <= end) if end else sales
    return sales.filter(build_sales_predicate(start, end, regions))


def get_filter_options(sales: DataFrame) -> DataFrame:
    """Return the options for ``filter_sales``: each region, its sort position ``place``, and the overall date range."""
    regions = sales.groupBy("region").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    numbered = with_row_numbers(regions, "place", asc_nulls_last("region"))
    return numbered.filter(col("region").isNotNull()).select(
        "region",
        col("place").cast("int"),
        scalar_subquery(numbered, F.min("first")).alias("first_date"),
        scalar_subquery(numbered, F.max("last")).alias("last_date"),
    )

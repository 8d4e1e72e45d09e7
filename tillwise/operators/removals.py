"""Cascading deletes, and the tombstones that keep deleted rows from reappearing.

A tombstone is the ``(table_name, id, cause)`` of a removed row. It retains no other data from that row.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from tillwise.functions.measures import money_or_zero
from tillwise.functions.rules import first_match
from tillwise.operators.frames import union_with_source
from tillwise.operators.id_sets import IdSet
from tillwise.operators.sales import sales_by_line
from tillwise.operators.skew import (
    distinct_keys,
    repartition_for_skew_join,
    add_match_flag,
)
from tillwise.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Shop
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize

# Takes a stored table's name, a key column and a single-column DataFrame of keys, and returns the matching rows.
RowFinder = Callable[[str, str, DataFrame], DataFrame]
# Like RowFinder, but matches on any of several key columns. The ``by_<column>`` flags show which columns matched.
AnyRowFinder = Callable[[str, Mapping[str, DataFrame]], DataFrame]

# The deletion request column that holds the target id for each table.
TARGET_ID_COLUMNS = {
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
    ORDERS: "order_id",
}


def without(rows: DataFrame, column: str, removed: DataFrame | IdSet) -> DataFrame:
    """Return the rows whose ``column`` does not match any ``id`` in ``removed``."""
    removed_ids = removed if isinstance(removed, IdSet) else IdSet(removed.select("id"))
    return removed_ids.not_among(rows, column)


def exclude_removed_lines(lines: DataFrame, removed: Shop) -> DataFrame:
    """Drop streamed lines that reference a ``removed`` order, customer or product, even lines never stored before."""
    for table, column in TARGET_ID_COLUMNS.items():
        lines = without(lines, column, removed.by_name()[table])
    return lines


def drop_requested_rows(shop: Shop, requests: DataFrame) -> Shop:
    """Drop only the rows directly targeted by ``requests``.

    A sale requires all of its parent rows, so for sales this is equivalent to a cascading delete.
    """

    def drop_targets(df: DataFrame, column: str) -> DataFrame:
        return without(
            df, "id", requests.select(col(column).alias("id")).dropna().distinct()
        )

    return shop._replace(
        customers=repartition_for_skew_join(
            drop_targets(shop.customers, "customer_id")
        ),
        products=repartition_for_skew_join(drop_targets(shop.products, "product_id")),
        orders=drop_targets(shop.orders, "order_id"),
    )


def get_pending_requests(requests: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the requests that are not in ``applied``.

    Requests are matched on both id and targets, so no deletion is lost if a producer resets its id sequence.
    """
    request_key = struct("request_id", *TARGET_ID_COLUMNS.values())
    return requests.join(
        applied.select(request_key.alias("known")),
        request_key == col("known"),
        "left_anti",
    )


def find_requested_rows(
    find_rows: RowFinder,
    requests: DataFrame,
    tables: Collection[str] = tuple(TARGET_ID_COLUMNS),
) -> dict[str, DataFrame]:
    """Return, per table, the ``id`` of every stored row targeted by ``requests``, flagged as ``requested``."""

    def find_target_ids(table: str) -> DataFrame:
        matched = find_rows(
            table, "id", distinct_keys(requests.select(TARGET_ID_COLUMNS[table]))
        )
        return materialize(matched.selectExpr("id", "true AS requested"))

    return dict(
        zip(
            tables,
            run_concurrently(
                requests.sparkSession,
                [partial(find_target_ids, table) for table in tables],
            ),
        )
    )


def find_removals(
    find_rows: RowFinder, find_rows_by_any_key: AnyRowFinder, requests: DataFrame
) -> Shop:
    """Return, per table, the ``id`` of every row that ``requests`` remove and whether it was directly ``requested``.

    Deletes cascade from customers to orders, and from orders and products to lines. Lines also include ``order_id``.
    An id that matches no stored row removes nothing, not even orphaned rows referencing it. Each table is scanned once.
    """
    if requests.isEmpty():
        empty_df = requests.limit(0).selectExpr("order_id AS id", "false AS requested")
        return Shop(
            empty_df, empty_df, empty_df, empty_df.withColumn("order_id", col("id"))
        )
    customers, products = find_requested_rows(
        find_rows, requests, (CUSTOMERS, PRODUCTS)
    ).values()
    orders = find_rows_by_any_key(
        ORDERS,
        {
            "id": distinct_keys(requests.select("order_id")),
            "customer_id": customers.select("id"),
        },
    )
    orders = materialize(orders.selectExpr("id", "by_id AS requested"))
    lines = find_rows_by_any_key(
        ORDER_ITEMS,
        {"order_id": orders.select("id"), "product_id": products.select("id")},
    )
    return Shop(
        customers,
        products,
        orders,
        materialize(lines.selectExpr("id", "false AS requested", "order_id")),
    )


def compute_removal_impact(
    requested_rows: Mapping[str, DataFrame], shop: Shop
) -> DataFrame:
    """Compute the ``orders``, ``order_lines`` and sales ``revenue`` lost with each row from ``find_requested_rows``.

    Each removal is evaluated independently, so a line affected by two removals counts towards both. ``shop`` must
    contain at least the affected orders, with their lines, customers and products.
    """
    orders = shop.orders.selectExpr("id AS order_id", "customer_id")
    lines = shop.order_items.select("order_id", "product_id").join(
        orders, "order_id", "left"
    )
    contributions = (
        sales_by_line(shop)
        .select(*TARGET_ID_COLUMNS.values(), "revenue")
        .unionByName(lines.withColumn("order_lines", lit(1)), allowMissingColumns=True)
        .unionByName(orders.withColumn("orders", lit(1)), allowMissingColumns=True)
    )
    target_keys = (
        struct(lit(table).alias("table_name"), col(key).alias("id"))
        for table, key in TARGET_ID_COLUMNS.items()
    )
    count_cols = ["orders", "order_lines"]
    by_target = contributions.select(
        inline(array(*target_keys)), *count_cols, "revenue"
    ).groupBy("table_name", "id")
    totals = by_target.agg(
        *(count(column).alias(column) for column in count_cols),
        F.sum("revenue").alias("revenue"),
    )
    impact = (
        union_with_source(requested_rows)
        .drop("requested")
        .join(totals, ["table_name", "id"], "left")
    )
    return impact.fillna(0, count_cols).withColumn("revenue", money_or_zero("revenue"))


def build_tombstones(removals: Shop) -> DataFrame:
    """Build a ``(table_name, id, cause)`` tombstone for each row from ``find_removals``."""
    cause = when(col("requested"), "requested").otherwise("cascade").alias("cause")
    return union_with_source(
        {table: df.select("id", cause) for table, df in removals.by_name().items()}
    )


def with_rejection_reason(updates: DataFrame, removed: Shop) -> DataFrame:
    """Add a rejection ``reason`` to order updates that would undo a deletion. It is null for all other updates."""
    flagged = add_match_flag(
        updates, "order_id", removed.orders.select("id"), "order_removed"
    )
    flagged = add_match_flag(
        flagged, "customer_id", removed.customers.select("id"), "customer_removed"
    )
    reason = first_match(
        (col(flag), flag) for flag in ("order_removed", "customer_removed")
    )
    return flagged.select(*updates.columns, reason.alias("reason"))


def classify_row_outcomes(start: Shop, end: Shop, removed: Shop) -> DataFrame:
    """Classify, per table, every id found in the ``start`` snapshot, the ``end`` snapshot or ``removed``.

    ``outcome`` is ``removed``, ``kept`` or ``added``. ``parent_id`` is a remaining order's customer or a remaining
    line's order, and ``last_update_id`` is the latest update applied to a remaining order.
    """
    parent_cols = {ORDERS: "customer_id", ORDER_ITEMS: "order_id"}

    def classify_table(
        table: str, start_df: DataFrame, end_df: DataFrame, removed_df: DataFrame
    ) -> DataFrame:
        parent_expr = parent_cols.get(table, "bigint(NULL)")
        update_expr = (
            "last_update_id" if "last_update_id" in end_df.columns else "bigint(NULL)"
        )
        remaining = end_df.selectExpr(
            "id",
            "true AS remains",
            f"{parent_expr} AS parent_id",
            f"{update_expr} AS last_update_id",
        )
        known_ids = start_df.selectExpr("id", "true AS was_stored").join(
            removed_df.select("id"), "id", "full"
        )
        outcome = first_match(
            [(isnull("remains"), "removed"), (col("was_stored"), "kept")], "added"
        )
        return known_ids.join(remaining, "id", "full").select(
            "id", outcome.alias("outcome"), "parent_id", "last_update_id"
        )

    return union_with_source(
        {
            table: classify_table(table, *dfs)
            for table, *dfs in zip(start.by_name(), start, end, removed)
        }
    )

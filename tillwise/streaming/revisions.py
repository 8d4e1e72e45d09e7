"""Daily revenue, adjusted incrementally as orders are completed, cancelled, returned or moved to another date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillwise.functions.measures import sum_columns
from tillwise.operators import bitmaps
from tillwise.operators.changes import get_latest_updates
from tillwise.operators.sales import COMPLETED, aggregate_lines_by_order
from tillwise.operators.skew import add_match_flag
from tillwise.plans.layout import IdRanges
from tillwise.schema import Shop
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse
from tillwise.streaming.job import StreamJob
from tillwise.streaming.totals import IncrementalTable

# One row per order with lines: its revenue, last applied update id and booking date (null unless it counts as a sale).
BOOKINGS = IncrementalTable(
    "live_order_bookings", ("order_id",), max_pending=8, ranged_by="order_id"
)
REVISED_REVENUE = IncrementalTable(
    "live_revised_revenue", ("order_date",), additive=True
)
# The ids of the stored customers, as bitmaps.
KNOWN_CUSTOMERS = "live_known_customers"


def _with_booking_date(orders: DataFrame, customers: DataFrame) -> DataFrame:
    flagged_orders = add_match_flag(
        orders, "customer_id", customers.select("id"), "has_customer"
    )
    is_sale = col("has_customer") & (col("status") == COMPLETED)
    return flagged_orders.withColumn("booked_on", when(is_sale, col("order_date")))


def _build_revenue_delta(
    date_column: str, revenue_delta: Column, order_count_delta: int
) -> Column:
    return struct(
        col(date_column).alias("order_date"),
        revenue_delta.alias("revenue"),
        lit(order_count_delta).alias("orders"),
    )


def _apply_revenue_deltas(
    txn: Transaction, bookings: DataFrame, *delta_columns: Column
) -> None:
    deltas = bookings.select(inline(array(*delta_columns))).dropna(subset="order_date")
    REVISED_REVENUE.update(
        txn, deltas.groupBy("order_date").agg(*sum_columns("revenue", "orders"))
    )


def _initialize_bookings(txn: Transaction, shop: Shop) -> None:
    booking_dates = _with_booking_date(shop.orders, shop.customers).selectExpr(
        "id AS order_id", "booked_on"
    )
    with materialized(
        txn.spark,
        aggregate_lines_by_order(shop).join(booking_dates, "order_id", "left"),
    ) as bookings:
        BOOKINGS.update(
            txn,
            bookings.selectExpr(
                "order_id", "revenue", "booked_on", "bigint(NULL) AS update_id"
            ),
        )
        _apply_revenue_deltas(
            txn, bookings, _build_revenue_delta("booked_on", col("revenue"), 1)
        )


def _save_known_customers(txn: Transaction, customers: DataFrame) -> None:
    with materialized(txn.spark, bitmaps.to_bitmaps(customers, "id")) as blocks:
        txn.replace(
            KNOWN_CUSTOMERS, blocks, IdRanges.fitting(blocks, "id_block").of("id_block")
        )


def _get_revised_bookings(snapshot: Snapshot, updates: DataFrame) -> DataFrame:
    """Return the bookings superseded by ``updates``, with new (``booked_on``) and old (``was_booked_on``) dates."""
    customer_ids = updates.selectExpr("customer_id AS id").distinct()
    known_customers = bitmaps.among(
        customer_ids,
        "id",
        snapshot.read_around(
            KNOWN_CUSTOMERS, customer_ids.select(bitmaps.id_block("id"))
        ),
    )
    latest_updates = _with_booking_date(
        get_latest_updates(updates), known_customers
    ).select("order_id", "update_id", "booked_on")
    current_bookings = BOOKINGS.read(snapshot, only=updates).selectExpr(
        "order_id", "revenue", "update_id AS applied_id", "booked_on AS was_booked_on"
    )
    return latest_updates.join(current_bookings, "order_id").filter(
        "applied_id IS NULL OR applied_id < update_id"
    )


def revised_revenue_job(
    warehouse: Warehouse, updates: DataFrame, shop: Shop
) -> StreamJob:
    """Build a job that initializes daily revenue and order counts from ``shop``, then applies streamed order updates.

    An update newer than the order's booking subtracts the order from its old date and adds it to the new one, so a
    micro-batch never rescans the order lines or customers. Duplicate and stale updates are ignored.
    """
    with warehouse.transaction() as init_txn:
        if BOOKINGS.name not in init_txn:
            _initialize_bookings(init_txn, shop)
        if KNOWN_CUSTOMERS not in init_txn:
            _save_known_customers(init_txn, shop.customers)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        revenue = col("revenue")
        with materialized(txn.spark, _get_revised_bookings(txn, batch)) as revisions:
            BOOKINGS.update(
                txn, revisions.select("order_id", "revenue", "booked_on", "update_id")
            )
            _apply_revenue_deltas(
                txn,
                revisions,
                _build_revenue_delta("was_booked_on", -revenue, -1),
                _build_revenue_delta("booked_on", revenue, 1),
            )

    def read_result(snapshot: Snapshot) -> DataFrame:
        return REVISED_REVENUE.read(snapshot).filter(col("orders") > 0)

    return StreamJob(
        warehouse, REVISED_REVENUE.name, updates, process_batch, read_result
    )

"""Running totals over the feed of completed order lines: by day, customer, product and region.

Totals that need the catalog or the customers are pre-aggregated by id and then joined within each batch, so a hot
product or customer contributes a single row and cannot skew the join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tillwise.functions.dates import to_utc_date
from tillwise.functions.measures import sum_columns
from tillwise.operators.catalog import build_leaderboard
from tillwise.operators.frames import scalar_subquery
from tillwise.operators.rfm import add_recency
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse
from tillwise.streaming.feeds import Lookup, deduplicate_complete_lines, resolve_lookup
from tillwise.streaming.job import StreamJob
from tillwise.streaming.members import (
    build_daily_members,
    get_daily_distinct_counts,
    create_members_table,
)
from tillwise.streaming.totals import IncrementalTable

REQUIRED_PRICE_COLUMNS = ("quantity", "unit_price")
REQUIRED_PRICE_AND_TIME_COLUMNS = (*REQUIRED_PRICE_COLUMNS, "sold_at")

DAILY_REVENUE = IncrementalTable("live_daily_revenue", ("sale_day",), additive=True)
DAILY_DISTINCT = IncrementalTable("live_daily_distinct", ("sale_day",))
DAILY_MEMBERS = create_members_table("live_daily_members")
CUSTOMER_TOTALS = IncrementalTable(
    "live_customer_totals",
    ("customer_id",),
    additive=True,
    max_pending=8,
    merge_by={"last_sale_day": "max(last_sale_day)"},
)
COUNTED_ORDERS = IncrementalTable(
    "live_customer_orders",
    ("order_id", "customer_id"),
    max_pending=8,
    ranged_by="order_id",
)
PRODUCT_UNITS = IncrementalTable(
    "live_product_units", ("product_name",), additive=True, max_pending=8
)
REGION_REVENUE = IncrementalTable("live_region_revenue", ("region",), additive=True)
LEADERBOARD = "live_leaderboard"


def units_by_name(lines: DataFrame, products: Lookup) -> DataFrame:
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    product_names = resolve_lookup(products, lines, "product_id").selectExpr(
        "id AS product_id", "name AS product_name"
    )
    return (
        units.join(product_names, "product_id")
        .groupBy("product_name")
        .agg(*sum_columns("units"))
    )


def revenue_by_stored_region(lines: DataFrame, customers: Lookup) -> DataFrame:
    regions = (
        resolve_lookup(customers, lines, "customer_id")
        .filter("region != ''")
        .selectExpr("id AS customer_id", "region")
    )
    revenue_with_region = (
        lines.groupBy("customer_id")
        .agg(*sum_columns("revenue"))
        .join(regions, "customer_id")
    )
    return revenue_with_region.groupBy("region").agg(*sum_columns("revenue"))


def daily_revenue_job(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Maintain revenue and line counts per UTC sale date, including days that are still in progress."""

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        DAILY_REVENUE.update(
            txn,
            lines.groupBy("sale_day").agg(
                *sum_columns("revenue"), count("*").alias("line_count")
            ),
        )

    stream_df = deduplicate_complete_lines(
        feed.select("item_id", *REQUIRED_PRICE_AND_TIME_COLUMNS).dropna()
    ).select("sale_day", "revenue")
    return StreamJob(
        warehouse, DAILY_REVENUE.name, stream_df, apply_batch, DAILY_REVENUE.read
    )


def daily_distinct_job(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Maintain exact distinct order and customer counts per UTC sale date.

    Each batch's ids are merged into per-day bitmaps. Duplicates do not change the bitmaps, so the stream is stateless.
    """

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        DAILY_MEMBERS.update(txn, build_daily_members(lines))
        DAILY_DISTINCT.update(txn, get_daily_distinct_counts(txn, DAILY_MEMBERS, lines))

    stream_df = feed.dropna(subset="sold_at").select(
        to_utc_date("sold_at").alias("sale_day"), "order_id", "customer_id"
    )
    return StreamJob(
        warehouse, DAILY_DISTINCT.name, stream_df, apply_batch, DAILY_DISTINCT.read
    )


def customer_rfm_job(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Maintain each customer's last sale date, distinct order count and revenue.

    Already counted orders are tracked in a table instead of the state store, and each batch reads only the key ranges
    it touches. Recency changes daily for every customer, so it is computed at read time.
    """
    aggregations = [
        F.max("sale_day").alias("last_sale_day"),
        count("order_id").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    ]

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        with materialized(txn.spark, COUNTED_ORDERS.new_keys(txn, lines)) as new_orders:
            increments = lines.drop("order_id").unionByName(
                new_orders, allowMissingColumns=True
            )
            updates = [
                (COUNTED_ORDERS, new_orders),
                (CUSTOMER_TOTALS, increments.groupBy("customer_id").agg(*aggregations)),
            ]
            run_concurrently(
                txn.spark, [partial(table.update, txn, df) for table, df in updates]
            )

    def read_result(snapshot: Snapshot) -> DataFrame:
        rfm_df = add_recency(CUSTOMER_TOTALS.read(snapshot))
        return rfm_df.select(
            "customer_id", "last_sale_day", "recency", "frequency", "monetary"
        )

    complete_lines = feed.select(
        "item_id", "order_id", "customer_id", *REQUIRED_PRICE_AND_TIME_COLUMNS
    ).dropna()
    stream_df = deduplicate_complete_lines(complete_lines).select(
        "order_id", "customer_id", "sale_day", "revenue"
    )
    return StreamJob(
        warehouse, CUSTOMER_TOTALS.name, stream_df, apply_batch, read_result
    )


def _get_top_k_candidates(
    snapshot: Snapshot, batch_units: DataFrame, k: int
) -> DataFrame:
    """Return the product names that could be in the top ``k`` after a batch, with their total units.

    The previous leaderboard plus the names in ``batch_units`` suffice if at least ``k`` of them rank at or above the
    previous cutoff. All totals are scanned only if returns pushed leaders below the cutoff or there are too few
    candidates.
    """
    if LEADERBOARD in snapshot:
        leaderboard = snapshot.read(LEADERBOARD)
        unchanged = leaderboard.join(batch_units, "product_name", "left_anti").drop(
            "place"
        )
        candidates = unchanged.unionByName(
            PRODUCT_UNITS.read(snapshot, only=batch_units)
        )
        sort_key = struct("units", "product_name")
        if (
            candidates.filter(
                sort_key >= scalar_subquery(leaderboard, F.min(sort_key))
            ).count()
            >= k
        ):
            return candidates
    return PRODUCT_UNITS.read(snapshot)


def leaderboard_job(
    warehouse: Warehouse, feed: DataFrame, products: Lookup, k: int = 100
) -> StreamJob:
    """Maintain units sold per product name and overwrite the top-``k`` table on each batch."""

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        with materialized(txn.spark, units_by_name(lines, products)) as batch_units:
            PRODUCT_UNITS.update(txn, batch_units)
            txn.replace(
                LEADERBOARD,
                build_leaderboard(_get_top_k_candidates(txn, batch_units, k), k),
            )

    stream_df = deduplicate_complete_lines(
        feed.select("item_id", "product_id", "quantity").dropna()
    ).drop("item_id")
    return StreamJob(
        warehouse,
        LEADERBOARD,
        stream_df,
        apply_batch,
        lambda snapshot: snapshot.read(LEADERBOARD),
    )


def region_revenue_job(
    warehouse: Warehouse, feed: DataFrame, customers: Lookup
) -> StreamJob:
    """Maintain revenue per stored customer region. Blank regions are skipped."""

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        REGION_REVENUE.update(txn, revenue_by_stored_region(lines, customers))

    stream_df = deduplicate_complete_lines(
        feed.select("item_id", "customer_id", *REQUIRED_PRICE_COLUMNS).dropna()
    ).select("customer_id", "revenue")
    return StreamJob(
        warehouse, REGION_REVENUE.name, stream_df, apply_batch, REGION_REVENUE.read
    )

"""Queries that publish the metrics table or are served entirely from it.

Readers use the ``metrics`` table in the warehouse at ``data_dir`` and see only metrics that have not expired at
``read_at``. By default, ``read_at`` is the current time and ``today`` is its UTC date. If the table does not exist, they
first publish one as the nightly run for ``today`` would, and ``read_at`` defaults to that run's publish time.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import catalog, changes, metrics
from tillwise.operators.removals import drop_requested_rows
from tillwise.operators.sales import sales_fact
from tillwise.plans import maintenance, publishing
from tillwise.queries.inputs import (
    FEED_START,
    HISTORY_START,
    TODAY,
    create_temp_warehouse,
    nightly_run_time,
    open_sales,
    open_shop,
    open_table,
    open_tables,
)
from tillwise.schema import (
    DELETE_REQUESTS,
    LINE_FEED,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
)
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.counters import REQUIRED_PRICE_AND_TIME_COLUMNS
from tillwise.streaming.feeds import deduplicate_complete_lines


def _publish(
    warehouse: Warehouse, sales: DataFrame, published_at: datetime
) -> DataFrame:
    return publishing.publish_metrics(
        warehouse, sales, published_at.date(), published_at, for_stream=False
    )


def publish_metrics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Publish the daily counters, leaderboard and regional revenue with a 24-hour TTL, and return the table."""
    return _publish(
        create_temp_warehouse(spark),
        open_sales(spark, data_dir),
        nightly_run_time(today),
    )


def republish_metrics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Publish the nightly metrics, apply the delete requests, republish 12 hours later, and return the table."""
    shop = open_shop(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    _publish(warehouse, sales_fact(shop), nightly_run_time(today))
    shop_after_deletes = drop_requested_rows(
        shop, open_table(spark, data_dir, DELETE_REQUESTS)
    )
    return _publish(
        warehouse,
        sales_fact(shop_after_deletes),
        nightly_run_time(today) + timedelta(hours=12),
    )


class _MetricsReadContext(NamedTuple):
    table: DataFrame
    today: date
    read_at: datetime
    just_published: bool


def _build_read_context(
    spark: SparkSession, data_dir: str, today: date | None, read_at: datetime | None
) -> _MetricsReadContext:
    snapshot = Warehouse(spark, data_dir).snapshot()
    if publishing.METRICS in snapshot:
        read_at = (read_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
        return _MetricsReadContext(
            snapshot.read(publishing.METRICS),
            today or read_at.date(),
            read_at,
            just_published=False,
        )
    today = today or TODAY
    return _MetricsReadContext(
        publish_metrics(spark, data_dir, today),
        today,
        read_at or nightly_run_time(today),
        just_published=True,
    )


def live_panel(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    read_at: datetime | None = None,
) -> DataFrame:
    """Return today's revenue, orders, active customers and average order value, plus the all-time top product."""
    context = _build_read_context(spark, data_dir, today, read_at)
    return metrics.live_panel(context.table, context.today, context.read_at)


def revenue_by_stored_region(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    read_at: datetime | None = None,
) -> DataFrame:
    """Return all-time revenue for the five regions, as recorded in the metrics table."""
    context = _build_read_context(spark, data_dir, today, read_at)
    return metrics.get_published_region_revenue(context.table, context.read_at)


def published_leaderboard(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    today: date | None = None,
    read_at: datetime | None = None,
) -> DataFrame:
    """Return the top ``k`` product names by units sold, as recorded in the metrics table."""
    context = _build_read_context(spark, data_dir, today, read_at)
    return catalog.build_leaderboard(
        metrics.get_published_product_units(context.table, context.read_at), k
    )


def lookup_metrics(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    today: date | None = None,
    read_at: datetime | None = None,
) -> DataFrame:
    """Look up daily metrics, returning 0 for missing or expired values.

    If this call publishes the metrics and ``read_at`` is unset, read them twice: one second before expiry and at expiry.
    """
    context = _build_read_context(spark, data_dir, today, read_at)
    read_times = [context.read_at]
    if context.just_published and not read_at:
        expires_at = context.read_at + metrics.METRIC_TTL
        read_times = [expires_at - timedelta(seconds=1), expires_at]
    requests = metrics.build_daily_requests(
        spark, since, context.today + timedelta(days=1), read_times
    )
    return metrics.lookup_metrics(context.table, requests)


def reconcile_metrics(
    spark: SparkSession, data_dir: str, since: date = FEED_START
) -> DataFrame:
    """Return the daily counters that differ between the order line feed and the stored tables."""
    feed, order_items, orders = open_tables(
        spark, data_dir, LINE_FEED, ORDER_ITEMS, ORDERS
    )
    return metrics.reconcile_feed(
        deduplicate_complete_lines(feed, REQUIRED_PRICE_AND_TIME_COLUMNS),
        order_items,
        orders,
        since,
    )


def stale_metrics(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the published metrics made stale by later order updates, with the size of each discrepancy."""
    shop = open_shop(spark, data_dir)
    updates = open_table(spark, data_dir, ORDER_UPDATES)
    published_metrics = _publish(
        create_temp_warehouse(spark), sales_fact(shop), nightly_run_time(today)
    )
    updated_orders = changes.apply_changes(
        shop.orders, changes.compute_order_changes(shop.orders, updates)
    )
    return metrics.reconcile(
        published_metrics,
        metrics.compute_metrics(
            sales_fact(shop._replace(orders=updated_orders)), today
        ),
    )


def corrected_metrics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the published metrics after applying corrections for order updates and delete requests."""
    updates, requests = open_tables(spark, data_dir, ORDER_UPDATES, DELETE_REQUESTS)
    warehouse = create_temp_warehouse(spark, open_shop(spark, data_dir).by_name())
    publishing.publish_metrics(warehouse, None, today)
    maintenance.merge_order_updates(warehouse, updates)
    maintenance.cascade_delete(warehouse, requests)
    return warehouse.read(publishing.METRICS).drop("expires_at")

"""Dry runs of the load, maintenance and migration jobs. Each runs on a copy of the tables and returns the result."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators.frames import union_with_source
from tillwise.operators.removals import classify_row_outcomes
from tillwise.operators.validation import build_defaults_report
from tillwise.plans import history, links, loading, maintenance, publishing, sync
from tillwise.plans.tombstones import REFUSED_UPDATES, read_deleted_ids
from tillwise.queries.inputs import (
    TODAY,
    create_temp_warehouse,
    nightly_run_time,
    open_delivery,
    open_intake,
    open_shop,
    open_table,
    open_tables,
)
from tillwise.schema import (
    DELETE_REQUESTS,
    INTAKE_ORDER_ITEMS,
    INTAKE_PRODUCTS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
)
from tillwise.sources.files import export_shop, read_shop
from tillwise.sources.scratch import new_scratch_path


def full_refresh_load(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fully refresh the stored tables from the raw batch, and return each row's load outcome."""
    return loading.full_refresh(
        spark,
        data_dir,
        create_temp_warehouse(spark).root,
        today,
        nightly_run_time(today),
    )


def append_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw batch to the stored tables, and return each row's load outcome."""
    warehouse = create_temp_warehouse(spark, open_shop(spark, data_dir).by_name())
    return loading.append_delivery(warehouse, open_delivery(spark, data_dir))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming products and order lines with defaults applied, and report which values were defaulted."""
    tables = open_intake(spark, data_dir, INTAKE_PRODUCTS, INTAKE_ORDER_ITEMS)
    loading.migrate_defaults(create_temp_warehouse(spark), tables)
    return build_defaults_report(tables)


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change log into the stored orders, and return the result."""
    orders, updates = open_tables(spark, data_dir, ORDERS, ORDER_UPDATES)
    return maintenance.merge_order_updates(
        create_temp_warehouse(spark, {ORDERS: orders}), updates
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval (SCD Type 2)."""
    warehouse, (orders, updates) = create_temp_warehouse(spark), open_tables(
        spark, data_dir, ORDERS, ORDER_UPDATES
    )
    history.init_order_history(warehouse, orders)
    return history.merge_order_history(warehouse, updates)


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid incoming products, and return the updated catalog."""
    warehouse = create_temp_warehouse(
        spark, {PRODUCTS: open_table(spark, data_dir, PRODUCTS)}
    )
    return maintenance.upsert_catalog(
        warehouse, open_intake(spark, data_dir, INTAKE_PRODUCTS)[INTAKE_PRODUCTS]
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests, and return each deleted row with its deletion reason."""
    warehouse = create_temp_warehouse(spark, open_shop(spark, data_dir).by_name())
    return maintenance.cascade_delete(
        warehouse, open_table(spark, data_dir, DELETE_REQUESTS)
    )


def deletion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the orders, order lines and revenue that deleting each requested row would remove."""
    warehouse = create_temp_warehouse(spark, open_shop(spark, data_dir).by_name())
    links.publish_indexes(warehouse)
    return maintenance.preview_delete(
        warehouse, open_table(spark, data_dir, DELETE_REQUESTS)
    )


def lasting_deletes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run delete, merge and append, replay them a day later, and return the final outcome for each id."""
    shop = open_shop(spark, data_dir)
    delivery = open_delivery(spark, data_dir)
    updates, requests = open_tables(spark, data_dir, ORDER_UPDATES, DELETE_REQUESTS)
    warehouse = create_temp_warehouse(spark, shop.by_name())
    history.init_order_history(warehouse, shop.orders)
    for run_date in (today, today + timedelta(days=1)):
        maintenance.cascade_delete(warehouse, requests, run_date)
        maintenance.merge_order_updates(warehouse, updates, run_date)
        loading.append_delivery(warehouse, delivery, today=run_date)
    snapshot = warehouse.snapshot()
    return classify_row_outcomes(shop, snapshot.shop(), read_deleted_ids(snapshot))


def refused_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order updates that a merge quarantines for referencing an order or customer deleted on request."""
    updates, requests = open_tables(spark, data_dir, ORDER_UPDATES, DELETE_REQUESTS)
    warehouse = create_temp_warehouse(spark, open_shop(spark, data_dir).by_name())
    maintenance.cascade_delete(warehouse, requests)
    maintenance.merge_order_updates(warehouse, updates)
    return warehouse.read(REFUSED_UPDATES)


def sales_corrections(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Apply order updates one day at a time, and return each day's sales retractions and additions."""
    warehouse = create_temp_warehouse(spark, open_shop(spark, data_dir).by_name())
    return maintenance.correct_sales(
        warehouse,
        open_table(spark, data_dir, ORDER_UPDATES),
        today,
        nightly_run_time(today),
    )


def nightly_sync(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Merge, append and delete, keeping the fact table, mart and metrics in sync. Return control totals per stage."""
    warehouse = create_temp_warehouse(spark, open_shop(spark, data_dir).by_name())
    updates, requests = open_tables(spark, data_dir, ORDER_UPDATES, DELETE_REQUESTS)
    return sync.nightly_sync(
        warehouse, updates, open_delivery(spark, data_dir), requests, today
    )


def monthly_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart, refresh the months affected by order updates, and return it with those months flagged."""
    shop = open_shop(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    publishing.publish_mart(warehouse, shop)
    refreshed_months = publishing.refresh_mart(
        warehouse, shop, open_table(spark, data_dir, ORDER_UPDATES)
    )
    return warehouse.read(publishing.MART).withColumn(
        "refreshed", col("order_month").isin(refreshed_months)
    )

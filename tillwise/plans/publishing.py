"""Jobs that publish tables for downstream consumers: the metrics, sales fact table, BI mart and audit results.

Once the first three exist in a warehouse, ``tillwise.plans.propagation`` keeps them in sync with its base tables.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, array, col, explode, lit

from tillwise.functions.dates import month_start
from tillwise.operators.audit import build_audit_scorecard, find_violations
from tillwise.operators.changes import apply_changes, compute_order_changes
from tillwise.operators.corrections import MART_LINE_COUNT, aggregate_mart_totals
from tillwise.operators.id_sets import IdSet
from tillwise.operators.mart import as_mart_lines, build_mart_lines
from tillwise.operators.metrics import (
    ACTIVE_CUSTOMERS,
    PRODUCT_UNITS,
    compute_metric_totals,
    upsert_metrics,
    with_expiry,
)
from tillwise.operators.placement import KeyPartitioner
from tillwise.operators.sales import (
    COMPLETED,
    filter_sales,
    sales_fact,
    filter_shop_by_orders,
    filter_shop_by_dates,
)
from tillwise.operators.sketches import build_daily_sketches
from tillwise.plans.layout import build_slice_sql
from tillwise.schema import ORDER_ITEMS, SHOP_TABLES, Shop
from tillwise.sources.files import TableError
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse

METRICS = "metrics"
# Totals from the last batch run (the baseline for corrections and streams), and the sales they include.
METRIC_TOTALS = "metric_totals"
METRIC_SALES = "metric_sales"
SALES_FACT = "sales_fact"
MART = "monthly_sales_mart"
VIOLATIONS = "violations"
DAILY_SKETCHES = "daily_sketches"

_SALE_IDENTITY = ("item_id", "order_id", "customer_id", "order_date")


def is_current(snapshot: Snapshot, table: str) -> bool:
    """Return whether all base tables are unchanged since the version recorded for the derived ``table``."""
    build_version = snapshot.marks.get(table, 0)
    return build_version > 0 and all(
        name in snapshot and snapshot.written_in(name) <= build_version
        for name in SHOP_TABLES
    )


def list_current_tables(snapshot: Snapshot) -> list[str]:
    """List which of the fact table, mart and metric totals are up to date with the base tables."""
    return [
        table
        for table in (SALES_FACT, MART, METRIC_TOTALS)
        if is_current(snapshot, table)
    ]


def read_warehouse_sales(snapshot: Snapshot, day: date | None = None) -> DataFrame:
    """Read sales, optionally for one ``day``, from the fact table if it is current or else from the base tables."""
    if is_current(snapshot, SALES_FACT):
        return filter_sales(snapshot.read(SALES_FACT), day, day)
    return sales_fact(filter_shop_by_dates(snapshot.shop(), day, day))


def get_metrics_date(snapshot: Snapshot) -> date | None:
    """Return the as-of date of the metrics last published by a batch job, or None if there are none."""
    return (
        date.fromisoformat(snapshot.marks[METRICS])
        if METRICS in snapshot.marks
        else None
    )


def read_counted_sales(snapshot: Snapshot) -> DataFrame:
    """Return the item id, order id, customer id and order date of each sale included in ``METRIC_TOTALS``."""
    if METRIC_SALES in snapshot:
        return snapshot.read(METRIC_SALES)
    if is_current(snapshot, METRIC_TOTALS):
        return read_warehouse_sales(snapshot).select(*_SALE_IDENTITY)
    raise TableError(
        f"It is not known which sales the metrics at {snapshot.root} count. Publish them again."
    )


def get_counted_month_stamps(snapshot: Snapshot) -> dict[str, str] | None:
    """Return a version stamp per month of the fact table if it matches ``read_counted_sales``, otherwise None."""
    fact_matches = (
        METRIC_SALES not in snapshot
        and is_current(snapshot, METRIC_TOTALS)
        and is_current(snapshot, SALES_FACT)
    )
    return snapshot.partition_stamps(SALES_FACT) if fact_matches else None


def _add_metric_expiry(totals: DataFrame, published_at: datetime | None) -> DataFrame:
    return with_expiry(totals.drop("lines"), published_at or datetime.now(timezone.utc))


def publish_metrics(
    warehouse: Warehouse,
    sales: DataFrame | None,
    today: date,
    published_at: datetime | None = None,
    for_stream: bool = True,
) -> DataFrame:
    """Compute metrics from ``sales``, upsert them into the metrics table and return that table.

    The leaderboard is fully replaced, dropping products that no longer sell. Other keys remain until they expire.

    If ``sales`` is None, the warehouse's own sales are used and later changes update the metrics incrementally. For
    external sales, the ids are recorded so that a streaming job can continue updating the metrics. Set ``for_stream``
    to False to skip that write when no streaming job will follow.
    """
    with warehouse.transaction() as txn:
        txn.drop(METRIC_TOTALS, METRIC_SALES)
        txn.marks.pop(METRIC_TOTALS, None)
        if sales is None or (
            _has_shop_tables(txn) and sales.sameSemantics(sales_fact(txn.shop()))
        ):
            totals = _write_metric_totals(
                txn, compute_metric_totals(read_warehouse_sales(txn), today)
            )
        elif for_stream:
            counted_sales = sales.select(*_SALE_IDENTITY)
            txn.replace_all(
                {
                    METRIC_TOTALS: compute_metric_totals(sales, today),
                    METRIC_SALES: counted_sales,
                }
            )
            totals = txn.read(METRIC_TOTALS)
        else:
            totals = compute_metric_totals(sales, today)
        metrics = _add_metric_expiry(totals, published_at)
        if METRICS in txn:
            metrics = upsert_metrics(
                txn.read(METRICS), metrics, replace_whole=[PRODUCT_UNITS]
            )
        txn.marks[METRICS] = today.isoformat()
        return txn.replace(METRICS, metrics)


def _write_metric_totals(txn: Transaction, totals: DataFrame) -> DataFrame:
    txn.drop(METRIC_SALES)
    txn.marks[METRIC_TOTALS] = txn.version
    return txn.replace(METRIC_TOTALS, totals)


def replace_metrics(
    txn: Transaction,
    totals: DataFrame,
    today: date,
    published_at: datetime | None = None,
) -> None:
    """Overwrite the metrics table with ``totals``, which must be computed from the warehouse's own sales."""
    txn.replace(
        METRICS, _add_metric_expiry(_write_metric_totals(txn, totals), published_at)
    )
    txn.marks[METRICS] = today.isoformat()


def rebuild_metrics(
    txn: Transaction, today: date, published_at: datetime | None = None
) -> None:
    """Recompute and overwrite the metrics from a full scan of the warehouse's sales."""
    replace_metrics(
        txn,
        compute_metric_totals(read_warehouse_sales(txn), today),
        today,
        published_at,
    )


def recompute_active_customers(
    totals: DataFrame, snapshot: Snapshot, today: date
) -> DataFrame:
    """Return ``totals`` with the active customer count recomputed from the sales for ``today`` only."""
    is_target_metric = col("metric") == ACTIVE_CUSTOMERS
    return totals.filter(~is_target_metric).unionByName(
        compute_metric_totals(read_warehouse_sales(snapshot, today), today).filter(
            is_target_metric
        )
    )


def _build_fact_rows(shop: Shop, placement: KeyPartitioner | None = None) -> DataFrame:
    return sales_fact(shop, placement=placement).withColumn(
        "order_month", month_start("order_date")
    )


def _build_mart_rows(shop: Shop) -> DataFrame:
    return aggregate_mart_totals(
        build_mart_lines(shop).withColumn(MART_LINE_COUNT, lit(1))
    )


def _build_mart_rows_from_fact(fact: DataFrame, shop: Shop) -> DataFrame:
    """Build the same rows as ``_build_mart_rows``, reusing ``fact`` so that only non-completed orders are joined."""
    orders = shop.orders.filter(~col("status").eqNullSafe(COMPLETED))
    unsold_items = IdSet.packed(orders.select("id")).among(shop.order_items, "order_id")
    lines = as_mart_lines(fact).unionByName(
        build_mart_lines(shop._replace(orders=orders, order_items=unsold_items))
    )
    return aggregate_mart_totals(lines.withColumn(MART_LINE_COUNT, lit(1)))


_MONTHLY_TABLE_BUILDERS = {SALES_FACT: _build_fact_rows, MART: _build_mart_rows}


def rebuild_monthly_table(
    txn: Transaction, table: str, shop: Shop | None = None
) -> DataFrame:
    """Rebuild the fact table or mart from ``shop``, which defaults to the warehouse's base tables."""
    if shop is None and table == SALES_FACT:
        partitioner = KeyPartitioner.fitting(
            txn.read(ORDER_ITEMS), "order_id", build_slice_sql(txn, ORDER_ITEMS)
        )
        return write_monthly_table(
            txn,
            table,
            _build_fact_rows(txn.shop(), partitioner),
            clustered=partitioner is not None,
        )
    if shop is None and is_current(txn, SALES_FACT):
        return write_monthly_table(
            txn, table, _build_mart_rows_from_fact(txn.read(SALES_FACT), txn.shop())
        )
    if shop is None:
        return write_monthly_table(txn, table, _build_mart_rows(txn.shop()))
    txn.marks.pop(table, None)
    return txn.replace(
        table, _MONTHLY_TABLE_BUILDERS[table](shop), partition_by="order_month"
    )


def rebuild_stale_tables(txn: Transaction, tables: Collection[str]) -> None:
    """Rebuild any of ``tables`` that are stale. The fact table goes first because the mart is built from it."""
    for table in _MONTHLY_TABLE_BUILDERS:
        if table in tables and not is_current(txn, table):
            rebuild_monthly_table(txn, table)


def write_monthly_table(
    txn: Transaction, table: str, df: DataFrame, clustered: bool = False
) -> DataFrame:
    """Write ``df``, derived from the base tables, as the fact table or mart and mark it for incremental updates.

    Monthly fact partitions grow with sales volume, so they are further sliced by order id range.
    """
    txn.marks[table] = txn.version
    slice_by = build_slice_sql(txn, ORDER_ITEMS) if table == SALES_FACT else None
    return txn.replace(
        table, df, partition_by="order_month", slice_by=slice_by, clustered=clustered
    )


def publish_sales_fact(warehouse: Warehouse, shop: Shop | None = None) -> DataFrame:
    """Overwrite and return the fact table, partitioned by an added ``order_month`` for pruning in ``filter_sales``.

    By default it is built from the warehouse's base tables. Reports and the dashboard then read it instead of
    repeating the joins.
    """
    with warehouse.transaction() as txn:
        return rebuild_monthly_table(txn, SALES_FACT, _external_shop_or_none(txn, shop))


def publish_mart(warehouse: Warehouse, shop: Shop | None = None) -> DataFrame:
    """Overwrite and return the monthly sales mart, built from the warehouse's base tables by default."""
    with warehouse.transaction() as txn:
        return rebuild_monthly_table(txn, MART, _external_shop_or_none(txn, shop))


def _external_shop_or_none(snapshot: Snapshot, shop: Shop | None) -> Shop | None:
    """Return ``shop`` if it is external, else None. Tables built from external data can't be updated incrementally."""
    is_internal = (
        shop is not None
        and _has_shop_tables(snapshot)
        and all(map(DataFrame.sameSemantics, shop, snapshot.shop()))
    )
    return None if is_internal else shop


def _has_shop_tables(snapshot: Snapshot) -> bool:
    return all(table in snapshot for table in SHOP_TABLES)


def read_current_sales_fact(warehouse: Warehouse) -> DataFrame | None:
    """Return the fact table if it is up to date with the warehouse's base tables, otherwise None."""
    snapshot = warehouse.snapshot()
    return snapshot.read(SALES_FACT) if is_current(snapshot, SALES_FACT) else None


def build_derived(
    txn: Transaction,
    today: date,
    published_at: datetime | None = None,
    monthly: Collection[str] = tuple(_MONTHLY_TABLE_BUILDERS),
) -> None:
    """Build the ``monthly`` tables and the metrics for ``today`` if they are missing or stale."""
    rebuild_stale_tables(txn, monthly)
    if not is_current(txn, METRIC_TOTALS):
        rebuild_metrics(txn, today, published_at)
    elif get_metrics_date(txn) != today:
        replace_metrics(
            txn,
            recompute_active_customers(txn.read(METRIC_TOTALS), txn, today),
            today,
            published_at,
        )


def refresh_mart(warehouse: Warehouse, shop: Shop, updates: DataFrame) -> list[date]:
    """Apply an order change log to a mart whose base tables are stored outside the warehouse.

    Recomputes and returns the old and new months of the changed orders. The calendar bounds the size of that list.
    """
    changed = materialize(compute_order_changes(shop.orders, updates))
    days = changed.select(
        explode(array("previous_date", "order_date")).alias("day")
    ).dropna()
    months = sorted(
        month for (month,) in days.select(month_start("day")).distinct().collect()
    )
    if months:
        updated_shop = _filter_shop_by_months(
            shop._replace(orders=apply_changes(shop.orders, changed)), months
        )
        with warehouse.transaction() as txn:
            txn.marks.pop(MART, None)
            txn.replace_partitions(MART, _build_mart_rows(updated_shop), months)
    return months


def _filter_shop_by_months(shop: Shop, months: Collection[date]) -> Shop:
    # The range predicate is logically redundant, but lets the scan skip files from other months.
    in_range = (col("order_date") >= min(months)) & (
        col("order_date") < add_months(lit(max(months)), 1)
    )
    return filter_shop_by_orders(
        shop, in_range & month_start("order_date").isin(*months)
    )


def publish_audit(warehouse: Warehouse, shop: Shop) -> DataFrame:
    """Audit the base tables, overwrite the violations table and return the scorecard for all rules."""
    with warehouse.transaction() as txn:
        return build_audit_scorecard(
            shop, txn.replace(VIOLATIONS, find_violations(shop))
        )


def publish_daily_sketches(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Overwrite and return the daily buyer and order sketches."""
    with warehouse.transaction() as txn:
        return txn.replace(DAILY_SKETCHES, build_daily_sketches(sales))

"""Jobs that modify the base tables: order update merges, catalog upserts and cascading deletes.

Each job rewrites only the affected partitions and refreshes the derived tables in the same transaction.
``today`` is the as-of date of the refreshed metrics; see ``tillwise.plans.propagation.RefreshTiming``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.dates import to_utc_date
from tillwise.operators import changes, corrections, removals
from tillwise.operators.id_sets import IdSet
from tillwise.operators.intake import validate_by_id, get_quarantined_rows
from tillwise.operators.validation import cast_to_stored_schema, add_validation_errors
from tillwise.plans import history
from tillwise.plans.layout import around_orders, read_rows_by_keys
from tillwise.plans.links import (
    update_indexes,
    orders_involving,
    rows_with,
    rows_with_any,
)
from tillwise.plans.propagation import (
    CORRECTIONS,
    RefreshTiming,
    refresh_derived,
    stored_sides,
)
from tillwise.plans.publishing import SALES_FACT, build_derived
from tillwise.plans.tombstones import (
    add_tombstones,
    quarantine_tombstoned_updates,
    read_deleted_ids,
)
from tillwise.schema import (
    DELETE_REQUESTS,
    INTAKE_PRODUCTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
    SHOP_TABLES,
    Shop,
)
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse

APPLIED_REQUESTS = "applied_delete_requests"

# Results of the most recent run of each job.
ORDER_CHANGES = "order_changes"
CATALOG_CHANGES = "catalog_changes"
CATALOG_QUARANTINE = "catalog_quarantine"
REMOVALS = "removals"


def merge_order_updates(
    warehouse: Warehouse, updates: DataFrame, today: date | None = None
) -> DataFrame:
    """Merge an order change log into the orders table and return all orders with the ``action`` taken.

    Each order tracks its last applied update, so replaying any part of the log is idempotent. Updates that reference a
    deleted order or customer are quarantined, and the latest remaining update for each order is applied.
    """
    with warehouse.transaction() as txn:
        changed = txn.replace(
            ORDER_CHANGES,
            merge_updates_in_transaction(txn, updates, RefreshTiming(today)),
        )
    return changes.with_actions(txn.read(ORDERS), changed)


def merge_updates_in_transaction(
    change: Transaction,
    updates: DataFrame,
    timing: RefreshTiming = RefreshTiming(),
    lines: DataFrame | None = None,
) -> DataFrame:
    """Run ``merge_order_updates`` within an existing transaction and return the ``compute_order_changes`` result.

    ``lines`` optionally supplies all stored items of the updated orders, if the caller has already read them.
    """
    before = change.so_far()
    updates = quarantine_tombstoned_updates(change, updates)
    update_keys = updates.selectExpr("order_id AS id")
    range_counts = change.tally(ORDERS, update_keys)
    candidate_orders = change.read(ORDERS, range_counts)
    update_ids = IdSet.packed(update_keys, range_counts.total())
    compared = materialize(
        changes.compute_order_changes(
            candidate_orders, updates, update_ids, keep_old=True
        )
    )
    changed, (old, new) = compared.drop("old"), changes.split_old_and_new(compared)
    ids = IdSet.packed(changed.select("id"), range_counts.total())
    apply_updates = partial(
        changes.apply_changes, changed=change.cluster(ORDERS, changed), ids=ids
    )
    merge = partial(
        change.rewrite, ORDERS, changed, apply_updates, clustered=ids.is_broadcast
    )
    run_concurrently(
        change.spark, [merge, partial(history.record_updates, change, updates)]
    )
    update_indexes(
        change, before, {ORDERS: new.join(old, ["id", "customer_id"], "left_anti")}
    )
    refresh_derived(
        change,
        before,
        partial(_get_merge_before_after, before, compared, lines),
        timing,
    )
    return changed


def _get_merge_before_after(
    tables: Snapshot, compared: DataFrame, lines: DataFrame | None
) -> list[Shop]:
    """Return the affected rows before and after a merge. Only orders change, so the other tables are shared."""
    old, new = changes.split_old_and_new(
        compared.filter(col("action") != changes.UNCHANGED)
    )
    shop = around_orders(tables, _get_changed_ids(compared), old.union(new), lines)
    return [shop._replace(orders=old), shop._replace(orders=new)]


def _get_changed_ids(changed: DataFrame) -> DataFrame:
    return changed.filter(col("action") != changes.UNCHANGED).select("id")


def correct_sales(
    warehouse: Warehouse,
    updates: DataFrame,
    today: date,
    published_at: datetime | None = None,
) -> DataFrame:
    """Merge order updates in daily batches, by UTC date of ``changed_at``, and return the sales correction log.

    The first run builds the sales fact table and metrics and creates the log. Every later base table change appends to
    it. A deleted or updated sale is logged with sign -1 and its old values, and an inserted or updated sale with sign 1
    and its new values. Amounts are signed accordingly.

    Each day's orders, fact rows, metrics and log entries are committed atomically. Already applied updates are
    ignored, so replaying a day writes nothing and an interrupted run can be resumed by rerunning it.
    """
    with warehouse.transaction() as txn:
        build_derived(txn, today, published_at, monthly=[SALES_FACT])
        log_schema = corrections.build_correction_log(
            corrections.diff_lines(txn.shop(), txn.shop()), today
        ).schema
        txn.create(CORRECTIONS, log_schema, partition_by="change_day")
    daily_updates = materialize(
        updates.withColumn("change_day", to_utc_date("changed_at")),
        partition_by=["change_day"],
    )
    initial_snapshot = warehouse.snapshot()
    daily_lines = _lines_by_day(initial_snapshot, daily_updates)
    for (day,) in sorted(daily_updates.select("change_day").distinct().collect()):
        batch, lines = (
            df.filter(col("change_day") == day).drop("change_day")
            for df in (daily_updates, daily_lines)
        )
        with warehouse.transaction() as txn:
            # A concurrent job may have written order items between daily batches.
            lines_valid = txn.stamp(ORDER_ITEMS) == initial_snapshot.stamp(ORDER_ITEMS)
            merge_updates_in_transaction(
                txn,
                batch,
                RefreshTiming(today, published_at, day),
                lines if lines_valid else None,
            )
    return warehouse.read(CORRECTIONS)


def _lines_by_day(tables: Snapshot, dated: DataFrame) -> DataFrame:
    """Return the items of the orders updated on each ``change_day``. Merges never modify items, so one scan is enough."""
    lines = read_rows_by_keys(tables, ORDER_ITEMS, dated.select("order_id"))
    order_days = dated.select("order_id", "change_day").distinct()
    return materialize(lines.join(order_days, "order_id"), partition_by=["change_day"])


def upsert_catalog(
    warehouse: Warehouse, raw_products: DataFrame, today: date | None = None
) -> DataFrame:
    """Upsert raw products and return the catalog with actions. Invalid and tombstoned rows are quarantined."""
    with warehouse.transaction() as txn:
        before = txn.so_far()
        validated = materialize(
            validate_by_id(
                add_validation_errors(raw_products, INTAKE_PRODUCTS),
                read_deleted_ids(txn).products,
            )
        )
        accepted = cast_to_stored_schema(
            validated.filter("rejection IS NULL"), PRODUCTS
        )
        txn.replace_all(
            {
                CATALOG_CHANGES: changes.compute_product_changes(
                    txn.read_around(PRODUCTS, accepted), accepted
                ),
                CATALOG_QUARANTINE: get_quarantined_rows(validated, INTAKE_PRODUCTS),
            }
        )
        changed = txn.read(CATALOG_CHANGES)
        upserts = changed.filter(col("action") != changes.UNCHANGED)
        txn.rewrite(PRODUCTS, upserts, partial(changes.apply_changes, changed=upserts))
        read_lines = partial(
            rows_with, txn, ORDER_ITEMS, "product_id", upserts.select("id")
        )
        refresh_derived(
            txn,
            before,
            lambda: stored_sides(before, txn, read_lines().select("order_id")),
            RefreshTiming(today),
        )
    return changes.with_actions(txn.read(PRODUCTS), changed)


def cascade_delete(
    warehouse: Warehouse, requests: DataFrame, today: date | None = None
) -> DataFrame:
    """Delete the requested rows and their dependents from the four base tables, and return the deletions.

    Deletes are permanent. Each deleted row gets a tombstone that prevents later merges, deliveries and bootstrap loads
    from restoring it or reusing its id. Each request is recorded and applied only once, so resubmitting it does not
    delete rows that have arrived since. Deleted orders are also purged from the order history.

    Files from earlier versions still contain the deleted rows until ``Warehouse.unused_folders`` are expired.
    """
    with warehouse.transaction() as txn:
        delete_in_transaction(txn, requests, RefreshTiming(today))
    return txn.read(REMOVALS)


def delete_in_transaction(
    change: Transaction, requests: DataFrame, timing: RefreshTiming = RefreshTiming()
) -> None:
    """Run ``cascade_delete`` within an existing transaction."""
    before = change.so_far()
    change.create(APPLIED_REQUESTS, SCHEMAS[DELETE_REQUESTS])
    requests = materialize(
        removals.get_pending_requests(requests, change.read(APPLIED_REQUESTS))
    )
    removed = removals.find_removals(
        partial(rows_with, before), partial(rows_with_any, before), requests
    )
    steps = [
        partial(_delete_rows, change, table, rows)
        for table, rows in removed.by_name().items()
    ]
    steps += [
        partial(history.forget_orders, change, removed.orders),
        partial(add_tombstones, change, removals.build_tombstones(removed)),
        partial(change.append, APPLIED_REQUESTS, requests),
        partial(change.replace, REMOVALS, removals.build_tombstones(removed)),
    ]
    deleted_ids = dict(zip(SHOP_TABLES, run_concurrently(change.spark, steps)))
    update_indexes(change, before, added={})
    refresh_derived(
        change,
        before,
        partial(_get_delete_before_after, before, removed.order_items, deleted_ids),
        timing,
    )


def _delete_rows(change: Transaction, table: str, rows: DataFrame) -> IdSet:
    """Delete ``rows`` from a base table and return their ids."""
    range_counts = change.tally(table, rows)
    ids = IdSet.packed(rows.select("id"), range_counts.total())
    if range_counts:
        remaining_rows = removals.without(
            change.read(table, range_counts, bookkeeping=True), "id", ids
        )
        change.replace_partitions(
            table, remaining_rows, range_counts, clustered=ids.is_broadcast
        )
    return ids


def _get_delete_before_after(
    tables: Snapshot, removed_lines: DataFrame, ids: Mapping[str, IdSet]
) -> list[Shop]:
    """Return the affected rows before and after a delete. Deletes cascade to items, so filtering them avoids a scan."""
    shop = around_orders(
        tables, materialize(removed_lines.select("order_id").distinct())
    )
    remaining_lines = shop.order_items
    for table, column in {
        ORDER_ITEMS: "id",
        ORDERS: "order_id",
        PRODUCTS: "product_id",
    }.items():
        remaining_lines = removals.without(remaining_lines, column, ids[table])
    return [shop, shop._replace(order_items=remaining_lines)]


def preview_delete(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Dry-run ``cascade_delete`` and return its impact, as computed by ``removals.compute_removal_impact``.

    Deletes are irreversible, so use this to catch mistakes such as a request that targets a best seller. Already
    applied requests and ids that match no stored row produce no output.
    """
    snapshot = warehouse.snapshot()
    if APPLIED_REQUESTS in snapshot:
        requests = materialize(
            removals.get_pending_requests(requests, snapshot.read(APPLIED_REQUESTS))
        )
    requested_rows = removals.find_requested_rows(
        partial(rows_with, snapshot), requests
    )
    affected_ids = materialize(
        orders_involving(snapshot, *requested_rows.values()).distinct()
    )
    return removals.compute_removal_impact(
        requested_rows, around_orders(snapshot, affected_ids)
    )

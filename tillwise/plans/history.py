"""The persisted order history. Once initialized, it is kept up to date by merges, deliveries and deletions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillwise.operators import history
from tillwise.operators.removals import without
from tillwise.operators.skew import distinct_keys
from tillwise.plans.layout import IdRanges
from tillwise.plans.tombstones import quarantine_tombstoned_updates, read_deleted_ids
from tillwise.schema import ORDER_UPDATES, SCHEMAS
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Transaction, Warehouse

ORDER_HISTORY = "order_history"
SEEN_UPDATES = "order_history_updates"


def init_order_history(warehouse: Warehouse, orders: DataFrame) -> None:
    """Write the initial version of every non-deleted order, unless the history table already exists."""
    with warehouse.transaction() as change:
        if ORDER_HISTORY not in change:
            partition_sql = IdRanges.fitting(orders, "id").of("order_id")
            remaining_orders = without(orders, "id", read_deleted_ids(change).orders)
            change.replace(
                ORDER_HISTORY,
                history.build_initial_history(remaining_orders),
                partition_sql,
            )
            change.create(SEEN_UPDATES, SCHEMAS[ORDER_UPDATES], partition_sql)


def merge_order_history(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge an order change log into the history only, and return the updated history.

    Updates may be split across batches, out of order or duplicated. Those that reference a deleted order or customer
    are quarantined.
    """
    with warehouse.transaction() as change:
        record_updates(change, quarantine_tombstoned_updates(change, updates))
    return change.read(ORDER_HISTORY)


def record_updates(change: Transaction, updates: DataFrame) -> None:
    """Add the versions produced by ``updates`` to the history table, if it exists.

    A late-arriving update can turn a previous no-op update into a new version, so all updates are retained and
    replayed for the affected orders.
    """
    if ORDER_HISTORY in change:
        seen_updates = change.read_around(SEEN_UPDATES, updates)
        new_updates = materialize(
            updates.distinct().join(seen_updates, "update_id", "left_anti")
        )
        change.append(SEEN_UPDATES, new_updates)
        _rebuild_order_versions(change, new_updates)


def record_new_orders(change: Transaction, orders: DataFrame) -> None:
    """Add the initial version of new orders to the history, if it exists, and replay updates that arrived earlier."""
    if ORDER_HISTORY in change:
        initial_versions = history.build_initial_history(orders)
        change.append(ORDER_HISTORY, initial_versions)
        _rebuild_order_versions(
            change,
            materialize(
                change.read_around(SEEN_UPDATES, initial_versions).join(
                    initial_versions, "order_id", "left_semi"
                )
            ),
        )


def forget_orders(change: Transaction, removed: DataFrame) -> None:
    """Delete all versions and updates for the ``removed`` order ids from the history, if it exists."""
    if ORDER_HISTORY in change:
        exclude_deleted = partial(without, column="order_id", removed=removed)
        for table in (ORDER_HISTORY, SEEN_UPDATES):
            change.rewrite(table, removed.selectExpr("id AS order_id"), exclude_deleted)


def _rebuild_order_versions(change: Transaction, updates: DataFrame) -> None:
    """Recompute the versions of the orders referenced by ``updates``."""
    if updates.isEmpty():
        return
    affected_ids = distinct_keys(updates.select("order_id"))
    seen_updates = change.read_around(SEEN_UPDATES, updates)

    def replay_affected_orders(history_df: DataFrame) -> DataFrame:
        affected_dfs = (
            df.join(affected_ids, "order_id", "left_semi")
            for df in (history_df, seen_updates)
        )
        return history_df.join(affected_ids, "order_id", "left_anti").unionByName(
            history.replay_updates(*affected_dfs)
        )

    change.rewrite(ORDER_HISTORY, updates, replay_affected_orders)

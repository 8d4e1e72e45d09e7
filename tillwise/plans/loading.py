"""Jobs that load the base tables: bootstrap, full refresh, incremental append and compaction."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.operators.intake import ValidatedBatch, admit, fingerprint
from tillwise.operators.removals import without
from tillwise.operators.validation import apply_defaults
from tillwise.plans import history, layout, links
from tillwise.plans.propagation import RefreshTiming, refresh_derived, stored_sides
from tillwise.plans.publishing import (
    SALES_FACT,
    list_current_tables,
    is_current,
    rebuild_metrics,
    write_monthly_table,
)
from tillwise.plans.tombstones import read_deleted_ids, compact_tombstones
from tillwise.schema import CUSTOMERS, ORDERS, SCHEMAS, SHOP_TABLES, Delivery, Shop
from tillwise.session import run_concurrently
from tillwise.sources.files import empty_table, read_delivery
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

LOAD_LOG = "load_log"
QUARANTINE = "quarantine"


def _build_audit_tables(
    batch: ValidatedBatch, accepted_outcome: str, delivery_id: str
) -> dict[str, DataFrame]:
    audit_tables = {
        LOAD_LOG: batch.outcomes(accepted_outcome),
        QUARANTINE: batch.quarantine(),
    }
    return {
        table: df.withColumn("delivery_id", lit(delivery_id))
        for table, df in audit_tables.items()
    }


def _read_load_outcomes(snapshot: Snapshot, delivery_id: str) -> DataFrame:
    return (
        snapshot.read(LOAD_LOG)
        .filter(col("delivery_id") == delivery_id)
        .drop("delivery_id")
    )


def bootstrap_if_empty(warehouse: Warehouse, seed: Shop) -> bool:
    """Create the base tables and load ``seed`` if there are no customers yet. Return whether it was loaded.

    All four tables are committed atomically, so a partial load is never treated as complete. Tombstoned rows are
    excluded.
    """
    with warehouse.transaction() as txn:
        layout.create_shop_tables(txn)
        before = txn.so_far()
        is_empty = txn.read(CUSTOMERS).isEmpty()
        if is_empty:
            filtered_seed = Shop(
                *(
                    without(df, "id", deleted)
                    for df, deleted in zip(seed, read_deleted_ids(txn))
                )
            )
            layout.overwrite_tables(txn, filtered_seed.by_name())
            affected_ids = before.read(ORDERS)[["id"]].union(txn.read(ORDERS)[["id"]])
            refresh_derived(
                txn, before, partial(stored_sides, before, txn, affected_ids)
            )
    log.info(
        "%s the start-up load of %s.",
        "Finished" if is_empty else "Skipped",
        warehouse.root,
    )
    return is_empty


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    today: date,
    published_at: datetime | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the warehouse at ``target`` with the raw delivery in the ``source`` directory.

    The four base tables, their metrics, the quarantine and the load log atomically replace all existing tables. Ids
    restart from 1, so the deletion history is dropped too. Returns the outcome of every input row.
    """
    delivery = read_delivery(spark, source, file_format)
    empty_shop = Shop(*(empty_table(spark, SCHEMAS[table]) for table in SHOP_TABLES))
    with Warehouse(spark, target).transaction() as txn:
        txn.clear()
        batch, delivery_id = run_concurrently(
            spark,
            [
                partial(admit, delivery, empty_shop, empty_shop),
                partial(fingerprint, delivery.by_name()),
            ],
        )
        audit_tables = _build_audit_tables(batch, "loaded", delivery_id)
        layout.overwrite_tables(txn, {**batch.accepted().by_name(), **audit_tables})
        rebuild_metrics(txn, today, published_at)
    return _read_load_outcomes(txn, delivery_id)


def append_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    delivery_id: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Append a raw delivery to the base tables atomically and idempotently, and return each row's outcome.

    Existing files are not rewritten. Parent rows are written before child rows and committed together, so readers
    never see an order without its items. A delivery already in the load log, identified by ``delivery_id`` or else by
    its content fingerprint, is skipped and its previous outcomes are returned.
    """
    delivery_id = delivery_id or fingerprint(delivery.by_name())
    with warehouse.transaction() as txn:
        append_delivery_in_transaction(txn, delivery, delivery_id, RefreshTiming(today))
    return _read_load_outcomes(txn, delivery_id)


def append_delivery_in_transaction(
    txn: Transaction,
    delivery: Delivery,
    delivery_id: str,
    timing: RefreshTiming = RefreshTiming(),
) -> None:
    """Run ``append_delivery`` within an existing transaction."""
    if LOAD_LOG in txn and not _read_load_outcomes(txn, delivery_id).isEmpty():
        log.info("Delivery %s is already in %s.", delivery_id, txn.root)
        return
    layout.create_shop_tables(txn)
    before = txn.so_far()
    batch = admit(delivery, txn.shop(), read_deleted_ids(txn))
    accepted = batch.accepted()
    steps = [
        partial(layout.append_shop, txn, accepted),
        partial(txn.append_all, _build_audit_tables(batch, "appended", delivery_id)),
        partial(history.record_new_orders, txn, accepted.orders),
    ]
    run_concurrently(txn.spark, steps)
    links.update_indexes(txn, before, accepted.by_name())
    get_affected_ids = partial(
        links.orders_involving,
        before,
        accepted.customers,
        accepted.products,
        accepted.orders,
    )
    refresh_derived(
        txn, before, lambda: stored_sides(before, txn, get_affected_ids()), timing
    )


def compact_warehouse(warehouse: Warehouse) -> None:
    """Compact the base tables, indexes, fact table and tombstones to one directory per range. Data is unchanged."""
    with warehouse.transaction() as txn:
        txn.marks.update(dict.fromkeys(list_current_tables(txn), txn.version))
        layout.overwrite_tables(txn, txn.shop().by_name())
        links.rebuild_indexes(txn, links.get_indexed_tables(txn))
        if is_current(txn, SALES_FACT):
            write_monthly_table(txn, SALES_FACT, txn.read(SALES_FACT))
        compact_tombstones(txn)


def migrate_defaults(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given base or intake tables, keyed by name, with default values applied."""
    with warehouse.transaction() as txn:
        layout.overwrite_tables(
            txn, {table: apply_defaults(df, table) for table, df in tables.items()}
        )

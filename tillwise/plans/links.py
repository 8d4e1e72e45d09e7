"""Secondary indexes for looking up orders by customer and order items by product without a full table scan.

Both tables are range-partitioned by order id. An *index table* maps each customer or product to the partitions that
contain its rows. A best seller therefore has one entry per partition rather than per order item, and a lookup reads
only the matching partitions.

Indexes are optional because building them requires a full scan. Once published, merges and deliveries append to them.
An entry whose rows were deleted only causes an extra read, so entries are not removed until ``compact_warehouse``. A
stale index is never used: lookups fall back to a full scan, and the next write rebuilds it.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillwise.operators.frames import union_with_source
from tillwise.operators.id_sets import IdSet
from tillwise.plans.layout import RANGE_KEYS, IdRanges
from tillwise.schema import ORDER_ITEMS, ORDERS
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse

INDEX_TABLES = {ORDERS: "customer_links", ORDER_ITEMS: "product_links"}
FOREIGN_KEY_COLUMNS = {ORDERS: "customer_id", ORDER_ITEMS: "product_id"}


def publish_indexes(warehouse: Warehouse) -> DataFrame:
    """Build both index tables and return their rows as ``(table_name, id, order_range)``."""
    with warehouse.transaction() as txn:
        rebuild_indexes(txn, INDEX_TABLES)
    return union_with_source(
        {index_table: txn.read(index_table) for index_table in INDEX_TABLES.values()}
    )


def get_indexed_tables(tables: Snapshot) -> list[str]:
    return [
        table for table, index_table in INDEX_TABLES.items() if index_table in tables
    ]


def rebuild_indexes(txn: Transaction, tables: Iterable[str]) -> None:
    """Rebuild the indexes of the given base ``tables``."""

    def rebuild_index(table: str) -> None:
        with materialized(
            txn.spark, _build_index_entries(txn, table, txn.read(table))
        ) as entries:
            txn.replace(
                INDEX_TABLES[table],
                entries,
                IdRanges.fitting(entries.select("id").distinct(), "id").of("id"),
            )
        txn.marks[INDEX_TABLES[table]] = txn.stamp(table)

    run_concurrently(txn.spark, [partial(rebuild_index, table) for table in tables])


def update_indexes(
    txn: Transaction, before: Snapshot, added: Mapping[str, DataFrame]
) -> None:
    """Update any existing indexes for base tables that have changed since ``before``.

    ``added`` maps each table to its rows that are new or reference a different customer or product.
    """
    for table in get_indexed_tables(txn):
        if not _is_index_current(before, table) or txn.partition_sql(
            table
        ) != before.partition_sql(table):
            rebuild_indexes(txn, [table])
        elif not _is_index_current(txn, table):
            if table in added:
                txn.append(
                    INDEX_TABLES[table], _build_index_entries(txn, table, added[table])
                )
            txn.marks[INDEX_TABLES[table]] = txn.stamp(table)


def rows_with(tables: Snapshot, table: str, column: str, keys: DataFrame) -> DataFrame:
    """Return the base table rows whose ``column`` is in ``keys``, a single-column DataFrame of distinct values.

    Lookups on the range key or an indexed column use partition pruning, with the partition list bounded by
    ``MAX_RANGES``. Any other column requires a full scan unless ``keys`` is empty.
    """
    ranges, ids = _find_candidate_ranges(tables, table, column, keys)
    return ids.among(tables.read(table, ranges), column)


def rows_with_any(
    tables: Snapshot, table: str, keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows matching any of the per-column ``keys`` in one scan, with a ``by_<column>`` match flag for each."""
    lookups = {
        column: _find_candidate_ranges(tables, table, column, keys_df)
        for column, keys_df in keys.items()
    }
    df = tables.read(
        table, {range_id for ranges, _ in lookups.values() for range_id in ranges}
    )
    for column, (_, ids) in lookups.items():
        df = ids.with_flag(df, column, f"by_{column}")
    return df.filter(" OR ".join(f"by_{column}" for column in keys))


def _find_candidate_ranges(
    tables: Snapshot, table: str, column: str, keys: DataFrame
) -> tuple[Collection[str], IdSet]:
    """Return the partitions of ``table`` that may contain ``keys`` in ``column``, and the keys as an ``IdSet``."""
    keys = keys.toDF(column)
    if column == RANGE_KEYS[table]:
        ranges = tables.tally(table, keys)
        return ranges, IdSet.packed(keys, ranges.total())
    key_count = keys.count()
    if column == FOREIGN_KEY_COLUMNS.get(table) and _is_index_current(tables, table):
        entries = tables.read_around(INDEX_TABLES[table], keys.toDF("id")).join(
            keys.toDF("id"), "id", "left_semi"
        )
        ranges = [
            range_id
            for (range_id,) in entries.select("order_range").distinct().collect()
        ]
    else:
        ranges = tables.partitions(table) if key_count else ()
    return ranges, IdSet.packed(keys, key_count)


def orders_involving(
    tables: Snapshot, customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the ids of ``orders`` and of stored orders for ``customers`` or ``products``, without deduplicating."""
    customer_order_ids = rows_with(
        tables, ORDERS, "customer_id", customers.select("id")
    ).select("id")
    product_order_ids = rows_with(
        tables, ORDER_ITEMS, "product_id", products.select("id")
    ).select("order_id")
    return orders.select("id").union(customer_order_ids).union(product_order_ids)


def _build_index_entries(tables: Snapshot, table: str, df: DataFrame) -> DataFrame:
    entries = df.selectExpr(FOREIGN_KEY_COLUMNS[table], tables.partition_sql(table))
    return entries.toDF("id", "order_range").distinct()


def _is_index_current(tables: Snapshot, table: str) -> bool:
    return INDEX_TABLES[table] in tables and tables.marks[
        INDEX_TABLES[table]
    ] == tables.stamp(table)

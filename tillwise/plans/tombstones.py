"""Tombstones for deleted rows, used to prevent later jobs from reinserting them.

Tombstones never expire, so they are sliced by the id ranges of their source table. A batch of updates or streamed
order lines then reads only the slices covering the ids it references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tillwise.operators.frames import union_with_source
from tillwise.operators.removals import TARGET_ID_COLUMNS, with_rejection_reason
from tillwise.plans.layout import build_slice_sql
from tillwise.schema import SCHEMAS, SHOP_TABLES, Shop
from tillwise.sources.files import empty_table
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Snapshot, Transaction

TOMBSTONES = "tombstones"
REFUSED_UPDATES = "refused_updates"


def add_tombstones(change: Transaction, tombstones: DataFrame) -> None:
    """Append tombstones. Order line tombstones share one slice because they are never looked up by id."""
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {build_slice_sql(change, table)}"
        for table in TARGET_ID_COLUMNS
    )
    change.create(
        TOMBSTONES,
        tombstones.schema,
        "table_name",
        slice_by=f"CASE table_name {when_clauses} ELSE 0 END",
    )
    change.append(TOMBSTONES, tombstones)


def compact_tombstones(change: Transaction) -> None:
    """Rewrite the tombstones table, if it exists, using the current id ranges."""
    if TOMBSTONES in change:
        tombstones = change.read(TOMBSTONES)
        change.drop(TOMBSTONES)
        add_tombstones(change, tombstones)


def read_deleted_ids(snapshot: Snapshot) -> Shop:
    """Return the ids of all rows ever deleted from each stored table, one row per ``id``."""
    if TOMBSTONES not in snapshot:
        return Shop(
            *(
                empty_table(snapshot.spark, SCHEMAS[table]).select("id")
                for table in SHOP_TABLES
            )
        )
    return Shop(
        *(snapshot.read(TOMBSTONES, [table]).select("id") for table in SHOP_TABLES)
    )


def read_deleted_ids_for_rows(snapshot: Snapshot, df: DataFrame) -> Shop:
    """Like ``read_deleted_ids``, but read only the slices covering the customer, product and order ids in ``df``."""
    ids_by_table = {
        table: df.select(col(key).alias("id"))
        for table, key in TARGET_ID_COLUMNS.items()
        if key in df.columns
    }
    tombstones = snapshot.read_around(
        TOMBSTONES, union_with_source(ids_by_table).dropna()
    )
    return Shop(
        *(
            tombstones.filter(col("table_name") == table).select("id")
            for table in SHOP_TABLES
        )
    )


def quarantine_tombstoned_updates(change: Transaction, updates: DataFrame) -> DataFrame:
    """Quarantine updates that reference a deleted order or customer, skipping duplicates, and return the rest."""
    if TOMBSTONES not in change:
        return updates
    checked_updates = materialize(
        with_rejection_reason(updates, read_deleted_ids_for_rows(change, updates))
    )
    change.create(REFUSED_UPDATES, checked_updates.schema, partition_by="reason")
    rejected_updates = checked_updates.filter(isnotnull("reason")).distinct()
    change.append(
        REFUSED_UPDATES,
        rejected_updates.join(change.read(REFUSED_UPDATES), "update_id", "left_anti"),
    )
    return checked_updates.filter(isnull("reason")).drop("reason")

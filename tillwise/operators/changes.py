"""Merge order updates and catalog upserts into the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tillwise.operators.frames import latest_per_key
from tillwise.operators.id_sets import IdSet
from tillwise.schema import DEFAULTS, ORDERS, PRODUCTS, SCHEMAS

# Merge actions recorded for each row.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def _join_stored_rows(
    incoming: DataFrame, stored: DataFrame, ids: IdSet | None = None
) -> DataFrame:
    """Left join the stored rows on ``id`` as the struct ``old``, which is null for new ids.

    ``stored`` is filtered to ``ids`` first, so a small change set does not shuffle the whole table.
    """
    affected_df = (ids or IdSet(incoming.select("id"))).among(stored, "id")
    return incoming.join(
        affected_df.select("id", struct("*").alias("old")), "id", "left"
    )


def _classify_change(table: str) -> Column:
    """Derive the merge ``action`` by comparing the row's ``table`` columns with ``old``."""
    columns = SCHEMAS[table].names
    is_unchanged = struct(*columns).eqNullSafe(
        struct(*(f"old.{column}" for column in columns))
    )
    return (
        when(isnull("old"), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
        .alias("action")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each order, regardless of arrival order."""
    return latest_per_key(updates, ["order_id"], "update_id")


def compute_order_changes(
    orders: DataFrame,
    updates: DataFrame,
    ids: IdSet | None = None,
    keep_old: bool = False,
) -> DataFrame:
    """Return the new row for each updated order, with ``last_update_id``, ``action`` and ``previous_date``.

    If ``orders`` has a ``last_update_id`` from a previous merge, updates at or below it are skipped as stale.
    ``ids`` is the set of order ids in ``updates``. ``keep_old`` adds the replaced row as ``old``, which
    ``split_old_and_new`` requires.
    """
    incoming = get_latest_updates(updates).withColumnsRenamed(
        {"order_id": "id", "update_id": "last_update_id"}
    )
    joined_df = _join_stored_rows(incoming, orders, ids)
    if "last_update_id" in orders.columns:
        joined_df = joined_df.filter(
            "old.last_update_id IS NULL OR old.last_update_id < last_update_id"
        )
    previous_cols = [
        col("old.order_date").alias("previous_date"),
        *(["old"] if keep_old else []),
    ]
    return joined_df.select(
        *SCHEMAS[ORDERS].names,
        "last_update_id",
        _classify_change(ORDERS),
        *previous_cols,
    )


def split_old_and_new(changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``compute_order_changes`` into the before and after images of the orders."""
    columns = SCHEMAS[ORDERS].names
    return changed.filter(isnotnull("old")).select("old.*").select(
        columns
    ), changed.select(columns)


def compute_product_changes(products: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new row and merge ``action`` for each product in ``incoming``, which must be unique by id.

    A null lifecycle falls back to the stored value, or to the default for new products.
    """
    lifecycle = coalesce("lifecycle", "old.lifecycle", lit(DEFAULTS["lifecycle"]))
    joined_df = _join_stored_rows(incoming, products).withColumn("lifecycle", lifecycle)
    return joined_df.select(*SCHEMAS[PRODUCTS].names, _classify_change(PRODUCTS))


def apply_changes(
    stored: DataFrame, changed: DataFrame, ids: IdSet | None = None
) -> DataFrame:
    """Upsert ``changed`` into ``stored``, replacing the rows whose id is in ``ids``.

    ``changed`` is the output of ``compute_order_changes`` or ``compute_product_changes``.
    """
    unaffected_df = (ids or IdSet(changed.select("id"))).not_among(stored, "id")
    return unaffected_df.unionByName(
        changed.drop("action", "previous_date"), allowMissingColumns=True
    )


def with_actions(merged: DataFrame, changed: DataFrame) -> DataFrame:
    """Add the ``action`` that ``apply_changes`` took on each row of ``merged``."""
    return merged.join(changed.select("id", "action"), "id", "left").fillna(
        {"action": UNCHANGED}
    )

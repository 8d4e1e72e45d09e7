"""SCD Type 2 order history: every version of each order with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnull, struct

from tillwise.operators.ranking import with_row_numbers
from tillwise.operators.skew import add_group_totals

TRACKED_COLUMNS = ("customer_id", "order_date", "delivery_date", "status", "channel")


def build_initial_history(orders: DataFrame) -> DataFrame:
    """Build the history of stored orders with no updates: one version each, with an unbounded validity interval."""
    validity_exprs = (
        "timestamp(NULL) AS valid_from",
        "timestamp(NULL) AS valid_to",
        "true AS is_current",
    )
    return orders.selectExpr(
        "id AS order_id",
        "1 AS version",
        "bigint(NULL) AS update_id",
        *TRACKED_COLUMNS,
        *validity_exprs,
    )


def replay_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Rebuild ``history`` from its initial versions and the complete, deduplicated ``updates`` for those orders.

    Versions are ordered by ``update_id``, and no-op updates are dropped. Adjacent versions are matched by a self-join
    on a global row number, because a window would put all rows of a heavily updated order into a single task.
    """
    columns = ("order_id", "update_id", *TRACKED_COLUMNS, "valid_from")
    initial_df = history.filter(isnull("update_id")).select(*columns)
    states = _with_version_numbers(
        initial_df.union(
            updates.withColumnRenamed("changed_at", "valid_from").select(*columns)
        )
    )
    tracked_values = struct("order_id", *TRACKED_COLUMNS)
    previous_states = states.select(
        (col("position") + 1).alias("position"), tracked_values.alias("before")
    )
    changed_df = states.join(previous_states, "position", "left").filter(
        ~tracked_values.eqNullSafe(col("before"))
    )
    versions = _with_version_numbers(changed_df.select(*columns))

    next_versions = versions.selectExpr(
        "order_id", "position - 1 AS position", "valid_from AS valid_to"
    )
    bounds = F.min("position").alias("first"), F.max("position").alias("last")
    versions_with_bounds = add_group_totals(
        versions, "order_id", *bounds, spread_by="position"
    )
    return versions_with_bounds.join(
        next_versions, ["order_id", "position"], "left"
    ).selectExpr(
        "order_id",
        "int(position - first + 1) AS version",
        *columns[1:],
        "valid_to",
        "position = last AS is_current",
    )


def _with_version_numbers(states: DataFrame) -> DataFrame:
    return with_row_numbers(
        states, "position", "order_id", asc_nulls_first("update_id")
    )

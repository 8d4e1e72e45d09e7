"""Incrementally apply order changes to the sales fact, the mart and the metrics as signed deltas.

All deltas derive from ``diff_lines``, which reads only the changed orders, so the cost scales with the size of the
change rather than with the full history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillwise.functions.dates import month_start
from tillwise.functions.measures import sum_columns
from tillwise.operators import metrics
from tillwise.operators.id_sets import IdSet
from tillwise.operators.mart import DIMENSIONS, as_mart_lines
from tillwise.operators.sales import COMPLETED, FACT_COLUMNS, join_order_lines
from tillwise.schema import Shop

LOGGED_COLUMNS = (
    *(
        "item_id",
        "sign",
        "order_id",
        "customer_id",
        "order_date",
        "delivery_date",
        "channel",
    ),
    *("product_name", "stored_region", "quantity", "revenue", "profit"),
)

# The stored mart keeps a line count per group to distinguish a group that sums to 0 from one with no lines left.
MART_LINE_COUNT = "_lines"
_MART_AMOUNTS = ("revenue", "gross_profit", MART_LINE_COUNT)


def diff_lines(before: Shop, after: Shop) -> DataFrame:
    """Diff ``join_order_lines`` across two snapshots. ``sign`` is -1 if deleted, 1 if inserted and 0 if unchanged.

    Rows are compared on all columns, so an updated line appears twice. Both snapshots must contain every line of their
    orders. If they differ only in ``orders`` or only in ``order_items``, the shared tables are joined once.
    """
    if before._replace(orders=after.orders) == after:
        signed = join_order_lines(
            after._replace(orders=_union_with_sign(before.orders, after.orders)),
            kept=["sign"],
        )
    elif before._replace(order_items=after.order_items) == after:
        signed = join_order_lines(
            after._replace(
                order_items=_union_with_sign(before.order_items, after.order_items)
            ),
            kept=["sign"],
        )
    else:
        signed = _union_with_sign(join_order_lines(before), join_order_lines(after))
    return signed.groupBy(*FACT_COLUMNS, "status").agg(
        F.sum("sign").cast("int").alias("sign")
    )


def _union_with_sign(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("sign", lit(-1)).unionByName(
        new.withColumn("sign", lit(1)), allowMissingColumns=True
    )


def _apply_sign(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {column: expr(f"if(sign < 0, -{column}, {column})") for column in columns}
    )


def get_changed_sales(diff_df: DataFrame) -> DataFrame:
    """Return the inserted and deleted sales fact rows with their ``sign`` and ``order_month``."""
    changed = diff_df.filter((col("sign") != 0) & (col("status") == COMPLETED))
    return changed.drop("status").withColumn("order_month", month_start("order_date"))


def build_correction_log(diff_df: DataFrame, change_day: date) -> DataFrame:
    """Return ``get_changed_sales`` with signed amounts, which can be added to an earlier total to update it."""
    signed = _apply_sign(get_changed_sales(diff_df), "quantity", "revenue", "profit")
    return signed.select(lit(change_day).alias("change_day"), *LOGGED_COLUMNS)


def apply_fact_corrections(
    fact: DataFrame, changed: DataFrame, deleted_ids: IdSet | None = None
) -> DataFrame:
    """Apply the ``get_changed_sales`` rows to ``fact``, which may be just the subset containing ``deleted_ids``."""
    retained_df = (
        deleted_ids or IdSet(changed.filter("sign < 0").select("item_id"))
    ).not_among(fact, "item_id")
    return retained_df.unionByName(changed.filter("sign > 0").drop("sign"))


def aggregate_mart_totals(lines: DataFrame) -> DataFrame:
    """Aggregate mart rows, or order lines with a ``MART_LINE_COUNT`` column, into the stored mart schema."""
    return lines.groupBy(*DIMENSIONS).agg(*sum_columns(*_MART_AMOUNTS))


def compute_mart_deltas(diff_df: DataFrame) -> DataFrame:
    """Compute the delta for each affected mart group. A status-only change produces no delta."""
    signed = _apply_sign(
        diff_df.filter("sign != 0"), "revenue", "profit"
    ).withColumnRenamed("sign", MART_LINE_COUNT)
    return aggregate_mart_totals(as_mart_lines(signed, MART_LINE_COUNT)).filter(
        " OR ".join(f"{name} != 0" for name in _MART_AMOUNTS)
    )


def corrected_mart(mart: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply ``compute_mart_deltas`` output to ``mart`` (or just its affected months) and drop groups with no lines."""
    return aggregate_mart_totals(mart.unionByName(deltas)).filter(
        col(MART_LINE_COUNT) > 0
    )


def apply_metric_corrections(
    totals: DataFrame, diff_df: DataFrame, today: date
) -> DataFrame:
    """Update the output of ``metrics.compute_metric_totals``, dropping active customers and keys with no lines.

    Distinct order counts are additive here because ``diff_df`` contains whole orders. Distinct customer counts are
    not, since a customer may have other orders on the same day.
    """
    sales = diff_df.filter(col("status") == COMPLETED)
    old, new = (
        metrics.compute_metric_totals(sales.filter(predicate), today)
        for predicate in ("sign <= 0", "sign >= 0")
    )
    retractions = old.withColumns(
        {"metric_value": -col("metric_value"), "lines": -col("lines")}
    )
    updated_totals = metrics.sum_entries(
        totals.unionByName(retractions).unionByName(new)
    )
    return updated_totals.filter(
        (col("metric") != metrics.ACTIVE_CUSTOMERS) & (col("lines") > 0)
    )

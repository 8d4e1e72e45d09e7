"""Exact daily counts of distinct orders and customers, stored as one set of bitmaps per day and metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_count, col, when

from tillwise.functions.dates import month_start, week_start
from tillwise.operators import bitmaps
from tillwise.operators.frames import union_with_source
from tillwise.operators.metrics import ACTIVE_CUSTOMERS, ORDER_COUNT
from tillwise.sources.warehouse import Snapshot, merge_rows_by_key
from tillwise.streaming.totals import IncrementalTable


def create_members_table(name: str) -> IncrementalTable:
    """Define a table for ``build_daily_members`` output, partitioned by month since a micro-batch spans few days."""
    key_columns = ("sale_day", "metric", "id_block")
    return IncrementalTable(
        name,
        key_columns,
        max_pending=8,
        merge_by=bitmaps.BITMAP_UNION_AGG,
        partition_by="trunc(sale_day, 'month')",
    )


def build_daily_members(lines: DataFrame) -> DataFrame:
    """Build bitmaps of order ids and customer ids per ``sale_day``. Duplicate lines have no effect."""
    ids = lines.select(
        "sale_day",
        col("order_id").alias(ORDER_COUNT),
        col("customer_id").alias(ACTIVE_CUSTOMERS),
    )
    return bitmaps.to_bitmaps(
        ids.unpivot("sale_day", None, "metric", "member"),
        "member",
        "sale_day",
        "metric",
    )


def _distinct_count_columns() -> list[Column]:
    aliases = {ORDER_COUNT: "orders", ACTIVE_CUSTOMERS: "active_customers"}
    cardinality = bitmap_count("bitmap")
    return [
        F.sum(when(col("metric") == metric, cardinality).otherwise(0)).alias(name)
        for metric, name in aliases.items()
    ]


def get_daily_distinct_counts(
    snapshot: Snapshot, members: IncrementalTable, lines: DataFrame
) -> DataFrame:
    """Return the current ``orders`` and ``active_customers`` counts for each ``sale_day`` in ``lines``."""
    return (
        members.read(snapshot, only=lines.select("sale_day"))
        .groupBy("sale_day")
        .agg(*_distinct_count_columns())
    )


def get_period_distinct_counts(members: DataFrame) -> DataFrame:
    """Return distinct order and customer counts per week and month.

    Distinct counts are not additive, so the daily bitmaps are merged before counting.
    """
    period_starts = {"week": week_start("sale_day"), "month": month_start("sale_day")}
    period_members = union_with_source(
        {
            period: members.withColumn("period_start", start)
            for period, start in period_starts.items()
        },
        "period",
    )
    return (
        merge_rows_by_key(period_members.drop("sale_day"), bitmaps.BITMAP_UNION_AGG)
        .groupBy("period", "period_start")
        .agg(*_distinct_count_columns())
    )

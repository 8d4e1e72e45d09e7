"""Sales by region and state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc

from tillwise.functions.measures import sum_columns
from tillwise.operators.finance import order_summary
from tillwise.operators.ranking import top_k, with_row_numbers


def revenue_by_region(sold_orders: DataFrame) -> DataFrame:
    """Rank derived regions by revenue, excluding sales with a null region."""
    region_totals = (
        sold_orders.filter(col("region").isNotNull())
        .groupBy("region")
        .agg(*sum_columns("revenue"))
    )
    ranked = with_row_numbers(region_totals, "place", desc("revenue"), "region")
    return ranked.withColumn("place", col("place").cast("int"))


def state_summary(sold_orders: DataFrame) -> DataFrame:
    """Return revenue, orders, customers and average order value per state, sorted by revenue descending."""
    return order_summary(sold_orders, "state").orderBy(desc("revenue"), "state")


def top_states(sold_orders: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` states by revenue."""
    ranked = top_k(order_summary(sold_orders, "state"), k, desc("revenue"), "state")
    return ranked.select("state", "place", "revenue", "orders", "customers")


def region_mismatch(sold_orders: DataFrame) -> DataFrame:
    """Return distinct customers and revenue for each combination of stored and derived region.

    The mart and published metrics group by stored region, while the dashboard groups by derived region. Rows flagged
    as ``mismatch`` explain the difference between their totals.
    """
    region_pairs = sold_orders.groupBy("stored_region", "region").agg(
        count_distinct("customer_id").alias("customers"), *sum_columns("revenue")
    )
    return region_pairs.withColumn(
        "mismatch", ~col("stored_region").eqNullSafe(col("region"))
    )

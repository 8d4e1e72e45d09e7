"""Revenue, profit and order counts, overall and over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_format,
    lit,
    when,
    zeroifnull,
)

from tillwise.functions.dates import month_start
from tillwise.functions.measures import money_or_zero, safe_divide, sum_columns


def financial_kpis(sold_orders: DataFrame) -> DataFrame:
    """Return a single row of KPIs. For empty input, average order value is null and all other values are 0."""
    totals = sold_orders.agg(
        money_or_zero(F.sum("revenue")).alias("revenue"),
        money_or_zero(F.sum("profit")).alias("profit"),
        count("*").alias("orders"),
        zeroifnull(F.sum("line_count")).alias("line_count"),
    )
    return totals.select(
        "revenue",
        "profit",
        when(col("revenue") > 0, safe_divide("profit", "revenue") * 100)
        .otherwise(0.0)
        .alias("margin_pct"),
        "orders",
        safe_divide("revenue", "orders").alias("average_order_value"),
        "line_count",
    )


def monthly_trend(sold_orders: DataFrame) -> DataFrame:
    """Return revenue and profit for each month with sales."""
    monthly_totals = sold_orders.groupBy(month_start("order_date").alias("month")).agg(
        *sum_columns("revenue", "profit")
    )
    return monthly_totals.select(
        date_format("month", "yyyy-MM").alias("year_month"), "revenue", "profit"
    )


def order_summary(sold_orders: DataFrame, by: str) -> DataFrame:
    """Return revenue, order count, distinct customers and average order value for each value of ``by``."""
    totals = sold_orders.groupBy(by).agg(
        *sum_columns("revenue"),
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
    )
    return totals.withColumn("average_order_value", safe_divide("revenue", "orders"))


def daily_metrics(sold_orders: DataFrame) -> DataFrame:
    """Return revenue, order count, active customers and average order value for each day with sales."""
    return order_summary(sold_orders, "order_date").withColumnRenamed(
        "customers", "active_customers"
    )


def daily_revenue(sold_orders: DataFrame) -> DataFrame:
    return sold_orders.groupBy("order_date").agg(*sum_columns("revenue"))


def count_active_customers(sold_orders: DataFrame, day: date) -> DataFrame:
    """Count distinct customers with a purchase on ``day``. Returns one row, even if the count is 0."""
    return sold_orders.filter(col("order_date") == day).agg(
        lit(day).alias("as_of"), count_distinct("customer_id").alias("active_customers")
    )

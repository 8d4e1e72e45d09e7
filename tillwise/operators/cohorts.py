"""Monthly cohort analysis. A customer's cohort is the month of their first purchase in the input, so filtering by date
beforehand makes existing customers look like new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    first,
    when,
)

from tillwise.functions.dates import calendar_months_between, month_start
from tillwise.functions.measures import safe_divide
from tillwise.operators.skew import add_group_totals
from tillwise.sources.scratch import materialize


def purchase_cohorts(sold_orders: DataFrame) -> DataFrame:
    """Return each order with its customer's ``cohort`` and the number of calendar months since the cohort month."""
    purchases = materialize(sold_orders.select("order_id", "customer_id", "order_date"))
    cohort = month_start(F.min("order_date")).alias("cohort")
    return add_group_totals(
        purchases, "customer_id", cohort, spread_by="order_id"
    ).select(
        *purchases.columns,
        "cohort",
        calendar_months_between("cohort", "order_date").alias("period_number"),
    )


def cohort_counts(sold_orders: DataFrame) -> DataFrame:
    """Count distinct active ``customers`` per cohort and period. Periods without purchases are omitted."""
    # collect_set is bounded: it holds at most one entry per calendar month, regardless of the customer's order count.
    customer_months = sold_orders.groupBy("customer_id").agg(
        collect_set(month_start("order_date")).alias("months")
    )
    activity = customer_months.select(
        array_min("months").alias("cohort"), explode("months").alias("month")
    )
    return activity.groupBy(
        "cohort", calendar_months_between("cohort", "month").alias("period_number")
    ).agg(count("*").alias("customers"))


def cohort_retention(sold_orders: DataFrame) -> DataFrame:
    """Return ``cohort_counts`` with the ``cohort_size`` and each period's retention rate."""
    cohort_size = first("customers").over(
        Window.partitionBy("cohort").orderBy("period_number")
    )
    counts_df = cohort_counts(sold_orders).withColumn("cohort_size", cohort_size)
    return counts_df.withColumn("retention", safe_divide("customers", "cohort_size"))


def cohort_matrix(
    retention: DataFrame, periods: int = 30, value: str = "retention"
) -> DataFrame:
    """Pivot ``cohort_retention`` to one ``m<N>`` column per period. Periods without purchases are null, not 0."""
    period_columns = [
        F.max(when(col("period_number") == period, col(value))).alias(f"m{period}")
        for period in range(periods)
    ]
    return retention.groupBy("cohort", "cohort_size").agg(*period_columns)

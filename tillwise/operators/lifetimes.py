"""Survival analysis of customer tenure, with right-censoring for customers who have not churned.

See Kaplan and Meier, "Nonparametric Estimation from Incomplete Observations" (1958).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    least,
    product,
)

from tillwise.operators.frames import scalar_subquery
from tillwise.operators.rfm import SegmentRules
from tillwise.sources.scratch import materialize


def compute_tenures(
    sold_orders: DataFrame, churn_days: int = SegmentRules.churn_days
) -> DataFrame:
    """Return each customer's ``tenure_days`` since their first purchase and a ``has_churned`` flag.

    A customer churns on the first day that is more than ``churn_days`` after their last purchase. The observation
    period ends on the latest order date overall, and customers who have not churned by then are censored at that date.
    """
    date_bounds = F.min("order_date").alias("first_day"), F.max("order_date").alias(
        "last_day"
    )
    customers = materialize(sold_orders.groupBy("customer_id").agg(*date_bounds))
    end_date = scalar_subquery(customers, F.max("last_day"))
    churn_date = date_add("last_day", churn_days + 1)
    tenure = datediff(least(churn_date, end_date), "first_day")
    return customers.select(
        "customer_id",
        tenure.alias("tenure_days"),
        (churn_date <= end_date).alias("has_churned"),
    )


def estimate_survival_curves(tenures: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each group and observed tenure in the output of ``compute_tenures``.

    Customers are pre-aggregated by tenure, so each window partition has at most one row per calendar day.
    """
    outcome_counts = count_if("has_churned").alias("churned"), count_if(
        ~col("has_churned")
    ).alias("censored")
    event_table = tenures.groupBy(*group_columns, "tenure_days").agg(*outcome_counts)
    window = Window.partitionBy(*group_columns)
    at_risk = F.sum(expr("churned + censored")).over(
        window.orderBy(desc("tenure_days"))
    )
    event_table = event_table.select(
        *group_columns, "tenure_days", at_risk.alias("at_risk"), "churned", "censored"
    )
    return event_table.withColumn(
        "survival",
        product(expr("1 - churned / at_risk")).over(window.orderBy("tenure_days")),
    )

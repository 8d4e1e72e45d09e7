"""Fulfilment metrics not covered by the completed-sales reports: cancellations, returns and delivery times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, percentile, when

from tillwise.functions.dates import month_start
from tillwise.functions.measures import line_revenue, money_or_zero, sum_columns
from tillwise.operators.anomalies import LATE_AFTER_DAYS
from tillwise.operators.sales import add_derived_region
from tillwise.schema import ALLOWED_VALUES

LOST = ("Cancelled", "Returned")
DELIVERED = ("Completed", "Returned")

_GROUP_COLUMNS = ("order_month", "region", "channel")


def fulfilment_report(
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Aggregate order counts per status, lost revenue and delivery times by month, derived region and channel.

    Orders without lines or a matching customer are included. Lead time is null if delivery predates the order.
    Percentiles are exact and use order counts per day of lead time, so their input is bounded by the date range.
    """
    lost_order_ids = orders.filter(col("status").isin(*LOST)).selectExpr(
        "id AS order_id"
    )
    lost_items_by_order = order_items.join(
        lost_order_ids, "order_id", "left_semi"
    ).groupBy(col("order_id").alias("id"))
    regions = add_derived_region(customers).selectExpr("id AS customer_id", "region")
    enriched_df = orders.join(
        lost_items_by_order.agg(F.sum(line_revenue()).alias("lost_revenue")),
        "id",
        "left",
    )
    enriched_df = enriched_df.join(regions, "customer_id", "left").withColumn(
        "order_month", month_start("order_date")
    )

    delivery_days = datediff("delivery_date", "order_date")
    lead_time = when(
        col("status").isin(*DELIVERED) & (delivery_days >= 0), delivery_days
    ).alias("wait")
    status_counts = {
        status.lower(): count_if(col("status") == status)
        for status in ALLOWED_VALUES["status"]
    }
    by_lead_time = enriched_df.groupBy(*_GROUP_COLUMNS, lead_time).agg(
        F.count("*").alias("orders"),
        *(count.alias(name) for name, count in status_counts.items()),
        *sum_columns("lost_revenue"),
    )
    return by_lead_time.groupBy(*_GROUP_COLUMNS).agg(
        *sum_columns("orders", *status_counts),
        money_or_zero(F.sum("lost_revenue")).alias("lost_revenue"),
        F.sum(when(col("wait") > late_after_days, col("orders")).otherwise(0)).alias(
            "late_orders"
        ),
        percentile("wait", 0.5, col("orders")).alias("median_days"),
        percentile("wait", 0.95, col("orders")).alias("p95_days"),
    )

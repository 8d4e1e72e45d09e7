"""Recency, frequency and monetary (RFM) metrics and customer segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
)

from tillwise.functions.dates import calendar_months_between, month_start
from tillwise.functions.measures import safe_divide
from tillwise.functions.rules import first_match
from tillwise.operators.frames import scalar_subquery
from tillwise.operators.quantiles import exact_quantile
from tillwise.sources.scratch import materialize

# Segment labels shown on the dashboard.
VIP = "VIP"
LOYAL = "Leal"
NEW = "Novo"
AT_RISK = "Risco/Churn"
ORDINARY = "Comum"


@dataclass(frozen=True)
class SegmentRules:
    """Segmentation thresholds. Buyers with spend above ``vip_quantile`` are VIPs; the rest are segmented by recency."""

    vip_quantile: float = 0.95
    recent_days: int = 30
    churn_days: int = 90

    def segment(self, vip_threshold: Column) -> Column:
        """Build the segment expression from the ``recency``, ``frequency`` and ``monetary`` columns."""
        is_recent = col("recency") <= self.recent_days
        rules = [
            (col("monetary").cast("double") > vip_threshold, VIP),
            (is_recent & (col("frequency") > 1), LOYAL),
            (is_recent, NEW),
            (col("recency") > self.churn_days, AT_RISK),
        ]
        return first_match(rules, ORDINARY)


def _rfm_aggregates() -> list[Column]:
    return [
        F.max("order_date").alias("last_sale_day"),
        count("*").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    ]


def add_recency(buyers: DataFrame) -> DataFrame:
    """Add ``recency``: days since each buyer's ``last_sale_day``, as of the latest sale overall rather than today."""
    return buyers.withColumn(
        "recency",
        datediff(scalar_subquery(buyers, F.max("last_sale_day")), "last_sale_day"),
    )


def compute_rfm_metrics(order_sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute ``recency``, ``frequency`` and ``monetary`` per buyer. ``keep`` lists customer columns to retain."""
    buyers = materialize(
        order_sales.groupBy("customer_id", *keep).agg(*_rfm_aggregates())
    )
    return add_recency(buyers).select(
        "customer_id", *keep, "recency", "frequency", "monetary"
    )


def rfm_segments(buyers: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Add a ``segment`` column to the output of ``compute_rfm_metrics``."""
    vip_threshold = scalar_subquery(
        exact_quantile(buyers, "monetary", rules.vip_quantile), F.max("quantile")
    )
    return buyers.withColumn("segment", rules.segment(vip_threshold))


def compute_segment_shares(segmented: DataFrame) -> DataFrame:
    """Compute the count and share of buyers in each non-empty segment, returning at most five rows."""
    counts = segmented.groupBy("segment").agg(count("*").alias("customers"))
    return counts.withColumn(
        "share", safe_divide("customers", F.sum("customers").over(Window.partitionBy()))
    )


def compute_segment_transitions(
    order_sales: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Segment all buyers as of each month end and count the month-over-month segment transitions.

    ``from_segment`` is null for first-time buyers.
    """
    cumulative_totals = materialize(_cumulative_customer_totals(order_sales))
    final_month = scalar_subquery(cumulative_totals, F.max("month"))
    snapshots = _expand_to_monthly_snapshots(cumulative_totals, final_month)
    latest_sales = _expand_to_monthly_snapshots(
        _last_sale_by_month(cumulative_totals), final_month
    ).select("snapshot_month", "latest_sale_day")
    vip_thresholds = exact_quantile(
        snapshots,
        "monetary",
        rules.vip_quantile,
        by=["snapshot_month"],
        few_groups=True,
    )
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_month")

    # Repartition by customer before exploding into months. Both broadcast tables have one row per month.
    segmented = (
        _expand_to_monthly_snapshots(
            cumulative_totals.repartition("customer_id"), final_month
        )
        .join(broadcast(latest_sales), "snapshot_month")
        .join(broadcast(vip_thresholds), "snapshot_month")
        .withColumn("recency", datediff("latest_sale_day", "last_sale_day"))
        .withColumn("to_segment", rules.segment(col("quantile")))
        .withColumn("from_segment", lag("to_segment").over(customer_window))
    )
    return segmented.groupBy("snapshot_month", "from_segment", "to_segment").agg(
        count("*").alias("customers")
    )


def _cumulative_customer_totals(order_sales: DataFrame) -> DataFrame:
    """Return each customer's running totals for every month with a purchase, and their next purchase month."""
    monthly_totals = order_sales.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(*_rfm_aggregates())
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return monthly_totals.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window),
            "next_month": lead("month").over(customer_window),
        }
    )


def _last_sale_by_month(cumulative_totals: DataFrame) -> DataFrame:
    """Return each month with sales, its latest sale date, and the next month with sales."""
    latest_sales = cumulative_totals.groupBy("month").agg(
        F.max("last_sale_day").alias("latest_sale_day")
    )
    return latest_sales.withColumn(
        "next_month", lead("month").over(Window.orderBy("month"))
    )


def _expand_to_monthly_snapshots(df: DataFrame, final_month: Column) -> DataFrame:
    """Forward-fill each row to every ``snapshot_month`` from its ``month`` up to, but excluding, ``next_month``."""
    end_month = coalesce(add_months("next_month", -1), final_month)
    return (
        df.withColumn("months_held", calendar_months_between("month", end_month))
        .withColumn("age", explode(sequence(lit(0), "months_held")))
        .withColumn("snapshot_month", add_months("month", col("age")))
    )

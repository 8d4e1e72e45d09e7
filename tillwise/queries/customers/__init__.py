"""Customer analytics: cohorts, RFM segments, clusters, churn and lifetimes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import clusters, cohorts, lifetimes, rfm
from tillwise.plans.risk import publish_churn_predictions
from tillwise.queries.inputs import (
    TODAY,
    FilterValue,
    create_temp_warehouse,
    open_sold_orders,
    open_table,
)
from tillwise.schema import CUSTOMERS


def purchase_cohorts(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Label each purchase with its cohort, the month of the customer's first purchase."""
    return cohorts.purchase_cohorts(open_sold_orders(spark, data_dir, **selection))


def cohort_retention(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Compute the share of each monthly cohort that purchases again in each subsequent month."""
    return cohorts.cohort_retention(open_sold_orders(spark, data_dir, **selection))


def cohort_matrix(
    spark: SparkSession, data_dir: str, periods: int = 30, **selection: FilterValue
) -> DataFrame:
    """Pivot cohort retention for a heat map, with one column per month since the first purchase."""
    return cohorts.cohort_matrix(
        cohort_retention(spark, data_dir, **selection), periods
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return each buyer's recency, frequency, monetary value and segment."""
    return rfm.rfm_segments(
        rfm.compute_rfm_metrics(open_sold_orders(spark, data_dir, **selection))
    )


def rfm_segment_shares(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Compute the share of buyers in each RFM segment."""
    return rfm.compute_segment_shares(rfm_segments(spark, data_dir, **selection))


def rfm_segment_moves(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Count month-over-month buyer transitions between RFM segments."""
    return rfm.compute_segment_transitions(
        open_sold_orders(spark, data_dir, **selection)
    )


def rfm_clusters(
    spark: SparkSession, data_dir: str, k: int = 5, **selection: FilterValue
) -> DataFrame:
    """Assign each buyer to a k-means cluster based on recency, frequency and monetary value."""
    return clusters.assign_rfm_clusters(
        rfm.compute_rfm_metrics(open_sold_orders(spark, data_dir, **selection)), k
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Predict churn as of 90 days before ``today``, and return the predictions with the actual outcomes."""
    cutoff = today - timedelta(days=rfm.SegmentRules.churn_days)
    return publish_churn_predictions(
        create_temp_warehouse(spark), open_sold_orders(spark, data_dir), cutoff
    )


def customer_lifetimes(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Estimate a survival curve per customer segment: the share of buyers still active by days since first purchase."""
    segments = open_table(spark, data_dir, CUSTOMERS).selectExpr(
        "id AS customer_id", "segment"
    )
    tenures = lifetimes.compute_tenures(open_sold_orders(spark, data_dir, **selection))
    return lifetimes.estimate_survival_curves(
        tenures.join(segments, "customer_id"), "segment"
    )

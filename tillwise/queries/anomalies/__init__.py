"""Rule-based and model-based anomaly detection for orders and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import anomalies, thresholds
from tillwise.plans.risk import export_anomaly_report
from tillwise.queries.inputs import (
    FilterValue,
    create_temp_warehouse,
    open_sold_lines,
    open_table,
)
from tillwise.schema import ORDER_ITEMS, ORDERS


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders delivered more than 20 days after they were placed."""
    return anomalies.late_deliveries(open_table(spark, data_dir, ORDERS))


def bulk_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a quantity of 20 or more."""
    return anomalies.find_bulk_purchases(open_table(spark, data_dir, ORDER_ITEMS))


def price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a unit price of 2.00 or less."""
    return anomalies.find_price_errors(open_table(spark, data_dir, ORDER_ITEMS))


def quantile_thresholds(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Compute the exact 95th percentiles used for the anomaly and VIP thresholds."""
    return thresholds.quantile_thresholds(open_sold_lines(spark, data_dir, **selection))


def approx_thresholds(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Approximate the ``quantile_thresholds`` percentiles with a rank error of at most 0.05%."""
    return thresholds.compute_approx_thresholds(
        open_sold_lines(spark, data_dir, **selection)
    )


def explain_flagged_lines(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return sales flagged by the bulk, price or delivery rule, with the threshold each one violates."""
    return anomalies.explain_flagged_lines(
        open_sold_lines(spark, data_dir, **selection)
    )


def anomaly_features(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return the ids and the three anomaly model features for each sale."""
    return anomalies.build_anomaly_features(
        open_sold_lines(spark, data_dir, **selection)
    )


def anomaly_scores(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Score each sale with an Isolation Forest and label the most anomalous 1% as -1."""
    return anomalies.score_anomalies(open_sold_lines(spark, data_dir, **selection))


def anomaly_scores_by_region(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Score and label each sale using a separate Isolation Forest per region."""
    scored = anomalies.score_anomalies(
        open_sold_lines(spark, data_dir, **selection), by="region"
    )
    return scored.drop("order_id", "customer_id", "product_id")


def anomaly_report_export(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Export the most anomalous 1% of sales to CSV with explanations, and return the exported rows."""
    report, _ = export_anomaly_report(
        create_temp_warehouse(spark), open_sold_lines(spark, data_dir, **selection)
    )
    return report

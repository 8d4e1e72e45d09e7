"""Jobs that train a model and publish its results: the anomaly report and churn predictions."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from tillwise.operators.anomalies import build_anomaly_features, build_anomaly_report
from tillwise.operators.churn import evaluate_churn_predictions, predict_churn
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

ANOMALY_REPORT = "anomaly_report"
CHURN_PREDICTIONS = "churn_predictions"
CHURN_QUALITY = "churn_quality"


def write_anomaly_report(change: Transaction, sales: DataFrame) -> DataFrame:
    """Write the anomaly report as CSV files named in sort order, and return it as read back from those files."""
    return change.replace(
        ANOMALY_REPORT, build_anomaly_report(sales), file_format="csv"
    )


def export_anomaly_report(
    warehouse: Warehouse, sales: DataFrame
) -> tuple[DataFrame, int]:
    """Publish the anomaly report, and return it with the number of anomalies."""
    with warehouse.transaction() as txn:
        report = write_anomaly_report(txn, materialize(build_anomaly_features(sales)))
    anomaly_count = report.count()
    log.info(
        "Found %d anomalies; the report is in %s.",
        anomaly_count,
        *txn.folders(ANOMALY_REPORT),
    )
    return report, anomaly_count


def publish_churn_predictions(
    warehouse: Warehouse, sold_orders: DataFrame, cutoff: date
) -> DataFrame:
    """Publish churn predictions as of ``cutoff`` with their evaluation metrics, and return the predictions.

    The evaluation is only meaningful if the sales data extends at least 90 days past the cutoff.
    """
    with warehouse.transaction() as txn:
        predictions = txn.replace(CHURN_PREDICTIONS, predict_churn(sold_orders, cutoff))
        evaluation = txn.replace(CHURN_QUALITY, evaluate_churn_predictions(predictions))
    log.info("Churn model as of %s: %s", cutoff, evaluation.first().asDict())
    return predictions

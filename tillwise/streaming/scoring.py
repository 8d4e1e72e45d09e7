"""Streaming anomaly detection for order lines, using a model trained on historical sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.operators.anomalies import (
    SALES_FOREST,
    build_anomaly_features,
    anomaly_label,
    fit_anomaly_model,
)
from tillwise.operators.isolation import IsolationForest
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse
from tillwise.streaming.counters import REQUIRED_PRICE_COLUMNS
from tillwise.streaming.feeds import deduplicate_complete_lines
from tillwise.streaming.job import StreamJob

ANOMALY_MODEL = "anomaly_model"
SCORED_LINES = "scored_lines"


def scoring_job(
    warehouse: Warehouse,
    feed: DataFrame,
    training_sales: DataFrame,
    forest: IsolationForest = SALES_FOREST,
) -> StreamJob:
    """Build a job that appends each priced line once, with its anomaly score and label.

    The first run fits the model to ``training_sales`` and saves it with its threshold; later runs reuse the saved
    model so scores stay comparable. If there were too few sales to fit a model, no lines are scored.
    """
    with warehouse.transaction() as init_txn:
        if ANOMALY_MODEL not in init_txn:
            fitted_model = fit_anomaly_model(
                build_anomaly_features(training_sales), forest=forest
            )
            init_txn.replace(
                ANOMALY_MODEL,
                fitted_model.forests.join(fitted_model.thresholds, "model"),
            )
    model = warehouse.read(ANOMALY_MODEL).first()
    null_double = lit(None).cast("double")
    score_columns = {
        "score": forest.score_with(model) if model else null_double,
        "threshold": lit(model.threshold) if model else null_double,
    }

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        scored_lines = (lines if model else lines.limit(0)).withColumns(score_columns)
        txn.append(SCORED_LINES, scored_lines.withColumn("label", anomaly_label()))

    def read_result(snapshot: Snapshot) -> DataFrame:
        return snapshot.read(SCORED_LINES)

    changes = deduplicate_complete_lines(feed, REQUIRED_PRICE_COLUMNS).select(
        "item_id", *forest.features
    )
    return StreamJob(
        warehouse,
        SCORED_LINES,
        changes,
        process_batch,
        read_result,
        appends_to=(SCORED_LINES,),
    )

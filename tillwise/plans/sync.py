"""Nightly sync job that applies order updates, a raw delivery and delete requests in sequence."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tillwise.functions.measures import to_money, money_or_zero
from tillwise.operators import metrics
from tillwise.operators.frames import create_values_df, union_with_source
from tillwise.operators.intake import fingerprint
from tillwise.plans import loading, maintenance, publishing
from tillwise.plans.propagation import RefreshTiming
from tillwise.schema import DELETE_REQUESTS, ORDER_UPDATES, SHOP_TABLES, Delivery
from tillwise.sources.warehouse import Snapshot, Warehouse

SYNC_LOG = "sync_log"

_CONTROL_COLUMNS = {
    **dict.fromkeys(SHOP_TABLES, "id"),
    publishing.SALES_FACT: "revenue",
    publishing.MART: "revenue",
}
_METRICS = (*metrics.DAILY_METRICS, metrics.PRODUCT_UNITS, metrics.REGION_REVENUE)


class SnapshotTotals(NamedTuple):
    """A warehouse snapshot and its totals from ``compute_control_totals``."""

    tables: Snapshot
    totals: DataFrame


def nightly_sync(
    warehouse: Warehouse,
    updates: DataFrame,
    delivery: Delivery,
    requests: DataFrame,
    today: date,
) -> DataFrame:
    """Apply the nightly changes to the base tables and return the control totals after each stage.

    The first stage builds the sales fact table, mart and metrics if they are missing or stale, and later stages keep
    them current. Each stage commits its tables atomically with its sync log entries. Runs are identified by a
    fingerprint of their inputs, so a rerun skips completed stages. A rerun on a later date also publishes the metrics
    for that date.
    """
    delivery_id = fingerprint(delivery.by_name())
    run_id = f"{delivery_id}/{fingerprint({ORDER_UPDATES: updates, DELETE_REQUESTS: requests})}"
    stages = {
        "initial": lambda txn: publishing.build_derived(txn, today),
        "merged": lambda txn: maintenance.merge_updates_in_transaction(
            txn, updates, RefreshTiming(today)
        ),
        "appended": lambda txn: loading.append_delivery_in_transaction(
            txn, delivery, delivery_id, RefreshTiming(today)
        ),
        "deleted": lambda txn: maintenance.delete_in_transaction(
            txn, requests, RefreshTiming(today)
        ),
    }

    def read_run_log() -> DataFrame:
        return warehouse.read(SYNC_LOG).filter(col("run_id") == run_id).drop("run_id")

    completed_stages = (
        {row.stage for row in read_run_log().collect()}
        if SYNC_LOG in warehouse.snapshot()
        else set()
    )
    previous = None
    for stage, run_stage in stages.items():
        if stage not in completed_stages:
            with warehouse.transaction() as txn:
                run_stage(txn)
                label_columns = lit(run_id).alias("run_id"), lit(stage).alias("stage")
                txn.append(
                    SYNC_LOG,
                    compute_control_totals(txn, previous).select(*label_columns, "*"),
                )
            previous = SnapshotTotals(txn, read_run_log().filter(col("stage") == stage))
    with warehouse.transaction() as txn:
        publishing.build_derived(txn, today)
    return read_run_log()


def compute_control_totals(
    snapshot: Snapshot, previous: SnapshotTotals | None = None
) -> DataFrame:
    """Compute the row count and exact control column sum for each base table, the fact table, the mart and each metric.

    Data files are immutable, so only new files are read for tables that have only been appended to since ``previous``.
    """
    added = (
        {name: snapshot.read_added(name, previous.tables) for name in _CONTROL_COLUMNS}
        if previous
        else {}
    )
    increments = {name: df for name, df in added.items() if df is not None}
    inputs = {
        name: increments[name] if name in increments else snapshot.read(name)
        for name in _CONTROL_COLUMNS
    }
    values = {
        name: inputs[name].select(to_money(column).alias("value"))
        for name, column in _CONTROL_COLUMNS.items()
    }
    df = union_with_source(values, "dataset").union(
        snapshot.read(publishing.METRICS).select("metric", "metric_value")
    )
    df = df.withColumn("rows", lit(1))
    if increments:
        previous_totals = previous.totals.filter(col("dataset").isin(*increments))
        df = df.union(previous_totals.select("dataset", "control_total", "row_count"))
    totals = df.groupBy("dataset").agg(
        F.sum("rows").alias("rows"), F.sum("value").alias("total")
    )
    return (
        create_values_df(snapshot.spark, "dataset", [*_CONTROL_COLUMNS, *_METRICS])
        .join(totals, "dataset", "left")
        .select(
            "dataset",
            zeroifnull("rows").alias("row_count"),
            money_or_zero("total").alias("control_total"),
        )
    )

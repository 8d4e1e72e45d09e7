"""Tests for cohort retention, RFM segmentation, clustering and churn prediction."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import models
from tests.builders import day, sold_orders
from tests.conftest import get_dir_from_env
from tests.support import rows
from tillwise.operators import churn, cohorts, rfm
from tillwise.operators.clusters import assign_rfm_clusters
from tillwise.operators.sales import filter_sales, sales_by_order
from tillwise.sources.files import read_shop

CUTOFF = day("2025-03-20")


def test_inactive_month_is_omitted_from_retention_and_null_in_pivot(spark):
    purchases = [
        (1, "2024-01-31", 1),
        (1, "2024-03-01", 1),
        (1, "2024-03-02", 1),
        (2, "2024-01-01", 1),
    ]
    retention = cohorts.cohort_retention(sold_orders(spark, purchases))
    assert rows(retention) == [
        (day("2024-01-01"), 0, 2, 2, 1.0),
        (day("2024-01-01"), 2, 1, 2, 0.5),
    ]
    assert rows(cohorts.cohort_matrix(retention, periods=4)) == [
        (day("2024-01-01"), 2, 1.0, None, 0.5, None)
    ]
    assert rows(cohorts.cohort_matrix(retention, periods=3, value="customers")) == [
        (day("2024-01-01"), 2, 2, None, 1)
    ]


def test_cohorts_are_assigned_from_filtered_orders(spark):
    orders = sold_orders(spark, [(1, "2024-01-31", 1), (1, "2024-02-01", 1)])
    assert rows(cohorts.purchase_cohorts(orders), "cohort", "period_number") == [
        (day("2024-01-01"), 0),
        (day("2024-01-01"), 1),
    ]
    filtered_df = cohorts.purchase_cohorts(
        filter_sales(orders, start=day("2024-02-01"))
    )
    assert rows(filtered_df, "cohort", "period_number") == [(day("2024-02-01"), 0)]


def test_segment_boundaries(spark):
    cases = [
        (30, 2, "Leal"),
        (30, 1, "Novo"),
        (31, 2, "Comum"),
        (90, 1, "Comum"),
        (91, 1, "Risco/Churn"),
    ]
    customers = spark.createDataFrame(
        cases, "recency int, frequency long, expected string"
    )
    segmented_df = rfm.rfm_segments(customers.withColumn("monetary", lit(10)))
    assert rows(segmented_df, "recency", "frequency", "segment") == sorted(cases)


def test_customer_exactly_at_percentile_threshold_is_not_vip(spark):
    orders = sold_orders(spark, [(key, "2024-01-01", f"{key}.10") for key in range(21)])
    assert rows(
        rfm.rfm_segments(rfm.compute_rfm_metrics(orders)).filter("segment = 'VIP'"),
        "customer_id",
    ) == [(20,)]


def test_recency_is_relative_to_latest_sale(spark):
    orders = sold_orders(
        spark, [(1, "2020-01-01", 5), (1, "2020-01-05", 7), (2, "2020-01-15", 1)]
    )
    assert rows(rfm.compute_rfm_metrics(orders)) == [(1, 10, 2, 12), (2, 0, 1, 1)]


def test_segments_are_unchanged_in_months_without_sales(spark):
    transitions = rfm.compute_segment_transitions(
        sold_orders(spark, [(1, "2024-01-10", 5), (2, "2024-04-30", 5)])
    )
    assert [(month.month, *transition) for month, *transition in rows(transitions)] == [
        (1, None, "Novo", 1),
        (2, "Novo", "Novo", 1),
        (3, "Novo", "Novo", 1),
        (4, None, "Novo", 1),
        (4, "Novo", "Risco/Churn", 1),
    ]


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_cluster_count_is_limited_by_distinct_rfm_profiles(spark, kinds):
    spending = [1] * 200 + [10**exponent for exponent in range(kinds)]
    clustered_df = assign_rfm_clusters(
        rfm.compute_rfm_metrics(
            sold_orders(
                spark, [(key, "2024-01-01", x) for key, x in enumerate(spending)]
            )
        )
    )
    assert rows(clustered_df.select("cluster_id").distinct()) == [
        (cluster,) for cluster in range(min(kinds, 5))
    ]
    assert clustered_df.select("monetary", "cluster_id").distinct().count() == kinds


def test_churn_label_window_is_ninety_days_after_cutoff(spark):
    offsets = {1: [0], 2: [-5, 1], 3: [-7, 90], 4: [-9, 91], 5: [1]}
    purchases = [
        (key, CUTOFF + timedelta(days=offset), 1)
        for key, days in offsets.items()
        for offset in days
    ]
    predictions = rows(churn.predict_churn(sold_orders(spark, purchases), CUTOFF))
    assert [row[:3] for row in predictions] == [
        (1, 0, True),
        (2, 5, False),
        (3, 7, False),
        (4, 9, True),
    ]
    assert all(0 < row[3] < 1 for row in predictions)


@pytest.mark.parametrize("start", ["2024-12-21", "2025-02-01"])
def test_churn_model_trains_on_history_shorter_than_horizon(spark, start):
    shop = read_shop(spark, get_dir_from_env("TEST_DATA_DIR", "sf0.1") / "sf0.1")
    result = churn.predict_churn(
        filter_sales(sales_by_order(shop), start=day(start)), CUTOFF
    ).toArrow()
    recency, churned, probability = (
        result[name].to_numpy() for name in ("recency", "churned", "churn_probability")
    )
    assert (
        models.roc_auc(probability, churned) >= models.roc_auc(recency, churned) - 0.02
    )
    assert ((probability - churned) ** 2).mean() < churned.var()


def test_churn_probabilities_do_not_leak_future_orders(spark, small_dir):
    orders = sales_by_order(read_shop(spark, small_dir))
    with_future, without_future = (
        dict(
            rows(
                churn.predict_churn(input_df, CUTOFF),
                "customer_id",
                "churn_probability",
            )
        )
        for input_df in (orders, filter_sales(orders, end=CUTOFF))
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_churn_metrics_match_reference_auc_and_brier_score(spark):
    rng = np.random.default_rng(5)
    probability = rng.integers(0, 33, 500) / 32
    churned = rng.random(500) < probability
    predictions = spark.createDataFrame(
        zip(probability.tolist(), churned.tolist()),
        "churn_probability double, churned boolean",
    )
    auc = models.roc_auc(probability, churned)
    brier = ((probability - churned) ** 2).mean()
    assert list(churn.evaluate_churn_predictions(predictions).first()) == pytest.approx(
        [500, churned.mean(), auc, brier, churned.var()]
    )

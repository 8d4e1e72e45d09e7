import pytest

from tests import builders as build
from tests.support import rows
from tillwise.operators.lifetimes import estimate_survival_curves, compute_tenures


def test_customer_churns_after_91_inactive_days_ignoring_earlier_gaps(spark):
    purchases = [
        (1, "2024-01-01", 1),
        (2, "2024-01-02", 1),
        (3, "2023-04-01", 1),
        (3, "2024-04-01", 1),
    ]
    assert rows(compute_tenures(build.sold_orders(spark, purchases))) == [
        (1, 91, True),
        (2, 90, False),
        (3, 366, False),
    ]


def test_censored_customers_stay_in_risk_set_until_censoring_time(spark):
    tenures = [(5, False), (7, True), (7, False), (9, True), (12, True)]
    tenures_df = spark.createDataFrame(
        tenures, "tenure_days int, has_churned boolean"
    ).selectExpr("'Gold' AS segment", "*")
    curve = rows(estimate_survival_curves(tenures_df, "segment"))
    assert [row[1:5] for row in curve] == [
        (5, 5, 0, 1),
        (7, 4, 1, 1),
        (9, 2, 1, 0),
        (12, 1, 1, 0),
    ]
    assert [row[5] for row in curve] == pytest.approx([1, 0.75, 0.375, 0])

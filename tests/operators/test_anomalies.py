import random

import numpy as np
import pytest

from tests import builders as build
from tests.builders import line, order, make_shop
from tests.support import rows
from tillwise.operators import anomalies, isolation, isolation_trees, thresholds
from tillwise.operators.sales import sales_fact
from tillwise.schema import ORDER_ITEMS, ORDERS


def make_normal_lines(count: int) -> list:
    rng = random.Random(4)
    return [
        line(
            key, quantity=rng.randint(1, 4), unit_price=rng.randrange(5000, 15000) / 100
        )
        for key in range(count)
    ]


def make_sales_df(spark, lines):
    return sales_fact(make_shop(spark, lines=lines))


def test_rule_based_anomalies_at_threshold_boundaries(spark):
    orders = [
        order(1, delivery_date="2024-01-21"),
        order(2, delivery_date="2024-01-22"),
        order(3, delivery_date="2023-01-01"),
    ]
    lines = build.make_df(
        spark,
        ORDER_ITEMS,
        [
            line(1, quantity=19, unit_price="2.00"),
            line(2, quantity=20, unit_price="2.01"),
        ],
    )
    assert rows(
        anomalies.late_deliveries(build.make_df(spark, ORDERS, orders)),
        "order_id",
        "delivery_days",
    ) == [(2, 21)]
    assert rows(anomalies.find_bulk_purchases(lines), "item_id") == [(2,)]
    assert rows(anomalies.find_price_errors(lines), "item_id") == [(1,)]


def test_explanation_uses_first_metric_strictly_above_threshold(spark):
    lines = [
        line(key, quantity=quantity, unit_price=price)
        for key, (quantity, price) in enumerate(
            [(6, 500), (5, 101), (5, 100), (4, 100)]
        )
    ]
    explained_df = anomalies.explain_anomalies(
        make_sales_df(spark, lines),
        {"quantity": 5.0, "unit_price": 100.0, "revenue": 400.0},
    )
    assert rows(explained_df, "item_id", "anomaly_type", "observed", "threshold") == [
        (0, "Compra em Excesso", 6, 5),
        (1, "Preço Anormal", 101, 100),
        (2, "Valor Total Alto", 500, 400),
        (3, "Combinação Suspeita", None, None),
    ]
    overpriced_row = explained_df.filter("item_id = 1").first()
    assert (
        overpriced_row.reason
        == "The unit price of 101.00 is above the usual limit of 100.00"
    )


def test_thresholds_use_linear_interpolation(spark):
    sales = make_sales_df(
        spark,
        [
            line(key, unit_price=price)
            for key, price in enumerate(["1.00", "2.00", "10.01"])
        ],
    )
    assert rows(thresholds.quantile_thresholds(sales)) == [
        ("customer_revenue", 1, 13.01),
        ("quantity", 3, 1.0),
        ("revenue", 3, pytest.approx(9.209)),
        ("unit_price", 3, pytest.approx(9.209)),
    ]


def test_injected_outliers_rank_first_in_report(spark):
    outliers = [
        line(1000 + step, quantity=200 + 50 * step, unit_price=3000 + 500 * step)
        for step in range(5)
    ]
    report = anomalies.build_anomaly_report(
        make_sales_df(spark, make_normal_lines(1000) + outliers)
    ).collect()
    assert [row.item_id for row in report[:5]] == [1004, 1003, 1002, 1001, 1000]
    assert len(report) <= 11


@pytest.mark.parametrize(("count", "scored"), [(50, 0), (51, 51)])
def test_isolation_forest_requires_more_than_fifty_sales(spark, count, scored):
    assert (
        anomalies.score_anomalies(
            make_sales_df(spark, make_normal_lines(count))
        ).count()
        == scored
    )


def test_identical_sales_are_not_flagged_as_anomalies(spark):
    scored_df = anomalies.score_anomalies(
        make_sales_df(spark, [line(key) for key in range(300)])
    )
    assert set(rows(scored_df, "score", "label")) == {(0.5, 1)}


def test_scores_are_independent_of_row_order_partitioning_and_shard_size(
    spark, monkeypatch
):
    lines = make_normal_lines(30_000)
    expected = rows(anomalies.score_anomalies(make_sales_df(spark, lines)))
    monkeypatch.setattr(isolation, "_POINTS_PER_SHARD", 1000)
    assert (
        rows(
            anomalies.score_anomalies(make_sales_df(spark, lines[::-1]).repartition(7))
        )
        == expected
    )


def test_collected_forest_matches_distributed_scores(spark):
    model = anomalies.fit_anomaly_model(make_sales_df(spark, make_normal_lines(500)))
    rescored_df = model.scored.withColumn(
        "again", anomalies.SALES_FOREST.score_with(model.forests.first())
    )
    assert all(row.score == row.again for row in rescored_df.collect())


def test_expected_depth_for_small_and_typical_sample_sizes():
    assert isolation_trees.expected_depth(np.array([0, 1, 2, 3, 256])) == pytest.approx(
        [0, 0, 1, 1.20739, 10.24477], abs=1e-5
    )

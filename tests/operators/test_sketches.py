import pytest

from tests.builders import day
from tests.support import rows, settings
from tillwise.operators import sketches


def test_estimates_date_range_from_compact_daily_sketches(spark):
    sales = spark.range(400_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id div 100000)) AS order_date",
        "id % 70000 AS customer_id",
        "id div 2 AS order_id",
    )
    daily = sketches.build_daily_sketches(sales)
    assert all(len(row.customers) + len(row.orders) < 40_000 for row in daily.collect())
    estimate = sketches.estimate_range(
        daily, day("2024-01-02"), day("2024-01-03")
    ).first()
    assert tuple(estimate) == (
        200_000,
        pytest.approx(70_000, rel=0.03),
        pytest.approx(100_000, rel=0.03),
    )
    assert rows(
        sketches.estimate_range(daily, day("2030-01-01"), day("2030-01-02"))
    ) == [(0, 0, 0)]


def test_finds_heavy_hitters_when_long_tail_exceeds_counter_capacity(spark):
    sales = spark.range(0, 60_000, 1, 3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 40 = 1 THEN 'warm' ELSE string(id) END AS product_name",
        "if(id = 5, 9000, if(id = 8, -9000, 1 + id % 2)) AS quantity",
    )
    exact_units = dict(
        rows(sales.filter("quantity > 0").groupBy("product_name").sum("quantity"))
    )
    total = sum(exact_units.values())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        heavy_hitters = rows(
            sketches.find_heavy_hitter_products(sales, share=0.02, error=0.01)
        )
    assert [(name, units) for name, _, units in heavy_hitters] == [
        ("5", total),
        ("hot", total),
        ("warm", total),
    ]
    assert all(
        0 < exact_units[name] - estimate <= 0.01 * total
        for name, estimate, _ in heavy_hitters
    )


@pytest.mark.parametrize("names", [1, 4])
def test_all_products_are_heavy_hitters_when_each_meets_minimum_share(spark, names):
    sales = spark.range(names).selectExpr("string(id) AS product_name", "5 AS quantity")
    heavy_hitters = rows(
        sketches.find_heavy_hitter_products(sales, share=0.375, error=0.125)
    )
    assert heavy_hitters == [(str(name), 5, 5 * names) for name in range(names)]

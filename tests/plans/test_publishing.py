import csv
from decimal import Decimal
from pathlib import Path

import pytest

from tests import builders as build
from tests.builders import day, instant, line, order, product
from tests.support import physical_plan, rows, settings
from tillwise.operators import metrics
from tillwise.operators.sales import filter_sales, sales_by_order, sales_fact
from tillwise.plans import publishing, risk
from tillwise.plans.loading import bootstrap_if_empty
from tillwise.queries import metrics as readers
from tillwise.queries.sales import financial_kpis
from tillwise.schema import ORDER_ITEMS
from tillwise.sources.files import read_shop

TODAY = day("2024-01-02")
TONIGHT = instant("2024-01-02 23:00")
EXPIRY = instant("2024-01-03 23:00")


def make_two_day_shop(spark):
    return build.make_shop(
        spark,
        customers=[build.customer(1, region="Norte")],
        products=[
            product(1, name="Lamp"),
            product(2, name="A very long product name indeed"),
        ],
        orders=[order(1, order_date="2023-12-31"), order(2, order_date="2024-01-02")],
        lines=[
            line(1, product_id=2, quantity=2, unit_price="500.25"),
            line(2, order_id=2, unit_price="2500.75"),
        ],
    )


def collect_metrics(metrics_df) -> dict:
    return {
        (metric, key): (value, expiry)
        for metric, key, value, expiry in zip(
            *metrics_df.toArrow().to_pydict().values()
        )
    }


def test_publish_metrics_sets_one_day_ttl_and_is_idempotent(spark, warehouse):
    for _ in range(2):
        assert collect_metrics(
            publishing.publish_metrics(
                warehouse, sales_fact(make_two_day_shop(spark)), TODAY, TONIGHT
            )
        ) == {
            ("faturamento", "2023-12-31"): (Decimal("1000.50"), EXPIRY),
            ("faturamento", "2024-01-02"): (Decimal("2500.75"), EXPIRY),
            ("pedidos_count", "2023-12-31"): (1, EXPIRY),
            ("pedidos_count", "2024-01-02"): (1, EXPIRY),
            ("clientes_ativos", "2024-01-02"): (1, EXPIRY),
            ("top_produtos", "Lamp"): (1, EXPIRY),
            ("top_produtos", "A very long product name indeed"): (2, EXPIRY),
            ("vendas_regiao", "Norte"): (Decimal("3501.25"), EXPIRY),
        }


def test_republishing_replaces_leaderboard_and_retains_other_keys_until_expiry(
    spark, warehouse
):
    sales = sales_fact(make_two_day_shop(spark))
    first = collect_metrics(
        publishing.publish_metrics(warehouse, sales, TODAY, TONIGHT)
    )
    second = collect_metrics(
        publishing.publish_metrics(
            warehouse, sales.limit(0), day("2024-01-03"), instant("2024-01-03 11:00")
        )
    )
    retained = {key: entry for key, entry in first.items() if key[0] != "top_produtos"}
    assert second == {
        **retained,
        ("clientes_ativos", "2024-01-03"): (0, instant("2024-01-04 11:00")),
    }


def test_metrics_are_visible_to_readers_until_expiry(spark, warehouse):
    published = publishing.publish_metrics(
        warehouse, sales_fact(make_two_day_shop(spark)), TODAY, TONIGHT
    )
    assert rows(
        metrics.live_panel(published, TODAY, instant("2024-01-03 22:59:59"))
    ) == [
        (
            TODAY,
            Decimal("2500.75"),
            1,
            1,
            2500.75,
            "A very long product name indeed",
            "A very long product ...",
        )
    ]
    assert rows(metrics.live_panel(published, TODAY, EXPIRY)) == [
        (TODAY, 0, 0, 0, None, None, None)
    ]
    assert rows(
        metrics.get_published_region_revenue(published, TONIGHT, ["Norte", "Sul"])
    ) == [("Norte", Decimal("3501.25")), ("Sul", 0)]
    assert rows(metrics.get_published_region_revenue(published, EXPIRY, ["Norte"])) == [
        ("Norte", 0)
    ]
    assert metrics.get_published_product_units(published, EXPIRY).isEmpty()


def test_readers_require_only_the_metrics_table(spark, warehouse):
    def run_queries(read_at) -> list:
        query_kwargs = {
            "spark": spark,
            "data_dir": warehouse.root,
            "today": TODAY,
            "read_at": read_at,
        }
        return [
            readers.live_panel(**query_kwargs).first().revenue,
            readers.revenue_by_stored_region(**query_kwargs)
            .filter("region = 'Norte'")
            .first()
            .revenue,
            readers.published_leaderboard(**query_kwargs).count(),
            readers.lookup_metrics(**query_kwargs).filter("found").count(),
        ]

    publishing.publish_metrics(
        warehouse, sales_fact(make_two_day_shop(spark)), TODAY, TONIGHT
    )
    assert run_queries(TONIGHT) == [Decimal("2500.75"), Decimal("3501.25"), 2, 5]
    assert run_queries(EXPIRY) == run_queries(None) == [0, 0, 0, 0]
    publishing.publish_metrics(warehouse, sales_fact(make_two_day_shop(spark)), TODAY)
    assert run_queries(None) == [Decimal("2500.75"), Decimal("3501.25"), 2, 5]


def test_sales_fact_is_overwritten_and_supports_partition_pruning_by_month(
    spark, warehouse
):
    publishing.publish_sales_fact(warehouse, build.make_shop(spark, lines=[line(77)]))
    fact = publishing.publish_sales_fact(warehouse, make_two_day_shop(spark))
    assert rows(warehouse.read(publishing.SALES_FACT), "item_id") == [(1,), (2,)]
    january = filter_sales(fact, TODAY, TODAY)
    assert rows(january, "item_id") == [(2,)]
    assert (
        ">= 2024-01-01"
        in physical_plan(january).partition("PartitionFilters:")[2].splitlines()[0]
    )


def test_reports_use_sales_fact_only_while_it_matches_source_tables(spark, warehouse):
    def get_revenue_and_join_flag() -> tuple[Decimal, bool]:
        kpis = financial_kpis(spark, warehouse.root)
        return kpis.first().revenue, "Join" in physical_plan(kpis)

    bootstrap_if_empty(warehouse, build.make_shop(spark))
    assert get_revenue_and_join_flag() == (200, True)
    publishing.publish_sales_fact(warehouse)
    assert get_revenue_and_join_flag() == (200, False)
    with warehouse.transaction() as txn:
        txn.append(ORDER_ITEMS, build.make_df(spark, ORDER_ITEMS, [line(2)]))
    assert get_revenue_and_join_flag() == (400, True)
    publishing.publish_sales_fact(warehouse, make_two_day_shop(spark))
    assert get_revenue_and_join_flag() == (400, True)


def test_only_tables_derived_from_warehouse_data_are_current(spark, warehouse):
    bootstrap_if_empty(warehouse, build.make_shop(spark))
    for shop, expected_count in (
        (warehouse.snapshot().shop(), 2),
        (make_two_day_shop(spark), 0),
    ):
        publishing.publish_mart(warehouse, shop)
        publishing.publish_metrics(warehouse, sales_fact(shop), TODAY)
        assert (
            len(publishing.list_current_tables(warehouse.snapshot())) == expected_count
        )


def test_corrupt_metrics_table_raises_instead_of_returning_zeros(spark, warehouse):
    publishing.publish_metrics(
        warehouse, sales_fact(make_two_day_shop(spark)), TODAY, TONIGHT
    )
    for file in Path(*warehouse.snapshot().folders(publishing.METRICS)).glob(
        "*.parquet"
    ):
        file.write_bytes(b"damaged on purpose for this test")
    requests = metrics.build_daily_requests(spark, TODAY, TODAY, [TONIGHT])
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}), pytest.raises(
        Exception, match="FAILED_READ"
    ):
        metrics.lookup_metrics(warehouse.read(publishing.METRICS), requests).collect()


def test_audit_writes_every_violation(spark, warehouse):
    shop = build.make_shop(
        spark,
        orders=[order(1), order(2, customer_id=9, status="completed")],
        lines=[line(5, product_id=9)],
    )
    assert publishing.publish_audit(warehouse, shop).count() == 9
    assert rows(warehouse.read(publishing.VIOLATIONS)) == [
        ("shop_order_items", 5, "missing_product"),
        ("shop_orders", 2, "missing_customer"),
        ("shop_orders", 2, "no_lines"),
        ("shop_orders", 2, "unlisted_status"),
    ]


def test_anomaly_report_is_exported_as_sorted_standard_csv(spark, warehouse, small_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report, anomaly_count = risk.export_anomaly_report(
            warehouse, sales_fact(read_shop(spark, small_dir))
        )
    files = sorted(
        Path(*warehouse.snapshot().folders(risk.ANOMALY_REPORT)).glob("*.csv")
    )
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    sort_keys = [
        (-Decimal(record["revenue"]), int(record["item_id"])) for record in records
    ]
    assert len(files) > 1 and len(records) == anomaly_count
    assert list(records[0]) == report.columns
    assert sort_keys == sorted(sort_keys)


def test_churn_predictions_are_published_with_evaluation_metrics(
    spark, warehouse, small_dir
):
    predictions = risk.publish_churn_predictions(
        warehouse, sales_by_order(read_shop(spark, small_dir)), day("2025-03-20")
    )
    (quality,) = warehouse.read(risk.CHURN_QUALITY).collect()
    assert quality.customers == predictions.count()
    assert quality.auc > 0.7 and quality.brier < quality.baseline_brier

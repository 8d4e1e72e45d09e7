"""Tests for the physical plan properties that determine query cost on a cluster."""

import re

import pytest

from tests.support import physical_plan, settings
from tillwise.queries import anomalies, customers, sales
from tillwise.queries.index import all_queries

REPORTS = [
    *(
        "bi_subtotals",
        "cap_purchases",
        "catalog_with_sales",
        "check_domains",
        "check_foreign_keys",
        "check_unique",
    ),
    *(
        "cohort_matrix",
        "cross_sell_suggestions",
        "demand_vs_baseline",
        "event_impact",
        "forecast_backtest",
    ),
    *(
        "forecast_by_product",
        "lookup_metrics",
        "product_pairs",
        "quantile_thresholds",
        "reconcile_metrics",
    ),
    *(
        "revenue_forecast",
        "rfm_segment_moves",
        "top_products",
        "weighted_audience",
        "weighted_offers",
    ),
    "customer_lifetimes",
]


@pytest.fixture(autouse=True)
def as_if_no_table_were_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


def get_scan_pushdowns(df) -> dict[str, tuple[str, list[str]]]:
    """Return the pushed filters and the columns read for each scanned table."""
    pattern = r"/(\w+)\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)"
    matches = re.findall(pattern, physical_plan(df))
    return {
        table: (filters, re.findall(r"(\w+):", schema))
        for table, filters, schema in matches
    }


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, small_dir, name):
    plan = physical_plan(all_queries()[name](spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_status_and_date_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_dir
):
    scans = get_scan_pushdowns(sales.filtered_sales(spark, small_dir))
    for predicate in (
        "EqualTo(status,Completed)",
        "GreaterThanOrEqual(order_date,2024-01-01)",
        "LessThanOrEqual(",
    ):
        assert predicate in scans["shop_orders"][0]
    assert scans["shop_order_items"][1] == [
        "id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "unit_cost",
    ]
    assert scans["shop_customers"][1] == ["id", "state", "region"]


def test_monthly_trend_reads_only_product_ids_and_is_lazy(spark, sample_dir):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=0)
    report = sales.monthly_trend(spark, sample_dir)
    assert get_scan_pushdowns(report)["shop_products"][1] == ["id"]
    assert (
        max(get_job_ids(), default=0) - last_job_id <= 4
    ), "only the footers of the four tables are read"


def test_active_customers_pushes_order_id_filter_down_to_order_items(spark, sample_dir):
    assert (
        "GreaterThanOrEqual(order_id,"
        in get_scan_pushdowns(sales.active_customers(spark, sample_dir))[
            "shop_order_items"
        ][0]
    )


def test_product_pairs_avoids_window_sort(spark, small_dir):
    assert "Window" not in physical_plan(
        all_queries()["product_pairs"](spark, small_dir)
    )


def test_fixed_anomaly_thresholds_are_pushed_down(spark, small_dir):
    assert (
        "GreaterThanOrEqual(quantity,20)"
        in get_scan_pushdowns(anomalies.bulk_purchases(spark, small_dir))[
            "shop_order_items"
        ][0]
    )
    assert (
        "LessThanOrEqual(unit_price,2.00)"
        in get_scan_pushdowns(anomalies.price_errors(spark, small_dir))[
            "shop_order_items"
        ][0]
    )


def test_cohort_retention_prunes_amount_columns(spark, small_dir):
    assert get_scan_pushdowns(customers.cohort_retention(spark, small_dir))[
        "shop_order_items"
    ][1] == ["order_id", "product_id"]


def test_stored_tables_are_not_broadcast_when_auto_broadcast_is_disabled(
    spark, small_dir
):
    for report in (
        sales.filtered_sales,
        sales.financial_kpis,
        sales.bi_subtotals,
        sales.display_labels,
    ):
        assert "Broadcast" not in physical_plan(report(spark, small_dir))

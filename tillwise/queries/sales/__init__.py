"""Queries for sales, financial and regional summaries, the BI mart and the dashboard."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc

from tillwise.operators import (
    finance,
    fulfilment,
    geography,
    labels,
    mart,
    sales,
    sketches,
)
from tillwise.operators.frames import union_with_source
from tillwise.plans import dashboard, publishing
from tillwise.queries.inputs import (
    PERIOD_END,
    PERIOD_START,
    SELECTED_REGIONS,
    TODAY,
    FilterValue,
    create_temp_warehouse,
    open_shop,
    open_sold_lines,
    open_sold_orders,
    open_table,
    open_tables,
)
from tillwise.queries.requests import report
from tillwise.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillwise.session import run_concurrently
from tillwise.sources.files import register_views


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the denormalized sales fact table used by the dashboard."""
    return publishing.publish_sales_fact(
        create_temp_warehouse(spark), open_shop(spark, data_dir)
    ).select(*sales.FACT_COLUMNS)


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status is exactly ``Completed``."""
    return sales.filter_completed_orders(open_table(spark, data_dir, ORDERS))


def completed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of completed orders, unmodified."""
    return sales.filter_completed_lines(
        *open_tables(spark, data_dir, ORDER_ITEMS, ORDERS)
    )


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with revenue and profit, regardless of order status."""
    return sales.add_line_measures(open_table(spark, data_dir, ORDER_ITEMS))


def customer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's stored region and the region derived from their state."""
    customers = sales.add_derived_region(open_table(spark, data_dir, CUSTOMERS))
    return customers.selectExpr("id AS customer_id", "state", "stored_region", "region")


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's display label for lists and exports."""
    return labels.build_display_labels(open_shop(spark, data_dir))


def filtered_sales(
    spark: SparkSession,
    data_dir: str,
    start: date | None = PERIOD_START,
    end: date | None = PERIOD_END,
    regions: Collection[str] | None = SELECTED_REGIONS,
) -> DataFrame:
    """Return sales matching the dashboard's date and region filters. Pass None to disable a filter."""
    filtered_df = sales.filter_sales(
        open_sold_lines(spark, data_dir), start, end, regions
    )
    return filtered_df.select(
        "item_id",
        "order_id",
        "customer_id",
        "order_date",
        "region",
        "revenue",
        "profit",
    )


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and date range available in the dashboard's filters."""
    return sales.get_filter_options(open_sold_orders(spark, data_dir))


def financial_kpis(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return overall revenue, profit, margin, order count, average order value and line count."""
    return finance.financial_kpis(open_sold_orders(spark, data_dir, **selection))


def monthly_trend(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return revenue and profit by month."""
    return finance.monthly_trend(open_sold_orders(spark, data_dir, **selection))


def daily_metrics(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return revenue, orders, active customers and average order value by day."""
    return finance.daily_metrics(open_sold_orders(spark, data_dir, **selection))


def active_customers(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count distinct customers with a purchase on ``today``."""
    return finance.count_active_customers(
        open_sold_orders(spark, data_dir, start=today, end=today), today
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Publish daily sketches and use them to estimate distinct customers and orders by day, week and month."""
    daily_sketches = publishing.publish_daily_sketches(
        create_temp_warehouse(spark), open_sold_lines(spark, data_dir, **selection)
    )
    return sketches.estimate_periods(daily_sketches)


def revenue_by_region(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Rank regions by revenue, using the region derived from each customer's state."""
    return geography.revenue_by_region(open_sold_orders(spark, data_dir, **selection))


def region_mismatch(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Report revenue where the stored region differs from the state-derived region."""
    return geography.region_mismatch(open_sold_orders(spark, data_dir, **selection))


def state_summary(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return revenue, orders, customers and average order value by state."""
    return geography.state_summary(open_sold_orders(spark, data_dir, **selection))


def top_states(
    spark: SparkSession, data_dir: str, k: int = 15, **selection: FilterValue
) -> DataFrame:
    """Return the top ``k`` states by revenue."""
    return geography.top_states(open_sold_orders(spark, data_dir, **selection), k)


def fulfilment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations, returns, lost revenue and delivery times by month, region and channel."""
    return fulfilment.fulfilment_report(
        *open_tables(spark, data_dir, ORDERS, ORDER_ITEMS, CUSTOMERS)
    )


def monthly_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored tables as views, publish the BI mart and return it by descending month and revenue."""
    shop = open_shop(spark, data_dir)
    register_views(shop)
    return publishing.publish_mart(create_temp_warehouse(spark), shop).orderBy(
        desc("order_month"), desc("revenue")
    )


def bi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart subtotals with distinct order and customer counts for every combination of dimensions."""
    shop = open_shop(spark, data_dir)
    return mart.bi_subtotals(mart.build_mart_lines(shop), shop.order_items.count())


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    start: date | None = PERIOD_START,
    end: date | None = PERIOD_END,
    regions: Collection[str] | None = SELECTED_REGIONS,
) -> DataFrame:
    """Write all dashboard datasets and return the row count and control total of each."""
    return dashboard.refresh_dashboard(
        spark, data_dir, create_temp_warehouse(spark).root, today, start, end, regions
    )


def reports_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight representative on-demand reports and return the key and main metric of each result row."""
    south_north_filters = {
        "start": date(2024, 3, 15),
        "end": date(2024, 12, 31),
        "regions": ["Sul", "Norte"],
    }
    black_friday = date(2024, 11, 29)
    requests = {
        "cohort_retention": (
            south_north_filters,
            ["cohort", "period_number"],
            "retention",
        ),
        "rfm_segments": (south_north_filters, ["customer_id"], "recency"),
        "top_volume": ({"regions": ["Sudeste"]}, ["product_name"], "units"),
        "state_summary": (
            {"start": black_friday, "end": black_friday},
            ["state"],
            "revenue",
        ),
        "monthly_trend": ({"regions": []}, ["year_month"], "revenue"),
        "top_products": ({**south_north_filters, "k": 25}, ["product_name"], "units"),
        "lifecycle_reasons": (
            {**south_north_filters, "stage": "Obsolete"},
            ["product_id"],
            "units",
        ),
        "live_panel": (
            {**south_north_filters, "today": date(2025, 1, 31)},
            ["as_of"],
            "revenue",
        ),
    }

    def run_report(
        name: str, parameters: dict, key_columns: list[str], metric_column: str
    ) -> DataFrame:
        row_key = concat_ws(
            "|", *(col(column).cast("string") for column in key_columns)
        ).alias("row_key")
        return report(spark, data_dir, name, **parameters).select(
            row_key, col(metric_column).cast("double").alias("figure")
        )

    results = run_concurrently(
        spark,
        [partial(run_report, name, *request) for name, request in requests.items()],
    )
    return union_with_source(dict(zip(requests, results)), "report")

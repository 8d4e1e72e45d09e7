"""Queries that run the streaming jobs over all data currently available in their feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.sales import filter_sales
from tillwise.queries.inputs import (
    FEED_START,
    create_temp_warehouse,
    open_shop,
    open_sold_lines,
    open_table,
    open_tables,
)
from tillwise.schema import CUSTOMERS, LINE_FEED, ORDER_UPDATES, PRODUCTS
from tillwise.streaming import (
    counters,
    ingest,
    live_metrics,
    members,
    pairs,
    revisions,
    scoring,
)
from tillwise.streaming.feeds import read_stream


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue from the order line stream."""
    return counters.daily_revenue_job(
        create_temp_warehouse(spark), read_stream(spark, data_dir, LINE_FEED)
    ).catch_up()


def stream_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders and customers per day in the stream."""
    return counters.daily_distinct_job(
        create_temp_warehouse(spark), read_stream(spark, data_dir, LINE_FEED)
    ).catch_up()


def stream_period_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weekly and monthly distinct order and customer counts from the stream's daily sets."""
    warehouse = create_temp_warehouse(spark)
    counters.daily_distinct_job(
        warehouse, read_stream(spark, data_dir, LINE_FEED)
    ).catch_up()
    return members.get_period_distinct_counts(
        warehouse.read(counters.DAILY_MEMBERS.name)
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value from the stream."""
    return counters.customer_rfm_job(
        create_temp_warehouse(spark), read_stream(spark, data_dir, LINE_FEED)
    ).catch_up()


def stream_product_leaderboard(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top ``k`` product names by units sold in the stream."""
    feed = read_stream(spark, data_dir, LINE_FEED)
    products = open_table(spark, data_dir, PRODUCTS)
    return counters.leaderboard_job(
        create_temp_warehouse(spark), feed, products, k
    ).catch_up()


def stream_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed revenue by stored customer region."""
    feed = read_stream(spark, data_dir, LINE_FEED)
    customers = open_table(spark, data_dir, CUSTOMERS)
    return counters.region_revenue_job(
        create_temp_warehouse(spark), feed, customers
    ).catch_up()


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full metrics table maintained by the streaming job."""
    feed = read_stream(spark, data_dir, LINE_FEED)
    dimension_tables = open_tables(spark, data_dir, PRODUCTS, CUSTOMERS)
    return live_metrics.metrics_job(
        create_temp_warehouse(spark), feed, *dimension_tables
    ).catch_up()


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine every streamed line, and return the outcomes from both tables."""
    feed = read_stream(spark, data_dir, LINE_FEED)
    dimension_tables = open_tables(spark, data_dir, PRODUCTS, CUSTOMERS)
    lines = ingest.ingest_job(
        create_temp_warehouse(spark), feed, *dimension_tables
    ).catch_up()
    return lines.select("item_id", "order_id", "sale_day", "outcome")


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily line counts and revenue, split into on-time (within a day) and late arrivals."""
    return ingest.late_lines_job(
        create_temp_warehouse(spark), read_stream(spark, data_dir, LINE_FEED)
    ).catch_up()


def stream_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed orders in which each pair of product names co-occurs."""
    feed = read_stream(spark, data_dir, LINE_FEED)
    products = open_table(spark, data_dir, PRODUCTS)
    return pairs.product_pairs_job(
        create_temp_warehouse(spark), feed, products
    ).catch_up()


def stream_revised_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and order counts after applying the stream of order updates."""
    updates = read_stream(spark, data_dir, ORDER_UPDATES)
    shop = open_shop(spark, data_dir)
    return revisions.revised_revenue_job(
        create_temp_warehouse(spark), updates, shop
    ).catch_up()


def stream_anomaly_scoring(
    spark: SparkSession, data_dir: str, feed_start: date = FEED_START
) -> DataFrame:
    """Score each streamed line for anomalies using a model fitted on sales before ``feed_start``."""
    history = filter_sales(
        open_sold_lines(spark, data_dir), end=feed_start - timedelta(days=1)
    )
    return scoring.scoring_job(
        create_temp_warehouse(spark), read_stream(spark, data_dir, LINE_FEED), history
    ).catch_up()

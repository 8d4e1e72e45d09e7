"""Audiences, offers and test groups for marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.draws import DEFAULT_SEED
from tillwise.operators import rfm, sampling
from tillwise.queries.inputs import open_sold_orders, open_table, open_tables
from tillwise.schema import CUSTOMERS, ORDERS, PRODUCTS

TEST_GROUP_SHARES = {"a": 0.7, "b": 0.2, "c": 0.1}


def weighted_audience(
    spark: SparkSession, data_dir: str, k: int = 30, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` buyers per state, weighted towards the VIP and loyal segments."""
    buyers = rfm.rfm_segments(
        rfm.compute_rfm_metrics(open_sold_orders(spark, data_dir), keep=["state"])
    )
    return sampling.sample_campaign_audience(buyers, k, by=["state"], seed=seed)


def weighted_offers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one product offer per customer, weighted by product lifecycle stage."""
    return sampling.assign_product_offers(
        *open_tables(spark, data_dir, CUSTOMERS, PRODUCTS), seed
    )


def weighted_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically assign each customer to one of three test groups in a 70/20/10 split."""
    customers = open_table(spark, data_dir, CUSTOMERS).selectExpr("id AS customer_id")
    return sampling.weighted_split(
        customers, "customer_id", TEST_GROUP_SHARES, seed=seed
    )


def cap_purchases(spark: SparkSession, data_dir: str, cap: int = 30) -> DataFrame:
    """Keep each customer's first ``cap`` orders since sign-up, so large accounts do not skew an analysis."""
    return sampling.cap_purchases(*open_tables(spark, data_dir, ORDERS, CUSTOMERS), cap)

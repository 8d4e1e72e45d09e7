"""Product catalog reports, best sellers and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import baskets, catalog, recommendations, sketches
from tillwise.queries.inputs import (
    FilterValue,
    open_sales,
    open_sold_lines,
    open_sold_products,
    open_table,
)
from tillwise.schema import PRODUCTS


def lifecycle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog products by lifecycle stage."""
    return catalog.lifecycle_distribution(open_table(spark, data_dir, PRODUCTS))


def lifecycle_stage_catalog(
    spark: SparkSession, data_dir: str, stage: str | None = "Viral"
) -> DataFrame:
    """List the products in a lifecycle stage (all stages if ``stage`` is None), numbered in name order."""
    return catalog.list_products_by_stage(open_table(spark, data_dir, PRODUCTS), stage)


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time units sold for each product name with sales."""
    return catalog.product_units(open_sold_products(spark, data_dir))


def product_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time units, prices and revenue for each product name with sales."""
    return catalog.product_sales_stats(open_sold_products(spark, data_dir))


def catalog_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the catalog to sales statistics by product name, keeping unsold products."""
    products = open_table(spark, data_dir, PRODUCTS)
    product_sales = open_sold_products(spark, data_dir)
    return catalog.catalog_with_sales(products, product_sales).drop(
        "category", "lifecycle"
    )


def lifecycle_reasons(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Explain each product's lifecycle stage based on its sales."""
    products = open_table(spark, data_dir, PRODUCTS)
    product_sales = open_sold_products(spark, data_dir)
    return catalog.lifecycle_reasons(products, product_sales, stage).drop(
        *catalog.EVIDENCE_COLUMNS
    )


def lifecycle_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric and threshold for each product's lifecycle reason, and whether weekly sales support it."""
    return catalog.lifecycle_evidence(
        open_table(spark, data_dir, PRODUCTS), open_sales(spark, data_dir)
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` product names by all-time units sold, with their lifecycle stages."""
    products = open_table(spark, data_dir, PRODUCTS)
    product_sales = open_sold_products(spark, data_dir)
    return catalog.top_products(products, product_sales, k)


def top_volume(
    spark: SparkSession, data_dir: str, k: int = 10, **selection: FilterValue
) -> DataFrame:
    """Return the top ``k`` product names for the dashboard's volume chart."""
    return catalog.top_volume(open_sold_products(spark, data_dir, **selection), k)


def approx_top_products(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Find product names with at least 0.1% of all units sold, using a fixed-size heavy hitters sketch."""
    product_sales = open_sold_products(
        spark, data_dir, lines=col("quantity") > 0, **selection
    )
    return sketches.find_heavy_hitter_products(
        product_sales.selectExpr("product_name", "units AS quantity")
    )


def product_pairs(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Count the orders containing each pair of product names."""
    return baskets.product_pairs(open_sales(spark, data_dir, **selection))


def top_pairs(
    spark: SparkSession, data_dir: str, k: int = 8, **selection: FilterValue
) -> DataFrame:
    """Return the ``k`` pairs of product names most often bought together."""
    return baskets.top_pairs(open_sales(spark, data_dir, **selection), k)


def cross_sell_suggestions(
    spark: SparkSession, data_dir: str, k: int = 3, **selection: FilterValue
) -> DataFrame:
    """Return the top ``k`` co-purchased names for each product name, with confidence and lift."""
    return baskets.cross_sell_suggestions(open_sales(spark, data_dir, **selection), k)


def customer_recommendations(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Recommend products each buyer has not yet bought, with the purchase each recommendation is based on."""
    return recommendations.recommend(
        open_sales(spark, data_dir), k, open_table(spark, data_dir, PRODUCTS)
    )


def frequent_bundles(
    spark: SparkSession, data_dir: str, min_orders: int = 10, **selection: FilterValue
) -> DataFrame:
    """Find all frequent itemsets of two to four products."""
    return baskets.frequent_bundles(
        open_sold_lines(spark, data_dir, **selection), min_orders
    )


def product_groups(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Group catalog products into connected components of the co-purchase graph."""
    return baskets.product_groups(
        open_table(spark, data_dir, PRODUCTS),
        open_sold_lines(spark, data_dir, **selection),
    )

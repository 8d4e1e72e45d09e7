"""Sales metrics, lifecycle analysis and rankings for the product catalog.

Shoppers identify products by name, so by default product ids with exactly the same name are aggregated together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    max_by,
    struct,
    unix_date,
    zeroifnull,
)

from tillwise.functions.dates import week_start
from tillwise.functions.measures import (
    to_money,
    money_or_zero,
    safe_divide,
    sum_columns,
)
from tillwise.functions.rules import first_match, lookup
from tillwise.operators.frames import scalar_subquery
from tillwise.operators.ranking import top_k, with_row_numbers
from tillwise.operators.sales import aggregate_fact_by_product, add_line_measures
from tillwise.operators.skew import repartition_for_skew_join, add_group_totals
from tillwise.schema import ALLOWED_VALUES
from tillwise.sources.scratch import materialize

UNKNOWN_LIFECYCLE = "Desconhecido"
RISING = "Tendência crescente"
DECLINING = "Vendas em declínio"
EVIDENCE_COLUMNS = ("observed", "threshold")

_SALES_STAT_COLUMNS = ("units", "price_sum", "line_count", "revenue")


def lifecycle_distribution(products: DataFrame) -> DataFrame:
    """Return each stage's product count and percentage of the catalog. The denominator includes unrecognized stages."""
    stages = list(ALLOWED_VALUES["lifecycle"])
    counts = products.agg(
        count("*").alias("catalog"),
        *(count_if(col("lifecycle") == stage).alias(stage) for stage in stages),
    )
    return counts.unpivot("catalog", stages, "lifecycle", "products").select(
        "lifecycle",
        "products",
        (safe_divide("products", "catalog") * 100).alias("share_pct"),
    )


def _select_catalog_columns(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "id AS product_id", "name AS product_name", "category", "lifecycle"
    )


def _filter_by_stage(catalog: DataFrame, stage: str | None) -> DataFrame:
    return catalog if stage is None else catalog.filter(col("lifecycle") == stage)


def list_products_by_stage(products: DataFrame, stage: str | None = None) -> DataFrame:
    """List products, optionally filtered by lifecycle stage, with ``place`` as the row number in name order."""
    return with_row_numbers(
        _filter_by_stage(_select_catalog_columns(products), stage),
        "place",
        "product_name",
        "product_id",
    )


def product_units(sold_products: DataFrame) -> DataFrame:
    """Return total units sold per product name."""
    return sold_products.groupBy("product_name").agg(*sum_columns("units"))


def _sales_aggregates() -> list[Column]:
    """Return the sales metric columns. ``price_sum`` and ``mean_price`` are per line, not weighted by quantity."""
    return [
        zeroifnull("units").alias("units"),
        money_or_zero("price_sum").alias("price_sum"),
        safe_divide("price_sum", "line_count").alias("mean_price"),
        money_or_zero("revenue").alias("revenue"),
    ]


def product_sales_stats(
    sold_products: DataFrame, key: str = "product_name"
) -> DataFrame:
    """Aggregate units, prices and revenue by ``key``. Use ``product_id`` to keep same-name products separate."""
    return (
        sold_products.groupBy(key)
        .agg(*sum_columns(*_SALES_STAT_COLUMNS))
        .select(key, *_sales_aggregates())
    )


def catalog_with_sales(
    products: DataFrame, sold_products: DataFrame, key: str = "product_name"
) -> DataFrame:
    """Return every catalog product, including unsold ones, with the ``product_sales_stats`` for its ``key``."""
    catalog = _select_catalog_columns(products)
    product_stats = sold_products.select(
        "product_id",
        *(col(metric).alias(f"own_{metric}") for metric in _SALES_STAT_COLUMNS),
    )
    totals = [F.sum(f"own_{metric}").alias(metric) for metric in _SALES_STAT_COLUMNS]
    joined_df = add_group_totals(
        catalog.join(product_stats, "product_id", "left"),
        key,
        *totals,
        spread_by="product_id",
    )
    return joined_df.select(*catalog.columns, *_sales_aggregates())


def lifecycle_reasons(
    products: DataFrame, sold_products: DataFrame, stage: str | None = None
) -> DataFrame:
    """Explain each product's stored lifecycle stage using sales aggregated by name. The stage is never inferred.

    ``observed`` is the metric value that determined the ``reason``, and ``threshold`` is the value it was compared
    against. Both are null when the reason is not based on a metric.
    """

    def build_explanation(
        reason: str, observed: Column | None = None, threshold: int | None = None
    ) -> Column:
        evidence = (
            to_money(lit(value)).alias(name)
            for name, value in zip(EVIDENCE_COLUMNS, (observed, threshold))
        )
        return struct(lit(reason).alias("reason"), *evidence)

    def build_threshold_rule(
        in_stage: Column, observed: Column, threshold: int, reason: str
    ) -> tuple[Column, Column]:
        return in_stage & (observed > threshold), build_explanation(
            reason, observed, threshold
        )

    is_viral = col("lifecycle") == "Viral"
    is_stable = col("lifecycle") == "Stable"
    units = col("units")
    price_sum = col("price_sum")
    # Explanations shown on the dashboard, with the thresholds that trigger them.
    rules = [
        build_threshold_rule(is_viral, units, 1000, "Alto volume"),
        build_threshold_rule(is_viral, price_sum, 50000, "Alto faturamento"),
        (is_viral, build_explanation(RISING)),
        build_threshold_rule(is_stable, units, 500, "Volume consistente"),
        build_threshold_rule(is_stable, price_sum, 20000, "Faturamento estável"),
        (is_stable, build_explanation("Desempenho previsível")),
        (units < 100, build_explanation("Baixo volume", units, 100)),
    ]
    catalog = _filter_by_stage(catalog_with_sales(products, sold_products), stage).drop(
        "mean_price", "revenue"
    )
    explained_df = catalog.withColumn(
        "_why", first_match(rules, build_explanation(DECLINING, units, 100))
    )
    return explained_df.select(*catalog.columns, "_why.*")


def compute_weekly_slopes(sales: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Compute the least-squares ``slope`` of weekly units per name, from its first week to the last week in ``sales``.

    Weeks without sales count as 0 and do not affect the sums, so no gap filling is needed. The sums are exact, and so
    is the sign of the slope. Names spanning fewer than ``min_weeks`` weeks are excluded. ``sales`` is scanned twice.
    """
    week = floor(unix_date(week_start("order_date")) / 7).cast("decimal(9,0)")
    stats_df = sales.groupBy("product_name").agg(
        F.min(week).alias("first"),
        *sum_columns("quantity"),
        F.sum(week * col("quantity")).alias("moment"),
    )
    first, last = col("first"), col("last")
    num_weeks = (last - first + 1).cast("double")
    numerator = 2 * col("moment") - (first + last) * col("quantity")
    eligible_df = stats_df.withColumn(
        "last", scalar_subquery(sales, F.max(week))
    ).filter(num_weeks >= min_weeks)
    return eligible_df.select(
        "product_name",
        safe_divide(6 * numerator, num_weeks**3 - num_weeks).alias("slope"),
    )


def lifecycle_evidence(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ``lifecycle_reasons`` with the weekly ``slope`` and whether the stated trend is ``supported``."""
    sales = materialize(
        sales.select(
            "product_id",
            "product_name",
            "order_date",
            "quantity",
            "unit_price",
            "unit_cost",
        )
    )
    reasons = lifecycle_reasons(
        products, aggregate_fact_by_product(add_line_measures(sales))
    )
    is_supported = lookup(
        "reason", {RISING: col("slope") > 0, DECLINING: col("slope") < 0}
    ).alias("supported")
    trends_df = reasons.join(
        repartition_for_skew_join(compute_weekly_slopes(sales)), "product_name", "left"
    )
    return trends_df.select(
        "product_id", "lifecycle", "reason", *EVIDENCE_COLUMNS, "slope", is_supported
    )


def build_leaderboard(units_by_name: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` best-selling names from ``product_units``, breaking ties by name descending."""
    return top_k(units_by_name, k, desc("units"), desc("product_name")).select(
        "product_name", "place", "units"
    )


def with_lifecycle(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the lifecycle stage of the latest catalog product (highest id) matching each row's ``product_name``."""
    stages = (
        _select_catalog_columns(products)
        .groupBy("product_name")
        .agg(max_by("lifecycle", "product_id").alias("lifecycle"))
    )
    return df.join(stages, "product_name", "left").fillna(
        {"lifecycle": UNKNOWN_LIFECYCLE}
    )


def top_products(
    products: DataFrame, sold_products: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``build_leaderboard`` ranking with each name's lifecycle stage."""
    return with_lifecycle(build_leaderboard(product_units(sold_products), k), products)


def top_volume(sold_products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` names by units for the volume chart, breaking ties by name ascending."""
    ranked_df = top_k(product_units(sold_products), k, desc("units"), "product_name")
    return ranked_df.select("product_name", "place", "units")

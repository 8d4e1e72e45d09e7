"""Detect sales anomalies with fixed rules or an Isolation Forest, and explain them using 95th percentile thresholds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    format_number,
    format_string,
    lit,
    struct,
    when,
)

from tillwise.functions.measures import line_revenue
from tillwise.functions.rules import first_match
from tillwise.operators.isolation import FittedForests, IsolationForest
from tillwise.operators.thresholds import (
    LINE_MEASURES,
    compute_line_thresholds,
    count_price_points,
)
from tillwise.sources.scratch import materialize

BULK_QUANTITY = 20
PRICE_ERROR_THRESHOLD = 2
LATE_AFTER_DAYS = 20

ANOMALY, NORMAL = -1, 1
SALES_FOREST = IsolationForest(features=LINE_MEASURES)

# Anomaly type labels for the report. The first measure that exceeds its threshold determines the type.
ANOMALY_TYPES = {
    "quantity": "Compra em Excesso",
    "unit_price": "Preço Anormal",
    "revenue": "Valor Total Alto",
}
UNEXPLAINED_TYPE = "Combinação Suspeita"

_POINT_KEY = ["quantity", "unit_price"]


def _delivery_days() -> Column:
    return datediff("delivery_date", "order_date")


def late_deliveries(orders: DataFrame, max_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Return orders of any status that took more than ``max_days`` to deliver."""
    return orders.filter(_delivery_days() > max_days).select(
        col("id").alias("order_id"),
        *("customer_id", "order_date", "delivery_date", "status"),
        _delivery_days().alias("delivery_days"),
    )


def find_bulk_purchases(
    order_items: DataFrame, min_quantity: int = BULK_QUANTITY
) -> DataFrame:
    """Return line items with at least ``min_quantity`` units. Quantities are not summed across lines."""
    return order_items.filter(col("quantity") >= min_quantity).select(
        col("id").alias("item_id"),
        "order_id",
        "product_id",
        "quantity",
        line_revenue().alias("revenue"),
    )


def find_price_errors(
    order_items: DataFrame, max_price: float = PRICE_ERROR_THRESHOLD
) -> DataFrame:
    """Return line items priced at or below ``max_price``, which are likely pricing errors."""
    return order_items.filter(col("unit_price") <= max_price).select(
        col("id").alias("item_id"),
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "unit_cost",
    )


def explain_flagged_lines(sales: DataFrame) -> DataFrame:
    """Explain sales flagged by the bulk, price or delivery rule, using thresholds computed over all sales."""
    is_flagged = (
        (col("quantity") >= BULK_QUANTITY)
        | (col("unit_price") <= PRICE_ERROR_THRESHOLD)
        | (_delivery_days() > LATE_AFTER_DAYS)
    )
    lines = materialize(
        sales.select(
            "item_id",
            "order_id",
            "product_id",
            *_POINT_KEY,
            is_flagged.alias("is_flagged"),
        )
    )
    flagged_df = lines.filter("is_flagged").withColumn("revenue", line_revenue())
    explained_df = explain_anomalies(
        flagged_df, compute_line_thresholds(count_price_points(lines))
    )
    return explained_df.select(
        "item_id", "order_id", "product_id", "anomaly_type", "observed", "threshold"
    )


def explain_anomalies(
    flagged_df: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Add ``anomaly_type``, ``observed``, ``threshold`` and ``reason`` for the first measure above its threshold."""

    def build_explanation(
        anomaly_type: str, observed: Column, threshold: Column, reason: Column
    ) -> Column:
        fields = {
            "anomaly_type": lit(anomaly_type),
            "observed": observed,
            "threshold": threshold,
            "reason": reason,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    rules = []
    for measure, anomaly_type in ANOMALY_TYPES.items():
        value, threshold = col(measure).cast("double"), lit(
            thresholds.get(measure)
        ).cast("double")
        template = (
            f"The {measure.replace('_', ' ')} of %s is above the usual limit of %s"
        )
        reason = format_string(
            template, col(measure).cast("string"), format_number(threshold, 2)
        )
        rules.append(
            (
                value > threshold,
                build_explanation(anomaly_type, value, threshold, reason),
            )
        )
    null_value = lit(None).cast("double")
    fallback = build_explanation(
        UNEXPLAINED_TYPE,
        null_value,
        null_value,
        lit("The combination of measures is rare"),
    )
    return flagged_df.withColumn("_why", first_match(rules, fallback)).select(
        *flagged_df.columns, "_why.*"
    )


def build_anomaly_features(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each sale's ids, ``extra_cols`` and model features, dropping rows that contain nulls."""
    return sales.select(
        "item_id", "order_id", "customer_id", "product_id", *extra_cols, *LINE_MEASURES
    ).dropna()


def anomaly_label() -> Column:
    """Return ``ANOMALY`` where ``score`` is strictly greater than ``threshold``, otherwise ``NORMAL``."""
    return when(col("score") > col("threshold"), ANOMALY).otherwise(NORMAL)


def fit_anomaly_model(
    sales: DataFrame, by: str | None = None, forest: IsolationForest = SALES_FOREST
) -> FittedForests:
    """Fit a single forest on all sales, or one forest per value of the string column ``by``."""
    return forest.fit(count_price_points(sales, by))


def score_anomalies(
    sales: DataFrame, by: str | None = None, forest: IsolationForest = SALES_FOREST
) -> DataFrame:
    """Return ``build_anomaly_features`` with a ``score`` and ``label``, computed globally or per ``by`` group.

    Groups that are too small to fit a forest are omitted.
    """
    group_cols = [by] if by else []
    features = materialize(build_anomaly_features(sales, *group_cols))
    fitted = fit_anomaly_model(features, by, forest)
    scores = fitted.scored.select(
        "model",
        *(col("model").alias(name) for name in group_cols),
        *_POINT_KEY,
        "score",
    )
    scored_df = features.join(scores, [*group_cols, *_POINT_KEY]).join(
        fitted.thresholds, "model"
    )
    return scored_df.select(*features.columns, "score", anomaly_label().alias("label"))


def build_anomaly_report(
    sales: DataFrame, forest: IsolationForest = SALES_FOREST
) -> DataFrame:
    """Return the sales that the forest labels as anomalies, with explanations, sorted by revenue descending.

    ``sales`` is scanned twice, so it should be materialized.
    """
    features = build_anomaly_features(sales).drop("customer_id")
    points = forest.fit_and_score(count_price_points(features))
    thresholds = compute_line_thresholds(points, score=forest.normal_share)
    outliers = points.filter(col("score") > thresholds.get("score"))
    flagged_df = features.join(outliers, _POINT_KEY, "left_semi").select(
        features.columns
    )
    return explain_anomalies(flagged_df, thresholds).orderBy(desc("revenue"), "item_id")

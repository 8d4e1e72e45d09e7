"""Percentile thresholds for identifying high order line measures and VIP customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillwise.functions.measures import line_revenue
from tillwise.operators.frames import create_values_df
from tillwise.operators.quantiles import exact_quantile
from tillwise.sources.scratch import materialize

LINE_MEASURES = ("quantity", "unit_price", "revenue")
MEASURES = (*LINE_MEASURES, "customer_revenue")
THRESHOLD_QUANTILE = 0.95


def count_price_points(sales: DataFrame, by: str | None = None) -> DataFrame:
    """Count the sales for each distinct combination of ``LINE_MEASURES``, as ``weight``.

    Prices and quantities have low cardinality, so the result is far smaller than the input and is materialized.
    ``model`` holds the value of the ``by`` column, or an empty string.
    """
    model = (col(by) if by else lit("")).alias("model")
    price_points = sales.groupBy(model, "quantity", "unit_price").agg(
        count("*").alias("weight")
    )
    return materialize(price_points.withColumn("revenue", line_revenue()))


def _unpivot_measures(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    measure_columns = [
        col(measure).cast("double").alias(measure) for measure in measures
    ]
    return (
        df.select("weight", *measure_columns)
        .unpivot("weight", list(measures), "measure", "value")
        .dropna()
    )


def _compute_exact_thresholds(
    values: DataFrame, q: float | Mapping[str, float]
) -> DataFrame:
    return exact_quantile(
        values, "value", q, by=["measure"], weight="weight", few_groups=True
    )


def compute_line_thresholds(
    price_points: DataFrame, q: float = THRESHOLD_QUANTILE, **extra_quantiles: float
) -> dict[str, float]:
    """Compute the exact quantile of each of the ``LINE_MEASURES`` from the output of ``count_price_points``.

    ``extra_quantiles`` maps additional columns to their own ``q``, to be computed in the same search. The result is
    empty if there are no sales.
    """
    q_by_measure = {**dict.fromkeys(LINE_MEASURES, q), **extra_quantiles}
    thresholds = _compute_exact_thresholds(
        _unpivot_measures(price_points, tuple(q_by_measure)), q_by_measure
    )
    return {row.measure: row.quantile for row in thresholds.collect()}


def _aggregate_measure_values(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the weighted values of all four ``MEASURES`` in a single pass over the sales."""
    price_keys = ["quantity", "unit_price", *extra_keys]
    customer_keys = ["customer_id"]
    totals = sales.groupingSets(
        [price_keys, customer_keys], *price_keys, *customer_keys
    ).agg(count("*").alias("lines"), F.sum("revenue").alias("total"))
    is_customer_total = col("customer_id").isNotNull()
    measures_df = totals.withColumns(
        {
            "revenue": line_revenue(),
            "customer_revenue": when(is_customer_total, col("total")),
            "weight": when(is_customer_total, 1).otherwise(col("lines")),
        }
    )
    return _unpivot_measures(measures_df, MEASURES)


def _fill_missing_measures(thresholds: DataFrame, q: float) -> DataFrame:
    all_measures = create_values_df(thresholds.sparkSession, "measure", MEASURES).join(
        thresholds, "measure", "left"
    )
    column_name = f"p{q * 100:g}".replace(".", "_")
    return all_measures.select(
        "measure",
        zeroifnull("value_count").alias("value_count"),
        col("quantile").alias(column_name),
    )


def quantile_thresholds(sales: DataFrame, q: float = THRESHOLD_QUANTILE) -> DataFrame:
    """Compute the value count and exact quantile (in a column such as ``p95``) for each of the ``MEASURES``."""
    return _fill_missing_measures(
        _compute_exact_thresholds(materialize(_aggregate_measure_values(sales)), q), q
    )


def compute_approx_thresholds(
    sales: DataFrame, q: float = THRESHOLD_QUANTILE, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate ``quantile_thresholds`` with quantile sketches, in one pass and without materializing.

    The rank of each estimate is off by at most ``rank_error`` times the number of values. Per-task price point counts
    are shuffled with the customer totals, then exploded into the sketches. The source partition id is part of the
    grouping key, so a very common price point is not exploded in a single task.
    """
    values = _aggregate_measure_values(
        sales.withColumn("task", spark_partition_id()), "task"
    )
    exploded = values.select(
        "measure",
        explode(array_repeat("value", col("weight").cast("int"))).alias("value"),
    )
    estimate = percentile_approx("value", q, round(1 / rank_error)).alias("quantile")
    return _fill_missing_measures(
        exploded.groupBy("measure").agg(count("*").alias("value_count"), estimate), q
    )

"""Mergeable sketches for estimating distinct buyers over any date range and the best-selling product names."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from tillwise.functions.dates import month_start, week_start
from tillwise.functions.measures import sum_columns


def build_daily_sketches(sales: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Build daily line counts and HyperLogLog sketches of buyers and orders (16 KB and ~0.8% error each by default)."""
    return sales.groupBy("order_date").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", log2_registers).alias("customers"),
        hll_sketch_agg("order_id", log2_registers).alias("orders"),
    )


def _merged_estimates() -> list[Column]:
    distinct_counts = [
        hll_sketch_estimate(hll_union_agg(sketch)).alias(sketch)
        for sketch in ("customers", "orders")
    ]
    return [zeroifnull(F.sum("line_count")).alias("line_count"), *distinct_counts]


def estimate_range(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row with the line count and estimated distinct buyers and orders from ``start`` to ``end`` inclusive.

    ``sketches`` is the output of ``build_daily_sketches``.
    """
    return sketches.filter(col("order_date").between(start, end)).agg(
        *_merged_estimates()
    )


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Return line counts and estimated distinct buyers and orders at day, week, month and all-time grain."""
    start_by_grain = {
        "day": col("order_date"),
        "week": week_start("order_date"),
        "month": month_start("order_date"),
        "all": lit(None).cast("date"),
    }
    periods = sketches.withColumns(start_by_grain).unpivot(
        sketches.columns, list(start_by_grain), "grain", "start"
    )
    period_start = coalesce("start", F.min("order_date")).alias("period_start")
    return (
        periods.groupBy("grain", "start")
        .agg(period_start, *_merged_estimates())
        .drop("start")
    )


def find_heavy_hitter_products(
    sales: DataFrame, share: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Find all product names with at least ``share`` of units sold. False positives have at least ``share - error``.

    Each task keeps a weighted Misra-Gries summary of ``1 / error`` counters (Agarwal et al., "Mergeable Summaries",
    PODS 2012), so memory use and shuffle size do not grow with the catalog. ``estimated_units`` never overestimates,
    and underestimates by at most ``error * total_units``. Input rows may be individual sales or per-product
    aggregates, which are much faster to process.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share.")
    max_counters = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, total_units = None, 0
        for batch in batches:
            total_units += int(batch["units"].to_numpy().sum())
            table = pa.Table.from_batches(
                [batch] if summary is None else [summary, batch]
            )
            merged = table.group_by("product_name", use_threads=False).aggregate(
                [("units", "sum")]
            )
            units = merged["units_sum"].to_numpy()
            if len(units) > max_counters:
                units = (
                    units - np.partition(units, -max_counters - 1)[-max_counters - 1]
                )
            summary = pa.record_batch(
                [merged["product_name"].combine_chunks(), units], batch.schema
            ).filter(units > 0)
        if summary is not None:
            yield summary
            # Emit the partition's exact total as a row with a null product name.
            yield pa.record_batch([[None], [total_units]], summary.schema)

    units_sold = sales.filter(col("quantity") > 0).select(
        "product_name", col("quantity").cast("long").alias("units")
    )
    summaries = units_sold.mapInArrow(
        summarize_partition, "product_name string, units long"
    )
    estimates = summaries.groupBy("product_name").agg(*sum_columns("units"))
    # The estimates sum to at most the total, so this limit retains the total row and every name that can qualify.
    top_estimates = estimates.orderBy(desc("units"), "product_name").limit(
        math.ceil(1 / (share - error)) + 1
    )
    return (
        top_estimates.select("product_name", col("units").alias("estimated_units"))
        .withColumn("total_units", F.max("estimated_units").over(Window.partitionBy()))
        .filter(
            col("product_name").isNotNull()
            & (col("estimated_units") >= (share - error) * col("total_units"))
        )
    )

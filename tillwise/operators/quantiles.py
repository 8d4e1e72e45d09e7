"""Exact quantiles for tables of any size.

Spark's ``percentile`` collects every distinct value in one task. Here a histogram first locates the narrow bins that
contain the target rank, and only the distinct values in those bins are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, floor, lit, log1p, signum, when

from tillwise.functions.rules import lookup

# Bins are logarithmic and about 0.1% wide. Amounts up to a trillion need fewer than 30,000 bins, and the bin around
# one million holds fewer than 100,000 distinct amounts. Neither number grows with the row count.
_BINS_PER_LOG_UNIT = 1024


def _bin_index(value: Column) -> Column:
    return floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def _exact_fraction(q: float) -> Column:
    """Return ``q`` as a decimal literal to avoid floating-point error, so that 0.95 * 20 is exactly 19."""
    if not 0 <= q <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not {q}.")
    return lit(Decimal(str(q)))


def exact_quantile(
    df: DataFrame,
    column: str,
    q: float | Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Compute the value at position ``q * (n - 1)`` of the sorted non-null values, using linear interpolation.

    Returns the ``by`` columns, ``value_count`` and ``quantile`` for each group that has values and a non-null key.
    ``weight`` names a column holding the frequency of each row's value. ``df`` is scanned twice, so materialize it if
    it is expensive. The second scan joins to at most two rows per group: pass ``few_groups`` when the number of groups
    is bounded (months, measures) to force a broadcast instead of relying on size statistics.
    If ``q`` is a mapping, it specifies a separate quantile for each value of the first ``by`` column.
    """
    if isinstance(q, Mapping):
        fraction = lookup(
            by[0], {key: _exact_fraction(group_q) for key, group_q in q.items()}
        )
    else:
        fraction = _exact_fraction(q)
    value = col(column).cast("double")
    values = df.filter(value.isNotNull()).select(
        *by,
        value.alias("value"),
        _bin_index(value).alias("bin"),
        (col(weight) if weight else lit(1)).alias("n"),
    )
    group_window = Window.partitionBy(*by)
    position = (col("value_count") - 1) * fraction
    lower_rank = floor(position)
    upper_rank = ceil(position)

    histogram = values.groupBy(*by, "bin").agg(F.sum("n").alias("n"))
    target_bins = (
        histogram.withColumns(
            {
                "value_count": F.sum("n").over(group_window),
                "below": F.sum("n").over(group_window.orderBy("bin")) - col("n"),
            }
        )
        .filter((col("below") <= upper_rank) & (col("below") + col("n") > lower_rank))
        .drop("n")
    )
    if few_groups or not by:
        target_bins = broadcast(target_bins)

    bounds = (
        values.join(target_bins, [*by, "bin"])
        .groupBy(*by, "value_count", "below", "value")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "through",
            F.min("below").over(group_window)
            + F.sum("n").over(group_window.orderBy("value")),
        )
        .groupBy(*by, "value_count")
        .agg(
            F.min(when(col("through") > lower_rank, col("value"))).alias("lower"),
            F.min(when(col("through") > upper_rank, col("value"))).alias("upper"),
        )
    )
    interpolated = col("lower") + (position - lower_rank).cast("double") * (
        col("upper") - col("lower")
    )
    return bounds.select(*by, "value_count", interpolated.alias("quantile"))

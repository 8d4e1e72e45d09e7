"""Top-k selection, row numbers and running totals that avoid sorting a large table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)
from pyspark.sql.types import ArrayType

from tillwise.operators.skew import deterministic_salt, get_shuffle_partitions
from tillwise.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the lowest 33 bits.
_POSITION_MASK = 2**33 - 1


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows with their 1-based rank in ``place``.

    ``order_by`` must define a total order. Each task emits at most ``k`` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    k: int,
    *order_by: Column | str,
    salted: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based rank in ``place``.

    ``order_by`` must define a total order. Spark normally limits each group to ``k`` rows per task before the shuffle,
    so a hot key never sends all its rows to one task. Where that optimization does not apply, a salted first pass
    enforces the limit: when ``k`` exceeds the configured threshold, or when ``salted`` is set. Set ``salted`` if ``df``
    comes directly from a join on ``by``.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= k)

    if salted or k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *by, deterministic_salt(*df.columns, salts=get_shuffle_partitions(df))
        )
    return limit_per_group(df, *by)


def with_row_numbers(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must define a total order.

    Range partitions are sorted in parallel and materialized, which keeps the numbers stable across task retries. Each
    partition is then offset by the row count of the preceding partitions.
    """
    partitioned = _partition_by_range(df, order_by).sortWithinPartitions(*order_by)
    numbered = partitioned.withColumn(
        output_col, monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    )
    return _add_partition_offsets(materialize(numbered), output_col, count("*"))


def with_running_total(
    df: DataFrame, output_col: str, value_col: str, *order_by: Column | str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including the current row, computed per range partition.

    ``order_by`` must define a total order.
    """
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = _partition_by_range(df, order_by).withColumn(
        output_col, F.sum(value_col).over(cumulative_window)
    )
    return _add_partition_offsets(
        materialize(partial_sums), output_col, F.sum(value_col)
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())


def _add_partition_offsets(
    df: DataFrame, output_col: str, partition_total: Column
) -> DataFrame:
    """Offset ``output_col`` by the totals of preceding partitions. Collects at most one row per shuffle partition."""
    totals = dict(df.groupBy("_range").agg(partition_total).collect())
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    # Passing one string literal to the JVM is much faster than passing a list of thousands of values.
    offset_array = split(lit(" ".join(map(str, offsets))), " ").cast(
        ArrayType(df.schema[output_col].dataType)
    )
    return df.withColumn(
        output_col, col(output_col) + offset_array[col("_range")]
    ).drop("_range")

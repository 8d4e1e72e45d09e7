"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, max_by


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(column), "*") for name, df in dfs_by_name.items()
    )


def create_values_df(
    spark: SparkSession, column: str, values: Iterable[object]
) -> DataFrame:
    """Create a single-column DataFrame of literals, for reports that need rows for keys missing from the data."""
    return spark.range(0, 1, 1, 1).select(explode(lit(list(values))).alias(column))


def scalar_subquery(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in expressions. Spark evaluates it once."""
    return df.agg(agg_expr).scalar()


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    return df.groupBy(*key_cols).agg(
        *(max_by(column, version_col).alias(column) for column in value_cols)
    )

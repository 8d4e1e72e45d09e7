"""Time series gap filling. With one row per day or week, series size depends on the date range, not data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)


def fill_gaps(
    totals: DataFrame,
    date_col: str,
    value_col: str,
    step: int = 1,
    by: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Return a row every ``step`` days per series, setting ``value_col`` to 0 for dates missing from ``totals``.

    Each series spans its own earliest to latest date, unless ``first`` or ``last`` extends the range.
    """
    series_window = Window.partitionBy(*by).orderBy(date_col)
    row_date = col(date_col)
    start = (
        row_date
        if first is None
        else when(lag(date_col).over(series_window).isNull(), first).otherwise(row_date)
    )
    stop = coalesce(
        date_sub(lead(date_col).over(series_window), step),
        row_date if last is None else last,
    )
    spans = totals.withColumns({"_start": start, "_stop": stop})
    exploded = spans.withColumn(
        "_offset", explode(sequence(lit(0), datediff("_stop", "_start"), lit(step)))
    )
    filled_date = date_add("_start", col("_offset"))
    zero = lit(0).cast(totals.schema[value_col].dataType)
    return exploded.select(
        *by,
        filled_date.alias(date_col),
        when(filled_date == row_date, col(value_col)).otherwise(zero).alias(value_col),
    )

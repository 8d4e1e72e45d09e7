"""Weekly revenue and its cubic trend. Weeks run from Monday to Sunday and are labelled by their end date.

All functions accept sales at any grain. ``by`` fits one series per group in a single pass. Each series has one row per
week, so window partitions are bounded by the number of calendar weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from tillwise.functions.cubic import evaluate_cubic_fit, moments
from tillwise.functions.dates import week_end
from tillwise.functions.measures import sum_columns
from tillwise.operators.frames import scalar_subquery
from tillwise.operators.series import fill_gaps
from tillwise.sources.scratch import materialize

MIN_HISTORY_WEEKS = 5
HORIZON_WEEKS = 8

# Dashboard labels for actual and forecast weeks.
ACTUAL, PREDICTED = "Real", "Previsto"


def _weekly_totals(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    return sales.groupBy(*by, week_end("order_date").alias("week_end")).agg(
        *sum_columns("revenue")
    )


def _weeks_between(start: Column | str, end: Column | str) -> Column:
    return (datediff(end, start) / 7).cast("int")


def _with_week_index(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "week_index",
        _weeks_between(F.min("week_end").over(Window.partitionBy(*by)), "week_end"),
    )


def _clip_at_zero(revenue: Column) -> Column:
    return greatest(revenue, lit(0.0))


def weekly_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return weekly revenue from each series' first sale to its last, zero-filled and with a 0-based ``week_index``."""
    weekly_df = fill_gaps(
        _weekly_totals(sales, by), "week_end", "revenue", step=7, by=by
    )
    return _with_week_index(weekly_df, by).select(
        *by, "week_end", "week_index", "revenue"
    )


def revenue_forecast(
    sales: DataFrame, horizon: int = HORIZON_WEEKS, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``weekly_revenue`` with its fitted ``trend``, followed by ``horizon`` forecast weeks.

    Forecasts are clipped at zero, but fitted historical values may be negative. Series shorter than
    ``MIN_HISTORY_WEEKS`` are omitted.
    """
    series_window = Window.partitionBy(*by)
    fitted_df = (
        weekly_revenue(sales, by)
        .select(
            "*",
            count("*").over(series_window).alias("weeks"),
            *moments("week_index", "revenue", series_window),
        )
        .filter(col("weeks") >= MIN_HISTORY_WEEKS)
    )
    # Explode the last row of each series into itself plus one row per forecast week.
    max_ahead = when(col("week_index") == col("weeks") - 1, horizon).otherwise(0)
    weeks_ahead = col("ahead")
    trend = col("trend")
    forecast_df = fitted_df.withColumn(
        "ahead", explode(sequence(lit(0), max_ahead))
    ).withColumn(
        "trend", evaluate_cubic_fit(col("week_index") + weeks_ahead, col("weeks"))
    )
    is_actual = weeks_ahead == 0
    return forecast_df.select(
        *by,
        date_add("week_end", weeks_ahead * 7).alias("week_end"),
        when(is_actual, ACTUAL).otherwise(PREDICTED).alias("kind"),
        when(is_actual, col("week_index")).alias("week_index"),
        when(is_actual, col("revenue").cast("double"))
        .otherwise(_clip_at_zero(trend))
        .alias("revenue"),
        when(is_actual, trend).otherwise(_clip_at_zero(trend)).alias("trend"),
    )


def revenue_trend(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return only the historical rows of ``revenue_forecast``."""
    return revenue_forecast(sales, horizon=0, by=by).drop("kind")


def forecast_per_series(
    sales: DataFrame, by: Sequence[str], horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast a large number of series over the same ``horizon`` weeks, starting after the latest sale overall.

    Each series' history starts at its own first sale. Weeks without sales contribute nothing to the regression sums,
    so they count towards the history length but are never generated as rows.
    """
    weekly_df = materialize(_weekly_totals(sales, by))
    series_df = (
        _with_week_index(weekly_df, by)
        .groupBy(*by)
        .agg(F.min("week_end").alias("first_week"), *moments("week_index", "revenue"))
        .withColumn("last_week", scalar_subquery(weekly_df, F.max("week_end")))
        .withColumn("history_weeks", _weeks_between("first_week", "last_week") + 1)
        .filter(col("history_weeks") >= MIN_HISTORY_WEEKS)
    )
    weeks_ahead = col("ahead")
    history_weeks = col("history_weeks")
    return series_df.withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon), lit(1)))
    ).select(
        *by,
        date_add("last_week", weeks_ahead * 7).alias("week_end"),
        "history_weeks",
        _clip_at_zero(
            evaluate_cubic_fit(history_weeks - 1 + weeks_ahead, history_weeks)
        ).alias("forecast"),
    )


def forecast_backtest(
    sales: DataFrame, by: Sequence[str] = (), horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Run an expanding-window backtest and return the error per series and forecast horizon.

    Every week with enough history and ``horizon`` subsequent weeks is a forecast origin. ``cubic_error`` is the mean
    absolute error of the model fitted up to the origin, and ``naive_error`` is that of repeating the origin's revenue.
    Every series is padded to the full date range of ``sales``. Running sums fit all origins in a single pass.
    """
    totals = materialize(_weekly_totals(sales, by))
    first_week = scalar_subquery(totals, F.min("week_end"))
    last_week = scalar_subquery(totals, F.max("week_end"))
    weekly_df = _with_week_index(
        fill_gaps(totals, "week_end", "revenue", 7, by, first_week, last_week), by
    )
    expanding_window = Window.partitionBy(*by).orderBy("week_end")
    revenue = col("revenue").cast("double")
    origins_df = weekly_df.select(
        *by,
        (col("week_index") + 1).alias("weeks"),
        revenue.alias("naive"),
        collect_list(revenue)
        .over(expanding_window.rowsBetween(1, horizon))
        .alias("outcomes"),
        *moments("week_index", "revenue", expanding_window),
    ).filter((col("weeks") >= MIN_HISTORY_WEEKS) & (size("outcomes") == horizon))
    holdout_df = origins_df.select(
        "*", posexplode("outcomes").alias("skipped", "outcome")
    )
    cubic_forecast = _clip_at_zero(
        evaluate_cubic_fit(col("weeks") + col("skipped"), col("weeks"))
    )
    return holdout_df.groupBy(*by, (col("skipped") + 1).alias("horizon")).agg(
        count("*").cast("int").alias("origins"),
        avg(F.abs(cubic_forecast - col("outcome"))).alias("cubic_error"),
        avg(F.abs(col("naive") - col("outcome"))).alias("naive_error"),
    )

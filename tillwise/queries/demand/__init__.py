"""Revenue and demand time series: weekly forecasts, seasonality, growth and market events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import demand, forecast
from tillwise.operators.finance import daily_revenue
from tillwise.queries.inputs import (
    FilterValue,
    open_sold_lines,
    open_sold_orders,
    open_table,
    open_tables,
)
from tillwise.schema import MARKET_EVENTS, ORDERS


def weekly_revenue(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Aggregate revenue by week, filling in missing weeks."""
    return forecast.weekly_revenue(open_sold_orders(spark, data_dir, **selection))


def revenue_forecast(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return weekly revenue with a cubic trend extrapolated eight weeks ahead."""
    return forecast.revenue_forecast(open_sold_orders(spark, data_dir, **selection))


def revenue_trend_by_channel(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Return weekly revenue with a cubic trend fitted per sales channel."""
    return forecast.revenue_trend(
        open_sold_orders(spark, data_dir, **selection), by=["channel"]
    )


def forecast_by_product(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Forecast the next eight weeks of revenue for each product."""
    return forecast.forecast_per_series(
        open_sold_lines(spark, data_dir, **selection), by=["product_id"]
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Backtest the forecast per state, comparing its error with a naive baseline that repeats the last week."""
    return forecast.forecast_backtest(
        open_sold_orders(spark, data_dir, **selection), by=["state"]
    )


def seasonal_adjust(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Adjust daily revenue for expected seasonal and weekend effects."""
    return demand.adjust_for_seasonality(
        daily_revenue(open_sold_orders(spark, data_dir, **selection))
    )


def growth_adjust(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Adjust daily revenue for annual growth so that years are comparable."""
    return demand.adjust_for_growth(
        daily_revenue(open_sold_orders(spark, data_dir, **selection))
    )


def event_impact(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Compare daily revenue during each campaign or outage with revenue on days without events."""
    events = open_table(spark, data_dir, MARKET_EVENTS)
    return demand.event_impact(
        daily_revenue(open_sold_orders(spark, data_dir, **selection)), events
    )


def demand_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily orders with the baseline predicted from seasonality, growth and known events."""
    return demand.demand_vs_baseline(
        demand.daily_demand(*open_tables(spark, data_dir, ORDERS, MARKET_EVENTS))
    )


def fit_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate growth, weekend, seasonal and event multipliers from observed orders."""
    return demand.fit_demand_factors(
        demand.daily_demand(*open_tables(spark, data_dir, ORDERS, MARKET_EVENTS))
    )

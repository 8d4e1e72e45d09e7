from datetime import timedelta

import numpy as np
import pytest

from tests.builders import day, sold_orders
from tests.support import rows
from tillwise.operators import forecast

FIRST_SUNDAY = day("2024-01-07")


def make_weekly_sales(spark, *series):
    """Build weekly sales with one revenue series per customer ID. None marks a week without sales."""
    return sold_orders(
        spark,
        [
            (key, FIRST_SUNDAY + timedelta(weeks=week), revenue)
            for key, revenues in enumerate(series)
            for week, revenue in enumerate(revenues)
            if revenue is not None
        ],
    )


def extrapolate(history, steps: int = 8) -> np.ndarray:
    return np.polyval(
        np.polyfit(np.arange(len(history)), history, 3), np.arange(steps) + len(history)
    ).clip(0)


def test_weeks_end_on_sunday_and_gaps_are_zero_filled(spark):
    weekly_df = forecast.weekly_revenue(
        sold_orders(
            spark, [(1, "2024-01-07", 10), (1, "2024-01-08", 20), (1, "2024-01-22", 30)]
        )
    )
    assert [(sunday.day, *rest) for sunday, *rest in rows(weekly_df)] == [
        (7, 0, 10),
        (14, 1, 20),
        (21, 2, 0),
        (28, 3, 30),
    ]


def test_cubic_history_is_extrapolated_exactly(spark):
    result = rows(
        forecast.revenue_forecast(make_weekly_sales(spark, [0, 1, 8, 27, 64]))
    )
    assert [row[:3] for row in result] == [
        (
            FIRST_SUNDAY + timedelta(weeks=week),
            *(("Real", week) if week < 5 else ("Previsto", None)),
        )
        for week in range(13)
    ]
    assert [row[3:] for row in result] == [
        pytest.approx((week**3, week**3), abs=1e-9) for week in range(13)
    ]


def test_predictions_are_clipped_at_zero_but_fitted_values_are_not(spark):
    history = [0, 0, 100, 0, 0]
    trend = [
        value
        for _, value in rows(
            forecast.revenue_forecast(make_weekly_sales(spark, history)),
            "week_end",
            "trend",
        )
    ]
    assert trend[0] < 0
    assert trend == pytest.approx(
        [*np.polyval(np.polyfit(range(5), history, 3), range(5)), *[0] * 8]
    )


def test_forecast_is_empty_with_only_four_weeks_of_history(spark):
    assert forecast.revenue_forecast(make_weekly_sales(spark, [1, 2, 3, 4])).isEmpty()


def test_each_series_spans_its_first_week_to_global_last_week(spark):
    sales = make_weekly_sales(
        spark, [3, None, 9, 4, 1, 20, 50], [None, None, 5, 70], [None, None, None, 8]
    )
    result = rows(forecast.forecast_per_series(sales, by=["customer_id"]))
    sundays = [FIRST_SUNDAY + timedelta(weeks=week) for week in range(7, 15)]
    assert [row[:3] for row in result] == [
        (key, sunday, weeks) for key, weeks in ((0, 7), (1, 5)) for sunday in sundays
    ]
    expected = [*extrapolate([3, 0, 9, 4, 1, 20, 50]), *extrapolate([5, 70, 0, 0, 0])]
    assert [row[3] for row in result] == pytest.approx(expected)


def test_backtest_matches_refitting_at_every_origin(spark):
    history = np.random.default_rng(2).integers(0, 1000, 20)
    actuals = {origin: history[origin + 1 : origin + 9] for origin in range(4, 12)}
    cubic_mae = np.mean(
        [
            abs(extrapolate(history[: origin + 1]) - actual)
            for origin, actual in actuals.items()
        ],
        axis=0,
    )
    naive_mae = np.mean(
        [abs(history[origin] - actual) for origin, actual in actuals.items()], axis=0
    )
    result = rows(
        forecast.forecast_backtest(make_weekly_sales(spark, history.tolist()))
    )
    assert result == [
        pytest.approx((step + 1, 8, cubic_mae[step], naive_mae[step]))
        for step in range(8)
    ]


@pytest.mark.parametrize(("weeks", "origins"), [(12, []), (13, [(1,)] * 8)])
def test_backtest_requires_five_training_weeks_and_eight_holdout_weeks(
    spark, weeks, origins
):
    assert (
        rows(
            forecast.forecast_backtest(make_weekly_sales(spark, range(weeks))),
            "origins",
        )
        == origins
    )

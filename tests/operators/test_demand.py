from datetime import timedelta

import pytest

from tests import builders as build
from tests.builders import day, event, sold_orders
from tests.support import rows
from tillwise.functions.seasons import Season
from tillwise.operators import demand
from tillwise.operators.finance import daily_revenue
from tillwise.schema import MARKET_EVENTS, ORDERS


def compute_daily_demand(spark, orders_by_day: dict[str, int], events=()):
    order_dates = [
        date_str for date_str, count in orders_by_day.items() for _ in range(count)
    ]
    orders = build.make_df(
        spark,
        ORDERS,
        [
            build.order(key, order_date=date_str)
            for key, date_str in enumerate(order_dates)
        ],
    )
    return demand.daily_demand(orders, build.make_df(spark, MARKET_EVENTS, events))


def test_adjustments_accept_custom_seasons_and_growth_rate(spark):
    daily_df = daily_revenue(sold_orders(spark, [(1, "2024-01-01", 160)]))
    adjusted_df = demand.adjust_for_seasonality(
        daily_df, seasons=[Season("new_year", 4.0, month=1, last_day=1)]
    )
    assert rows(adjusted_df) == [(day("2024-01-01"), "new_year", 4.0, 160, 40.0)]
    assert rows(
        demand.adjust_for_growth(daily_df, rate=1.0, start=day("2020-01-01")),
        "adjusted_revenue",
    ) == [(10.0,)]


def test_event_window_is_half_open_and_includes_days_without_sales(spark):
    daily_df = daily_revenue(
        sold_orders(
            spark, [(1, "2024-03-01", 10), (1, "2024-03-02", 80), (1, "2024-03-04", 30)]
        )
    )
    events = [
        event(1, "viral", "2024-03-02", "2024-03-04"),
        event(2, None, "2024-03-01", None),
    ]
    impact = demand.event_impact(daily_df, build.make_df(spark, MARKET_EVENTS, events))
    assert rows(impact) == [
        (1, "viral", 2, 40.0, 20.0, 2.0),
        (2, None, 0, None, 20.0, None),
    ]


def test_baseline_is_null_without_event_free_days(spark):
    events = build.make_df(
        spark, MARKET_EVENTS, [event(1, "viral", "2000-01-01", "2100-01-01")]
    )
    impact = demand.event_impact(
        daily_revenue(sold_orders(spark, [(1, "2024-03-01", 10)])), events
    )
    assert rows(impact) == [(1, "viral", 1, 10.0, None, None)]


def test_overlapping_events_resolve_by_earliest_start_then_lowest_id(spark):
    events = [
        event(key, event_type, start, "2024-03-07")
        for key, event_type, start in [
            (1, "marketing", "2024-03-06"),
            (3, "site_down", "2024-03-05"),
            (2, "viral", "2024-03-05"),
        ]
    ]
    daily_df = compute_daily_demand(spark, {"2024-03-04": 2, "2024-03-06": 8}, events)
    comparison_df = demand.demand_vs_baseline(daily_df, base=2.0, rate=0.0)
    assert [row[1:] for row in rows(comparison_df)] == [
        (2, None, 2.0, 0.0),
        (0, 2, 4.0, -2.0),
        (8, 2, 4.0, 2.0),
    ]


def test_fit_recovers_known_factors_and_excludes_outage(spark):
    counts = {
        f"2024-03-{day_num:02d}": (
            6 if day(f"2024-03-{day_num:02d}").weekday() >= 5 else 4
        )
        for day_num in range(1, 29)
    }
    counts.update({"2024-03-12": 12, "2024-03-20": 0})
    events = [
        event(1, "viral", "2024-03-12", "2024-03-13"),
        event(2, "site_down", "2024-03-20", "2024-03-21"),
    ]
    fitted = {
        term: rest
        for term, *rest in rows(
            demand.fit_demand_factors(compute_daily_demand(spark, counts, events))
        )
    }
    for term, expected in {
        "base": [28, 4],
        "growth": [27, 1],
        "weekend": [8, 1.5],
        "viral": [1, 3],
    }.items():
        assert fitted[term] == pytest.approx(expected)
    assert (fitted["site_down"], fitted["christmas"]) == ([1, None], [0, None])


@pytest.mark.parametrize(
    "counts",
    [
        {"2024-01-06": 3},
        {"2024-01-05": 1, "2024-01-06": 30},
        {"2024-03-04": 1, "2024-03-05": 30},
        {f"2024-01-{day_num:02d}": 3 for day_num in range(1, 20)},
    ],
)
def test_fit_handles_history_too_short_to_identify_terms(spark, counts):
    assert (
        dict(
            rows(
                demand.fit_demand_factors(compute_daily_demand(spark, counts)),
                "term",
                "factor",
            )
        )["base"]
        > 0
    )


def test_collinear_event_and_season_do_not_affect_other_factors(spark):
    dates = [day("2024-11-01") + timedelta(days=offset) for offset in range(30)]
    counts = {
        str(date): 2 * (3 if date.day >= 20 else 1) * (2 if date.weekday() >= 5 else 1)
        for date in dates
    }
    events = [event(1, "marketing", "2024-11-20", "2024-12-01")]
    factors = dict(
        rows(
            demand.fit_demand_factors(compute_daily_demand(spark, counts, events)),
            "term",
            "factor",
        )
    )
    assert [factors["base"], factors["growth"], factors["weekend"]] == pytest.approx(
        [2, 1, 2]
    )
    assert factors["black_friday"] * factors["marketing"] == pytest.approx(3)

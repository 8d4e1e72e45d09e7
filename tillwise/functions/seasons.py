"""Daily demand factors: retail seasonality, yearly growth and market events."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, greatest, lit, weekday, when

from tillwise.functions.dates import is_weekend, years_since
from tillwise.functions.rules import first_match


class Season(NamedTuple):
    """An inclusive range of days within one month, during which baseline demand is multiplied by ``factor``."""

    name: str
    factor: float
    month: int
    first_day: int = 1
    last_day: int = 31
    mondays_only: bool = False

    def covers(self, day: Column | str) -> Column:
        in_range = (F.month(day) == self.month) & dayofmonth(day).between(
            self.first_day, self.last_day
        )
        return in_range & (weekday(day) == 0) if self.mondays_only else in_range


# Planning assumptions: demand multipliers for seasons, weekends and market events, plus the yearly growth rate.
SEASONS = (
    Season("january", 0.6, month=1),
    Season("anniversary", 1.5, month=5),
    Season("black_friday", 3.325, month=11, first_day=20, last_day=30),
    Season("cyber_monday", 2.75, month=12, first_day=1, last_day=7, mondays_only=True),
    Season("christmas", 2.0, month=12, first_day=10, last_day=24),
    Season("after_christmas", 0.25, month=12, first_day=25, last_day=31),
)
WEEKEND_FACTOR = 1.15
MIN_SEASON_FACTOR = 0.5
EVENT_FACTORS = {
    "viral": 2.0,
    "marketing": 1.8,
    "site_down": 0.3,
    "logistics_crisis": 0.5,
}
YEARLY_GROWTH = 0.12


def season_name(day: Column | str, seasons: Sequence[Season] = SEASONS) -> Column:
    return first_match(
        ((season.covers(day), season.name) for season in seasons), "regular"
    )


def season_factor(day: Column | str, seasons: Sequence[Season] = SEASONS) -> Column:
    """Return the seasonal factor times the weekend factor, clamped to at least ``MIN_SEASON_FACTOR``."""
    base_factor = first_match(
        ((season.covers(day), season.factor) for season in seasons), 1.0
    )
    weekend_factor = when(is_weekend(day), WEEKEND_FACTOR).otherwise(1.0)
    return greatest(base_factor * weekend_factor, lit(MIN_SEASON_FACTOR))


def growth_factor(
    start: Column | str, day: Column | str, rate: float = YEARLY_GROWTH
) -> Column:
    """Return the compound growth factor from ``start`` to ``day``, which is 1 on the start date."""
    return F.pow(lit(1 + rate), years_since(start, day))

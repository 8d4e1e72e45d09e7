from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from tests.builders import day, instant
from tests.support import settings
from tillwise import schema
from tillwise.functions import cubic, dates, draws, seasons
from tillwise.functions.measures import safe_divide
from tillwise.functions.parsing import parse_strict
from tillwise.functions.regions import STATES_BY_REGION, region_of_state
from tillwise.functions.rules import all_matches, first_match, lookup


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, dtype: str, values) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def test_region_lookup_requires_exact_state_code(evaluate):
    assert (
        len({state for states in STATES_BY_REGION.values() for state in states}) == 27
    )
    assert evaluate(
        region_of_state("x"), "string", ["SP", "DF", "sp", " RJ", "", None]
    ) == ["Sudeste", "Centro-Oeste", *[None] * 4]


def test_week_end_returns_sunday(evaluate):
    days = map(day, ["2024-01-07", "2024-01-08", "2024-12-30"])
    assert evaluate(dates.week_end("x"), "date", days) == [
        day("2024-01-07"),
        day("2024-01-14"),
        day("2025-01-05"),
    ]


def test_calendar_months_between_counts_month_boundaries(evaluate):
    months = dates.calendar_months_between(lit(day("2024-01-31")), "x")
    assert evaluate(
        months, "date", map(day, ["2024-01-01", "2024-02-01", "2025-01-01"])
    ) == [0, 1, 12]


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Pacific/Kiritimati"])
def test_to_utc_date_ignores_session_time_zone(spark, evaluate, zone):
    timestamps = map(
        instant,
        [
            "2024-03-01 23:59:59.999999",
            "2024-03-02 00:00",
            "1969-12-31 23:59:59.999999",
        ],
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(dates.to_utc_date("x"), "timestamp", timestamps) == [
            day("2024-03-01"),
            day("2024-03-02"),
            day("1969-12-31"),
        ]


def test_season_bounds_are_inclusive_and_floor_applies_after_weekend_factor(evaluate):
    expected = {
        "2024-11-19": ("regular", 1.0),
        "2024-11-20": ("black_friday", 3.325),
        "2024-11-30": ("black_friday", 3.325 * 1.15),
        "2024-12-02": ("cyber_monday", 2.75),
        "2024-12-03": ("regular", 1.0),
        "2024-12-09": ("regular", 1.0),
        "2024-12-24": ("christmas", 2.0),
        "2024-12-28": ("after_christmas", 0.5),
        "2025-01-05": ("january", 0.6 * 1.15),
        "2025-05-01": ("anniversary", 1.5),
    }
    name_and_factor = struct(seasons.season_name("x"), seasons.season_factor("x"))
    assert evaluate(name_and_factor, "date", map(day, expected)) == list(
        expected.values()
    )


def test_growth_factor_compounds_from_start_date(evaluate):
    factor = seasons.growth_factor(lit(day("2020-01-01")), "x")
    assert evaluate(
        factor, "date", map(day, ["2020-01-01", "2024-01-01"])
    ) == pytest.approx([1, 1.12**4])


@pytest.mark.parametrize(
    ("dtype", "well_formed", "malformed"),
    [
        (
            schema.QUANTITY,
            {"007": 7, "-1": -1, "999999999": 999999999},
            ["", "+1", "1.0", " 1", "1\n", "1e3", "1234567890", "٣"],
        ),
        (
            schema.PRICE,
            {"-0.00": 0, "1.5": Decimal("1.5")},
            ["1.", ".5", "1.505", "12,90", "NaN", "123456789"],
        ),
        (schema.DISCOUNT, {"999.99": Decimal("999.99")}, ["1000"]),
        (
            schema.DAY,
            {"2024-02-29": day("2024-02-29")},
            ["2023-02-29", "2024-1-01", "2024-01-01 ", "2024", "0000-01-01"],
        ),
    ],
)
def test_parse_strict_returns_null_unless_entire_string_is_valid(
    evaluate, dtype, well_formed, malformed
):
    parsed = evaluate(parse_strict("x", dtype), "string", [*well_formed, *malformed])
    assert parsed == [*well_formed.values(), *[None] * len(malformed)]


def test_safe_divide_returns_null_for_zero_or_null_denominator(evaluate):
    assert evaluate(safe_divide(lit(1), "x"), "int", [4, 0, None]) == [0.25, None, None]


def test_rule_matching_and_lookup(evaluate):
    rules = [(col("x") > 1, "large"), (col("x") > 0, "positive")]
    assert evaluate(first_match(rules, "other"), "int", [2, 1, 0, None]) == [
        "large",
        "positive",
        "other",
        "other",
    ]
    assert evaluate(all_matches(rules), "int", [2, 1, None]) == [
        ["large", "positive"],
        ["positive"],
        [],
    ]
    assert evaluate(lookup("x", {"a": 1}, 0), "string", ["a", "A", None]) == [1, 0, 0]
    assert evaluate(lookup("x", {}, 0), "string", ["a"]) == [0]


def test_draws_are_uniform_and_independent_across_seeds_salts_and_adjacent_keys(spark):
    variants = [(1, "a", "id"), (2, "a", "id"), (1, "b", "id"), (1, "a", col("id") + 1)]
    samples = np.array(
        spark.range(20_000)
        .select([draws.uniform(*variant) for variant in variants])
        .collect()
    )
    assert 0 < samples.min() and samples.max() < 1
    assert np.abs(np.histogram(samples[:, 0], 10, (0, 1))[0] - 2000).max() < 200
    assert np.abs(np.corrcoef(samples.T) - np.eye(4)).max() < 0.03


@pytest.mark.parametrize("points", [4, 5, 130, 2000])
def test_cubic_fit_matches_numpy_least_squares_including_extrapolation(spark, points):
    y = np.random.default_rng(points).uniform(0, 1e8, points)
    moments_df = spark.createDataFrame(enumerate(y.tolist()), "x int, y double").agg(
        *cubic.moments("x", "y")
    )
    xs = [0, points // 2, points + 7]
    fitted = moments_df.select(
        [cubic.evaluate_cubic_fit(lit(x), lit(points)) for x in xs]
    ).first()
    assert list(fitted) == pytest.approx(
        np.polynomial.Polynomial.fit(np.arange(points), y, 3)(np.array(xs)), rel=1e-11
    )

"""Check ranking, quantiles, salted totals, gap filling and connected components against brute-force results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, lit

from tests.builders import day
from tests.support import rows, settings
from tillwise.operators.components import connected_components
from tillwise.operators.frames import latest_per_key
from tillwise.operators.quantiles import exact_quantile
from tillwise.operators.ranking import (
    top_k,
    top_k_per_group,
    with_row_numbers,
    with_running_total,
)
from tillwise.operators.series import fill_gaps
from tillwise.operators.skew import distinct_keys, add_group_totals, add_match_flag


@pytest.fixture(autouse=True, scope="module")
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_have_no_gaps_across_partitions(spark):
    values = random.Random(1).sample(range(-(2**60), 2**60), 3000)
    records = [
        ("same" if index % 3 == 0 else f"name {value % 50}", value)
        for index, value in enumerate(values)
    ]
    numbered_df = with_row_numbers(
        spark.createDataFrame(records, "name string, value long"),
        "place",
        "name",
        "value",
    )
    assert rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted(records), start=1)
    ]


def test_running_total_accumulates_across_partitions(spark):
    amounts = [random.Random(key).randrange(-5, 100) for key in range(2000)]
    totals_df = with_running_total(
        spark.createDataFrame(enumerate(amounts), "key int, amount long"),
        "total",
        "amount",
        "key",
    )
    assert rows(totals_df, "key", "total") == list(enumerate(accumulate(amounts)))


def test_top_k_returns_all_rows_when_fewer_than_k(spark):
    assert rows(top_k(spark.range(2), 5, desc("id"))) == [(0, 2), (1, 1)]


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group_below_and_above_window_group_limit_threshold(spark, k):
    df = spark.range(3000).withColumn("hot", col("id") >= 10)
    expected = [(key, False, 10 - key) for key in range(max(10 - k, 0), 10)]
    expected += [(key, True, 3000 - key) for key in range(3000 - k, 3000)]
    assert rows(top_k_per_group(df, ["hot"], k, desc("id"))) == expected


@hypothesis_settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9) | st.integers(0, 3), st.integers(1, 30)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([0, 0.25, 0.5, 0.95, 0.99, 1]),
)
def test_weighted_quantile_matches_numpy(spark, weighted_cents, q):
    weighted_values = [(cents / 100, weight) for cents, weight in weighted_cents]
    result = exact_quantile(
        spark.createDataFrame(weighted_values, "x double, n long"), "x", q, weight="n"
    ).first()
    values = np.repeat(*zip(*weighted_values))
    assert result.value_count == len(values)
    assert result.quantile == pytest.approx(np.quantile(values, q), rel=1e-12, abs=1e-6)


def test_grouped_quantile_ignores_nulls_and_is_exact_at_integer_rank(spark):
    values = (
        [("a", x) for x in (1.0, 2.0, 10.01, None)]
        + [("b", 1e6 + x / 100) for x in range(21)]
        + [("c", None)]
    )
    result = exact_quantile(
        spark.createDataFrame(values, "g string, x double"), "x", 0.95, by=["g"]
    )
    assert rows(result) == [("a", 3, pytest.approx(9.209)), ("b", 21, 1e6 + 0.19)]


def test_supports_different_quantile_per_group(spark):
    df = spark.range(202).selectExpr("if(id % 2 = 0, 'a', 'b') AS g", "id div 2 AS x")
    assert rows(exact_quantile(df, "x", {"a": 0.5, "b": 0.995}, by=["g"])) == [
        ("a", 101, 50),
        ("b", 101, 99.5),
    ]


def test_rejects_quantile_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantile(spark.range(1), "id", 95)


def test_group_totals_are_joined_without_dropping_or_duplicating_rows(spark):
    keys = [
        None if index % 10 == 0 else 0 if index % 2 else index % 400
        for index in range(1000)
    ]
    df = spark.createDataFrame(enumerate(keys), "id int, key int")
    group_sizes = Counter(keys)
    totals_df = add_group_totals(
        df, "key", count("*").alias("n"), spread_by="id", having=col("n") > 2
    )
    assert rows(totals_df, "id", "n") == [
        (index, group_sizes[key] if key is not None and group_sizes[key] > 2 else None)
        for index, key in enumerate(keys)
    ]


def test_match_flag_is_never_null_and_does_not_duplicate_rows(spark):
    keys = distinct_keys(spark.createDataFrame([(1,), (1,), (None,)], "id int"))
    flagged_df = add_match_flag(
        spark.createDataFrame([(1,), (2,), (None,)], "id int"), "id", keys, "found"
    )
    assert rows(flagged_df) == [(None, False), (1, True), (2, False)]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    versions = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")],
        "k int, v int, x string",
    )
    assert rows(latest_per_key(versions, ["k"], "v")) == [(1, 2, None), (2, 1, "only")]


def test_fill_gaps_fills_missing_dates_and_pads_to_bounds(spark):
    totals = spark.createDataFrame(
        [
            ("a", day("2024-01-02"), 5),
            ("a", day("2024-01-04"), 7),
            ("b", day("2024-01-01"), 1),
        ],
        "g string, d date, n long",
    )
    assert [n for *_, n in rows(fill_gaps(totals, "d", "n", by=["g"]))] == [5, 0, 7, 1]
    padded_df = fill_gaps(
        totals,
        "d",
        "n",
        by=["g"],
        first=lit(day("2024-01-01")),
        last=lit(day("2024-01-05")),
    )
    assert [n for *_, n in rows(padded_df)] == [0, 5, 0, 7, 0, 1, 0, 0, 0, 0]


def expected_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_connected_components_on_paths_stars_loops_and_random_edges(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(-100, 200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        *((rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)),
        *[(7000, 7000), (7001, 7002), (7002, 7001)],
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert rows(components) == expected_components(edges)

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.builders import customer, order, make_shop
from tests.support import rows, settings
from tillwise.operators import sampling


def assert_frequencies(counts: Counter, trials: int, probabilities: dict) -> None:
    assert set(counts) <= set(probabilities)
    for outcome, prob in probabilities.items():
        assert abs(counts[outcome] - trials * prob) <= 4 * math.sqrt(
            trials * prob * (1 - prob)
        )


def test_weighted_sample_matches_sequential_sampling_without_replacement(spark):
    candidates = spark.range(4 * 3000).selectExpr(
        "id", "id div 4 AS urn", "array(6, 3, 1, 0)[id % 4] AS weight"
    )
    sample_df = sampling.weighted_sample(candidates, "id", "weight", k=2, by=["urn"])
    exclusion_probs = {
        6: 0.3 * 1 / 7 + 0.1 * 3 / 9,
        3: 0.6 * 1 / 4 + 0.1 * 6 / 9,
        1: 0.6 * 3 / 4 + 0.3 * 6 / 7,
    }
    counts = Counter(weight for (weight,) in rows(sample_df, "weight"))
    assert_frequencies(
        counts, 3000, {weight: 1 - prob for weight, prob in exclusion_probs.items()}
    )
    assert rows(
        sampling.weighted_sample(candidates.repartition(5), "id", "weight", 2, ["urn"])
    ) == rows(sample_df)


def test_ungrouped_sample_returns_k_distinct_rows(spark):
    assert (
        sampling.weighted_sample(spark.range(100), "id", lit(1), k=7).distinct().count()
        == 7
    )


def test_assignment_follows_skewed_weights_regardless_of_partitioning(spark):
    weights = {key: (40.0, 0.1, 1.0, 0.0, 2.5)[key % 5] for key in range(20)}
    choices = spark.createDataFrame(weights.items(), "choice int, weight double")
    ids_df = spark.range(40_000)
    assignments = rows(
        sampling.weighted_assign(ids_df, "id", choices, "choice", "weight"),
        "id",
        "choice",
    )
    assert [row_id for row_id, _ in assignments] == list(range(40_000))
    probabilities = {
        key: weight / sum(weights.values()) for key, weight in weights.items()
    }
    assert_frequencies(
        Counter(choice for _, choice in assignments), 40_000, probabilities
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rerun_df = sampling.weighted_assign(
            ids_df.repartition(3), "id", choices.repartition(5), "choice", "weight"
        )
        assert rows(rerun_df, "id", "choice") == assignments


def test_no_offers_are_assigned_without_products(spark):
    assert sampling.assign_product_offers(*make_shop(spark, products=[])[:2]).isEmpty()


def test_split_assignment_is_stable_when_rows_are_added_or_removed(spark):
    shares = {"never": 0, "treatment": 1, "control": 3}
    assignments = dict(rows(sampling.weighted_split(spark.range(10_000), "id", shares)))
    assert_frequencies(
        Counter(assignments.values()), 10_000, {"treatment": 0.25, "control": 0.75}
    )
    assert (
        dict(
            rows(sampling.weighted_split(spark.range(5, 10_000, 7, 3), "id", shares))
        ).items()
        <= assignments.items()
    )
    assert (
        dict(rows(sampling.weighted_split(spark.range(10_000), "id", shares, seed=1)))
        != assignments
    )


@pytest.mark.parametrize("shares", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_split_rejects_invalid_shares(spark, shares):
    with pytest.raises(ValueError, match="Shares"):
        sampling.weighted_split(spark.range(1), "id", shares)


def test_orders_before_signup_do_not_count_toward_cap(spark):
    order_dates = {1: "2024-01-09", 2: "2024-01-12", 4: "2024-01-10", 3: "2024-01-10"}
    shop = make_shop(
        spark,
        [customer(1, created_at="2024-01-10")],
        orders=[
            order(key, order_date=date_str) for key, date_str in order_dates.items()
        ],
    )
    assert rows(
        sampling.cap_purchases(shop.orders, shop.customers, 2),
        "order_id",
        "purchase_number",
    ) == [(3, 1), (4, 2)]


@pytest.mark.parametrize("scale", [1e-9, 1e15])
def test_assignment_is_invariant_to_weight_scale(spark, scale):
    choices = spark.createDataFrame(
        [("a", scale), ("b", 3 * scale), ("c", 0.0)], "choice string, weight double"
    )
    assigned_df = sampling.weighted_assign(
        spark.range(4000), "id", choices, "choice", "weight"
    )
    assert assigned_df.count() == 4000
    assert_frequencies(
        Counter(choice for (choice,) in rows(assigned_df, "choice")),
        4000,
        {"a": 0.25, "b": 0.75},
    )

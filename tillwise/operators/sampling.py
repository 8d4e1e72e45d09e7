"""Sampling for campaigns and experiments. Results are deterministic for a given seed, regardless of data layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
)

from tillwise.functions.draws import DEFAULT_SEED, uniform
from tillwise.functions.measures import as_column
from tillwise.functions.rules import first_match, lookup
from tillwise.operators.ranking import top_k_per_group, with_running_total
from tillwise.operators.rfm import LOYAL, VIP

# Relative sampling weights by customer segment and by product lifecycle stage.
SEGMENT_WEIGHTS = {VIP: 15, LOYAL: 5}
LIFECYCLE_WEIGHTS = {"Viral": 5.0, "Stable": 1.0, "Obsolete": 0.1}

_MAX_TOTAL_WEIGHT = 2**52


def weighted_sample(
    df: DataFrame,
    key: str,
    weight: Column | str,
    k: int,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``k`` rows per group without replacement, with probability proportional to ``weight``.

    Each row gets an exponentially distributed sort key with its weight as the rate, and the smallest keys are selected
    (Efraimidis and Spirakis, 2006). Rows without a positive weight are never sampled.
    """
    rate = as_column(weight)
    scored = df.filter(rate > 0).withColumn(
        "_wait", -log(uniform(seed, "sample", key)) / rate
    )
    return top_k_per_group(scored, by, k, "_wait", key).drop("_wait", "place")


def weighted_assign(
    df: DataFrame,
    key: str,
    choices: DataFrame,
    choice_key: str,
    weight: Column | str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Join each row to one row of ``choices``, sampled with replacement in proportion to ``weight``.

    Positive weights are scaled to integers of at least 1, and their cumulative sum gives each choice an interval. Each
    row draws a random integer and is assigned the choice whose interval contains it. The range is split into about one
    bucket per choice, so the lookup is an equi-join and neither side needs to be small.
    """
    eligible = choices.withColumn("_weight", as_column(weight).cast("double")).filter(
        "_weight > 0"
    )
    max_weight, num_choices = eligible.agg(F.max("_weight"), count("*")).first()
    scaled_weight = F.round(
        col("_weight") / max_weight * (_MAX_TOTAL_WEIGHT // max(num_choices, 1))
    ).cast("long")
    eligible = eligible.withColumn("_tickets", greatest(scaled_weight, lit(1)))
    intervals = with_running_total(eligible, "_end", "_tickets", choice_key).withColumn(
        "_start", expr("_end - _tickets")
    )
    total_weight = intervals.agg(F.max("_end")).first()[0] or 1
    bucket_width = total_weight // max(num_choices, 1)

    bucket_ids = expr(
        f"sequence(_start div {bucket_width}, (_end - 1) div {bucket_width})"
    )
    bucketed_intervals = intervals.withColumn("_bucket", explode(bucket_ids))
    draws = df.withColumn(
        "_ticket",
        least(
            floor(uniform(seed, "assign", key) * total_weight), lit(total_weight - 1)
        ),
    )
    return (
        draws.withColumn("_bucket", expr(f"_ticket div {bucket_width}"))
        .join(bucketed_intervals, "_bucket")
        .filter("_start <= _ticket AND _ticket < _end")
        .select(*df.columns, *choices.columns)
    )


def weighted_split(
    df: DataFrame,
    key: str,
    shares: Mapping[str, float],
    output_col: str = "test_group",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a column that assigns each row to a group in proportion to ``shares``, independently of other rows."""
    total = sum(shares.values())
    if total <= 0 or min(shares.values()) < 0:
        raise ValueError(
            "Shares must not be negative, and at least one must be positive."
        )
    groups = [group for group, share in shares.items() if share > 0]
    bounds = accumulate(shares[group] / total for group in groups[:-1])
    draw = uniform(seed, "split", key)
    rules = [(draw < bound, group) for bound, group in zip(bounds, groups)]
    return df.withColumn(output_col, first_match(rules, groups[-1]))


def sample_campaign_audience(
    segmented: DataFrame, k: int, by: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` buyers per group from the output of ``rfm_segments``, favouring VIP and loyal customers."""
    weighted = segmented.select(
        "customer_id", *by, lookup("segment", SEGMENT_WEIGHTS, 1).alias("weight")
    )
    return weighted_sample(weighted, "customer_id", "weight", k, by, seed)


def assign_product_offers(
    customers: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one product per customer, favouring viral products and heavily downweighting obsolete ones."""
    return weighted_assign(
        customers.selectExpr("id AS customer_id"),
        "customer_id",
        products.selectExpr("id AS product_id", "lifecycle"),
        "product_id",
        lookup("lifecycle", LIFECYCLE_WEIGHTS, 1.0),
        seed,
    )


def cap_purchases(
    orders: DataFrame, customers: DataFrame, max_orders: int
) -> DataFrame:
    """Keep each customer's first ``max_orders`` orders since signup, so large accounts do not dominate an analysis."""
    since_signup = orders.join(
        customers.selectExpr("id AS customer_id", "created_at"), "customer_id"
    ).filter("order_date >= created_at")
    purchases = since_signup.selectExpr("id AS order_id", "customer_id", "order_date")
    first_purchases = top_k_per_group(
        purchases, ["customer_id"], max_orders, "order_date", "order_id", salted=True
    )
    return first_purchases.withColumnRenamed("place", "purchase_number")

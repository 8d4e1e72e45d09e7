"""The BI data mart and its subtotals. Unlike the dashboard, BI counts orders of every status, by stored region."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat_ws, grouping, lag, lit, when

from tillwise.functions.dates import month_start
from tillwise.functions.measures import sum_columns
from tillwise.functions.rules import lookup
from tillwise.operators.sales import sales_fact
from tillwise.operators.skew import scaled_shuffle_settings
from tillwise.schema import Shop
from tillwise.sources.scratch import materialize

DIMENSIONS = ("order_month", "category", "region", "state", "channel")
_AMOUNT_COLUMNS = ("revenue", "gross_profit")

Subset = tuple[str, ...]

# Dimensions that can vary within one order or one customer. Distinct counts are additive over the other dimensions.
_VARYING_WITHIN_ORDER = ("category",)
_VARYING_WITHIN_CUSTOMER = ("order_month", "category", "channel")
_GEO_DIMENSIONS = ("region", "state")


def build_mart_lines(shop: Shop, statuses: Collection[str] | None = None) -> DataFrame:
    """Return the mart's line-level input with its ``DIMENSIONS`` and amounts. Includes all statuses by default."""
    return as_mart_lines(sales_fact(shop, statuses))


def as_mart_lines(fact_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project sales fact rows to the schema of ``build_mart_lines``, plus any ``extra_columns``."""
    return fact_df.select(
        "order_id",
        "customer_id",
        month_start("order_date").alias("order_month"),
        "category",
        col("stored_region").alias("region"),
        "state",
        "channel",
        "revenue",
        col("profit").alias("gross_profit"),
        *extra_columns,
    )


def build_monthly_sales_mart(lines: DataFrame) -> DataFrame:
    """Sum revenue and gross profit by ``DIMENSIONS`` over the output of ``build_mart_lines``."""
    return lines.groupBy(*DIMENSIONS).agg(*sum_columns(*_AMOUNT_COLUMNS))


def bi_subtotals(lines: DataFrame, line_count: int | None = None) -> DataFrame:
    """Compute amounts and exact distinct order and customer counts for all 32 grouping sets of ``DIMENSIONS``.

    A plain cube with two distinct counts would expand every line 96 times. Instead, a 0/1 marker flags one row per
    order or customer in each group, so that distinct counts become sums of markers. The markers are pre-aggregated to
    the mart's grain, and only that small table is cubed.

    That table is materialized eagerly, with the shuffle scaled to keep task size constant as the input grows. Pass an
    approximate ``line_count`` to avoid an extra ``count()``.
    """
    order_markers = _marker_column_names("orders", _VARYING_WITHIN_ORDER)
    customer_markers = _marker_column_names("customers", _VARYING_WITHIN_CUSTOMER)
    orders = lines.groupBy("order_id", "customer_id", *DIMENSIONS).agg(
        *sum_columns(*_AMOUNT_COLUMNS)
    )
    orders = _with_distinct_markers(
        orders, "order_id", _VARYING_WITHIN_ORDER, order_markers
    )
    customers = orders.groupBy("customer_id", *DIMENSIONS).agg(
        *sum_columns(*_AMOUNT_COLUMNS, *order_markers.values())
    )
    customers = _with_distinct_markers(
        customers, "customer_id", _VARYING_WITHIN_CUSTOMER, customer_markers
    )

    totals = sum_columns(
        *_AMOUNT_COLUMNS, *order_markers.values(), *customer_markers.values()
    )
    with scaled_shuffle_settings(
        lines, lines.count() if line_count is None else line_count
    ):
        preaggregated_df = materialize(customers.groupBy(*DIMENSIONS).agg(*totals))
    geo_subtotals = _cube(
        preaggregated_df, _VARYING_WITHIN_CUSTOMER, fixed=_GEO_DIMENSIONS, totals=totals
    ).withColumns(
        {
            "orders": _distinct_count(_VARYING_WITHIN_ORDER, order_markers),
            "customers": _distinct_count(_VARYING_WITHIN_CUSTOMER, customer_markers),
        }
    )
    cubed_columns = (
        *_VARYING_WITHIN_CUSTOMER,
        *map(_grouping_flag_name, _VARYING_WITHIN_CUSTOMER),
    )
    measures = (*_AMOUNT_COLUMNS, "orders", "customers")
    subtotals = _cube(
        geo_subtotals,
        _GEO_DIMENSIONS,
        fixed=cubed_columns,
        totals=sum_columns(*measures),
    )
    return subtotals.select(
        _grouping_label(DIMENSIONS).alias("grouped_by"), *DIMENSIONS, *measures
    )


def _subsets(dimensions: Subset) -> list[Subset]:
    return [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]


def _grouping_flag_name(dimension: str) -> str:
    return f"by_{dimension}"


def _cube(
    df: DataFrame, dimensions: Subset, fixed: Subset, totals: list[Column]
) -> DataFrame:
    """Group by ``fixed`` and each subset of ``dimensions``, flagging which dimensions are in the grouping set."""
    flags = [
        (grouping(dimension) == 0).alias(_grouping_flag_name(dimension))
        for dimension in dimensions
    ]
    grouping_sets = [[*fixed, *subset] for subset in _subsets(dimensions)]
    return df.groupingSets(grouping_sets, *fixed, *dimensions).agg(*flags, *totals)


def _marker_column_names(measure: str, dimensions: Subset) -> dict[Subset, str]:
    return {subset: "_per_".join([measure, *subset]) for subset in _subsets(dimensions)}


def _with_distinct_markers(
    df: DataFrame, key: str, dimensions: Subset, marker_names: Mapping[Subset, str]
) -> DataFrame:
    """For each subset of ``dimensions``, add a 0/1 column marking one row per distinct ``key`` and subset values.

    ``df`` is unique on ``key`` and ``dimensions``, so no key has more rows than the mart. Subsets that are prefixes of
    the same sort order share one sort. For up to three columns, every subset is a prefix of one of their rotations.
    """
    rotations = [
        dimensions[shift:] + dimensions[:shift] for shift in range(len(dimensions))
    ]
    markers = {}
    for subset, name in marker_names.items():
        sort_columns = next(
            rotation
            for rotation in rotations
            if set(rotation[: len(subset)]) == set(subset)
        )
        window = Window.partitionBy(key).orderBy(*sort_columns)
        is_duplicate = lag(key).over(window).isNotNull()
        for column in subset:
            is_duplicate &= lag(column).over(window).eqNullSafe(col(column))
        markers[name] = lit(1) if subset == dimensions else (~is_duplicate).cast("int")
    return df.withColumns(markers)


def _grouping_label(dimensions: Subset) -> Column:
    return concat_ws(
        ",",
        *(
            when(col(_grouping_flag_name(dimension)), dimension)
            for dimension in dimensions
        ),
    )


def _distinct_count(dimensions: Subset, marker_names: Mapping[Subset, str]) -> Column:
    return lookup(
        _grouping_label(dimensions),
        {",".join(subset): col(name) for subset, name in marker_names.items()},
    )

"""Build the datasets behind the dashboard's tabs, either all in one refresh or individually on request."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwise.operators import (
    baskets,
    catalog,
    cohorts,
    finance,
    forecast,
    geography,
    metrics,
    rfm,
)
from tillwise.operators.frames import create_values_df, union_with_source
from tillwise.operators.sales import (
    filter_sales,
    order_totals,
    aggregate_fact_by_product,
    sales_by_order,
    aggregate_sales_by_product,
    sales_fact,
    build_sales_predicate,
    filter_shop_by_dates,
)
from tillwise.plans.publishing import read_current_sales_fact
from tillwise.plans.risk import write_anomaly_report
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Snapshot, Warehouse, load_shop

_USED_COLUMNS = (
    *(
        "item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "channel",
        "product_name",
    ),
    *(
        "state",
        "stored_region",
        "region",
        "quantity",
        "unit_price",
        "revenue",
        "profit",
    ),
)


@dataclass(frozen=True)
class DashboardRequest:
    """User-selected dashboard filters and options. None means no filter, or the default limit for a ranking.

    The catalog views, the leaderboard and the live panel ignore the date and region filters. ``k`` is the row limit
    for rankings, and ``stage`` is the lifecycle stage whose products are explained.
    """

    today: date
    start: date | None = None
    end: date | None = None
    regions: Collection[str] | None = None
    k: int | None = None
    stage: str | None = None

    def __post_init__(self) -> None:
        regions = () if self.regions is None else self.regions
        is_collection = isinstance(regions, Collection) and not isinstance(regions, str)
        checks = [
            ("today", "a date", type(self.today) is date),
            ("start", "a date", self.start is None or type(self.start) is date),
            ("end", "a date", self.end is None or type(self.end) is date),
            (
                "regions",
                "a list of names",
                is_collection and all(isinstance(region, str) for region in regions),
            ),
            (
                "k",
                "a positive whole number",
                self.k is None or (type(self.k) is int and self.k > 0),
            ),
            ("stage", "text", self.stage is None or isinstance(self.stage, str)),
        ]
        for name, expected, is_valid in checks:
            if not is_valid:
                raise ValueError(
                    f"{name} must be {expected}, not {getattr(self, name)!r}."
                )


@dataclass(frozen=True)
class _DatasetInputs:
    """Shared dataset inputs. The request's filters apply only to ``sales``, ``sold_orders`` and ``sold_products``."""

    request: DashboardRequest
    products: DataFrame
    todays_sales: DataFrame
    all_sold_products: DataFrame
    sales: DataFrame
    sold_orders: DataFrame
    sold_products: DataFrame

    @property
    def length(self) -> dict[str, int]:
        return {"k": self.request.k} if self.request.k else {}


class _DatasetSpec(NamedTuple):
    control_column: str
    build: Callable[[_DatasetInputs], DataFrame]


def _build_live_panel(given: _DatasetInputs) -> DataFrame:
    """Build the live panel from only the metrics it displays: today's counters and all-time units sold."""
    todays_metrics = metrics.compute_metrics(given.todays_sales, given.request.today)
    units = metrics.explode_entries(
        given.all_sold_products,
        metrics.metric_entry(metrics.PRODUCT_UNITS, "product_name", "units"),
    )
    panel_metrics = todays_metrics.filter(
        col("metric").isin(*metrics.DAILY_METRICS)
    ).union(metrics.sum_entries(units))
    now = datetime.now(timezone.utc)
    return metrics.live_panel(
        metrics.with_expiry(panel_metrics, now), given.request.today, now
    )


def _build_lifecycle_reasons(given: _DatasetInputs) -> DataFrame:
    reasons = catalog.lifecycle_reasons(
        given.products, given.all_sold_products, given.request.stage
    )
    return reasons.drop(*catalog.EVIDENCE_COLUMNS)


# Datasets with the most stages are listed first so that they are submitted first.
DATASETS = {
    "top_pairs": _DatasetSpec(
        "orders", lambda given: baskets.top_pairs(given.sales, **given.length)
    ),
    "rfm_segments": _DatasetSpec(
        "monetary",
        lambda given: rfm.rfm_segments(rfm.compute_rfm_metrics(given.sold_orders)),
    ),
    "live_panel": _DatasetSpec("revenue", _build_live_panel),
    "financial_kpis": _DatasetSpec(
        "revenue", lambda given: finance.financial_kpis(given.sold_orders)
    ),
    "monthly_trend": _DatasetSpec(
        "revenue", lambda given: finance.monthly_trend(given.sold_orders)
    ),
    "cohort_retention": _DatasetSpec(
        "customers", lambda given: cohorts.cohort_retention(given.sold_orders)
    ),
    "top_volume": _DatasetSpec(
        "units", lambda given: catalog.top_volume(given.sold_products, **given.length)
    ),
    "revenue_by_region": _DatasetSpec(
        "revenue", lambda given: geography.revenue_by_region(given.sold_orders)
    ),
    "state_summary": _DatasetSpec(
        "revenue", lambda given: geography.state_summary(given.sold_orders)
    ),
    "revenue_forecast": _DatasetSpec(
        "revenue", lambda given: forecast.revenue_forecast(given.sold_orders)
    ),
    "lifecycle_distribution": _DatasetSpec(
        "products", lambda given: catalog.lifecycle_distribution(given.products)
    ),
    "lifecycle_reasons": _DatasetSpec("units", _build_lifecycle_reasons),
    "top_products": _DatasetSpec(
        "units",
        lambda given: catalog.top_products(
            given.products, given.all_sold_products, **given.length
        ),
    ),
}


def build_dataset(
    spark: SparkSession, source: str, name: str, request: DashboardRequest
) -> DataFrame:
    """Build one of ``DATASETS`` from the tables at ``source``, or from their fact table if it is up to date."""
    if name not in DATASETS:
        raise ValueError(
            f"There is no report {name!r}; choose one of {', '.join(sorted(DATASETS))}."
        )
    shop = load_shop(spark, source)
    fact = read_current_sales_fact(Warehouse(spark, source))
    apply_filters = partial(
        filter_sales, start=request.start, end=request.end, regions=request.regions
    )
    if fact is None:
        filtered_shop = filter_shop_by_dates(shop, request.start, request.end)
        todays_sales = sales_fact(
            filter_shop_by_dates(shop, request.today, request.today)
        )
        product_totals = aggregate_sales_by_product(shop)
        sales = apply_filters(sales_fact(filtered_shop))
        sold_orders = apply_filters(sales_by_order(filtered_shop))
    else:
        todays_sales = filter_sales(fact, request.today, request.today)
        product_totals = aggregate_fact_by_product(fact)
        sales = apply_filters(fact)
        sold_orders = order_totals(apply_filters(fact))
    inputs = _DatasetInputs(
        request,
        shop.products,
        todays_sales,
        product_totals,
        sales,
        sold_orders,
        aggregate_fact_by_product(sales),
    )
    return DATASETS[name].build(inputs)


def _materialize_shared_inputs(
    spark: SparkSession, source: str, request: DashboardRequest
) -> _DatasetInputs:
    """Materialize the shared inputs as tables so that each dataset reads only the files it needs."""
    shop, all_sales = load_shop(spark, source), read_current_sales_fact(
        Warehouse(spark, source)
    )
    if all_sales is None:
        partition_columns = {
            "selected": build_sales_predicate(
                request.start, request.end, request.regions
            ).cast("int"),
            "of_today": build_sales_predicate(request.today, request.today).cast("int"),
        }
        all_sales = materialize(
            sales_fact(shop).select(*_USED_COLUMNS).withColumns(partition_columns),
            partition_by=list(partition_columns),
        )
        sales, todays_sales = (
            all_sales.filter(col(column) == 1) for column in partition_columns
        )
    else:
        sales = filter_sales(all_sales, request.start, request.end, request.regions)
        todays_sales = filter_sales(all_sales, request.today, request.today)
    product_totals, sold_orders = run_concurrently(
        spark,
        [
            partial(materialize, aggregate_fact_by_product(all_sales)),
            partial(materialize, order_totals(sales)),
        ],
    )
    return _DatasetInputs(
        request,
        shop.products,
        todays_sales,
        product_totals,
        sales,
        sold_orders,
        aggregate_fact_by_product(sales),
    )


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    today: date,
    start: date | None = None,
    end: date | None = None,
    regions: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite all ``DATASETS`` and the anomaly report in the warehouse at ``output``, and return control totals.

    The tables at ``source`` are joined once, or not at all if their fact table is up to date, and the datasets are
    then written concurrently. See ``DashboardRequest`` for which datasets use the date and region filters.
    """
    inputs = _materialize_shared_inputs(
        spark, source, DashboardRequest(today, start, end, regions)
    )
    with Warehouse(spark, output).transaction() as transaction:

        def write_dataset(name: str) -> None:
            transaction.replace(name, DATASETS[name].build(inputs))

        write_tasks = [partial(write_dataset, name) for name in DATASETS]
        run_concurrently(
            spark,
            [partial(write_anomaly_report, transaction, inputs.sales), *write_tasks],
        )
    return compute_control_totals(transaction)


def compute_control_totals(dashboard: Snapshot) -> DataFrame:
    """Return each written dataset's row count and control column sum, for comparing one refresh with the next."""
    values = {
        name: dashboard.read(name).select(
            col(dataset.control_column).cast("decimal(38,9)").alias("value")
        )
        for name, dataset in DATASETS.items()
    }
    totals = (
        union_with_source(values, "dataset")
        .groupBy("dataset")
        .agg(
            count("*").alias("row_count"),
            F.sum("value").cast("double").alias("control_total"),
        )
    )
    return (
        create_values_df(dashboard.spark, "dataset", DATASETS)
        .join(totals, "dataset", "left")
        .fillna(0)
    )

"""Table readers, temporary warehouses and default parameters for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.operators import sales
from tillwise.plans.layout import overwrite_tables
from tillwise.plans.publishing import read_current_sales_fact
from tillwise.schema import DEFAULTS, Delivery, Shop
from tillwise.sources.files import read_delivery, read_tables
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.warehouse import Warehouse, load_shop, load_tables

# Default reporting dates and dashboard filters. Each can be overridden per call.
TODAY = date(2025, 6, 18)
HISTORY_START = date(2023, 1, 1)
FEED_START = date(2024, 11, 1)
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2025, 5, 31)
SELECTED_REGIONS = ("Sudeste", "Sul", "Nordeste")

# Type of the ``start``, ``end`` and ``regions`` filters that reports forward to ``filter_sales`` via ``**selection``.
FilterValue = date | Collection[str] | None


def nightly_run_time(run_date: date) -> datetime:
    """Return the UTC timestamp at which the metrics for ``run_date`` are published."""
    return datetime.combine(run_date, time(23), timezone.utc)


def open_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return open_tables(spark, data_dir, table_name)[0]


def open_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return load_tables(spark, data_dir, table_names)


def open_intake(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return dict(
        zip(table_names, read_tables(spark, data_dir, table_names, may_lack=DEFAULTS))
    )


def open_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return read_delivery(spark, data_dir)


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    return load_shop(spark, data_dir)


def _open_filtered_sales(
    spark: SparkSession,
    data_dir: str,
    from_tables: Callable[[Shop], DataFrame],
    from_fact: Callable[[DataFrame], DataFrame] = lambda fact: fact,
    *,
    start: date | None = None,
    end: date | None = None,
    regions: Collection[str] | None = None,
) -> DataFrame:
    fact = read_current_sales_fact(Warehouse(spark, data_dir))
    if fact is not None:
        return from_fact(sales.filter_sales(fact, start, end, regions))
    return sales.filter_sales(
        from_tables(sales.filter_shop_by_dates(load_shop(spark, data_dir), start, end)),
        regions=regions,
    )


def open_sales(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    return _open_filtered_sales(spark, data_dir, sales.sales_fact, **selection)


def open_sold_lines(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    """Like ``open_sales``, for reports that do not need product catalog columns."""
    return _open_filtered_sales(spark, data_dir, sales.sales_by_line, **selection)


def open_sold_orders(
    spark: SparkSession, data_dir: str, **selection: FilterValue
) -> DataFrame:
    return _open_filtered_sales(
        spark, data_dir, sales.sales_by_order, sales.order_totals, **selection
    )


def open_sold_products(
    spark: SparkSession,
    data_dir: str,
    lines: Column | None = None,
    **selection: FilterValue,
) -> DataFrame:
    """Aggregate sales by product, optionally filtering order lines with the ``lines`` predicate."""
    lines = lit(True) if lines is None else lines

    def aggregate_from_tables(shop: Shop) -> DataFrame:
        return sales.aggregate_sales_by_product(
            shop._replace(order_items=shop.order_items.filter(lines))
        )

    def aggregate_from_fact(fact: DataFrame) -> DataFrame:
        return sales.aggregate_fact_by_product(fact.filter(lines))

    if selection:
        return aggregate_from_fact(open_sales(spark, data_dir, **selection))
    return _open_filtered_sales(
        spark, data_dir, aggregate_from_tables, aggregate_from_fact
    )


def create_temp_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame] | None = None
) -> Warehouse:
    """Create an isolated warehouse in the shared scratch directory, seeded with a copy of ``tables``."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.transaction() as txn:
        overwrite_tables(txn, tables or {})
    return warehouse

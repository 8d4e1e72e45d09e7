"""Partition layout of the stored tables, designed to minimize I/O for small changes.

Customers, products and orders are range-partitioned by id. Lines are partitioned by *order* id, so an order and its
lines have the same partition number. Ids increase over time, so inserts and updates concentrate in the last ranges.
The monthly partitions of the sales fact, and the tombstones, are sliced along the same ranges.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    expr,
    percentile_approx,
    spark_partition_id,
)

from tillwise.operators.id_sets import IdSet
from tillwise.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
    SHOP_TABLES,
    Shop,
)
from tillwise.session import SMALL_SPLIT_SETTINGS, borrowing, run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Snapshot, Transaction

RANGE_KEYS = {CUSTOMERS: "id", PRODUCTS: "id", ORDERS: "id", ORDER_ITEMS: "order_id"}

FIRST_RANGE_ROWS = 256
MAX_RANGES = 2**17
MAX_SLICES = 1024


class IdRanges(NamedTuple):
    """Ranges that widen as ids grow: range ``k`` starts at ``first + k**2 * unit``. Out-of-range ids are clamped.

    A table of n rows has about ``sqrt(n / FIRST_RANGE_ROWS)`` ranges, even if it started small: 20 for 100,000 orders,
    and 2,000 for a billion. Rows rewritten per change and directories listed per scan grow at the same rate.
    """

    first: float
    unit: float

    @classmethod
    def fitting(cls, df: DataFrame, column: str) -> IdRanges:
        """Fit ranges to the lower bound and density of ``column``, ignoring outliers."""
        count, percentiles = df.agg(
            F.count(column), percentile_approx(column, [0.01, 0.99], 1000)
        ).first()
        low, high = percentiles or (0, 0)
        return cls(
            low - (high - low) / 98,
            FIRST_RANGE_ROWS * max((high - low) / (count or 1), 1.0),
        )

    def of(self, column: str) -> str:
        """Return a SQL expression that maps ``column`` to its range number."""
        return f"least(floor(sqrt(greatest({column} - ({self.first}D), 0) / {self.unit}D)), {MAX_RANGES})"


def build_slice_sql(tables: Snapshot, table: str) -> str:
    """Build a SQL expression over the range key of ``table`` that slices another table along the same ranges.

    Range numbers are taken modulo ``MAX_SLICES``, which caps the directories per partition regardless of its ids.
    """
    return f"pmod(nvl(try_cast({tables.partition_sql(table)} AS int), 0), {MAX_SLICES})"


def overwrite_tables(change: Transaction, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite each named table with its DataFrame, fitting new id ranges for the range-partitioned tables."""
    tables_to_fit = [
        table
        for table in RANGE_KEYS
        if table in tables and not (table == ORDER_ITEMS and ORDERS in tables)
    ]
    fit_tasks = [
        partial(IdRanges.fitting, tables[table], RANGE_KEYS[table])
        for table in tables_to_fit
    ]
    ranges = dict(zip(tables_to_fit, run_concurrently(change.spark, fit_tasks)))
    if ORDERS in ranges:
        ranges[ORDER_ITEMS] = ranges[ORDERS]
    partition_exprs = {
        table: id_ranges.of(RANGE_KEYS[table]) for table, id_ranges in ranges.items()
    }

    def write_table(table: str, df: DataFrame) -> None:
        change.replace(
            table,
            df,
            partition_exprs.get(table),
            clustered=table in partition_exprs
            and _is_clustered(df, partition_exprs[table]),
        )

    run_concurrently(
        change.spark, [partial(write_table, table, df) for table, df in tables.items()]
    )


def _is_clustered(df: DataFrame, range_sql: str) -> bool:
    """Check whether writing ``df`` by range without a shuffle produces few files, as for an export sorted by id."""
    files = df.select(
        spark_partition_id().alias("task"), expr(range_sql).alias("part")
    ).distinct()
    with borrowing(df.sparkSession, SMALL_SPLIT_SETTINGS):
        num_files, num_tasks, num_ranges = files.agg(
            F.count("*"), count_distinct("task"), count_distinct("part")
        ).first()
    return num_files <= 2 * (num_tasks + num_ranges)


def create_shop_tables(change: Transaction) -> None:
    """Create each of the four shop tables as an empty table if it does not exist."""
    for table in SHOP_TABLES:
        change.create(table, SCHEMAS[table])


def append_shop(change: Transaction, additions: Shop) -> None:
    """Append rows to the stored tables, parents first. A table's initial load determines its ranges."""
    initial_loads = {
        table: df
        for table, df in additions.by_name().items()
        if not change.folders(table)
    }
    overwrite_tables(change, initial_loads)
    for table, df in additions.by_name().items():
        if table not in initial_loads:
            change.append(table, df)


def read_rows_by_keys(tables: Snapshot, table: str, keys: DataFrame) -> DataFrame:
    """Read the rows whose range key is in the single-column DataFrame ``keys``, scanning only their partitions."""
    keys = keys.toDF(RANGE_KEYS[table])
    keys_per_range = tables.tally(table, keys)
    return IdSet.packed(keys, keys_per_range.total()).among(
        tables.read(table, keys_per_range), RANGE_KEYS[table]
    )


def around_orders(
    tables: Snapshot,
    order_ids: DataFrame,
    orders: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> Shop:
    """Read the given orders, all their lines, their customers, and the partitions that contain their products.

    Orders and lines are used both to look up their parent rows and to join to them, so they are materialized to scan
    their partitions only once. Pass ``orders`` or ``lines`` to reuse an existing DataFrame instead.
    """

    def get_or_read(table: str, preloaded: DataFrame | None) -> DataFrame:
        return (
            materialize(read_rows_by_keys(tables, table, order_ids))
            if preloaded is None
            else preloaded
        )

    orders, lines = run_concurrently(
        tables.spark,
        [
            partial(get_or_read, ORDERS, orders),
            partial(get_or_read, ORDER_ITEMS, lines),
        ],
    )
    customers = read_rows_by_keys(tables, CUSTOMERS, orders.select("customer_id"))
    return Shop(
        customers,
        tables.read_around(PRODUCTS, lines.selectExpr("product_id AS id")),
        orders,
        lines,
    )

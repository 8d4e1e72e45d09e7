"""The metrics table: precomputed counters that the live panel reads without scanning the sales data.

Each row is ``(metric, metric_key, metric_value, expires_at)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    nullif,
    shiftright,
    struct,
    substring,
    when,
)

from tillwise.functions.measures import (
    as_column,
    line_revenue,
    to_money,
    money_or_zero,
    safe_divide,
    sum_columns,
)
from tillwise.functions.regions import STATES_BY_REGION
from tillwise.operators.frames import latest_per_key, create_values_df
from tillwise.operators.sales import filter_completed_orders

# Metric names that downstream consumers depend on. The first three are keyed by day, as YYYY-MM-DD.
REVENUE = "faturamento"
ORDER_COUNT = "pedidos_count"
ACTIVE_CUSTOMERS = "clientes_ativos"
PRODUCT_UNITS = "top_produtos"
REGION_REVENUE = "vendas_regiao"

DAILY_METRICS = (REVENUE, ORDER_COUNT, ACTIVE_CUSTOMERS)
METRIC_KEY_COLUMNS = ("metric", "metric_key")
METRIC_TTL = timedelta(hours=24)


def metric_entry(
    metric: Column | str, key: Column | str, value: Column | str
) -> Column:
    """Build an increment for one metric and key. ``sum_entries`` ignores it if the key is null."""
    return struct(
        lit(metric).alias("metric"),
        as_column(key).cast("string").alias("metric_key"),
        to_money(value).alias("metric_value"),
    )


def region_entry(region_column: str, revenue_column: str) -> Column:
    """Build a revenue entry keyed by the stored region. Blank regions get a null key and are not counted."""
    return metric_entry(REGION_REVENUE, nullif(region_column, lit("")), revenue_column)


def explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
    return df.select(inline(array(*entries)))


def sum_entries(entries: DataFrame) -> DataFrame:
    value_columns = [
        column for column in entries.columns if column not in METRIC_KEY_COLUMNS
    ]
    return (
        entries.filter(isnotnull("metric_key"))
        .groupBy(*METRIC_KEY_COLUMNS)
        .agg(*sum_columns(*value_columns))
    )


def compute_metrics(sales: DataFrame, today: date) -> DataFrame:
    """Compute all five metrics in one pass. Active customers are reported for ``today`` only, even if 0."""
    return compute_metric_totals(sales, today).drop("lines")


def compute_metric_totals(sales: DataFrame, today: date) -> DataFrame:
    """Like ``compute_metrics``, with a ``lines`` count per key to distinguish a zero total from no sales."""
    sales = sales.withColumn(
        "buyer_today", when(col("order_date") == today, col("customer_id"))
    )
    # Count distinct orders with a bitmap, so that up to 64 consecutive ids are shuffled as one row.
    sales = sales.withColumn("order_word", shiftright("order_id", 6))
    order_count = expr(
        "nvl(bit_count(bit_or(shiftleft(1L, int(order_id & 63)))), 1)"
    ).alias("orders")
    grouping_sets = [
        ["order_date", "order_word"],
        ["buyer_today"],
        ["product_name"],
        ["stored_region"],
    ]
    aggregated_df = sales.groupingSets(
        grouping_sets,
        *(column for grouping_set in grouping_sets for column in grouping_set),
    ).agg(*sum_columns("revenue", "quantity"), count("*").alias("lines"), order_count)
    # Columns outside a row's grouping set are null, so only the entries for that grouping set get a non-null key.
    entries = array(
        metric_entry(REVENUE, "order_date", "revenue"),
        metric_entry(ORDER_COUNT, "order_date", "orders"),
        metric_entry(ACTIVE_CUSTOMERS, when(isnotnull("buyer_today"), today), lit(1)),
        metric_entry(PRODUCT_UNITS, "product_name", "quantity"),
        region_entry("stored_region", "revenue"),
    )
    zero_active_df = explode_entries(
        create_values_df(sales.sparkSession, "today", [today]),
        metric_entry(ACTIVE_CUSTOMERS, "today", lit(0)),
    )
    return sum_entries(
        aggregated_df.select(inline(entries), "lines").union(
            zero_active_df.withColumn("lines", lit(0))
        )
    )


def with_expiry(
    metrics: DataFrame, published_at: datetime, ttl: timedelta = METRIC_TTL
) -> DataFrame:
    return metrics.withColumn("expires_at", lit(published_at + ttl))


def upsert_metrics(
    published: DataFrame, updates: DataFrame, replace_whole: Iterable[str] = ()
) -> DataFrame:
    """Upsert ``updates`` by key, leaving other keys to expire. Metrics in ``replace_whole`` are fully replaced."""
    retained_df = published.filter(~col("metric").isin(*replace_whole))
    combined_df = retained_df.withColumn("is_fresh", lit(False)).unionByName(
        updates.withColumn("is_fresh", lit(True))
    )
    return latest_per_key(combined_df, METRIC_KEY_COLUMNS, "is_fresh").drop("is_fresh")


def _filter_unexpired(metrics: DataFrame, read_at: datetime) -> DataFrame:
    return metrics.filter(col("expires_at") > lit(read_at))


def build_daily_requests(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    read_times: Iterable[datetime],
) -> DataFrame:
    """Build a ``lookup_metrics`` request for each daily metric, day in the inclusive range, and read time."""
    offsets = spark.range((end_date - start_date).days + 1)
    days = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("metric_day")
    )
    requests = days.withColumn("metric", explode(lit(list(DAILY_METRICS))))
    return requests.select(
        explode(lit(list(read_times))).alias("read_at"), "metric", "metric_day"
    )


def lookup_metrics(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each ``(read_at, metric, metric_day)``. Missing or expired values return 0 with ``found`` false."""
    joined_df = requests.withColumn(
        "metric_key", col("metric_day").cast("string")
    ).join(metrics, list(METRIC_KEY_COLUMNS), "left")
    found = coalesce(col("expires_at") > col("read_at"), lit(False))
    value = money_or_zero(when(found, col("metric_value")))
    return joined_df.select(
        *requests.columns, value.alias("metric_value"), found.alias("found")
    )


def get_published_region_revenue(
    metrics: DataFrame,
    read_at: datetime,
    regions: Iterable[str] = tuple(STATES_BY_REGION),
) -> DataFrame:
    """Return the published all-time revenue for each of ``regions``, defaulting to 0."""
    region_metrics = _filter_unexpired(metrics, read_at).filter(
        col("metric") == REGION_REVENUE
    )
    joined_df = create_values_df(metrics.sparkSession, "region", regions).join(
        region_metrics, expr("region = metric_key"), "left"
    )
    return joined_df.select("region", money_or_zero("metric_value").alias("revenue"))


def get_published_product_units(metrics: DataFrame, read_at: datetime) -> DataFrame:
    """Return the published ``(product_name, units)`` as input for ``tillwise.operators.catalog.build_leaderboard``."""
    product_metrics = _filter_unexpired(metrics, read_at).filter(
        col("metric") == PRODUCT_UNITS
    )
    return product_metrics.select(
        col("metric_key").alias("product_name"),
        col("metric_value").cast("long").alias("units"),
    )


def live_panel(
    metrics: DataFrame, today: date, read_at: datetime, label_length: int = 20
) -> DataFrame:
    """Return one row with the KPIs for ``today`` and the all-time top product. Dashboard filters do not apply."""
    metric = col("metric")
    key = col("metric_key")
    value = col("metric_value")

    def get_today_value(name: str) -> Column:
        return money_or_zero(
            F.max(when((metric == name) & (key == today.isoformat()), value))
        )

    kpis = _filter_unexpired(metrics, read_at).agg(
        get_today_value(REVENUE).alias("revenue"),
        get_today_value(ORDER_COUNT).cast("long").alias("orders"),
        get_today_value(ACTIVE_CUSTOMERS).cast("long").alias("active_customers"),
        F.max(when(metric == PRODUCT_UNITS, struct(value, key)))["metric_key"].alias(
            "top_product"
        ),
    )
    return kpis.select(
        lit(today).alias("as_of"),
        *("revenue", "orders", "active_customers"),
        when(col("revenue") != 0, safe_divide("revenue", "orders")).alias(
            "average_order_value"
        ),
        "top_product",
        concat(substring("top_product", 1, label_length), lit("...")).alias(
            "top_product_label"
        ),
    )


def compute_daily_counters(lines: DataFrame, date_column: str) -> DataFrame:
    """Aggregate lines with order, customer and revenue into daily ``(metric_day, metric, metric_value)`` rows."""
    orders = lines.groupBy(
        col(date_column).alias("metric_day"), "order_id", "customer_id"
    ).agg(*sum_columns("revenue"))
    daily_totals = orders.groupBy("metric_day").agg(
        to_money(F.sum("revenue")).alias(REVENUE),
        to_money(count_distinct("order_id")).alias(ORDER_COUNT),
        to_money(count_distinct("customer_id")).alias(ACTIVE_CUSTOMERS),
    )
    return daily_totals.unpivot(
        "metric_day", list(DAILY_METRICS), "metric", "metric_value"
    )


def reconcile(
    published: DataFrame, recomputed: DataFrame, key: Sequence[str] = METRIC_KEY_COLUMNS
) -> DataFrame:
    """Return the keys with mismatched ``metric_value``. A missing side is null and counts as 0 in the difference."""
    joined_df = published.selectExpr(*key, "metric_value AS published").join(
        recomputed.selectExpr(*key, "metric_value AS recomputed"), list(key), "full"
    )
    difference = to_money(money_or_zero("published") - money_or_zero("recomputed"))
    return joined_df.filter(~col("published").eqNullSafe(col("recomputed"))).withColumn(
        "difference", difference
    )


def reconcile_feed(
    feed_lines: DataFrame, order_items: DataFrame, orders: DataFrame, start_date: date
) -> DataFrame:
    """Reconcile daily counters from the deduplicated feed lines against the stored lines of completed orders."""
    recent_orders = (
        filter_completed_orders(orders)
        .filter(col("order_date") >= start_date)
        .withColumnRenamed("id", "order_id")
    )
    stored_lines = order_items.withColumn("revenue", line_revenue()).join(
        recent_orders, "order_id"
    )
    published = compute_daily_counters(
        feed_lines.filter(col("sale_day") >= start_date), "sale_day"
    )
    return reconcile(
        published,
        compute_daily_counters(stored_lines, "order_date"),
        key=("metric", "metric_day"),
    )

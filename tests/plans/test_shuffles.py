"""Jobs never shuffle unchanged stored rows, and sales are shuffled before joins widen them."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests import builders as build
from tests.support import (
    assert_derived_tables_match_rebuild,
    planned_writes,
    rows,
    count_shuffles,
)
from tillwise.operators.metrics import ORDER_COUNT, compute_metrics
from tillwise.operators.placement import KeyPartitioner
from tillwise.operators.sales import sales_fact
from tillwise.plans import loading, maintenance, publishing
from tillwise.plans.publishing import SALES_FACT
from tillwise.schema import DELETE_REQUESTS, ORDER_ITEMS, ORDER_UPDATES, ORDERS

TODAY = build.day("2024-01-01")


def populate_warehouse(spark, warehouse):
    orders = [
        build.order(key, status="Completed" if key % 4 else "Pending")
        for key in range(100)
    ]
    lines = [
        build.line(key, order_id=key // 2, product_id=key % 3) for key in range(200)
    ]
    loading.bootstrap_if_empty(
        warehouse,
        build.make_shop(spark, None, map(build.product, range(3)), orders, lines),
    )
    with warehouse.transaction() as txn:
        publishing.build_derived(txn, TODAY)


def test_fact_build_avoids_shuffling_wide_rows_and_merge_shuffles_only_new_rows(
    spark, warehouse
):
    with planned_writes(spark) as plans:
        populate_warehouse(spark, warehouse)
    assert count_shuffles(plans, "quantity", table=SALES_FACT) == 1
    assert count_shuffles(plans, "quantity", "product_name", table=SALES_FACT) == 0

    updates = build.make_df(spark, ORDER_UPDATES, [build.update(1, 1, channel="App")])
    with planned_writes(spark) as plans:
        maintenance.merge_order_updates(warehouse, updates)
    assert [
        count_shuffles(plans, "channel", table=table) for table in (ORDERS, SALES_FACT)
    ] == [1, 1]
    assert_derived_tables_match_rebuild(warehouse, TODAY)


def test_key_partitioner_splits_only_large_slices_and_rejects_hot_key(spark):
    keys_df = spark.range(40_000)
    slice_sql = "int(least(id div 500, 20))"
    partitioned_df = (
        KeyPartitioner.fitting(keys_df, "id", slice_sql)
        .place(keys_df)
        .withColumn("task", spark_partition_id())
    )
    assert (
        max(size for _, size in rows(partitioned_df.groupBy("task").count())) < 10_000
    )
    assert (
        partitioned_df.filter("id < 10000")
        .select(expr(slice_sql), "task")
        .distinct()
        .count()
        == 20
    )
    assert (
        KeyPartitioner.fitting(
            keys_df.selectExpr("least(id, 20000) AS id"), "id", slice_sql
        )
        is None
    )


def test_cascade_delete_does_not_shuffle_retained_rows(spark, warehouse):
    populate_warehouse(spark, warehouse)
    requests = build.make_df(
        spark, DELETE_REQUESTS, [build.delete_request(1, order_id=1, product_id=2)]
    )
    with planned_writes(spark) as plans:
        maintenance.cascade_delete(warehouse, requests)
    assert (
        count_shuffles(plans, "quantity", table=ORDER_ITEMS)
        == count_shuffles(plans, "channel", table=ORDERS)
        == 0
    )
    assert rows(warehouse.read(ORDER_ITEMS), "id") == [
        (key,) for key in range(200) if key % 3 != 2 and key != 3
    ]
    assert_derived_tables_match_rebuild(warehouse, TODAY)


def test_bitmap_distinct_count_counts_each_order_once(spark):
    order_ids = [-(2**63), *range(-70, 70), 2**63 - 1]
    lines = [
        build.line(key, order_id=order_id) for key, order_id in enumerate(order_ids * 2)
    ]
    metrics = compute_metrics(
        sales_fact(
            build.make_shop(spark, orders=map(build.order, order_ids), lines=lines)
        ),
        TODAY,
    )
    assert rows(metrics.filter(col("metric") == ORDER_COUNT), "metric_value") == [
        (len(order_ids),)
    ]

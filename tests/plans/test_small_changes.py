"""Incremental changes read and rewrite only the affected partitions, and the result matches a full rebuild."""

import pytest
from pyspark.sql.functions import expr

from tests import builders as build
from tests.builders import day, delete_request, line, order, update
from tests.support import (
    SimulatedCrash,
    assert_derived_tables_match_rebuild,
    assert_same_rows,
    collect_tables,
    count_replaced_folders,
    rows,
    stopping_after,
    unreadable,
)
from tillwise.operators.metrics import compute_metrics
from tillwise.operators.sales import sales_fact
from tillwise.plans import layout, loading, maintenance, publishing
from tillwise.plans.propagation import CORRECTIONS
from tillwise.plans.publishing import MART, METRIC_TOTALS, METRICS, SALES_FACT
from tillwise.plans.tombstones import REFUSED_UPDATES, TOMBSTONES
from tillwise.schema import (
    CUSTOMERS,
    DELETE_REQUESTS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)

TODAY = day("2024-06-01")
ROWS = 4000
# Order n has customer n and lines 2n and 2n + 1, both for product n. The target order is dated in February.
TARGET_ORDER_ID = 2503


def populate_warehouse(warehouse, shop):
    loading.bootstrap_if_empty(warehouse, shop)
    with warehouse.transaction() as txn:
        publishing.build_derived(txn, TODAY)
    return warehouse


@pytest.fixture
def large(spark, warehouse):
    orders = [
        order(key, customer_id=key, order_date=f"2024-0{key % 6 + 1}-01")
        for key in range(ROWS)
    ]
    lines = [
        line(key, order_id=key // 2, product_id=key // 2) for key in range(2 * ROWS)
    ]
    dimensions = (
        [factory(key) for key in range(ROWS)]
        for factory in (build.customer, build.product)
    )
    return populate_warehouse(
        warehouse, build.make_shop(spark, *dimensions, orders, lines)
    )


def list_unaffected_folders(snapshot) -> list[str]:
    target_df = snapshot.spark.sql(
        f"SELECT {TARGET_ORDER_ID}L AS id, {TARGET_ORDER_ID}L AS order_id, DATE '2024-02-01' AS order_month"
    )
    affected_partitions = snapshot.locate(
        dict.fromkeys([*SHOP_TABLES, SALES_FACT, MART], target_df)
    )
    assert all(len(snapshot.partitions(table)) >= 4 for table in affected_partitions)
    suffixes = {
        table: "=" + partition.replace("/", "/slice=")
        for table, (partition,) in affected_partitions.items()
    }
    return [
        path
        for table, suffix in suffixes.items()
        for path in snapshot.folders(table)
        if not path.endswith(suffix)
    ]


def make_updates_df(spark, *records):
    return build.make_df(spark, ORDER_UPDATES, records)


def test_orders_and_lines_are_co_partitioned(large):
    snapshot = large.snapshot()
    for partition in snapshot.partitions(ORDERS):
        orders, lines = (
            snapshot.read(table, [partition]) for table in (ORDERS, ORDER_ITEMS)
        )
        assert rows(orders, "id") == rows(lines.select("order_id").distinct())


def test_single_order_merge_reads_and_rewrites_one_id_range_and_one_month_slice(
    spark, large
):
    before = large.snapshot()
    return_update = update(
        1,
        TARGET_ORDER_ID,
        customer_id=TARGET_ORDER_ID,
        order_date="2024-02-01",
        status="Returned",
    )
    with unreadable(list_unaffected_folders(before)):
        maintenance.merge_order_updates(large, make_updates_df(spark, return_update))
    assert count_replaced_folders(before, large.snapshot()) == dict.fromkeys(
        [ORDERS, SALES_FACT, METRIC_TOTALS, METRICS], 1
    )
    assert_derived_tables_match_rebuild(large, TODAY)


def test_single_order_delete_reads_and_rewrites_one_id_range_and_one_month_slice(
    spark, large
):
    before = large.snapshot()
    with unreadable(list_unaffected_folders(before)):
        maintenance.cascade_delete(
            large,
            build.make_df(
                spark, DELETE_REQUESTS, [delete_request(1, order_id=TARGET_ORDER_ID)]
            ),
        )
    rewritten_tables = [ORDERS, ORDER_ITEMS, SALES_FACT, MART, METRIC_TOTALS, METRICS]
    assert count_replaced_folders(before, large.snapshot()) == dict.fromkeys(
        rewritten_tables, 1
    )
    assert_derived_tables_match_rebuild(large, TODAY)


def test_deleting_customer_and_product_rewrites_only_affected_id_ranges(spark, large):
    before = large.snapshot()
    request = delete_request(1, customer_id=0, product_id=TARGET_ORDER_ID)
    maintenance.cascade_delete(large, build.make_df(spark, DELETE_REQUESTS, [request]))
    replaced_counts = count_replaced_folders(before, large.snapshot())
    assert [
        replaced_counts[table]
        for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, SALES_FACT)
    ] == [1, 1, 1, 2, 2]
    assert_derived_tables_match_rebuild(large, TODAY)


def test_fact_month_has_one_slice_per_order_id_range(large):
    snapshot = large.snapshot()
    expected = {
        f"2024-0{month}-01/{partition}"
        for month in range(1, 7)
        for partition in snapshot.partitions(ORDERS)
    }
    assert set(snapshot.partitions(SALES_FACT)) == expected


def test_order_moved_to_another_month_is_appended_without_rewriting_that_month(
    spark, large
):
    before = large.snapshot()
    date_update = update(
        1, TARGET_ORDER_ID, customer_id=TARGET_ORDER_ID, order_date="2024-03-01"
    )
    with unreadable(
        path for path in before.folders(SALES_FACT) if "2024-02-01" not in path
    ):
        maintenance.merge_order_updates(large, make_updates_df(spark, date_update))
    assert count_replaced_folders(before, large.snapshot())[SALES_FACT] == 1
    assert_derived_tables_match_rebuild(large, TODAY)


def test_backdated_delivery_does_not_read_fact_and_compaction_merges_its_folders(
    spark, large
):
    orders = [build.raw_order(1, order_date="2024-02-01")]
    before = large.snapshot()
    delivery = build.make_delivery(spark, orders=orders, lines=[build.raw_line(1)])
    with unreadable(before.folders(SALES_FACT)):
        loading.append_delivery(large, delivery)
    assert max(large.snapshot().partitions(SALES_FACT).values()) == 2
    loading.compact_warehouse(large)
    assert max(large.snapshot().partitions(SALES_FACT).values()) == 1
    assert_derived_tables_match_rebuild(large, TODAY)


@pytest.mark.parametrize("reorganized", [False, True])
def test_rejecting_updates_reads_only_tombstones_in_matching_id_ranges(
    spark, large, reorganized
):
    requests = [delete_request(key, customer_id=key) for key in range(3, ROWS, 100)]
    maintenance.cascade_delete(large, build.make_df(spark, DELETE_REQUESTS, requests))
    if reorganized:
        loading.compact_warehouse(large)
    snapshot = large.snapshot()
    updates = [
        update(1, TARGET_ORDER_ID, customer_id=TARGET_ORDER_ID + 1),
        update(2, TARGET_ORDER_ID + 1, customer_id=TARGET_ORDER_ID),
    ]
    (partition,) = snapshot.locate(
        {ORDERS: spark.range(TARGET_ORDER_ID, TARGET_ORDER_ID + 2)}
    )[ORDERS]
    with unreadable(
        path
        for path in snapshot.folders(TOMBSTONES)
        if not path.endswith(f"={partition}")
    ):
        maintenance.merge_order_updates(large, make_updates_df(spark, *updates))
    assert rows(large.read(REFUSED_UPDATES), "update_id", "reason") == [
        (1, "order_removed"),
        (2, "customer_removed"),
    ]


def range_sizes(ids, ranges: layout.IdRanges) -> list[int]:
    return [size for _, size in rows(ids.groupBy(expr(ranges.of("id"))).count())]


@pytest.mark.parametrize(
    "key",
    ["id", "-id", "id * 1000003", "xxhash64(id)", "if(id < 50, xxhash64(id), id)"],
)
def test_id_range_count_and_size_are_bounded_for_any_id_distribution(spark, key):
    ids = spark.range(100_000).selectExpr(f"{key} AS id")
    sizes = range_sizes(ids, layout.IdRanges.fitting(ids, "id"))
    assert 18 <= len(sizes) <= 22 and max(sizes) < 11_000


def test_id_ranges_fitted_to_one_row_scale_to_a_million_rows(spark):
    sizes = range_sizes(
        spark.range(1_000_000), layout.IdRanges.fitting(spark.range(1), "id")
    )
    assert len(sizes) == 63 and max(sizes) < 32_000


def test_keys_and_groups_are_dropped_when_empty_but_kept_when_sum_is_zero(
    spark, warehouse
):
    orders = [
        order(1),
        order(2, order_date="2024-02-01", customer_id=2),
        order(3),
        order(4, order_date=TODAY),
    ]
    lines = [
        line(1),
        line(2, quantity=-1),
        line(3, order_id=2, product_id=2),
        line(4, order_id=3),
        line(5, order_id=4),
    ]
    customers = [build.customer(1), build.customer(2, region="Sul")]
    populate_warehouse(
        warehouse,
        build.make_shop(spark, customers, map(build.product, (1, 2)), orders, lines),
    )
    unknown_customer_updates = [update(key, key, customer_id=99) for key in (2, 3, 4)]
    maintenance.merge_order_updates(
        warehouse, make_updates_df(spark, *unknown_customer_updates)
    )
    assert_derived_tables_match_rebuild(warehouse, TODAY)
    assert dict(rows(warehouse.read(METRICS), "metric", "metric_value")) == {
        "clientes_ativos": 0,
        "faturamento": 0,
        "pedidos_count": 1,
        "top_produtos": 0,
        "vendas_regiao": 0,
    }


def test_partially_deleted_orders_and_customers_are_still_counted(spark, warehouse):
    orders = [order(1, order_date=TODAY), order(2, order_date=TODAY)]
    lines = [line(1), line(2, product_id=2), line(3, order_id=2, product_id=2)]
    populate_warehouse(
        warehouse,
        build.make_shop(spark, None, map(build.product, (1, 2)), orders, lines),
    )
    maintenance.cascade_delete(
        warehouse,
        build.make_df(spark, DELETE_REQUESTS, [delete_request(1, product_id=2)]),
    )
    assert_derived_tables_match_rebuild(warehouse, TODAY)


@pytest.mark.parametrize("own", [True, False])
def test_metrics_refresh_without_fact_table_regardless_of_original_source(
    spark, warehouse, own
):
    loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    external_shop = build.make_shop(spark, lines=[line(7, quantity=9)])
    publishing.publish_metrics(
        warehouse, None if own else sales_fact(external_shop), TODAY
    )
    publishing.publish_mart(warehouse, None if own else external_shop)
    maintenance.merge_order_updates(
        warehouse, make_updates_df(spark, update(1, 1, order_date=TODAY))
    )
    expected = compute_metrics(sales_fact(warehouse.snapshot().shop()), TODAY)
    assert_same_rows(warehouse.read(METRICS).drop("expires_at"), expected)
    assert rows(warehouse.read(MART), "order_month", "revenue") == [(TODAY, 200)]


def test_compaction_preserves_rows_and_keeps_fact_current(spark, warehouse):
    populate_warehouse(warehouse, build.make_shop(spark))
    loading.append_delivery(
        warehouse,
        build.make_delivery(
            spark, orders=[build.raw_order(1)], lines=[build.raw_line(1)]
        ),
    )
    tables_before = collect_tables(warehouse)
    snapshot_before = warehouse.snapshot()
    loading.compact_warehouse(warehouse)
    assert (
        collect_tables(warehouse) == tables_before
        and publishing.read_current_sales_fact(warehouse) is not None
    )
    assert set(count_replaced_folders(snapshot_before, warehouse.snapshot())) >= set(
        SHOP_TABLES
    )
    assert (
        len(snapshot_before.folders(ORDERS)),
        len(warehouse.snapshot().folders(ORDERS)),
    ) == (2, 1)


def test_daily_corrections_are_atomic_and_idempotent(spark, warehouse):
    loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    first_day_updates = [update(2, 1, channel="App"), update(1, 1, status="Pending")]
    next_day = {"changed_at": "2025-06-20"}
    offsetting_updates = [
        update(3, 1, status="Returned", **next_day),
        update(4, 1, channel="App", **next_day),
    ]
    updates = [
        *first_day_updates,
        *offsetting_updates,
        update(5, 1, status="Returned", changed_at="2025-06-21 23:59:59"),
    ]
    maintenance.correct_sales(
        warehouse, make_updates_df(spark, *first_day_updates), TODAY
    )
    before = collect_tables(warehouse)
    with pytest.raises(SimulatedCrash), stopping_after(METRICS):
        maintenance.correct_sales(warehouse, make_updates_df(spark, updates[-1]), TODAY)
    assert collect_tables(warehouse) == before

    versions = []
    for _ in range(2):
        corrections_df = maintenance.correct_sales(
            warehouse, make_updates_df(spark, *updates, *updates), TODAY
        )
        assert rows(
            corrections_df, "change_day", "sign", "channel", "quantity", "revenue"
        ) == [
            (day("2025-06-19"), -1, "Online", -1, -200),
            (day("2025-06-19"), 1, "App", 1, 200),
            (day("2025-06-21"), -1, "App", -1, -200),
        ]
        versions.append(warehouse.snapshot().version)
    assert versions[0] == versions[1]


def test_corrections_log_includes_deliveries_and_deletes(spark, warehouse):
    populate_warehouse(warehouse, build.make_shop(spark))
    maintenance.correct_sales(warehouse, make_updates_df(spark), TODAY)
    delivery = build.make_delivery(
        spark, orders=[build.raw_order(1)], lines=[build.raw_line(1, quantity="3")]
    )
    loading.append_delivery(warehouse, delivery)
    maintenance.cascade_delete(
        warehouse,
        build.make_df(spark, DELETE_REQUESTS, [delete_request(1, order_id=1)]),
    )
    assert rows(warehouse.read(CORRECTIONS), "change_day", "item_id", "revenue") == [
        (TODAY, 1, -200),
        (TODAY, 2, 600),
    ]
    assert_derived_tables_match_rebuild(warehouse, TODAY)

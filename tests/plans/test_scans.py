"""Test that transactions minimize table scans and reuse results they have already computed."""

from unittest import mock

import pytest

from tests import builders as build
from tests.builders import customer, day, delete_request, line, order, product, update
from tests.support import (
    assert_derived_tables_match_rebuild,
    planned_writes,
    rows,
    count_scans,
    unreadable,
)
from tillwise.operators import id_sets
from tillwise.operators.corrections import diff_lines
from tillwise.plans import loading, maintenance, publishing, sync
from tillwise.schema import (
    CUSTOMERS,
    DELETE_REQUESTS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)

TODAY = day("2024-01-01")


@pytest.fixture
def stocked(spark, warehouse):
    orders = [order(1), order(2, customer_id=2)]
    lines = [line(1), line(2, product_id=2), line(3, order_id=2)]
    shop = build.make_shop(
        spark, map(customer, (1, 2)), map(product, (1, 2)), orders, lines
    )
    loading.bootstrap_if_empty(warehouse, shop)
    with warehouse.transaction() as txn:
        publishing.build_derived(txn, TODAY)
    return warehouse


def make_two_day_updates(spark):
    updates = [
        update(1, 1, customer_id=2),
        update(2, 1, status="Returned", changed_at="2025-06-20"),
    ]
    return build.make_df(spark, ORDER_UPDATES, updates)


def test_corrections_scan_lines_once_and_parent_tables_per_day(spark, stocked):
    with planned_writes(spark) as plans:
        corrections = maintenance.correct_sales(
            stocked, make_two_day_updates(spark), TODAY
        )
    assert [
        count_scans(plans, table)
        for table in (ORDER_ITEMS, CUSTOMERS, PRODUCTS, ORDERS)
    ] == [1, 2, 2, 4]
    assert rows(
        corrections.filter("item_id = 1"), "change_day", "sign", "customer_id"
    ) == [
        (day("2025-06-19"), -1, 1),
        (day("2025-06-19"), 1, 2),
        (day("2025-06-20"), -1, 2),
    ]
    assert_derived_tables_match_rebuild(stocked, TODAY)


def test_corrections_exclude_concurrently_deleted_lines(spark, stocked):
    original_lines_by_day = maintenance._lines_by_day

    def lines_by_day_with_concurrent_delete(tables, dated_updates):
        with stocked.transaction() as txn:
            txn.replace(ORDER_ITEMS, txn.read(ORDER_ITEMS).filter("id != 2"))
            publishing.build_derived(txn, TODAY)
        return original_lines_by_day(tables, dated_updates)

    updates = build.make_df(spark, ORDER_UPDATES, [update(1, 1, channel="App")])
    with mock.patch.object(
        maintenance, "_lines_by_day", lines_by_day_with_concurrent_delete
    ):
        corrections = maintenance.correct_sales(stocked, updates, TODAY)
    assert rows(corrections, "item_id", "sign") == [(1, -1), (1, 1)]


def test_order_change_diff_with_shared_tables_matches_full_diff_with_nulls_and_duplicates(
    spark,
):
    lines = [
        line(1),
        line(1),
        line(2, order_id=2),
        line(3, order_id=None),
        line(4, order_id=3, quantity=None),
    ]
    before = build.make_shop(
        spark, orders=[order(1), order(1), order(2), order(3), order(None)], lines=lines
    )
    orders = [order(1, channel=None), order(2, customer_id=None), order(3), order(None)]
    after = build.make_shop(spark, orders=orders, lines=lines)
    diff = diff_lines(before, before._replace(orders=after.orders))
    assert rows(diff) == rows(diff_lines(before, after))
    assert rows(diff, "item_id", "sign") == [(1, -4), (1, 2), (2, -1), (4, 0)]


def test_delete_propagates_to_derived_tables_without_reading_rewritten_source_tables(
    spark, stocked
):
    before = stocked.snapshot()
    requests = build.make_df(
        spark, DELETE_REQUESTS, [delete_request(1, customer_id=2, product_id=2)]
    )
    with planned_writes(spark) as plans:
        maintenance.cascade_delete(stocked, requests)
    after = stocked.snapshot()
    plan_text = "".join(plans.values())
    assert not [
        folder
        for table in SHOP_TABLES
        for folder in after.folders(table)
        if folder in plan_text
    ]
    assert any(folder in plan_text for folder in before.folders(ORDER_ITEMS))
    assert_derived_tables_match_rebuild(stocked, TODAY)


def test_line_change_diff_with_shared_tables_matches_full_diff_with_nulls_and_duplicates(
    spark,
):
    retained_lines = [line(1), line(None), line(3, product_id=None)]
    before = build.make_shop(
        spark, lines=[*retained_lines, line(2), line(2), line(None, quantity=None)]
    )
    after = build.make_shop(spark, lines=retained_lines)
    diff = diff_lines(before, before._replace(order_items=after.order_items))
    assert rows(diff) == rows(diff_lines(before, after))
    assert rows(diff, "item_id", "sign") == [(None, -1), (None, 0), (1, 0), (2, -2)]


def test_incremental_control_totals_read_only_new_files(spark, stocked):
    before = stocked.snapshot()
    previous_totals = sync.SnapshotTotals(
        before, sync.compute_control_totals(before).localCheckpoint()
    )
    with stocked.transaction() as txn:
        txn.append(
            ORDER_ITEMS, build.make_df(spark, ORDER_ITEMS, [line(3), line(None)])
        )
        txn.replace(ORDERS, txn.read(ORDERS).filter("id = 2"))
    with unreadable(
        folder for table in SHOP_TABLES for folder in before.folders(table)
    ):
        totals = rows(sync.compute_control_totals(txn, previous_totals))
    assert totals == rows(sync.compute_control_totals(txn))
    assert {(ORDER_ITEMS, 5, 9), (ORDERS, 1, 2), (CUSTOMERS, 2, 3)} <= set(totals)


@pytest.mark.parametrize("max_words", [id_sets.MAX_WORDS, 0])
def test_delete_lookup_scans_each_table_once_with_nulls_and_duplicates(
    spark, warehouse, max_words
):
    orders = [
        order(1),
        order(2, customer_id=2),
        order(3, customer_id=2),
        *[order(4, customer_id=None)] * 2,
    ]
    lines = [
        line(1),
        line(2, order_id=2, product_id=2),
        line(3, order_id=None, product_id=2),
        line(4, order_id=9),
    ]
    lines += [
        line(5, order_id=4, product_id=None),
        line(6, order_id=None, product_id=None),
    ]
    shop = build.make_shop(
        spark, map(customer, (1, 2)), map(product, (1, 2)), orders, lines
    )
    loading.bootstrap_if_empty(warehouse, shop)
    records = [
        delete_request(1, customer_id=2, product_id=2),
        *(delete_request(key, order_id=key) for key in (2, 4, 4, 9)),
    ]
    requests = build.make_df(spark, DELETE_REQUESTS, [*records, delete_request(5)])
    with mock.patch.object(id_sets, "MAX_WORDS", max_words), planned_writes(
        spark
    ) as plans:
        deleted = maintenance.cascade_delete(warehouse, requests)
    lookup_plans = {
        path: plan for path, plan in plans.items() if "/_writes/" not in path
    }
    assert [count_scans(lookup_plans, table) for table in SHOP_TABLES] == [1, 1, 1, 1]
    assert rows(deleted) == [
        (CUSTOMERS, 2, "requested"),
        *((ORDER_ITEMS, key, "cascade") for key in (2, 3, 5)),
        *(
            (ORDERS, key, "cascade" if key == 3 else "requested")
            for key in (2, 3, 4, 4)
        ),
        (PRODUCTS, 2, "requested"),
    ]


def test_delete_skips_lookup_when_all_requests_are_already_applied(spark, warehouse):
    loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    requests = build.make_df(spark, DELETE_REQUESTS, [delete_request(1, order_id=1)])
    first = maintenance.cascade_delete(warehouse, requests)
    with planned_writes(spark) as plans:
        replayed = maintenance.cascade_delete(warehouse, requests)
    assert replayed.isEmpty() and replayed.schema == first.schema
    assert len([path for path in plans if "/_writes/" not in path]) == 1

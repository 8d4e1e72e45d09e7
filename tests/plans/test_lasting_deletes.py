"""Test that replays, deliveries and reruns never restore a deleted row, reuse its id or delete a newer row."""

import pytest

from tests import builders as build
from tests.builders import (
    customer,
    day,
    delete_request,
    line,
    order,
    product,
    raw_line,
    raw_order,
    update,
)
from tests.support import SimulatedCrash, collect_tables, rows, stopping_after
from tillwise import schema
from tillwise.plans import history, loading, maintenance, publishing
from tillwise.plans.sync import nightly_sync
from tillwise.plans.tombstones import REFUSED_UPDATES, TOMBSTONES


def make_two_customer_shop(spark):
    orders = [order(1), order(2, customer_id=2)]
    lines = [line(1), line(2, order_id=2, product_id=2)]
    return build.make_shop(
        spark, [customer(1), customer(2)], [product(1), product(2)], orders, lines
    )


@pytest.fixture
def stocked(spark, warehouse):
    loading.bootstrap_if_empty(warehouse, make_two_customer_shop(spark))
    return warehouse


def delete(warehouse, *requests):
    return maintenance.cascade_delete(
        warehouse, build.make_df(warehouse.spark, schema.DELETE_REQUESTS, requests)
    )


def merge_updates(warehouse, *updates):
    return maintenance.merge_order_updates(
        warehouse, build.make_df(warehouse.spark, schema.ORDER_UPDATES, updates)
    )


def test_updates_referencing_deleted_rows_are_quarantined_once_and_latest_valid_update_wins(
    stocked,
):
    merge_updates(stocked, update(1, 2, customer_id=2))
    delete(stocked, delete_request(1, customer_id=2))
    update_log = [
        update(2, 2),
        update(3, 1),
        *(update(*ids, customer_id=2) for ids in ((1, 2), (4, 1), (5, 9))),
    ]
    for _ in range(2):
        assert rows(
            merge_updates(stocked, *update_log, *update_log),
            "id",
            "customer_id",
            "last_update_id",
        ) == [(1, 1, 3)]
        assert rows(stocked.read(REFUSED_UPDATES), "update_id", "reason") == [
            (1, "order_removed"),
            (2, "order_removed"),
            (4, "customer_removed"),
            (5, "customer_removed"),
        ]


def test_delivery_does_not_restore_deleted_parents_or_reuse_deleted_ids(spark, stocked):
    delete(stocked, delete_request(1, customer_id=2, product_id=2))
    orders = [raw_order(1), raw_order(2, customer_id=2)]
    lines = [raw_line(1), raw_line(2, product_id=2), raw_line(3, order_ref="ref-2")]
    delivery = build.make_delivery(
        spark, [build.raw_customer(2)], [build.raw_product(2)], orders, lines
    )
    loading.append_delivery(stocked, delivery)
    assert rows(stocked.read(schema.ORDER_ITEMS), "id", "order_id") == [(1, 1), (3, 3)]
    assert rows(
        stocked.read(loading.QUARANTINE), "table_name", "row_id", "outcome"
    ) == [
        ("intake_customers", 2, "removed"),
        ("intake_order_items", 2, "orphan"),
        ("intake_order_items", 3, "orphan"),
        ("intake_orders", 2, "orphan"),
        ("intake_products", 2, "removed"),
    ]


def test_delete_request_applies_once_but_its_id_is_reusable_for_another_target(
    spark, stocked
):
    premature_request = delete_request(1, order_id=3)
    assert delete(stocked, premature_request).isEmpty()
    loading.append_delivery(stocked, build.make_delivery(spark, orders=[raw_order(1)]))
    assert delete(stocked, premature_request).isEmpty()
    delete(stocked, delete_request(1, order_id=2))
    assert rows(stocked.read(schema.ORDERS), "id") == [(1,), (3,)]


def test_catalog_upsert_and_bootstrap_do_not_restore_deleted_rows(spark, stocked):
    delete(
        stocked,
        delete_request(1, customer_id=1, product_id=2),
        delete_request(2, customer_id=2),
    )
    raw_products = build.make_df(spark, schema.INTAKE_PRODUCTS, [build.raw_product(2)])
    assert rows(maintenance.upsert_catalog(stocked, raw_products), "id") == [(1,)]
    assert rows(stocked.read(maintenance.CATALOG_QUARANTINE), "outcome") == [
        ("removed",)
    ]
    loading.bootstrap_if_empty(stocked, make_two_customer_shop(spark))
    assert [rows(table, "id") for table in stocked.snapshot().shop()] == [
        [],
        [(1,)],
        [],
        [],
    ]


def test_deleted_order_is_permanently_purged_from_history(spark, stocked):
    history.init_order_history(stocked, stocked.read(schema.ORDERS))
    update_log = [update(1, 2, status="Pending"), update(2, 1, status="Returned")]
    merge_updates(stocked, *update_log)
    delete(stocked, delete_request(1, order_id=2))
    versions = history.merge_order_history(
        stocked, build.make_df(spark, schema.ORDER_UPDATES, update_log)
    )
    assert rows(versions, "order_id", "version") == [(1, 1), (1, 2)]
    assert rows(stocked.read(history.SEEN_UPDATES), "order_id") == [(1,)]


@pytest.mark.parametrize("last_table", [TOMBSTONES, maintenance.APPLIED_REQUESTS])
def test_interrupted_delete_is_not_marked_as_applied(stocked, last_table):
    before = collect_tables(stocked)
    with pytest.raises(SimulatedCrash), stopping_after(last_table):
        delete(stocked, delete_request(1, order_id=1))
    assert collect_tables(stocked) == before
    assert (
        rows(delete(stocked, delete_request(1, order_id=1)))
        == rows(stocked.read(TOMBSTONES))
        != []
    )


def test_nightly_sync_rerun_on_later_date_keeps_rows_deleted_and_publishes_for_that_date(
    spark, stocked
):
    delivery = build.make_delivery(
        spark, [build.raw_customer(2)], [], [raw_order(1, customer_id=2)], [raw_line(1)]
    )
    requests = build.make_df(
        spark, schema.DELETE_REQUESTS, [delete_request(1, customer_id=2)]
    )
    update_log = [update(1, 2, customer_id=2)]
    for today, updates in (
        ("2024-01-01", update_log),
        ("2024-01-02", update_log),
        ("2024-01-03", [*update_log, update(2, 3)]),
    ):
        nightly_sync(
            stocked,
            build.make_df(spark, schema.ORDER_UPDATES, updates),
            delivery,
            requests,
            day(today),
        )
        assert [rows(table, "id") for table in stocked.snapshot().shop()] == [
            [(1,)],
            [(1,), (2,)],
            [(1,)],
            [(1,)],
        ]
        assert rows(
            stocked.read(publishing.METRICS).filter("metric = 'clientes_ativos'"),
            "metric_key",
        ) == [(today,)]

"""Test that foreign key indexes find all orders of a customer and all lines of a product, skipping other partitions."""

import pytest

from tests import builders as build
from tests.builders import (
    customer,
    delete_request,
    line,
    order,
    product,
    raw_line,
    raw_order,
    update,
)
from tests.support import rows, unreadable
from tillwise.plans import links, loading, maintenance
from tillwise.schema import (
    CUSTOMERS,
    DELETE_REQUESTS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
)

ROWS = 4000


@pytest.fixture
def linked(spark, warehouse):
    """Return an indexed warehouse in which order n belongs to customer n and has line n for product n.

    The four id range partitions start at 0, 256, 1024 and 2304.
    """
    orders = [order(key, customer_id=key) for key in range(ROWS)]
    lines = [line(key, order_id=key, product_id=key) for key in range(ROWS)]
    shop = build.make_shop(
        spark, map(customer, range(ROWS)), map(product, range(ROWS)), orders, lines
    )
    loading.bootstrap_if_empty(warehouse, shop)
    links.publish_indexes(warehouse)
    return warehouse


def restrict_to_ranges(warehouse, *range_ids: int):
    folders = (
        folder
        for table in (ORDERS, ORDER_ITEMS)
        for folder in warehouse.snapshot().folders(table)
    )
    return unreadable(
        folder for folder in folders if int(folder.rpartition("=")[2]) not in range_ids
    )


def get_child_ids(warehouse, table: str, parent_id: int) -> list[int]:
    keys = warehouse.spark.range(parent_id, parent_id + 1)
    child_rows = links.rows_with(
        warehouse.snapshot(), table, links.FOREIGN_KEY_COLUMNS[table], keys
    )
    return [key for (key,) in rows(child_rows, "id")]


def test_deleting_customer_and_product_reads_only_matching_partitions(spark, linked):
    requests = build.make_df(
        spark, DELETE_REQUESTS, [delete_request(1, customer_id=7, product_id=1500)]
    )
    with restrict_to_ranges(linked, 0, 2):
        assert rows(maintenance.preview_delete(linked, requests)) == [
            (CUSTOMERS, 7, 1, 1, 200),
            (PRODUCTS, 1500, 0, 1, 200),
        ]
        assert rows(
            maintenance.cascade_delete(linked, requests), "table_name", "id"
        ) == [
            (CUSTOMERS, 7),
            (ORDER_ITEMS, 7),
            (ORDER_ITEMS, 1500),
            (ORDERS, 7),
            (PRODUCTS, 1500),
        ]
        assert (
            get_child_ids(linked, ORDERS, 7),
            get_child_ids(linked, ORDER_ITEMS, 8),
        ) == ([], [8])


def test_indexes_track_multi_step_transaction_and_compaction_drops_stale_entries(
    spark, linked
):
    delivery = build.make_delivery(
        spark, orders=[raw_order(1, customer_id=7)], lines=[raw_line(1, product_id=7)]
    )
    with linked.transaction() as txn:
        maintenance.merge_updates_in_transaction(
            txn, build.make_df(spark, ORDER_UPDATES, [update(1, 1500, customer_id=7)])
        )
        loading.append_delivery_in_transaction(txn, delivery, "next")
    with restrict_to_ranges(linked, 0, 2, 3):
        assert (
            get_child_ids(linked, ORDERS, 7),
            get_child_ids(linked, ORDER_ITEMS, 7),
        ) == ([7, 1500, ROWS], [7, ROWS])

    loading.compact_warehouse(linked)
    assert rows(linked.read(links.INDEX_TABLES[ORDERS]).filter("id IN (7, 1500)")) == [
        (7, "0"),
        (7, "2"),
        (7, "3"),
    ]


def test_stale_index_is_bypassed_until_a_transaction_rebuilds_it(spark, linked):
    with linked.transaction() as txn:
        txn.append(ORDERS, build.make_df(spark, ORDERS, [order(ROWS, customer_id=7)]))
    assert get_child_ids(linked, ORDERS, 7) == [7, ROWS]
    maintenance.merge_order_updates(linked, build.make_df(spark, ORDER_UPDATES))
    with restrict_to_ranges(linked, 0, 3):
        assert get_child_ids(linked, ORDERS, 7) == [7, ROWS]


def test_empty_indexes_are_populated_by_first_delivery(spark, warehouse):
    loading.bootstrap_if_empty(warehouse, build.make_shop(spark, orders=[], lines=[]))
    assert links.publish_indexes(warehouse).isEmpty()
    loading.append_delivery(
        warehouse,
        build.make_delivery(spark, orders=[raw_order(1)], lines=[raw_line(1)]),
    )
    assert (
        get_child_ids(warehouse, ORDERS, 1)
        == get_child_ids(warehouse, ORDER_ITEMS, 1)
        == [1]
    )


def test_delete_preview_is_read_only_and_skips_applied_requests(spark, warehouse):
    loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    premature_request = delete_request(1, order_id=2)
    maintenance.cascade_delete(
        warehouse, build.make_df(spark, DELETE_REQUESTS, [premature_request])
    )
    maintenance.merge_order_updates(
        warehouse, build.make_df(spark, ORDER_UPDATES, [update(1, 2)])
    )
    version = warehouse.snapshot().version
    requests = build.make_df(
        spark,
        DELETE_REQUESTS,
        [premature_request, delete_request(2, customer_id=1, product_id=99)],
    )
    assert rows(maintenance.preview_delete(warehouse, requests)) == [
        (CUSTOMERS, 1, 2, 1, 200)
    ]
    assert warehouse.snapshot().version == version

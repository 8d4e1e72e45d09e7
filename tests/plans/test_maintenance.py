import pytest

from tests import builders as build
from tests.builders import (
    customer,
    delete_request,
    line,
    order,
    product,
    raw_product,
    update,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_tables,
    rows,
    stopping_after,
)
from tillwise import schema
from tillwise.operators.mart import build_mart_lines, build_monthly_sales_mart
from tillwise.plans import loading, maintenance, publishing
from tillwise.plans.history import (
    ORDER_HISTORY,
    merge_order_history,
    init_order_history,
)
from tillwise.sources.files import read_shop, read_table


def merge_updates(warehouse, *updates):
    return maintenance.merge_order_updates(
        warehouse, build.make_df(warehouse.spark, schema.ORDER_UPDATES, updates)
    )


def test_merge_applies_highest_update_id_and_ignores_stale_updates(spark, warehouse):
    loading.bootstrap_if_empty(
        warehouse, build.make_shop(spark, orders=[order(1), order(2), order(3)])
    )
    latest = update(9, 1, status="Returned")
    stale = update(4, 1, status="Pending", changed_at="2030-01-01")
    merged = merge_updates(warehouse, latest, stale, latest, update(5, 2), update(6, 8))
    assert rows(merged, "id", "status", "last_update_id", "action") == [
        (1, "Returned", 9, "updated"),
        (2, "Completed", 5, "unchanged"),
        (3, "Completed", None, "unchanged"),
        (8, "Completed", 6, "inserted"),
    ]
    replayed = merge_updates(warehouse, stale)
    assert rows(replayed) == [(*row[:-1], "unchanged") for row in rows(merged)]


def test_merge_refreshes_affected_mart_partitions_in_same_transaction(spark, warehouse):
    orders = [order(month, order_date=f"2024-0{month}-15") for month in (1, 2, 3)]
    loading.bootstrap_if_empty(
        warehouse,
        build.make_shop(
            spark, orders=orders, lines=[line(key, order_id=key) for key in (1, 2, 3)]
        ),
    )
    publishing.publish_mart(warehouse, warehouse.snapshot().shop())
    before, (january, february, _) = collect_tables(
        warehouse
    ), warehouse.snapshot().folders(publishing.MART)
    with pytest.raises(SimulatedCrash), stopping_after(publishing.MART):
        merge_updates(warehouse, update(1, 1, order_date="2024-03-31"))
    assert collect_tables(warehouse) == before
    for _ in range(2):
        merge_updates(warehouse, update(1, 1, order_date="2024-03-31"))
        assert_same_rows(
            warehouse.read(publishing.MART),
            build_monthly_sales_mart(build_mart_lines(warehouse.snapshot().shop())),
        )
    assert february in warehouse.snapshot().folders(publishing.MART)
    assert january in warehouse.unused_folders()


def test_deliveries_can_be_appended_to_merged_orders(spark, warehouse):
    loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    merge_updates(warehouse, update(7, 1))
    loading.append_delivery(
        warehouse, build.make_delivery(spark, orders=[build.raw_order(1)])
    )
    assert rows(
        merge_updates(warehouse, update(3, 1), update(4, 2)), "id", "last_update_id"
    ) == [(1, 7), (2, 4)]


def test_upsert_preserves_lifecycle_quarantines_invalid_rows_and_is_idempotent(
    spark, warehouse
):
    loading.bootstrap_if_empty(
        warehouse,
        build.make_shop(
            spark, products=[product(key, lifecycle="Viral") for key in (1, 2, 3)]
        ),
    )
    cost_updates = [(1, "100.0"), (2, "90"), (3, "12,90"), (4, "100")]
    raw_products = build.make_df(
        spark,
        schema.INTAKE_PRODUCTS,
        [raw_product(key, cost=cost, lifecycle=None) for key, cost in cost_updates],
    )
    catalog = maintenance.upsert_catalog(warehouse, raw_products)
    assert rows(catalog, "id", "cost", "lifecycle", "action") == [
        (1, 100, "Viral", "unchanged"),
        (2, 90, "Viral", "updated"),
        (3, 100, "Viral", "unchanged"),
        (4, 100, "Stable", "inserted"),
    ]
    assert rows(warehouse.read(maintenance.CATALOG_QUARANTINE), "row_id", "reason") == [
        (3, "cost: decimal")
    ]
    assert rows(maintenance.upsert_catalog(warehouse, raw_products)) == [
        (*row[:-1], "unchanged") for row in rows(catalog)
    ]


def test_delete_cascades_to_children_and_ignores_unknown_ids(spark, warehouse):
    shop = build.make_shop(
        spark,
        [customer(1), customer(2)],
        [product(1), product(2)],
        [
            order(1),
            order(2, customer_id=2),
            order(3, customer_id=2),
            order(4, customer_id=99),
        ],
        [
            line(1, product_id=2),
            line(2, order_id=2),
            line(3, order_id=99),
            line(4, order_id=4, product_id=99),
        ],
    )
    loading.bootstrap_if_empty(warehouse, shop)
    requests = [
        delete_request(1, customer_id=2, product_id=2),
        delete_request(2, customer_id=2, order_id=3),
        delete_request(3, customer_id=99, order_id=99, product_id=99),
        delete_request(4),
    ]
    assert rows(
        maintenance.cascade_delete(
            warehouse, build.make_df(spark, schema.DELETE_REQUESTS, requests)
        )
    ) == [
        ("shop_customers", 2, "requested"),
        ("shop_order_items", 1, "cascade"),
        ("shop_order_items", 2, "cascade"),
        ("shop_orders", 2, "cascade"),
        ("shop_orders", 3, "requested"),
        ("shop_products", 2, "requested"),
    ]


def test_delete_is_atomic_and_preserves_all_other_rows(spark, warehouse, awkward_dir):
    loading.bootstrap_if_empty(warehouse, read_shop(spark, awkward_dir))
    before = collect_tables(warehouse)
    requests = read_table(spark, awkward_dir, schema.DELETE_REQUESTS)
    with pytest.raises(SimulatedCrash), stopping_after(schema.ORDERS):
        maintenance.cascade_delete(warehouse, requests)
    assert collect_tables(warehouse) == before
    deleted_keys = set(
        rows(maintenance.cascade_delete(warehouse, requests), "table_name", "id")
    )
    for table, old_rows in before.items():
        assert (
            rows(warehouse.read(table))
            == [row for row in old_rows if (table, row[0]) not in deleted_keys]
            != old_rows
        )
    assert maintenance.cascade_delete(warehouse, requests).isEmpty()


def test_history_merge_handles_out_of_order_batches_and_duplicate_updates(
    spark, warehouse
):
    updates = [
        update(1, 1),
        update(2, 1, status="Returned"),
        update(3, 1),
        update(4, 1),
        update(5, 9),
    ]
    for batch in (
        [updates[2], updates[3]],
        [updates[4], updates[1], updates[1]],
        updates,
    ):
        init_order_history(
            warehouse, build.make_df(spark, schema.ORDERS, [order(1), order(2)])
        )
        history = merge_order_history(
            warehouse, build.make_df(spark, schema.ORDER_UPDATES, batch)
        )
    assert rows(
        history, "order_id", "version", "update_id", "status", "is_current"
    ) == [
        (1, 1, None, "Completed", False),
        (1, 2, 2, "Returned", False),
        (1, 3, 3, "Completed", True),
        (2, 1, None, "Completed", True),
        (9, 1, 5, "Completed", True),
    ]


def test_merges_and_deliveries_keep_initialized_history_up_to_date(spark, warehouse):
    loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    init_order_history(warehouse, warehouse.read(schema.ORDERS))
    merge_updates(warehouse, update(1, 1, status="Returned"))
    merge_order_history(
        warehouse,
        build.make_df(spark, schema.ORDER_UPDATES, [update(2, 3, status="Cancelled")]),
    )
    loading.append_delivery(
        warehouse, build.make_delivery(spark, orders=map(build.raw_order, (1, 2)))
    )
    assert rows(
        warehouse.read(ORDER_HISTORY), "order_id", "version", "status", "is_current"
    ) == [
        (1, 1, "Completed", False),
        (1, 2, "Returned", True),
        (2, 1, "Completed", True),
        (3, 1, "Completed", False),
        (3, 2, "Cancelled", True),
    ]

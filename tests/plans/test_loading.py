import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests import builders as build
from tests.builders import day, raw_customer, raw_line, raw_order, raw_product
from tests.support import SimulatedCrash, collect_tables, rows, stopping_after
from tillwise import schema
from tillwise.plans import loading
from tillwise.plans.publishing import MART, METRICS, publish_mart
from tillwise.sources.files import read_delivery

TODAY = day("2024-01-01")

# Synthetic delivery with one intentionally invalid row per table.
DELIVERY = {
    schema.INTAKE_CUSTOMERS: [
        raw_customer(1, id=50, email="new@example.com"),
        raw_customer(2, id=51, created_at="2025-02-30"),
    ],
    schema.INTAKE_PRODUCTS: [
        raw_product(1, id=60, lifecycle=None, cost="1.5"),
        raw_product(2, id=60),
    ],
    schema.INTAKE_ORDERS: [
        raw_order(9, customer_id=50),
        raw_order(5, customer_id=51),
        raw_order(3, customer_id=50),
    ],
    schema.INTAKE_ORDER_ITEMS: [
        raw_line(
            1, order_ref="ref-9", product_id=60, quantity="02", discount_applied=None
        ),
        raw_line(2, order_ref="ref-5", product_id=60),
        raw_line(3, order_ref="ref-3", product_id=60, unit_price="0.1"),
    ],
}


@pytest.fixture
def source(tmp_path) -> str:
    return build.write_tables(tmp_path / "delivery", DELIVERY)


@pytest.fixture
def stocked(spark, warehouse):
    loading.bootstrap_if_empty(
        warehouse,
        build.make_shop(
            spark, orders=[build.order(700)], lines=[build.line(80, order_id=700)]
        ),
    )
    return warehouse


def test_bootstrap_loads_once_and_then_writes_nothing(spark, warehouse):
    assert loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    files = set(Path(warehouse.root).rglob("*"))
    assert not loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    assert set(Path(warehouse.root).rglob("*")) == files


def test_bootstrap_overwrites_existing_tables_when_customers_table_is_empty(
    spark, warehouse
):
    assert loading.bootstrap_if_empty(warehouse, build.make_shop(spark, customers=[]))
    assert loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    assert [table.count() for table in warehouse.snapshot().shop()] == [1, 1, 1, 1]


def test_interrupted_bootstrap_can_be_retried(spark, warehouse):
    with pytest.raises(SimulatedCrash), stopping_after(schema.CUSTOMERS):
        loading.bootstrap_if_empty(warehouse, build.make_shop(spark))
    assert loading.bootstrap_if_empty(warehouse, build.make_shop(spark))


def test_full_refresh_casts_types_assigns_ids_resolves_foreign_keys_and_publishes(
    spark, source, stocked
):
    loading.full_refresh(spark, source, stocked.root, TODAY)
    shop = stocked.snapshot().shop()
    for table, stored_df in shop.by_name().items():
        assert stored_df.schema == schema.SCHEMAS[table].toNullable()
    assert rows(shop.customers, "id", "created_at") == [(50, day("2023-01-01"))]
    assert rows(shop.products, "id", "cost", "lifecycle") == [
        (60, Decimal("1.5"), "Stable")
    ]
    assert rows(shop.orders, "id", "customer_id") == [(1, 50), (2, 50)]
    assert rows(shop.order_items, "id", "order_id", "quantity", "discount_applied") == [
        (1, 2, 2, 0),
        (2, 1, 1, 0),
    ]
    assert dict(rows(stocked.read(METRICS), "metric", "metric_value"))[
        "faturamento"
    ] == Decimal("400.10")


def test_full_refresh_leaves_all_previous_writes_unreferenced(spark, source, stocked):
    publish_mart(stocked, stocked.snapshot().shop())
    previous_writes = sorted(map(str, Path(stocked.root).glob("*/_writes/*")))
    loading.full_refresh(spark, source, stocked.root, TODAY)
    assert MART not in stocked.snapshot()
    assert sorted(stocked.unused_folders()) == previous_writes


def test_rejected_rows_are_quarantined_with_full_record_and_reason(
    spark, source, warehouse
):
    loading.full_refresh(spark, source, warehouse.root, TODAY)
    quarantine = rows(
        warehouse.read(loading.QUARANTINE),
        "table_name",
        "row_id",
        "outcome",
        "reason",
        "record",
    )
    assert [row[:4] for row in quarantine] == [
        ("intake_customers", 2, "invalid", "created_at: date"),
        ("intake_order_items", 2, "orphan", "order_ref: no accepted order"),
        ("intake_orders", 5, "orphan", "customer_id: no such customer"),
        ("intake_products", 2, "invalid", "id: unique"),
    ]
    assert json.loads(quarantine[0][4]) == DELIVERY[schema.INTAKE_CUSTOMERS][1]


def test_full_refresh_is_atomic_and_idempotent(spark, source, stocked):
    def refresh():
        loading.full_refresh(
            spark, source, stocked.root, TODAY, build.instant("2024-01-01 23:00")
        )
        return collect_tables(stocked)

    before = collect_tables(stocked)
    with pytest.raises(SimulatedCrash), stopping_after(METRICS):
        refresh()
    assert collect_tables(stocked) == before
    assert refresh() == refresh() != before


def test_append_continues_id_sequence_without_rewriting_existing_files(
    spark, source, stocked
):
    existing_files = set(stocked.read(schema.ORDER_ITEMS).inputFiles())
    loading.append_delivery(stocked, read_delivery(spark, source))
    assert rows(stocked.read(schema.ORDER_ITEMS), "id", "order_id") == [
        (80, 700),
        (81, 702),
        (82, 701),
    ]
    assert existing_files < set(stocked.read(schema.ORDER_ITEMS).inputFiles())


def test_delivery_is_appended_exactly_once_across_crashes_and_reruns(
    spark, source, stocked
):
    before = collect_tables(stocked)
    delivery = read_delivery(spark, source)
    with pytest.raises(SimulatedCrash), stopping_after(schema.ORDERS):
        loading.append_delivery(stocked, delivery)
    assert collect_tables(stocked) == before
    outcomes = rows(loading.append_delivery(stocked, delivery))
    after = collect_tables(stocked)
    reordered_delivery = build.make_delivery(
        spark, *(records[::-1] for records in DELIVERY.values())
    )
    assert rows(loading.append_delivery(stocked, reordered_delivery)) == outcomes
    assert collect_tables(stocked) == after


def test_append_rejects_existing_ids_and_emails_but_resolves_stored_parents(
    spark, stocked
):
    customers = [
        raw_customer(1, email="other@example.com"),
        raw_customer(2, email="user1@example.com"),
    ]
    delivery = build.make_delivery(
        spark,
        customers,
        [raw_product(1)],
        [raw_order(1), raw_order(2, customer_id=2)],
        [raw_line(1)],
    )
    assert [row[2:] for row in rows(loading.append_delivery(stocked, delivery))] == [
        ("known", None, None),
        ("email_taken", None, None),
        ("appended", 81, 701),
        ("appended", 701, None),
        ("orphan", None, None),
        ("known", None, None),
    ]


def test_distinct_deliveries_append_sequentially_to_new_warehouse(spark, warehouse):
    for quantity in ("1", "2"):
        lines = [raw_line(1, quantity=quantity)]
        loading.append_delivery(
            warehouse,
            build.make_delivery(
                spark, [raw_customer(1)], [raw_product(1)], [raw_order(1)], lines
            ),
        )
    assert rows(warehouse.read(schema.ORDER_ITEMS), "id", "order_id", "quantity") == [
        (1, 1, 1),
        (2, 2, 2),
    ]


def test_migration_only_backfills_defaults(spark, warehouse):
    legacy_df = build.make_df(
        spark, schema.INTAKE_PRODUCTS, [raw_product(1, cost="12,90")]
    ).drop("lifecycle")
    loading.migrate_defaults(warehouse, {schema.INTAKE_PRODUCTS: legacy_df})
    assert warehouse.read(schema.INTAKE_PRODUCTS).first().asDict() == raw_product(
        1, cost="12,90", lifecycle="Stable"
    )

"""Derived tables stay in sync with every change, and the nightly sync runs each stage exactly once."""

from decimal import Decimal

import pytest

from tests import builders as build
from tests.builders import day, line, order
from tests.support import (
    SimulatedCrash,
    assert_derived_tables_match_rebuild,
    assert_same_rows,
    rows,
    stopping_after,
)
from tillwise import schema
from tillwise.plans import loading, maintenance, publishing
from tillwise.plans.sync import SYNC_LOG, nightly_sync
from tillwise.sources.files import read_delivery, read_shop, read_tables
from tillwise.sources.warehouse import Warehouse

TODAY = day("2025-06-18")


def test_late_arriving_dimensions_and_product_renames_propagate_to_derived_tables(
    spark, warehouse
):
    orders = [
        order(1),
        order(2, customer_id=2, order_date="2024-02-01"),
        order(3, order_date="2024-03-01"),
    ]
    lines = [line(1), line(2, order_id=2), line(3, order_id=3, product_id=2)]
    loading.bootstrap_if_empty(
        warehouse, build.make_shop(spark, orders=orders, lines=lines)
    )
    with warehouse.transaction() as txn:
        publishing.build_derived(txn, TODAY)
    loading.append_delivery(
        warehouse,
        build.make_delivery(spark, [build.raw_customer(2)], [build.raw_product(2)]),
    )
    assert_derived_tables_match_rebuild(warehouse, TODAY)
    assert set(txn.folders(publishing.SALES_FACT)) < set(
        warehouse.snapshot().folders(publishing.SALES_FACT)
    )
    renamed_df = build.make_df(
        spark, schema.INTAKE_PRODUCTS, [build.raw_product(2, name="New")]
    )
    maintenance.upsert_catalog(warehouse, renamed_df)
    assert_derived_tables_match_rebuild(warehouse, TODAY)


def test_interrupted_sync_resumes_and_matches_running_jobs_sequentially(
    spark, warehouse, awkward_dir, tmp_path
):
    updates, requests = read_tables(
        spark, awkward_dir, [schema.ORDER_UPDATES, schema.DELETE_REQUESTS]
    )
    delivery = read_delivery(spark, awkward_dir)
    reference_warehouse = Warehouse(spark, tmp_path / "in turn")
    for target in (warehouse, reference_warehouse):
        loading.bootstrap_if_empty(target, read_shop(spark, awkward_dir))
    maintenance.merge_order_updates(reference_warehouse, updates)
    loading.append_delivery(reference_warehouse, delivery)
    maintenance.cascade_delete(reference_warehouse, requests)

    with pytest.raises(SimulatedCrash), stopping_after(maintenance.REMOVALS):
        nightly_sync(warehouse, updates, delivery, requests, TODAY)
    assert rows(warehouse.read(SYNC_LOG).select("stage").distinct()) == [
        ("appended",),
        ("initial",),
        ("merged",),
    ]
    assert_derived_tables_match_rebuild(warehouse, TODAY)

    totals = rows(nightly_sync(warehouse, updates, delivery, requests, TODAY))
    assert_derived_tables_match_rebuild(warehouse, TODAY)
    for table in schema.SHOP_TABLES:
        assert_same_rows(warehouse.read(table), reference_warehouse.read(table))
        ids = [key for (key,) in rows(reference_warehouse.read(table), "id")]
        assert ("deleted", table, len(ids), sum(ids)) in totals
    revenue = {
        name: [row[3] for row in totals if row[1] == name]
        for name in ("faturamento", "sales_fact")
    }
    assert (
        len(totals) == 44
        and revenue["faturamento"] == revenue["sales_fact"] != [Decimal(0)] * 4
    )

    version = warehouse.snapshot().version
    assert rows(nightly_sync(warehouse, updates, delivery, requests, TODAY)) == totals
    assert warehouse.snapshot().version == version

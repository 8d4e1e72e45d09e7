"""Tests that streaming state is exact and compact, and that a micro-batch accesses only a small part of it."""

import random
from collections import Counter

import pytest

from tests import builders as build
from tests.builders import day, feed_line
from tests.streaming.inbox import Inbox
from tests.support import (
    assert_same_rows,
    count_replaced_folders,
    rows,
    settings,
    unreadable,
)
from tillwise.plans.loading import bootstrap_if_empty
from tillwise.schema import CUSTOMERS, LINE_FEED, ORDER_UPDATES, PRODUCTS, SCHEMAS
from tillwise.streaming import counters, ingest, pairs, revisions
from tillwise.streaming.feeds import make_refreshing_lookup
from tillwise.streaming.seen import RANGE_IDS
from tillwise.streaming.totals import BUCKETS_SETTING, IncrementalTable

EDGE_IDS = [
    -(2**63),
    -RANGE_IDS - 1,
    -RANGE_IDS,
    -1,
    0,
    1,
    RANGE_IDS - 1,
    RANGE_IDS,
    2**53,
    2**53 + 1,
    2**63 - 1,
]


def count_state_rows(job) -> int:
    query = job.start()
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_dense_ids_use_one_state_row_per_range_and_distinct_counts_use_none(
    warehouse, inbox
):
    num_lines = 10 * RANGE_IDS
    inbox.deliver(
        [
            feed_line(key, order_id=key // 2, customer_id=key % 700)
            for key in range(num_lines)
        ]
    )
    assert count_state_rows(counters.daily_revenue_job(warehouse, inbox.stream())) == 10
    assert count_state_rows(counters.daily_distinct_job(warehouse, inbox.stream())) == 0
    assert rows(warehouse.read(counters.DAILY_DISTINCT.name)) == [
        (day("2024-11-01"), num_lines // 2, 700)
    ]
    assert warehouse.read(counters.DAILY_MEMBERS.name).count() == 2


def test_stateful_deduplication_preserves_values_and_emits_each_id_once(
    spark, warehouse, inbox
):
    edge_values = {
        "quantity": -(2**31),
        "unit_price": "-99999999.99",
        "sold_at": "1969-12-31 23:59:59.999999",
    }
    records = [feed_line(key, customer_id=key, **edge_values) for key in EDGE_IDS]
    records.append(
        feed_line(
            5,
            customer_id=None,
            product_id=None,
            quantity=None,
            unit_price=None,
            sold_at=None,
        )
    )
    for batch in (records[::2] * 2, records):
        inbox.deliver(batch)
    shop = build.make_shop(spark)
    ingested_df = ingest.ingest_job(
        warehouse, inbox.stream(), shop.products, shop.customers
    ).catch_up()
    assert_same_rows(
        ingested_df.select(SCHEMAS[LINE_FEED].names),
        build.make_arrow_table(LINE_FEED, records),
    )


@pytest.mark.parametrize("quantity", [500, -1])
def test_single_line_batch_reads_one_totals_partition(
    spark, warehouse, inbox, quantity
):
    products_df = spark.range(400).selectExpr("id", "string(id) AS name")
    inbox.deliver([feed_line(key, product_id=key, quantity=key) for key in range(400)])
    counters.leaderboard_job(warehouse, inbox.stream(), products_df, k=3).catch_up()

    snapshot = warehouse.snapshot()
    totals_table = counters.PRODUCT_UNITS.name
    (partition,) = snapshot.locate(
        {totals_table: spark.sql("SELECT '399' AS product_name")}
    )[totals_table]
    inbox.deliver([feed_line(1000, product_id=399, quantity=quantity)])
    with unreadable(
        folder
        for folder in snapshot.folders(totals_table)
        if not folder.endswith(f"={partition}")
    ):
        leaderboard_df = counters.leaderboard_job(
            warehouse, inbox.stream(), products_df, k=3
        ).catch_up()
    assert rows(leaderboard_df) == [
        ("397", 3, 397),
        ("398", 2, 398),
        ("399", 1, 399 + quantity),
    ]


def test_single_line_batch_reads_one_customer_range_partition(spark, warehouse, inbox):
    bootstrap_if_empty(
        warehouse, build.make_shop(spark, map(build.customer, range(3000)))
    )
    inbox.deliver([feed_line(1)])
    job = counters.region_revenue_job(
        warehouse,
        inbox.stream(),
        make_refreshing_lookup(spark, warehouse.root, CUSTOMERS),
    )
    with unreadable(warehouse.snapshot().folders(CUSTOMERS)[1:]):
        assert rows(job.catch_up()) == [("Sudeste", 200)]


def test_compaction_is_incremental_and_bounds_folder_count(spark, warehouse):
    table = IncrementalTable("totals", ("key",), additive=True, max_pending=2)
    rng = random.Random(3)
    expected = Counter()
    rewrites = 0
    with settings(spark, {BUCKETS_SETTING: "4"}):
        for _ in range(9):
            batch, before = {
                key: rng.randrange(1, 9) for key in rng.sample(range(60), 40)
            }, warehouse.snapshot()
            expected.update(batch)
            with warehouse.transaction() as txn:
                table.update(
                    txn, spark.createDataFrame(batch.items(), "key long, value long")
                )
            retained_folders = (
                set(txn.folders("totals")) & set(before.folders("totals"))
                if "totals" in before
                else None
            )
            assert (
                retained_folders is None
                or len({folder.rpartition("=")[2] for folder in retained_folders}) >= 2
            )
            assert max(txn.partitions("totals").values()) <= 2 * table.max_pending
            rewrites += len(count_replaced_folders(before, txn))
    assert rewrites and rows(table.read(txn)) == sorted(expected.items())
    assert rows(table.read(txn, only=spark.sql("SELECT 7L AS key"))) == [
        (7, expected[7])
    ]


def list_interior_range_folders(warehouse, table: IncrementalTable) -> list[str]:
    sorted_folders = sorted(
        warehouse.snapshot().folders(table.name),
        key=lambda folder: int(folder.rpartition("=")[2]),
    )
    return sorted_folders[1:-1]


def test_rfm_frequency_keeps_no_per_order_state_and_reads_only_affected_ranges(
    warehouse, inbox
):
    num_orders = 4 * RANGE_IDS
    inbox.deliver([feed_line(key, order_id=key) for key in range(num_orders)])
    assert count_state_rows(counters.customer_rfm_job(warehouse, inbox.stream())) == 4

    late_lines = [feed_line(-1, order_id=0), feed_line(-2, order_id=0, customer_id=2)]
    inbox.deliver(
        [
            *late_lines,
            *(
                feed_line(num_orders + i, order_id=num_orders - 100 + i)
                for i in range(300)
            ),
        ]
    )
    with unreadable(list_interior_range_folders(warehouse, counters.COUNTED_ORDERS)):
        rfm_df = counters.customer_rfm_job(warehouse, inbox.stream()).catch_up()
    assert rows(rfm_df, "customer_id", "frequency") == [(1, num_orders + 200), (2, 1)]


def test_late_line_reads_only_baskets_in_its_range_partition(spark, warehouse, inbox):
    products_df = build.make_df(spark, PRODUCTS, map(build.product, (1, 2)))
    inbox.deliver([feed_line(key, order_id=key) for key in range(8000)])
    pairs.product_pairs_job(warehouse, inbox.stream(), products_df).catch_up()
    inbox.deliver(
        [
            feed_line(8000 + key, order_id=key, product_id=2)
            for key in (0, *range(7800, 8100))
        ]
    )
    with unreadable(list_interior_range_folders(warehouse, pairs.BASKET_MEMBERS)):
        pair_counts_df = pairs.product_pairs_job(
            warehouse, inbox.stream(), products_df
        ).catch_up()
    assert rows(pair_counts_df) == [("Product 1", "Product 2", 201)]


def test_bulk_updates_to_recent_orders_skip_unaffected_booking_partitions(
    spark, warehouse, tmp_path
):
    lines = [build.line(key, order_id=key) for key in range(8000)]
    shop = build.make_shop(spark, orders=map(build.order, range(8000)), lines=lines)
    inbox = Inbox(spark, tmp_path / "updates", ORDER_UPDATES)
    inbox.deliver(
        [build.update(key, key, status="Returned") for key in (0, *range(7801, 8000))]
    )
    job = revisions.revised_revenue_job(warehouse, inbox.stream(), shop)
    with unreadable(list_interior_range_folders(warehouse, revisions.BOOKINGS)):
        assert rows(job.catch_up()) == [(day("2024-01-01"), 7800 * 200, 7800)]


def test_order_updates_are_applied_without_rereading_customers(
    spark, warehouse, tmp_path
):
    orders = map(build.order, (1, 2))
    lines = [build.line(key, order_id=key) for key in (1, 2)]
    bootstrap_if_empty(
        warehouse,
        build.make_shop(spark, map(build.customer, (1, 2**40)), None, orders, lines),
    )
    inbox = Inbox(spark, tmp_path / "updates", ORDER_UPDATES)
    inbox.deliver(
        [build.update(1, 1, customer_id=2**40), build.update(2, 2, customer_id=2)]
    )
    job = revisions.revised_revenue_job(
        warehouse, inbox.stream(), warehouse.snapshot().shop()
    )
    with unreadable(warehouse.snapshot().folders(CUSTOMERS)):
        assert rows(job.catch_up()) == [(day("2024-01-01"), 200, 1)]


def test_range_partitions_are_set_by_first_non_empty_batch_and_accept_any_id(
    spark, warehouse
):
    table = IncrementalTable("known", ("id",), max_pending=1, ranged_by="id")
    dense_df = spark.range(10**15, 10**15 + 8000)
    edge_df = spark.createDataFrame([(key,) for key in EDGE_IDS], "id long")
    for batch_df in (
        dense_df.limit(0),
        dense_df,
        edge_df,
        edge_df.union(dense_df).union(dense_df),
    ):
        with warehouse.transaction() as txn:
            new_keys_df = table.new_keys(txn, batch_df)
            table.update(txn, new_keys_df)
    assert new_keys_df.isEmpty() and len(txn.partitions("known")) == 7
    assert rows(table.read(txn)) == rows(dense_df.union(edge_df))

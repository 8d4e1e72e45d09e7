"""Tests that each streaming job matches its batch SQL, regardless of micro-batch boundaries and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import builders as build
from tests.builders import day, feed_line, update
from tests.streaming.inbox import Inbox
from tests.support import assert_same_rows, rows, run_sql, settings, stopping_after
from tillwise.operators.sales import sales_fact
from tillwise.plans.loading import bootstrap_if_empty
from tillwise.plans.maintenance import upsert_catalog
from tillwise.plans.publishing import publish_metrics
from tillwise.queries.statements import statement
from tillwise.schema import (
    CUSTOMERS,
    INTAKE_PRODUCTS,
    LINE_FEED,
    ORDER_UPDATES,
    PRODUCTS,
)
from tillwise.sources.files import TableError, read_shop
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import counters, ingest, live_metrics, pairs, revisions, scoring
from tillwise.streaming.feeds import make_refreshing_lookup, read_stream
from tillwise.streaming.job import StreamJob
from tillwise.streaming.totals import BUCKETS_SETTING, IncrementalTable

JOBS = {
    "stream_daily_revenue": lambda warehouse, feed, shop: counters.daily_revenue_job(
        warehouse, feed
    ),
    "stream_daily_distinct": lambda warehouse, feed, shop: counters.daily_distinct_job(
        warehouse, feed
    ),
    "stream_customer_rfm": lambda warehouse, feed, shop: counters.customer_rfm_job(
        warehouse, feed
    ),
    "stream_product_leaderboard": lambda warehouse, feed, shop: counters.leaderboard_job(
        warehouse, feed, shop.products
    ),
    "stream_region_revenue": lambda warehouse, feed, shop: counters.region_revenue_job(
        warehouse, feed, shop.customers
    ),
    "streamed_metric_values": lambda warehouse, feed, shop: live_metrics.metrics_job(
        warehouse, feed, shop.products, shop.customers
    ),
    "stream_ingest_lines": lambda warehouse, feed, shop: ingest.ingest_job(
        warehouse, feed, shop.products, shop.customers
    ),
    "stream_late_lines": lambda warehouse, feed, shop: ingest.late_lines_job(
        warehouse, feed
    ),
    "stream_product_pairs": lambda warehouse, feed, shop: pairs.product_pairs_job(
        warehouse, feed, shop.products
    ),
    "stream_revised_revenue": revisions.revised_revenue_job,
}


def crash_before_checkpoint(job: StreamJob, monkeypatch) -> None:
    original_publish = StreamJob._publish_batch

    def publish_then_crash(*args):
        original_publish(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patched.setattr(StreamJob, "_publish_batch", publish_then_crash)
        job.catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_sql_after_out_of_order_input_crash_and_replay(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch, name
):
    inbox = Inbox(
        spark,
        tmp_path / "inbox",
        ORDER_UPDATES if name == "stream_revised_revenue" else LINE_FEED,
    )
    records = pq.read_table(f"{awkward_dir}/{inbox.table}.parquet").to_pylist()
    random.Random(name).shuffle(records)
    shop = read_shop(spark, awkward_dir)

    inbox.deliver(records[0::3])
    JOBS[name](warehouse, inbox.stream(), shop).catch_up()
    inbox.deliver(records[1::3])
    crash_before_checkpoint(JOBS[name](warehouse, inbox.stream(), shop), monkeypatch)
    inbox.deliver([])
    inbox.deliver(records[2::3] + records[:50])
    result_df = JOBS[name](warehouse, inbox.stream(), shop).catch_up()

    expected = run_sql(statement(name), awkward_dir)
    assert [mark["batch"] for mark in warehouse.snapshot().marks.values()] == [3]
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_crash_between_table_writes_commits_nothing(warehouse, inbox):
    sold_at = build.instant("2024-11-01 12:00")
    delays = [
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(hours=-1),
    ]
    inbox.deliver(
        [
            feed_line(key, published_at=sold_at + delay)
            for key, delay in enumerate(delays)
        ]
        * 2
    )
    with pytest.raises(StreamingQueryException), stopping_after(ingest.LATE_LINES):
        ingest.late_lines_job(warehouse, inbox.stream()).catch_up()
    assert warehouse.snapshot().tables() == []
    assert rows(ingest.late_lines_job(warehouse, inbox.stream()).catch_up()) == [
        (day("2024-11-01"), 2, 400, 1, 200)
    ]
    assert rows(warehouse.read(ingest.LATE_LINES), "item_id") == [(1,)]


def test_append_stream_compacts_folders_without_losing_rows(
    warehouse, inbox, monkeypatch
):
    monkeypatch.setattr("tillwise.streaming.job.FOLDERS_PER_COMPACTION", 2)
    for key in range(5):
        inbox.deliver([feed_line(key, published_at="2025-01-01")])
    ingest.late_lines_job(warehouse, inbox.stream()).catch_up()
    assert len(warehouse.snapshot().folders(ingest.LATE_LINES)) == 2
    assert rows(warehouse.read(ingest.LATE_LINES), "item_id") == [
        (key,) for key in range(5)
    ]


def test_resume_fails_after_tables_are_replaced(warehouse, inbox):
    inbox.deliver([feed_line(1)])
    counters.daily_revenue_job(warehouse, inbox.stream()).catch_up()
    with warehouse.transaction() as txn:
        txn.clear()
    inbox.deliver([feed_line(2)])
    with pytest.raises(
        StreamingQueryException, match="start the stream in a new warehouse"
    ):
        counters.daily_revenue_job(warehouse, inbox.stream()).catch_up()


def test_running_stream_updates_current_day_after_each_batch(warehouse, inbox):
    query = counters.daily_revenue_job(warehouse, inbox.stream()).start(
        every="100 milliseconds"
    )
    try:
        for key, (price, quantity, total) in enumerate(
            [(100, 1, 100), (200, 2, 500), (50, 3, 650)]
        ):
            inbox.deliver([feed_line(key, unit_price=price, quantity=quantity)])
            query.processAllAvailable()
            assert rows(counters.DAILY_REVENUE.read(warehouse.snapshot())) == [
                (day("2024-11-01"), total, key + 1)
            ]
    finally:
        query.stop()


def test_lines_arriving_years_late_are_counted_once(warehouse, inbox):
    late_line = feed_line(3, published_at="2031-01-01")
    for records in (
        [feed_line(1)],
        [feed_line(2, sold_at="2030-06-01")],
        [feed_line(1), feed_line(4), late_line],
    ):
        inbox.deliver(records)
    days = [day("2024-11-01"), day("2030-06-01")]
    revenue_df = counters.daily_revenue_job(warehouse, inbox.stream()).catch_up()
    assert rows(revenue_df, "sale_day", "line_count") == list(zip(days, [3, 1]))
    assert rows(counters.daily_distinct_job(warehouse, inbox.stream()).catch_up()) == [
        (sale_day, 1, 1) for sale_day in days
    ]


def test_resume_fails_when_checkpoint_is_lost_after_first_batch(
    warehouse, inbox, tmp_path, monkeypatch
):
    inbox.deliver([feed_line(1)])
    counters.daily_revenue_job(warehouse, inbox.stream()).catch_up()
    monkeypatch.setattr(StreamJob, "_checkpoint", str(tmp_path / "new checkpoint"))
    inbox.deliver([feed_line(2)])
    with pytest.raises(
        StreamingQueryException, match="start the stream in a new warehouse"
    ):
        counters.daily_revenue_job(
            warehouse, read_stream(inbox.spark, str(inbox.folder), LINE_FEED)
        ).catch_up()


@pytest.mark.parametrize(
    "name", ["stream_product_leaderboard", "streamed_metric_values"]
)
def test_single_line_batch_writes_few_rows_regardless_of_product_cardinality(
    spark, warehouse, inbox, name
):
    shop = build.make_shop(spark)._replace(
        products=spark.range(100_000).selectExpr("id", "string(id) AS name")
    )
    row_counts = []
    for records in (
        [feed_line(key, product_id=key) for key in range(100_000)],
        [feed_line(-1, product_id=5)],
    ):
        inbox.deliver(records)
        result_df = JOBS[name](warehouse, inbox.stream(), shop).catch_up()
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(warehouse.root).rglob("*.parquet")
            )
        )
    assert row_counts[1] - row_counts[0] <= 101
    assert any("5" in row and 2 in row for row in map(tuple, result_df.collect()))


def test_leaderboard_promotes_product_outside_batch_when_top_product_loses_units(
    spark, warehouse, inbox
):
    products_df = build.make_df(spark, PRODUCTS, map(build.product, (1, 2)))
    inbox.deliver([feed_line(1, quantity=5), feed_line(2, product_id=2, quantity=3)])
    counters.leaderboard_job(warehouse, inbox.stream(), products_df, k=1).catch_up()
    inbox.deliver([feed_line(3, quantity=-4)])
    assert rows(
        counters.leaderboard_job(warehouse, inbox.stream(), products_df, k=1).catch_up()
    ) == [("Product 2", 1, 3)]


def test_running_stream_accepts_product_added_after_start(
    spark, warehouse, inbox, tmp_path
):
    lookup_warehouse = Warehouse(spark, tmp_path / "stored")
    bootstrap_if_empty(lookup_warehouse, build.make_shop(spark))
    lookups = (
        make_refreshing_lookup(spark, lookup_warehouse.root, table)
        for table in (PRODUCTS, CUSTOMERS)
    )
    job = ingest.ingest_job(warehouse, inbox.stream(), *lookups)
    inbox.deliver([feed_line(1, product_id=2)])
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        upsert_catalog(
            lookup_warehouse,
            build.make_df(spark, INTAKE_PRODUCTS, [build.raw_product(2)]),
        )
        inbox.deliver([feed_line(1, product_id=2), feed_line(2, product_id=2)])
        while warehouse.snapshot().version < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    outcomes = rows(
        job.result(warehouse.snapshot()), "item_id", "outcome", "product_name"
    )
    assert outcomes == [(1, "unknown_product", None), (2, "accepted", "Product 2")]


def test_metrics_stream_updates_value_and_expiry_only_for_changed_keys(
    spark, warehouse, inbox
):
    shop = build.make_shop(spark)
    publish_metrics(
        warehouse,
        sales_fact(shop),
        day("2024-01-01"),
        build.instant("2024-01-01 23:00"),
    )
    metrics_per_batch = []
    for key, sold_at in enumerate(["2024-11-01", "2024-11-02"], start=2):
        inbox.deliver([feed_line(key, sold_at=sold_at, quantity=5)])
        metrics_df = live_metrics.metrics_job(
            warehouse, inbox.stream(), shop.products, shop.customers
        ).catch_up()
        metrics_per_batch.append(
            {(row.metric, row.metric_key): row for row in metrics_df.collect()}
        )
    first, second = metrics_per_batch
    units_key = ("top_produtos", "Product 1")
    assert (first[units_key].metric_value, second[units_key].metric_value) == (6, 11)
    assert second[units_key].expires_at > first[units_key].expires_at
    for unchanged_key in (("faturamento", "2024-01-01"), ("faturamento", "2024-11-01")):
        assert second[unchanged_key] == first[unchanged_key]


def test_day_with_only_anonymous_lines_has_zero_active_customers(
    spark, warehouse, inbox
):
    shop = build.make_shop(spark)
    inbox.deliver([feed_line(1, customer_id=None, product_id=None)])
    metrics_df = live_metrics.metrics_job(
        warehouse, inbox.stream(), shop.products, shop.customers
    ).catch_up()
    metrics = dict(rows(metrics_df, "metric", "metric_value"))
    assert metrics == {"faturamento": 200, "pedidos_count": 1, "clientes_ativos": 0}


def test_revised_revenue_reflects_latest_order_update(spark, warehouse, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", ORDER_UPDATES)
    shop = build.make_shop(spark)
    assert rows(
        revisions.revised_revenue_job(warehouse, inbox.stream(), shop).catch_up()
    ) == [(day("2024-01-01"), 200, 1)]
    february_revenue = [(day("2024-02-01"), 200, 1)]
    for order_update, expected in [
        (update(5, 1, order_date="2024-02-01"), february_revenue),
        (update(4, 1, status="Cancelled"), february_revenue),
        (update(6, 1, status="Returned"), []),
    ]:
        inbox.deliver([order_update])
        assert (
            rows(
                revisions.revised_revenue_job(
                    warehouse, inbox.stream(), shop
                ).catch_up()
            )
            == expected
        )


def test_restarted_scoring_stream_reuses_saved_model(
    spark, warehouse, inbox, small_dir
):
    sales_df = sales_fact(read_shop(spark, small_dir))
    inbox.deliver(
        [
            feed_line(1),
            feed_line(2, quantity=900, unit_price=90000),
            feed_line(3, quantity=None),
        ]
    )
    scoring.scoring_job(warehouse, inbox.stream(), sales_df).catch_up()
    inbox.deliver([feed_line(1), feed_line(4)])
    scored_df = scoring.scoring_job(
        warehouse, inbox.stream(), training_sales=sales_df.limit(0)
    ).catch_up()
    assert rows(scored_df, "item_id", "label") == [(1, 1), (2, -1), (4, 1)]
    assert (
        scored_df.filter("label = 1").select("score", "threshold").distinct().count()
        == 1
    )


def test_empty_feed_returns_empty_table_and_missing_feed_raises(
    spark, warehouse, inbox, tmp_path
):
    result_df = counters.daily_revenue_job(warehouse, inbox.stream()).catch_up()
    assert (result_df.columns, result_df.count()) == (
        ["sale_day", "revenue", "line_count"],
        0,
    )
    with pytest.raises(TableError, match="order_line_feed is missing"):
        read_stream(spark, str(tmp_path), LINE_FEED)


@pytest.mark.parametrize("column", ["item_id", "quantity", "unit_price", "sold_at"])
def test_missing_column_in_later_file_fails_stream_without_publishing(
    warehouse, inbox, column
):
    inbox.deliver([feed_line(1)])
    job = counters.daily_revenue_job(warehouse, inbox.stream())
    rows_before = rows(job.catch_up())
    inbox.deliver([feed_line(2)], without=[column])
    with pytest.raises(
        StreamingQueryException,
        match=f"order_line_feed at .*/2.parquet lacks the column {column}",
    ):
        job.catch_up()
    assert rows(job.result(warehouse.snapshot())) == rows_before


def test_nulls_and_extreme_values_are_not_treated_as_missing_columns(warehouse, inbox):
    inbox.deliver([{**feed_line(1), "unit_price": None}])
    inbox.deliver([{**feed_line(2), "item_id": -(2**63), "quantity": -(2**31)}])
    assert rows(
        counters.daily_revenue_job(warehouse, inbox.stream()).catch_up(), "line_count"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("additive", "expected"), [(True, [(0, 12), (1, 9)]), (False, [(0, 6), (1, 5)])]
)
def test_incremental_table_compaction_preserves_rows(
    spark, warehouse, additive, expected
):
    table = IncrementalTable("totals", ("key",), additive, max_pending=2)
    folder_counts = []
    for value in range(7):
        with settings(spark, {BUCKETS_SETTING: "1"}), warehouse.transaction() as txn:
            table.update(
                txn, spark.sql(f"SELECT {value % 2} AS key, {value}L AS value")
            )
        folder_counts.append(len(txn.folders("totals")))
    assert folder_counts == [1, 2, 3, 1, 2, 3, 1]
    assert rows(table.read(warehouse.snapshot())) == expected

"""Tests that the metrics stream resumes from the metrics published by a batch job."""

import pytest

from tests import builders as build
from tests.builders import day, feed_line, line
from tests.support import rows, unreadable
from tillwise.operators.metrics import DAILY_METRICS
from tillwise.operators.sales import sales_fact
from tillwise.plans import loading, maintenance
from tillwise.plans.publishing import SALES_FACT, publish_metrics, publish_sales_fact
from tillwise.schema import DELETE_REQUESTS, ORDER_UPDATES
from tillwise.sources.files import TableError
from tillwise.streaming.live_metrics import STREAM_LINE_IDS, metrics_job

TODAY = day("2024-01-02")
UNITS_METRIC_KEY = ("top_produtos", "Product 1")


@pytest.fixture
def shop(spark):
    return build.make_shop(spark, lines=[line(1, quantity=51)])


def stream(warehouse, inbox, shop, *records) -> dict:
    if records:
        inbox.deliver(records)
    metrics_df = metrics_job(
        warehouse, inbox.stream(), shop.products, shop.customers
    ).catch_up()
    return {(metric, key): value for metric, key, value, _ in metrics_df.collect()}


def test_streamed_lines_add_to_batch_totals_without_double_counting(
    warehouse, inbox, shop
):
    publish_metrics(warehouse, sales_fact(shop), TODAY)
    assert stream(warehouse, inbox, shop)[UNITS_METRIC_KEY] == 51
    for _ in range(2):
        assert (
            stream(warehouse, inbox, shop, feed_line(1, quantity=7), feed_line(2))[
                UNITS_METRIC_KEY
            ]
            == 52
        )


def test_distinct_counts_deduplicate_across_batch_and_stream_on_day_without_initial_count(
    warehouse, inbox, shop
):
    publish_metrics(warehouse, sales_fact(shop), TODAY)
    late_lines = [
        feed_line(2, sold_at="2024-01-01"),
        feed_line(3, sold_at="2024-01-01", order_id=2, customer_id=2),
    ]
    metrics = stream(warehouse, inbox, shop, *late_lines)
    assert [metrics[metric, "2024-01-01"] for metric in DAILY_METRICS] == [10600, 2, 2]
    assert metrics["clientes_ativos", "2024-01-02"] == 0


@pytest.mark.parametrize("with_fact", [False, True])
def test_batch_jobs_and_stream_can_be_interleaved(
    spark, warehouse, inbox, shop, with_fact
):
    loading.bootstrap_if_empty(warehouse, shop)
    if with_fact:
        publish_sales_fact(warehouse)
    assert (
        stream(
            warehouse,
            inbox,
            shop,
            feed_line(2, order_id=2),
            feed_line(3, order_id=3, quantity=10),
        )[UNITS_METRIC_KEY]
        == 11
    )
    publish_metrics(warehouse, None, TODAY)
    assert stream(warehouse, inbox, shop)[UNITS_METRIC_KEY] == 62

    # The batch delivery stores line 2 with a different quantity, which overrides the streamed one.
    delivery = build.make_delivery(
        spark, orders=[build.raw_order(1)], lines=[build.raw_line(1, quantity="2")]
    )
    loading.append_delivery(warehouse, delivery)
    assert stream(warehouse, inbox, shop)[UNITS_METRIC_KEY] == 63
    assert rows(warehouse.read(STREAM_LINE_IDS), "item_id") == [(3,)]

    maintenance.cascade_delete(
        warehouse,
        build.make_df(spark, DELETE_REQUESTS, [build.delete_request(1, order_id=1)]),
    )
    assert (
        stream(warehouse, inbox, shop, feed_line(1, quantity=51))[UNITS_METRIC_KEY]
        == 12
    )


def test_subsequent_handover_reads_only_changed_months_and_months_with_streamed_lines(
    spark, warehouse, inbox
):
    # Order n is placed in month n and contains line n, with 10**n units.
    orders = [build.order(key, order_date=f"2024-0{key}-01") for key in range(1, 6)]
    lines = [line(key, order_id=key, quantity=10**key) for key in range(1, 6)]
    shop = build.make_shop(spark, map(build.customer, (1, 2)), None, orders, lines)
    loading.bootstrap_if_empty(warehouse, shop)
    publish_sales_fact(warehouse)
    publish_metrics(warehouse, None, day("2024-06-01"))
    march = {"sold_at": "2024-03-01"}
    april = {"sold_at": "2024-04-01"}
    assert (
        stream(
            warehouse, inbox, shop, feed_line(6, order_id=6, customer_id=2, **march)
        )[UNITS_METRIC_KEY]
        == 111_111
    )

    return_update = build.update(1, 1, order_date="2024-01-01", status="Returned")
    maintenance.merge_order_updates(
        warehouse, build.make_df(spark, ORDER_UPDATES, [return_update])
    )
    request = build.delete_request(1, order_id=2, customer_id=2)
    maintenance.cascade_delete(
        warehouse, build.make_df(spark, DELETE_REQUESTS, [request])
    )
    replayed_lines = [
        feed_line(key, order_id=key, sold_at=f"2024-0{key}-01") for key in range(1, 6)
    ]
    new_lines = [feed_line(7, order_id=3, **march), feed_line(8, order_id=8, **april)]
    with unreadable(
        path
        for path in warehouse.snapshot().folders(SALES_FACT)
        if "2024-03-01" not in path
    ):
        metrics = stream(warehouse, inbox, shop, *replayed_lines, *new_lines)
    assert (
        rows(warehouse.read(STREAM_LINE_IDS), "item_id") == [(1,), (7,), (8,)]
        and metrics[UNITS_METRIC_KEY] == 111_003
    )
    assert [metrics[metric, "2024-03-01"] for metric in DAILY_METRICS] == [
        1001 * 200,
        1,
        1,
    ]
    assert [metrics[metric, "2024-04-01"] for metric in DAILY_METRICS] == [
        10_001 * 200,
        2,
        1,
    ]


def test_deleting_order_customer_or_product_cascades_to_stream_only_lines(
    spark, warehouse, inbox
):
    parents = (
        [builder(1), builder(2)]
        for builder in (build.customer, build.product, build.order)
    )
    shop = build.make_shop(spark, *parents)
    loading.bootstrap_if_empty(warehouse, shop)
    batch_metrics = {
        (metric, key): value
        for metric, key, value, _ in publish_metrics(warehouse, None, TODAY).collect()
    }
    delete_keys = {"order_id": 2, "customer_id": 2, "product_id": 2}
    earlier_lines, later_lines = (
        [feed_line(key, **{column: 2}) for key, column in enumerate(delete_keys, start)]
        for start in (2, 5)
    )
    assert (
        stream(warehouse, inbox, shop, *earlier_lines)["faturamento", "2024-11-01"]
        == 600
    )

    maintenance.cascade_delete(
        warehouse,
        build.make_df(spark, DELETE_REQUESTS, [build.delete_request(1, **delete_keys)]),
    )
    assert stream(warehouse, inbox, shop, *later_lines) == batch_metrics


def test_stream_ignores_stale_totals_from_earlier_publish(warehouse, inbox, shop):
    for sales_df in (sales_fact(shop), sales_fact(shop).limit(0)):
        publish_metrics(warehouse, sales_df, TODAY)
    metrics = stream(warehouse, inbox, shop, feed_line(2, sold_at="2024-01-01"))
    assert (
        metrics["faturamento", "2024-01-01"]
        == metrics["vendas_regiao", "Sudeste"]
        == 200
    )


def test_stream_refuses_to_overwrite_metrics_with_unknown_source_sales(
    warehouse, inbox, shop
):
    publish_metrics(warehouse, sales_fact(shop), TODAY, for_stream=False)
    with pytest.raises(TableError, match="not known which sales"):
        stream(warehouse, inbox, shop, feed_line(2))

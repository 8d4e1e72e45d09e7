"""Data skew tests: when a third of the rows share one hot key, no single task receives all of them.

The queries run in a separate Spark session with scaled-down size thresholds, so that small tables are treated like
large ones. The session's event log provides the number of shuffle records read by each task.
"""

import json
import random
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import builders as build
from tillwise import schema
from tillwise.operators.baskets import cross_sell_suggestions
from tillwise.queries.index import all_queries
from tillwise.session import build_session

ROWS, FILES = 60_000, 12

QUERIES = [
    *(
        "append_order_batch",
        "bi_subtotals",
        "cap_purchases",
        "cascade_delete",
        "catalog_with_sales",
    ),
    *(
        "check_foreign_keys",
        "check_unique",
        "cohort_retention",
        "cross_sell_suggestions",
        "filtered_sales",
    ),
    *(
        "forecast_by_product",
        "purchase_cohorts",
        "republish_metrics",
        "stored_tables_audit",
    ),
    *(
        "customer_recommendations",
        "frequent_bundles",
        "fulfilment_report",
        "lifecycle_evidence",
        "order_history",
    ),
    *(
        "product_groups",
        "top_pairs",
        "stream_customer_rfm",
        "stream_ingest_lines",
        "stream_product_pairs",
    ),
    *(
        "customer_lifetimes",
        "lasting_deletes",
        "sales_corrections",
        "stream_daily_distinct",
        "stream_metrics",
    ),
    "deletion_preview",
]
WIDE_BASKETS = (4, 5, 50)

SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.shuffle.compress": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def write_skewed_tables(output_dir: Path) -> None:
    rng = random.Random(8)

    def sample_key(hot_key: int = 0) -> int:
        return hot_key if rng.random() < 1 / 3 else rng.randrange(ROWS)

    row_factories = {
        schema.CUSTOMERS: build.customer,
        schema.PRODUCTS: lambda n: build.product(n, name=f"Product {sample_key()}"),
        schema.ORDERS: lambda n: build.order(
            n, customer_id=sample_key(), order_date=f"2024-{n % 12 + 1:02d}-01"
        ),
        schema.ORDER_ITEMS: lambda n: build.line(
            n, order_id=n if n < ROWS else 0, product_id=sample_key()
        ),
        schema.INTAKE_CUSTOMERS: lambda n: build.raw_customer(
            n, email=f"user{sample_key()}@example.com"
        ),
        schema.INTAKE_PRODUCTS: lambda n: build.raw_product(n, id=sample_key()),
        schema.INTAKE_ORDERS: lambda n: build.raw_order(n, customer_id=sample_key()),
        schema.INTAKE_ORDER_ITEMS: lambda n: build.raw_line(
            n, order_ref=f"ref-{sample_key()}", product_id=sample_key(hot_key=None)
        ),
        schema.DELETE_REQUESTS: lambda n: build.delete_request(
            n, customer_id=1 + sample_key() % 500
        ),
        schema.ORDER_UPDATES: lambda n: build.update(
            n, sample_key(), customer_id=sample_key()
        ),
        schema.LINE_FEED: lambda n: build.feed_line(
            n,
            order_id=sample_key(),
            customer_id=sample_key(),
            product_id=sample_key() % 300,
        ),
    }
    for table, factory in row_factories.items():
        (output_dir / f"{table}.parquet").mkdir(parents=True)
        num_rows = ROWS * 3 // 2 if table == schema.ORDER_ITEMS else ROWS
        for file_index in range(FILES):
            records = map(factory, range(file_index, num_rows, FILES))
            pq.write_table(
                build.make_arrow_table(table, records),
                output_dir / f"{table}.parquet" / f"{file_index}.parquet",
            )


def run_with_event_log(tables: Path, log: Path) -> None:
    spark = build_session(
        "local[*]",
        {
            **SCALED_DOWN_CONF,
            "spark.eventLog.dir": str(log),
            "spark.driver.memory": "4g",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    for name in QUERIES:
        spark.sparkContext.setJobGroup(name, name)
        # Run a trivial job to mark the start of the query in the event log.
        spark.range(1).collect()
        all_queries()[name](spark, str(tables)).write.format("noop").mode(
            "append"
        ).save()
    for num_baskets in WIDE_BASKETS:
        spark.sparkContext.setJobGroup(
            f"{num_baskets} wide baskets", "each holds a random 1,500 of 5,000 names"
        )
        sales = spark.range(num_baskets * 5000).filter("pmod(xxhash64(id), 10) < 3")
        cross_sell_suggestions(
            sales.selectExpr(
                "id div 5000 AS order_id", "string(id % 5000) AS product_name"
            )
        ).count()
    spark.sparkContext.setJobGroup(
        "plain window", "a window by customer, for comparison"
    )
    orders = spark.read.parquet(str(tables / "shop_orders.parquet"))
    orders.selectExpr("count(*) OVER (PARTITION BY customer_id)").write.format(
        "noop"
    ).mode("append").save()
    spark.stop()


@pytest.fixture(scope="module")
def shuffled(tmp_path_factory) -> dict[str, list[int]]:
    """Map each query to its shuffle records read per task. Streaming jobs count toward the query that started them."""
    data_dir = tmp_path_factory.mktemp("lopsided")
    event_log_dir = tmp_path_factory.mktemp("events")
    write_skewed_tables(data_dir)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_with_event_log, data_dir, event_log_dir).result()
    shuffle_reads, query = defaultdict(list), None
    with next(event_log_dir.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerJobStart":
                # Streaming jobs use their run ID (a UUID) as the job group.
                job_group = event["Properties"]["spark.jobGroup.id"]
                query = query if "-" in job_group else job_group
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                shuffle_reads[query].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
    return shuffle_reads


def test_baseline_window_sends_hot_key_to_one_task(shuffled):
    assert max(shuffled["plain window"]) > ROWS * 0.3


@pytest.mark.parametrize("name", QUERIES)
def test_hot_key_is_spread_across_tasks(shuffled, name):
    assert 0 < max(shuffled[name]) < ROWS * 0.2


def test_shuffle_volume_grows_at_most_linearly_with_wide_basket_count(shuffled):
    records_per_basket = [
        sum(shuffled[f"{num_baskets} wide baskets"]) / num_baskets
        for num_baskets in WIDE_BASKETS
    ]
    assert max(records_per_basket) < 1.2 * records_per_basket[0] < 1500**2 / 20

"""Streaming jobs that classify incoming order lines as accepted or quarantined, and as on time or late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, unix_micros, when

from tillwise.functions.measures import money_or_zero
from tillwise.functions.rules import first_match
from tillwise.operators.validation import RANGE_CONSTRAINTS
from tillwise.schema import LINE_FEED, SCHEMAS
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse
from tillwise.streaming.counters import REQUIRED_PRICE_AND_TIME_COLUMNS
from tillwise.streaming.feeds import Lookup, deduplicate_complete_lines, resolve_lookup
from tillwise.streaming.job import StreamJob
from tillwise.streaming.totals import IncrementalTable

ACCEPTED_LINES = "accepted_lines"
QUARANTINED_LINES = "quarantined_lines"
LATE_LINES = "late_lines"
DAILY_PUNCTUALITY = IncrementalTable(
    "live_daily_punctuality", ("sale_day",), additive=True
)

# Product and customer attributes added to each line, as of ingestion time.
DETAIL_COLUMNS = ("product_name", "lifecycle", "suggested_price", "stored_region")


def validate_lines(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``outcome`` (the first violated rule, or ``accepted``) and ``DETAIL_COLUMNS`` to each feed line."""
    product_lookup = products.selectExpr(
        "id AS product_id",
        "true AS has_product",
        "name AS product_name",
        "lifecycle",
        "suggested_price",
    )
    customer_lookup = customers.selectExpr(
        "id AS customer_id", "true AS has_customer", "region AS stored_region"
    )
    enriched_df = lines.join(product_lookup, "product_id", "left").join(
        customer_lookup, "customer_id", "left"
    )
    feed_columns = SCHEMAS[LINE_FEED].names
    rules = [
        (greatest(*map(isnull, feed_columns)), "missing_value"),
        *(
            (col(column) < min_value, rule)
            for column, (rule, min_value) in RANGE_CONSTRAINTS.items()
            if column in feed_columns
        ),
        (isnull("has_product"), "unknown_product"),
        (isnull("has_customer"), "unknown_customer"),
    ]
    return enriched_df.select(
        *lines.columns, first_match(rules, "accepted").alias("outcome"), *DETAIL_COLUMNS
    )


def ingest_job(
    warehouse: Warehouse, feed: DataFrame, products: Lookup, customers: Lookup
) -> StreamJob:
    """Append each line exactly once to either the accepted or the quarantine table. The result is their union."""

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        is_accepted = col("outcome") == "accepted"
        lookups = resolve_lookup(products, lines, "product_id"), resolve_lookup(
            customers, lines, "customer_id"
        )
        with materialized(txn.spark, validate_lines(lines, *lookups)) as validated_df:
            accepted_df = validated_df.filter(is_accepted)
            rejected_df = validated_df.filter(~is_accepted)
            txn.append_all(
                {ACCEPTED_LINES: accepted_df, QUARANTINED_LINES: rejected_df}
            )

    def read_result(snapshot: Snapshot) -> DataFrame:
        return snapshot.read(ACCEPTED_LINES).unionByName(
            snapshot.read(QUARANTINED_LINES)
        )

    stream_df = deduplicate_complete_lines(feed).drop("revenue")
    return StreamJob(
        warehouse,
        ACCEPTED_LINES,
        stream_df,
        apply_batch,
        read_result,
        appends_to=(ACCEPTED_LINES, QUARANTINED_LINES),
    )


def late_lines_job(
    warehouse: Warehouse, feed: DataFrame, allowance: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Split daily line counts and revenue by whether the lines were published within ``allowance`` of the sale.

    Late lines are never dropped: each is also written once to a separate table for correcting earlier figures.
    """
    is_late = unix_micros("published_at") - unix_micros(
        "sold_at"
    ) > allowance // timedelta(microseconds=1)
    aggregations = []
    for status, condition in (("on_time", ~is_late), ("late", is_late)):
        aggregations.append(count_if(condition).alias(f"{status}_lines"))
        aggregations.append(
            money_or_zero(F.sum(when(condition, col("revenue")))).alias(
                f"{status}_revenue"
            )
        )

    def apply_batch(txn: Transaction, lines: DataFrame) -> None:
        txn.append(LATE_LINES, lines.filter(is_late))
        DAILY_PUNCTUALITY.update(txn, lines.groupBy("sale_day").agg(*aggregations))

    stream_df = deduplicate_complete_lines(feed, REQUIRED_PRICE_AND_TIME_COLUMNS)
    return StreamJob(
        warehouse,
        LATE_LINES,
        stream_df,
        apply_batch,
        DAILY_PUNCTUALITY.read,
        appends_to=(LATE_LINES,),
    )

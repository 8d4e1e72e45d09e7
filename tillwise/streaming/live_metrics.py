"""Incrementally update the metrics table from the stream of order lines.

The table always holds the latest batch job's metrics plus every streamed line they do not include. After a batch job
publishes, the stream reconciles with it: it stores that job's line ids and daily order and customer ids as bitmaps,
then replays any previously streamed lines the job did not cover. Reconciliation runs before the first micro-batch and
after every later batch job in the same warehouse, so batch and streaming runs can alternate indefinitely.

The bitmaps are tracked by month. If the warehouse has a sales fact table, later reconciliations read only the months
whose files have changed since the previous one and the months that contain streamed lines.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tillwise.functions.dates import month_start
from tillwise.functions.measures import sum_columns
from tillwise.operators import bitmaps, metrics
from tillwise.operators.frames import union_all
from tillwise.operators.removals import exclude_removed_lines
from tillwise.plans.layout import IdRanges
from tillwise.plans.publishing import (
    METRIC_TOTALS,
    METRICS,
    SALES_FACT,
    get_counted_month_stamps,
    read_counted_sales,
    get_metrics_date,
)
from tillwise.plans.tombstones import (
    TOMBSTONES,
    read_deleted_ids_for_rows,
    read_deleted_ids,
)
from tillwise.session import run_concurrently
from tillwise.sources.files import empty_table
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    merge_rows_by_key,
)
from tillwise.streaming.counters import (
    REQUIRED_PRICE_AND_TIME_COLUMNS,
    revenue_by_stored_region,
    units_by_name,
)
from tillwise.streaming.feeds import Lookup, deduplicate_complete_lines
from tillwise.streaming.job import StreamJob
from tillwise.streaming.members import (
    build_daily_members,
    get_daily_distinct_counts,
    create_members_table,
)
from tillwise.streaming.totals import IncrementalTable

PUBLISHED_METRICS = IncrementalTable(METRICS, metrics.METRIC_KEY_COLUMNS, max_pending=8)
MEMBERS = create_members_table("live_metric_members")
# Ids of the lines that batch jobs have counted or deleted, and the lines that the stream has added on top.
BATCH_LINE_IDS = "live_metric_settled_lines"
STREAM_LINE_IDS = "live_metric_added_lines"

_DISTINCT_COUNTS = (metrics.ORDER_COUNT, metrics.ACTIVE_CUSTOMERS)


def metrics_job(
    warehouse: Warehouse, feed: DataFrame, products: Lookup, customers: Lookup
) -> StreamJob:
    """Build a job that updates the metric keys affected by each micro-batch and refreshes their expiry.

    Lines already counted in the published metrics are skipped and keep their stored values. Deleted lines, and lines
    whose order, customer or product was deleted, are also skipped. Each order and customer is counted once per day
    across batch and streaming data.
    """

    def reconcile_with_batch(txn: Transaction) -> None:
        if _batch_job_has_published(txn):
            streamed_lines = (
                txn.read(STREAM_LINE_IDS)
                if STREAM_LINE_IDS in txn
                else empty_table(txn.spark, changes.schema)
            )
            _sync_batch_sales(txn, streamed_lines)
            _add_lines_to_metrics(
                txn, streamed_lines, products, customers, opening=_open(txn)
            )

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        _add_lines_to_metrics(txn, lines, products, customers)

    changes = deduplicate_complete_lines(
        feed.drop("published_at"), REQUIRED_PRICE_AND_TIME_COLUMNS
    ).drop("unit_price", "sold_at")
    return StreamJob(
        warehouse,
        "live_metrics",
        changes,
        process_batch,
        PUBLISHED_METRICS.read,
        (STREAM_LINE_IDS,),
        prepare=reconcile_with_batch,
    )


def _batch_job_has_published(snapshot: Snapshot) -> bool:
    """Return whether a batch job has published metrics since the stream's last write.

    This relies on the stream always writing ``STREAM_LINE_IDS`` together with the metrics.
    """
    last_stream_version = (
        snapshot.written_in(STREAM_LINE_IDS) if STREAM_LINE_IDS in snapshot else 0
    )
    return (
        get_metrics_date(snapshot) is not None
        and snapshot.written_in(METRICS) > last_stream_version
    )


def _sync_batch_sales(txn: Transaction, streamed_lines: DataFrame) -> None:
    """Sync ``MEMBERS`` and ``BATCH_LINE_IDS`` with the batch job's sales, discarding what ``streamed_lines`` added."""
    current_stamps = get_counted_month_stamps(txn)
    synced_stamps = txn.marks.get(BATCH_LINE_IDS)
    if current_stamps is None or synced_stamps is None:
        sales = read_counted_sales(txn)
        unchanged_blocks = []
        txn.drop(MEMBERS.name)
    else:
        stale_months = {
            month for month, _ in current_stamps.items() ^ synced_stamps.items()
        }
        stale_months |= txn.locate({MEMBERS.name: streamed_lines})[MEMBERS.name]
        sales = txn.read(SALES_FACT, stale_months)
        is_unchanged = col("month").isin(sorted(current_stamps.keys() - stale_months))
        unchanged_blocks = [txn.read(BATCH_LINE_IDS).filter(is_unchanged)]
        txn.replace_partitions(MEMBERS.name, txn.read(MEMBERS.name, ()), stale_months)
    MEMBERS.update(
        txn, build_daily_members(sales.withColumnRenamed("order_date", "sale_day"))
    )

    counted_ids = sales.select(
        "item_id", month_start("order_date").cast("string").alias("month")
    )
    processed_ids = counted_ids.union(
        read_deleted_ids(txn).order_items.withColumn("month", lit(None))
    )
    with materialized(
        txn.spark,
        union_all(
            [bitmaps.to_bitmaps(processed_ids, "item_id", "month"), *unchanged_blocks]
        ),
    ) as blocks:
        txn.replace(
            BATCH_LINE_IDS, blocks, IdRanges.fitting(blocks, "id_block").of("id_block")
        )
    txn.marks[BATCH_LINE_IDS] = current_stamps


def _open(txn: Transaction) -> DataFrame:
    """Reset the metrics and streamed lines tables, and return the published metrics as the new baseline.

    Additive metrics left over from an older publication are dropped because their sales no longer exist.
    """
    published = txn.read(METRICS)
    txn.drop(METRICS, STREAM_LINE_IDS)
    with_line_counts = published.join(
        txn.read(METRIC_TOTALS).select(*metrics.METRIC_KEY_COLUMNS, "lines"),
        list(metrics.METRIC_KEY_COLUMNS),
        "left",
    )
    return with_line_counts.filter(
        isnotnull("lines") | col("metric").isin(*_DISTINCT_COUNTS)
    ).drop("lines")


def _exclude_batch_lines(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    if TOMBSTONES in snapshot:
        lines = exclude_removed_lines(lines, read_deleted_ids_for_rows(snapshot, lines))
    if BATCH_LINE_IDS not in snapshot:
        return lines
    batch_bitmaps = snapshot.read_around(
        BATCH_LINE_IDS, lines.select(bitmaps.id_block("item_id"))
    )
    return bitmaps.not_among(
        lines,
        "item_id",
        merge_rows_by_key(batch_bitmaps.drop("month"), bitmaps.BITMAP_UNION_AGG),
    )


def _compute_additive_deltas(
    lines: DataFrame, products: Lookup, customers: Lookup
) -> DataFrame:
    """Return the deltas that ``lines`` contribute to the additive metrics."""
    sources = [
        (
            lines.groupBy("sale_day").agg(*sum_columns("revenue")),
            metrics.metric_entry(metrics.REVENUE, "sale_day", "revenue"),
        ),
        (
            units_by_name(lines, products),
            metrics.metric_entry(metrics.PRODUCT_UNITS, "product_name", "units"),
        ),
        (
            revenue_by_stored_region(lines, customers),
            metrics.region_entry("region", "revenue"),
        ),
    ]
    return union_all(metrics.explode_entries(df, entry) for df, entry in sources)


def _add_lines_to_metrics(
    txn: Transaction,
    lines: DataFrame,
    products: Lookup,
    customers: Lookup,
    opening: DataFrame | None = None,
) -> None:
    """Add ``lines`` to the published metrics, or to the ``opening`` baseline if given.

    The lines must be deduplicated and not already added by the stream.
    """
    with (
        materialized(txn.spark, _exclude_batch_lines(txn, lines)) as new_lines,
        materialized(
            txn.spark, _compute_additive_deltas(new_lines, products, customers)
        ) as deltas,
    ):
        state_writes = [
            partial(txn.append, STREAM_LINE_IDS, new_lines),
            partial(MEMBERS.update, txn, build_daily_members(new_lines)),
        ]
        run_concurrently(txn.spark, state_writes)
        distinct_counts = metrics.explode_entries(
            get_daily_distinct_counts(txn, MEMBERS, new_lines),
            metrics.metric_entry(metrics.ORDER_COUNT, "sale_day", "orders"),
            metrics.metric_entry(
                metrics.ACTIVE_CUSTOMERS, "sale_day", "active_customers"
            ),
        )
        metric_dfs = [distinct_counts, deltas]
        if opening is not None:
            metric_dfs.append(
                opening.join(
                    deltas, list(metrics.METRIC_KEY_COLUMNS), "left_semi"
                ).drop("expires_at")
            )
        elif METRICS in txn:
            metric_dfs.append(
                PUBLISHED_METRICS.read(txn, only=deltas).drop("expires_at")
            )
        updated_metrics = metrics.with_expiry(
            metrics.sum_entries(union_all(metric_dfs)), datetime.now(timezone.utc)
        )
        PUBLISHED_METRICS.update(
            txn,
            (
                updated_metrics
                if opening is None
                else metrics.upsert_metrics(opening, updated_metrics)
            ),
        )

"""Incremental maintenance of the fact table, mart, metrics and correction log.

Every job that modifies the base tables calls ``refresh_derived`` in the same transaction. It diffs the items of the
affected orders before and after the change, and applies the delta to whichever derived tables exist.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.operators import corrections
from tillwise.operators.id_sets import IdSet
from tillwise.operators.metrics import ACTIVE_CUSTOMERS
from tillwise.plans import publishing
from tillwise.plans.layout import around_orders
from tillwise.plans.publishing import (
    MART,
    METRIC_TOTALS,
    SALES_FACT,
    is_current,
    get_metrics_date,
)
from tillwise.schema import SHOP_TABLES, Shop
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize, materialized
from tillwise.sources.warehouse import Snapshot, Transaction

CORRECTIONS = "sales_corrections"


class RefreshTiming(NamedTuple):
    """Dates and timestamps used when refreshing derived tables.

    ``today`` is the as-of date of the metrics and defaults to their previous as-of date. ``published_at`` starts their
    TTL and defaults to now. Corrections are logged under ``change_day``, which defaults to ``today``.
    """

    today: date | None = None
    published_at: datetime | None = None
    change_day: date | None = None


def refresh_derived(
    change: Transaction,
    before: Snapshot,
    get_states: Callable[[], Sequence[Shop]],
    timing: RefreshTiming = RefreshTiming(),
) -> None:
    """Propagate base table changes made since ``before`` to the derived tables.

    ``get_states`` returns the before and after ``Shop`` (see ``around_orders``) for orders that changed or whose items,
    customer or products changed. Other orders may be included. Tables that were already stale are fully rebuilt.
    """
    if not all(table in before for table in SHOP_TABLES):
        return
    timing = timing._replace(today=timing.today or get_metrics_date(before))
    incremental_tables = publishing.list_current_tables(before) + (
        [CORRECTIONS] if CORRECTIONS in before else []
    )
    if incremental_tables and any(
        change.folders(table) != before.folders(table) for table in SHOP_TABLES
    ):
        with materialized(
            change.spark, corrections.diff_lines(*get_states())
        ) as compared:
            _apply_corrections(change, incremental_tables, compared, timing)
    publishing.rebuild_stale_tables(
        change, [table for table in (SALES_FACT, MART) if table in change]
    )
    if get_metrics_date(before):
        publishing.build_derived(change, timing.today, timing.published_at, monthly=())


def stored_sides(
    before: Snapshot, after: Snapshot, touched_orders: DataFrame
) -> list[Shop]:
    """Read the affected orders and related rows from both snapshots. ``touched_orders`` may contain duplicate ids."""
    affected_ids = materialize(touched_orders.distinct())
    return run_concurrently(
        after.spark,
        [
            partial(around_orders, snapshot, affected_ids)
            for snapshot in (before, after)
        ],
    )


def _apply_corrections(
    change: Transaction, tables: list[str], compared: DataFrame, timing: RefreshTiming
) -> None:
    change_day = timing.change_day or timing.today or datetime.now(timezone.utc).date()
    steps = {
        SALES_FACT: partial(
            _correct_fact, change, corrections.get_changed_sales(compared)
        ),
        MART: partial(_correct_mart, change, compared),
        CORRECTIONS: partial(
            change.append,
            CORRECTIONS,
            corrections.build_correction_log(compared, change_day),
        ),
    }
    run_concurrently(
        change.spark, [step for table, step in steps.items() if table in tables]
    )
    change.marks.update(
        {table: change.version for table in (SALES_FACT, MART) if table in tables}
    )
    if METRIC_TOTALS in tables:
        _correct_metrics(change, compared, timing)


def _correct_fact(change: Transaction, sales: DataFrame) -> None:
    """Update the fact table, reading and rewriting only slices with retractions and appending to the others."""
    retractions = sales.filter("sign < 0")
    slice_counts = change.tally(SALES_FACT, retractions)
    retracted_ids = IdSet.packed(retractions.select("item_id"), slice_counts.total())
    corrected = corrections.apply_fact_corrections(
        change.read(SALES_FACT, slice_counts),
        change.cluster(SALES_FACT, sales),
        retracted_ids,
    )
    change.replace_partitions(
        SALES_FACT, corrected, slice_counts, clustered=retracted_ids.is_broadcast
    )


def _correct_mart(change: Transaction, compared: DataFrame) -> None:
    with materialized(
        change.spark, corrections.compute_mart_deltas(compared)
    ) as deltas:
        change.rewrite(MART, deltas, partial(corrections.corrected_mart, deltas=deltas))


def _correct_metrics(
    change: Transaction, compared: DataFrame, timing: RefreshTiming
) -> None:
    """Update the metrics from the diff, rereading today's sales only if the active customers may have changed."""
    stored_totals = change.read(METRIC_TOTALS)
    today = timing.today
    totals = corrections.apply_metric_corrections(stored_totals, compared, today)
    changed_today = corrections.get_changed_sales(compared).filter(
        col("order_date") == today
    )
    if today == get_metrics_date(change) and changed_today.isEmpty():
        totals = totals.unionByName(
            stored_totals.filter(col("metric") == ACTIVE_CUSTOMERS)
        )
    else:
        totals = publishing.recompute_active_customers(totals, change, today)
    publishing.replace_metrics(change, totals, today, timing.published_at)

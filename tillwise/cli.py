"""Run loads, reports and streams from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.sales import sales_by_line, sales_by_order
from tillwise.plans import (
    dashboard,
    history,
    links,
    loading,
    maintenance,
    publishing,
    risk,
    sync,
    transfer,
)
from tillwise.queries.index import all_queries
from tillwise.queries.inputs import TODAY
from tillwise.schema import (
    CUSTOMERS,
    DEFAULTS,
    DELETE_REQUESTS,
    INTAKE_PRODUCTS,
    LINE_FEED,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    Shop,
)
from tillwise.session import build_session
from tillwise.sources.database import Database
from tillwise.sources.files import (
    FORMATS,
    TableError,
    export_table,
    read_delivery,
    read_shop,
    read_table,
    read_tables,
)
from tillwise.sources.warehouse import Warehouse, load_shop
from tillwise.streaming import counters, ingest, live_metrics, pairs, revisions, scoring
from tillwise.streaming.feeds import make_refreshing_lookup, read_stream
from tillwise.streaming.job import StreamJob

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Targets of the `publish` command. Each takes a warehouse, its stored tables and today's date.
_PUBLISHERS = {
    "fact": lambda warehouse, shop, today: publishing.publish_sales_fact(warehouse),
    "mart": lambda warehouse, shop, today: publishing.publish_mart(warehouse),
    "metrics": lambda warehouse, shop, today: publishing.publish_metrics(
        warehouse, None, today
    ),
    "links": lambda warehouse, shop, today: links.publish_indexes(warehouse),
    "audit": lambda warehouse, shop, today: publishing.publish_audit(warehouse, shop),
    "sketches": lambda warehouse, shop, today: publishing.publish_daily_sketches(
        warehouse, sales_by_line(shop)
    ),
    "anomalies": lambda warehouse, shop, today: risk.export_anomaly_report(
        warehouse, sales_by_line(shop)
    )[0],
    "churn": lambda warehouse, shop, today: risk.publish_churn_predictions(
        warehouse, sales_by_order(shop), today
    ),
}


class _StreamSpec(NamedTuple):
    """Configuration of a job for the `stream` command.

    ``follows`` names the job's refreshing lookup tables. ``starts_from`` builds its initial input from stored tables.
    """

    job: Callable[..., StreamJob]
    follows: tuple[str, ...] = ()
    starts_from: Callable[[Shop], object] | None = None
    feed: str = LINE_FEED


_STREAMS = {
    "daily-revenue": _StreamSpec(counters.daily_revenue_job),
    "daily-distinct": _StreamSpec(counters.daily_distinct_job),
    "customer-rfm": _StreamSpec(counters.customer_rfm_job),
    "leaderboard": _StreamSpec(counters.leaderboard_job, (PRODUCTS,)),
    "region-revenue": _StreamSpec(counters.region_revenue_job, (CUSTOMERS,)),
    "metrics": _StreamSpec(live_metrics.metrics_job, (PRODUCTS, CUSTOMERS)),
    "ingest": _StreamSpec(ingest.ingest_job, (PRODUCTS, CUSTOMERS)),
    "late-lines": _StreamSpec(ingest.late_lines_job),
    "anomalies": _StreamSpec(scoring.scoring_job, starts_from=sales_by_line),
    "product-pairs": _StreamSpec(pairs.product_pairs_job, (PRODUCTS,)),
    "revised-revenue": _StreamSpec(
        revisions.revised_revenue_job, starts_from=lambda shop: shop, feed=ORDER_UPDATES
    ),
}

_FILTER_OPTIONS = ("start", "end", "regions")
_REPORT_OPTIONS = (*_FILTER_OPTIONS, "today", "k", "stage", "read_at")


def _count_outcomes(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def _bootstrap(spark: SparkSession, given: Arguments) -> None:
    """Initialize a warehouse from exported tables if it has no customers yet."""
    loading.bootstrap_if_empty(
        Warehouse(spark, given.warehouse), read_shop(spark, given.source, given.format)
    )


def _import_database(spark: SparkSession, given: Arguments) -> None:
    """Initialize a warehouse from a SQL database if it has no customers yet."""
    database = Database(**json.loads(given.settings.read_text(encoding="utf-8")))
    loading.bootstrap_if_empty(
        Warehouse(spark, given.warehouse), transfer.read_database_shop(spark, database)
    )


def _refresh(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a full refresh of the stored tables and their metrics from a raw delivery."""
    outcomes = loading.full_refresh(
        spark, given.source, given.warehouse, given.today, file_format=given.format
    )
    return _count_outcomes(outcomes)


def _append(spark: SparkSession, given: Arguments) -> DataFrame:
    """Append a raw delivery to the stored tables idempotently."""
    delivery = read_delivery(spark, given.source, given.format)
    warehouse = Warehouse(spark, given.warehouse)
    return _count_outcomes(
        loading.append_delivery(warehouse, delivery, given.delivery_id, given.today)
    )


def _merge_orders(spark: SparkSession, given: Arguments) -> DataFrame:
    """Merge an order change log into the stored orders."""
    warehouse = Warehouse(spark, given.warehouse)
    updates = read_table(spark, given.source, ORDER_UPDATES, given.format)
    return (
        maintenance.merge_order_updates(warehouse, updates, given.today)
        .groupBy("action")
        .count()
    )


def _apply_corrections(spark: SparkSession, given: Arguments) -> DataFrame:
    """Merge order changes day by day and log each day's sales corrections."""
    warehouse = Warehouse(spark, given.warehouse)
    updates = read_table(spark, given.source, ORDER_UPDATES, given.format)
    corrections = maintenance.correct_sales(warehouse, updates, given.today)
    return (
        corrections.groupBy("change_day")
        .sum("quantity", "revenue")
        .orderBy("change_day")
    )


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Compact the stored tables, merging the folders created by incremental loads."""
    loading.compact_warehouse(Warehouse(spark, given.warehouse))


def _update_history(spark: SparkSession, given: Arguments) -> DataFrame:
    """Initialize the order history if needed and merge an order change log into it. Later jobs keep it up to date."""
    warehouse = Warehouse(spark, given.warehouse)
    updates = read_table(spark, given.source, ORDER_UPDATES, given.format)
    history.init_order_history(warehouse, warehouse.read(ORDERS))
    return history.merge_order_history(warehouse, updates).groupBy("is_current").count()


def _sync(spark: SparkSession, given: Arguments) -> DataFrame:
    """Apply order changes, a raw delivery and delete requests, and update the fact table, mart and metrics."""
    updates, requests = read_tables(
        spark, given.source, [ORDER_UPDATES, DELETE_REQUESTS], given.format
    )
    delivery = read_delivery(spark, given.source, given.format)
    totals = sync.nightly_sync(
        Warehouse(spark, given.warehouse), updates, delivery, requests, given.today
    )
    return totals.filter("stage = 'deleted'").drop("stage")


def _upsert_catalog(spark: SparkSession, given: Arguments) -> DataFrame:
    """Upsert a raw product delivery into the stored catalog."""
    raw_products = read_table(
        spark, given.source, INTAKE_PRODUCTS, given.format, may_lack=DEFAULTS
    )
    catalog = maintenance.upsert_catalog(
        Warehouse(spark, given.warehouse), raw_products, given.today
    )
    return catalog.groupBy("action").count()


def _delete(spark: SparkSession, given: Arguments) -> DataFrame:
    """Apply delete requests, cascading to all dependent rows."""
    requests = read_table(spark, given.source, DELETE_REQUESTS, given.format)
    deleted = maintenance.cascade_delete(
        Warehouse(spark, given.warehouse), requests, given.today
    )
    return deleted.groupBy("table_name", "cause").count()


def _preview_delete(spark: SparkSession, given: Arguments) -> DataFrame:
    """Dry-run delete requests and show what they would remove, highest revenue impact first."""
    requests = read_table(spark, given.source, DELETE_REQUESTS, given.format)
    impact = maintenance.preview_delete(Warehouse(spark, given.warehouse), requests)
    return impact.orderBy(impact["revenue"].desc(), "table_name", "id")


def _publish(spark: SparkSession, given: Arguments) -> DataFrame:
    """Compute a derived table from a warehouse's stored tables and publish it there."""
    warehouse = Warehouse(spark, given.warehouse)
    return _PUBLISHERS[given.table](warehouse, warehouse.snapshot().shop(), given.today)


def _export_dashboard(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write the dashboard datasets."""
    filters = {"start": given.start, "end": given.end, "regions": given.regions}
    return dashboard.refresh_dashboard(
        spark, given.source, given.warehouse, given.today, **filters
    )


def _stream(spark: SparkSession, given: Arguments) -> DataFrame | None:
    """Start or resume a streaming job."""
    spec = _STREAMS[given.job]
    feed = read_stream(spark, given.source, spec.feed, max_bytes=given.max_bytes)
    location = given.stored or given.warehouse
    side_inputs = [
        make_refreshing_lookup(spark, location, table) for table in spec.follows
    ]
    if spec.starts_from:
        side_inputs.append(spec.starts_from(load_shop(spark, location)))
    job = spec.job(Warehouse(spark, given.warehouse), feed, *side_inputs)
    return job.start(given.every).awaitTermination() if given.every else job.catch_up()


def _run_report(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a predefined report."""
    query = all_queries()[given.name]
    supported = set(inspect.signature(query).parameters)
    options = {
        name: value
        for name in _REPORT_OPTIONS
        if (value := getattr(given, name)) is not None
    }
    if "selection" in supported:
        supported.update(_FILTER_OPTIONS)
    elif given.name in dashboard.DATASETS:
        # Ignore the filters: these views cover all sales, as they do in the dashboard.
        options = {
            name: value
            for name, value in options.items()
            if name not in _FILTER_OPTIONS
        }
    if unsupported := sorted(options.keys() - supported):
        raise ValueError(f"{given.name} does not take {', '.join(unsupported)}.")
    return query(spark, given.source, **options)


def _run_sql(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run Spark SQL with every warehouse table registered as a temporary view."""
    snapshot = Warehouse(spark, given.warehouse).snapshot()
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table)
    return spark.sql(given.statement)


def _list_folders(spark: SparkSession, given: Arguments) -> None:
    """List the folders that hold a warehouse's tables, or those that it no longer uses."""
    warehouse = Warehouse(spark, given.warehouse)
    snapshot = warehouse.snapshot()
    active_folders = [
        folder for table in snapshot.tables() for folder in snapshot.folders(table)
    ]
    for folder in warehouse.unused_folders() if given.unused else active_folders:
        print(folder)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _length(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    shared_args = {
        "source": {"help": "folder with the input tables"},
        "settings": {
            "type": Path,
            "help": "JSON file with the JDBC url, and any properties and table_names",
        },
        "warehouse": {"help": "folder of the warehouse"},
        "--format": {
            "choices": FORMATS,
            "default": "parquet",
            "help": "format of the input files",
        },
        "--today": {**date_arg, "default": datetime.now(timezone.utc).date()},
        "--start": {**date_arg, "help": "first day of the sales to report on"},
        "--end": {**date_arg, "help": "last day of the sales to report on"},
        "--regions": {"nargs": "*", "help": "regions of the sales to report on"},
        "--output": {
            "help": "write the whole result to this new folder instead of showing its first rows"
        },
        "--output-format": {"choices": FORMATS, "default": "parquet"},
    }

    def add(
        name: str, handler: Command, /, *arg_names: str, **leading_args: dict
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for arg, options in [
            *leading_args.items(),
            *((arg, shared_args[arg]) for arg in arg_names),
        ]:
            command.add_argument(arg, **options)
        command.set_defaults(run=handler, output=None)
        return command

    load_args = ("source", "warehouse", "--format")
    export_args = ("--output", "--output-format")
    update_args = (*load_args, "--today")
    filter_args = ("--start", "--end", "--regions")
    add("bootstrap", _bootstrap, *load_args)
    add("import-database", _import_database, "settings", "warehouse")
    add("refresh", _refresh, *update_args)
    add("append", _append, *update_args).add_argument(
        "--delivery-id", help="by default a delivery is known by its content"
    )
    add("merge-orders", _merge_orders, *update_args)
    add("correct", _apply_corrections, *update_args)
    add("history", _update_history, *load_args)
    add("upsert-catalog", _upsert_catalog, *update_args)
    add("delete", _delete, *update_args)
    add("preview-delete", _preview_delete, *load_args, *export_args)
    add("sync", _sync, *update_args)
    add("reorganize", _compact, "warehouse")
    add("publish", _publish, "warehouse", "--today", table={"choices": _PUBLISHERS})
    add("dashboard", _export_dashboard, "source", "warehouse", "--today", *filter_args)

    command = add("stream", _stream, "source", "warehouse", job={"choices": _STREAMS})
    command.add_argument(
        "--stored",
        help="where the stored tables are, if not in the warehouse written to",
    )
    command.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    command.add_argument(
        "--max-bytes", type=int, help="the most input that one batch takes"
    )

    queries = all_queries()
    command = add(
        "query",
        _run_report,
        "source",
        *filter_args,
        *export_args,
        name={"choices": queries, "metavar": "NAME"},
    )
    command.add_argument(
        "--today",
        **date_arg,
        help=f"the day that the report is for; {TODAY} unless it reads live metrics",
    )
    command.add_argument("--k", type=_length, help="the length of a ranking")
    command.add_argument("--stage", help="a lifecycle stage, such as Viral")
    command.add_argument(
        "--read-at",
        type=_parse_timestamp,
        help="when published metrics are read, in UTC; by default now",
    )
    summaries = (
        f"  {name:28}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    command.epilog = "\n".join(["reports:", *summaries])

    add("sql", _run_sql, "warehouse", *export_args).add_argument("statement")
    add("folders", _list_folders, "warehouse").add_argument(
        "--unused", action="store_true"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
        if args.output:
            export_table(result, args.output, args.output_format)
        elif result is not None:
            result.show(truncate=40)
    except (TableError, AnalysisException, ValueError) as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    return 0

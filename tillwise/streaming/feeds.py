"""Helpers for reading feeds as streams, deduplicating their rows and resolving lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import to_utc_date
from tillwise.functions.measures import line_revenue
from tillwise.sources.files import existing_table_path, read_table, stream_files
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.seen import deduplicate_by_first_arrival

# A lookup table for a stream: a static DataFrame, or a function that loads the latest version for the given ids.
Lookup = DataFrame | Callable[[DataFrame], DataFrame]


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive. ``max_files`` or ``max_bytes`` limits the micro-batch size."""
    path = existing_table_path(spark, folder, table)
    if FileSystem(spark, path).is_file(path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    options = {option: limit for option, limit in limits.items() if limit is not None}
    return stream_files(spark, path, table, **options)


def deduplicate_complete_lines(
    feed: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop lines with nulls in ``required_columns`` and deduplicate by ``item_id``, however late duplicates arrive.

    Adds the UTC ``sale_day`` and ``revenue`` when ``feed`` has their source columns. Select only the columns you need
    beforehand, since every column passes through the stateful operator.
    """
    lines = deduplicate_by_first_arrival(
        feed.dropna(subset=list(required_columns)) if required_columns else feed,
        "item_id",
    )
    derived_columns = {
        "sold_at": to_utc_date("sold_at").alias("sale_day"),
        "unit_price": line_revenue().alias("revenue"),
    }
    return lines.select(
        "*",
        *(
            column
            for source, column in derived_columns.items()
            if source in feed.columns
        ),
    )


def make_refreshing_lookup(spark: SparkSession, location: str, table: str) -> Lookup:
    """Return a lookup that reloads ``table`` on every batch, from a folder of Parquet files or a warehouse.

    For a warehouse table, each batch reads only the range partitions that contain its ids.
    """

    def load_for_ids(ids: DataFrame) -> DataFrame:
        snapshot = Warehouse(spark, location).snapshot()
        return (
            snapshot.read_around(table, ids)
            if table in snapshot
            else read_table(spark, location, table)
        )

    return load_for_ids


def resolve_lookup(lookup: Lookup, df: DataFrame, column: str) -> DataFrame:
    """Return the current lookup table, covering at least the ids in ``df[column]``."""
    return (
        lookup
        if isinstance(lookup, DataFrame)
        else lookup(df.select(column).toDF("id").dropna())
    )

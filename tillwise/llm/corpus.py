"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from tillwise.operators.ranking import with_row_numbers
from tillwise.operators.skew import get_shuffle_partitions


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def sanitize_text(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(column(name), lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text``, so other columns cannot collide with an operator's internal columns."""
    return docs.select(
        column(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per inner-loop element."""
    return transform(array(value), lambda bound: body(bound))[0]


def semi_join_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column DataFrame ``ids``."""
    join_key = unused_column_name(docs)
    return docs.join(
        ids.toDF(join_key), column(id_col) == column(join_key), "left_semi"
    )


def anti_join_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is null or not in the single-column DataFrame ``ids``."""
    join_key = unused_column_name(docs)
    return docs.join(
        ids.toDF(join_key), column(id_col) == column(join_key), "left_anti"
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes. A pre-filter keeps the total task output small."""
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    return (
        df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)
    )


def assign_sorted_chunks(
    df: DataFrame, chunk_col: str, chunk_size: int, *order_by: Column | str
) -> DataFrame:
    """Materialize the rows in the total order ``order_by``, numbering chunks of ``chunk_size`` in ``chunk_col``."""
    return with_row_numbers(df, chunk_col, *order_by).withColumn(
        chunk_col, expr(f"({chunk_col} - 1) div {chunk_size}")
    )


def in_tiles(
    indexed: DataFrame,
    asking: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by index ``shard`` and query ``block``, and apply ``work`` to each such tile.

    Tiles are compute-heavy for their size, so an explicit repartition stops Spark from coalescing them into few tasks.
    """
    tile_key = ["shard", "block"]
    num_partitions = get_shuffle_partitions(indexed)
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *tile_key).groupBy(tile_key)
        for df in (indexed, asking)
    )
    return left.cogroup(right).applyInArrow(
        lambda shard, block: work(shard, block), schema
    )


def shard_phase_filters(shard_id: Column, num_shards: int) -> list[Column]:
    """Return filters on ``shard_id`` for a pilot phase of about ``sqrt(num_shards)`` shards and for the rest, if any.

    The pilot's ``k``-th score is a lower bound on the final one. Shards that start from it can prune immediately, and
    together return about ``k * sqrt(num_shards)`` rows per query instead of ``k * num_shards``.
    """
    in_pilot = pmod(shard_id, math.isqrt(num_shards) or 1) == 0
    return [in_pilot, ~in_pilot] if math.isqrt(num_shards) > 1 else [in_pilot]


class TextRewrite:
    """Preserves a DataFrame's other columns across an operator that rewrites its text.

    ``rows`` has ``id``, ``text`` and ``version``, a hash that distinguishes different texts with the same id. The other
    columns have positional names until ``finish`` restores them.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str):
        text_index = [name.lower() for name in docs.columns].index(text_col.lower())
        self._names = {
            "text" if i == text_index else f"column_{i}": name
            for i, name in enumerate(docs.columns)
        }
        internal_id_col = next(
            internal_name
            for internal_name, name in self._names.items()
            if name.lower() == id_col.lower()
        )
        key_cols = {
            "id": col(internal_id_col).cast("long"),
            "version": xxhash64("text"),
        }
        self.rows = docs.toDF(*self._names).withColumns(key_cols)

    def finish(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original column names and order, then append ``added_cols``."""
        original_cols = [
            col(internal_name).alias(name)
            for internal_name, name in self._names.items()
            if name.lower() not in added_cols
        ]
        return df.select(*original_cols, *added_cols)

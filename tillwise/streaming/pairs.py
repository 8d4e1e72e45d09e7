"""Incremental counts of products bought together, allowing an order's lines to arrive in different micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from tillwise.operators.tiles import count_blocks, generate_item_pairs
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse
from tillwise.streaming.feeds import Lookup, resolve_lookup
from tillwise.streaming.job import StreamJob
from tillwise.streaming.totals import IncrementalTable

BASKET_MEMBERS = IncrementalTable(
    "live_basket_members", ("order_id", "name"), max_pending=8, ranged_by="order_id"
)
PAIR_COUNTS = IncrementalTable(
    "live_pair_counts", ("name_a", "name_b"), additive=True, max_pending=8
)


def _get_affected_baskets(
    snapshot: Snapshot, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the full basket of every order in ``lines`` as ``(order_id, name, was_known)``."""
    named_lines = lines.join(
        products.selectExpr("id AS product_id", "name"), "product_id"
    )
    basket_items = named_lines.selectExpr("order_id", "name", "false AS was_known")
    if BASKET_MEMBERS.name in snapshot:
        basket_items = basket_items.unionByName(
            BASKET_MEMBERS.read(snapshot, only=lines).withColumn("was_known", lit(True))
        )
    return basket_items.groupBy("order_id", "name").agg(
        F.max("was_known").alias("was_known")
    )


def _generate_new_pairs(baskets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count orders per product pair where at least one name is new to the basket.

    New names sort first, so only ``item_a`` needs to be checked.
    """
    pairs = generate_item_pairs(
        baskets.select("order_id", struct("was_known", "name").alias("item")), blocks
    )
    name_columns = ("item_a.name", "item_b.name")
    return (
        pairs.filter(~col("item_a.was_known"))
        .groupBy(
            least(*name_columns).alias("name_a"),
            greatest(*name_columns).alias("name_b"),
        )
        .agg(count("*").alias("orders"))
    )


def product_pairs_job(
    warehouse: Warehouse, feed: DataFrame, products: Lookup
) -> StreamJob:
    """Build a job that maintains the number of orders containing each pair of product names.

    Basket state is stored in a table rather than the state store, where a single task would have to process a very
    large basket. Duplicate lines have no effect because their product name is already in the basket.
    """

    def process_batch(txn: Transaction, lines: DataFrame) -> None:
        product_lookup = resolve_lookup(products, lines, "product_id")
        with materialized(
            txn.spark, _get_affected_baskets(txn, lines, product_lookup)
        ) as baskets:
            BASKET_MEMBERS.update(
                txn, baskets.filter(~col("was_known")).drop("was_known")
            )
            with materialized(txn.spark, count_blocks(baskets)) as blocks:
                PAIR_COUNTS.update(txn, _generate_new_pairs(baskets, blocks))

    changes = feed.select("order_id", "product_id").dropna()
    return StreamJob(
        warehouse, PAIR_COUNTS.name, changes, process_batch, PAIR_COUNTS.read
    )

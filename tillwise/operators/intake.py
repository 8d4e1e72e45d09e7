"""Validate each row of a raw delivery and assign surrogate keys to the accepted orders and order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.functions.rules import first_match
from tillwise.operators.frames import union_all, union_with_source
from tillwise.operators.ranking import with_row_numbers
from tillwise.operators.skew import distinct_keys, add_match_flag
from tillwise.operators.validation import (
    apply_defaults,
    cast_to_stored_schema,
    add_validation_errors,
)
from tillwise.schema import (
    INTAKE_CUSTOMERS,
    INTAKE_ORDER_ITEMS,
    INTAKE_ORDERS,
    INTAKE_PRODUCTS,
    SCHEMAS,
    SHOP_TABLES,
    Delivery,
    Shop,
)
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize

# Rejection codes.
INVALID = "invalid"
KNOWN = "known"
REMOVED = "removed"
EMAIL_TAKEN = "email_taken"
ORPHAN = "orphan"


@dataclass(frozen=True)
class ValidatedBatch:
    """A delivery with ``rejection`` and ``reason`` columns, both null for accepted rows.

    Accepted orders and lines also have their new ``id``, and lines have the ``order_id`` of their parent order.
    """

    rows: Delivery

    def accepted(self) -> Shop:
        """Return the accepted rows, cast to the stored schemas and with defaults applied."""
        return Shop(
            *(
                apply_defaults(
                    cast_to_stored_schema(df.filter(isnull("rejection")), table), table
                )
                for table, df in zip(SHOP_TABLES, self.rows)
            )
        )

    def outcomes(self, accepted_label: str) -> DataFrame:
        """Return ``(table_name, row_id, outcome, id, order_id)`` for every delivered row."""
        is_accepted = isnull("rejection")
        outcome = coalesce("rejection", lit(accepted_label)).alias("outcome")

        def select_outcomes(df: DataFrame) -> DataFrame:
            order_id = (
                col("order_id") if "order_id" in df.columns else lit(None).cast("long")
            )
            ids = [
                when(is_accepted, col("id")).alias("id"),
                when(is_accepted, order_id).alias("order_id"),
            ]
            return df.select("row_id", outcome, *ids)

        return union_with_source(
            {table: select_outcomes(df) for table, df in self.rows.by_name().items()}
        )

    def quarantine(self) -> DataFrame:
        return union_all(
            get_quarantined_rows(df, table) for table, df in self.rows.by_name().items()
        )


def get_quarantined_rows(validated_df: DataFrame, table: str) -> DataFrame:
    """Return the rejected rows of one intake table with their reason and the full raw ``record`` as JSON."""
    return validated_df.filter(isnotnull("rejection")).select(
        lit(table).alias("table_name"),
        "row_id",
        col("rejection").alias("outcome"),
        "reason",
        to_json(struct(*SCHEMAS[table].names), {"ignoreNullFields": "false"}).alias(
            "record"
        ),
    )


def validate_rows(
    df: DataFrame, rejection_rules: Sequence[tuple[Column, str, str]] = ()
) -> DataFrame:
    """Add ``rejection`` and ``reason`` to the output of ``add_validation_errors``.

    Rows with validation errors are ``INVALID``. Otherwise the first matching ``(condition, rejection, reason)`` applies.
    """
    rejection_rules = [
        (isnotnull("problems"), INVALID, col("problems")),
        *rejection_rules,
    ]
    rejection_columns = {
        "rejection": first_match(
            (condition, rejection) for condition, rejection, _ in rejection_rules
        ),
        "reason": first_match(
            (condition, reason) for condition, _, reason in rejection_rules
        ),
    }
    return df.withColumns(rejection_columns).drop("problems")


def validate_by_id(
    df: DataFrame,
    deleted_ids: DataFrame,
    rejection_rules: Sequence[tuple[Column, str, str]] = (),
) -> DataFrame:
    """Run ``validate_rows`` on customers or products, whose ids come from the source. Deleted ids cannot be reused."""
    df = add_match_flag(df, "id", deleted_ids.select("id"), "was_removed")
    return validate_rows(
        df, [(col("was_removed"), REMOVED, "id: removed on request"), *rejection_rules]
    )


def admit(delivery: Delivery, stored: Shop, removed: Shop) -> ValidatedBatch:
    """Validate a delivery for appending to ``stored``. Parent tables go first, as rejections cascade to child rows.

    ``removed`` holds the ids deleted from each table. Customers and products keep their source ids. Orders and lines
    get sequential ids in arrival order, starting after the table's maximum id, including deleted ids.
    """
    customers, products, max_order_id, max_line_id = run_concurrently(
        stored.orders.sparkSession,
        [
            lambda: materialize(
                _validate_customers(
                    delivery.customers, stored.customers, removed.customers
                )
            ),
            lambda: materialize(
                _validate_products(delivery.products, stored.products, removed.products)
            ),
            lambda: _get_max_id(stored.orders, removed.orders),
            lambda: _get_max_id(stored.order_items, removed.order_items),
        ],
    )
    orders = _with_new_ids(
        _validate_orders(delivery.orders, _get_valid_ids(customers, stored.customers)),
        max_order_id,
    )
    lines = _with_new_ids(
        _validate_lines(
            delivery.order_items, _get_valid_ids(products, stored.products), orders
        ),
        max_line_id,
    )
    return ValidatedBatch(Delivery(customers, products, orders, lines))


def _validate_customers(
    raw_df: DataFrame, stored: DataFrame, removed: DataFrame
) -> DataFrame:
    flagged_df = add_match_flag(
        add_validation_errors(raw_df, INTAKE_CUSTOMERS),
        "id",
        stored.select("id"),
        "is_stored",
    )
    flagged_df = add_match_flag(
        flagged_df, "email", distinct_keys(stored.select("email")), "email_is_stored"
    )
    rejection_rules = [
        (col("is_stored"), KNOWN, "id: already stored"),
        (col("email_is_stored"), EMAIL_TAKEN, "email: already stored"),
    ]
    return validate_by_id(flagged_df, removed, rejection_rules)


def _validate_products(
    raw_df: DataFrame, stored: DataFrame, removed: DataFrame
) -> DataFrame:
    flagged_df = add_match_flag(
        add_validation_errors(raw_df, INTAKE_PRODUCTS),
        "id",
        stored.select("id"),
        "is_stored",
    )
    return validate_by_id(
        flagged_df, removed, [(col("is_stored"), KNOWN, "id: already stored")]
    )


def _validate_orders(raw_df: DataFrame, customer_ids: DataFrame) -> DataFrame:
    flagged_df = add_match_flag(
        add_validation_errors(raw_df, INTAKE_ORDERS),
        "customer_id",
        customer_ids,
        "has_customer",
    )
    return validate_rows(
        flagged_df, [(~col("has_customer"), ORPHAN, "customer_id: no such customer")]
    )


def _validate_lines(
    raw_df: DataFrame, product_ids: DataFrame, orders: DataFrame
) -> DataFrame:
    order_ids = orders.filter(isnull("rejection")).select(
        "order_ref", col("id").alias("order_id")
    )
    flagged_df = add_match_flag(
        add_validation_errors(raw_df, INTAKE_ORDER_ITEMS),
        "product_id",
        product_ids,
        "has_product",
    )
    rejection_rules = [
        (~col("has_product"), ORPHAN, "product_id: no such product"),
        (isnull("order_id"), ORPHAN, "order_ref: no accepted order"),
    ]
    return validate_rows(
        flagged_df.join(order_ids, "order_ref", "left"), rejection_rules
    )


def _get_valid_ids(validated_df: DataFrame, stored: DataFrame) -> DataFrame:
    return (
        validated_df.filter(isnull("rejection")).select("id").union(stored.select("id"))
    )


def _get_max_id(*tables: DataFrame) -> int:
    return (
        union_all(df.select("id") for df in tables)
        .agg(zeroifnull(F.max("id")))
        .first()[0]
    )


def _with_new_ids(validated_df: DataFrame, max_id: int) -> DataFrame:
    """Assign sequential ids after ``max_id`` to accepted rows. They sort first, so their ids have no gaps."""
    numbered_df = with_row_numbers(validated_df, "id", isnotnull("rejection"), "row_id")
    return numbered_df.withColumn("id", when(isnull("rejection"), col("id") + max_id))


def fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Return a content hash of tables declared in ``SCHEMAS``, independent of file location and partitioning."""

    def hash_row(table: str) -> Column:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        columns = SCHEMAS[table].names
        return xxhash64(lit(table), *columns, *map(isnull, columns)).alias("hash")

    hashes = union_all(df.select(hash_row(table)) for table, df in tables.items())
    row_count, digest = hashes.agg(
        count("*"), F.sum(col("hash").cast("decimal(38,0)"))
    ).first()
    return f"{row_count}-{int(digest or 0) % 2**64:016x}"

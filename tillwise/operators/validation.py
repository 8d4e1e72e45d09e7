"""Schema constraint validation on whole raw tables instead of row by row on insert.

Each ``check_*`` function reports one type of violation. ``add_validation_errors`` applies the same rules to decide
which rows a load accepts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from tillwise.functions.parsing import is_parsable_type, parse_strict
from tillwise.functions.rules import all_matches
from tillwise.operators.frames import union_all, union_with_source
from tillwise.operators.skew import distinct_keys, add_group_totals
from tillwise.schema import (
    ALLOWED_VALUES,
    DEFAULTS,
    INTAKE_ORDER_ITEMS,
    INTAKE_ORDERS,
    MAX_LENGTHS,
    SCHEMAS,
    STORED_TYPES,
    UNIQUE_KEYS,
    Delivery,
)

# Range constraints for order lines: column -> (rule name, minimum allowed value).
RANGE_CONSTRAINTS = {
    "quantity": ("quantity_gt_0", 1),
    "unit_price": ("unit_price_gte_0", 0),
    "unit_cost": ("unit_cost_gte_0", 0),
    "discount_applied": ("discount_gte_0", 0),
}


class ValidationRule(NamedTuple):
    column: str
    name: str
    broken: Column


def _data_columns(table: str) -> list[str]:
    return [column for column in SCHEMAS[table].names if column != "row_id"]


def required_rules(table: str) -> list[ValidationRule]:
    return [
        ValidationRule(column, "required", isnull(column))
        for column in _data_columns(table)
        if column not in DEFAULTS
    ]


def domain_rules(table: str) -> list[ValidationRule]:
    rules = []
    for column in _data_columns(table):
        dtype = STORED_TYPES.get(column)
        if column in ALLOWED_VALUES:
            rules.append(
                ValidationRule(
                    column, "choice", ~col(column).isin(*ALLOWED_VALUES[column])
                )
            )
        elif column in MAX_LENGTHS:
            rules.append(
                ValidationRule(column, "length", length(column) > MAX_LENGTHS[column])
            )
        elif is_parsable_type(dtype):
            rules.append(
                ValidationRule(
                    column,
                    dtype.typeName(),
                    isnotnull(column) & parse_strict(column, dtype).isNull(),
                )
            )
    return rules


def build_range_rules(table: str) -> list[ValidationRule]:
    return [
        ValidationRule(
            column, name, parse_strict(column, STORED_TYPES[column]) < min_value
        )
        for column, (name, min_value) in RANGE_CONSTRAINTS.items()
        if column in _data_columns(table)
    ]


def _find_violations(
    raw_df: DataFrame,
    rules: Iterable[ValidationRule],
    describe: Callable[[ValidationRule], list[Column]],
) -> DataFrame:
    """Return one row per ``row_id`` and violated rule, in a single pass over the table."""
    return raw_df.select(
        "row_id",
        inline(all_matches((rule.broken, struct(*describe(rule))) for rule in rules)),
    )


def _validate_tables(
    tables: Mapping[str, DataFrame], get_rules: Callable[[str], list[ValidationRule]]
) -> DataFrame:
    def describe(rule: ValidationRule) -> list[Column]:
        return [lit(rule.column).alias("column_name"), lit(rule.name).alias("rule")]

    return union_with_source(
        {
            table: _find_violations(raw_df, get_rules(table), describe)
            for table, raw_df in tables.items()
        }
    )


def check_required(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report nulls in columns without a default, for intake tables keyed by name. Empty strings count as present."""
    return _validate_tables(tables, required_rules).drop("rule")


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report values that are not in the allowed set, are too long, or are malformed dates, integers or amounts."""
    return _validate_tables(tables, domain_rules)


def check_ranges(raw_lines: DataFrame) -> DataFrame:
    """Report order line numeric values that parse but are out of range, with their raw strings."""

    def describe(rule: ValidationRule) -> list[Column]:
        return [lit(rule.name).alias("rule"), col(rule.column).alias("raw_value")]

    return _find_violations(raw_lines, build_range_rules(INTAKE_ORDER_ITEMS), describe)


def _add_first_row_id(raw_df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add the minimum ``row_id`` for each duplicated ``key``. It is null for unique keys, the vast majority."""
    first_row_id = when(count("*") > 1, F.min("row_id")).alias(output_column)
    return add_group_totals(
        raw_df, key, first_row_id, spread_by="row_id", having=isnotnull(output_column)
    )


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report rows that duplicate a key of an earlier row, valid or not, with the ``first_row_id`` for that key."""
    return union_all(
        _add_first_row_id(raw_df, key, "first_row_id")
        .filter("first_row_id < row_id")
        .select(
            lit(table).alias("table_name"),
            "row_id",
            lit(key).alias("column_name"),
            "first_row_id",
        )
        for table, raw_df in tables.items()
        for key in UNIQUE_KEYS[table]
    )


def check_foreign_keys(
    delivery: Delivery, stored_customers: DataFrame, stored_products: DataFrame
) -> DataFrame:
    """Report raw orders and lines whose parent row is neither in the delivery (valid or not) nor already stored."""
    foreign_keys = [
        (
            INTAKE_ORDERS,
            "customer_id",
            delivery.customers.select("id").union(stored_customers.select("id")),
        ),
        (
            INTAKE_ORDER_ITEMS,
            "product_id",
            delivery.products.select("id").union(stored_products.select("id")),
        ),
        (INTAKE_ORDER_ITEMS, "order_ref", delivery.orders.select("order_ref")),
    ]
    return union_all(
        delivery.by_name()[table]
        .dropna(subset=column)
        .join(distinct_keys(parent_keys).toDF(column), column, "left_anti")
        .select(
            lit(table).alias("table_name"), "row_id", lit(column).alias("column_name")
        )
        for table, column, parent_keys in foreign_keys
    )


def add_validation_errors(raw_df: DataFrame, table: str) -> DataFrame:
    """Add a ``problems`` column listing each row's required, domain, range and uniqueness violations.

    The value is a string such as ``email: length; id: unique``, or null for a valid row.
    """
    rules = [*required_rules(table), *domain_rules(table), *build_range_rules(table)]
    df = raw_df
    for key in UNIQUE_KEYS[table]:
        df = _add_first_row_id(df, key, f"first_with_{key}")
        rules.append(
            ValidationRule(key, "unique", col(f"first_with_{key}") < col("row_id"))
        )
    errors = concat_ws(
        "; ", *(when(rule.broken, f"{rule.column}: {rule.name}") for rule in rules)
    )
    return df.select(*raw_df.columns, nullif(errors, lit("")).alias("problems"))


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Fill nulls and missing columns with the defaults of ``table``, leaving other values unchanged."""
    filled_columns = {}
    for field in SCHEMAS[table]:
        if field.name in DEFAULTS:
            default = lit(DEFAULTS[field.name]).cast(field.dataType.simpleString())
            filled_columns[field.name] = (
                coalesce(field.name, default) if field.name in df.columns else default
            )
    return df.withColumns(filled_columns)


def build_defaults_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the value after ``apply_defaults`` for each raw product and line, and whether it was defaulted."""
    reports = {}
    for table, raw_df in tables.items():
        (column,) = DEFAULTS.keys() & SCHEMAS[table].names
        filled_df = apply_defaults(
            raw_df.withColumn("defaulted", isnull(column)), table
        )
        reports[table] = filled_df.select(
            "row_id", col(column).alias("filled_value"), "defaulted"
        )
    return union_with_source(reports)


def cast_to_stored_schema(valid_df: DataFrame, table: str) -> DataFrame:
    """Cast validated raw rows to the schema of the stored ``table``."""
    typed_columns = {
        field.name: col(field.name).try_cast(field.dataType.simpleString())
        for field in SCHEMAS[table]
    }
    return valid_df.withColumns(typed_columns).select(*typed_columns)

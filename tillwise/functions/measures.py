"""Monetary and ratio expressions. Amounts stay exact decimals; only ratios are cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from tillwise.schema import MONEY

_MONEY_DDL = MONEY.simpleString()


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def to_money(amount: Column | str) -> Column:
    return as_column(amount).cast(_MONEY_DDL)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(to_money(amount), to_money(lit(0)))


def line_revenue() -> Column:
    """Return unit price times quantity. The discount is stored on the order line but is not used in any measure."""
    return to_money(expr("unit_price * quantity"))


def line_profit() -> Column:
    """Return gross profit using the unit cost on the order line, which may differ from the catalog cost."""
    return to_money(expr("(unit_price - unit_cost) * quantity"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]

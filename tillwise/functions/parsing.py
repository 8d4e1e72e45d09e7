"""Strict parsing of raw strings. Spark's casts are too lenient: they trim spaces, drop decimals and accept ``1e3``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType


def _pattern(dtype: DataType) -> str:
    if isinstance(dtype, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(dtype, IntegerType):
        return "-?[0-9]{1,9}"
    if isinstance(dtype, DecimalType):
        return f"-?[0-9]{{1,{dtype.precision - dtype.scale}}}([.][0-9]{{1,{dtype.scale}}})?"
    raise ValueError(f"There is no text form of {dtype.simpleString()}.")


def is_parsable_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DateType, IntegerType, DecimalType))


def parse_strict(column: str, dtype: DataType) -> Column:
    """Parse the entire string as ``dtype``, returning null if it is malformed or an invalid date."""
    text = col(column)
    return when(
        text.rlike(rf"\A{_pattern(dtype)}\z"), text.try_cast(dtype.simpleString())
    )

"""Data quality checks for raw batches and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audit, validation
from tillwise.plans.publishing import publish_audit
from tillwise.queries.inputs import (
    create_temp_warehouse,
    open_delivery,
    open_intake,
    open_shop,
    open_tables,
)
from tillwise.schema import (
    CUSTOMERS,
    INTAKE_CUSTOMERS,
    INTAKE_ORDER_ITEMS,
    INTAKE_ORDERS,
    INTAKE_PRODUCTS,
    ORDERS,
    PRODUCTS,
)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required values missing from the raw batch."""
    return validation.check_required(open_delivery(spark, data_dir).by_name())


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming values that are outside the allowed set, too long or malformed."""
    return validation.check_domains(open_delivery(spark, data_dir).by_name())


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming order lines with a non-positive quantity or a negative amount."""
    return validation.check_ranges(
        open_intake(spark, data_dir, INTAKE_ORDER_ITEMS)[INTAKE_ORDER_ITEMS]
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows that duplicate the id, email or order key of an earlier row."""
    return validation.check_unique(
        open_intake(spark, data_dir, INTAKE_CUSTOMERS, INTAKE_PRODUCTS, INTAKE_ORDERS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming orders and order lines whose parent row is in neither the batch nor the stored tables."""
    stored_tables = open_tables(spark, data_dir, CUSTOMERS, PRODUCTS)
    return validation.check_foreign_keys(open_delivery(spark, data_dir), *stored_tables)


def check_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored orders placed before customer sign-up or delivered before they were placed."""
    return audit.find_temporal_violations(
        *open_tables(spark, data_dir, ORDERS, CUSTOMERS)
    )


def stored_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write out the stored rows that reports silently drop, and return the violation count per rule."""
    return publish_audit(create_temp_warehouse(spark), open_shop(spark, data_dir))

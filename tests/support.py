"""Helpers for comparing Spark results with SQL, inspecting query plans, and simulating job failures."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwise.operators.mart import build_mart_lines, build_monthly_sales_mart
from tillwise.operators.metrics import compute_metrics
from tillwise.operators.sales import FACT_COLUMNS, sales_fact
from tillwise.plans import publishing
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    snapshot = warehouse.snapshot()
    return {table: rows(snapshot.read(table)) for table in snapshot.tables()}


def assert_derived_tables_match_rebuild(warehouse: Warehouse, today: date) -> None:
    shop = warehouse.snapshot().shop()
    assert_same_rows(
        publishing.read_current_sales_fact(warehouse).select(*FACT_COLUMNS),
        sales_fact(shop),
    )
    assert_same_rows(
        warehouse.read(publishing.MART),
        build_monthly_sales_mart(build_mart_lines(shop)),
    )
    assert_same_rows(
        warehouse.read(publishing.METRICS).drop("expires_at"),
        compute_metrics(sales_fact(shop), today),
    )


def count_replaced_folders(before: Snapshot, after: Snapshot) -> dict[str, int]:
    """Count the folders in ``before`` that ``after`` no longer references, per table, omitting zero counts."""
    counts = {
        table: len(set(before.folders(table)) - set(after.folders(table)))
        for table in before.tables()
    }
    return {table: count for table, count in counts.items() if count}


@contextmanager
def unreadable(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in ``folders`` so that any job reading them fails."""
    original_contents = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder).glob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def physical_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


@contextmanager
def planned_writes(spark: SparkSession) -> Iterator[dict[str, str]]:
    """Capture the physical plan of each write in the block, keyed by path, with auto-broadcast joins disabled."""
    plans = {}

    def patch_writer(method: str):
        original_write = getattr(DataFrameWriter, method)

        def capture_plan(writer: DataFrameWriter, path: str, *args: object) -> None:
            plans[path] = writer._df._jdf.queryExecution().explainString(explain_mode)
            original_write(writer, path, *args)

        return mock.patch.object(DataFrameWriter, method, capture_plan)

    # Get plans from the JVM: writes run in multiple threads, so printed plans would interleave.
    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), patch_writer(
        "save"
    ), patch_writer("parquet"):
        yield plans


def count_shuffles(plans: dict[str, str], *columns: str, table: str = "") -> int:
    """Count the shuffles in ``planned_writes`` plans that include all ``columns``, optionally for one ``table``."""
    plan_text = "".join(
        plan
        for path, plan in plans.items()
        if not table or f"/{table}/_writes/" in path
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", input_columns))
        for input_columns in exchange_inputs
    )


def count_scans(plans: dict[str, str], table: str) -> int:
    """Count the scans of a warehouse ``table`` in the plans captured by ``planned_writes``."""
    return len(
        re.findall(
            rf"Location: \w+ \[[^,\]]*/{table}/_writes/", "".join(plans.values())
        )
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_after(last_table: str) -> Iterator[None]:
    """Raise ``SimulatedCrash`` as soon as a job has written the files of ``last_table``."""
    original_write = Transaction._write

    def write_then_crash(txn: Transaction, table: str, *args: object) -> None:
        original_write(txn, table, *args)
        if table == last_table:
            raise SimulatedCrash(table)

    with mock.patch.object(Transaction, "_write", write_then_crash):
        yield

"""Test data builders. Each row builder returns a valid default row with the given column overrides applied.

All names and addresses are fictional.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tillwise.schema import INTAKE_TABLES, SCHEMAS, SHOP_TABLES, Delivery, Shop

Record = dict[str, object]


def day(text: str) -> date:
    return date.fromisoformat(text)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def customer(key: int, **changes: object) -> Record:
    location = {"city": "Campinas", "state": "SP", "region": "Sudeste"}
    profile = {"name": "Ana", "email": f"user{key}@example.com", "segment": "Gold"}
    return {"id": key, **profile, **location, "created_at": "2023-01-01", **changes}


def product(key: int, **changes: object) -> Record:
    attributes = {"name": f"Product {key}", "category": "Audio", "brand": "Acme"}
    return {
        "id": key,
        **attributes,
        "cost": "100",
        "suggested_price": "200",
        "lifecycle": "Stable",
        **changes,
    }


def order(key: int, **changes: object) -> Record:
    dates = {
        "order_date": "2024-01-01",
        "delivery_date": changes.get("order_date") or "2024-01-02",
    }
    return {
        "id": key,
        "customer_id": 1,
        **dates,
        "status": "Completed",
        "channel": "Online",
        **changes,
    }


def line(key: int, **changes: object) -> Record:
    amounts = {
        "quantity": 1,
        "unit_price": "200",
        "unit_cost": "100",
        "discount_applied": "0",
    }
    return {"id": key, "order_id": 1, "product_id": 1, **amounts, **changes}


def raw_customer(row_id: int, **changes: object) -> Record:
    return {"row_id": row_id, **customer(row_id), **changes}


def raw_product(row_id: int, **changes: object) -> Record:
    return {"row_id": row_id, **product(row_id), **changes}


def raw_order(row_id: int, **changes: object) -> Record:
    return {"row_id": row_id, "order_ref": f"ref-{row_id}", **order(row_id), **changes}


def raw_line(row_id: int, **changes: object) -> Record:
    return {
        "row_id": row_id,
        "order_ref": "ref-1",
        **line(row_id),
        "quantity": "1",
        **changes,
    }


def feed_line(item_id: int, **changes: object) -> Record:
    timestamps = {
        "sold_at": "2024-11-01 12:00",
        "published_at": changes.get("sold_at") or "2024-11-01 12:05",
    }
    return {
        "item_id": item_id,
        "customer_id": 1,
        **line(item_id),
        **timestamps,
        **changes,
    }


def update(update_id: int, order_id: int, **changes: object) -> Record:
    return {
        "update_id": update_id,
        "changed_at": "2025-06-19 08:00",
        "order_id": order_id,
        **order(order_id, **changes),
    }


def delete_request(request_id: int, **target_ids: int | None) -> Record:
    return {"request_id": request_id, "requested_at": "2025-06-18 08:00", **target_ids}


def event(event_id: int, kind: str | None, start: object, end: object) -> Record:
    return {"event_id": event_id, "kind": kind, "start_date": start, "end_date": end}


def _coerce_value(value: object, dtype: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(dtype):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return instant(value)
    return value


def make_arrow_table(table: str, records: Iterable[Record]) -> pa.Table:
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in SCHEMAS[table]]
    )
    rows = [
        {
            field.name: _coerce_value(record.get(field.name), field.type)
            for field in schema
        }
        for record in records
    ]
    return pa.Table.from_pylist(rows, schema)


def make_df(
    spark: SparkSession, table: str, records: Iterable[Record] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records))


def make_shop(
    spark: SparkSession, customers=None, products=None, orders=None, lines=None
) -> Shop:
    """Build a ``Shop``, using a single default row for each omitted table."""
    specs = zip(
        (customers, products, orders, lines),
        (customer, product, order, line),
        SHOP_TABLES,
    )
    return Shop(
        *(
            make_df(spark, table, [build(1)] if records is None else records)
            for records, build, table in specs
        )
    )


def make_delivery(
    spark: SparkSession, customers=(), products=(), orders=(), lines=()
) -> Delivery:
    return Delivery(
        *(
            make_df(spark, *table)
            for table in zip(INTAKE_TABLES, (customers, products, orders, lines))
        )
    )


def sold_orders(
    spark: SparkSession, purchases: Iterable[tuple[int, str | date, object]]
) -> DataFrame:
    """Build a DataFrame of orders with sales from ``(customer_id, order_date, revenue)`` tuples."""
    records = [
        (
            order_id,
            customer_id,
            _coerce_value(order_date, pa.date32()),
            Decimal(str(revenue)),
        )
        for order_id, (customer_id, order_date, revenue) in enumerate(
            purchases, start=1
        )
    ]
    return spark.createDataFrame(
        records,
        "order_id long, customer_id long, order_date date, revenue decimal(38,2)",
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write every table in ``SCHEMAS`` to ``output_dir`` as Parquet. Tables missing from ``tables`` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)

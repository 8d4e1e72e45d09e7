import json

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from tests import builders as build
from tests.support import assert_same_rows, rows
from tillwise.schema import (
    CUSTOMERS,
    INTAKE_PRODUCTS,
    LINE_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
)
from tillwise.sources.files import (
    TableError,
    export_table,
    read_shop,
    read_table,
    register_views,
    table_path,
)

HEADER = "id,customer_id,order_date,delivery_date,status,channel\n"
JSON_ORDER = json.dumps(build.order(1))


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize("table", SCHEMAS)
def test_export_round_trips(spark, awkward_dir, tmp_path, table, file_format):
    original_df = read_table(spark, awkward_dir, table)
    export_table(
        original_df.repartition(3),
        table_path(tmp_path, table, file_format),
        file_format,
    )
    assert_same_rows(read_table(spark, tmp_path, table, file_format), original_df)


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    text = (
        HEADER
        + '1,2,2024-01-01,2024-01-02,"",App\n2,2,2024-01-01,2024-01-02,NULL,"a,b"\n'
    )
    (tmp_path / "shop_orders.csv").write_bytes(text.replace("\n", "\r\n").encode())
    assert rows(read_table(spark, tmp_path, ORDERS, "csv"), "status", "channel") == [
        ("", "App"),
        ("NULL", "a,b"),
    ]


# These files are synthetic, and each is intentionally malformed.
@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", HEADER + "1,1,2024-02-30,2024-03-02,Completed,App\n"),
        ("csv", HEADER + "1,one,2024-01-01,2024-01-02,Completed,App\n"),
        ("csv", HEADER + "1,1,2024-01-01,2024-01-02,Completed\n"),
        ("csv", HEADER + "1,1,2024-01-01,2024-01-02,Completed,App,extra\n"),
        ("csv", HEADER + "1,1,2024-01-01,2024-01-02,,App\n"),
        (
            "csv",
            HEADER.replace("id,customer_id", "customer_id,id")
            + "1,2,2024-01-01,2024-01-02,Completed,App\n",
        ),
        ("json", JSON_ORDER.replace("channel", "chanel")),
        ("json", JSON_ORDER.replace("2024-01-02", "2024-02-30")),
        ("json", JSON_ORDER[:-1]),
    ],
)
def test_malformed_record_fails_the_load(spark, tmp_path, file_format, content):
    (tmp_path / f"shop_orders.{file_format}").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError), match="shop_orders"):
        read_table(spark, tmp_path, ORDERS, file_format).collect()


def test_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(TableError, match="shop_customers is missing"):
        read_shop(spark, tmp_path)


def test_error_reports_missing_column(spark, tmp_path):
    pq.write_table(
        build.make_arrow_table(PRODUCTS, [build.product(1)]).drop(["brand"]),
        tmp_path / "shop_products.parquet",
    )
    with pytest.raises(TableError, match="lacks the columns brand"):
        read_table(spark, tmp_path, PRODUCTS)


@pytest.mark.parametrize("incomplete", ["a", "b"])
@pytest.mark.parametrize(
    ("table", "column"),
    [
        (ORDER_ITEMS, "unit_price"),
        (ORDER_ITEMS, "order_id"),
        (CUSTOMERS, "region"),
        (LINE_FEED, "sold_at"),
    ],
)
def test_error_reports_column_missing_from_any_single_file(
    spark, single_row_dir, tmp_path, table, column, incomplete
):
    arrow_table = pq.read_table(table_path(single_row_dir, table))
    data_dir = tmp_path / "with space"
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    for file_stem in "ab":
        pq.write_table(
            arrow_table.drop([column] * (file_stem == incomplete)),
            f"{table_path(data_dir, table)}/{file_stem}.parquet",
        )
    with pytest.raises(
        TableError,
        match=f"Table {table} at .*{incomplete}.parquet lacks the columns {column}",
    ):
        read_table(spark, data_dir, table)


def test_minimum_decimal_value_is_not_treated_as_missing_column(spark, tmp_path):
    lines = build.make_df(
        spark, ORDER_ITEMS, [build.line(1, unit_price="-99999999.99")]
    )
    lines.write.parquet(table_path(tmp_path, ORDER_ITEMS))
    assert read_table(spark, tmp_path, ORDER_ITEMS).count() == 1


def test_optional_column_missing_from_older_files_reads_as_null(spark, tmp_path):
    table_dir = tmp_path / "intake_products.parquet"
    table_dir.mkdir()
    pq.write_table(
        build.make_arrow_table(INTAKE_PRODUCTS, [build.raw_product(1)]).drop(
            ["lifecycle"]
        ),
        table_dir / "a.parquet",
    )
    pq.write_table(
        build.make_arrow_table(
            INTAKE_PRODUCTS, [build.raw_product(2, lifecycle="Viral")]
        ),
        table_dir / "b.parquet",
    )
    products = read_table(spark, tmp_path, INTAKE_PRODUCTS, may_lack=["lifecycle"])
    assert rows(products, "row_id", "lifecycle") == [(1, None), (2, "Viral")]


def test_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        read_table(spark, tmp_path, ORDERS, "xlsx")


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        export_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "keep"


def test_registered_views_can_be_joined_in_sql(spark):
    register_views(build.make_shop(spark))
    sql = """SELECT c.name, p.name, unit_price * quantity FROM shop_order_items
             JOIN shop_orders o ON o.id = order_id JOIN shop_products p ON p.id = product_id
             JOIN shop_customers c ON c.id = customer_id"""
    assert rows(spark.sql(sql)) == [("Ana", "Product 1", 200)]

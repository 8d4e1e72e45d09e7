"""A single CSV file with multiline quoted fields is read in parallel splits and yields the rows that were written."""

import csv
import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import builders as build
from tests.support import assert_same_rows, rows, settings
from tillwise.schema import ORDERS, SCHEMAS
from tillwise.sources.files import read_table

HEADER = ",".join(SCHEMAS[ORDERS].names) + "\n"
ROW_PREFIX = "1,1,2024-01-01,2024-01-02,"
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "é🙂",
    chr(0xFFFF),
    "NULL",
    "#",
    HEADER,
    ROW_PREFIX + "a\n",
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_can_start_at_any_offset_including_inside_a_field(
    spark, tmp_path, line_end
):
    rng = random.Random(line_end)
    field_values = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 6))) for _ in range(1200)
    ]
    field_values[500] = "a field that spans several splits\n" * 400
    records = [
        build.order(
            key, status=field_values[2 * key], channel=field_values[2 * key + 1]
        )
        for key in range(600)
    ]
    with (tmp_path / "shop_orders.csv").open(
        "w", encoding="utf-8-sig", newline=""
    ) as file:
        writer = csv.DictWriter(file, SCHEMAS[ORDERS].names, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(records)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2048",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        loaded_df = read_table(spark, tmp_path, ORDERS, "csv")
    assert (
        len(loaded_df.inputFiles()) > 25
    ), "each task that reads a split keeps its lines in a file of its own"
    assert_same_rows(loaded_df, build.make_arrow_table(ORDERS, records))


@pytest.mark.parametrize("split_bytes", [97, 4096])
def test_quotes_in_unquoted_fields_are_literal_as_in_sequential_reader(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    path = tmp_path / "shop_orders.csv"
    fields = [
        '5" disk',
        'a 2"x4" board',
        '3"',
        "plain",
        '"\n"',
        '",\n,"',
        '"a\n""b"",\n"',
        '"' + "wide\n" * 60 + '"',
    ]
    path.write_text(
        HEADER
        + "".join(
            ROW_PREFIX + ",".join(rng.choices(fields, k=2)) + "\n" for _ in range(90)
        )
    )
    with path.open(newline="") as file:
        expected = sorted(
            (record["status"], record["channel"])
            for record in csv.DictReader(file, strict=True)
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        loaded_df = read_table(spark, tmp_path, ORDERS, "csv")
    assert rows(loaded_df, "status", "channel") == expected


def test_plain_compressed_and_empty_files_in_one_task_are_parsed_separately(
    spark, tmp_path
):
    table_dir = tmp_path / "shop_orders.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text(HEADER + ROW_PREFIX + '"a\nb",App\n\n')
    (table_dir / "b.csv.gz").write_bytes(
        gzip.compress((HEADER + ROW_PREFIX + 'c,"d\ne"').encode())
    )
    (table_dir / "c.csv").write_text(HEADER)
    (table_dir / "d.csv").touch()
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert rows(
            read_table(spark, tmp_path, ORDERS, "csv"), "status", "channel"
        ) == [("a\nb", "App"), ("c", "d\ne")]


# These files are synthetic, and each is intentionally malformed.
@pytest.mark.parametrize(
    ("endings", "complaint"),
    [
        (['"never closed,App', "a,App"], "stray or unclosed quote"),
        (['"never closed,App', "a,App", '3" disk,App'], "stray quote"),
        (['"a\nb"c,App'], "stray quote"),
    ],
)
def test_malformed_quoting_fails_the_load_instead_of_dropping_records(
    spark, tmp_path, endings, complaint
):
    (tmp_path / "shop_orders.csv").write_text(
        HEADER + "".join(f"{ROW_PREFIX}{row_suffix}\n" for row_suffix in endings)
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match=f"shop_orders.csv has a {complaint}"
    ):
        read_table(spark, tmp_path, ORDERS, "csv").count()

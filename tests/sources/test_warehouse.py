from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import builders as build
from tests.builders import day
from tests.support import rows
from tillwise.schema import ORDERS, SCHEMAS
from tillwise.sources.files import TableError
from tillwise.sources.warehouse import Warehouse, load_shop


def test_transaction_commits_writes_atomically(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace_all({"a": spark.range(1), "b": spark.range(2)})
        assert txn.read("b").count() == 2
        assert warehouse.snapshot().tables() == []
    assert warehouse.snapshot().tables() == ["a", "b"]


def test_failed_transaction_commits_nothing(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        txn.append("a", spark.range(5))
        txn.marks["progress"] = 1
        raise KeyboardInterrupt
    assert rows(warehouse.read("a")) == [(0,)]
    assert warehouse.snapshot().marks == {}


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    snapshots = []
    for num_rows in (1, 2):
        with warehouse.transaction() as txn:
            txn.replace("a", spark.range(num_rows))
        snapshots.append(warehouse.snapshot())
    assert [snapshot.read("a").count() for snapshot in snapshots] == [1, 2]
    assert warehouse.unused_folders() == snapshots[0].folders("a")


def test_read_bypassing_manifest_fails_instead_of_mixing_versions(spark, warehouse):
    for _ in range(2):
        with warehouse.transaction() as txn:
            txn.replace("a", spark.range(3))
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{warehouse.root}/a")
    assert spark.read.parquet(*warehouse.snapshot().folders("a")).count() == 3


def test_empty_transaction_creates_no_files(warehouse):
    with warehouse.transaction():
        pass
    assert not Path(warehouse.root).exists()


def test_conflicting_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_txn:
        stale_txn.replace("a", spark.range(1))
        with warehouse.transaction() as concurrent_txn:
            concurrent_txn.replace("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_snapshot_resolves_latest_version(warehouse):
    for count in range(1, 40):
        with warehouse.transaction() as txn:
            txn.marks["count"] = count
        assert (warehouse.snapshot().version, warehouse.snapshot().marks) == (
            count,
            {"count": count},
        )


def test_append_allows_missing_columns_but_rejects_new_columns_and_type_changes(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        txn.append("a", spark.sql("SELECT 1 AS x, 'one' AS y"))
        txn.append("a", spark.sql("SELECT 2 AS x"))
        for incompatible_sql in ("SELECT 3 AS z", "SELECT '3' AS x"):
            with pytest.raises(TableError, match="has no columns"):
                txn.append("a", spark.sql(incompatible_sql))
    assert rows(warehouse.read("a")) == [(1, "one"), (2, None)]


def test_replace_partitions_preserves_other_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "with space" / "key=value")
    january = day("2024-01-01")
    february = day("2024-02-01")
    march = day("2024-03-01")
    with warehouse.transaction() as txn:
        txn.replace(
            "a",
            spark.createDataFrame(
                [(january, 1), (february, 2), (march, 3)], "month date, n int"
            ),
            "month",
        )
    folders_before = warehouse.snapshot().folders("a")
    with warehouse.transaction() as txn:
        txn.replace_partitions(
            "a",
            spark.createDataFrame([(february, 20)], "month date, n int"),
            [february, march],
        )
    assert rows(warehouse.read("a")) == [(january, 1), (february, 20)]
    assert folders_before[0] in warehouse.snapshot().folders("a")
    assert warehouse.unused_folders() == folders_before[1:]


def test_rewrite_replaces_single_slice_and_partition_read_includes_all_slices(
    spark, warehouse
):
    source_df = spark.createDataFrame(
        [("a/b", 1), ("a/b", 2), ("c", 2), ("c", None), (None, 3)], "name string, n int"
    )
    with warehouse.transaction() as first_txn:
        first_txn.replace("a", source_df, partition_by="name", slice_by="n % 2")
    assert rows(first_txn.read("a")) == rows(source_df) and rows(
        first_txn.read("a", ["a/b"])
    ) == [("a/b", 1), ("a/b", 2)]
    null_keys_df = source_df.filter("name IS NULL OR n IS NULL")
    assert rows(first_txn.read_around("a", null_keys_df)) == rows(null_keys_df)

    with warehouse.transaction() as second_txn:
        second_txn.rewrite(
            "a",
            source_df.filter("n = 1"),
            lambda df: df.selectExpr("name", "n + 10 AS n"),
        )
    assert rows(second_txn.read("a", ["a/b"])) == [("a/b", 2), ("a/b", 11)]
    (replaced_folder,) = set(first_txn.folders("a")) - set(second_txn.folders("a"))
    assert warehouse.unused_folders() == [replaced_folder]
    assert {
        name
        for name, _ in first_txn.partition_stamps("a").items()
        ^ second_txn.partition_stamps("a").items()
    } == {"a/b"}


def test_rewrite_replaces_only_affected_partitions_and_can_add_column(spark, warehouse):
    with warehouse.transaction() as txn:
        source_df = spark.createDataFrame(
            [("a:b",), ("A:B",), ("c",), (None,)], "name string"
        )
        txn.replace("a", source_df, partition_by="lower(name)")
        assert rows(txn.read_around("a", source_df.filter("name IS NULL"))) == [(None,)]
        txn.rewrite(
            "a",
            source_df.filter("name = 'a:b'"),
            lambda df: df.selectExpr("*", "1 AS n"),
        )
    assert rows(warehouse.read("a")) == [
        (None, None),
        ("A:B", 1),
        ("a:b", 1),
        ("c", None),
    ]


def test_created_table_is_empty_and_unknown_table_raises(warehouse):
    with warehouse.transaction() as txn:
        txn.create(ORDERS, SCHEMAS[ORDERS])
    assert (warehouse.read(ORDERS).columns, warehouse.read(ORDERS).count()) == (
        SCHEMAS[ORDERS].names,
        0,
    )
    with pytest.raises(TableError, match="no table metrics"):
        warehouse.read("metrics")


def test_load_shop_returns_same_rows_from_warehouse_and_files(
    spark, warehouse, single_row_dir
):
    with warehouse.transaction() as txn:
        txn.replace_all(build.make_shop(spark).by_name())
    assert list(map(rows, load_shop(spark, warehouse.root))) == list(
        map(rows, load_shop(spark, single_row_dir))
    )

"""A file-based warehouse with atomic multi-table commits.

Spark commits one folder at a time, but a load must replace four tables atomically. Each write therefore goes to a new
folder, ``<root>/<table>/_writes/write=<id>``, and a job commits by adding a manifest, ``<root>/_versions/<number>.json``,
that lists the folders of each table. Readers use the latest manifest, so uncommitted writes are invisible to them.
Other tools skip folders that start with an underscore, so they cannot accidentally combine multiple versions.

A table can be partitioned by a column or by a SQL expression over its columns. Spark then writes one folder per
partition, and a job reads and overwrites only the affected ones. A second expression can divide each partition into
subpartitions, called slices. A slice is addressed as ``<partition>/<slice>``, and a partition name selects all its
slices. Rows are shuffled by partition on write, unless the caller marks them as already ``clustered``.

Only one job should write to a warehouse at a time; a conflicting commit fails with ``FileExistsError``.
Nothing is ever deleted, so active readers stay valid. ``Warehouse.unused_folders`` lists what can be expired.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tillwise.schema import SCHEMAS, SHOP_TABLES, Shop
from tillwise.session import (
    SMALL_SPLIT_SETTINGS,
    borrowing,
    run_concurrently,
    write_settings,
)
from tillwise.sources.files import WRITE_OPTIONS, TableError, read_files, read_tables
from tillwise.sources.filesystem import FileSystem

_WRITES_DIR = "_writes"
# Write-time column names for the partition and slice expressions, and Spark's folder name for a null partition value.
_COMPUTED_LEVELS = ("part", "slice")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Files from every version are retained, so use stronger compression than the default.
_COMPRESSION = {"spark.sql.parquet.compression.codec": "zstd"}


class _TableMetadata(NamedTuple):
    schema: dict
    folders: list[str]
    file_format: str = "parquet"
    partition_by: str | None = None
    merge_by: dict[str, str] | None = None
    written_in: int = 0
    slice_by: str | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def folders_of(self, partitions: Collection[object]) -> list[str]:
        requested = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if requested
            & {_parse_partition(folder), _parse_partition(folder, levels=1)}
        ]


def _parse_partition(folder: str, levels: int = 2) -> str:
    """Extract the partition values from ``_writes/write=<id>/<name>=<value>/...``, or ``""`` if unpartitioned."""
    return "/".join(
        unquote(segment.partition("=")[2])
        for segment in folder.split("/")[2 : 2 + levels]
    )


def _hash_folders(folders: list[str]) -> str:
    return hashlib.sha256("\n".join(folders).encode()).hexdigest()


def merge_rows_by_key(df: DataFrame, merge_by: Mapping[str, str]) -> DataFrame:
    """Aggregate to one row per key. ``merge_by`` maps each non-key column to a SQL aggregate expression."""
    key_columns = [column for column in df.columns if column not in merge_by]
    return (
        df.groupBy(key_columns)
        .agg(*(expr(agg_expr).alias(column) for column, agg_expr in merge_by.items()))
        .select(df.columns)
    )


class Snapshot:
    """A read-only view of the warehouse tables at one version, along with job progress markers (``marks``)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, _TableMetadata],
        marks: dict[str, Any],
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self._tables = tables
        self.marks = marks

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return the data folder paths of ``table``, for tools that read files directly."""
        return self._paths(table, self._entry(table).folders)

    def written_in(self, table: str) -> int:
        """Return the version that last wrote to ``table``."""
        return self._entry(table).written_in

    def stamp(self, table: str) -> str:
        """Return a fingerprint that changes with the files of ``table``, even between writes within one version."""
        return _hash_folders(self._entry(table).folders)

    def partition_stamps(self, table: str) -> dict[str, str]:
        """Return a fingerprint (see ``stamp``) for each partition of ``table``, covering all its slices."""
        folders_by_partition = defaultdict(list)
        for folder in self._entry(table).folders:
            folders_by_partition[_parse_partition(folder, levels=1)].append(folder)
        return {
            partition: _hash_folders(folders)
            for partition, folders in folders_by_partition.items()
        }

    def partition_sql(self, table: str) -> str:
        """Return a SQL expression that computes the partition or slice name for a row of ``table``."""
        metadata = self._entry(table)
        if metadata.slice_by:
            levels = (metadata.partition_by, metadata.slice_by)
            return " || '/' || ".join(
                f"nvl(string({level}), '{_NULL_PARTITION}')" for level in levels
            )
        return f"string({metadata.partition_by})" if metadata.partition_by else "''"

    def partitions(self, table: str) -> Counter[str]:
        """Return the folder count for each partition of ``table``."""
        return Counter(map(_parse_partition, self._entry(table).folders))

    def locate(self, dfs_by_table: Mapping[str, DataFrame]) -> dict[str, set[str]]:
        """For each table, return the partitions that the given rows map to, using a single Spark job.

        The partitions need not exist yet. Each DataFrame needs only the columns that its table is partitioned by.
        """
        partitions: dict[str, set[str]] = {
            table: set() if self._entry(table).partition_by else {""}
            for table in dfs_by_table
        }
        partition_dfs = [
            df.select(lit(table), expr(self.partition_sql(table)))
            for table, df in dfs_by_table.items()
            if self._entry(table).partition_by
        ]
        with write_settings(self.spark):
            for table, partition in (
                reduce(DataFrame.union, partition_dfs).distinct().collect()
                if partition_dfs
                else []
            ):
                partitions[table].add(partition or _NULL_PARTITION)
        return partitions

    def tally(self, table: str, df: DataFrame) -> Counter[str]:
        """Count the rows of ``df`` that map to each partition of ``table``. This costs no more than ``locate``."""
        row_counts = Counter()
        default_partition = _NULL_PARTITION if self._entry(table).partition_by else ""
        with write_settings(self.spark):
            for partition, count in (
                df.groupBy(expr(self.partition_sql(table))).count().collect()
            ):
                row_counts[partition or default_partition] += count
        return row_counts

    def read(
        self,
        table: str,
        partitions: Collection[object] | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Read ``table``, optionally restricted to ``partitions``.

        Columns prefixed with an underscore are internal to the job that maintains the table. Set ``bookkeeping`` to
        include them.
        """
        metadata = self._entry(table)
        folders = (
            metadata.folders if partitions is None else metadata.folders_of(partitions)
        )
        df = self._open(table, folders)
        if metadata.merge_by and len(set(map(_parse_partition, folders))) < len(
            folders
        ):
            df = merge_rows_by_key(df, metadata.merge_by)
        return df.select(
            [
                column
                for column in metadata.columns.names
                if bookkeeping or not column.startswith("_")
            ]
        )

    def read_around(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions of ``table`` that the rows of ``keys_df`` map to."""
        return self.read(table, self.locate({table: keys_df})[table])

    def read_added(self, table: str, previous_snapshot: Snapshot) -> DataFrame | None:
        """Return rows appended to ``table`` since ``previous_snapshot``, or None if changes may not be append-only."""
        metadata = self._entry(table)
        previous_folders = set(previous_snapshot._entry(table).folders)
        if metadata.merge_by or not previous_folders <= set(metadata.folders):
            return None
        return self._open(
            table,
            [folder for folder in metadata.folders if folder not in previous_folders],
        )

    def cluster(self, table: str, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to colocate rows that belong to the same partition of ``table``."""
        return (
            df.withColumn("_place", expr(self.partition_sql(table)))
            .hint("rebalance", "_place")
            .drop("_place")
        )

    def shop(self) -> Shop:
        """Read all four shop tables at this snapshot's version."""
        return Shop(*(self.read(table) for table in SHOP_TABLES))

    def _entry(self, table: str) -> _TableMetadata:
        if table not in self:
            raise TableError(f"The warehouse at {self.root} has no table {table}.")
        return self._tables[table]

    def _paths(self, table: str, folders: list[str]) -> list[str]:
        return [f"{self.root}/{table}/{folder}" for folder in folders]

    def _open(self, table: str, folders: list[str]) -> DataFrame:
        metadata = self._entry(table)
        schema = metadata.columns
        paths = self._paths(table, folders)
        options = (
            {"basePath": f"{self.root}/{table}"}
            if metadata.partition_by in schema.names
            else {}
        )
        return read_files(
            self.spark, paths, schema, metadata.file_format, **options
        ).select(schema.names)


class Transaction(Snapshot):
    """The uncommitted next version. It reads its own writes, and ``marks`` are committed atomically with them."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark,
            base.root,
            base.version + 1,
            dict(base._tables),
            dict(base.marks),
        )

    def so_far(self) -> Snapshot:
        """Return a snapshot of the transaction's current state, isolated from later writes."""
        return Snapshot(
            self.spark, self.root, self.version, dict(self._tables), dict(self.marks)
        )

    def clear(self) -> None:
        """Remove all tables and progress markers from this version."""
        self._tables.clear()
        self.marks.clear()

    def drop(self, *tables: str) -> None:
        """Drop ``tables`` from this version, if they exist."""
        for table in tables:
            self._tables.pop(table, None)

    def create(
        self,
        table: str,
        schema: StructType,
        partition_by: str | None = None,
        merge_by: dict[str, str] | None = None,
        slice_by: str | None = None,
    ) -> None:
        """Create an empty table if it does not already exist.

        With ``merge_by``, keys must be unique within each write, and ``merge_rows_by_key`` merges the writes on read.
        """
        metadata = _TableMetadata(
            schema.jsonValue(), [], "parquet", partition_by, merge_by, slice_by=slice_by
        )
        self._tables.setdefault(table, metadata)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        slice_by: str | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the written rows."""
        metadata = _TableMetadata(
            df.schema.jsonValue(), [], file_format, partition_by, slice_by=slice_by
        )
        self._write(table, metadata, df, clustered)
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append ``df`` to ``table``, creating it with ``partition_by`` if needed. Missing columns are read as null."""
        self.create(table, df.schema, partition_by)
        self._write(table, self._entry(table), df)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partitions: Collection[object],
        clustered: bool = False,
    ) -> None:
        """Drop ``partitions`` from ``table`` and append ``df``. All other files are left untouched."""
        metadata = self._entry(table)
        replaced_folders = set(metadata.folders_of(partitions))
        retained_folders = [
            folder for folder in metadata.folders if folder not in replaced_folders
        ]
        self._write(table, metadata._replace(folders=retained_folders), df, clustered)

    def rewrite(
        self,
        table: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        """Rewrite the partitions that the rows of ``keys_df`` map to using ``transform``, which may add columns."""
        metadata = self._entry(table)
        partitions = self.locate({table: keys_df})[table]
        transformed_df = transform(self.read(table, partitions, bookkeeping=True))
        new_fields = [
            field
            for field in transformed_df.schema.toNullable()
            if field.name not in metadata.columns.names
        ]
        self._tables[table] = metadata._replace(
            schema=StructType([*metadata.columns, *new_fields]).jsonValue()
        )
        if partitions:
            self.replace_partitions(table, transformed_df, partitions, clustered)

    def compact(self, table: str, num_folders: int) -> None:
        """Compact the latest ``num_folders`` folders of ``table`` into one without changing its rows."""
        metadata = self._entry(table)
        self._write(
            table,
            metadata._replace(folders=metadata.folders[:-num_folders]),
            self._open(table, metadata.folders[-num_folders:]),
        )

    def replace_all(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            [partial(self.replace, table, df) for table, df in dfs_by_table.items()],
        )

    def append_all(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            [partial(self.append, table, df) for table, df in dfs_by_table.items()],
        )

    def _write(
        self,
        table: str,
        metadata: _TableMetadata,
        df: DataFrame,
        clustered: bool = False,
    ) -> None:
        """Write ``df`` to a new folder and register it for ``table`` along with the folders in ``metadata``."""
        declared_columns = {
            (field.name, field.dataType.simpleString()) for field in metadata.columns
        }
        if unknown_columns := sorted(set(df.dtypes) - declared_columns):
            raise TableError(f"Table {table} has no columns {unknown_columns}.")
        partition_columns = []
        for column, computed_column in zip(
            filter(None, (metadata.partition_by, metadata.slice_by)), _COMPUTED_LEVELS
        ):
            if column not in df.columns:
                df = df.withColumn(computed_column, expr(column))
                column = computed_column
            partition_columns.append(column)
        folder = f"{_WRITES_DIR}/write=v{self.version}-{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{folder}"
        if partition_columns and not clustered:
            # Rebalance for fewer, evenly sized files: small partitions are coalesced and large ones split across tasks.
            df = df.hint("rebalance", *partition_columns)
        settings = {**_COMPRESSION, **(SMALL_SPLIT_SETTINGS if clustered else {})}
        with write_settings(df.sparkSession), borrowing(df.sparkSession, settings):
            writer = (
                df.write.partitionBy(partition_columns)
                if partition_columns
                else df.write
            )
            writer.options(**WRITE_OPTIONS[metadata.file_format]).save(
                path, metadata.file_format
            )
        new_folders, list_subfolders = [folder], FileSystem(self.spark, path).subfolders
        for _ in partition_columns:
            new_folders = [
                f"{parent}/{name}"
                for parent in new_folders
                for name in list_subfolders(f"{self.root}/{table}/{parent}")
            ]
        if new_folders or metadata != self._tables.get(table):
            self._tables[table] = metadata._replace(
                folders=metadata.folders + new_folders, written_in=self.version
            )


class Warehouse:
    """A collection of versioned tables under ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._files.read_text(self._manifest_path(version)))
        tables = {
            table: _TableMetadata(**metadata)
            for table, metadata in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["marks"])

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits, unless it raises or makes no changes."""
        base = self.snapshot()
        txn = Transaction(base)
        yield txn
        if (txn._tables, txn.marks) != (base._tables, base.marks):
            tables = {
                table: metadata._asdict() for table, metadata in txn._tables.items()
            }
            manifest = json.dumps(
                {"tables": tables, "marks": txn.marks}, sort_keys=True
            )
            self._files.create_text(self._manifest_path(txn.version), manifest)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted jobs. They can be expired once no job or reader is running."""
        snapshot = self.snapshot()
        referenced = {
            folder for table in snapshot.tables() for folder in snapshot.folders(table)
        }
        referenced_parents = {
            folder.rsplit("/", depth)[0] for folder in referenced for depth in (1, 2)
        }

        def list_subfolders(parent: str) -> list[str]:
            return (
                [f"{parent}/{name}" for name in self._files.subfolders(parent)]
                if self._files.exists(parent)
                else []
            )

        folders = [
            folder
            for table_path in list_subfolders(self.root)
            for folder in list_subfolders(f"{table_path}/{_WRITES_DIR}")
        ]
        for _ in _COMPUTED_LEVELS:
            folders = [
                path
                for folder in folders
                for path in (
                    list_subfolders(folder)
                    if folder in referenced_parents
                    else [folder]
                )
            ]
        return [folder for folder in folders if folder not in referenced]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list the many manifests that a stream produces.
        """
        latest, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def load_tables(
    spark: SparkSession, location: str, tables: Sequence[str]
) -> list[DataFrame]:
    """Load tables declared in ``SCHEMAS`` from the warehouse at ``location``, falling back to Parquet files there."""
    snapshot = Warehouse(spark, location).snapshot()
    file_tables = [table for table in tables if table not in snapshot]
    file_dfs = dict(zip(file_tables, read_tables(spark, location, file_tables)))
    return [
        (
            file_dfs[table]
            if table in file_dfs
            else snapshot.read(table).select(SCHEMAS[table].names)
        )
        for table in tables
    ]


def load_shop(spark: SparkSession, location: str) -> Shop:
    """Load the four shop tables from a warehouse or a folder of Parquet files."""
    return Shop(*load_tables(spark, location, SHOP_TABLES))

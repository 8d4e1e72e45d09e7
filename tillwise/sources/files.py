"""Read and write tables as Parquet, CSV or JSON files. Reads always use the declared schema.

A table is stored at ``<folder>/<table name>.<format>``, which may be a single file or a folder of files.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Iterator
from functools import partial, reduce
from itertools import chain
from operator import or_
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, raise_error, when
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from tillwise.schema import (
    DEFAULTS,
    INTAKE_TABLES,
    SCHEMAS,
    SHOP_TABLES,
    Delivery,
    Shop,
)
from tillwise.session import run_concurrently, write_settings
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.split_csv import read_split_csv

FORMATS = ("parquet", "csv", "json")

# RFC 4180 quoting. Null is an empty field and an empty string is "", so the two are distinguishable.
_CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        **_PRESERVE_WHITESPACE_OPTIONS,
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "lineSep": "\n",
    },
    "json": {**_MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
}

# Slightly offset from each type's limits, since upstream systems use the limits as their own placeholders.
_SENTINEL_VALUES = {
    "long": -(2**63) + 7919,
    "integer": -(2**31) + 7919,
    "string": chr(0x10FFFF) + "absent",
    "date": "9999-11-17",
    "timestamp": "9999-11-17 00:00:00.007919Z",
}


class TableError(Exception):
    """Raised when a table is missing, is unreadable or lacks a declared column."""


def _read_options(file_format: str) -> dict[str, object]:
    if file_format == "csv":
        # Spark reads any string equal to nullValue as null, even when quoted, so use one that never occurs in the data.
        return {
            **_CSV_DIALECT,
            **_PRESERVE_WHITESPACE_OPTIONS,
            "nullValue": uuid.uuid4().hex,
            "multiLine": True,
            "enforceSchema": False,
            "unescapedQuoteHandling": "RAISE_ERROR",
            "mode": "FAILFAST",
        }
    return {"mode": "FAILFAST"} if file_format == "json" else {}


def table_path(folder: str, table: str, file_format: str = "parquet") -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {', '.join(FORMATS)}."
        )
    return f"{str(folder).rstrip('/')}/{table}.{file_format}"


def existing_table_path(
    spark: SparkSession, folder: str, table: str, file_format: str = "parquet"
) -> str:
    path = table_path(folder, table, file_format)
    if not FileSystem(spark, path).exists(path):
        raise TableError(f"Table {table} is missing: there is nothing at {path}.")
    return path


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_files(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``paths`` with ``schema``. A malformed record or missing file fails the job that reads it."""
    if not paths:
        return empty_table(spark, schema)
    reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False, **_read_options(file_format)
    )
    return reader.load(paths, file_format, schema, **options)


def _assert_not_null(table: str, column: str) -> Column:
    error_message = f"Table {table} holds a record without a value for column {column}."
    return coalesce(column, raise_error(error_message))


def _sentinel_sql(dtype: DataType) -> str:
    """Return a SQL expression for the sentinel value of ``dtype``, which lies near the type's limit."""
    if isinstance(dtype, DecimalType):
        sentinel = f"{7919 - 10**dtype.precision}E-{dtype.scale}"
    else:
        sentinel = _SENTINEL_VALUES[dtype.typeName()]
    return f"CAST('{sentinel}' AS {dtype.simpleString()})"


def _schema_with_sentinel_defaults(fields: Iterable[StructField]) -> StructType:
    """Build a schema that makes the Parquet reader fill missing columns with sentinel values instead of null."""
    field_metadata = (
        (field, {"EXISTS_DEFAULT": _sentinel_sql(field.dataType)}) for field in fields
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in field_metadata
        ]
    )


def _is_sentinel(field: StructField) -> Column:
    return col(field.name) == expr(_sentinel_sql(field.dataType))


def _find_files_missing_columns(
    spark: SparkSession, path: str, fields: list[StructField]
) -> Iterator[str]:
    """Lazily yield every non-empty Parquet file missing any of ``fields``. Rare false positives are possible.

    The scan filters on sentinel values. Column statistics rule out files that have all the columns, so only their
    footers are read.
    """
    sentinel_df = read_files(
        spark, [path], _schema_with_sentinel_defaults(fields)
    ).filter(reduce(or_, map(_is_sentinel, fields)))
    last_path = ""
    while (
        last_path := sentinel_df.filter(col("_metadata.file_path") > last_path)
        .agg(F.min("_metadata.file_path"))
        .first()[0]
    ):
        yield unquote(last_path)


def _require_columns(
    spark: SparkSession, table: str, path: str, fields: list[StructField]
) -> None:
    candidate_paths = (
        []
        if FileSystem(spark, path).is_file(path)
        else _find_files_missing_columns(spark, path, fields)
    )
    for location in chain(candidate_paths, [path]):
        actual_columns = spark.read.parquet(location).columns
        if missing := [
            field.name for field in fields if field.name not in actual_columns
        ]:
            raise TableError(
                f"Table {table} at {location} lacks the columns {', '.join(missing)}."
            )


def read_table(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "parquet",
    may_lack: Collection[str] = (),
) -> DataFrame:
    """Read a declared table, raising ``TableError`` if it does not exist.

    Every file must contain all declared columns except those in ``may_lack``, which read as null when absent. Parquet
    files are validated eagerly; CSV and JSON files have no embedded schema, so they fail at scan time. Files of
    every format are split across tasks.
    """
    schema = SCHEMAS[table]
    path = existing_table_path(spark, folder, table, file_format)
    required_fields = [field for field in schema if field.name not in may_lack]
    try:
        if file_format == "csv":
            frame = read_split_csv(spark, path, schema, _read_options(file_format))
        else:
            frame = read_files(spark, [path], schema, file_format)
        if file_format == "parquet":
            _require_columns(spark, table, path, required_fields)
            return frame
    except AnalysisException as error:
        raise TableError(
            f"Table {table} cannot be read from {path}: {error.getMessage()}"
        ) from error
    return frame.withColumns(
        {
            field.name: _assert_not_null(table, field.name)
            for field in required_fields
            if not field.nullable
        }
    )


def stream_files(
    spark: SparkSession, path: str, table: str, **options: object
) -> DataFrame:
    """Read a declared table's Parquet files as a stream.

    Files arrive continuously, so they are validated at scan time: a file missing a column used by the job fails its
    micro-batch before anything is published.
    """

    def require_column(field: StructField) -> Column:
        error_message = format_string(
            f"Table {table} at %s lacks the column {field.name}.", "_metadata.file_path"
        )
        return (
            when(_is_sentinel(field), raise_error(error_message))
            .otherwise(col(field.name))
            .alias(field.name)
        )

    reader = spark.readStream.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False, **options
    )
    return (
        reader.schema(_schema_with_sentinel_defaults(SCHEMAS[table]))
        .parquet(path)
        .select(*map(require_column, SCHEMAS[table]))
    )


def read_tables(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str],
    file_format: str = "parquet",
    may_lack: Collection[str] = (),
) -> list[DataFrame]:
    """Read several declared tables, listing and validating their files concurrently."""
    return run_concurrently(
        spark,
        [
            partial(read_table, spark, folder, table, file_format, may_lack)
            for table in tables
        ],
    )


def read_shop(spark: SparkSession, folder: str, file_format: str = "parquet") -> Shop:
    """Read the four stored tables."""
    return Shop(*read_tables(spark, folder, SHOP_TABLES, file_format))


def read_delivery(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Delivery:
    """Read a raw delivery. Older Parquet and JSON files may omit columns that have a default."""
    return Delivery(
        *read_tables(spark, folder, INTAKE_TABLES, file_format, may_lack=DEFAULTS)
    )


def export_table(frame: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write ``frame`` to a new folder so that it round-trips losslessly through ``read_files``."""
    with write_settings(frame.sparkSession):
        frame.write.save(path, file_format, **WRITE_OPTIONS[file_format])


def export_shop(shop: Shop, folder: str, file_format: str) -> None:
    """Write the four stored tables in the layout expected by ``read_shop``."""
    run_concurrently(
        shop.orders.sparkSession,
        [
            partial(
                export_table, frame, table_path(folder, table, file_format), file_format
            )
            for table, frame in shop.by_name().items()
        ],
    )


def register_views(shop: Shop) -> None:
    """Register the four stored tables as temporary views for ``spark.sql`` and BI tools."""
    for table, frame in shop.by_name().items():
        frame.createOrReplaceTempView(table)

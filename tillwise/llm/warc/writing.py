"""Write web pages to WARC 1.1 files, deduplicating identical payloads."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from tillwise.llm.corpus import column, bind_once
from tillwise.llm.warc.locations import file_system_of
from tillwise.llm.warc.records import RECORD_END
from tillwise.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` to ``output_dir``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    ``response``, and its duplicates as ``revisit`` records that reference it and have no payload. The id is stored in
    the ``Page-ID`` header. With ``compress``, each record is a separate gzip member, so the files remain splittable.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    Pages with a null id have no ``Page-ID`` and rank last in deduplication. Pages tied for the smallest id are all
    responses, and duplicate rows produce identical records. Output goes through Spark's commit protocol, so task
    retries do not duplicate files. Pages are never split across records, other columns are ignored, and empty input
    produces a directory with no archives.
    """
    payload = coalesce(column(html_col), lit("")).cast("binary")
    url = coalesce(column(url_col), lit("about:blank"))
    url = regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    df = pages.select(
        column(id_col).cast("long").alias("id"),
        url.alias("url"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, since web data contains deliberately crafted SHA-1 collisions.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    df = df.join(
        materialize(_find_revisit_originals(df, min_revisit_bytes)), "content", "left"
    )
    records = _build_record(
        (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    )

    # The text writer appends a separator to each row, which supplies the trailing bytes of the record or gzip member.
    if compress:
        records = arrow_udf(_compress_records, "binary")(records)
    writer = df.select(records.cast("string")).write.option("compression", "none")
    writer.text(output_dir, lineSep="\0" if compress else RECORD_END.decode())
    _rename_archives(
        pages.sparkSession, output_dir, ".warc.gz" if compress else ".warc"
    )


def _rename_archives(spark: SparkSession, output_dir: str, suffix: str) -> None:
    """Replace Spark's ``.txt`` extension with ``suffix``. Runs on executors, since object stores rename by copying."""

    def rename_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for filesystem, path in map(file_system_of, batch["path"].to_pylist()):
                # A previous task attempt may have already renamed this file.
                if filesystem.get_file_info(path).is_file:
                    filesystem.move(path, path.removesuffix(".txt") + suffix)
            yield batch

    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", output_dir)
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.txt")
        .load(escaped_dir)
        .select("path")
    )
    materialize(paths_df).mapInArrow(rename_files, "path string").count()


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase base32, encoding every ten hex digits as eight characters."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            lpad(conv(digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(
            concat(*groups), digits + ascii_uppercase[:22], ascii_uppercase + "234567"
        )

    return bind_once(sha1(payload), hex_to_base32)


def _find_revisit_originals(df: DataFrame, min_bytes: int) -> DataFrame:
    first_page = F.min(when(isnotnull("id"), struct("id", "url"))).alias("first")
    counts_df = (
        df.filter(length("payload") >= min_bytes)
        .groupBy("content")
        .agg(first_page, count("*").alias("copies"))
    )
    return counts_df.filter("copies > 1").select("content", "first")


def _record_id(page_id: Column, url: Column) -> Column:
    """Return a name-based UUID, so revisits can reference their response and ids are stable across task retries."""
    digest = md5(concat_ws("\n", page_id, url, F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, including the terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _build_record(captured_at: datetime) -> Column:
    """Serialize a row as a WARC record, excluding the record terminator."""
    is_revisit = isnotnull("first") & ~col("id").eqNullSafe(col("first.id"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("id"), col("url")),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("payload"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(col("first.id"), col("first.url"))
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
        PAGE_ID_FIELD: col("id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(_build_header("WARC/1.1", fields), http_header, body)


def _compress_records(records: pa.Array) -> pa.Array:
    """Terminate and gzip each record, omitting the trailing zero byte that the text writer supplies.

    A gzip member ends with the most significant byte of its uncompressed size. For the rare record of 16 MB or more,
    where that byte is nonzero, an empty member is appended.
    """

    def gzip_compress(data: bytes) -> bytes:
        compressor = zlib.compressobj(level=1, wbits=31)
        return compressor.compress(data) + compressor.flush()

    members = (gzip_compress(record.as_py() + RECORD_END) for record in records)
    return pa.array(
        [
            (member + gzip_compress(b"") if member[-1] else member)[:-1]
            for member in members
        ],
        pa.binary(),
    )

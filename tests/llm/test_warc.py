"""Tests for WARC I/O. All pages and archives are synthetic, and some are intentionally corrupt or adversarial."""

import base64
import gzip
import hashlib
import http.client
import io

import pytest
from pyspark.errors import PythonException

from tests.llm.texts import EDGE_CASE_TEXTS, read_parquet_rows
from tests.support import rows
from tillwise.llm import queries
from tillwise.llm.warc.locations import to_arrow_uri
from tillwise.llm.warc.reading import read_warc
from tillwise.llm.warc.records import WarcArchive
from tillwise.llm.warc.writing import write_warc

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, length: int | None = None) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (length or len(block), block)
    )


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("split_bytes", [37, 2**20])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, split_bytes):
    embedded_records = record(b"quoted") * 5
    gzipped_record = gzip.compress(record(b"quoted"), compresslevel=0)
    record_without_trailer = record(b"ends with its host")[:-4]
    blocks = [
        b"",
        embedded_records,
        record_without_trailer,
        gzipped_record * 3,
        record(b"too long", 10**15),
        b"WARC/1.1\r\n" * 9,
        b"last",
    ]
    archive_dir = tmp_path / "with space"
    archive_dir.mkdir()
    (archive_dir / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (archive_dir / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), compresslevel=0) for block in blocks)
    )
    (archive_dir / "empty.warc").touch()
    actual = rows(
        read_warc(spark, str(archive_dir), split_bytes), "path", "offset", "payload"
    )
    assert [payload for _, _, payload in actual] == blocks * 2


@pytest.mark.parametrize(
    "damaged",
    [record(b"a") + record(b"b" * 99)[:-9], record(b"a") + b"junk" + record(b"b")],
)
def test_corrupt_file_raises_error(spark, tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(damaged)
    with pytest.raises(
        PythonException,
        match=f"damaged.warc has no whole WARC record at offset {len(record(b'a'))}",
    ):
        read_warc(spark, str(tmp_path), split_bytes=100).collect()


def test_parses_folded_and_repeated_header_fields():
    data = b"WARC/1.1\r\nNote: one\r\n\ttwo\r\nLink: a\r\nLINK: b\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    fields = WarcArchive(io.BytesIO(data), len(data)).record_at(0).fields
    assert fields == {"note": "one two", "link": "a, b", "content-length": "0"}


@pytest.mark.parametrize("compress", [False, True])
def test_write_read_round_trip_preserves_pages(spark, tmp_path, compress):
    htmls = [*EDGE_CASE_TEXTS[1:], record(b"quoted").decode() * 3, "a" * 2**24]
    urls = [
        None,
        "http://example.com/\r\nInjected: 1",
        *(["http://example.com/é"] * (len(htmls) - 2)),
    ]
    pages_df = spark.createDataFrame(zip(range(99), urls, htmls), PAGES_SCHEMA)
    pages_df = pages_df.selectExpr("*", "1 AS id", "2 AS first", "3 AS payload")
    write_warc(pages_df, str(tmp_path / "archives"), compress=compress)

    result_df = read_warc(spark, str(tmp_path / "archives")).selectExpr(
        "int(fields['page-id'])", "url", "payload"
    )
    urls[:2] = "about:blank", "http://example.com/%0D%0AInjected: 1"
    assert rows(result_df) == list(zip(range(99), urls, map(str.encode, htmls)))
    decompress = gzip.decompress if compress else bytes
    archive_bytes = b"".join(
        decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("part-*.warc*")
    )
    assert all(
        f"WARC-Payload-Digest: sha1:{digest(html)}\r\n".encode() in archive_bytes
        for html in htmls
    )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    pages = [
        (5, "é"),
        (3, "é"),
        (3, "é"),
        (9, "é"),
        (None, "é"),
        (1, None),
        (2, ""),
        (None, "only"),
    ]
    spark.createDataFrame(
        [(page_id, None, html) for page_id, html in pages], PAGES_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(queries.warc_round_trip(spark, str(tmp_path))) == [
        (None, 2, digest("é"), "revisit", 3),
        (None, 4, digest("only"), "response", None),
        (1, 0, digest(""), "response", None),
        (2, 0, digest(""), "revisit", 1),
        *[(3, 2, digest("é"), "response", None)] * 2,
        (5, 2, digest("é"), "revisit", 3),
        (9, 2, digest("é"), "revisit", 3),
    ]


@pytest.mark.parametrize(
    ("htmls", "expected"),
    [
        ([], []),
        (
            ["a", "a", "bb", "bb"],
            [*[("response", b"a")] * 2, ("response", b"bb"), ("revisit", b"")],
        ),
    ],
)
def test_small_payloads_are_not_deduplicated(spark, tmp_path, htmls, expected):
    pages_df = spark.createDataFrame(
        [(page_id, None, html) for page_id, html in enumerate(htmls)], PAGES_SCHEMA
    )
    write_warc(pages_df, str(tmp_path / "archives"), min_revisit_bytes=2)
    assert (
        rows(read_warc(spark, str(tmp_path / "archives")), "record_type", "payload")
        == expected
    )


def test_converts_hadoop_uris_to_arrow_uris():
    assert (
        to_arrow_uri("s3a://bucket/with space/a.warc")
        == "s3://bucket/with%20space/a.warc"
    )
    assert to_arrow_uri("hdfs://host:8020/a.warc") == "hdfs://host:8020/a.warc"


def test_sample_round_trip_matches_reference_and_is_sequentially_readable(
    spark, sample_dir, tmp_path
):
    pages = sorted(read_parquet_rows(sample_dir, "pages", "page_id", "html"))
    first_id_by_html = {html: page_id for page_id, html in reversed(pages)}
    revisit_info = [
        (
            ("response", None)
            if first_id_by_html[html] == page_id
            else ("revisit", first_id_by_html[html])
        )
        for page_id, html in pages
    ]
    expected = [
        (page_id, len(html.encode()), digest(html), *info)
        for (page_id, html), info in zip(pages, revisit_info)
    ]
    assert (
        rows(queries.warc_round_trip(spark, sample_dir, split_bytes=20_000)) == expected
    )

    write_warc(
        queries.read_table(spark, sample_dir, "pages"), str(tmp_path / "archives")
    )
    stored_id_by_html = {}
    for file in (tmp_path / "archives").glob("*.warc.gz"):
        with gzip.open(file) as archive:
            while archive.readline() == b"WARC/1.1\r\n":
                fields = http.client.parse_headers(archive)
                block = archive.read(int(fields["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"
                if fields["WARC-Type"] == "response":
                    stored_id_by_html[block.partition(b"\r\n\r\n")[2].decode()] = int(
                        fields["Page-ID"]
                    )
    assert stored_id_by_html == first_id_by_html


def test_output_path_is_not_treated_as_glob(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "notes.txt").write_text("not written by the job")
    write_warc(
        spark.createDataFrame([(1, None, "a")], PAGES_SCHEMA), str(tmp_path / "arch*")
    )
    assert (tmp_path / "archives" / "notes.txt").exists() and list(
        (tmp_path / "arch*").glob("*.warc.gz")
    )

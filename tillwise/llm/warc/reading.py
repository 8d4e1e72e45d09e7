"""Read WARC files in parallel, splitting each file across multiple tasks.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore first
emits every candidate record in its split, along with the offset where its successor would start. The real records are
those on the successor chain from the start of the file. They are found by pointer jumping, locally within a split and
with joins across splits, in a number of iterations logarithmic in the number of splits. Only offsets are shuffled.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.warc.locations import file_system_of
from tillwise.llm.warc.records import WarcArchive, WarcRecord
from tillwise.sources.scratch import materialize

SPLIT_BYTES = 2**26

_BATCH_BYTES = 2**22
_MAX_TASKS = 100_000
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``location`` (a file, directory or glob) into one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``fields`` (all header fields, keyed
    by lowercase name), ``http_header`` (null unless the record contains an HTTP message) and ``payload`` (the rest of
    the block, as stored).

    Compressed files must have one gzip member per record. Empty files produce no rows. A corrupt or truncated file
    fails the job with its path and the offset, so records are never silently dropped. Tasks read through PyArrow, which
    supports mounted directories, HDFS, S3 (including ``s3a://``), GCS and Azure.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(location)
    )
    files = materialize(
        files.select("path", col("length").alias("size")).where("size > 0")
    )
    splits_per_file = ceil(col("size") / split_bytes)
    total_splits, max_splits = (
        count or 1
        for count in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )

    def partition_splits(splits: DataFrame) -> DataFrame:
        end = least(
            col("start") - col("start") % split_bytes + split_bytes, col("size")
        )
        return splits.select("path", "size", "start", end.alias("end")).repartition(
            min(total_splits, _MAX_TASKS)
        )

    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    candidates = partition_splits(splits).mapInArrow(
        _scan_candidate_records, "path string, offset long, successor long, exit long"
    )
    split_offsets = _find_split_offsets(files, materialize(candidates), max_splits)
    return partition_splits(
        split_offsets.withColumnRenamed("offset", "start")
    ).mapInArrow(_read_records, from_arrow_schema(_RECORD_SCHEMA))


def _find_split_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Find the first offset in each split that is on the successor chain from the start of its file.

    After ``n`` iterations, ``reached`` holds the first ``2**n`` such offsets, and the next jump spans ``2**n`` splits.
    """
    reached = files.select("path", "size", lit(0).cast("long").alias("offset"))
    targets = candidates.select("path", col("exit").alias("offset")).unionByName(
        reached.drop("size")
    )
    jumps = candidates.join(targets.distinct(), ["path", "offset"], "left_semi").select(
        "path", "offset", "exit"
    )
    for iteration in range((max_splits - 1).bit_length()):
        if iteration:
            doubled_jumps = jumps.toDF("path", "offset", "via").join(
                jumps.toDF("path", "via", "exit"), ["path", "via"]
            )
            jumps = materialize(doubled_jumps.select("path", "offset", "exit"))
        newly_reached = reached.join(jumps, ["path", "offset"]).where("exit < size")
        reached = materialize(
            reached.union(newly_reached.select("path", "size", "exit"))
        )
    return reached


@contextmanager
def _open_archive(split: dict) -> Iterator[WarcArchive]:
    file_system, path = file_system_of(split["path"])
    with file_system.open_input_file(path) as file:
        yield WarcArchive(io.BufferedReader(file, 2**18), split["size"])


def _scan_candidate_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each well-formed candidate with its successor and ``exit``, where its chain leaves the split or breaks."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open_archive(split) as archive:
            magic_offsets = archive.magic_offsets(split["start"], split["end"])
            links = [
                (offset, record.successor)
                for offset in magic_offsets
                if (record := archive.record_at(offset, with_block=False))
            ]
        if not links:
            continue
        offsets, successors = np.array(links, np.int64).T.copy()
        next_indices = np.minimum(np.searchsorted(offsets, successors), len(links) - 1)
        tail_indices = np.where(
            offsets[next_indices] == successors, next_indices, np.arange(len(links))
        )
        for _ in range(len(links).bit_length()):
            tail_indices = tail_indices[tail_indices]
        paths = pa.repeat(split["path"], len(links))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "successor": successors,
                "exit": successors[tail_indices],
            }
        )


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open_archive(split) as archive:
            offset, rows, buffered_bytes = split["start"], [], 0
            while offset < split["end"]:
                record = archive.record_at(offset)
                if record is None:
                    raise ValueError(
                        f"{split['path']} has no whole WARC record at offset {offset}"
                    )
                if record.fields:
                    rows.append(_record_to_row(split["path"], offset, record))
                buffered_bytes += len(record.block) + record.successor - offset
                offset = record.successor
                if buffered_bytes >= _BATCH_BYTES or offset >= split["end"]:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0


def _record_to_row(path: str, offset: int, record: WarcRecord) -> dict:
    http_header, payload = None, record.block
    if record.fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    return {
        "path": path,
        "offset": offset,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "http_header": http_header,
        "payload": payload,
    }

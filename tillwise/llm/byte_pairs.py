"""Distributed byte-level BPE that encodes each distinct word in a corpus once.

1. *Explode.* Each task splits a block of texts into pre-tokens (words) and records the word at each position.
2. *Encode.* Words are shuffled by hash, so all requests for a word reach the same task and it is encoded once.
3. *Reassemble.* Token ids are shuffled back to their block, joined to its positions, and split into texts.

Words are deduplicated within each block, so frequent words do not become hot keys. One row per pre-token would be
several times the size of the corpus, so each block is shuffled as compressed messages instead: one per hash bucket for
its words, and as many as needed for its positions.
"""

from __future__ import annotations

import base64
import re
import sys
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillwise.llm.arrays import (
    groups,
    sizes_to_offsets,
    run_starts,
    split_batches,
    to_list_array,
)
from tillwise.llm.corpus import column, select_id_and_text
from tillwise.operators.skew import get_shuffle_partitions

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 2**24
POSITIONS_PER_MESSAGE = 2**17

# Word messages are routed by hash bucket. All other messages have negative routes and pass through unchanged.
_MESSAGE_DDL = "route long, block long, contents array<binary>"
_MESSAGE_SCHEMA = pa.schema(
    {"route": pa.int64(), "block": pa.int64(), "contents": pa.list_(pa.binary())}
)
_WORD_SEPARATOR = b"\xff"
_DECODE_BATCH_ROWS = 512


class _PreTokenizer:
    """Splits text into pre-tokens the same way tiktoken does.

    The regex package may support a newer Unicode version than tiktoken. tiktoken treats the newer characters as
    neither letters nor digits, so they are masked with a noncharacter during matching.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("pattern must have no capturing group")
        single_bytes = {bytes([byte]): byte for byte in range(256)}
        probe = tiktoken.Encoding(
            "unassigned",
            pat_str=r"\p{Cn}",
            mergeable_ranks=single_bytes,
            special_tokens={},
        )
        all_chars = (
            np.r_[:0xD800, 0xE000 : sys.maxunicode]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        unsupported_chars = probe.decode(
            probe.encode_ordinary(regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars))
        )
        self._stand_ins = str.maketrans(dict.fromkeys(unsupported_chars, "\uffff"))
        self._in_doubt = re.compile(
            f"[{min(unsupported_chars, default=chr(sys.maxunicode))}-{chr(sys.maxunicode)}]"
        )

    def split(self, text: str) -> list[str]:
        if (
            text.isascii()
            or not self._in_doubt.search(text)
            or (masked := text.translate(self._stand_ins)) == text
        ):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


class _TokenTable:
    """Broadcast lookup table from token id to bytes. Ids are hash-joined within their lists to preserve order."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        tokens = pa.record_batch(
            {
                "id": pa.array(ranks.values(), pa.int64()),
                "bytes": pa.array(ranks, pa.binary()),
            }
        )
        self._tokens = spark.sparkContext.broadcast(tokens)

    def join(self, id_lists: pa.Array) -> pa.Array:
        tokens = self._tokens.value
        token_bytes = tokens["bytes"].take(
            pc.index_in(id_lists.flatten().cast(pa.int64()), tokens["id"])
        )
        joined = pc.binary_join(
            to_list_array(
                token_bytes,
                sizes_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                ),
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary file. Each line holds a base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs`` and return its id and ``token_ids``. Special tokens are not supported.

    Each match of ``pattern``, which must have no capturing group, is encoded independently. There is one bucket per
    shuffle partition, and a task holds the distinct words of one bucket at a time. ``decode_again`` also adds the
    output of ``decode``, computed in the same Python worker to avoid a second worker per task.

    Null text is treated as empty and yields no tokens. Every row is returned, including those with null or duplicate
    ids. Texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    pre_tokenizer = _PreTokenizer(pattern)
    num_buckets = get_shuffle_partitions(docs)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    # Sort so that a retried task produces the same blocks even if its rows arrive in a different order.
    texts = select_id_and_text(docs, id_col, text_col).sortWithinPartitions(
        "id", "text"
    )
    requests = texts.mapInArrow(
        lambda batches: _explode_blocks(
            split_batches(batches, block_bytes, 2**20), pre_tokenizer, num_buckets
        ),
        _MESSAGE_DDL,
    )
    responses = _repartition_and_sort(requests, "route").mapInArrow(
        lambda batches: _encode_words(batches, broadcast_ranks.value), _MESSAGE_DDL
    )
    token_table = _TokenTable(docs.sparkSession, ranks) if decode_again else None

    def reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(
            map(_reassemble_block, groups(batches, "block"))
        ):
            yield (
                batch.append_column("decoded", token_table.join(batch["token_ids"]))
                if token_table
                else batch
            )

    schema = "id long, token_ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return (
        _repartition_and_sort(responses, "block")
        .mapInArrow(reassemble, schema)
        .withColumnRenamed("id", id_col)
    )


def decode(
    encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column, which is null if the id list is null or contains a null or unknown id."""
    token_table = _TokenTable(encoded.sparkSession, ranks)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = [
            token_table.join(id_lists.slice(start, _DECODE_BATCH_ROWS))
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return encoded.withColumn("decoded", decode_ids(column(ids_col)))


def _repartition_and_sort(parcels: DataFrame, key: str) -> DataFrame:
    return parcels.repartition(key).sortWithinPartitions(key, "route")


def _compress_ints(values: np.ndarray | list[int]) -> bytes:
    """Byte-shuffle and compress 32-bit integers. Grouping by byte position helps as the high bytes are mostly zero."""
    return zstandard.compress(
        np.asarray(values, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<i4")
    )


def _to_message_batch(messages: list[tuple[int, int, list[bytes]]]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*messages))), schema=_MESSAGE_SCHEMA)


def _explode_blocks(
    blocks: Iterable[pa.RecordBatch], pre_tokenizer: _PreTokenizer, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate(blocks, TaskContext.get().partitionId() << 32):
        words, word_indices, word_counts = _dictionary_encode_words(
            batch["text"], pre_tokenizer
        )
        routes = np.fromiter(map(zlib.crc32, words), np.int64) % num_buckets
        serialized_ids = pa.record_batch({"id": batch["id"]}).serialize().to_pybytes()
        index_chunks = np.split(
            word_indices,
            range(POSITIONS_PER_MESSAGE, len(word_indices), POSITIONS_PER_MESSAGE),
        )
        layout_payloads = [
            [serialized_ids, _compress_ints(word_counts), _compress_ints(routes)],
            *([_compress_ints(chunk)] for chunk in index_chunks),
        ]
        first_route = -(2**40) - zlib.crc32(b"%d" % block_id)
        messages = [
            (route, block_id, payload)
            for route, payload in enumerate(layout_payloads, first_route)
        ]
        route_order = np.argsort(routes, kind="stable")
        for start, end in pairwise([*run_starts(routes[route_order]), len(words)]):
            bucket_words = _WORD_SEPARATOR.join(
                map(words.__getitem__, route_order[start:end].tolist())
            )
            messages.append(
                (
                    routes[route_order[start]],
                    block_id,
                    [zstandard.compress(bucket_words)],
                )
            )
        yield _to_message_batch(messages)


def _dictionary_encode_words(
    texts: pa.Array, pre_tokenizer: _PreTokenizer
) -> tuple[list[bytes], np.ndarray, list[int]]:
    """Return the distinct words (most frequent first), the word index at each position, and each text's word count."""
    word_to_index = defaultdict(count().__next__)
    word_indices = array("i")
    word_counts = []
    for text in texts:
        pre_tokens = pre_tokenizer.split(text.as_py())
        word_indices.extend(map(word_to_index.__getitem__, pre_tokens))
        word_counts.append(len(pre_tokens))
    words = list(map(str.encode, word_to_index))
    word_indices = np.asarray(word_indices)
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    remapped_indices = np.argsort(frequency_order).astype(np.int32)[word_indices]
    return (
        [words[index] for index in frequency_order.tolist()],
        remapped_indices,
        word_counts,
    )


def _encode_words(
    batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    encoder = tiktoken.Encoding(
        "words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )
    messages = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for route, requests in groupby(messages, itemgetter(0)):
        cache: dict[bytes, bytes] = {}
        for _, block_id, payload in requests:
            if route >= 0:
                words = zstandard.decompress(payload[0]).split(_WORD_SEPARATOR)
                for word in set(words).difference(cache):
                    cache[word] = array(
                        "i", encoder.encode_ordinary(word.decode())
                    ).tobytes()
                encoded_words = list(map(cache.__getitem__, words))
                token_counts = np.fromiter(map(len, encoded_words), np.int32) // 4
                payload = [
                    _compress_ints(token_counts),
                    _compress_ints(np.frombuffer(b"".join(encoded_words), np.int32)),
                ]
            yield _to_message_batch([(route, block_id, payload)])


def _reassemble_block(parcels: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one block's tokenized texts in small batches. The block's messages must be sorted by route."""
    is_response = parcels["route"].to_numpy() >= 0
    (serialized_ids, *header), *index_chunks = (
        parcels["contents"].filter(~is_response).to_pylist()
    )
    responses = parcels["contents"].filter(is_response).to_pylist()
    (word_counts, routes), word_indices = map(_unpack, header), np.concatenate(
        [_unpack(chunk) for (chunk,) in index_chunks]
    )
    empty = np.zeros(0, np.int32)
    token_counts, tokens = (
        np.concatenate([empty, *(_unpack(response[field]) for response in responses)])
        for field in (0, 1)
    )
    if (len(word_indices), len(token_counts)) != (word_counts.sum(), len(routes)):
        raise RuntimeError(
            "A block's parcels do not fit together; the input changed while a task was run again."
        )
    word_to_response = np.argsort(np.argsort(routes, kind="stable")).astype(np.int32)
    encoded_words = to_list_array(tokens, sizes_to_offsets(token_counts))
    id_batch = pa.ipc.read_record_batch(serialized_ids, pa.schema({"id": pa.int64()}))
    offsets = sizes_to_offsets(word_counts)
    for start, end in pairwise(
        [*run_starts(offsets[:-1] // POSITIONS_PER_MESSAGE), len(word_counts)]
    ):
        tokens_by_position = encoded_words.take(
            word_to_response[word_indices[offsets[start] : offsets[end]]]
        )
        token_ids = to_list_array(
            tokens_by_position.values,
            tokens_by_position.offsets.to_numpy()[
                offsets[start : end + 1] - offsets[start]
            ],
        )
        yield id_batch.slice(start, end - start).append_column("token_ids", token_ids)

"""Block-compressed posting lists and integer BM25 scoring.

A block stores up to ``BLOCK_POSTINGS`` (document, term frequency) pairs as varints, with documents delta-encoded.
Block headers are uncompressed, so a search can get an upper bound on a document's score without decoding the block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, log

from tillwise.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    to_string_array,
)

BLOCK_POSTINGS = 128

# A block's last document, maximum impact and compressed size in bytes.
BLOCK_HEADER_DTYPE = np.dtype([("last", "<i4"), ("maximum", "<i4"), ("size", "<i2")])


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    Each query term contributes ``weight * impact`` to a document's score. ``k1_tenths`` controls term frequency
    saturation, and ``b_percent`` controls document length normalization.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
            )

    def damping(self, doc_length: int, num_docs: int, num_tokens: int) -> int:
        """Return the length normalization term added to the denominator of each of a document's impacts."""
        return self.k1_tenths * (
            100 - self.b_percent + self.b_percent * doc_length * num_docs // num_tokens
        )


def idf_weight(holders: Column, num_docs: int) -> Column:
    """Return the non-negative inverse document frequency, scaled by 1000. ``holders`` is the document frequency."""
    return floor(1000 * log(lit(2 * num_docs + 2).cast("double") / (2 * holders + 1)))


def compute_impacts(term_freqs: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    """Return the BM25 term frequency component of each posting, in millionths of the term's weight."""
    term_freqs = term_freqs.astype(np.int64)
    return 10**9 * term_freqs // (1000 * term_freqs + dampings)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers below 2**31 as varints, returning the bytes and the encoded size of each value.

    Each byte holds seven bits, least significant group first. The high bit is the continuation flag.
    """
    sizes = 1 + sum((values >= 2**bits).view(np.uint8) for bits in (7, 14, 21, 28))
    data = np.empty(sizes.sum(dtype=np.int64), np.uint8)
    positions = sizes_to_offsets(sizes)[:-1]
    while len(values):
        has_more = values >= 128
        data[positions] = (values & 127) | (has_more.view(np.uint8) << 7)
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return data, sizes


def decode_varints(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128) + 1
    if len(ends) == len(data):
        return data.astype(np.int64)
    sizes = np.diff(ends, prepend=0)
    return np.add.reduceat((data & 127) << 7 * concat_ranges(0, sizes), ends - sizes)


def compress(
    term_ids: np.ndarray, docs: np.ndarray, term_freqs: np.ndarray, dampings: np.ndarray
) -> dict[str, pa.Array]:
    """Compress postings into per-term ``holders`` (document frequency), ``headers`` and ``blocks`` columns.

    The postings must be sorted by term and then document.
    """
    list_starts = run_starts(term_ids)
    doc_freqs = np.diff(list_starts, append=len(term_ids))
    blocks_per_list = -(-doc_freqs // BLOCK_POSTINGS)
    block_starts = (
        np.repeat(list_starts, blocks_per_list)
        + concat_ranges(0, blocks_per_list) * BLOCK_POSTINGS
    )
    deltas = np.diff(docs, prepend=docs[:1])
    deltas[block_starts] = docs[block_starts]
    data, sizes = encode_varints(np.column_stack([deltas, term_freqs]).ravel())

    headers = np.empty(len(block_starts), BLOCK_HEADER_DTYPE)
    headers["last"] = np.maximum.reduceat(docs, block_starts)
    headers["maximum"] = np.maximum.reduceat(
        compute_impacts(term_freqs, dampings[docs]), block_starts
    )
    headers["size"] = np.add.reduceat(sizes, 2 * block_starts, dtype=np.int16)
    first_blocks = sizes_to_offsets(blocks_per_list)
    return {
        "holders": pa.array(doc_freqs, pa.int32()),
        "headers": to_string_array(
            headers.tobytes(), first_blocks * BLOCK_HEADER_DTYPE.itemsize
        ).view(pa.binary()),
        "blocks": to_string_array(
            data, sizes_to_offsets(headers["size"])[first_blocks]
        ).view(pa.binary()),
    }


class PostingList:
    """The postings of one term in one shard. Blocks are decoded lazily and cached across queries."""

    def __init__(
        self, holders: int, headers: bytes, blocks: bytes, dampings: np.ndarray
    ):
        self._headers = np.frombuffer(headers, BLOCK_HEADER_DTYPE)
        self._data = np.frombuffer(blocks, np.uint8)
        self._lasts, self._offsets = self._headers["last"].astype(
            np.int64
        ), sizes_to_offsets(self._headers["size"])
        # An empty sentinel block covers documents past the last posting.
        self._maxima = np.append(self._headers["maximum"].astype(np.int64), 0)
        self.is_packed = np.arange(len(self._maxima)) < len(self._lasts)
        self.maximum = int(self._maxima.max())
        # Fill each undecoded block with its last document, so the array always stays sorted.
        self._docs = np.repeat(self._lasts, BLOCK_POSTINGS)[:holders].copy()
        self._impacts = np.zeros(holders, np.int64)
        self._dampings = dampings

    def bounds_at(self, docs: np.ndarray) -> np.ndarray:
        """Return, for each document, the maximum impact of the block that would contain it."""
        return self._maxima[self._lasts.searchsorted(docs)]

    def impacts_at(self, docs: np.ndarray) -> np.ndarray:
        """Return each document's impact, or 0 if it does not contain the term."""
        self._unpack(self._lasts.searchsorted(docs))
        positions = np.minimum(self._docs.searchsorted(docs), len(self._docs) - 1)
        return self._impacts[positions] * (self._docs[positions] == docs)

    def between(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents in ``[start, end)`` that contain the term, and their impacts."""
        first_block, last_block = self._lasts.searchsorted((start, end - 1))
        self._unpack(np.arange(first_block, last_block + 1))
        in_range = slice(*self._docs.searchsorted((start, end)))
        return self._docs[in_range], self._impacts[in_range]

    def _unpack(self, blocks: np.ndarray) -> None:
        blocks = blocks[self.is_packed[blocks]]
        if not len(blocks):
            return
        blocks = np.unique(blocks)
        self.is_packed[blocks] = False
        values = decode_varints(
            self._data[
                concat_ranges(self._offsets[blocks], self._headers["size"][blocks])
            ]
        )
        sizes = np.minimum(len(self._docs) - blocks * BLOCK_POSTINGS, BLOCK_POSTINGS)
        prefix_sums = sizes_to_offsets(values[::2])
        docs = prefix_sums[1:] - np.repeat(
            prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
        )
        positions = concat_ranges(blocks * BLOCK_POSTINGS, sizes)
        self._docs[positions], self._impacts[positions] = docs, compute_impacts(
            values[1::2], self._dampings[docs]
        )

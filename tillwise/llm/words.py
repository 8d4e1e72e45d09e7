"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwise.llm.arrays import (
    random_at,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    to_string_array,
    rolling_hashes,
)

WHITESPACE = b" \t\n\v\f\r"

_NOT_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def concatenate_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each prefixed with a space, and the offsets of those spaces.

    The buffer is padded with eight trailing spaces.
    """
    prefixed = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    offsets = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
    return (
        prefixed.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ) + b" " * 8, offsets


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. ``data`` must have at least eight bytes of padding after the last span."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = random_at(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)], sizes)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        chunk = (
            chunks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[sizes[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class Words:
    """A tokenized batch of texts, flattened so that text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``.

    Texts are split on ASCII whitespace by default; ``word_bytes`` is a 256-entry lookup table that flags which bytes
    belong to words. With ``plain``, texts are lowercased and also split on punctuation.
    """

    def __init__(
        self, texts: pa.Array, plain: bool = False, word_bytes: bytes = _NOT_WHITESPACE
    ):
        self.data, self.text_offsets = concatenate_texts(
            pc.utf8_lower(texts) if plain else texts
        )
        self._inside = np.frombuffer(
            bytearray(self.data).translate(ALPHANUMERIC if plain else word_bytes), bool
        )
        if plain:
            self._exclude_wide_punctuation()
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def _exclude_wide_punctuation(self) -> None:
        """Treat U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F (quotes, dashes and spaces) as delimiters."""
        data = np.frombuffer(self.data, np.uint8)
        lead_positions = np.flatnonzero((data | 1) == 0xE3)
        self._inside[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
        self._inside[
            lead_positions[data[lead_positions + 1] == 0x80][:, None] + np.arange(3)
        ] = False

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.StringArray:
        return to_string_array(
            np.frombuffer(self.data, np.uint8)[self._inside],
            sizes_to_offsets(self.ends - self.starts),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(counts), concat_ranges(self.offsets[:-1], counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. Texts under ``width`` words are padded to a single shingle."""
        padded_offsets = sizes_to_offsets(np.maximum(self.counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        counts = np.diff(padded_offsets) - width + 1
        return rolling_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ], sizes_to_offsets(counts)

"""A size-bounded Bloom filter that lets tasks skip rows that a join would discard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_WORDS = 2**22

_WORDS_PER_KEY = 16
_BIT_FIELDS = (40, 46, 52, 58)


class BloomFilter:
    """A broadcast Bloom filter built from a single-column DataFrame of 64-bit hashes.

    The size is capped at 32 MB; overfilling the filter only raises the false positive rate. A key's low bits select a
    64-bit word, and four 6-bit fields from its high bits select the bits to set in that word.
    """

    def __init__(self, keys: DataFrame):
        num_words = min(2 ** (keys.count() * _WORDS_PER_KEY).bit_length(), MAX_WORDS)
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _BIT_FIELDS
            )
        )
        word_masks = (
            keys.toDF("key")
            .groupBy(col("key").bitwiseAND(num_words - 1))
            .agg(bit_or(bitmask))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that might be in the filter."""
        words = self._words.value[keys.view(np.int64) & (len(self._words.value) - 1)]
        indices = np.flatnonzero(words)
        for shift in _BIT_FIELDS:
            indices = indices[
                (words[indices] >> ((keys[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices

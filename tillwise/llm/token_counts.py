"""Exact token counting that uses cached pre-token counts to avoid most encoding.

A text's token count is the sum of the counts of its pre-tokens (see ``pre_tokens``). Each pre-token is looked up in a
broadcast table of the corpus's frequent pre-tokens, then in a worker-local cache, and is encoded only if both miss.
Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.llm.arrays import sizes_to_offsets, split_batches, to_list_array
from tillwise.llm.corpus import sanitize_text, select_id_and_text
from tillwise.llm.pre_tokens import BroadcastVocabulary, Vocabulary
from tillwise.llm.words import concatenate_texts, hash_spans

FREQUENT_PRE_TOKENS = 2**16
CACHE_SLOTS = 2**21

_MAX_FREQUENT_LENGTH = 32
_SUMMARIES_PER_MERGE = 64


class TokenCountCache:
    """Direct-mapped cache of token counts, keyed by 64-bit pre-token hash. A slot collision evicts the older entry."""

    ENTRY = np.dtype([("hash", np.uint64), ("length", np.int32)])

    def __init__(self, entries: np.ndarray):
        self.entries = entries

    @classmethod
    def empty(cls, num_slots: int) -> TokenCountCache:
        return cls(np.zeros(2 ** (max(num_slots, 1) - 1).bit_length(), cls.ENTRY))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.entries) - 1)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 on a cache miss."""
        entries = self.entries.take(self._slots(hashes))
        return np.where(entries["hash"] == hashes, entries["length"], 0)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        self.entries[self._slots(hashes)] = np.rec.fromarrays(
            [hashes, lengths], dtype=self.ENTRY
        )


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_pre_tokens: list[str] | None = None,
    cache_slots: int = CACHE_SLOTS,
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS and EOS tokens) for each row of ``docs``.

    ``model_path`` points to a SentencePiece ``.model`` or a tokenizers ``.json`` file, and is read on the driver.
    Special tokens inside a text are counted as that library counts them, with no truncation or padding.
    ``frequent_pre_tokens`` is the output of ``find_frequent_pre_tokens``; reuse the result from a similar corpus to
    save a pass over the data. It and ``cache_slots`` only affect performance.

    Null text is treated as empty and has no tokens. Rows are counted independently, even with null or duplicate ids.
    There is no limit on text length. Other columns are ignored, and empty input produces an empty DataFrame.
    Raises ``ValueError`` if the model's token counts are not additive over pre-tokens.
    """
    vocabulary = BroadcastVocabulary(docs.sparkSession, model_path)
    if frequent_pre_tokens is None:
        frequent_pre_tokens = find_frequent_pre_tokens(docs, model_path, text_col)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"table": _build_frequent_cache(frequent_pre_tokens, vocabulary.open()).entries}
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each worker deserializes a broadcast once, so a cache attached to it is reused by that worker's later tasks.
        worker_state = broadcast_state.value
        if "cache" not in worker_state:
            worker_state["cache"] = TokenCountCache.empty(cache_slots)
        for batch in split_batches(batches):
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            counts = _count_batch_tokens(
                batch["text"],
                TokenCountCache(worker_state["table"]),
                worker_state["cache"],
                vocabulary.open(),
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_bytes": sizes,
                    "n_tokens": np.where(sizes > 0, counts, 0),
                }
            )

    token_counts = select_id_and_text(docs, id_col, text_col).mapInArrow(
        count_partition, "id long, n_bytes long, n_tokens long"
    )
    return token_counts.withColumnRenamed("id", id_col)


def find_frequent_pre_tokens(
    docs: DataFrame,
    model_path: str,
    text_col: str = "text",
    top_k: int = FREQUENT_PRE_TOKENS,
) -> list[str]:
    """Return the approximate ``top_k`` most frequent short pre-tokens, in descending order of frequency.

    Each partition is reduced to one summary row of bounded size, and the summaries are merged by tree aggregation.
    """
    vocabulary = BroadcastVocabulary(docs.sparkSession, model_path)
    schema = "words array<string>, counts array<long>"

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_batches = (
            vocabulary.open().split(batch["text"]).strings()
            for batch in split_batches(batches, 2**22)
        )
        yield from _summarize_top_words(
            (pc.value_counts(words).flatten() for words in word_batches), top_k
        )

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summarize_top_words(
            (
                (batch["words"].flatten(), batch["counts"].flatten())
                for batch in batches
            ),
            top_k,
        )

    summaries = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        summarize_partition, schema
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    while num_partitions > 1:
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_summaries, schema
        )
        num_partitions = -(-num_partitions // _SUMMARIES_PER_MERGE)
    return [
        word
        for row in summaries.repartition(1)
        .mapInArrow(merge_summaries, schema)
        .collect()
        for word in row.words
    ]


def _summarize_top_words(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the ``top_k`` most frequent short words, or nothing if ``partial_counts`` is empty."""

    def merge_top_words(tables: list[pa.Table], limit: int) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        order = np.argsort(-totals["count_sum"].to_numpy(), kind="stable")[:limit]
        return pa.table({"word": totals["word"], "count": totals["count_sum"]}).take(
            order
        )

    buffer: list[pa.Table] = []
    for words, counts in partial_counts:
        is_short = pc.less_equal(pc.binary_length(words), _MAX_FREQUENT_LENGTH)
        buffer.append(pa.table({"word": words, "count": counts}).filter(is_short))
        if sum(map(len, buffer)) > 8 * top_k:
            buffer = [merge_top_words(buffer, 2 * top_k)]
    if buffer:
        words, counts = (
            column.combine_chunks() for column in merge_top_words(buffer, top_k).columns
        )
        yield pa.record_batch(
            {
                "words": to_list_array(words, [0, len(words)]),
                "counts": to_list_array(counts, [0, len(counts)]),
            }
        )


def _build_frequent_cache(
    frequent_pre_tokens: list[str], vocabulary: Vocabulary
) -> TokenCountCache:
    rarest_first = frequent_pre_tokens[::-1]
    data, offsets = concatenate_texts(pa.array(rarest_first, pa.string()))
    cache = TokenCountCache.empty(4 * len(frequent_pre_tokens))
    cache.put(
        hash_spans(data, offsets[:-1] + 1, offsets[1:]),
        vocabulary.lengths(rarest_first),
    )
    return cache


def _count_batch_tokens(
    texts: pa.Array,
    frequent_cache: TokenCountCache,
    worker_cache: TokenCountCache,
    vocabulary: Vocabulary,
) -> np.ndarray:
    words = vocabulary.split(texts)
    hashes = hash_spans(words.data, words.offsets[:-1], words.offsets[1:])
    lengths = frequent_cache.get(hashes)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = worker_cache.get(hashes[misses])
    misses = misses[lengths[misses] == 0]
    new_hashes, first_indices, inverse = np.unique(
        hashes[misses], return_index=True, return_inverse=True
    )
    new_lengths = vocabulary.lengths(
        words.strings().take(misses[first_indices]).to_pylist()
    )
    worker_cache.put(new_hashes, new_lengths)
    lengths[misses] = new_lengths[inverse]
    return np.diff(sizes_to_offsets(lengths)[words.text_offsets])

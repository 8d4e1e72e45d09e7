"""Build a document-partitioned inverted index over all terms.

Each task indexes its own input partition and flushes a shard once it reaches ``SHARD_POSTINGS`` postings. Postings are
never shuffled, so very frequent terms cause no partition skew. A first pass counts documents and tokens, because the
block-max scores depend on the average document length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.arrays import sizes_to_offsets, parent_indices, split_batches
from tillwise.llm.corpus import select_id_and_text
from tillwise.llm.lexical.postings import Bm25, compress
from tillwise.llm.words import ALPHANUMERIC, Words
from tillwise.sources.scratch import new_scratch_path

SHARD_POSTINGS = 2**21
_POSTINGS_AT_ONCE = 2**18

# Each shard has one row per term, plus a metadata row (null term) listing its documents. The same task writes both.
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "holders": pa.int32(),
        "headers": pa.binary(),
        "blocks": pa.binary(),
        "ids": pa.list_(pa.int64()),
        "dampings": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index.

    ``lists`` has one posting list per (shard, term), and ``shards`` has one metadata row per shard. ``documents`` is the
    number of documents with at least one term.
    """

    lists: DataFrame
    shards: DataFrame
    documents: int


class TermCounts(NamedTuple):
    """Sparse term frequencies: ``vocabulary[terms[i]]`` occurs ``counts[i]`` times in text ``texts[i]``."""

    vocabulary: pa.StringArray
    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), word_bytes=ALPHANUMERIC)


def count_terms(texts: pa.Array) -> TermCounts:
    """Compute the term frequencies of each text.

    A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """
    tokens = _tokenize(texts)
    encoded = tokens.strings().dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(
        texts
    ) + parent_indices(tokens.counts)
    unique_keys, counts = np.unique(pair_keys, return_counts=True)
    columns = (*np.divmod(unique_keys, len(texts)), counts)
    return TermCounts(
        encoded.dictionary, *(column.astype(np.int32) for column in columns)
    )


def build_lexical_index(
    docs: DataFrame,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    scoring: Bm25 = Bm25(),
) -> LexicalIndex:
    """Build an inverted index of all terms in ``docs`` and write it to the new directory ``path``.

    ``path`` defaults to a scratch directory that lasts for the lifetime of the application. Rows with a null id, null
    text or no terms are skipped. Rows with duplicate ids are indexed as separate documents. Texts are never truncated,
    and a task needs about twenty times a text's size in memory. Other columns are ignored, and empty input produces an
    empty index.
    """
    texts_df = select_id_and_text(docs, id_col, text_col).where("id IS NOT NULL")

    def count_docs_and_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_lengths = _tokenize(batch["text"]).counts
            yield pa.record_batch(
                {
                    "documents": [np.count_nonzero(doc_lengths)],
                    "terms": [doc_lengths.sum()],
                }
            )

    num_docs, num_tokens = (
        texts_df.select("text")
        .mapInArrow(count_docs_and_tokens, "documents long, terms long")
        .groupBy()
        .sum()
        .first()
    )

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (ids, term_counts) in enumerate(
            _shards(batches), TaskContext.get().partitionId() << 32
        ):
            doc_lengths = (
                np.bincount(term_counts.texts, term_counts.counts)
                .astype(np.int64)
                .tolist()
            )
            dampings = np.array(
                [
                    scoring.damping(length, num_docs, num_tokens)
                    for length in doc_lengths
                ]
            )
            yield _to_index_batch(
                shard, holders=[len(ids)], ids=[ids], dampings=[dampings]
            )
            yield from _build_posting_lists(shard, term_counts, dampings)

    path = path or new_scratch_path(docs.sparkSession, "index")
    texts_df.mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(path)
    return open_lexical_index(docs.sparkSession, path)


def open_lexical_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the index that ``build_lexical_index`` wrote to ``path``."""
    index_df = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)
    postings_df = index_df.where("term IS NOT NULL").drop("ids", "dampings")
    shards_df = index_df.where("term IS NULL")
    return LexicalIndex(
        postings_df,
        shards_df.select("shard", "ids", "dampings"),
        shards_df.agg(F.sum("holders")).first()[0] or 0,
    )


def _shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, TermCounts]]:
    """Yield each shard's document ids and its postings, sorted by term and then document."""
    ids = []
    buffered_counts = []
    num_docs = 0
    num_postings = 0
    for batch in split_batches(batches):
        batch_counts = count_terms(batch["text"])
        non_empty_rows, doc_indices = np.unique(batch_counts.texts, return_inverse=True)
        if len(non_empty_rows):
            ids.append(batch["id"].to_numpy()[non_empty_rows])
            buffered_counts.append(
                batch_counts._replace(texts=(doc_indices + num_docs).astype(np.int32))
            )
            num_docs = num_docs + len(non_empty_rows)
            num_postings = num_postings + len(doc_indices)
        if num_postings >= SHARD_POSTINGS:
            yield np.concatenate(ids), _merge_term_counts(buffered_counts)
            ids = []
            buffered_counts = []
            num_docs = 0
            num_postings = 0
    if num_postings:
        yield np.concatenate(ids), _merge_term_counts(buffered_counts)


def _merge_term_counts(partial_counts: list[TermCounts]) -> TermCounts:
    vocabularies, term_ids, texts, counts = zip(*partial_counts)
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    merged_ids = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(list(map(len, vocabularies)))
    term_ids = np.concatenate(
        [merged_ids[offset + local_ids] for offset, local_ids in zip(offsets, term_ids)]
    )
    order = np.argsort(term_ids, kind="stable")
    return TermCounts(
        encoded.dictionary,
        term_ids[order],
        np.concatenate(texts)[order],
        np.concatenate(counts)[order],
    )


def _build_posting_lists(
    shard: int, term_counts: TermCounts, dampings: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compress a shard's posting lists in chunks to bound memory usage. A list is never split across chunks."""
    vocabulary, term_ids, docs, counts = term_counts
    for start, end in pairwise(
        [*np.unique(term_ids[::_POSTINGS_AT_ONCE]).tolist(), len(vocabulary)]
    ):
        chunk = slice(*term_ids.searchsorted(np.array([start, end], term_ids.dtype)))
        yield _to_index_batch(
            shard,
            term=vocabulary[start:end],
            **compress(term_ids[chunk], docs[chunk], counts[chunk], dampings),
        )


def _to_index_batch(shard: int, **columns: object) -> pa.RecordBatch:
    num_rows = len(columns["holders"])
    columns["shard"] = np.full(num_rows, shard)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _INDEX_SCHEMA
        ],
        _INDEX_SCHEMA,
    )

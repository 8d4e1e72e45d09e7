"""Exact top-k retrieval for batches of queries using Block-Max MaxScore.

See Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995), and Ding and Suel, "Faster Top-k Document
Retrieval Using Block-Max Indexes" (SIGIR 2011). A query's posting lists are sorted by their score upper bounds. Lists
whose cumulative bound is below the current ``k``-th best score are *non-essential*: a document that appears only in
them cannot enter the top ``k``. Candidates therefore come from the essential lists alone. Block-max bounds then prune
most candidates, and non-essential blocks are decoded only for those that remain.

Each (shard, query block) pair is processed in one task, and only the posting lists for that block's terms are shuffled
to it. IDF weights are computed over the whole corpus, so the per-shard top ``k`` results can be merged directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    struct,
)

from tillwise.llm.arrays import split_batches
from tillwise.llm.corpus import in_tiles, select_id_and_text
from tillwise.llm.lexical.index import LexicalIndex, count_terms
from tillwise.llm.lexical.postings import PostingList, idf_weight
from tillwise.operators.ranking import top_k_per_group, with_running_total
from tillwise.sources.scratch import materialize

# Approximate total number of query terms per query block.
BLOCK_TERMS = 2**16
# Documents are scored in windows, and the threshold is updated after each. A small first window raises it early.
FIRST_WINDOW, WINDOW_GROWTH = 512, 4


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 20,
    query_id_col: str = "item_id",
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    The output columns are the query id, a 1-based ``rank``, the document id and ``score``. Query terms are weighted by
    their frequency in the query, and ties are broken by ascending document id. Queries with a null id, null or empty
    text, or no matches produce no rows, and the result is empty if either input is. Duplicate query rows are dropped,
    and different texts with the same id are treated as one query. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_terms_df = materialize(
        _extract_query_terms(select_id_and_text(queries, query_id_col, text_col))
    )
    postings_df = materialize(
        index.lists.join(
            materialize(query_terms_df.select("term").distinct()), "term", "left_semi"
        )
    )
    weights_df = postings_df.groupBy("term").agg(
        idf_weight(F.sum("holders"), index.documents).alias("weight")
    )
    blocks_df = materialize(
        _blocks(query_terms_df.join(weights_df.filter("weight > 0"), "term"))
    )

    block_terms_df = blocks_df.select(
        "block", explode(array_distinct(flatten("queries.terms"))).alias("term")
    )
    last_block = lit(blocks_df.agg(F.max("block")).first()[0]).cast("long")
    tiles_df = index.shards.withColumn(
        "block", explode(sequence(lit(0), last_block))
    ).join(blocks_df, "block")
    hits_df = in_tiles(
        postings_df.join(block_terms_df, "term"),
        tiles_df,
        partial(_search_tile, k=k),
        "query long, id long, score long",
    )
    top_k_df = top_k_per_group(hits_df, ["query"], k, desc("score"), "id")
    return top_k_df.select("query", "place", "id", "score").toDF(
        query_id_col, "rank", id_col, "score"
    )


def top_k_documents(
    terms: Sequence[tuple[int, PostingList]], ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of a shard's top ``k`` documents for a query given as (weight, posting list) pairs."""
    terms = sorted(terms, key=lambda term: term[0] * term[1].maximum)
    upper_bounds = np.cumsum([weight * postings.maximum for weight, postings in terms])
    top_ids = top_scores = np.empty(0, np.int64)
    start, window_size, threshold = 0, FIRST_WINDOW, 1
    while start < len(ids) and (
        first_essential := upper_bounds.searchsorted(threshold)
    ) < len(terms):
        scores = np.zeros(min(window_size, len(ids) - start), np.int64)
        for weight, postings in terms[first_essential:]:
            docs, impacts = postings.between(start, start + window_size)
            scores[docs - start] += weight * impacts
        candidates = np.flatnonzero(
            scores
            >= threshold - (upper_bounds[first_essential - 1] if first_essential else 0)
        )
        docs, scores = _add_non_essential_scores(
            candidates + start, scores[candidates], terms[:first_essential], threshold
        )

        top_ids = np.concatenate([top_ids, ids[docs]])
        top_scores = np.concatenate([top_scores, scores])
        order = np.lexsort((top_ids, -top_scores))[:k]
        top_ids = top_ids[order]
        top_scores = top_scores[order]
        threshold = top_scores[-1] if len(order) == k else 1
        start = start + window_size
        window_size = window_size * WINDOW_GROWTH
    return top_ids, top_scores


def _add_non_essential_scores(
    docs: np.ndarray,
    scores: np.ndarray,
    non_essential: Sequence[tuple[int, PostingList]],
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Add scores from the non-essential lists, highest bound first, pruning candidates that cannot reach ``threshold``.

    Candidates that tie with the threshold are kept, since they may win the tie-break on id.
    """
    remaining_bounds = np.cumsum(
        [weight * postings.bounds_at(docs) for weight, postings in non_essential],
        axis=0,
    )
    candidates = np.arange(len(docs))
    for upper_bounds, (weight, postings) in zip(
        remaining_bounds[::-1], reversed(non_essential)
    ):
        candidates = candidates[
            scores[candidates] + upper_bounds[candidates] >= threshold
        ]
        if not len(candidates):
            break
        scores[candidates] += weight * postings.impacts_at(docs[candidates])
    return docs[candidates], scores[candidates]


def _extract_query_terms(queries_df: DataFrame) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, term_ids, row_indices, counts = count_terms(batch["text"])
        return pa.record_batch(
            {
                "query": batch["id"].take(row_indices),
                "term": vocabulary.take(term_ids),
                "repeats": counts,
            }
        )

    deduped_df = queries_df.filter("id IS NOT NULL").distinct()
    return deduped_df.mapInArrow(
        lambda batches: map(tokenize_batch, split_batches(batches)),
        "query long, term string, repeats int",
    )


def _blocks(query_terms_df: DataFrame) -> DataFrame:
    """Group queries into blocks: one row per ``block``, holding its ``queries`` with their ``terms`` and ``weights``."""
    weighted_terms = collect_list(
        struct("term", expr("weight * repeats").alias("weight"))
    ).alias("all")
    queries_df = (
        query_terms_df.groupBy("query")
        .agg(weighted_terms)
        .selectExpr("query", "all.term AS terms", "all.weight AS weights")
    )
    cumulative_df = with_running_total(
        queries_df.withColumn("size", size("terms")), "so_far", "size", "query"
    )
    grouped = cumulative_df.groupBy(
        expr(f"(so_far - size) div {BLOCK_TERMS}").alias("block")
    )
    return grouped.agg(collect_list(struct(queries_df.columns)).alias("queries"))


def _search_tile(lists: pa.Table, visit: pa.Table, k: int) -> pa.Table:
    ids, dampings = (visit[name][0].values.to_numpy() for name in ("ids", "dampings"))
    rows = zip(
        *lists.select(["term", "holders", "headers", "blocks"]).to_pydict().values()
    )
    postings = {term: PostingList(*fields, dampings) for term, *fields in rows}
    results = []
    for query in visit["queries"][0].as_py():
        terms = [
            (weight, postings[term])
            for term, weight in zip(query["terms"], query["weights"])
            if term in postings
        ]
        top_ids, scores = top_k_documents(terms, ids, k)
        results.append((np.full(len(scores), query["query"]), top_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query", "id", "score"]
    )

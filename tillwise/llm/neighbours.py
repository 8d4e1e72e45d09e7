"""Approximate maximum inner product search using a permutation index.

See Amato, Gennaro and Savino, "MI-File: using inverted files for scalable approximate similarity search" (2014). Each
vector is represented by a ranking of its nearest pivots, and is added to the inverted files of the first few. A query
probes only the files of its own nearest pivots, ranks their vectors by the footrule distance between the two pivot
rankings, and reranks the top candidates by exact inner product.

Postings are sorted by pivot and split into equal-sized shards, so dense clusters and heavily duplicated vectors do not
create hot partitions. Each query is routed only to the shards that hold its files. The number of files to probe is
calibrated against brute-force search: a few for clustered vectors, but a large fraction for vectors spread over a
high-dimensional sphere.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from tillwise.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
    to_matrix,
)
from tillwise.llm.corpus import bounded_sample, column, assign_sorted_chunks, in_tiles
from tillwise.operators.ranking import top_k_per_group
from tillwise.sources.scratch import materialize

SHARD_ROWS = BLOCK_ROWS = 8192
# Number of vectors whose distances to all pivots a task holds in memory at once.
CHUNK_ROWS = 1024
MAX_CALIBRATION_QUERIES = 256
# Pivot ids are stored as 16-bit integers.
MAX_PIVOTS = 32_000


@dataclass(frozen=True)
class Pivots:
    """Reference points on a sphere with one more dimension than the vectors.

    The extra coordinate augments every indexed vector to norm ``radius`` and is 0 for queries. The nearest augmented
    vector is then the one with the largest inner product, regardless of the original norms. Each vector is represented
    by its ``prefix`` nearest pivots and indexed under the first ``postings`` of them.
    """

    points: np.ndarray
    radius: float
    prefix: int
    postings: int

    def nearest(
        self, vectors: pa.ListArray | pa.ChunkedArray, lift: bool
    ) -> np.ndarray:
        """Return all pivot ids for each vector, sorted nearest first."""
        matrix = to_matrix(vectors, np.float64, self.points.shape[1] - 1)
        products = (
            _augment_vectors(matrix, self.radius) @ self.points.T
            if lift
            else matrix @ self.points[:, :-1].T
        )
        return np.argsort(-products, axis=1, kind="stable").astype(np.int16)


@dataclass(frozen=True)
class PermutationIndex:
    """An inverted index of vectors by their nearest pivots.

    ``entries`` holds each ``id`` with its ``vector`` and ``pivots``. ``files`` holds the same rows as postings, keyed
    by ``pivot`` and ``shard``.
    """

    entries: DataFrame
    files: DataFrame
    file_sizes: np.ndarray
    pivots: Pivots


class SearchParams(NamedTuple):
    """The number of inverted files a query probes (``files``) and the fraction of candidates it reranks (``share``)."""

    files: int
    share: float


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    prefix: int = 64,
    postings: int = 2,
    sample_size: int = 8192,
) -> PermutationIndex:
    """Index all n valid vectors using ``4 * sqrt(n)`` pivots drawn from a sample of at most ``sample_size`` vectors.

    Rows with a null id are skipped, as are vectors that are null, empty or all zero, or that contain a null or
    non-finite value. Shorter vectors are treated as zero-padded. Rows that share an id are deduplicated by keeping the
    vector that sorts first. Other columns are ignored, and empty input gives an empty index.
    """
    valid_vectors = materialize(_select_valid_vectors(vectors, id_col, vector_col))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    num_vectors, dimension, radius = valid_vectors.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    points = np.ones((1, 2))
    if num_vectors:
        sample = to_matrix(
            bounded_sample(valid_vectors, "id", sample_size).toArrow()["vector"],
            np.float64,
            dimension,
        )
        distinct = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        points = _augment_vectors(
            distinct[: min(math.ceil(4 * math.sqrt(num_vectors)), MAX_PIVOTS)], radius
        )
    pivots = Pivots(
        points,
        radius or 1.0,
        min(prefix, len(points)),
        min(postings, prefix, len(points)),
    )

    entries = materialize(_assign_pivots(valid_vectors, pivots))
    posting_rows = entries.withColumn(
        "pivot", explode(F.slice("pivots", 1, pivots.postings))
    )
    files = assign_sorted_chunks(posting_rows, "shard", SHARD_ROWS, "pivot", "id")
    sizes = dict(files.groupBy("pivot").count().collect())
    return PermutationIndex(
        entries,
        files,
        np.array([sizes.get(pivot, 0) for pivot in range(len(points))]),
        pivots,
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.97,
) -> DataFrame:
    """Return the approximate top ``k`` for each valid query as ``query_id``, 1-based ``rank``, vector id and ``score``.

    The score is the exact inner product in double precision, with ties broken by the smaller id. A query never matches
    its own id, and returns fewer than ``k`` rows only if the index has too few other vectors. ``tune_search_params``
    calibrates the search for the target ``recall``; a recall of 1 makes it exact.
    """
    valid_queries = materialize(_select_valid_vectors(queries, id_col, vector_col))
    top_k = _search_index(
        index, valid_queries, k, tune_search_params(index, valid_queries, k, recall)
    )
    return top_k.select(
        "query_id", col("place").alias("rank"), col("id").alias(id_col), "score"
    )


def tune_search_params(
    index: PermutationIndex, queries: DataFrame, k: int, recall: float
) -> SearchParams:
    """Estimate the search parameters needed to reach ``recall`` on the ``(id, vector)`` queries.

    Calibration samples at most ``MAX_CALIBRATION_QUERIES`` queries and gets their ground truth from an exact search of
    the whole index. The allowed recall loss is split evenly between probing and reranking.
    """
    pivots = index.pivots
    exact_params = SearchParams(len(index.file_sizes), 1.0)
    if recall >= 1:
        return exact_params
    query_sample = materialize(bounded_sample(queries, "id", MAX_CALIBRATION_QUERIES))
    ground_truth = (
        materialize(_search_index(index, query_sample, k, exact_params))
        .join(index.entries.drop("vector"), "id")
        .toArrow()
    )
    if not len(ground_truth):
        return exact_params
    query_sample = query_sample.toArrow().sort_by("id")
    stage_recall = (1 + recall) / 2
    pivot_orders = pivots.nearest(query_sample["vector"], lift=False)
    query_indices = np.searchsorted(query_sample["id"], ground_truth["query_id"])
    pivot_ranks = np.argsort(pivot_orders, axis=1)
    neighbour_pivots = to_matrix(ground_truth["pivots"], np.int32)
    num_files = (
        int(
            np.quantile(
                pivot_ranks[
                    query_indices[:, None], neighbour_pivots[:, : pivots.postings]
                ].min(axis=1),
                stage_recall,
            )
        )
        + 1
    )

    entry_pivots = to_matrix(
        bounded_sample(index.entries, "id", SHARD_ROWS).toArrow()["pivots"], np.int32
    )
    rerank_fractions = []
    for i, pivot_order in enumerate(pivot_orders):
        distances = np.sort(
            footrule_distance(
                pivot_order,
                entry_pivots[
                    pivot_ranks[i, entry_pivots[:, : pivots.postings]].min(axis=1)
                    < num_files
                ],
            )
        )
        rerank_fractions.append(
            (
                distances.searchsorted(
                    footrule_distance(
                        pivot_order, neighbour_pivots[query_indices == i]
                    ),
                    "right",
                )
                + 1
            )
            / (len(distances) + 1)
        )
    return SearchParams(
        num_files, float(np.quantile(np.concatenate(rerank_fractions), stage_recall))
    )


def footrule_distance(query_pivots: np.ndarray, entry_pivots: np.ndarray) -> np.ndarray:
    """Compute the Spearman footrule distance between a query's pivot ranking and each entry's.

    A pivot missing from a ranking is assigned the rank just past the prefix. Disjoint rankings have the maximum
    distance, and each shared pivot reduces it.
    """
    prefix = entry_pivots.shape[1]
    rank_weights = np.arange(prefix, 0, -1, dtype=np.min_scalar_type(prefix))
    weight_by_pivot = np.zeros(MAX_PIVOTS, rank_weights.dtype)
    weight_by_pivot[query_pivots[:prefix]] = rank_weights
    overlap = np.minimum(weight_by_pivot.take(entry_pivots), rank_weights).sum(
        axis=1, dtype=np.min_scalar_type(prefix**2)
    )
    return prefix * (prefix + 1) - 2 * overlap.astype(np.int64)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one valid ``(id, vector)`` row per id.

    Single-precision vectors are stored and shuffled as is, and only upcast in the task that multiplies them.
    """
    vectors = df.select(column(id_col).cast("long"), column(vector_col)).toDF(
        "id", "vector"
    )
    if _vector_type(vectors) != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _vector_type(vectors: DataFrame) -> str:
    return vectors.schema["vector"].dataType.simpleString()


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, CHUNK_ROWS)
        for batch in batches
        for start in range(0, len(batch), CHUNK_ROWS)
    )


def _augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(radius**2 - np.square(vectors).sum(axis=1), 0))]
    )


def _assign_pivots(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    def append_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            nearest = pivots.nearest(batch["vector"], lift=True)[:, : pivots.prefix]
            yield batch.append_column(
                "pivots",
                to_list_array(
                    nearest.ravel(), np.arange(len(batch) + 1) * pivots.prefix
                ),
            )

    return vectors.mapInArrow(
        append_pivots, f"id long, vector {_vector_type(vectors)}, pivots array<short>"
    )


def _route_queries(
    index: PermutationIndex, queries: DataFrame, k: int, num_files: int
) -> DataFrame:
    """Add each query's nearest ``pivots``, the number of ``files`` to probe, and the ``shards`` that hold those files.

    A query probes more than ``num_files`` files if needed to get at least ``k`` candidates other than itself.
    """
    pivots = index.pivots
    sizes = index.file_sizes
    offsets = sizes_to_offsets(index.file_sizes)

    def route_query(pivot_order: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
        probed = pivot_order[
            : max(
                num_files,
                sizes[pivot_order].cumsum().searchsorted(pivots.postings * (k + 1)) + 1,
            )
        ]
        non_empty = probed[sizes[probed] > 0]
        first_shard = offsets[non_empty] // SHARD_ROWS
        last_shard = (offsets[non_empty + 1] - 1) // SHARD_ROWS
        return (
            pivot_order[: max(len(probed), pivots.prefix)],
            len(probed),
            np.unique(concat_ranges(first_shard, last_shard - first_shard + 1)),
        )

    def append_routes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            routes = map(
                pa.array,
                zip(*map(route_query, pivots.nearest(batch["vector"], lift=False))),
            )
            yield pa.record_batch(
                [*batch.columns, *routes], ["id", "vector", "pivots", "files", "shards"]
            )

    schema = f"id long, vector {_vector_type(queries)}, pivots array<short>, files long, shards array<long>"
    return queries.mapInArrow(append_routes, schema)


def _search_index(
    index: PermutationIndex, queries: DataFrame, k: int, params: SearchParams
) -> DataFrame:
    """Return the top ``k`` results per query. Hot shards are replicated once per block of queries routed to them."""
    routed = materialize(_route_queries(index, queries, k, params.files)).withColumn(
        "shard", explode("shards")
    )
    block_counts = materialize(
        routed.groupBy("shard").agg(ceil(count("*") / BLOCK_ROWS).alias("blocks"))
    )
    routed = (
        routed.drop("shards")
        .join(block_counts, "shard")
        .withColumn("block", pmod(xxhash64("id"), "blocks"))
    )
    replicas = index.files.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    search_fn = partial(_search_tile, k=k, share=params.share)
    candidates = in_tiles(
        replicas, routed, search_fn, "query_id long, id long, score double"
    )
    return top_k_per_group(candidates, ["query_id"], k, desc("score"), "id")


def _search_tile(
    postings: pa.Table, queries: pa.Table, k: int, share: float
) -> pa.Table:
    """Return the top ``k`` results from one shard for each query in one block."""
    postings = postings.sort_by([("pivot", "ascending"), ("id", "ascending")])
    ids = postings["id"].to_numpy()
    pivot_ids = postings["pivot"].to_numpy()
    vectors = to_matrix(postings["vector"], np.float64)
    entry_pivots = to_matrix(postings["pivots"], np.intp)
    pivot_ranks = (entry_pivots == pivot_ids[:, None]).argmax(axis=1)
    indexed_pivots = entry_pivots[:, : pivot_ranks.max() + 1]

    results = []
    query_vectors = to_matrix(queries["vector"], np.float64, vectors.shape[1])
    for query_id, query, pivots, num_files in zip(
        queries["id"].to_numpy(), query_vectors, queries["pivots"], queries["files"]
    ):
        pivot_order = pivots.values.to_numpy()
        probed = pivot_order[: num_files.as_py()]
        starts = pivot_ids.searchsorted(probed)
        ends = pivot_ids.searchsorted(probed, "right")
        rows = concat_ranges(starts, ends - starts)
        # Deduplicate across files and shards: a vector is only considered under its own nearest probed pivot.
        rows = rows[
            (np.isin(indexed_pivots[rows], probed).argmax(axis=1) == pivot_ranks[rows])
            & (ids[rows] != query_id)
        ]
        if (rerank_depth := max(math.ceil(share * len(rows)), 4 * k)) < len(rows):
            rows = rows[
                np.argpartition(
                    footrule_distance(pivot_order, entry_pivots.take(rows, axis=0))
                    * len(ids)
                    + rows,
                    rerank_depth,
                )[:rerank_depth]
            ]
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        top_k = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
        top_k = top_k[np.lexsort((ids[rows[top_k]], -scores[top_k]))[:k]]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "id", "score"]
    )

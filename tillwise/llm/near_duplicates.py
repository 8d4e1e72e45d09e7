"""Near-duplicate detection using DartMinHash LSH and exact similarity verification.

1. Exact duplicates are collapsed. Each remaining text is hashed into one LSH bucket per band of its signature.
2. The most central member of each bucket is its *leader*, and the other members, its *followers*, are compared with
   it. This resolves a duplicate group of any size with one comparison per member.
3. Followers of the same leader that are still unconnected are compared exactly. Those sharing too few shingles with
   the others are pruned first, which removes the large candidate groups caused by boilerplate. The rest are compared
   in tiles of bounded size, and each tile emits only the edges that merge separate clusters.
4. The duplicate classes are the connected components of the resulting graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.arrays import (
    random_at,
    groups,
    parent_indices,
    concat_ranges,
    run_starts,
    split_batches,
    to_list_array,
)
from tillwise.llm.corpus import (
    column,
    sanitize_text,
    select_id_and_text,
    semi_join_ids,
    anti_join_ids,
)
from tillwise.llm.darts import lsh_band_keys, dart_minhash_signatures
from tillwise.llm.words import Words
from tillwise.operators.components import connected_components
from tillwise.operators.skew import repartition_for_skew_join
from tillwise.sources.scratch import materialize, materialized

# Shingle budget per side of a tile. Each text adds a fixed base cost, which also bounds the number of texts.
TILE_COST_BUDGET = 250_000
_BASE_TEXT_COST = 500
_FEATURES_PER_MATMUL = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Two texts are near-duplicates if the weighted Jaccard similarity of their shingles is at least ``threshold``. A
    shingle is ``shingle_words`` consecutive whitespace-delimited words, weighted by its occurrence count. The number of
    bands, each of ``band_rows`` rows, is chosen so that a pair exactly at the threshold shares no band with probability
    at most ``miss_rate``. This false negative rate drops quickly for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and sizes must be positive"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each distinct id with ``class_id``, the lowest id in its connected component, and ``is_duplicate``.

    A text shorter than one shingle is treated as a single shingle, so null, empty and blank texts all match each other.
    Rows that share an id form one document, which can match on any of its texts. Rows with a null id are excluded.
    Other columns are ignored, and empty input gives an empty result. Texts are never truncated.
    """
    texts = select_id_and_text(docs, id_col, text_col).filter("id IS NOT NULL")
    classes = (
        texts.select("id")
        .distinct()
        .join(_find_duplicates(texts, config), "id", "left")
    )
    return classes.select(
        col("id").alias(id_col),
        coalesce("root", "id").alias("class_id"),
        isnotnull("root").alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the row with the lowest id in each class of ``near_duplicate_classes``, plus all rows with a null id.

    If several rows share that id, keep the first when ordered by text and then by the remaining columns.
    """
    texts = select_id_and_text(docs, id_col, text_col).filter("id IS NOT NULL")
    deduped = anti_join_ids(docs, id_col, _find_duplicates(texts, config).select("id"))
    repeated_ids = materialize(
        texts.groupBy("id").count().filter("count > 1").select("id")
    )
    if repeated_ids.isEmpty():
        return deduped
    rows_by_id = semi_join_ids(deduped, id_col, repeated_ids).groupBy(
        column(id_col).alias("id")
    )
    sort_key = struct(sanitize_text(text_col), struct("*").cast("string"))
    first_rows = rows_by_id.agg(min_by(struct("*"), sort_key).alias("row")).select(
        "row.*"
    )
    return anti_join_ids(deduped, id_col, repeated_ids).union(first_rows)


def _find_duplicates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(id, root)`` for every document that does not have the lowest id in its class."""
    schema = "id long, digest binary, buckets array<long>"
    sketches = materialize(
        texts.mapInArrow(lambda batches: _compute_sketches(batches, config), schema)
    )
    dup_digests = (
        sketches.groupBy("digest")
        .agg(F.min("id").alias("other"), F.max("id").alias("last"))
        .filter("other < last")
    )
    exact_dups = materialize(
        sketches.join(repartition_for_skew_join(dup_digests), "digest")
        .filter("id > other")
        .drop("buckets", "last")
    )

    members = materialize(
        _find_bucket_collisions(
            sketches.join(exact_dups, ["id", "digest"], "left_anti")
        )
    )
    candidates = materialize(
        texts.join(
            materialize(members.select("id").distinct()), "id", "left_semi"
        ).distinct()
    )
    followers = materialize(_compare_with_leaders(members, candidates, config))
    matchable = _prune_unmatchable_followers(
        materialize(_find_unresolved_followers(followers)), candidates, config
    )
    cross_edges = _find_cross_cluster_edges(matchable, candidates, config)

    edges = (
        exact_dups.select("id", "other")
        .union(followers.filter("alike").select("id", "leader"))
        .union(cross_edges)
    )
    return connected_components(edges, "id", "other").toDF("id", "root")


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple entries. ``order`` is the negated total size of a text's buckets."""
    members = sketches.select(explode("buckets").alias("bucket"), "id")
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    order = (-F.sum("count").over(Window.partitionBy("id"))).alias("order")
    return (
        members.join(repartition_for_skew_join(bucket_sizes), "bucket")
        .distinct()
        .select("bucket", "id", order)
    )


def _join_pair_texts(followers: DataFrame, texts: DataFrame) -> DataFrame:
    return followers.join(texts, "id").join(
        texts.toDF("leader", "leader_text"), "leader"
    )


def _compare_with_leaders(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each text with the ``leader`` of each of its buckets.

    Each output row has the leader's ``order``, the text's ``weight``, the pair's ``overlap``, and ``alike``, which is
    true if the pair meets the similarity threshold.
    """

    def compare_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            pairs = zip(
                _expand_weighted_shingles(batch["text"], config),
                _expand_weighted_shingles(batch["leader_text"], config),
            )
            sizes = [
                (*map(len, pair), len(np.intersect1d(*pair, assume_unique=True)))
                for pair in pairs
            ]
            weight, leader_weight, overlap = np.array(sizes).T.copy()
            is_similar = (
                overlap / (weight + leader_weight - overlap) >= config.threshold
            )
            passthrough_cols = {name: batch[name] for name in ("id", "leader", "order")}
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    "weight": weight,
                    "overlap": overlap,
                    "alike": is_similar,
                }
            )

    leaders = members.groupBy("bucket").agg(
        F.min(struct("order", col("id").alias("leader"))).alias("first")
    )
    pairs = (
        members.join(repartition_for_skew_join(leaders), "bucket")
        .select("id", "first.*")
        .filter("id != leader")
        .distinct()
    )
    schema = (
        "id long, leader long, order long, weight long, overlap long, alike boolean"
    )
    return _join_pair_texts(pairs, texts).mapInArrow(compare_pairs, schema)


def _find_unresolved_followers(followers: DataFrame) -> DataFrame:
    """Return the followers of each leader whose followers span more than one cluster.

    A follower's cluster id (``camp``) is the top-ranked leader it matches, or its own id if it matches none.
    """
    clusters = (
        followers.filter("alike")
        .groupBy("id")
        .agg(F.min(struct("order", "leader"))["leader"].alias("camp"))
    )
    members = followers.join(clusters, "id", "left").withColumn(
        "camp", coalesce("camp", "id")
    )
    unresolved = (
        members.groupBy("leader")
        .agg((F.min("camp") < F.max("camp")).alias("mixed"))
        .filter("mixed")
    )
    return members.join(repartition_for_skew_join(unresolved), "leader").select(
        "leader", "id", "camp", "weight", "overlap"
    )


def _prune_unmatchable_followers(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop followers that provably have no match in another cluster under the same leader.

    A text's overlap with such a match is at most ``shared``: its overlap with the leader, plus its remaining shingles
    that also occur in other clusters. The match's weight is at least the minimum follower weight. Together these give
    an upper bound on their similarity.
    """

    def explode_non_leader_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            pairs = zip(
                _expand_weighted_shingles(batch["text"], config),
                _expand_weighted_shingles(batch["leader_text"], config),
            )
            features = [np.setdiff1d(*pair, assume_unique=True) for pair in pairs]
            rows = batch.select(["leader", "id", "camp"]).take(
                parent_indices(list(map(len, features)))
            )
            yield rows.append_column(
                "cell", pa.array(np.concatenate(features).view(np.int64))
            )

    exploded = _join_pair_texts(members, texts).mapInArrow(
        explode_non_leader_features, "leader long, id long, camp long, cell long"
    )
    with materialized(members.sparkSession, exploded) as features:
        shared_features = (
            features.groupBy("leader", "cell")
            .agg((F.min("camp") < F.max("camp")).alias("mixed"))
            .filter("mixed")
        )
        counts = (
            features.join(
                repartition_for_skew_join(shared_features),
                ["leader", "cell"],
                "left_semi",
            )
            .groupBy("leader", "id")
            .count()
        )
        max_overlap = least(col("overlap") + zeroifnull("count"), col("weight"))
        with_bounds = members.join(counts, ["leader", "id"], "left").withColumn(
            "shared", max_overlap
        )
        candidates = materialize(
            with_bounds.filter(expr("shared / weight") >= config.threshold)
        )
    min_weights = repartition_for_skew_join(
        candidates.groupBy("leader").agg(F.min("weight").alias("lightest"))
    )
    max_similarity = expr("shared / (weight - shared + lightest)")
    return materialize(
        candidates.join(min_weights, "leader").filter(
            max_similarity >= config.threshold
        )
    )


def _find_cross_cluster_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters by comparing a leader's followers outside the largest cluster with all of them."""

    def count_splits(cost: Column) -> Column:
        return ceil(cost / TILE_COST_BUDGET)

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        replicated = df.withColumn(
            replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        )
        replicated = replicated.withColumn(
            hash_axis, pmod(xxhash64("id"), col(f"{hash_axis}s"))
        )
        tile = xxhash64("leader", "row", "column").alias("tile")
        return replicated.select(
            tile, lit(hash_axis == "row").alias("is_row"), "id", "camp"
        )

    cluster_costs = members.groupBy("leader", "camp").agg(
        F.sum(col("weight") + _BASE_TEXT_COST).alias("load")
    )
    grids = cluster_costs.groupBy("leader").agg(
        F.max(struct("load", "camp"))["camp"].alias("largest"),
        count_splits(F.sum("load") - F.max("load")).alias("rows"),
        count_splits(F.sum("load")).alias("columns"),
    )
    with_grid = members.join(materialize(grids.filter("rows > 0")), "leader")
    tiles = assign_tiles(with_grid.filter("camp != largest"), "row", "column").union(
        assign_tiles(with_grid, "column", "row")
    )
    tile_texts = (
        tiles.join(texts, "id").repartition("tile").sortWithinPartitions("tile")
    )
    return tile_texts.mapInArrow(
        lambda batches: (
            _find_tile_edges(tile, config) for tile in groups(batches, "tile")
        ),
        "id long, other long",
    )


def _weighted_shingles(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their counts, and the per-text offsets into both arrays."""
    shingles, offsets = Words(texts).shingles(config.shingle_words)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    starts = run_starts(parent_indices(np.diff(offsets)), shingles)
    return (
        shingles[starts],
        np.diff(starts, append=len(shingles)),
        np.searchsorted(starts, offsets),
    )


def _expand_weighted_shingles(
    texts: pa.Array, config: SimilarityConfig
) -> list[np.ndarray]:
    """Expand each text into one feature hash per unit of weight, reducing weighted overlap to set intersection."""
    shingles, weights, offsets = _weighted_shingles(texts, config)
    return np.split(
        random_at(np.repeat(shingles, weights), concat_ranges(0, weights)),
        np.cumsum(weights)[offsets[1:-1] - 1],
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=2**18, max_rows=64):
        shingles, weights, offsets = _weighted_shingles(batch["text"], config)
        signatures = dart_minhash_signatures(
            shingles, weights, offsets, config.bands * config.band_rows
        )
        band_keys = lsh_band_keys(signatures, config.band_rows)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": [
                    xxhash.xxh3_128_digest(text.as_buffer()) for text in batch["text"]
                ],
                "buckets": to_list_array(
                    band_keys.ravel(), np.arange(len(batch) + 1) * config.bands
                ),
            }
        )


def _overlaps(features: list[np.ndarray], is_row: np.ndarray) -> np.ndarray:
    """Count the features that each row text shares with each column text by multiplying indicator matrices."""
    flat_features = np.concatenate(features)
    text_idx = parent_indices(list(map(len, features)))
    unique_features, feature_idx = np.unique(flat_features, return_inverse=True)
    present_by_side = np.zeros((2, len(unique_features)), bool)
    present_by_side[is_row[text_idx].astype(np.int8), feature_idx] = True
    is_shared = present_by_side.all(axis=0)
    text_idx = text_idx[is_shared[feature_idx]]
    feature_idx = (np.cumsum(is_shared) - 1)[feature_idx[is_shared[feature_idx]]]

    overlaps = np.zeros((is_row.sum(), (~is_row).sum()))
    for start in range(0, is_shared.sum(), _FEATURES_PER_MATMUL):
        in_chunk = (feature_idx >= start) & (feature_idx < start + _FEATURES_PER_MATMUL)
        indicators = np.zeros(
            (len(features), feature_idx[in_chunk].max() - start + 1), np.float32
        )
        indicators[text_idx[in_chunk], feature_idx[in_chunk] - start] = 1
        overlaps += indicators[is_row] @ indicators[~is_row].T
    return overlaps


def _find_tile_edges(tile: pa.RecordBatch, config: SimilarityConfig) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the clusters connected by near-duplicate pairs in the tile."""
    features = _expand_weighted_shingles(tile["text"], config)
    is_row = tile["is_row"].to_numpy(zero_copy_only=False)
    weights = np.array(list(map(len, features)))
    overlaps = _overlaps(features, is_row)
    is_similar = (
        overlaps / (weights[is_row, None] + weights[~is_row] - overlaps)
        >= config.threshold
    )

    cluster_ids = tile["camp"].to_numpy().copy()
    edges = []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        root_id, *other_ids = np.union1d(
            cluster_ids[~is_row][is_similar[row]], cluster_ids[is_row][row]
        )
        cluster_ids[np.isin(cluster_ids, other_ids)] = root_id
        edges += [(root_id, other_id) for other_id in other_ids]
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), names=["id", "other"]
    )

"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Vectors are quantized to integers, so scores are exact and reproducible across machines. Spark performs the first step
of Sort-Tile-Recursive packing: it sorts all rows by label and first coordinate and splits them into equal-sized shards,
so a very large label or a heavily duplicated vector causes no skew. Each shard becomes a ``box_tree`` R-tree.

Anchors query the shards in blocks, in two passes. The first finds positives, searching only shards with the anchor's
label. The positives' scores define the score windows for the second, which finds negatives. It starts with a few pilot
shards, whose ``k``-th scores narrow the windows for the rest. The shards' bounding boxes form the top level of the
tree: an anchor is not routed to a shard whose box overlaps none of its windows. Each task returns only its top ``k``
per window, and these partial results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.llm.arrays import sizes_to_offsets, to_list_array, to_matrix
from tillwise.llm.box_tree import (
    EMPTY_SCORE,
    Branch,
    Leaf,
    ScoreRangeSearch,
    bulk_load_tree,
    partition_into_tiles,
)
from tillwise.llm.corpus import (
    column,
    assign_sorted_chunks,
    in_tiles,
    shard_phase_filters,
)
from tillwise.operators.ranking import top_k_per_group
from tillwise.sources.scratch import materialize

# Each task holds one shard and one block of anchors in memory.
SHARD_ROWS = 16384
BLOCK_ANCHORS = 1024
LEAF_ROWS = 256

_MAX_LONG = 2**63 - 1
_WINDOW_KEY = ["anchor_id", "window"]


@dataclass(frozen=True)
class MiningConfig:
    """Number of ``positives`` per anchor and ``negatives`` per positive, and the score range for negatives.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score, inclusive. Rows below
    that range give little training signal, and rows above it are likely to be mislabeled positives.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "counts must be positive, and the percentages in order and between 0 and 100"
            )


@dataclass(frozen=True)
class BoxIndex:
    """Sharded R-tree index. ``rows`` has each vector's ``id``, ``label``, ``point`` and ``shard``.

    ``leaves`` has one row per leaf. ``boxes`` has each shard's bounding box corners, ``low`` and ``high``, and its
    ``sole_label`` if it contains only one label.
    """

    rows: DataFrame
    leaves: DataFrame
    boxes: DataFrame
    shards: int


def build_box_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
) -> BoxIndex:
    """Index all valid rows by their integer label, quantizing each component ``x`` to ``floor(scale * x)``.

    Rows with a null id, label or vector are dropped, as are vectors with a null or non-finite component. Zero and empty
    vectors are kept, and shorter vectors are treated as zero-padded. Rows are deduplicated by id, keeping the one with
    the lowest label and then the lowest point. Other columns are ignored.
    """
    input_cols = (
        column(id_col).cast("long"),
        column(label_col).cast("long"),
        column(vector_col).cast("array<double>"),
    )
    rows = vectors.select(*input_cols).toDF("id", "label", "vector").dropna()
    point = transform("vector", lambda value: floor(value * scale)).alias("point")
    rows = rows.filter(forall("vector", lambda value: F.abs(value) < math.inf))
    deduplicated = (
        rows.groupBy("id")
        .agg(F.min(struct("label", point)).alias("row"))
        .select("id", "row.*")
    )
    rows = assign_sorted_chunks(
        deduplicated, "shard", SHARD_ROWS, "label", get("point", 0), "id"
    )
    schema = "shard long, ids array<long>, labels array<long>, points array<long>, low array<long>, high array<long>"
    leaves = materialize(rows.groupBy("shard").applyInArrow(_pack_leaves, schema))
    return BoxIndex(
        rows,
        leaves,
        materialize(_compute_shard_bounds(leaves)),
        math.ceil(rows.count() / SHARD_ROWS),
    )


def mine_hard_negatives(
    index: BoxIndex, anchor_ids: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets for the indexed rows whose id is in the single-column DataFrame ``anchor_ids``.

    The columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. Ranking is by descending score, with ties broken by the smaller id. The result is exact. An
    anchor or positive with too few candidates gets all of them, possibly none; a positive with a score below 0 has an
    empty window. An empty index yields no rows. The job fails if components are so large that a score could overflow
    64 bits.
    """
    anchors = _select_anchors(index, anchor_ids)
    positives = materialize(_find_positives(index, anchors, config.positives))

    def scale_positive_score(percent: int) -> Column:
        return col("positive_score").cast("decimal(19,0)") * percent / 100

    low = ceil(scale_positive_score(config.low_percent))
    high = floor(scale_positive_score(config.high_percent))
    windows = (
        positives.filter(low <= high)
        .select("anchor_id", "positive_id", low, high)
        .toDF(*_WINDOW_KEY, "low", "high")
    )
    negatives = _find_negatives(
        index, anchors, windows, config.negatives
    ).withColumnRenamed("window", "positive_id")
    return negatives.join(positives, ["anchor_id", "positive_id"]).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _select_anchors(index: BoxIndex, anchor_ids: DataFrame) -> DataFrame:
    """Select the anchors and assign them to blocks in label order, so each block's positives span few shards."""
    anchors = index.rows.join(anchor_ids.toDF("id").distinct(), "id", "left_semi").drop(
        "shard"
    )
    return assign_sorted_chunks(
        anchors, "block", BLOCK_ANCHORS, "label", "id"
    ).withColumnRenamed("id", "anchor_id")


def _score_window(name: Column, low: Column, high: Column) -> Column:
    return struct(
        name.cast("long").alias("name"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )


def _find_positives(index: BoxIndex, anchors: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` same-label rows per anchor. Searches for ``k + 1`` because an anchor can match itself."""
    unbounded_windows = array(_score_window(lit(0), lit(-_MAX_LONG), lit(_MAX_LONG)))
    routed_anchors = anchors.join(
        index.rows.select("label", "shard").distinct(), "label"
    ).withColumn("windows", unbounded_windows)
    candidates = _search_shards(index, routed_anchors, k + 1, same_label=True).filter(
        "id != anchor_id"
    )
    top_k = top_k_per_group(candidates, _WINDOW_KEY, k, desc("score"), "id")
    return top_k.selectExpr("anchor_id", "id AS positive_id", "score AS positive_score")


def _find_negatives(
    index: BoxIndex, anchors: DataFrame, windows: DataFrame, k: int
) -> DataFrame:
    pilot_filter, *remaining_filters = shard_phase_filters(col("shard"), index.shards)
    top_k = _search_shards(
        index,
        _route_anchors_to_shards(index, anchors, windows, pilot_filter),
        k,
        same_label=False,
    )
    for shard_filter in remaining_filters:
        top_k = materialize(top_k)
        lower_bounds = top_k.filter(col("place") == k).select(*_WINDOW_KEY, "score")
        narrowed_windows = windows.join(lower_bounds, _WINDOW_KEY, "left").withColumn(
            "low", greatest("low", "score")
        )
        candidates = _search_shards(
            index,
            _route_anchors_to_shards(index, anchors, narrowed_windows, shard_filter),
            k,
            same_label=False,
        )
        top_k = top_k_per_group(
            top_k.union(candidates), _WINDOW_KEY, k, desc("score"), "id"
        )
    return top_k


def _route_anchors_to_shards(
    index: BoxIndex, anchors: DataFrame, windows: DataFrame, shard_filter: Column
) -> DataFrame:
    """Pair each anchor with the shards in ``shard_filter`` that may hold its negatives and the windows they overlap."""

    def compute_score_bound(min_or_max: Callable[[Column, Column], Column]) -> Column:
        corner_products = (
            zip_with("point", corner, lambda a, b: a * b) for corner in ("low", "high")
        )
        terms = zip_with(*corner_products, lambda a, b: min_or_max(a, b))
        return aggregate(
            terms, lit(0).cast("long"), lambda acc, term: acc + coalesce(term, lit(0))
        )

    window_list = collect_list(
        _score_window(col("window"), col("low"), col("high"))
    ).alias("windows")
    all_shards = explode(sequence(lit(0), lit(index.shards - 1).cast("long")))
    candidates = anchors.join(
        windows.groupBy("anchor_id").agg(window_list), "anchor_id"
    ).withColumn("shard", all_shards)
    candidates = (
        candidates.filter(shard_filter)
        .join(index.boxes, "shard")
        .filter(~col("label").eqNullSafe(col("sole_label")))
    )
    # Use a generator expression (inline) so Spark computes the bounds once rather than per window and filter.
    score_bounds = struct(
        compute_score_bound(least).alias("least"),
        compute_score_bound(greatest).alias("most"),
    )
    overlapping_windows = F.filter(
        "windows",
        lambda window: (window["low"] <= col("most"))
        & (window["high"] >= col("least")),
    )
    with_bounds = candidates.select("*", inline(array(score_bounds)))
    return with_bounds.select(
        *anchors.columns, "shard", overlapping_windows.alias("windows")
    ).filter(size("windows") > 0)


def _search_shards(
    index: BoxIndex, routed_anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the ``id``, ``score`` and ``place`` of the top ``k`` rows for each ``anchor_id`` and ``window``."""
    leaves = index.leaves.join(
        routed_anchors.select("shard", "block").distinct(), "shard"
    )
    search_fn = partial(_search_tile, k=k, same_label=same_label)
    tile_results = in_tiles(
        leaves,
        routed_anchors,
        search_fn,
        "anchor_id long, window long, id long, score long",
    )
    return top_k_per_group(tile_results, _WINDOW_KEY, k, desc("score"), "id")


def _pack_leaves(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    points = to_matrix(shard["point"], np.int64)
    leaves = list(partition_into_tiles(points, LEAF_ROWS))
    order = np.concatenate(leaves)
    offsets = sizes_to_offsets([len(row_indices) for row_indices in leaves])
    points, corner_offsets = points[order], np.arange(len(leaves) + 1) * points.shape[1]
    return pa.table(
        {
            "shard": shard["shard"][: len(leaves)],
            "ids": to_list_array(shard["id"].to_numpy()[order], offsets),
            "labels": to_list_array(shard["label"].to_numpy()[order], offsets),
            "points": to_list_array(points.ravel(), offsets * points.shape[1]),
            "low": to_list_array(
                np.minimum.reduceat(points, offsets[:-1]).ravel(), corner_offsets
            ),
            "high": to_list_array(
                np.maximum.reduceat(points, offsets[:-1]).ravel(), corner_offsets
            ),
        }
    )


def _compute_shard_bounds(leaves: DataFrame) -> DataFrame:
    def aggregate_corner(name: str, sql_func: str) -> Column:
        merge_expr = f"(box, leaf) -> zip_with(box, leaf, (a, b) -> {sql_func}(a, b))"
        return expr(
            f"aggregate(collect_list({name}), cast(array() AS array<long>), {merge_expr})"
        ).alias(name)

    min_label = F.min(array_min("labels"))
    max_label = F.max(array_max("labels"))
    sole_label = when(min_label == max_label, min_label).alias("sole_label")
    return leaves.groupBy("shard").agg(
        aggregate_corner("low", "least"),
        aggregate_corner("high", "greatest"),
        sole_label,
    )


def _search_tile(
    leaves: pa.Table, anchors: pa.Table, k: int, same_label: bool
) -> pa.Table:
    lows = to_matrix(leaves["low"], np.int64)
    highs = to_matrix(leaves["high"], np.int64)
    queries = _cast_to_exact_dtype(
        to_matrix(anchors["point"], np.int64, lows.shape[1]), np.vstack([lows, highs])
    )
    leaf_arrays = zip(
        *(
            [cell.values.to_numpy() for cell in leaves[name]]
            for name in ("ids", "labels", "points")
        )
    )
    root = bulk_load_tree(
        Branch(
            lows,
            highs,
            [
                Leaf(ids, labels, flat_points.reshape(len(ids), -1))
                for ids, labels, flat_points in leaf_arrays
            ],
        )
    )

    window_names, *window_bounds = _pad_windows(anchors["windows"].combine_chunks())
    search = ScoreRangeSearch(queries, *window_bounds, k)
    search.run(root, anchors["label"].to_numpy(), same_label)
    anchor_idx, window_idx, _ = hit_idx = np.nonzero(search.scores != EMPTY_SCORE)
    result_cols = [
        anchors["anchor_id"].to_numpy()[anchor_idx],
        window_names[anchor_idx, window_idx],
        search.ids[hit_idx],
        search.scores[hit_idx],
    ]
    return pa.table(result_cols, names=["anchor_id", "window", "id", "score"])


def _cast_to_exact_dtype(queries: np.ndarray, corners: np.ndarray) -> np.ndarray:
    """Cast to float64 when safe: it multiplies much faster than int64 and is exact while all sums stay below 2**53."""
    max_abs_score = (
        np.abs(queries.astype(float)) @ np.abs(corners.astype(float)).max(axis=0)
    ).max()
    if max_abs_score >= _MAX_LONG / 2:
        raise OverflowError(
            "The scores of these vectors may not fit into 64 bits; use a smaller scale."
        )
    return queries.astype(float) if max_abs_score < 2**52 else queries


def _pad_windows(windows: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield matrices of window names, lower bounds and upper bounds, one row per anchor, padded with empty windows."""
    window_counts = windows.value_lengths().to_numpy()
    is_valid = np.arange(window_counts.max()) < window_counts[:, None]
    for values, fill_value in zip(
        windows.flatten().flatten(), (0, _MAX_LONG, -_MAX_LONG)
    ):
        matrix = np.full(is_valid.shape, fill_value)
        matrix[is_valid] = values.to_numpy()
        yield matrix

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm import brute_force
from tests.support import rows
from tillwise.llm import hard_negatives
from tillwise.llm.box_tree import (
    EMPTY_SCORE,
    Branch,
    Leaf,
    ScoreRangeSearch,
    bulk_load_tree,
    partition_into_tiles,
)
from tillwise.llm.hard_negatives import (
    MiningConfig,
    build_box_index,
    mine_hard_negatives,
)


def run_mining(spark, vectors, anchors, config=MiningConfig()):
    vectors_df = spark.createDataFrame(
        vectors, "vec_id long, embedding array<double>, label int"
    )
    index = build_box_index(
        vectors_df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS point", "4 AS shard")
    )
    return rows(
        mine_hard_negatives(
            index, spark.createDataFrame([(key,) for key in anchors], "id long"), config
        )
    )


def test_partitioning_fills_tiles_and_splits_grid_into_squares():
    grid = np.array([(x, y) for x in range(12) for y in range(12)])
    assert {
        tuple(np.ptp(grid[tile], axis=0)) for tile in partition_into_tiles(grid, 9)
    } == {(2, 2)}
    tiles = list(
        partition_into_tiles(np.random.default_rng(1).normal(size=(1000, 7)), 16)
    )
    assert list(map(len, tiles)) == [16] * 62 + [8] and sorted(
        np.concatenate(tiles)
    ) == list(range(1000))


@pytest.mark.parametrize("company", [0, 15])
@pytest.mark.parametrize(
    ("low", "high"), [(-(10**9), 10**9), (0, 200_000), (10**8, 10**9)]
)
def test_search_prunes_boxes_outside_score_range_or_below_kth_score(low, high, company):
    rng = np.random.default_rng(2)
    points = rng.integers(-1000, 1000, (40_000, 3))
    queries = np.array(
        [[700, -300, 100], [-700, 300, -100], *rng.integers(-1000, 1000, (company, 3))]
    )[: 1 + company]
    leaves = [
        Leaf(tile, tile % 2, points[tile]) for tile in partition_into_tiles(points, 16)
    ]
    bounds = (
        np.array([agg(leaf.points, axis=0) for leaf in leaves])
        for agg in (np.min, np.max)
    )
    search = ScoreRangeSearch(
        queries, np.full((len(queries), 1), low), np.full((len(queries), 1), high), k=10
    )
    search.run(
        bulk_load_tree(Branch(*bounds, leaves)),
        np.zeros(len(queries), int),
        same_label=False,
    )

    for query, ids, scores in zip(queries, search.ids, search.scores):
        in_range = [
            (-score, key)
            for key, score in enumerate(points @ query)
            if key % 2 and low <= score <= high
        ]
        assert ids[scores != EMPTY_SCORE].tolist() == [
            key for _, key in sorted(in_range)[:10]
        ]
    assert search.leaves_opened.mean() < 0.15 * len(leaves)


@pytest.mark.parametrize(("dimension", "spread"), [(3, 0.01), (24, 1)])
def test_matches_brute_force_across_many_tiles_with_ties_and_skew(
    spark, monkeypatch, dimension, spread
):
    for name, size in (("SHARD_ROWS", 200), ("BLOCK_ANCHORS", 16), ("LEAF_ROWS", 4)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(dimension)
    matrix = rng.normal(0, spread, (900, dimension))
    labels = rng.choice(5, 900, p=[0.6, 0.2, 0.1, 0.096, 0.004])
    matrix[::3] = matrix[0]
    vectors = list(zip(range(900), matrix.tolist(), labels.tolist()))
    anchors = sorted({*range(0, 900, 20), *np.flatnonzero(labels == 4).tolist()})
    expected = brute_force.hard_negatives(vectors, anchors)
    assert len(expected) > 1500 and run_mining(spark, vectors, anchors) == expected


def test_anchors_are_routed_only_to_shards_overlapping_narrowed_score_range(
    spark, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 40)
    rng = np.random.default_rng(5)
    labels = np.arange(1440) // 40
    anchors = range(0, 1440, 100)
    centroids = np.column_stack(
        [np.cos(labels * np.pi / 18), np.sin(labels * np.pi / 18)]
    )
    vectors = list(
        zip(range(1440), rng.normal(centroids, 0.01).tolist(), labels.tolist())
    )
    with mock.patch.object(
        hard_negatives, "in_tiles", wraps=hard_negatives.in_tiles
    ) as in_tiles_spy:
        assert (
            run_mining(spark, vectors, anchors)
            == brute_force.hard_negatives(vectors, anchors)
            != []
        )
    _, pilot_df, remaining_df = (call.args[1] for call in in_tiles_spy.call_args_list)
    assert pilot_df.count() + remaining_df.count() < 8 * len(
        anchors
    ), "of 36 clusters on a circle, ten lie in the whole window"


def test_score_range_bounds_are_inclusive(spark):
    vectors = [
        (0, [1 / 256], 0),
        (1, [100 / 256], 0),
        *((score, [score / 256], 1) for score in (29, 30, 90, 91)),
    ]
    assert run_mining(spark, vectors, [0]) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = [
        (0, [2.0**21, 1 / 256], 0),
        (1, [2.0**21], 0),
        *((key, [2.0**20, key / 256], 1) for key in (2, 3)),
    ]
    assert run_mining(spark, vectors, [0]) == [
        (0, 1, 1, 3, 2**58, 2**57 + 3),
        (0, 1, 2, 2, 2**58, 2**57 + 2),
    ]


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid = [
        (0, [1.0, 1.0], 0),
        (1, [1.0, 1.0, 5.0], 0),
        (2, [1.0], 1),
        (3, [], 1),
        (4, [0.0], 0),
        (5, [-1.0], 0),
    ]
    invalid = [
        (key, vector, 1)
        for key, vector in enumerate(
            [None, [1.0, None], [1.0, math.nan], [math.inf]], 10
        )
    ]
    vectors = [*valid, *valid, *invalid, (20, [1.0], None), (None, [1.0], 1)]
    expected = brute_force.hard_negatives(valid, [0, 3, 4])
    assert (
        expected
        and run_mining(spark, vectors, [0, 0, 3, 4, 10, 20, 99, None]) == expected
    )


@pytest.mark.parametrize("vectors", [[], [(0, [], 0), (1, [], 0)]])
def test_returns_no_rows_with_fewer_than_two_labels(spark, vectors):
    assert run_mining(spark, vectors, [0]) == []


def test_raises_on_score_overflow(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        run_mining(spark, [(0, [1e30], 0), (1, [1e30], 0)], [0])

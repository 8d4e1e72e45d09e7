"""An R-tree over integer points for maximum inner product search within score ranges.

The tree is bulk-loaded with Sort-Tile-Recursive; see Leutenegger, Lopez and Edgington, "STR: A Simple and Efficient
Algorithm for R-Tree Packing" (ICDE 1997). Each coordinate of a bounding box gives an interval for its term of the inner
product, and their sum bounds the score of every point inside. The search is exact. Pruning depends on the data: it
skips nearly all nodes for low-dimensional or tightly clustered points, and none on a high-dimensional sphere.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count, repeat
from typing import NamedTuple

import numpy as np

FANOUT = 16
EMPTY_SCORE = np.iinfo(np.int64).min


class Leaf(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray


class Branch(NamedTuple):
    """An internal node. ``lows`` and ``highs`` have one row per child: the corners of its minimum bounding box."""

    lows: np.ndarray
    highs: np.ndarray
    children: Sequence[Leaf | Branch]


class _NodeVisit(NamedTuple):
    """A pending visit to a tree node.

    ``askers`` holds the indices of the queries that have not pruned the node. ``least`` and ``most`` hold each query's
    lower and upper bound on the score of any point in the node.
    """

    node: Leaf | Branch
    askers: np.ndarray
    least: np.ndarray
    most: np.ndarray


def partition_into_tiles(points: np.ndarray, capacity: int) -> Iterator[np.ndarray]:
    """Yield the row indices of each tile, sorting points by one axis and recursively splitting each slab by the next.

    There are rarely enough tiles to use every axis, so the axes with the highest variance are split first.
    """

    def split(rows: np.ndarray, axes: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= capacity:
            yield rows
            return
        num_tiles = math.ceil(len(rows) / capacity)
        slab_size = capacity * math.ceil(
            num_tiles / math.ceil(num_tiles ** (1 / len(axes)))
        )
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        for start in range(0, len(rows), slab_size):
            yield from split(rows[start : start + slab_size], axes[1:])

    return split(np.arange(len(points)), np.argsort(-points.std(axis=0), kind="stable"))


def bulk_load_tree(level: Branch) -> Branch:
    """Build a tree bottom-up over the children of ``level`` and return its root.

    Each level is formed by tiling the bounding box centres of the level below.
    """
    while len(level.children) > FANOUT:
        parents = [
            Branch(
                level.lows[rows],
                level.highs[rows],
                [level.children[row] for row in rows],
            )
            for rows in partition_into_tiles(level.lows / 2 + level.highs / 2, FANOUT)
        ]
        lows = [parent.lows.min(axis=0) for parent in parents]
        highs = [parent.highs.max(axis=0) for parent in parents]
        level = Branch(np.array(lows), np.array(highs), parents)
    return level


class ScoreRangeSearch:
    """Batched search for the top ``k`` points in each score range of each query. Ties are broken by the smaller id.

    ``lows`` and ``highs`` are inclusive bounds with one row per query and one column per range. ``floors`` start at the
    lower bounds and rise to the ``k``-th best scores. Unfilled slots in ``scores`` hold ``EMPTY_SCORE``.

    The queries share one priority queue, so node bounds and leaf scores are computed by matrix multiplication for all
    active queries at once. Products use the dtype of ``queries``, which must represent every score exactly.
    """

    def __init__(
        self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
    ):
        self.queries = queries
        self.floors = lows.copy()
        self.ceilings = highs
        self.k = k
        self.ids = np.zeros((*lows.shape, k), np.int64)
        self.scores = np.full((*lows.shape, k), EMPTY_SCORE)
        self.leaves_opened = np.zeros(len(queries), np.int64)

    def run(self, root: Branch, labels: np.ndarray, same_label: bool) -> None:
        """Run a best-first search, visiting the node with the highest upper bound first.

        Each query considers only points with its label if ``same_label`` is true, and only other points otherwise.
        """
        queue, tiebreaker = [], count()

        def enqueue(visit: _NodeVisit) -> None:
            heapq.heappush(queue, (-int(visit.most.max()), next(tiebreaker), visit))

        for visit in self._children(root, np.arange(len(self.queries))):
            enqueue(visit)
        while queue:
            visit = self._narrowed(heapq.heappop(queue)[-1])
            if not len(visit.askers):
                continue
            if queue and visit.most.max() < -queue[0][0]:
                # The priority is stale: the query that set it has since pruned this node.
                enqueue(visit)
            elif isinstance(visit.node, Branch):
                for child in self._children(visit.node, visit.askers):
                    enqueue(child)
            else:
                self._open(
                    visit.node,
                    visit.askers,
                    (labels[visit.askers, None] == visit.node.labels) == same_label,
                )

    def _children(self, branch: Branch, query_idx: np.ndarray) -> Iterator[_NodeVisit]:
        positive = np.maximum(self.queries[query_idx], 0).T
        negative = np.minimum(self.queries[query_idx], 0).T
        lower = branch.lows @ positive + branch.highs @ negative
        upper = branch.highs @ positive + branch.lows @ negative
        return map(
            _NodeVisit,
            branch.children,
            repeat(query_idx),
            lower.astype(np.int64),
            upper.astype(np.int64),
        )

    def _narrowed(self, visit: _NodeVisit) -> _NodeVisit:
        node, query_idx, lower, upper = visit
        is_active = self._meets(query_idx, lower, upper).any(axis=1)
        return _NodeVisit(
            node, query_idx[is_active], lower[is_active], upper[is_active]
        )

    def _meets(
        self, query_idx: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the score ranges that each ``[lower, upper]`` interval can still contribute to.

        An interval that ties with a floor is included because it may contain a point with a smaller id.
        """
        return (upper[:, None] >= self.floors[query_idx]) & (
            lower[:, None] <= self.ceilings[query_idx]
        )

    def _open(self, leaf: Leaf, query_idx: np.ndarray, eligible: np.ndarray) -> None:
        self.leaves_opened[query_idx] += 1
        dot_products = (self.queries[query_idx] @ leaf.points.T).astype(np.int64)
        rows, cols = np.nonzero(
            eligible
            & (dot_products >= self.floors[query_idx].min(axis=1, keepdims=True))
        )
        scores = dot_products[rows, cols]
        hits, range_idx = np.nonzero(self._meets(query_idx[rows], scores, scores))
        if len(hits):
            self._merge(
                query_idx[rows[hits]] * self.floors.shape[1] + range_idx,
                leaf.ids[cols[hits]],
                scores[hits],
            )

    def _merge(self, flat_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top ``k`` results. ``flat_idx`` holds their flattened (query, range) indices."""
        unique_idx = np.unique(flat_idx)
        coords = np.unravel_index(unique_idx, self.floors.shape)
        flat_idx = np.append(unique_idx.repeat(self.k), flat_idx)
        ids = np.append(self.ids[coords], ids)
        scores = np.append(self.scores[coords], scores)
        order = np.lexsort((ids, ~scores, flat_idx))
        top_k = order[
            flat_idx[order].searchsorted(unique_idx)[:, None] + np.arange(self.k)
        ]
        self.ids[coords], self.scores[coords] = ids[top_k], scores[top_k]
        self.floors[coords] = np.maximum(self.floors[coords], scores[top_k[:, -1]])

"""DartMinHash: signatures whose coordinates match with probability equal to the sets' weighted Jaccard similarity.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has a (weight, rank) plane on which
hashing defines an infinite Poisson process of points ("darts"), one per unit area on average. A dart hits a set if it
lies below its element's weight. Each dart maps to one signature coordinate, which keeps the dart with the lowest rank.
Only the first ``k ln k`` or so darts can be a minimum, so a signature of ``k`` coordinates costs about one hash per
element instead of ``k``.

The weight axis is split into regions that double in width. Region ``v`` covers weights from ``2**v - 1`` to
``2**(v + 1) - 1`` and is divided into unit areas of height ``2**-v``. This suits counts, which are never below 1.
"""

from __future__ import annotations

import math

import numpy as np

from tillwise.llm.arrays import random_at, mix64, parent_indices, concat_ranges

_POISSON_BITS = 16
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(num_darts) for num_darts in range(9)])
    * 2**_POISSON_BITS
)


def dart_minhash_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` ranks per set of 64-bit ``elements``. Sets must be non-empty and weights at least 1."""
    element_set_ids = parent_indices(np.diff(offsets))
    total_weights = np.bincount(element_set_ids, weights)
    region_counts = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = parent_indices(region_counts)
    levels = concat_ranges(0, region_counts)
    set_ids, seeds, widths = (
        element_set_ids[element_idx],
        random_at(elements[element_idx], levels),
        1 << levels,
    )
    coverage = (weights[element_idx] + 1 - widths) / widths

    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    target_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(set_ids):
        region_idx, ranks, coordinates = _generate_darts(
            seeds, widths, coverage, (target_darts / total_weights)[set_ids], num_hashes
        )
        np.minimum.at(
            min_ranks.reshape(-1), set_ids[region_idx] * num_hashes + coordinates, ranks
        )
        is_incomplete = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids, seeds, widths, coverage = (
            values[is_incomplete] for values in (set_ids, seeds, widths, coverage)
        )
        target_darts *= 1.5
    return min_ranks


def lsh_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one hash per LSH band of ``rows_per_band`` coordinates."""
    bands = signatures.view(np.uint64).reshape(len(signatures), -1, rows_per_band)
    keys = np.zeros(bands.shape[:2], np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def _generate_darts(
    seeds: np.ndarray,
    widths: np.ndarray,
    coverage: np.ndarray,
    max_ranks: np.ndarray,
    num_hashes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the region, rank and coordinate of each dart below ``max_ranks`` in the covered part of its region."""
    max_heights = max_ranks * widths
    area_counts = np.ceil(max_heights).astype(np.int64)
    area_regions = parent_indices(area_counts)
    area_offsets = concat_ranges(0, area_counts)
    area_seeds = random_at(seeds[area_regions], area_offsets)

    poisson_table = np.searchsorted(
        _POISSON_THRESHOLDS, np.arange(2**_POISSON_BITS) + 0.5
    )
    dart_counts = poisson_table[(area_seeds >> (64 - _POISSON_BITS)).view(np.int64)]
    area_idx = parent_indices(dart_counts)
    random_bits = random_at(area_seeds[area_idx], concat_ranges(0, dart_counts))
    region_idx = area_regions[area_idx]
    heights = area_offsets[area_idx] + (random_bits >> 11).view(np.int64) / 2.0**53

    below_max_rank = np.flatnonzero(heights < max_heights[region_idx])
    random_bits = mix64(random_bits[below_max_rank])
    region_idx = region_idx[below_max_rank]
    heights = heights[below_max_rank]
    hits = np.flatnonzero((random_bits >> 32) < coverage[region_idx] * 2.0**32)
    coordinates = ((random_bits[hits] & 0xFFFFFFFF) * num_hashes >> 32).view(np.int64)
    return region_idx[hits], heights[hits] / widths[region_idx[hits]], coordinates

"""The task-local Jaccard join: pivot selection, Voronoi partitioning and exact comparison.

Each set is assigned to the region of its nearest pivot. If a match is in a later region, the triangle inequality
puts that pivot at most twice the join radius further away, so the set is replicated to every later region in this
window. The `visits` bitmask marks replicas, with one bit per recursion level. A pair is counted only where its
two masks share no set bit, which holds in exactly one leaf region.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from riskloom.llm.core.arrays import list_sums, lengths_to_offsets, parent_indices

PIVOT_SAMPLE_SIZE = 16
# A split is worthwhile if at most this fraction of the pairwise comparisons remains.
MAX_SPLIT_COST_RATIO = 0.9
VISIT_BITS = 62
# Distances are doubles, so distance bounds allow this margin for rounding error.
ROUNDING_TOLERANCE = 1e-9

_MIN_SPLIT_SIZE = 8
_COLUMN_BLOCK_SIZE = 2048

ShingleSets = Sequence[np.ndarray]


def choose_pivots(sample: ShingleSets, radius: float) -> list[np.ndarray]:
    """Choose one pivot per cluster in the sample, approximating its centre by the shingles in most of its sets.

    Two pivots in the same cluster would fall within each other's replication windows and only double the work.
    """
    pivots = []
    while sample:
        is_near = jaccard_distances(sample, sample[:1])[:, 0] <= _pivot_distance_cutoff(
            radius
        )
        shingles, counts = np.unique(
            np.concatenate([sample[i] for i in np.flatnonzero(is_near)]),
            return_counts=True,
        )
        majority = shingles[2 * counts > is_near.sum()]
        pivots.append(majority if len(majority) else sample[0])
        sample = [sample[i] for i in np.flatnonzero(~is_near)]
    return pivots


def jaccard_distances(sets: ShingleSets, pivots: ShingleSets) -> np.ndarray:
    """Compute the Jaccard distance from each set to each pivot. All must be sorted and non-empty."""
    shingles = np.concatenate(sets)
    offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    match_masks = (
        pivot.take(pivot.searchsorted(shingles), mode="clip") == shingles
        for pivot in pivots
    )
    overlaps = np.column_stack([list_sums(mask, offsets) for mask in match_masks])
    return 1 - overlaps / (
        np.diff(offsets)[:, None] + [len(pivot) for pivot in pivots] - overlaps
    )


def assign_regions(
    sets: ShingleSets, pivots: ShingleSets, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign sets to regions, returning each assignment's set index, region, replica flag and pivot distance.

    The last region has a virtual pivot at a constant distance from every set. It collects outliers that are far
    from all real pivots and would otherwise fall within every replication window.
    """
    distances = np.column_stack(
        [
            jaccard_distances(sets, pivots),
            np.full(len(sets), _pivot_distance_cutoff(radius)),
        ]
    )
    primary_regions = distances.argmin(axis=1)
    in_window = (
        distances
        <= distances.min(axis=1, keepdims=True) + 2 * radius + ROUNDING_TOLERANCE
    )
    rows, regions = np.nonzero(
        in_window & (np.arange(distances.shape[1]) >= primary_regions[:, None])
    )
    return rows, regions, regions != primary_regions[rows], distances[rows, regions]


def join_region(
    sets: ShingleSets, replica_masks: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition recursively, yielding each leaf's member indices and the adjacency matrix of links counted there."""
    level = int(replica_masks.max()).bit_length()
    radius = 1 - float(threshold)
    if len(sets) >= _MIN_SPLIT_SIZE and level < VISIT_BITS:
        sample = sets[:: -(-len(sets) // PIVOT_SAMPLE_SIZE)]
        rows, regions, is_replica, _ = assign_regions(
            sets, choose_pivots(sample, radius), radius
        )
        if (np.bincount(regions) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(sets) ** 2:
            for region in np.unique(regions[~is_replica]):
                region_rows = rows[regions == region]
                region_masks = (
                    replica_masks[region_rows]
                    | is_replica[regions == region].astype(np.int64) << level
                )
                for members, adjacency in join_region(
                    [sets[row] for row in region_rows], region_masks, threshold
                ):
                    yield region_rows[members], adjacency
            return
    adjacency = _adjacency_matrix(sets, threshold) & (
        replica_masks[:, None] & replica_masks == 0
    )
    np.fill_diagonal(adjacency, False)
    yield np.arange(len(sets)), adjacency


def _pivot_distance_cutoff(radius: float) -> float:
    """Return the distance beyond which a set is an outlier for a pivot: two thirds of the way from `radius` to 1."""
    return (2 + radius) / 3


def _adjacency_matrix(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Compare all pairs exactly, using a matrix product over the shingles found in several but not all sets."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    overlaps = np.full((len(sets), len(sets)), np.count_nonzero(counts == len(sets)))
    is_informative = (counts > 1) & (counts < len(sets))
    entry_mask = is_informative[codes]
    rows = parent_indices(lengths_to_offsets(sizes))[entry_mask]
    columns = (np.cumsum(is_informative) - 1)[codes[entry_mask]]
    width = is_informative.sum()
    for start in range(0, width, _COLUMN_BLOCK_SIZE):
        in_block = (columns >= start) & (columns < start + _COLUMN_BLOCK_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BLOCK_SIZE, width - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )

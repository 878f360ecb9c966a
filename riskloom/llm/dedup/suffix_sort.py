"""Suffix array construction by Lyndon prefix grouping (Baier, 2016), without recursion or renaming.

The algorithm processes the groups of a text sequentially. To vectorize it, many short texts are sorted at once,
with each step processing the next group of every text.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.core.arrays import parent_indices, concat_ranges, run_offsets


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts in `data`, as positions in `data`."""
    # Prefix each text with a sentinel that sorts before every byte and also terminates the previous text.
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int64) + 1, offsets[:-1], 0)
    ranks = _rank_suffixes(_build_lyndon_groups(symbols, sentinels), len(symbols))
    suffixes = np.empty(len(data), np.int64)
    suffixes[np.delete(ranks, sentinels) - parent_indices(offsets) - 1] = np.arange(
        len(data)
    )
    return suffixes


class _RefinementStep(NamedTuple):
    """One finalized group per text: its rank range, its suffixes, and their runs of adjacent equal prefixes."""

    starts: np.ndarray
    sizes: np.ndarray
    suffixes: np.ndarray
    run_lengths: np.ndarray
    run_ends: np.ndarray


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is identified by the lowest rank its members will receive.

    Member lists are append-only. A suffix that moves to another group leaves a stale entry, which is skipped on read.
    """

    def __init__(self, keys: np.ndarray):
        num_suffixes = len(keys)
        self.of, self._limit, self._list_start, self._list_size, self.ending_at = (
            np.empty((5, num_suffixes + 1), np.int64)
        )
        self._lists = np.empty(2 * num_suffixes, np.int64)
        self._used = 0
        order = np.argsort(keys, kind="stable")
        bounds = run_offsets(keys[order])
        self._open(order, bounds, bounds[:-1])

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the current members of the given groups, in text order within each group."""
        sizes = self._list_size[group_ids]
        entries = self._lists[concat_ranges(self._list_start[group_ids], sizes)]
        return entries[self.of[entries] == group_ids.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, weights: np.ndarray) -> None:
        """Move suffixes into new groups ranked directly above their old ones, in ascending order of weight."""
        keys = self.of[suffixes] << 32 | weights
        order = keys.argsort(kind="stable")
        keys = keys[order]
        old_bounds = run_offsets(keys >> 32)
        old_group_ids = keys[old_bounds[:-1]] >> 32
        counts = old_bounds[1:] - old_bounds[:-1]
        limits = self._limit[old_group_ids] - counts
        self._limit[old_group_ids] = limits
        non_empty = limits > old_group_ids
        self.ending_at[limits[non_empty]] = old_group_ids[non_empty]
        bounds = run_offsets(keys)
        self._open(suffixes[order], bounds, concat_ranges(limits, counts)[bounds[:-1]])

    def _open(
        self, suffixes: np.ndarray, bounds: np.ndarray, group_ids: np.ndarray
    ) -> None:
        sizes = bounds[1:] - bounds[:-1]
        limits = group_ids + sizes
        self.of[suffixes] = group_ids.repeat(sizes)
        self._limit[group_ids], self.ending_at[limits] = limits, group_ids
        self._list_start[group_ids], self._list_size[group_ids] = (
            self._used + bounds[:-1],
            sizes,
        )
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def _build_lyndon_groups(
    symbols: np.ndarray, sentinels: np.ndarray
) -> list[_RefinementStep]:
    """Group suffixes by first symbol, then refine the groups in descending order into groups of equal Lyndon prefix.

    A group's prefix is complete by the time it is processed. It is appended to the prefix of each member's
    previous smaller suffix, which is then promoted above the rest of its own group.
    """
    groups = _SuffixGroups(parent_indices(sentinels) << 9 | symbols)
    prefix_end = np.arange(1, len(symbols) + 1)
    # Start of the longest prefix so far ending at each position: the previous smaller suffix, or one in the same group.
    prefix_start = np.arange(-1, len(symbols))
    lower_bounds = sentinels[:-1] + 1
    upper_bounds = sentinels[1:]
    steps = []
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = upper_bounds[is_active]
        group_ids = groups.ending_at[upper_bounds]
        suffixes = groups.members(group_ids)
        predecessors = prefix_start[suffixes]
        is_boundary = np.ones(len(suffixes) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != suffixes[:-1]
        bounds = is_boundary.nonzero()[0]
        prev_smaller = predecessors[bounds[:-1]]
        run_lengths = bounds[1:] - bounds[:-1]
        run_ends = prefix_end[suffixes[bounds[1:] - 1]]
        prefix_end[prev_smaller], prefix_start[run_ends] = run_ends, prev_smaller
        groups.promote(prev_smaller, run_lengths)
        steps.append(
            _RefinementStep(
                group_ids, upper_bounds - group_ids, suffixes, run_lengths, run_ends
            )
        )
        upper_bounds = group_ids
    return steps


def _rank_suffixes(steps: list[_RefinementStep], num_suffixes: int) -> np.ndarray:
    """Compute the rank of each suffix.

    A suffix consists of repetitions of its group's prefix followed by a suffix from a lower group. Groups are
    therefore processed in ascending order and sorted by repeat count, then by the known rank of the remainder.
    """
    ranks = np.zeros(num_suffixes + 1, np.int64)
    for starts, sizes, suffixes, run_lengths, run_ends in reversed(steps):
        repeat_counts = -concat_ranges(1 - run_lengths, run_lengths)
        keys = (starts.repeat(sizes) + repeat_counts) << 32 | ranks[run_ends].repeat(
            run_lengths
        )
        ranks[suffixes[keys.argsort(kind="stable")]] = concat_ranges(starts, sizes)
    return ranks

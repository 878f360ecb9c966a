"""BPE merging of pre-tokenized pieces, either one at a time or vectorized over many short pieces."""

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd

from riskloom.llm.core.arrays import lengths_to_offsets, parent_indices, run_offsets

_NO_MERGE = 2**31 - 1


class MergeTable(NamedTuple):
    """BPE lookup tables: token `ranks`, an index of mergeable rank `pairs`, and each pair's `merged` rank."""

    ranks: dict[bytes, int]
    pairs: pd.Index
    merged: np.ndarray


def build_merge_table(ranks: dict[bytes, int]) -> MergeTable:
    rank_by_pair = {
        ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    }
    # Index lookups return -1 for missing pairs, which selects the trailing _NO_MERGE sentinel.
    return MergeTable(
        ranks,
        pd.Index(list(rank_by_pair), np.int64),
        np.array([*rank_by_pair.values(), _NO_MERGE]),
    )


def merge_pieces(
    data: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-piece offsets. Each iteration applies one merge per unfinished piece."""
    ids = np.array([table.ranks[bytes([byte])] for byte in range(256)])[data]
    positions = np.arange(len(data))
    piece_indices = parent_indices(offsets)
    keep_mask = np.ones(len(data), bool)
    while len(positions):
        active_ids = ids[positions]
        bounds = run_offsets(piece_indices[positions])
        ranks = table.merged[
            table.pairs.get_indexer(active_ids << 32 | np.roll(active_ids, -1))
        ]
        ranks[bounds[1:] - 1] = _NO_MERGE
        min_ranks, min_indices = np.divmod(
            np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1]),
            1 << 32,
        )
        can_merge = min_ranks != _NO_MERGE
        (
            ids[positions[min_indices[can_merge]]],
            keep_mask[positions[min_indices[can_merge] + 1]],
        ) = (min_ranks[can_merge], False)
        positions = positions[can_merge.repeat(np.diff(bounds)) & keep_mask[positions]]
    return ids[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]


def merge_piece(
    piece: bytes, get_rank: Callable[[bytes], int | None]
) -> tuple[int, ...]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, until no pair forms a token."""
    size = len(piece)
    token_end = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = token_end[start]
        if token_end[middle] != end:
            continue
        # Point the merged right-hand token at the end of the piece to invalidate heap entries that start there.
        token_end[start], token_end[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(piece[start : token_end[end]])) is not None:
            heappush(heap, (rank, start, token_end[end]))
    ids, start = [], 0
    while start < size:
        ids.append(get_rank(piece[start : token_end[start]]))
        start = token_end[start]
    return tuple(ids)

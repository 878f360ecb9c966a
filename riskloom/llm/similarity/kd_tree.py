"""A per-shard KD-tree with batched best-first search."""

from heapq import heappop, heappush

import numpy as np

NO_FLOOR, HIGHEST_SCORE = -(2**63), 2**63 - 1

# Doubles represent every integer up to twice this limit, so sums that stay below it are exact in any order.
_DOUBLE_EXACT_LIMIT = 2**52


class KdTree:
    """A KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = 256):
        self._ids, id_indices = np.unique(ids, return_inverse=True)
        order = np.arange(len(ids))
        self._spans = [(0, len(ids))]
        self._children = []
        corners, self._least_places = [], []
        while len(self._children) < len(self._spans):
            start, end = self._spans[len(self._children)]
            node_rows = order[start:end]
            node_points = points[node_rows]
            high = node_points.max(axis=0)
            low = node_points.min(axis=0)
            corners.append(np.concatenate([high, low]))
            self._least_places.append(id_indices[node_rows].min())
            if len(node_rows) <= leaf_size:
                self._children.append(())
                continue
            half = len(node_rows) // 2
            order[start:end] = node_rows[
                node_points[:, (high.astype(float) - low).argmax()].argpartition(half)
            ]
            self._children.append((len(self._spans), len(self._spans) + 1))
            self._spans += [(start, start + half), (start + half, end)]
        self._places = id_indices[order]
        self._points = points[order]
        self._corners = np.array(corners)

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, id and score of up to `k` top hits per query at or above `min_scores`, best first.

        Each query visits nodes in order of their bounding box's upper score bound and prunes those that cannot
        beat its k-th hit. The priority queue groups bounds into tiers by the bit length of their gap to the
        root's bound, so queries reach a node in batches and a leaf takes one matrix product per batch.
        """
        bounds = _products(
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]), self._corners
        ).T.copy()
        tiers = np.frexp(bounds[0].astype(float) - bounds)[1]
        top_hits = _TopKHits(min_scores, k, vacant=len(self._ids))
        all_rows = np.arange(len(queries))
        heap, queued = [(0, 0)], set()
        while heap:
            tier, node = heappop(heap)
            rows = all_rows[
                (tiers[node] == tier)
                & top_hits.displaced_by(
                    all_rows, bounds[node], self._least_places[node]
                )
            ]
            for child in self._children[node]:
                for entry in {
                    (child_tier, child)
                    for child_tier in np.unique(tiers[child, rows]).tolist()
                } - queued:
                    heappush(heap, entry)
                    queued.add(entry)
            if len(rows) and not self._children[node]:
                leaf = slice(*self._spans[node])
                scores = _products(queries[rows], self._points[leaf])
                id_indices = self._places[leaf]
                query_idx, point_idx = np.divmod(
                    np.flatnonzero(scores >= top_hits.scores[rows, -1:]),
                    len(id_indices),
                )
                not_self = (
                    self._ids[id_indices[point_idx]] != query_ids[rows[query_idx]]
                )
                top_hits.offer(
                    rows[query_idx[not_self]],
                    scores[query_idx, point_idx][not_self],
                    id_indices[point_idx[not_self]],
                )
        rows, ranks = np.nonzero(top_hits.places < len(self._ids))
        return (
            rows,
            self._ids[top_hits.places[rows, ranks]],
            top_hits.scores[rows, ranks],
        )


class _TopKHits:
    """Each query's running top k, as scores and indices into the sorted ids. Empty slots hold the minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int, vacant: int):
        self.scores = min_scores.repeat(k).reshape(-1, k)
        self.places = np.full((len(min_scores), k), vacant)

    def displaced_by(
        self, rows: np.ndarray, scores: np.ndarray, id_indices: np.ndarray | int
    ) -> np.ndarray:
        kth_scores = self.scores[rows, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            id_indices < self.places[rows, -1]
        )

    def offer(
        self, rows: np.ndarray, scores: np.ndarray, id_indices: np.ndarray
    ) -> None:
        is_better = self.displaced_by(rows, scores, id_indices)
        k = self.scores.shape[1]
        changed_rows = np.unique(rows[is_better])
        rows = np.concatenate([changed_rows.repeat(k), rows[is_better]])
        scores = np.concatenate([self.scores[changed_rows].ravel(), scores[is_better]])
        id_indices = np.concatenate(
            [self.places[changed_rows].ravel(), id_indices[is_better]]
        )
        order = np.lexsort((id_indices, ~scores, rows))
        top_indices = order[
            rows[order].searchsorted(changed_rows)[:, None] + np.arange(k)
        ]
        self.scores[changed_rows], self.places[changed_rows] = (
            scores[top_indices],
            id_indices[top_indices],
        )


def _products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products clamped to int64, using Python integers where doubles lose precision."""
    left = queries.astype(float)
    right = points.astype(float)
    needs_bigint = np.abs(left).sum(axis=1) * np.abs(right).max() >= _DOUBLE_EXACT_LIMIT
    left[needs_bigint] = 0
    scores = (left @ right.T).astype(np.int64)
    if needs_bigint.any():
        scores[needs_bigint] = (
            queries[needs_bigint].astype(object) @ points.T.astype(object)
        ).clip(NO_FLOOR, HIGHEST_SCORE)
    return scores

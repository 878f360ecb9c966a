"""Window frames bounded by both arrival time and event time.

Spark's frames follow one sort order. Here Spark groups the rows and sorts them by arrival, and
these array routines add the bound on event time inside each task, in O(n log^2 n) for any mix of
late and on-time rows.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

_MAX_TIMESTAMP = np.iinfo(np.int64).max // 2


class RangeQueries(NamedTuple):
    """A batch of queries, each selecting one group's rows at positions [start, stop) with a value in [low, high]."""

    group: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray


class RangeIndex:
    """A merge sort tree for range queries over rows that are sorted by group.

    A position range is decomposed into aligned blocks of 1, 2, 4, ... rows. Within a block sorted by
    value, the matching rows are contiguous and are found by binary search.
    """

    def __init__(self, group_ids: np.ndarray, values: np.ndarray):
        self._values, self._ranks = np.unique(values, return_inverse=True)
        keys = group_ids * len(self._values) + self._ranks
        self._highest_so_far = np.maximum.accumulate(keys)
        self._lowest_ahead = np.minimum.accumulate(keys[::-1])[::-1]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []

    def totals(
        self, weights: Sequence[np.ndarray], queries: RangeQueries
    ) -> list[np.ndarray]:
        results = [np.zeros(len(queries.group), column.dtype) for column in weights]
        nonzero_columns = [
            (result, column)
            for result, column in zip(results, weights, strict=True)
            if column.any()
        ]
        for order, query_ids, first, last in self._runs(queries):
            for result, column in nonzero_columns:
                np.add.at(result, query_ids, _sum_ranges(column[order], first, last))
        return results

    def counts(self, queries: RangeQueries) -> np.ndarray:
        result = np.zeros(len(queries.group), np.int64)
        for _, query_ids, first, last in self._runs(queries):
            np.add.at(result, query_ids, last - first)
        return result

    def largest(self, weights: np.ndarray, queries: RangeQueries) -> np.ndarray:
        result = np.full(len(queries.group), -np.inf)
        for order, query_ids, first, last in self._runs(queries):
            np.maximum.at(
                result,
                query_ids,
                _reduce_ranges(
                    np.maximum, weights[order], first, last, result[query_ids]
                ),
            )
        return result

    def highest_value(self, queries: RangeQueries) -> np.ndarray:
        result = np.full(len(queries.group), -_MAX_TIMESTAMP)
        for order, query_ids, _, last in self._runs(queries):
            np.maximum.at(result, query_ids, self._values[self._ranks[order[last - 1]]])
        return result

    def lowest_value(self, queries: RangeQueries) -> np.ndarray:
        result = np.full(len(queries.group), _MAX_TIMESTAMP)
        for order, query_ids, first, _ in self._runs(queries):
            np.minimum.at(result, query_ids, self._values[self._ranks[order[first]]])
        return result

    def narrowed(self, queries: RangeQueries) -> RangeQueries:
        """Convert value bounds to ranks [low, high) and trim the ends of each position range that cannot match.

        Values mostly increase with position, so most ranges shrink substantially.
        """
        low = np.searchsorted(self._values, queries.low, "left")
        high = np.searchsorted(self._values, queries.high, "right")
        group_offset = queries.group * len(self._values)
        start = np.maximum(
            queries.start, np.searchsorted(self._highest_so_far, group_offset + low)
        )
        stop = np.minimum(
            queries.stop, np.searchsorted(self._lowest_ahead, group_offset + high)
        )
        return RangeQueries(queries.group, start, stop, low, high)

    def _runs(self, queries: RangeQueries) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (order, query_ids, first, last), where the rows order[first:last] match the queries `query_ids`."""
        _, start, stop, low, high = self.narrowed(queries)
        for level, query_ids, block in _iter_dyadic_blocks(start, stop):
            order, keys = self._level(level)
            first, last = (
                np.searchsorted(keys, block * len(self._values) + rank[query_ids])
                for rank in (low, high)
            )
            has_match = first < last
            yield order, query_ids[has_match], first[has_match], last[has_match]

    def _level(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self._levels) <= level:
            keys = (np.arange(len(self._ranks)) >> len(self._levels)) * len(
                self._values
            ) + self._ranks
            order = np.argsort(keys, kind="stable")
            self._levels.append((order, keys[order]))
        return self._levels[level]


def _iter_dyadic_blocks(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (level, range_ids, blocks), where each range contains the corresponding block of 2**level positions."""
    range_ids, level = np.arange(len(start)), 0
    while len(remaining := np.flatnonzero(start < stop)):
        range_ids = range_ids[remaining]
        start = start[remaining]
        stop = stop[remaining]
        left = np.flatnonzero(start & 1 == 1)
        right = np.flatnonzero(stop & 1 == 1)
        yield level, np.concatenate(
            (range_ids[left], range_ids[right])
        ), np.concatenate((start[left], stop[right] - 1))
        start = (start + 1) >> 1
        stop = stop >> 1
        level = level + 1


def _reduce_ranges(
    ufunc: np.ufunc,
    values: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    result: np.ndarray,
):
    """Reduce each values[first:last] with `ufunc` into the corresponding element of `result`."""
    for _, range_ids, blocks in _iter_dyadic_blocks(first, last):
        ufunc.at(result, range_ids, values[blocks])
        values = ufunc(values[:-1:2], values[1::2])
    return result


def _sum_ranges(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    if values.dtype.kind == "f":
        # Subtracting floating-point prefix sums would lose the precision of small values after a huge one.
        return _reduce_ranges(np.add, values, first, last, np.zeros(len(first)))
    prefix_sums = np.concatenate(([0], np.cumsum(values)))
    return prefix_sums[last] - prefix_sums[first]


def _retention_bounds(
    group_ids: np.ndarray, arrival: np.ndarray, retention: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the positions [start, stop) of its group's arrivals within `retention` of its own."""
    # Map all groups onto one axis, preserving gaps up to `retention` and spacing groups further apart than that.
    gaps = np.where(
        np.diff(group_ids) == 0,
        np.minimum(np.diff(arrival), retention + 1),
        retention + 1,
    )
    axis = np.concatenate(([0], np.cumsum(gaps)))
    return np.searchsorted(axis, axis - retention, "left"), np.searchsorted(
        axis, axis + retention, "right"
    )


class ArrivalIndex:
    """An index for window aggregates over rows sorted by group and arrival time.

    A row's frame covers itself and its group's earlier arrivals within `retention`.
    Results are computed for the rows at the positions `query_rows`.
    """

    def __init__(
        self,
        group_ids: np.ndarray,
        arrival: np.ndarray,
        time: np.ndarray,
        retention: int,
        query_rows: np.ndarray,
    ):
        self._group = group_ids
        self._arrival = arrival
        self._time = time
        self._memory = retention
        self.asked = query_rows
        self._oldest = _retention_bounds(group_ids, arrival, retention)[0][query_rows]
        self._index = RangeIndex(group_ids, time)

    def totals(
        self,
        weights: Sequence[np.ndarray],
        window_start: np.ndarray,
        window_end: np.ndarray,
    ) -> list[np.ndarray]:
        return self._index.totals(weights, self._seen(window_start, window_end))

    def largest(
        self, values: np.ndarray, window_start: np.ndarray, window_end: np.ndarray
    ) -> np.ndarray:
        return self._index.largest(values, self._seen(window_start, window_end))

    def distinct(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Count the distinct codes visible to each row in its event-time window.

        On arrival, a row adds its code to the windows that contain no retained row with that code.
        On eviction, it removes the code from the windows that contain no later row with that code.
        """
        window_end, (added, removed) = self._time[self.asked], self._reached_alone(
            codes, width
        )
        start = self._index.narrowed(
            self._seen(window_end - width, window_end)._replace(start=0)
        ).start
        arrived = self._seen(np.full_like(start, -_MAX_TIMESTAMP), window_end)._replace(
            start=start
        )
        return self._count_covering(added, arrived) - self._count_covering(
            removed, arrived._replace(stop=self._oldest)
        )

    def _seen(self, window_start: np.ndarray, window_end: np.ndarray) -> RangeQueries:
        return RangeQueries(
            self._group[self.asked],
            self._oldest,
            self.asked + 1,
            window_start,
            window_end,
        )

    def _reached_alone(self, codes: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield the end times [begin, end) of windows containing a row but no earlier (then no later) row with its code."""
        group_code_keys = self._group * (int(codes.max()) + 1) + codes
        order = np.argsort(group_code_keys, kind="stable")
        subgroup_ids = np.concatenate(
            ([0], np.cumsum(np.diff(group_code_keys[order]) != 0))
        )
        time = self._time[order]
        positions = np.arange(len(order))
        index = RangeIndex(subgroup_ids, time)
        retention_start, retention_stop = _retention_bounds(
            subgroup_ids, self._arrival[order], self._memory
        )
        for bounds in ((retention_start, positions), (positions + 1, retention_stop)):
            prev_time = index.highest_value(
                RangeQueries(subgroup_ids, *bounds, time - width, time)
            )
            next_time = index.lowest_value(
                RangeQueries(subgroup_ids, *bounds, time, time + width)
            )
            begin = np.maximum(time, prev_time + width + 1)
            intervals = np.empty((2, len(order)), np.int64)
            intervals[:, order] = begin, np.maximum(
                begin, np.minimum(time + width + 1, next_time)
            )
            yield intervals

    def _count_covering(
        self, intervals: np.ndarray, queries: RangeQueries
    ) -> np.ndarray:
        num_started, num_ended = (
            RangeIndex(self._group, endpoints).counts(queries)
            for endpoints in intervals
        )
        return num_started - num_ended


def make_grouped_arrow_mapper(
    keys: Sequence[str], compute: Callable[[pa.Table, np.ndarray], pa.Table]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that never splits a group, given a partition sorted by `keys`.

    `compute` receives many groups at a time, along with each row's group id.
    """

    def assign_group_ids(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        return np.concatenate(([0], np.cumsum(np.any(key_changes, axis=0))))

    def flush(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        return compute(rows, assign_group_ids(rows)).to_batches()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            group_ids = assign_group_ids(batch)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield from flush([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from flush(buffered)

    return map_partition


# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

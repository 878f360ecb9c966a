"""Range partitioning of a time axis into slices with roughly equal workloads."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MIN_ID = np.iinfo(np.int64).min
_MAX_TIMESTAMP = np.iinfo(np.int64).max // 2


class Slices:
    """Consecutive slices of a time axis. Slice i covers the timestamps from `first[i]` to `last[i]`.

    Boundaries are (timestamp, id) pairs, so even rows with the same timestamp can be spread over many slices.
    """

    def __init__(self, boundaries: Iterable[tuple[int, int]] = ()):
        # Every boundary timestamp also starts a slice, so window changes at that timestamp fall between slices.
        boundaries = {*boundaries, (-_MAX_TIMESTAMP, _MIN_ID)}
        self.first, self._ids = np.array(
            sorted(boundaries | {(ts, _MIN_ID) for ts, _ in boundaries})
        ).T
        self.last = np.append(
            self.first[1:] - (self._ids[1:] == _MIN_ID), _MAX_TIMESTAMP
        )

    @classmethod
    def balancing(
        cls,
        sample: DataFrame,
        time_col: str,
        id_col: str,
        window_widths: Sequence[int],
        num_slices: int,
    ) -> "Slices":
        """Build about `num_slices` slices from a small sample, balanced by the rows entering or leaving a window."""
        events = [
            (F.col(time_col), F.col(id_col)),
            *((F.col(time_col) + width + 1, F.lit(_MIN_ID)) for width in window_widths),
        ]
        event = F.explode(
            F.array(
                *[
                    F.struct(ts.alias("at"), tiebreaker.alias("id"))
                    for ts, tiebreaker in events
                ]
            )
        ).alias("mark")
        bucketed = sample.select(event).withColumn(
            "slice", F.ntile(max(num_slices, 1)).over(Window.orderBy("mark"))
        )
        boundaries = (
            bucketed.filter(F.col("slice") > 1)
            .groupBy("slice")
            .agg(F.min("mark").alias("cut"))
        )
        return cls(map(tuple, boundaries.select("cut.*").collect()))

    def placement(
        self, time_col: str, id_col: str, window_widths: Sequence[int]
    ) -> Column:
        """Return a struct describing the slices a row contributes to for each of `window_widths`.

        The row belongs to slice `own`. It stays in the k-th window throughout the slices in
        [`start`, `stops[k]`). `edges` lists its own slice and those during which it leaves a window.
        """
        first = self.first
        last = self.last
        boundary_ids = self._ids
        sorted_ids = np.sort(boundary_ids)

        def sort_key(ts: np.ndarray, ids: np.ndarray) -> np.ndarray:
            time_rank = np.searchsorted(first, ts, "left") + np.searchsorted(
                first, ts, "right"
            )
            return time_rank * (len(first) + 1) + np.searchsorted(
                sorted_ids, ids, "right"
            )

        def to_list_array(matrix: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
            )

        @F.arrow_udf("own long, start long, stops array<long>, edges array<long>")
        def assign_slices(timestamps: pa.Array, ids: pa.Array) -> pa.Array:
            ts = timestamps.to_numpy()
            own_slice = (
                np.searchsorted(
                    sort_key(first, boundary_ids), sort_key(ts, ids.to_numpy()), "right"
                )
                - 1
            )
            expiry_times = ts[:, None] + np.asarray(window_widths) + 1
            stops = np.searchsorted(last, expiry_times)
            edges = np.column_stack(
                (
                    own_slice,
                    np.where(first[stops] < expiry_times, stops, own_slice[:, None]),
                )
            )
            fields = (
                own_slice,
                np.searchsorted(first, ts),
                to_list_array(stops),
                to_list_array(edges),
            )
            return pa.StructArray.from_arrays(
                fields, ["own", "start", "stops", "edges"]
            )

        return assign_slices(time_col, id_col)

"""Point-in-time velocity features, computed from the payments a live system would have had in state.

A payment's features include the payment itself and its card's earlier arrivals from the last 25 hours,
provided their event times fall in its windows. A late payment therefore never changes an earlier result.

A non-hot card is processed as one group. A hot card is split into event-time slices, and the rows
visible to a payment in such a slice fall into two parts:

- the edge: payments that enter or leave a window during the slice. They are replicated to the slice.
- the core: payments that stay in the window throughout. They are pre-aggregated in an earlier pass,
  which splits the card into arrival-time slices in the same way.

Slices are balanced by row count, even if all rows are duplicates of one payment. Beyond its share,
a task receives only the distinct merchants and countries of one hour.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskloom.functions.clock import HOUR
from riskloom.functions.features import VELOCITY_FEATURES
from riskloom.functions.numbers import floor_div
from riskloom.functions.sampling import in_sample
from riskloom.operators.rows import union_by_name
from riskloom.operators.skew import (
    broadcast_if_small,
    repartition_by_keys,
    get_shuffle_partitions,
)
from riskloom.operators.spans import aggregate_per_slice
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.velocity import measures
from riskloom.velocity.measures import DISTINCT_COUNTS, MEASURES, TOTALS
from riskloom.velocity.slices import Slices
from riskloom.velocity.two_clocks import ArrivalIndex, make_grouped_arrow_mapper

STATE_RETENTION = 25 * HOUR
STATE_COLUMNS = (
    "card_id",
    "event_time",
    "amount",
    "merchant_id",
    "country_code",
    "received_at",
)

_SLICE_KEYS = ("card_id", "slice")
_WINDOW_WIDTHS = sorted({width for _, width in TOTALS.values()})
_MEASURES_BY_WIDTH = {
    w: {name: measure for name, (measure, width) in TOTALS.items() if width == w}
    for w in _WINDOW_WIDTHS
}
_TOTAL_TYPES = {
    **{name: MEASURES[measure] for name, (measure, _) in TOTALS.items()},
    "amount_max_1h": "double",
}
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 10


def with_velocity_at_arrival(
    payments: DataFrame,
    delivery_id_col: str,
    history: DataFrame | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ten velocity features to valid payments, in arrival order (`received_at`, then id).

    `history` holds the id and state columns of payments that count toward windows but need no features.
    """
    arrival_cols = F.unix_micros("received_at").alias("arrival"), F.col(
        delivery_id_col
    ).alias("delivery_id")
    points = measures.as_points(payments, keep, *arrival_cols)
    if history is not None:
        points = union_by_name(
            points, measures.as_points(history, None, *arrival_cols).drop("payment")
        )
    is_hot, _, num_partitions = measures.hot_cards(points)
    non_hot_points = points if is_hot is None else points.filter(~is_hot)
    parts = [
        _edge_totals(
            non_hot_points.withColumn("slice", F.lit(0)), Slices(), num_partitions
        )
    ]
    if is_hot is not None:
        parts.append(_hot_card_totals(points.filter(is_hot), num_partitions))
    return measures.payments_with_features(union_by_name(*parts))


def _hot_card_totals(points: DataFrame, num_partitions: int | None) -> DataFrame:
    """Assign points to slices, aggregate their cores by arrival time, then add their edges by event time."""
    row_count, num_time_slices, num_arrival_slices = _slice_counts(points)
    # The sample (about 500,000 rows at most) only sets the slice boundaries, which do not affect the features.
    is_sampled = in_sample(
        "delivery_id",
        rate=min(_SAMPLES_PER_SLICE * num_arrival_slices / row_count, 1),
        purpose="slices",
    )
    sample = checkpoint_reliably(
        points.filter(is_sampled).select("time", "arrival", "delivery_id")
    )
    time_slices = Slices.balancing(
        sample, "time", "delivery_id", _WINDOW_WIDTHS, num_time_slices
    )
    arrival_slices = Slices.balancing(
        sample, "arrival", "delivery_id", [STATE_RETENTION], num_arrival_slices
    )
    placements = {
        "by_time": time_slices.placement("time", "delivery_id", _WINDOW_WIDTHS),
        "by_arrival": arrival_slices.placement(
            "arrival", "delivery_id", [STATE_RETENTION]
        ),
    }
    assigned = checkpoint_reliably(points.withColumns(placements))
    with_cores = union_by_name(
        _core_totals(assigned, time_slices, num_partitions),
        assigned.filter(F.col("payment").isNull()),
    )
    sliced = union_by_name(
        _replicate_to_edge_slices(with_cores, "by_time"), _core_placeholders(assigned)
    )
    sliced = _filter_queried_slices(sliced, assigned, "by_time").drop(*placements)
    return _edge_totals(
        sliced if num_time_slices == num_arrival_slices else _split_by_period(sliced),
        time_slices,
        num_partitions,
    )


def _slice_counts(points: DataFrame) -> tuple[int, int, int]:
    """Return the row count and the number of event-time and arrival-time slices to use.

    A slice should not be much smaller than its overhead: up to one summary row for each other slice,
    plus one hour of placeholder rows.
    """
    placeholder_key = F.xxhash64(
        "card_id", *DISTINCT_COUNTS.values(), _retention_period()
    )
    hourly_counts = points.groupBy(measures.hour_of("time")).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(placeholder_key, rsd=0.2).alias("stand_ins"),
    )
    row_count, max_placeholders = hourly_counts.agg(
        F.sum("rows"), F.max("stand_ins")
    ).first()
    num_slices = min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(points),
        math.isqrt(row_count),
        _MAX_SLICES,
    )
    return (
        row_count,
        min(num_slices, len(_WINDOW_WIDTHS) * row_count // max(max_placeholders, 1)),
        num_slices,
    )


def _retention_period() -> Column:
    """Bucket arrival time into 25-hour periods. Rows visible to a payment are in its period or the previous one."""
    return floor_div(F.col("arrival"), STATE_RETENTION)


def _split_by_period(sliced: DataFrame) -> DataFrame:
    """Salt the card key with the retention period, for when event time cannot be sliced finely enough."""
    period = _retention_period()
    replicated = sliced.withColumn("period", F.explode(F.array(period, period + 1)))
    own_period_payment = F.when(F.col("period") == period, F.col("payment"))
    return replicated.withColumns(
        {
            "card_id": F.concat_ws("/", "period", "card_id"),
            "payment": own_period_payment,
        }
    )


def _replicate_to_edge_slices(assigned: DataFrame, placement_col: str) -> DataFrame:
    """Replicate each point to its edge slices. Only the copy in its own slice keeps the `payment`."""
    replicated = assigned.withColumn(
        "slice", F.explode(F.array_distinct(f"{placement_col}.edges"))
    )
    return replicated.withColumn(
        "payment",
        F.when(F.col("slice") == F.col(f"{placement_col}.own"), F.col("payment")),
    )


def _filter_queried_slices(
    sliced: DataFrame, assigned: DataFrame, placement_col: str
) -> DataFrame:
    """Keep only slices with a payment that needs features. A running stream has few of these."""
    queried_slices = (
        assigned.dropna(subset=["payment"])
        .select("card_id", F.col(f"{placement_col}.own").alias("slice"))
        .distinct()
    )
    return sliced.join(
        broadcast_if_small(queried_slices), list(_SLICE_KEYS), "left_semi"
    )


def _core_totals(
    assigned: DataFrame, time_slices: Slices, num_partitions: int | None
) -> DataFrame:
    """Return the points that need features, with the totals and maximum over their visible core rows.

    Payments retained throughout an arrival-time slice are pre-aggregated into one summary row per set of cores.
    """
    summaries = aggregate_per_slice(
        assigned.withColumn(
            "cores",
            F.concat_ws(
                ",", "by_time.start", F.col("by_time.stops").cast("array<string>")
            ),
        ),
        ["card_id", "cores"],
        F.col("by_arrival.own") + 1,
        F.col("by_arrival.stops")[0],
        {
            **dict.fromkeys(MEASURES, F.sum),
            "amount": F.max,
            "time": F.min,
            "arrival": F.min,
        },
    )
    sliced = union_by_name(
        _replicate_to_edge_slices(assigned, "by_arrival"), summaries
    ).drop("by_arrival", "cores")
    first, last = time_slices.first, time_slices.last

    def aggregate_cores(
        rows: pa.Table, arrivals: ArrivalIndex
    ) -> dict[str, np.ndarray]:
        slice_ids = (
            rows["by_time"]
            .combine_chunks()
            .field("own")
            .take(arrivals.asked)
            .to_numpy()
        )
        result = {}
        for width, window_measures in _MEASURES_BY_WIDTH.items():
            weights = [rows[measure].to_numpy() for measure in window_measures.values()]
            result.update(
                zip(
                    window_measures,
                    arrivals.totals(weights, last[slice_ids] - width, first[slice_ids]),
                    strict=True,
                )
            )
        return {
            **result,
            "amount_max_1h": arrivals.largest(
                rows["amount"].to_numpy(), last[slice_ids] - HOUR, first[slice_ids]
            ),
        }

    passthrough_cols = assigned.drop("by_arrival").columns
    return _apply_in_arrival_order(
        _filter_queried_slices(sliced, assigned, "by_arrival"),
        aggregate_cores,
        passthrough_cols,
        _TOTAL_TYPES,
        num_partitions,
    )


def _core_placeholders(assigned: DataFrame) -> DataFrame:
    """Build zero-weight placeholder rows for the merchants and countries in each slice's one-hour core.

    A value's first and last arrival in each period determine whether it is in state for any given payment.
    """
    occurrence = F.struct("arrival", "delivery_id", "time")
    arrival_bounds = aggregate_per_slice(
        assigned.withColumns(
            {
                "period": _retention_period(),
                "earliest": occurrence,
                "latest": occurrence,
            }
        ),
        ["card_id", *DISTINCT_COUNTS.values(), "period"],
        F.col("by_time.start"),
        F.col("by_time.stops")[_WINDOW_WIDTHS.index(HOUR)],
        {"earliest": F.min, "latest": F.max},
    )
    zero_measures = [F.lit(0).alias(name) for name in (*MEASURES, "amount")]
    occurrences = F.inline(F.array_distinct(F.array("earliest", "latest")))
    return arrival_bounds.select(
        *_SLICE_KEYS, *DISTINCT_COUNTS.values(), occurrences, *zero_measures
    )


def _edge_totals(
    sliced: DataFrame, time_slices: Slices, num_partitions: int | None
) -> DataFrame:
    """Aggregate the points visible to each `payment` in its slice, and merge in its core totals if present."""
    first, last = time_slices.first, time_slices.last

    def aggregate_edges(
        rows: pa.Table, arrivals: ArrivalIndex
    ) -> dict[str, np.ndarray]:
        time = rows["time"].to_numpy()
        slice_ids = rows["slice"].to_numpy()
        result = {}
        window_end = time[arrivals.asked]
        for width, window_measures in _MEASURES_BY_WIDTH.items():
            in_core = (last[slice_ids] - width <= time) & (time <= first[slice_ids])
            weights = [
                np.where(in_core, 0, rows[measure].to_numpy())
                for measure in window_measures.values()
            ]
            result.update(
                zip(
                    window_measures,
                    arrivals.totals(weights, window_end - width, window_end),
                    strict=True,
                )
            )
        result["amount_max_1h"] = arrivals.largest(
            rows["amount"].to_numpy(), window_end - HOUR, window_end
        )
        for name in result.keys() & set(rows.column_names):
            merge = np.add if name in TOTALS else np.maximum
            result[name] = merge(
                result[name], rows[name].take(arrivals.asked).to_numpy()
            )
        for name, column in DISTINCT_COUNTS.items():
            result[name] = arrivals.distinct(
                rows[column].combine_chunks().dictionary_encode().indices.to_numpy(),
                HOUR,
            )
        return result

    result_types = _TOTAL_TYPES | dict.fromkeys(DISTINCT_COUNTS, "long")
    return _apply_in_arrival_order(
        sliced, aggregate_edges, ["payment"], result_types, num_partitions
    )


def _apply_in_arrival_order(
    sliced: DataFrame,
    compute: Callable,
    passthrough_cols: list[str],
    result_types: dict[str, str],
    num_partitions: int | None,
) -> DataFrame:
    """Run `compute` per slice and return `passthrough_cols` plus its results for the points that have a payment."""

    def process_groups(rows: pa.Table, group_ids: np.ndarray) -> pa.Table:
        query_rows = np.flatnonzero(rows["payment"].is_valid().to_numpy())
        results = compute(
            rows,
            ArrivalIndex(
                group_ids,
                rows["arrival"].to_numpy(),
                rows["time"].to_numpy(),
                STATE_RETENTION,
                query_rows,
            ),
        )
        return pa.table(
            {name: rows[name].take(query_rows) for name in passthrough_cols}
            | {name: results[name] for name in result_types}
        )

    passthrough_fields = [
        StructField(field.name, field.dataType)
        for field in sliced.select(*passthrough_cols).schema
    ]
    schema = StructType(
        [
            *passthrough_fields,
            *StructType.fromDDL(
                ", ".join(f"{name} {dtype}" for name, dtype in result_types.items())
            ),
        ]
    )
    ordered = repartition_by_keys(
        sliced, _SLICE_KEYS, num_partitions
    ).sortWithinPartitions(*_SLICE_KEYS, "arrival", "delivery_id")
    return ordered.mapInArrow(
        make_grouped_arrow_mapper(_SLICE_KEYS, process_groups), schema
    )


def late_corrections(streamed: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Return the backfilled rows of the payments whose streamed features missed some rows.

    The stream counts a subset of the rows the backfill counts, and the longest window contains all
    the others. If the 24-hour counts match, all features therefore match.
    """
    streamed_counts = streamed.select(
        "record_id", F.col("tx_count_24h").alias("streamed_count")
    )
    missed_rows = (F.col("tx_count_24h") - F.col("streamed_count")).alias("missed_rows")
    compared = backfilled.join(streamed_counts, "record_id").select(
        *measures.IDENTITY, missed_rows, *VELOCITY_FEATURES
    )
    return compared.filter(F.col("missed_rows") != 0)

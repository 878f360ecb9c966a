"""Skew-resistant running aggregates, row numbers and exact quantiles.

A window function sends an entire group to one task. These operators instead range-partition the rows
into roughly equal sizes, regardless of key and value distribution. Each partition is aggregated
independently, and partial aggregates are merged for groups that span multiple partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.skew import broadcast_if_small, get_shuffle_partitions
from riskloom.sources.scratch import checkpoint_reliably

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_RANGE_KEYS = ["_group", "_range"]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


class Running(NamedTuple):
    """Specification of a window aggregate, including the function that merges two partial results."""

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int]
    backwards: bool = False

    @classmethod
    def sum(cls, column: str, frame: tuple[int, int] = CUMULATIVE_FRAME) -> "Running":
        return cls(column, F.sum, _null_safe_add, frame)

    @classmethod
    def max(
        cls,
        column: str,
        frame: tuple[int, int] = CUMULATIVE_FRAME,
        backwards: bool = False,
    ) -> "Running":
        """Define a running maximum. `backwards` reverses the sort order, which must then be given as column names."""
        return cls(column, F.max, F.greatest, frame, backwards)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    specs: Mapping[str, Running],
    partitions: int | None = None,
) -> DataFrame:
    """Add or replace a column for each aggregate in `specs`. Ties in `order` are broken arbitrarily."""
    partitioned = _partition_by_range(df, keys, order, partitions=partitions)
    result_columns, partial_specs = {}, {}
    for name, spec in specs.items():
        local_window = Window.partitionBy("_range", *keys).orderBy(
            *(map(F.desc, order) if spec.backwards else order)
        )
        local_agg = spec.aggregate(spec.column).over(
            local_window.rowsBetween(*spec.frame)
        )
        cross_partition_agg = F.col(f"_{name}")
        is_unbounded = spec.frame == UNBOUNDED_FRAME
        result_columns[name] = (
            F.coalesce(cross_partition_agg, local_agg)
            if is_unbounded
            else spec.merge(local_agg, cross_partition_agg)
        )
        partial_specs[f"_{name}"] = spec._replace(
            frame=UNBOUNDED_FRAME if is_unbounded else PRECEDING_FRAME
        )
    # Safe to broadcast: only a partition's first and last groups can span partitions, so at most two rows each.
    has_multiple_partitions = F.lit(partitioned.rdd.getNumPartitions() > 1)
    boundary_aggs = F.broadcast(
        _pieces(partitioned, partial_specs).filter(
            has_multiple_partitions & (F.col("_pieces") > 1)
        )
    )
    # Hash partitioning on the range ID would send several ranges to the same task.
    repartitioned = partitioned.repartitionById(
        partitions or get_shuffle_partitions(df), "_range"
    )
    merged = repartitioned.join(boundary_aggs, _RANGE_KEYS, "left").withColumns(
        result_columns
    )
    return merged.select(*dict.fromkeys([*df.columns, *specs]))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum `<measure>_so_far`, including the current row, and the group total `<measure>_total`."""
    frames = {"so_far": CUMULATIVE_FRAME, "total": UNBOUNDED_FRAME}
    specs = {
        f"{name}_{suffix}": Running.sum(name, frame)
        for name in measures
        for suffix, frame in frames.items()
    }
    return running_aggregates(df, keys, order, specs)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `position` (the 1-based row number within each group) and `group_size`. Shuffles the input once."""
    partitioned = _partition_by_range(df, keys, order, with_serials=True).withColumn(
        "_one", F.lit(1)
    )
    partial_specs = {
        "_rows_before": Running.sum("_one", PRECEDING_FRAME),
        "group_size": Running.sum("_one", UNBOUNDED_FRAME),
        "_first_serial": Running(
            "_serial", F.min, F.least, (Window.currentRow, Window.currentRow)
        ),
    }
    with_offsets = partitioned.join(
        broadcast_if_small(_pieces(partitioned, partial_specs)), _RANGE_KEYS
    )
    position = _null_safe_add(
        F.col("_rows_before"), F.col("_serial") - F.col("_first_serial") + 1
    )
    return with_offsets.select(*df.columns, position.alias("position"), "group_size")


def _partition_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    with_serials: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Range-partition `df` and add `_group` and `_range`. Bounds are sampled, so a checkpoint keeps them stable."""
    partitioned = df.repartitionByRange(
        *([partitions] if partitions else []), *keys, *order
    )
    if with_serials:
        partitioned = partitioned.sortWithinPartitions(*keys, *order).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    group_key = F.struct(*keys) if keys else F.lit(0)
    return checkpoint_reliably(
        partitioned.withColumns({"_group": group_key, "_range": F.spark_partition_id()})
    )


def _pieces(partitioned: DataFrame, specs: Mapping[str, Running]) -> DataFrame:
    """Return one row per group and range partition, applying each window frame across the group's partitions."""
    partial_aggs = partitioned.groupBy(*_RANGE_KEYS).agg(
        *[spec.aggregate(spec.column).alias(name) for name, spec in specs.items()]
    )
    group_window = Window.partitionBy("_group")
    cross_partition_aggs = {
        "_pieces": F.count("*").over(
            group_window.orderBy("_range").rowsBetween(*UNBOUNDED_FRAME)
        )
    }
    for name, spec in specs.items():
        ordered_window = group_window.orderBy(
            F.desc("_range") if spec.backwards else "_range"
        )
        cross_partition_aggs[name] = spec.aggregate(name).over(
            ordered_window.rowsBetween(*spec.frame)
        )
    return partial_aggs.withColumns(cross_partition_aggs)


def compute_exact_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute `samples`, `mean`, `max` and the named quantiles of each group's non-null values.

    Quantile q of n sorted values is interpolated linearly at zero-based position q * (n - 1).
    """
    counts = (
        df.dropna(subset=[value_column])
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("n"))
    )
    cumulative_counts = running_totals(counts, keys, [value_column], ["n"])

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("n_so_far") > position, F.col(value_column)))

    def interpolate_quantile(q: float) -> Column:
        position = q * (F.col("n_total") - 1)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("samples"),
        F.try_divide(F.sum(F.col(value_column) * F.col("n")), F.sum("n")).alias("mean"),
        F.max(value_column).alias("max"),
        *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()],
    )

"""Aggregation of rows that each cover an interval of slice indexes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_per_slice(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    stop: Column,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Compute the sum, minimum or maximum per key and `slice` over rows with start <= slice < stop.

    Exploding each row into its slices would be linear in the interval length. Instead, intervals are decomposed
    into a few aligned power-of-two blocks, as in a segment tree, and only the aggregated blocks are exploded.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    intervals = (
        df.filter(start < stop)
        .groupBy(*keys, start.alias("start"), stop.alias("stop"))
        .agg(*agg_exprs)
    )
    start_block = F.expr("shiftright(start - 1, level) + 1")
    stop_block = F.expr("shiftright(stop, level)")
    boundary_blocks = F.array_compact(
        F.array(
            F.when(start_block % 2 == 1, start_block),
            F.when(stop_block % 2 == 1, stop_block - 1),
        )
    )
    blocks = (
        intervals.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.ceil(F.log2("stop")).cast("int")))
        )
        .filter(start_block < stop_block)
        .withColumn("block", F.explode(boundary_blocks))
        .groupBy(*keys, "level", "block")
        .agg(*agg_exprs)
    )
    slices = F.expr(
        "sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)"
    )
    return (
        blocks.withColumn("slice", F.explode(slices))
        .groupBy(*keys, "slice")
        .agg(*agg_exprs)
    )

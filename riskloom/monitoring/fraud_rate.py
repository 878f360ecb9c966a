"""Exponential moving average (EMA) of the fraud flag for each serving replica.

The recurrence expands to a sum: with smoothing factor s, a flag from k decisions ago contributes s * (1 - s)^k.
For large enough k, this underflows to zero in double precision. The rate therefore depends only on decisions
within that horizon, so a replica's log can be processed in independent blocks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import floor_div
from riskloom.operators.ordered import number_rows
from riskloom.operators.rows import deduplicate_by_id

SMOOTHING = 0.1


def ema_horizon(smoothing: float) -> int:
    """Return the number of decisions after which a flag's weight falls below the smallest positive double."""
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie between 0 and 1")
    return math.ceil(math.log(math.ulp(0)) / math.log1p(-smoothing))


def with_smoothed_rate(scored: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Return each decision with its replica's unrounded EMA `fraud_rate`, up to and including that decision."""
    decisions = deduplicate_by_id(
        scored, "decision_id", "replica_name", "scored_at", "is_fraud"
    )
    numbered = number_rows(decisions, ["replica_name"], ["scored_at", "decision_id"])
    # Half-horizon blocks keep the powers below from overflowing. Flagged rows are copied to the two later blocks they affect.
    block_size = ema_horizon(smoothing) // 2 + 1
    decay = 1 - smoothing
    source_block = floor_div(F.col("position"), block_size)
    target_blocks = F.sequence(
        source_block, source_block + F.when(F.col("is_fraud"), 2).otherwise(0)
    )
    offset = F.col("position") - F.col("block") * block_size
    running_window = Window.partitionBy("replica_name", "block").orderBy("position")
    scaled_sum = F.sum(
        F.when(F.col("is_fraud"), smoothing * F.pow(decay, -offset)).otherwise(0.0)
    ).over(running_window)
    return (
        numbered.withColumn("block", F.explode(target_blocks))
        .withColumn(
            "fraud_rate", F.least(scaled_sum * F.pow(decay, offset), F.lit(1.0))
        )
        .filter(F.col("block") == source_block)
        .select("decision_id", "replica_name", "scored_at", "fraud_rate")
    )


def compute_ema_rate(flags: Column, smoothing: float = SMOOTHING) -> Column:
    """Compute the EMA of an array of flags ordered oldest first."""
    return F.aggregate(
        flags,
        F.lit(0.0),
        lambda rate, flag: (1 - smoothing) * rate + smoothing * flag.cast("double"),
    )


def round_rate(rate: Column) -> Column:
    return F.bround(rate, 9)

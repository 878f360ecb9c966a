"""Hot key detection, partition sizing and skew-aware joins."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import checkpoint_reliably

HOT_KEY_SETTING = "spark.riskloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
TASK_ROWS_SETTING = "spark.riskloom.rowsPerTask"
DEFAULT_TASK_ROWS = 200_000
MOST_BROADCAST_ROWS = 500_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class HotKeys(NamedTuple):
    """Predicates matching keys that would cause straggler tasks. Each is None if there are no such keys."""

    overall: Column | None = None
    within_an_hour: Column | None = None
    # Number of partitions needed to sort the full input; see `estimate_partitions`.
    partitions: int | None = None


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(_PARTITIONS_SETTING))


def estimate_partitions(df: DataFrame, row_count: int) -> int | None:
    """Estimate the partition count from `spark.riskloom.rowsPerTask`, or return None if Spark's default is enough.

    Spark never exceeds the configured shuffle partition count and coalesces partitions by compressed size. A task
    that sorts its rows for several windows needs many times that size in memory.
    """
    spark = df.sparkSession
    configured = get_shuffle_partitions(df)
    required = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def checkpoint_with_partitions(df: DataFrame, partitions: int | None) -> DataFrame:
    """Checkpoint `df`, using the given number of shuffle partitions for its aggregations and joins.

    Repartitioning the input by key would prevent map-side aggregation and skew join splitting of hot keys.
    Instead, the session's shuffle partition setting is overridden until the checkpoint completes.
    """
    if not partitions:
        return checkpoint_reliably(df)
    conf = df.sparkSession.conf
    original_partitions = get_shuffle_partitions(df)
    conf.set(_PARTITIONS_SETTING, partitions)
    try:
        return checkpoint_reliably(df)
    finally:
        conf.set(_PARTITIONS_SETTING, original_partitions)


def find_hot_keys(df: DataFrame, key: str, hour: Column) -> HotKeys:
    """Find keys whose row count exceeds both `spark.riskloom.hotKeyRows` and a quarter of the mean partition size.

    Matching on key hashes is safe because treating a key as hot only affects where its rows are processed,
    never the result. The number of hot hashes is at most four times the partition count.
    """
    configured_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = F.xxhash64(key)
    # Keys at or below the threshold collapse into one null group, which only contributes to the total.
    candidate_hash = F.when(F.col("count") > configured_threshold, F.col("key_hash"))
    counts_by_hash = dict(
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .groupBy(candidate_hash)
        .agg(F.sum("count"))
        .collect()
    )
    total_rows = sum(counts_by_hash.values())
    partitions = estimate_partitions(df, total_rows)
    threshold = max(
        configured_threshold,
        total_rows / (4 * (partitions or get_shuffle_partitions(df))),
    )
    hot_hashes = [
        hash_value
        for hash_value, count in counts_by_hash.items()
        if hash_value is not None and count > threshold
    ]
    if not hot_hashes:
        return HotKeys(partitions=partitions)
    hourly_counts = (
        df.filter(key_hash.isin(hot_hashes))
        .groupBy(key_hash.alias("key_hash"), hour)
        .count()
    )
    hourly_hot_hashes = [
        row[0]
        for row in hourly_counts.filter(F.col("count") > threshold)
        .select("key_hash")
        .distinct()
        .collect()
    ]
    return HotKeys(
        key_hash.isin(hot_hashes),
        key_hash.isin(hourly_hot_hashes) if hourly_hot_hashes else None,
        partitions,
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if its runtime size allows, and otherwise
    splits skewed partitions. Splitting only applies when both join sides are read directly from a shuffle.
    A table just grouped by the join keys would skip that shuffle, so the keys are wrapped in a struct.
    """
    join_key = F.struct(*keys)
    value_columns = [name for name in lookup_df.columns if name not in keys]
    return df.join(
        lookup_df.dropna(subset=list(keys)).select(
            join_key.alias("_lookup_key"), *value_columns
        ),
        join_key == F.col("_lookup_key"),
        how,
    ).drop("_lookup_key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its row count is small enough. Assumes narrow rows.

    AQE would choose the same join strategy, but only after shuffling the large side.
    """
    checkpointed = checkpoint_reliably(df)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= MOST_BROADCAST_ROWS
        else checkpointed
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a batch scan with too few splits so that expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)

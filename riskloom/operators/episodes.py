"""Sessionize the minutes in which an alert condition was true into firing episodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import MINUTE, period_start


def find_firing_episodes(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent intervals into episodes and keep those that last at least `hold_minutes`.

    `intervals` contains the keys, `hold_minutes`, `value`, and the minute indexes `first_minute` and
    `last_minute` between which the condition was true. Intervals within a series do not overlap, so
    a series has at most one row per minute regardless of traffic volume.
    """
    series_window = Window.partitionBy(*keys).orderBy("first_minute")
    is_contiguous = (
        F.lag("last_minute").over(series_window).eqNullSafe(F.col("first_minute") - 1)
    )
    sessionized = intervals.withColumn("_opens", ~is_contiguous).withColumn(
        "_episode", F.count_if("_opens").over(series_window)
    )
    episodes = sessionized.groupBy(*keys, "_episode").agg(
        F.min("first_minute").alias("first_minute"),
        (F.min("first_minute") + F.max("hold_minutes")).alias("firing_minute"),
        F.max("last_minute").alias("last_minute"),
        F.max("value").alias("peak"),
    )
    return episodes.filter(F.col("firing_minute") <= F.col("last_minute")).select(
        *keys,
        period_start(F.col("first_minute"), MINUTE).alias("pending_since"),
        period_start(F.col("firing_minute"), MINUTE).alias("fired_at"),
        period_start(F.col("last_minute"), MINUTE).alias("last_true_at"),
        "peak",
    )


def merge_overlapping_episodes(episodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping episodes in each series, keeping the earliest and extending it to the latest end time."""
    series_window = Window.partitionBy(*keys).orderBy("pending_since")
    max_previous_end = F.max("last_true_at").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = F.coalesce(F.col("pending_since") > max_previous_end, F.lit(True))
    sessionized = episodes.withColumn("_opens", is_new_episode).withColumn(
        "_episode", F.count_if("_opens").over(series_window)
    )
    extended = sessionized.withColumn(
        "last_true_at",
        F.max("last_true_at").over(Window.partitionBy(*keys, "_episode")),
    )
    return extended.filter("_opens").select(*episodes.columns)

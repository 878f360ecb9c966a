import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.clock import MINUTE, from_micros
from riskloom.operators import skew
from riskloom.operators.episodes import find_firing_episodes
from riskloom.operators.ordered import compute_exact_stats, number_rows, running_totals
from riskloom.operators.rows import small_frame
from riskloom.operators.spans import aggregate_per_slice
from tests.builders import at, settings
from tests.compare import collect_rows


def make_skewed_rows(count: int = 600) -> list[tuple]:
    """Generate (key, id, value) rows with one hot key, a null key, rare keys and many tied values."""
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", None, f"rare-{rng.randrange(40)}"])
        for _ in range(count)
    ]
    return [
        (key, row_id, rng.choice([5, rng.randrange(-50, 50)]))
        for row_id, key in enumerate(keys)
    ]


def group_sorted_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    return [
        [row for row in sorted_rows if row[0] == key]
        for key in {row[0] for row in rows}
    ]


@pytest.fixture
def skewed(spark):
    return small_frame(
        spark, make_skewed_rows(), "key string, id long, value long"
    ).repartition(5)


def test_running_totals_carry_across_range_partitions(skewed, finely_split):
    totals = running_totals(skewed, ["key"], [F.desc("value"), "id"], ["value"])
    expected = {
        row[1]: (running_total, sum(group_row[2] for group_row in group))
        for group in group_sorted_rows_by_key(make_skewed_rows())
        for row, running_total in zip(
            group, accumulate(row[2] for row in group), strict=True
        )
    }
    assert {
        row.id: (row.value_so_far, row.value_total) for row in totals.collect()
    } == expected


@pytest.mark.parametrize("broadcast_limit", [skew.MOST_BROADCAST_ROWS, 0])
def test_row_numbers_are_consecutive_with_or_without_broadcast(
    skewed, finely_split, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", broadcast_limit)
    numbered = number_rows(skewed, ["key"], [F.desc("value"), "id"])
    groups = group_sorted_rows_by_key(make_skewed_rows())
    expected = {
        row[1]: (position, len(group))
        for group in groups
        for position, row in enumerate(group, 1)
    }
    assert {
        row.id: (row.position, row.group_size) for row in numbered.collect()
    } == expected


def test_number_rows_splits_hot_key_across_partitions(skewed, finely_split):
    numbered = number_rows(skewed, ["key"], ["value", "id"])
    assert (
        max(
            row[1] for row in numbered.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600 / 4
    )


def test_running_totals_are_unchanged_after_shuffle_output_loss(
    spark, skewed, finely_split
):
    totals = running_totals(skewed, ["key"], ["id"], ["value"])
    before = sorted(totals.collect(), key=lambda row: row.id)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(totals.collect(), key=lambda row: row.id) == before


def test_exact_quantiles_interpolate_like_numpy(skewed, finely_split):
    stats = compute_exact_stats(
        skewed, ["key"], "value", {"low": 0.0, "median": 0.5, "tail": 0.999}
    ).collect()
    for row in stats:
        values = [value for key, _, value in make_skewed_rows() if key == row.key]
        expected = [
            len(values),
            np.mean(values),
            max(values),
            *np.quantile(values, [0, 0.5, 0.999]),
        ]
        assert list(row)[1:] == pytest.approx(expected)
    assert len(stats) == len(group_sorted_rows_by_key(make_skewed_rows()))


def test_lookup_join_allows_aqe_skew_join_optimization(spark):
    join_key = (
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    skewed_df = spark.range(0, 40_000, numPartitions=8).select("id", join_key)
    lookup_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined = skew.lookup_join(skewed_df, lookup_df, ["key"])
        assert len(joined.collect()) == 40_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_aggregate_per_slice_includes_rows_only_within_their_span(spark):
    spans = [
        (start, stop, 1 + 31 * start + stop)
        for start in range(19)
        for stop in range(19)
    ]
    spans_df = small_frame(spark, spans, "a long, b long, value long")
    sums = aggregate_per_slice(spans_df, [], F.col("a"), F.col("b"), {"value": F.sum})
    assert dict(sums.collect()) == {
        n: sum(value for a, b, value in spans if a <= n < b) for n in range(18)
    }


def test_episode_fires_only_after_hold_duration(spark):
    spans = [("a", 0, 1, 0.2), ("a", 3, 3, 0.3), ("a", 4, 5, 0.9), ("b", 2, 2, 0.5)]
    spans_df = small_frame(
        spark, spans, "series string, first_minute long, last_minute long, value double"
    )
    [episode] = collect_rows(
        find_firing_episodes(spans_df.withColumn("hold_minutes", F.lit(2)), ["series"])
    )
    assert list(episode.values()) == [
        "a",
        *(from_micros(minute * MINUTE) for minute in (3, 5, 5)),
        0.9,
    ]

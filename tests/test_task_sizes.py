from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from riskloom.jobs.audits import _recompute_offline_features
from riskloom.operators.skew import TASK_ROWS_SETTING
from riskloom.sources.tables import CARD_STATS, CARD_TRANSACTIONS, MERCHANT_STATS
from riskloom.velocity.arrival import with_velocity_at_arrival
from tests.builders import at, make_payment, settings

ROWS_PER_TASK = 50
PAYMENTS = [
    make_payment(
        n, at(minutes=n), card_id=f"card-{n % 500}", merchant_id=f"shop-{n % 333}"
    )
    for n in range(1000)
]


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    with settings(
        spark,
        {
            TASK_ROWS_SETTING: str(ROWS_PER_TASK),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_velocity_at_arrival_bounds_partition_size(work, small_tasks):
    features_df = with_velocity_at_arrival(
        work.frame(CARD_TRANSACTIONS, PAYMENTS), "record_id"
    )
    assert get_max_partition_rows(features_df) < 2 * ROWS_PER_TASK


def make_empty_profile_dfs(work) -> list:
    return [work.frame(table, []) for table in (CARD_STATS, MERCHANT_STATS)]


def test_offline_feature_recomputation_bounds_partition_size(work, small_tasks):
    archive_df = work.frame(CARD_TRANSACTIONS, PAYMENTS)
    features_df = _recompute_offline_features(
        archive_df.withColumnRenamed("record_id", "message_id"),
        archive_df,
        *make_empty_profile_dfs(work),
    )
    assert get_max_partition_rows(features_df) < 2 * ROWS_PER_TASK

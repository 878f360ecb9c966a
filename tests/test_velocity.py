import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.jobs.payments import backfill_velocity, correct_velocity
from riskloom.operators.skew import HOT_KEY_SETTING
from riskloom.sources.tables import CARD_TRANSACTIONS
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.payments import stream_velocity
from riskloom.velocity.approximate import with_estimated_velocity
from riskloom.velocity.arrival import with_velocity_at_arrival
from riskloom.velocity.two_clocks import ArrivalIndex, make_grouped_arrow_mapper
from tests import brute_force, builders
from tests.builders import at, make_edge_case_payments
from tests.compare import assert_same_rows, collect_rows

PAYMENTS = make_edge_case_payments(900)


def index_by_record_id(df) -> dict[int, dict]:
    return {row.pop("record_id"): row for row in collect_rows(df)}


def get_max_partition_fraction(df) -> float:
    partition_ids = [
        row["task"]
        for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    ]
    return max(np.bincount(partition_ids)) / len(partition_ids)


def test_velocity_at_arrival_equals_brute_force(work, any_layout):
    features_df = with_velocity_at_arrival(
        work.frame(CARD_TRANSACTIONS, PAYMENTS), "record_id", keep=["record_id"]
    )
    expected = {
        row["record_id"]: brute_force.compute_velocity(
            row, brute_force.visible_at_arrival(row, PAYMENTS)
        )
        for row in PAYMENTS
    }
    assert index_by_record_id(features_df) == expected


@pytest.mark.parametrize(
    "shop_share", [1, 0.02], ids=["many merchants", "rare other merchants"]
)
def test_velocity_for_late_arriving_burst_equals_brute_force(
    work, finely_split, shop_share
):
    rng = random.Random(9)
    default_merchant = {"merchant_id": "shop-1", "country_code": "US"}
    burst = [
        {**row, "card_id": "fleet", "event_time": at(seconds=20 * rng.randrange(250))}
        for row in PAYMENTS
    ]
    burst = [
        row if rng.random() < shop_share else row | default_merchant for row in burst
    ]
    features_df = with_velocity_at_arrival(
        work.frame(CARD_TRANSACTIONS, burst), "record_id", keep=["record_id"]
    )
    expected = {
        row["record_id"]: brute_force.compute_velocity(
            row, brute_force.visible_at_arrival(row, burst)
        )
        for row in burst
    }
    assert index_by_record_id(features_df) == expected


def test_estimated_velocity_is_independent_of_hot_key_threshold(spark, work):
    payments_df = work.frame(CARD_TRANSACTIONS, PAYMENTS)
    without_hot_keys = with_estimated_velocity(payments_df).toArrow()
    with builders.settings(spark, {HOT_KEY_SETTING: "20"}):
        assert_same_rows(with_estimated_velocity(payments_df), without_hot_keys)


def test_corrections_reconcile_streamed_features_with_backfill_and_are_idempotent(
    spark, work
):
    archive = work.add(CARD_TRANSACTIONS, PAYMENTS[:200])
    stream_velocity(spark, archive, work / "streamed", work / "checkpoint")
    corrections_df = correct_velocity(spark, archive, work / "streamed", work / "table")
    table = VersionedTable(spark, work / "table")
    folders = table.current_folders()
    correct_velocity(spark, archive, work / "streamed", work / "table")
    assert corrections_df.agg(F.min("missed_rows")).first()[0] > 0
    assert table.current_folders() == folders
    assert_same_rows(table.read(), backfill_velocity(spark, archive, work / "backfill"))


@given(
    st.lists(
        st.tuples(*[st.integers(0, limit) for limit in (2, 30, 20, 3)]),
        min_size=1,
        max_size=60,
    )
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_arrival_index_window_aggregates_equal_brute_force(rows):
    group_ids, arrival_times, event_times, values = np.array(
        sorted(rows, key=lambda row: row[:2])
    ).T
    retention = 6
    window_size = 4
    positions = np.arange(len(rows))
    visible = (
        (group_ids[:, None] == group_ids)
        & (positions[:, None] >= positions)
        & (arrival_times[:, None] - retention <= arrival_times)
    )
    visible &= (event_times[:, None] - window_size <= event_times) & (
        event_times <= event_times[:, None]
    )
    index = ArrivalIndex(group_ids, arrival_times, event_times, retention, positions)
    for total in index.totals(
        [values, values.astype(float)], event_times - window_size, event_times
    ):
        assert total.tolist() == (visible @ values).tolist()
    assert index.largest(
        values.astype(float), event_times - window_size, event_times
    ).tolist() == [values[mask].max() for mask in visible]
    assert index.distinct(values, window_size).tolist() == [
        len(set(values[mask])) for mask in visible
    ]


def test_groups_are_not_split_at_batch_boundaries():
    def compute_group_sizes(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        return pa.table({"size": np.bincount(group_ids)[group_ids]})

    batches = [
        pa.record_batch({"key": list(keys)}) for keys in ("aab", "b", "bb", "cd", "e")
    ]
    sizes = pa.Table.from_batches(
        make_grouped_arrow_mapper(["key"], compute_group_sizes)(iter(batches))
    )["size"]
    assert sizes.to_pylist() == [2, 2, 4, 4, 4, 4, 1, 1, 1]

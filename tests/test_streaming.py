"""Test that streaming results are independent of micro-batch boundaries and crash timing."""

import json
import math
import time
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from riskloom.functions.features import FEATURES
from riskloom.sources.tables import (
    CARD_TRANSACTIONS,
    FRAUD_OUTCOMES,
    REQUEST_LOG,
    SCORED_TRANSACTIONS,
    SHADOW_RESULTS,
    Table,
)
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming import joins, learning, metrics, payments, results
from riskloom.streaming.replay import stage_replay
from riskloom.streaming.runner import TriggerConfig
from tests.builders import (
    at,
    make_request_log_entry,
    make_decision,
    split_into_chunks,
    delete_last_commit,
    make_payment,
    shuffled,
    make_outcome,
)
from tests.compare import collect_rows


def run_with_crash_and_restart(
    work,
    job: Callable[..., DataFrame],
    inputs: dict[Table, list],
    *paths: str,
    **options,
):
    """Run the job on the first half of each input, simulate a crash before commit, and restart with the rest."""
    for half in (0, 1):
        sources = [
            work.add(table, split_into_chunks(rows, 2)[half])
            for table, rows in inputs.items()
        ]
        result_df = job(
            work.spark,
            *sources,
            *paths,
            work / "output",
            work / "checkpoint",
            **options,
        )
        delete_last_commit(work / "checkpoint")
    return result_df


def sort_by_arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["received_at"], row["record_id"]))


def test_dropped_duplicate_extends_deduplication_ttl(work):
    arrivals = [at(), at(), at(hours=25), at(hours=50), at(hours=75, microseconds=1)]
    rows = [
        make_payment(record_id, arrival, event_id="same")
        for record_id, arrival in enumerate(arrivals)
    ]
    rows += [
        make_payment(record_id, at(hours=25), event_id=None) for record_id in (5, 6)
    ]
    deduped_df = run_with_crash_and_restart(
        work, payments.deduplicate_payments, {CARD_TRANSACTIONS: sort_by_arrival(rows)}
    )
    assert [row["record_id"] for row in collect_rows(deduped_df, "record_id")] == [
        0,
        4,
        5,
        6,
    ]


def test_card_state_is_retained_when_another_partition_advances(spark, work):
    work.add(
        CARD_TRANSACTIONS,
        [make_payment(1, at()), make_payment(2, at(hours=27), card_id="card-b")],
    )
    source = work.add(
        CARD_TRANSACTIONS, [make_payment(3, at(minutes=10), event_id="event-1")]
    )
    features_df = payments.stream_velocity(
        spark,
        source,
        work / "features",
        work / "velocity",
        TriggerConfig(batch_limit=1),
    )
    deduped_df = payments.deduplicate_payments(
        spark, source, work / "kept", work / "dedup", TriggerConfig(batch_limit=1)
    )
    assert [row["tx_count_1h"] for row in collect_rows(features_df, "record_id")] == [
        1,
        1,
        2,
    ]
    assert [row["record_id"] for row in collect_rows(deduped_df, "record_id")] == [1, 2]


def test_small_batch_rewrites_one_view_bucket_and_late_payment_does_not_overwrite_latest(
    spark, work
):
    other_payments = [
        make_payment(i, at(), card_id=f"other-{i}") for i in range(10, 200)
    ]
    work.add(
        CARD_TRANSACTIONS,
        [
            make_payment(1, at(hours=2)),
            make_payment(2, at(hours=2), amount=30.0),
            *other_payments,
        ],
    )
    source = work.add(
        CARD_TRANSACTIONS, [make_payment(3, at(hours=1.5), received_at=at(hours=3))]
    )
    view_df = payments.maintain_velocity_view(
        spark,
        source,
        work / "view",
        work / "checkpoint",
        8,
        TriggerConfig(batch_limit=1),
    )
    [card_row] = collect_rows(view_df.filter("card_id = 'card-a'"))
    assert list(card_row.values()) == [
        "card-a",
        2,
        at(hours=2),
        at(hours=27),
        2,
        2,
        2,
        2,
        40.0,
        20.0,
        30.0,
        40.0,
        1,
        1,
    ]
    folders = VersionedTable(spark, work / "view").current_folders().values()
    assert sorted(folder.partition("/")[0][-1] for folder in folders) == list(
        "00000001"
    )


def test_matched_labels_can_be_streamed_into_online_learning(spark, work):
    decisions = work.add(
        SCORED_TRANSACTIONS,
        [make_decision(1, at(), **dict.fromkeys(FEATURES, 2)), make_decision(2, at())],
    )
    outcomes = work.add(
        FRAUD_OUTCOMES,
        [
            make_outcome(1, 1, at(days=7)),
            make_outcome(1, 0, at(days=7.1)),
            make_outcome(2, 0, at()),
        ],
    )
    assert (
        joins.match_delayed_labels(
            spark, decisions, outcomes, work / "matches", work / "checkpoint"
        ).count()
        == 2
    )
    learning.learn_online(
        spark, work / "matches", work / "state", work / "learned", work / "learner"
    )
    assert VersionedTable(spark, work / "state").read().select(
        "features", "label"
    ).collect() == [([2] * 21, 1)]


def test_timed_out_decision_is_corrected_when_shadow_result_arrives(spark, work):
    def make_shadow_result(event_number: int, delay_us: int, score: float) -> dict:
        publish_time = {
            "epoch_seconds": at(milliseconds=70, microseconds=delay_us).timestamp()
        }
        return {
            "event_id": f"event-{event_number}",
            "shadow_score": score,
            "shadow_model_version": "2",
            **publish_time,
        }

    decisions = [
        make_decision(decision_id, at(milliseconds=70))
        for decision_id in (1, 2, 3, 3, 4, 5)
    ]
    shadow_results = [
        make_shadow_result(1, 900, 0.1),
        make_shadow_result(4, 0, 0.4),
        make_shadow_result(5, -1, 0.5),
    ]
    shadow_results += [
        make_shadow_result(1, 800, 0.9),
        make_shadow_result(2, 100_000, 0.2),
        make_shadow_result(3, 100_001, 0.3),
    ]
    inputs = {SCORED_TRANSACTIONS: decisions, SHADOW_RESULTS: shadow_results}
    joined_rows = collect_rows(
        run_with_crash_and_restart(work, joins.match_shadow_results, inputs),
        "decision_id",
    )
    assert [row["delay_us"] for row in joined_rows] == [800, 100_000, None, 0, None]
    assert VersionedTable(spark, work / "output/timeouts").read().collect() == [
        ("2025-04-14T00", 5, 2)
    ]


def test_replayed_batch_is_detected_regardless_of_checkpoint_path_format(spark, work):
    source = work.add(
        REQUEST_LOG,
        [make_request_log_entry(1, at())] * 5000
        + [make_request_log_entry(2, at(), latency_ms=None)],
    )
    metrics.track_request_rates(spark, source, work / "rates", work / "checkpoint")
    delete_last_commit(work / "checkpoint")
    rates_df = metrics.track_request_rates(
        spark, source, work / "rates", f"file://{work / 'checkpoint'}"
    )
    assert {row["requests"] for row in collect_rows(rates_df)} == {2}


def test_drops_only_rows_exceeding_allowed_lateness(spark, work):
    for minutes in ([0], [120], [121], [0, 119]):
        source = work.add(
            REQUEST_LOG,
            [
                make_request_log_entry(10 * minute + len(minutes), at(minutes=minute))
                for minute in minutes
            ],
        )
    rates_df = metrics.track_request_rates(
        spark,
        source,
        work / "rates",
        work / "state",
        "1 hour",
        TriggerConfig(batch_limit=1),
    )
    requests_by_window = {
        row["window_end"]: row["requests"] for row in collect_rows(rates_df)
    }
    assert (requests_by_window[at(minutes=1)], requests_by_window[at(minutes=122)]) == (
        1,
        3,
    )


def test_decision_arriving_between_outcome_and_reversal_is_counted_once(spark, work):
    batches = (
        ([make_outcome(1, 1, at())], []),
        ([], [make_decision(1, at(hours=6))]),
        ([make_outcome(1, 0, at(days=1))], []),
    )
    for outcomes, decisions in batches:
        sources = work.add(FRAUD_OUTCOMES, outcomes), work.add(
            SCORED_TRANSACTIONS, decisions
        )
    state_df = learning.learn_thresholds(
        spark,
        *sources,
        work / "state",
        work / "checkpoint",
        TriggerConfig(batch_limit=1),
    )
    [arm] = collect_rows(state_df.filter("arm = 4 AND matrix_row = 0"))
    assert (arm["updates"], arm["b"]) == (1, pytest.approx(0.1))


def test_each_result_is_published_once_with_all_its_fields(work):
    normal_decision = make_decision(
        1, at(microseconds=7), card_id="kärtchen", online_model_score=0.6
    )
    edge_case_decision = make_decision(
        2, at(days=-9), card_id="kärtchen", inference_latency_ms=math.inf
    )
    shadow_fields = {
        "event_id": "e",
        "shadow_is_fraud": True,
        "shadow_model_version": "2",
        "epoch_seconds": 1744588800.123456,
    }
    shadow_results = [{**shadow_fields, "shadow_score": i / 1000} for i in range(1000)]
    inputs = {
        SCORED_TRANSACTIONS: [
            normal_decision,
            normal_decision,
            edge_case_decision,
            normal_decision,
        ],
        SHADOW_RESULTS: shuffled(shadow_results * 2),
    }
    messages_df = run_with_crash_and_restart(work, results.publish_results, inputs)

    first, second = collect_rows(
        messages_df.filter("topic = 'transactions-scored'"), "decision_id"
    )
    assert json.loads(first["payload"]) == {
        **{
            name: normal_decision[name]
            for name in (
                "event_id",
                "card_id",
                "fraud_score",
                "is_fraud",
                "model_version",
            )
        },
        "timestamp": "2025-04-14T00:00:00.000007Z",
        "inference_latency_ms": 5.0,
        "online_model_score": 0.6,
        "ensemble_score": 0.2,
    }
    assert list(json.loads(second["payload"]).values())[-3:] == [None, None, 0.1]
    assert (first["message_key"], first["partition_no"]) == (
        "kärtchen",
        second["partition_no"],
    )
    unkeyed_rows = collect_rows(
        messages_df.filter(
            "topic = 'shadow-results' AND message_key IS NULL AND decision_id IS NULL"
        )
    )
    payloads = sorted(
        (json.loads(row["payload"]) for row in unkeyed_rows),
        key=lambda payload: payload["shadow_score"],
    )
    assert [
        {"epoch_seconds": payload.pop("timestamp"), **payload} for payload in payloads
    ] == shadow_results
    assert all(
        100 <= sum(row["partition_no"] == partition for row in unkeyed_rows) <= 250
        for partition in range(6)
    )

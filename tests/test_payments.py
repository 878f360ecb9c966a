import math
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskloom.functions.clock import to_micros
from riskloom.jobs.payments import merge_offline_store
from riskloom.payments.labels import get_latest_labels
from riskloom.payments.messages import accepted_messages, decode_messages
from riskloom.payments.validation import PAYMENT_FIELDS, validate_payments
from riskloom.plans.payments.queries import keyed_topic_publish
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    FRAUD_OUTCOMES,
    MERCHANT_STATS,
    RAW_MESSAGES,
)
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.payments import enrich_payments
from tests.builders import (
    Workspace,
    at,
    make_message,
    make_payment,
    make_edge_case_payments,
    make_outcome,
)
from tests.compare import assert_same_rows, collect_rows


def test_validation_reports_first_error_and_normalizes_only_valid_rows(work):
    cases = [
        ({"amount": 2.675, "currency": None, "event_id": None}, "valid"),
        ({"merchant_id": "", "event_id": None}, "valid"),
        ({"mcc": None, "merchant_category": "toys", "amount": -1.0}, "missing_field"),
        (
            {"merchant_category": "Retail", "amount": -2.675, "currency": None},
            "unknown_category",
        ),
        *[({"amount": amount}, "bad_amount") for amount in (0.0, math.nan, math.inf)],
    ]
    payments = work.frame(
        CARD_TRANSACTIONS,
        [make_payment(n, at(), **overrides) for n, (overrides, _) in enumerate(cases)],
    )
    validated = collect_rows(validate_payments(payments), "record_id")
    assert [row["status"] for row in validated] == [status for _, status in cases]
    assert [(validated[n]["amount"], validated[n]["currency"]) for n in (0, 3)] == [
        (2.68, "USD"),
        (-2.675, None),
    ]
    assert len({row["assigned_id"] for row in validated} - {None}) == len(cases)


def test_decoding_rejects_on_first_error_without_type_coercion(work):
    # Synthetic messages with intentional errors.
    cases = [
        (
            {
                "without": ["event_id", "currency"],
                "amount": 20,
                "terminal": {"amount": "x"},
            },
            None,
        ),
        (
            {
                "event_id": None,
                "merchant_id": "",
                "timestamp": "2025-04-15T23:30:00.25+09:00",
            },
            None,
        ),
        ({"text": make_message(0)["payload"][:-1]}, "malformed"),
        ({"text": make_message(0)["payload"] + "}"}, "malformed"),
        ({"without": ["pos_type"], "amount": "12"}, "missing_field"),
        ({"card_id": None}, "missing_field"),
        ({"amount": "12.5", "timestamp": "soon"}, "wrong_type"),
        *[
            (overrides, "wrong_type")
            for overrides in (
                {"mcc": 5411.0},
                {"mcc": 2**31},
                {"card_id": 7},
                {"currency": True},
            )
        ],
        (
            {"timestamp": "2025-02-30T10:00:00Z", "merchant_category": "toys"},
            "bad_timestamp",
        ),
        ({"merchant_category": " retail", "amount": 0}, "unknown_category"),
        (
            {"text": make_message(0, amount=1.5)["payload"].replace("1.5", "1e999")},
            "bad_amount",
        ),
    ]
    messages = work.frame(
        RAW_MESSAGES,
        [make_message(i, **overrides) for i, (overrides, _) in enumerate(cases)],
    )
    decoded = decode_messages(messages)
    assert [row["reason"] for row in collect_rows(decoded, "message_id")] == [
        reason for _, reason in cases
    ]
    first, second = collect_rows(accepted_messages(decoded), "message_id")
    assert (first["event_id"], first["currency"], first["amount"]) == (
        None,
        "USD",
        20.0,
    )
    assert second["event_time"] == at(days=1, hours=14, minutes=30, milliseconds=250)
    assert first["assigned_id"] != second["assigned_id"]


def test_published_payments_round_trip_and_preserve_per_card_order(
    spark, work, finely_split
):
    extra_edge_cases = [
        make_payment(
            -1,
            at(microseconds=1),
            merchant_id='ミ "quoted"\n\\😀',
            amount=2.675,
            currency=None,
            event_id=None,
        ),
        make_payment(-2, at(), amount=12_345_678_901.25),
        make_payment(-3, None),
        make_payment(-4, at(), amount=0.004),
    ]
    validated = validate_payments(
        work.frame(CARD_TRANSACTIONS, make_edge_case_payments(200) + extra_edge_cases)
    )
    published = keyed_topic_publish(spark, work.data_dir)
    received = published.join(validated.select("record_id", "received_at"), "record_id")
    decoded = accepted_messages(
        decode_messages(received.withColumnRenamed("record_id", "message_id"))
    )
    expected = validated.filter("status = 'valid'").drop("event_id")
    expected = expected.withColumnsRenamed(
        {"assigned_id": "event_id", "record_id": "message_id"}
    )
    assert_same_rows(
        decoded.select("message_id", *PAYMENT_FIELDS),
        expected.select("message_id", *PAYMENT_FIELDS),
    )

    rows = collect_rows(received, "received_at", "record_id")
    assert len({(row["message_key"], row["partition_no"]) for row in rows}) == len(
        {row["message_key"] for row in rows}
    )
    for partition_dir in {
        Path(path.removeprefix("file://")).parent for path in published.inputFiles()
    }:
        stored = [
            row
            for path in sorted(partition_dir.glob("*.parquet"))
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        expected_ids = [
            row["record_id"]
            for row in rows
            if partition_dir.name == f"partition_no={row['partition_no']}"
        ]
        assert [(row["partition_offset"], row["record_id"]) for row in stored] == list(
            enumerate(expected_ids)
        )


def test_latest_labels_ignore_nulls_and_prefer_fraud_on_ties(work):
    pre_epoch = at().replace(year=1960)
    history = {
        1: [(1, at()), (0, at(hours=1)), (None, at(hours=2))],
        2: [(0, pre_epoch), (1, pre_epoch)],
        3: [(None, at())],
    }
    outcomes = work.frame(
        FRAUD_OUTCOMES,
        [make_outcome(event, *entry) for event in history for entry in history[event]],
    )
    assert collect_rows(get_latest_labels(outcomes), "event_id") == [
        make_outcome(1, 0, at(hours=1)),
        make_outcome(2, 1, pre_epoch),
    ]


def test_merge_moves_payment_between_date_partitions_without_rewriting_others(
    spark, work
):
    archived = [
        make_payment(1, at(days=-3)),
        make_payment(2, at(days=-2)),
        make_payment(3, at(days=-2), event_id=None),
    ]
    archive_path = work.add(CARD_TRANSACTIONS, [*archived, make_payment(4, None)])
    newer = [
        make_message(11, event_id="event-1", received_at=at(hours=2)),
        make_message(12, event_id="event-2", amount=-1),
    ]
    older = [
        make_message(10, event_id="event-1", received_at=at(hours=1)),
        make_message(13, without=["event_id"]),
    ]
    for i, batch in enumerate((newer, older, newer + older)):
        feed_path = Workspace(spark, work.root / f"feed-{i}").add(RAW_MESSAGES, batch)
        merged = merge_offline_store(
            spark, archive_path, feed_path, work / "table", work / "quarantine"
        )
    actual = merged.select("source_id", F.col("event_date").cast("string"))
    assert sorted(actual.collect()) == [
        (2, "2025-04-12"),
        (3, "2025-04-12"),
        (11, "2025-04-15"),
        (13, "2025-04-15"),
    ]
    assert (
        VersionedTable(spark, work / "table")
        .current_folders()["2025-04-12"]
        .startswith("table_version=0")
    )
    assert spark.read.parquet(work / "quarantine/live").count() == 1
    assert (
        VersionedTable(spark, work / "quarantine/archive").read().first().reason
        == "missing_field"
    )


def test_boundary_timestamps_round_trip_through_all_stores(spark, work):
    timestamps = [
        "0001-01-01T00:00:00+14:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59.999999-12:00",
    ]
    feed_path = work.add(
        RAW_MESSAGES, [make_message(i, timestamp=ts) for i, ts in enumerate(timestamps)]
    )
    profile_paths = work.add(CARD_STATS, []), work.add(MERCHANT_STATS, [])
    expected = [
        (f"event-{i}", to_micros(datetime.fromisoformat(ts)))
        for i, ts in enumerate(timestamps)
    ]
    for stored in (
        merge_offline_store(
            spark,
            work.add(CARD_TRANSACTIONS, []),
            feed_path,
            work / "table",
            work / "quarantine",
        ),
        enrich_payments(
            spark, feed_path, *profile_paths, work / "enriched", work / "checkpoint"
        ),
    ):
        assert (
            sorted(stored.select("event_id", F.unix_micros("event_time")).collect())
            == expected
        )

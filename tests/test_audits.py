import pytest

from riskloom.jobs.audits import backtest_history, report_serving_skew
from riskloom.plans import CUTOVER
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    FRAUD_OUTCOMES,
    MERCHANT_STATS,
    MODEL_TREES,
    RAW_MESSAGES,
)
from riskloom.sources.versioned import VersionedTable
from tests.builders import at, make_message, make_payment, make_stump, make_outcome
from tests.compare import collect_rows


def test_backtest_deduplicates_payments_and_rerun_is_idempotent(spark, work):
    payments = [
        make_payment(1, at(), amount=100.0),
        make_payment(2, at(), amount=999.0, event_id="event-1"),
        make_payment(3, at(), amount=60.105),
        make_payment(4, at(), amount=0.1),
        make_payment(5, at(), amount=0.2),
        *(make_payment(i, at(), amount=70.0, event_id=None) for i in (6, 7)),
        make_payment(8, at(), amount=-1.0),
    ]
    outcomes = [
        make_outcome(1, 0, at()),
        make_outcome(1, 1, at()),
        make_outcome(3, 0, at()),
        make_outcome(4, 1, at()),
        make_outcome(5, 1, at()),
    ]
    paths = (
        work.add(CARD_TRANSACTIONS, payments),
        *(work.add(stats_table, []) for stats_table in (CARD_STATS, MERCHANT_STATS)),
        work.add(FRAUD_OUTCOMES, outcomes),
        work.add(
            MODEL_TREES,
            [
                make_stump(1, "production", "7", -1, 0),
                make_stump(2, "staging", "8", -1, 1, split_at=50.0),
            ],
        ),
        work / "backtest",
    )
    for _ in range(2):
        assert sorted(backtest_history(spark, *paths).collect()) == [
            ("production", at().date(), "7", 6, 1, 0, 1, 0, 2, 1, 100.0, 0.0, 0.3),
            ("staging", at().date(), "8", 6, 4, 3, 1, 1, 2, 0, 100.0, 60.1, 0.3),
        ]
    scores_df, quarantine_df = (
        VersionedTable(spark, work / f"backtest/{name}").read()
        for name in ("scores", "quarantine")
    )
    assert (scores_df.count(), quarantine_df.count()) == (6, 1)


def test_reports_serving_skew_from_time_zones_missing_payments_and_newer_profiles(
    spark, work
):
    def make_card_stats(day: float, risk_score: float) -> dict:
        return {
            "card_id": "card-a",
            "risk_score": risk_score,
            "event_timestamp": at(days=day),
            "created": at(days=day),
        }

    # The model flags payments from hour 12 onward. The first message's timestamp is in UTC+9.
    hour_stump = make_stump(1, "production", "7", -1, 1, split_at=12.0)
    hour_stump["nodes"][0]["feature_index"] = 1
    messages = [
        make_message(
            1, timestamp="2025-04-15T19:00:00+09:00", received_at=at(days=1, hours=10)
        ),
        make_message(
            2,
            timestamp="2025-04-15T10:00:00Z",
            card_id="card-b",
            received_at=at(days=1, hours=10),
        ),
        make_message(3, "cut off", received_at=at(days=2)),
    ]
    paths = (
        work.add(RAW_MESSAGES, messages),
        work.add(
            CARD_TRANSACTIONS,
            [
                make_payment(1, at(hours=10), amount=5.5),
                make_payment(2, at(hours=10, microseconds=-1)),
            ],
        ),
        work.add(CARD_STATS, [make_card_stats(0, 0.25), make_card_stats(1.25, 0.75)]),
        work.add(MERCHANT_STATS, []),
        work.add(MODEL_TREES, [hour_stump]),
    )
    report = collect_rows(report_serving_skew(spark, *paths, work / "skew", CUTOVER))
    assert [(row["served_date"], row["messages"]) for row in report] == [
        (CUTOVER.date(), 2)
    ] * 23
    expected_gaps = {
        "hour_of_day": 9,
        "tx_count_24h": 1,
        "amount_sum_24h": 5.5,
        "card_risk_score": 0.5,
        "is_fraud": 1,
    }
    expected_gaps["fraud_score"] = pytest.approx(0.731059 - 0.268941)
    for row in report:
        gap = expected_gaps.get(row["measure"])
        assert (row["mismatches"], row["mean_gap"], row["max_gap"]) == (
            int(gap is not None),
            gap,
            gap,
        )
    mismatches_df = VersionedTable(spark, work / "skew/mismatches").read()
    assert mismatches_df.filter("measure = 'hour_of_day'").collect() == [
        (1, "hour_of_day", 19, 10, CUTOVER.date())
    ]

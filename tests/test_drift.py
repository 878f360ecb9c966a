import math
import random
from itertools import accumulate

import pytest
from riskloom.monitoring.alerts import detect_drift_episodes
from riskloom.monitoring.fraud_rate import with_smoothed_rate
from riskloom.operators.rows import small_frame
from riskloom.plans.drift import queries
from riskloom.sources.tables import SCORED_TRANSACTIONS
from tests import brute_force
from tests.builders import at, make_decision
from tests.compare import collect_rows


@pytest.mark.parametrize("smoothing", [0.001, 0.1, 0.9])
def test_blockwise_fraud_rate_matches_sequential_ewma(work, finely_split, smoothing):
    rng = random.Random(4)
    flags = {
        "busy": [rng.random() < 0.3 for _ in range(700)] + [True] * 500 + [False] * 900,
        "idle": [False, True],
    }
    decisions = [
        make_decision(
            10_000 * len(flags[replica]) + i,
            at(seconds=i // 3),
            replica_name=replica,
            is_fraud=flag,
        )
        for replica in flags
        for i, flag in enumerate(flags[replica])
    ]
    rates = collect_rows(
        with_smoothed_rate(
            work.frame(SCORED_TRANSACTIONS, decisions + decisions[:99]), smoothing
        ),
        "decision_id",
    )
    for replica, replica_flags in flags.items():
        _, *expected = accumulate(
            replica_flags,
            lambda rate, flag: (1 - smoothing) * rate + smoothing * flag,
            initial=0,
        )
        actual = [row["fraud_rate"] for row in rates if row["replica_name"] == replica]
        assert actual == pytest.approx(expected, rel=0, abs=1e-13)
        assert actual == pytest.approx(expected, rel=1e-9, abs=1e-300)


def test_drift_gauge_is_forward_filled_across_gaps(spark):
    shares = {0: 0.3, 15: 0.35, 120: 0.5, 135: 0.1, 150: 0.9}
    readings = [(at(minutes=minute), share) for minute, share in shares.items()]
    episodes = detect_drift_episodes(
        small_frame(spark, readings, "checked_at timestamp, drift_share double")
    )
    assert [list(row.values()) for row in collect_rows(episodes, "pending_since")] == [
        [
            "FraudModelDriftHigh",
            at(minutes=15),
            "warning",
            at(minutes=25),
            at(minutes=134),
            0.5,
        ],
        [
            "FraudModelDriftCritical",
            at(minutes=120),
            "critical",
            at(minutes=125),
            at(minutes=134),
            0.5,
        ],
    ]

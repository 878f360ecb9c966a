import json
import math
import random
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from riskloom.functions.features import FEATURES
from riskloom.jobs.learning import refit_linear_model
from riskloom.learning.linear import LinearModel
from riskloom.learning.store import LearnerStore
from riskloom.operators.rows import small_frame
from riskloom.plans.learning import queries
from riskloom.sources import files
from riskloom.sources.tables import FEEDBACK_QUEUE, FRAUD_OUTCOMES, SCORED_TRANSACTIONS
from riskloom.streaming.learning import learn_online, learn_thresholds
from tests import brute_force
from tests.builders import (
    at,
    make_features,
    make_labelled_traffic,
    labels_by_event,
    delete_last_commit,
    deduplicate_rows,
    shuffled,
)
from tests.compare import collect_rows

LABELS = np.array([int(i % 12 == 5) for i in range(1200)])
FEATURE_VALUES = np.array(
    [
        list(make_features(random.Random(n), fraud).values())
        for n, fraud in enumerate(LABELS)
    ],
    dtype=float,
)
FEATURE_VALUES[:, 4] = 0.1

# Synthetic, intentionally invalid payloads.
INVALID_PAYLOADS = [
    *(None, "[]", '{"features": [1, 2'),
    *(
        json.dumps({"features": [1] * 21, "label": label})
        for label in (-1, 0.5, "1", True, None)
    ),
    *(
        json.dumps({"features": [1] * 20 + suffix, "label": 1})
        for suffix in ([], [None], ["1"], [1, 1], [[1]])
    ),
    json.dumps({"features": [1] * 20 + [7], "label": 1}).replace("7", "1e999"),
]


def add_feedback_entries(work, start: int = 0, stop: int = len(LABELS)) -> str:
    """Enqueue 300 valid entries per day, two per timestamp, plus invalid entries that sort first."""
    payloads = {
        n: json.dumps(
            {"features": FEATURE_VALUES[n].tolist(), "label": float(LABELS[n])}
        )
        for n in range(start, stop)
    }
    valid = [
        {"entry_id": n, "enqueued_at": at(days=n // 2 / 150), "payload": text}
        for n, text in payloads.items()
    ]
    invalid = [
        {"entry_id": -99 * stop - n, "enqueued_at": at(), "payload": text}
        for n, text in enumerate(INVALID_PAYLOADS)
    ]
    return work.add(FEEDBACK_QUEUE, shuffled(valid + invalid))


def build_design_matrix(values: np.ndarray, fit_values: np.ndarray) -> np.ndarray:
    scale = np.where(np.ptp(fit_values, axis=0) > 0, fit_values.std(axis=0), 1)
    return np.column_stack(
        [(values - fit_values.mean(axis=0)) / scale, np.ones(len(values))]
    )


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x @ weights))


def gradient(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    error = (probability(x, weights) - labels) * np.where(labels == 1, 50, 1)
    return error @ x / len(x) + 1e-4 * np.append(weights[:-1], 0)


def weights_by_batch(x: np.ndarray, size: int) -> list[np.ndarray]:
    history = [np.zeros(22)]
    for start in range(0, len(x), size):
        history.append(
            history[-1]
            - 0.1
            * gradient(
                x[start : start + size], LABELS[start : start + size], history[-1]
            )
        )
    return history


def test_scaler_is_fitted_on_first_100_valid_entries(spark, work):
    add_feedback_entries(work)
    standardized = np.array(
        sorted(queries.feedback_standardization(spark, work.data_dir).collect())
    )
    assert standardized[:, :2].tolist() == [list(entry) for entry in enumerate(LABELS)]
    np.testing.assert_allclose(
        standardized[:, 2:],
        build_design_matrix(FEATURE_VALUES, FEATURE_VALUES[:100])[:, :-1],
        rtol=0,
        atol=1e-10,
    )


def test_daily_steps_match_reference_gradient_descent(spark, work):
    add_feedback_entries(work)
    steps = collect_rows(queries.online_gradient_steps(spark, work.data_dir))
    expected = {
        (at(days=day).date(), term, 300): weight
        for day, weights in enumerate(
            weights_by_batch(
                build_design_matrix(FEATURE_VALUES, FEATURE_VALUES[:300]), 300
            )[1:]
        )
        for term, weight in zip([*FEATURES, "intercept"], weights, strict=True)
    }
    assert {tuple(row.values())[:3]: row["weight"] for row in steps} == pytest.approx(
        expected, rel=0, abs=1e-10
    )


def test_refit_minimizes_reported_objective(spark, work):
    add_feedback_entries(work)
    terms = {
        row["term"]: row
        for row in collect_rows(queries.linear_model_refit(spark, work.data_dir))
    }
    weights = np.array([terms[term]["weight"] for term in [*FEATURES, "intercept"]])
    x = build_design_matrix(FEATURE_VALUES, FEATURE_VALUES)
    losses = np.where(
        LABELS == 1, 50 * np.logaddexp(0, -x @ weights), np.logaddexp(0, x @ weights)
    )
    assert terms["amount"]["objective"] == pytest.approx(
        losses.mean() + 5e-5 * weights[:-1] @ weights[:-1]
    )
    assert np.abs(gradient(x, LABELS, weights)).max() < 1e-4
    assert [terms[term]["spread"] for term in ("pos_type_encoded", "intercept")] == [
        1,
        1,
    ]


def test_refit_requires_both_classes_and_warm_starts_online_learning(spark, work):
    queue_path = add_feedback_entries(work, 0, 5)
    assert refit_linear_model(spark, queue_path, work / "state").isEmpty()
    add_feedback_entries(work, 5, 90)
    refit_linear_model(spark, queue_path, work / "state")
    scores = learn_online(
        spark, queue_path, work / "state", work / "output", work / "checkpoint"
    )
    assert brute_force.roc_auc(scores.select("online_score", "label").collect()) == 1


def test_entries_are_scored_before_model_update(spark, work):
    add_feedback_entries(work)
    scored = collect_rows(
        queries.online_learning_stream_job(spark, work.data_dir), "entry_id"
    )
    assert [row["batch_no"] for row in scored] == [i // 100 + 1 for i in range(1200)]
    x = build_design_matrix(FEATURE_VALUES, FEATURE_VALUES[:100])
    weights = weights_by_batch(x, 100)
    expected = [probability(x[i], weights[i // 100]) for i in range(1200)]
    assert [row["online_score"] for row in scored] == pytest.approx(expected)
    assert (
        brute_force.roc_auc((row["online_score"], row["label"]) for row in scored[600:])
        > 0.9
    )


def test_weights_are_flushed_per_folder(spark, work, monkeypatch):
    row_counts = []

    def spy_small_frame(session, rows, schema):
        row_counts.append(len(rows))
        return small_frame(session, rows, schema)

    monkeypatch.setattr("riskloom.streaming.learning.small_frame", spy_small_frame)
    monkeypatch.setattr("riskloom.streaming.learning._ENTRIES_PER_FOLDER", 300)
    scores = learn_online(
        spark,
        add_feedback_entries(work),
        work / "state",
        work / "output",
        work / "checkpoint",
    )
    x = build_design_matrix(FEATURE_VALUES, FEATURE_VALUES[:100])
    weights = weights_by_batch(x, 100)
    expected = [probability(x[i], weights[i // 100]) for i in range(1200)]
    assert [
        row["online_score"] for row in collect_rows(scores, "entry_id")
    ] == pytest.approx(expected)
    assert max(row_counts) == 3


def test_small_batches_do_not_trigger_separate_spark_jobs(spark, work, monkeypatch):
    monkeypatch.setattr(
        LinearModel,
        "objective",
        lambda *_: pytest.fail("a small batch got a job of its own"),
    )
    learn_online(
        spark,
        add_feedback_entries(work),
        work / "state",
        work / "output",
        work / "checkpoint",
        batch_size=20,
    )
    model, _ = LearnerStore(spark, work / "state").load()
    assert model.updates == 60
    assert model.weights == pytest.approx(
        weights_by_batch(build_design_matrix(FEATURE_VALUES, FEATURE_VALUES[:20]), 20)[
            -1
        ]
    )


def test_partial_batches_are_buffered_and_replay_is_idempotent(spark, work):
    paths = work / "state", work / "output", work / "checkpoint"
    for start, stop in ((0, 60), (60, 230), (230, 260)):
        scores = learn_online(spark, add_feedback_entries(work, start, stop), *paths)
        delete_last_commit(work / "checkpoint")
    assert Counter(row["batch_no"] for row in collect_rows(scores)) == {
        1: 115,
        2: 115,
        3: 30,
    }
    model, pending_df = LearnerStore(spark, work / "state").load()
    assert model.weights == pytest.approx(
        weights_by_batch(
            build_design_matrix(FEATURE_VALUES[:230], FEATURE_VALUES[:115]), 115
        )[-1]
    )
    assert pending_df.count() == 30
    updates = spark.read.parquet(work / "output/updates").select(
        "update_count", "batch_size"
    )
    assert sorted(updates.collect()) == [(1, 115), (2, 115)]

    # Simulate a corrupted state file.
    max(Path(work / "state").glob("*/_table.json")).write_text("{ torn")
    assert LearnerStore(spark, work / "state").serving_model().updates == 0


def test_batch_size_determines_update_count(spark, work):
    scores = learn_online(
        spark,
        add_feedback_entries(work),
        work / "state",
        work / "output",
        work / "checkpoint",
        batch_size=400,
    )
    assert Counter(row["batch_no"] for row in collect_rows(scores)) == {
        1: 400,
        2: 400,
        3: 400,
    }


def test_storage_error_propagates_instead_of_resetting_learner(
    spark, work, monkeypatch
):
    store = LearnerStore(spark, work / "state")
    store.save(LinearModel.untrained())
    monkeypatch.setattr(
        files,
        "read_text",
        lambda spark, _: files.exists(spark, "unreachable://store/state"),
    )
    with pytest.raises(Py4JJavaError):
        store.load()


@pytest.mark.parametrize("entries", [1200, 99, 0])
def test_logged_decisions_are_rescored_with_online_model_or_fallback(
    spark, work, entries
):
    add_feedback_entries(work, stop=entries)
    decisions, outcomes = make_labelled_traffic(400, range(24))
    work.add(SCORED_TRANSACTIONS, decisions)
    work.add(FRAUD_OUTCOMES, outcomes)
    scored = collect_rows(
        queries.online_model_scoring(spark, work.data_dir), "decision_id"
    )
    has_all_features = [
        len(brute_force.sorted_finite_values(row[name] for name in FEATURES)) == 21
        for row in deduplicate_rows(decisions, "decision_id")
    ]
    assert [row["used_fallback"] for row in scored] == [
        not (is_complete and entries) for is_complete in has_all_features
    ]
    assert {row["online_score"] for row in scored if row["used_fallback"]} == {0.5}
    auc = brute_force.roc_auc(
        (row["online_score"], row["actual_label"])
        for row in scored
        if not row["used_fallback"]
    )
    assert auc > 0.9 if entries else auc is None


class ReferenceLinUCB:
    THRESHOLDS = [(30 + 5 * arm) / 100 for arm in range(9)]
    REWARDS = {(1, True): 1, (1, False): -2, (0, True): -0.5, (0, False): 0.1}

    def __init__(self):
        self.a = [np.eye(4) for _ in range(9)]
        self.b = [np.zeros(4) for _ in range(9)]

    @staticmethod
    def context(hour: int, category: int | None, score: float) -> np.ndarray:
        angle = 2 * math.pi * hour / 24
        return np.array(
            [
                math.sin(angle),
                math.cos(angle),
                1 if category is None else category / 8,
                score,
            ]
        )

    def learn(self, arm: int, x: np.ndarray, label: int, flagged: bool) -> None:
        self.a[arm] += np.outer(x, x)
        self.b[arm] += self.REWARDS[label, flagged] * x

    def choose(self, x: np.ndarray) -> tuple[int, float, float]:
        means = [x @ np.linalg.solve(a, b) for a, b in zip(self.a, self.b, strict=True)]
        bounds = [
            mean + 1.5 * math.sqrt(x @ np.linalg.solve(a, x))
            for mean, a in zip(means, self.a, strict=True)
        ]
        arm = next(
            arm for arm, bound in enumerate(bounds) if bound >= max(bounds) - 1e-9
        )
        return arm, max(bounds), means[arm]


@pytest.fixture
def history(work) -> list[dict]:
    """Return deduplicated decisions, each with its context vector `x` and `label` (None if unlabelled)."""
    decisions, outcomes = make_labelled_traffic(700, range(3, 20, 4))
    decisions[0]["merchant_category_encoded"] = None
    work.add(SCORED_TRANSACTIONS, decisions)
    work.add(FRAUD_OUTCOMES, outcomes)
    labels = labels_by_event(outcomes)
    rows = deduplicate_rows(decisions, "decision_id")
    for row in rows:
        x = ReferenceLinUCB.context(
            row["scored_at"].hour, row["merchant_category_encoded"], row["fraud_score"]
        )
        row.update(x=x, label=labels.get(row["event_id"]))
    return rows


def train_reference_bandit(history: list[dict]) -> ReferenceLinUCB:
    bandit = ReferenceLinUCB()
    for row in history:
        if row["label"] is not None:
            arm = np.argmin(
                np.abs(np.array(bandit.THRESHOLDS) - (row["chosen_threshold"] or 0.5))
            )
            bandit.learn(arm, row["x"], row["label"], row["is_fraud"])
    return bandit


def test_threshold_choices_and_policy_match_reference_bandit(spark, work, history):
    bandit = train_reference_bandit(history)
    choices = sorted(queries.bandit_threshold_choice(spark, work.data_dir).collect())
    for row, choice in zip(history, choices, strict=True):
        arm, bound, _ = bandit.choose(row["x"])
        assert choice[1:] == (
            bandit.THRESHOLDS[arm],
            pytest.approx(bound),
            row["fraud_score"] >= bandit.THRESHOLDS[arm],
        )
    policy = queries.bandit_policy_table(spark, work.data_dir).collect()
    assert len({row[:2] for row in policy}) == len(policy) == 216
    for category, hour, *actual in policy:
        arm, bound, mean = bandit.choose(bandit.context(hour, category, 0.5))
        assert actual == pytest.approx([bandit.THRESHOLDS[arm], bound, mean])


def test_bandit_replay_updates_only_at_end_of_each_hour(spark, work, history):
    bandit, expected = ReferenceLinUCB(), {}
    labelled = sorted(
        (row for row in history if row["label"] is not None),
        key=lambda row: row["scored_at"],
    )
    for hour, rows in groupby(labelled, lambda row: row["scored_at"].hour):
        for row, arm in [(row, bandit.choose(row["x"])[0]) for row in rows]:
            flags = (
                row["fraud_score"] >= bandit.THRESHOLDS[arm],
                row["fraud_score"] >= 0.5,
            )
            bandit.learn(arm, row["x"], row["label"], flags[0])
            metrics = np.array(
                [1, flags[0], *(bandit.REWARDS[row["label"], flag] for flag in flags)]
            )
            expected[at(hours=hour), arm] = (
                expected.get((at(hours=hour), arm), 0) + metrics
            )
    replayed = [
        list(row.values())
        for row in collect_rows(
            queries.bandit_replay(spark, work.data_dir), "hour_start", "arm"
        )
    ]
    assert replayed == [
        [*key, *np.round(totals, 1)] for key, totals in sorted(expected.items())
    ]
    assert replayed[0][1] == 0 and replayed[1][0] > replayed[0][0]


def make_live_request(request_id: int, **body) -> dict:
    payload = json.dumps({"event_id": f"event-{request_id}", **body})
    return {
        "request_id": request_id,
        "received_at": at(days=1, hours=request_id),
        "payload": payload,
    }

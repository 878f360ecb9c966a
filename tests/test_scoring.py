import json
import math

import pytest

from riskloom.functions.features import FEATURES
from riskloom.jobs.scoring import rescore_decisions, score_requests
from riskloom.models import forest
from riskloom.models.registry import ModelRegistry, NoPreviousVersion, load_model
from riskloom.plans.scoring import queries
from riskloom.sources.tables import MODEL_TREES, SCORED_TRANSACTIONS, SCORING_REQUESTS
from riskloom.sources.versioned import VersionedTable
from tests.builders import at, make_decision, make_stump
from tests.compare import collect_rows

MODELS = [
    make_stump(1, "production", "7", -2, 0),
    make_stump(2, "staging", "8", -1, 3),
    make_stump(3, "quantized", "7", -9, 9),
]


def add_scoring_requests(work, bodies: list, first_id: int = 0) -> str:
    payloads = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    rows = [
        {"request_id": n, "received_at": at(hours=5), "payload": text}
        for n, text in enumerate(payloads, first_id)
    ]
    return work.add(SCORING_REQUESTS, rows)


def test_tree_splits_use_float32_and_route_missing_values(work):
    single_leaf_tree = {
        **make_stump(2, "production", "1", 0, 0),
        "nodes": [{"leaf_value": 1.0}],
    }
    model = forest.load_forest(
        work.frame(
            MODEL_TREES,
            [make_stump(1, "production", "1", -3, -1, 0.1), single_leaf_tree],
        )
    )
    cases = {
        0.09: False,
        -math.inf: False,
        0.1: True,
        0.099_999_999_9: True,
        None: True,
        math.nan: True,
        1e300: True,
    }
    decisions = work.frame(
        SCORED_TRANSACTIONS,
        [make_decision(n, at(), amount=amount) for n, amount in enumerate(cases)],
    )
    scored = collect_rows(
        forest.with_decisions(decisions.select("decision_id", *FEATURES), model),
        "decision_id",
    )
    assert [row["is_fraud"] for row in scored] == list(cases.values())
    assert {row["fraud_score"] for row in scored} == {0.5, 0.119203}


def test_load_forest_rejects_unknown_or_oversized_model(work, monkeypatch):
    trees = work.frame(MODEL_TREES, MODELS)
    with pytest.raises(LookupError, match="champion"):
        forest.load_forest(trees, "champion")
    monkeypatch.setattr(forest, "MAX_NODES", 2)
    with pytest.raises(ValueError, match="3 nodes"):
        forest.load_forest(trees, "production")


def test_rerun_writes_only_new_requests(spark, work):
    paths = (
        add_scoring_requests(work, [{"amount": 500}, "?"]),
        work.add(MODEL_TREES, MODELS),
        work / "output",
    )
    score_requests(spark, *paths)
    add_scoring_requests(work, [{"amount": 5}], first_id=2)
    responses = score_requests(spark, *paths, alias="staging", threshold=0.25)
    assert sorted(responses.drop("fraud_score").collect()) == [
        (0, 200, "", True, "7"),
        (1, 400, None, None, None),
        (2, 200, "", True, "8"),
    ]
    stored = collect_rows(
        SCORED_TRANSACTIONS.read(spark, work / "output/decisions"), "decision_id"
    )
    assert [(row["amount"], row["chosen_threshold"]) for row in stored] == [
        (500, None),
        (5, 0.25),
    ]
    assert all(
        row["inference_latency_ms"] > 0 and row["scored_at"] == at(hours=5)
        for row in stored
    )
    assert spark.read.parquet(work / "output/quarantine").first().error == "malformed"


def test_rescoring_keeps_one_score_per_decision_and_version(spark, work):
    source_paths = work.add(
        SCORED_TRANSACTIONS, [make_decision(1, at(), amount=500.0)] * 2
    ), work.add(MODEL_TREES, MODELS)
    for alias in ("production", "staging", "staging"):
        rescore_decisions(spark, *source_paths, work / "scores", alias)
    stored = (
        VersionedTable(spark, work / "scores")
        .read()
        .select("new_model_version", "new_score")
    )
    assert sorted(stored.collect()) == [("7", 0.5), ("8", 0.952574)]


def test_rollbacks_undo_promotions_in_reverse_order(spark, work):
    registry = ModelRegistry(spark, work / "registry").adopt(
        work.frame(MODEL_TREES, MODELS)
    )
    assert load_model(spark, registry.location, "production").leaf_value.tolist() == [
        0,
        -2,
        0,
    ]
    registry.promote("8", at(hours=1))
    assert load_model(spark, registry.location, "production").version == "8"
    with pytest.raises(LookupError, match="no version"):
        registry.promote("9", at(hours=2))
    registry.adopt(work.frame(MODEL_TREES, [make_stump(9, "candidate", "9", 0, 0)]))
    assert registry.promote("9", at(hours=2)).replaced_version == "8"
    with pytest.raises(ValueError, match="cannot be rewritten"):
        registry.roll_back(at(hours=1))
    assert [registry.roll_back(at(hours=3)).model_version for _ in range(2)] == [
        "8",
        "7",
    ]
    with pytest.raises(NoPreviousVersion):
        registry.roll_back(at(hours=4))
    registry.stage("9", at(hours=5))
    assert registry.stage("8", at(hours=4)).effective_at == at(hours=5)
    with registry.new_version() as (version, _):
        assert version == "10"

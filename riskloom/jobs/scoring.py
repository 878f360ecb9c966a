"""Batch scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import utc_date
from riskloom.functions.features import FRAUD_THRESHOLD
from riskloom.models.forest import PRODUCTION, with_decisions
from riskloom.models.registry import load_model
from riskloom.models.requests import (
    accepted_requests,
    decode_requests,
    rejected_requests,
    request_features,
)
from riskloom.models.rescoring import rescore
from riskloom.operators.concurrent import side_by_side
from riskloom.operators.rows import union_by_name
from riskloom.operators.skew import spread
from riskloom.sources.scored import SCORED_DATE, as_decision_log, response
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.sinks import insert_missing_rows, read_output
from riskloom.sources.tables import SCORED_TRANSACTIONS, SCORING_REQUESTS
from riskloom.sources.versioned import VersionedTable


def score_requests(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    alias: str = PRODUCTION,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Score requests and write them idempotently to `decisions` or `quarantine` under `output`.

    `models` is the path to a registry or a model trees table. Each decision is stored with its JSON
    `response`. Returns the outcome of every stored request.
    """
    decisions_path = f"{output}/decisions"
    quarantine_path = f"{output}/quarantine"
    forest = load_model(spark, models, alias)
    decoded_df = checkpoint_reliably(
        request_features(
            decode_requests(spread(SCORING_REQUESTS.read(spark, requests)))
        )
    )
    rejected_df = rejected_requests(decoded_df).withColumn(
        "received_date", utc_date("received_at")
    )
    scored_df = with_decisions(accepted_requests(decoded_df), forest, threshold)
    decision_log_df = as_decision_log(
        scored_df, "request_id", "batch", threshold, keep=[response()]
    )
    side_by_side(
        spark,
        lambda: insert_missing_rows(
            rejected_df, quarantine_path, "request_id", "received_date"
        ),
        lambda: insert_missing_rows(
            decision_log_df, decisions_path, "decision_id", SCORED_DATE
        ),
    )
    responses_df = read_output(spark, decisions_path).select(
        F.col("decision_id").alias("request_id"),
        F.lit(200).alias("http_status"),
        "event_id",
        "fraud_score",
        "is_fraud",
        "model_version",
    )
    return union_by_name(
        responses_df,
        read_output(spark, quarantine_path).select(
            "request_id", F.lit(400).alias("http_status")
        ),
    )


def rescore_decisions(
    spark: SparkSession,
    decisions: str,
    models: str,
    table: str,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Rescore logged decisions and upsert the scores by decision ID and model version."""
    forest = load_model(spark, models, alias)
    scores_df = rescore(SCORED_TRANSACTIONS.read(spark, decisions), forest)
    updates_df = scores_df.withColumn(SCORED_DATE, utc_date("scored_at")).drop(
        "scored_at"
    )
    merged_df = (
        VersionedTable(spark, table, SCORED_DATE)
        .upsert(updates_df, ["decision_id", "new_model_version"])
        .read()
    )
    return merged_df.filter(F.col("new_model_version") == forest.version).drop(
        SCORED_DATE
    )

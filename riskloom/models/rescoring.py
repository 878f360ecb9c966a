"""Rescore logged decisions with another model or a weighted ensemble."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.features import FEATURES, FRAUD_THRESHOLD
from riskloom.models.forest import Forest, round_score, with_decisions
from riskloom.operators.rows import deduplicate_by_id

PRIMARY_WEIGHT = 0.8


def rescore(scored: DataFrame, forest: Forest) -> DataFrame:
    """Score each decision's logged features with another model and report whether the fraud flag would change."""
    original_cols = F.col("fraud_score").alias("old_score"), F.col("is_fraud").alias(
        "was_fraud"
    )
    decisions = deduplicate_by_id(
        scored, "decision_id", "event_id", "scored_at", *original_cols, *FEATURES
    )
    return with_decisions(decisions, forest).select(
        "decision_id",
        "event_id",
        "scored_at",
        "old_score",
        F.col("fraud_score").alias("new_score"),
        F.col("is_fraud").alias("new_is_fraud"),
        F.col("model_version").alias("new_model_version"),
        (F.col("is_fraud") != F.col("was_fraud")).alias("flag_changed"),
    )


def ensemble_score(primary_weight: float = PRIMARY_WEIGHT) -> Column:
    """Return the weighted average of the tree and online scores, or the tree score if the online score is null."""
    # Round away floating-point error: 1 - 0.8 is not exactly 0.2.
    online_weight = round(1 - primary_weight, 12)
    weighted_score = primary_weight * F.col("fraud_score") + online_weight * F.col(
        "online_model_score"
    )
    return round_score(F.coalesce(weighted_score, "fraud_score"))


def blend_scores(
    scored: DataFrame, primary_weight: float = PRIMARY_WEIGHT
) -> DataFrame:
    """Compute each decision's ensemble score and report whether the fraud flag would change."""
    score = ensemble_score(primary_weight)
    is_flagged = score >= FRAUD_THRESHOLD
    return deduplicate_by_id(
        scored,
        "decision_id",
        "event_id",
        "fraud_score",
        "online_model_score",
        "is_fraud",
    ).select(
        "decision_id",
        "event_id",
        score.alias("ensemble_score"),
        is_flagged.alias("ensemble_is_fraud"),
        (is_flagged != F.col("is_fraud")).alias("flag_changed"),
    )

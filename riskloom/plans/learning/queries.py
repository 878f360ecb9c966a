"""Queries for the online linear model and the threshold bandit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.learning import (
    refit_linear_model,
    score_with_online_model,
    standardize_feedback,
)
from riskloom.learning import bandit
from riskloom.learning.feedback import compute_batch_metrics, parse_valid_entries
from riskloom.learning.linear import compute_daily_weights
from riskloom.operators.skew import spread
from riskloom.payments.labels import with_labels
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import FEEDBACK_QUEUE, FRAUD_OUTCOMES, SCORED_TRANSACTIONS
from riskloom.streaming.joins import match_delayed_labels
from riskloom.streaming.learning import learn_online, learn_thresholds


def _load_feedback_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_entries(spread(FEEDBACK_QUEUE.load(spark, data_dir)))


def _load_labelled_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    played_arms = bandit.infer_played_arms(SCORED_TRANSACTIONS.load(spark, data_dir))
    return with_labels(played_arms, FRAUD_OUTCOMES.load(spark, data_dir))


def _train_bandit(spark: SparkSession, data_dir: str) -> bandit.Bandit:
    return bandit.Bandit.untrained().after_learning(
        _load_labelled_arms(spark, data_dir)
    )


def delayed_label_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each decision to the fraud outcomes recorded within the following seven days."""
    work_dir = new_scratch_folder(spark, "delayed-labels")
    sources = SCORED_TRANSACTIONS.under(data_dir), FRAUD_OUTCOMES.under(data_dir)
    matches = match_delayed_labels(
        spark, *sources, f"{work_dir}/output", f"{work_dir}/checkpoint"
    )
    key_columns = "decision_id", "labelled_at", "actual_label"
    return matches.select(
        *key_columns, "event_id", "fraud_score", "is_fraud", "delay_us"
    )


def feedback_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, time and fraud rate of each batch of 100 feedback entries."""
    return compute_batch_metrics(_load_feedback_entries(spark, data_dir))


def feedback_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the feedback queue using a scaler fitted on its first batch."""
    work_dir = new_scratch_folder(spark, "standardization")
    return standardize_feedback(
        spark,
        FEEDBACK_QUEUE.under(data_dir),
        f"{work_dir}/scaler",
        f"{work_dir}/output",
    )


def online_gradient_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's weights after one gradient step on each day's feedback."""
    return compute_daily_weights(_load_feedback_entries(spark, data_dir))


def linear_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the linear model to convergence on all feedback."""
    return refit_linear_model(
        spark, FEEDBACK_QUEUE.under(data_dir), new_scratch_folder(spark, "linear-model")
    )


def online_learning_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feedback entry before the model trains on its batch (prequential evaluation)."""
    work_dir = new_scratch_folder(spark, "online-learning")
    return learn_online(
        spark,
        FEEDBACK_QUEUE.under(data_dir),
        f"{work_dir}/state",
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )


def online_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the online model on the full feedback queue, then score each logged decision and left-join its label."""
    work_dir = new_scratch_folder(spark, "online-scoring")
    learn_online(
        spark,
        FEEDBACK_QUEUE.under(data_dir),
        f"{work_dir}/state",
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )
    scores = score_with_online_model(
        spark,
        SCORED_TRANSACTIONS.under(data_dir),
        f"{work_dir}/state",
        f"{work_dir}/scores",
    )
    return with_labels(scores, FRAUD_OUTCOMES.load(spark, data_dir), "left").drop(
        "event_id"
    )


def bandit_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bandit arm, context and reward for each labelled decision."""
    reward = bandit.reward(F.col("is_fraud")).alias("reward")
    return _load_labelled_arms(spark, data_dir).select(
        "decision_id", "actual_label", "arm", *bandit.CONTEXT_FEATURES, reward
    )


def bandit_learning_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the bandit on the fraud outcome stream and return its final state."""
    work_dir = new_scratch_folder(spark, "bandit")
    sources = FRAUD_OUTCOMES.under(data_dir), SCORED_TRANSACTIONS.under(data_dir)
    return learn_thresholds(
        spark, *sources, f"{work_dir}/state", f"{work_dir}/checkpoint"
    )


def bandit_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold the trained bandit selects for each decision and the resulting fraud flag."""
    contexts = bandit.build_decision_contexts(SCORED_TRANSACTIONS.load(spark, data_dir))
    selected_arms = _train_bandit(spark, data_dir).choose(contexts)
    return selected_arms.select(
        "decision_id",
        "threshold",
        "upper_bound",
        bandit.reaches_threshold().alias("flagged"),
    )


def bandit_policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained bandit's preferred threshold by merchant category and hour."""
    return bandit.build_policy_table(spark, _train_bandit(spark, data_dir))


def bandit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an hourly backtest of the bandit against the fixed threshold."""
    contexts = bandit.build_decision_contexts(
        SCORED_TRANSACTIONS.load(spark, data_dir), "event_id"
    )
    return bandit.replay(with_labels(contexts, FRAUD_OUTCOMES.load(spark, data_dir)))

"""Queries for parsing and scoring requests and decisions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.features import feature_vector
from riskloom.jobs.audits import backtest_history, report_serving_skew
from riskloom.jobs.scoring import rescore_decisions, score_requests
from riskloom.learning.bandit import Bandit, infer_played_arms
from riskloom.learning.feedback import (
    QUEUE_ORDER,
    in_feedback_sample,
    parse_valid_entries,
)
from riskloom.learning.linear import train_daily_models
from riskloom.learning.store import LearnerStore
from riskloom.models.forest import STAGING
from riskloom.models.registry import ModelRegistry
from riskloom.models.rescoring import blend_scores
from riskloom.operators.ordered import number_rows
from riskloom.operators.skew import spread
from riskloom.payments.labels import with_labels
from riskloom.plans import CUTOVER
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    FEEDBACK_QUEUE,
    FRAUD_OUTCOMES,
    MERCHANT_STATS,
    MODEL_TREES,
    RAW_MESSAGES,
    SCORED_TRANSACTIONS,
    SCORING_REQUESTS,
    SHADOW_RESULTS,
)
from riskloom.sources.versioned import save
from riskloom.streaming.payments import score_raw_payments
from riskloom.streaming.results import publish_results

SHADOW_RATIO = 0.25
FEEDBACK_RATE = 0.5
PROMOTED_AT = CUTOVER + timedelta(days=1)
ROLLED_BACK_AT = CUTOVER + timedelta(days=2)


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's response to each scoring request."""
    input_paths = SCORING_REQUESTS.under(data_dir), MODEL_TREES.under(data_dir)
    return score_requests(spark, *input_paths, new_scratch_folder(spark, "scoring"))


def batch_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore logged decisions with the current production model and report whether each fraud flag would change."""
    input_paths = SCORED_TRANSACTIONS.under(data_dir), MODEL_TREES.under(data_dir)
    return rescore_decisions(
        spark, *input_paths, new_scratch_folder(spark, "rescoring")
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the tree model and online model scores for each logged decision."""
    return blend_scores(SCORED_TRANSACTIONS.load(spark, data_dir))


def raw_to_scored_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and score the live feed's raw JSON payments in a single stream."""
    scratch_dir = new_scratch_folder(spark, "live-path")
    input_paths = [
        table.under(data_dir)
        for table in (RAW_MESSAGES, CARD_STATS, MERCHANT_STATS, MODEL_TREES)
    ]
    decisions = score_raw_payments(
        spark,
        *input_paths,
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
        profiles_at=CUTOVER,
    )
    message_id = F.col("decision_id").alias("message_id")
    return decisions.select(
        message_id, "card_id", "event_time", "fraud_score", "is_fraud", "model_version"
    )


def result_topics_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each decision and shadow result to its topic as a JSON message."""
    scratch_dir = new_scratch_folder(spark, "result-topics")
    input_paths = SCORED_TRANSACTIONS.under(data_dir), SHADOW_RESULTS.under(data_dir)
    return publish_results(
        spark, *input_paths, f"{scratch_dir}/topics", f"{scratch_dir}/checkpoint"
    )


def training_serving_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feature, the score and the fraud flag differ between training and serving, per day."""
    tables = RAW_MESSAGES, CARD_TRANSACTIONS, CARD_STATS, MERCHANT_STATS, MODEL_TREES
    input_paths = [table.under(data_dir) for table in tables]
    return report_serving_skew(
        spark,
        *input_paths,
        new_scratch_folder(spark, "serving-skew"),
        profiles_at=CUTOVER,
    )


def history_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the production and staging models on the archive, reporting fraud caught and missed per day."""
    tables = CARD_TRANSACTIONS, CARD_STATS, MERCHANT_STATS, FRAUD_OUTCOMES, MODEL_TREES
    return backtest_history(
        spark,
        *[table.under(data_dir) for table in tables],
        new_scratch_folder(spark, "backtest"),
    )

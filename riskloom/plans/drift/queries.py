"""Queries for drift, data quality and fraud rate monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import timestamp_literal
from riskloom.functions.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from riskloom.monitoring.alerts import detect_drift_episodes, detect_fraud_rate_episodes
from riskloom.monitoring.fraud_rate import round_rate, with_smoothed_rate
from riskloom.operators.rows import deduplicate_by_id
from riskloom.operators.skew import spread
from riskloom.plans import CUTOVER
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import SCORED_TRANSACTIONS, TRAINING_ROWS
from riskloom.streaming.metrics import track_fraud_rate, track_target_drift


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(TRAINING_ROWS.load(spark, data_dir))


def target_psi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly target drift (PSI) between the flagged payment rate and the training fraud rate."""
    work_dir = new_scratch_folder(spark, "target-drift")
    sources = SCORED_TRANSACTIONS.under(data_dir), TRAINING_ROWS.under(data_dir)
    return track_target_drift(
        spark, *sources, f"{work_dir}/output", f"{work_dir}/checkpoint"
    )


def fraud_rate_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential moving average of each replica's fraud rate after every decision."""
    rates = with_smoothed_rate(SCORED_TRANSACTIONS.load(spark, data_dir))
    return rates.withColumn("fraud_rate", round_rate(F.col("fraud_rate")))


def fraud_rate_gauge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's counters and smoothed fraud rate at the end of the decision stream."""
    work_dir = new_scratch_folder(spark, "fraud-rate")
    return track_fraud_rate(
        spark,
        SCORED_TRANSACTIONS.under(data_dir),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )


def fraud_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert episodes in which a replica's smoothed fraud rate stayed above 15%."""
    return detect_fraud_rate_episodes(SCORED_TRANSACTIONS.load(spark, data_dir))

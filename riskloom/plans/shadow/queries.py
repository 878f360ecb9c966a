"""Queries for shadow models and the model lifecycle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import MINUTE
from riskloom.jobs.rollout import promote_shadow_models
from riskloom.models.registry import ModelRegistry
from riskloom.plans import CUTOVER
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import (
    FRAUD_OUTCOMES,
    MODEL_TREES,
    REQUEST_OUTCOMES,
    SCORED_TRANSACTIONS,
    SCORING_REQUESTS,
    SHADOW_RESULTS,
    TRAINING_ROWS,
)
from riskloom.streaming.joins import match_shadow_results


def shadow_deadline_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each decision to its shadow result if the result arrived within 100 ms."""
    scratch_dir = new_scratch_folder(spark, "shadow-deadline")
    input_paths = SCORED_TRANSACTIONS.under(data_dir), SHADOW_RESULTS.under(data_dir)
    return match_shadow_results(
        spark, *input_paths, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
    )


def shadow_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion decision for each shadow model version as of the cutover."""
    scratch_dir = new_scratch_folder(spark, "promotion")
    input_paths = [
        table.under(data_dir)
        for table in (SHADOW_RESULTS, SCORED_TRANSACTIONS, FRAUD_OUTCOMES)
    ]
    return promote_shadow_models(
        spark, *input_paths, f"{scratch_dir}/registry", f"{scratch_dir}/runs", CUTOVER
    )

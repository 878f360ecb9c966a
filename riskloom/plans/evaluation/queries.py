"""Queries for model evaluation and comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import format_utc_hour
from riskloom.models.forest import PRODUCTION, load_forests
from riskloom.operators.skew import spread
from riskloom.payments.labels import get_labelled_decisions
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import (
    FRAUD_OUTCOMES,
    MODEL_TREES,
    SCORED_TRANSACTIONS,
    TRAINING_ROWS,
)

# Maximum allowed score difference between each converted model and the production model.
SCORE_TOLERANCES = {"exported": 1e-4, "quantized": 2e-2}


def _load_labelled_decisions(
    spark: SparkSession, data_dir: str, *extra_columns: Column
) -> DataFrame:
    tables = SCORED_TRANSACTIONS.load(spark, data_dir), FRAUD_OUTCOMES.load(
        spark, data_dir
    )
    return get_labelled_decisions(
        *tables, "model_version", "fraud_score", *extra_columns
    )

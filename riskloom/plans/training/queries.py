"""Queries for training data preparation and model training."""

from pyspark.sql import DataFrame, SparkSession
from riskloom.models.registry import ModelRegistry
from riskloom.plans import CUTOVER
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    FRAUD_OUTCOMES,
    MERCHANT_STATS,
    MODEL_TREES,
    SCORED_TRANSACTIONS,
    TRAINING_ROWS,
)


def _offline_table_paths(data_dir: str) -> list[str]:
    return [
        table.under(data_dir)
        for table in (CARD_TRANSACTIONS, CARD_STATS, MERCHANT_STATS, FRAUD_OUTCOMES)
    ]

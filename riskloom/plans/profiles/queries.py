"""Queries for card and merchant profiles."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.profiles import (
    build_card_profiles,
    build_merchant_profiles,
    materialize_profiles,
    read_online_store,
)
from riskloom.plans import CUTOVER
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    FRAUD_OUTCOMES,
    MERCHANT_STATS,
)

FIRST_PROFILE_DAY = date(2025, 3, 2)
LOAD_END_TIMES = (
    datetime(2025, 3, 16, tzinfo=UTC),
    datetime(2025, 4, 1, tzinfo=UTC),
    CUTOVER,
)


def _load_profile_versions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return CARD_STATS.load(spark, data_dir), MERCHANT_STATS.load(spark, data_dir)


def card_profile_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active card's average spend and typical countries over the 30 days before the cutover."""
    sources = CARD_TRANSACTIONS.under(data_dir), CARD_STATS.under(data_dir)
    return build_card_profiles(
        spark, *sources, new_scratch_folder(spark, "card-profiles"), CUTOVER
    )


def merchant_profile_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's rolling 30-day fraud rate, average amount and volume at each midnight in the archive."""
    sources = CARD_TRANSACTIONS.under(data_dir), FRAUD_OUTCOMES.under(data_dir)
    output_dir = new_scratch_folder(spark, "merchant-profiles")
    return build_merchant_profiles(
        spark, *sources, output_dir, FIRST_PROFILE_DAY, CUTOVER.date()
    )


def profile_materialization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles served by the online store after three incremental loads."""
    store_dir = new_scratch_folder(spark, "online-store")
    for end_time in LOAD_END_TIMES:
        materialize_profiles(
            spark,
            CARD_STATS.under(data_dir),
            MERCHANT_STATS.under(data_dir),
            store_dir,
            end_time,
        )
    return read_online_store(spark, store_dir)

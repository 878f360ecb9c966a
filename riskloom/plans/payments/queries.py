"""Queries for payment ingestion and delivery."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.features import PROFILE_FEATURES, VELOCITY_FEATURES
from riskloom.jobs.payments import merge_offline_store, publish_topic, validate_archive
from riskloom.operators.skew import spread
from riskloom.payments.deliveries import lateness_by_day
from riskloom.payments.messages import accepted_messages, decode_messages
from riskloom.payments.validation import PAYMENT_FIELDS
from riskloom.plans import CUTOVER
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    MERCHANT_STATS,
    RAW_MESSAGES,
)
from riskloom.streaming.payments import (
    deduplicate_payments,
    enrich_payments,
    route_dead_letters,
)


def transaction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived delivery with its validation status, cleaning the valid rows."""
    output_dir = new_scratch_folder(spark, "validation")
    return validate_archive(spark, CARD_TRANSACTIONS.under(data_dir), output_dir).drop(
        "received_at"
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw JSON messages and return the valid payments as typed rows."""
    decoded = decode_messages(spread(RAW_MESSAGES.load(spark, data_dir)))
    return accepted_messages(decoded).select(
        "message_id", "assigned_id", *PAYMENT_FIELDS
    )


def message_dead_letters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's dead-letter messages with their rejection reasons."""
    work_dir = new_scratch_folder(spark, "dead-letters")
    return route_dead_letters(
        spark,
        RAW_MESSAGES.under(data_dir),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )


def transaction_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that remain after streaming deduplication."""
    work_dir = new_scratch_folder(spark, "dedup")
    return deduplicate_payments(
        spark,
        CARD_TRANSACTIONS.under(data_dir),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )


def keyed_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid archived payments as JSON messages to a topic keyed by card."""
    return publish_topic(
        spark, CARD_TRANSACTIONS.under(data_dir), new_scratch_folder(spark, "topic")
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of out-of-order deliveries and their maximum lag."""
    return lateness_by_day(CARD_TRANSACTIONS.load(spark, data_dir))


def offline_store_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the live feed with the archive and return the offline payment table."""
    work_dir = new_scratch_folder(spark, "offline-store")
    sources = CARD_TRANSACTIONS.under(data_dir), RAW_MESSAGES.under(data_dir)
    return merge_offline_store(
        spark, *sources, f"{work_dir}/payments", f"{work_dir}/quarantine"
    )


def enrichment_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live payments with velocity features as of arrival and with card and merchant profiles."""
    work_dir = new_scratch_folder(spark, "enrichment")
    sources = [
        table.under(data_dir) for table in (RAW_MESSAGES, CARD_STATS, MERCHANT_STATS)
    ]
    enriched = enrich_payments(
        spark,
        *sources,
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        profiles_at=CUTOVER,
    )
    features = *VELOCITY_FEATURES, *PROFILE_FEATURES, "card_typical_countries"
    return enriched.select("message_id", *PAYMENT_FIELDS, *features)

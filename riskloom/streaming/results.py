"""Publish decisions and shadow results as JSON messages for downstream consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import format_iso_timestamp
from riskloom.functions.numbers import is_finite
from riskloom.models.rescoring import ensemble_score
from riskloom.monitoring.shadow import published_at
from riskloom.operators.rows import union_by_name
from riskloom.payments.messages import TOPIC_PARTITIONS
from riskloom.sources import kafka
from riskloom.sources.sinks import BATCH_COLUMN, empty_frame, read_output
from riskloom.sources.tables import SCORED_TRANSACTIONS, SHADOW_RESULTS
from riskloom.sources.topics import partition_for_key, send_messages
from riskloom.streaming.history import HistoryStore
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
)

DECISION_TOPIC = "transactions-scored"
SHADOW_TOPIC = "shadow-results"
SHADOW_PARTITIONS = 6


def publish_results(
    spark: SparkSession,
    decisions: str,
    shadow_results: str,
    destination: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate decisions and shadow results and publish them to their topics, regardless of lateness.

    `destination` is a broker or a directory. Returns the published messages for a directory, or an empty
    DataFrame for a broker.
    """
    messages_df = union_by_name(
        _decision_messages(read_stream(spark, SCORED_TRANSACTIONS, decisions, pace)),
        _shadow_messages(read_stream(spark, SHADOW_RESULTS, shadow_results, pace)),
    )
    sent_history = HistoryStore(spark, f"{checkpoint}/sent", "identity", "time")
    dedup_key = F.coalesce(F.col("decision_id").cast("string"), F.sha2("payload", 224))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unsent_df = sent_history.unseen(
            batch_id, batch_df.withColumn("identity", dedup_key)
        ).drop("identity")
        send_messages(unsent_df, destination, f"{BATCH_COLUMN}={batch_id}", ["time"])

    run_batches(messages_df, process_batch, checkpoint, pace)
    published_df = (
        empty_frame(spark, messages_df.schema)
        if kafka.is_topic(destination)
        else read_output(spark, destination)
    )
    return published_df.drop("time")


def _decision_messages(decisions_df: DataFrame) -> DataFrame:
    """Build decision messages keyed by card, so the topic is co-partitioned with the raw payments topic."""
    payload = _to_json(
        "event_id",
        format_iso_timestamp("scored_at").alias("timestamp"),
        "card_id",
        _finite_or_null("fraud_score"),
        "is_fraud",
        "model_version",
        *map(
            _finite_or_null,
            ("inference_latency_ms", "online_model_score", "ensemble_score"),
        ),
    )
    return decisions_df.withColumn("ensemble_score", ensemble_score()).select(
        F.lit(DECISION_TOPIC).alias("topic"),
        "decision_id",
        "event_id",
        F.col("card_id").alias("message_key"),
        partition_for_key("card_id", TOPIC_PARTITIONS),
        payload.alias("payload"),
        F.col("scored_at").alias("time"),
    )


def _shadow_messages(results_df: DataFrame) -> DataFrame:
    """Build unkeyed shadow result messages, partitioned by payload hash to avoid skew from a single event."""
    fields = (
        "event_id",
        _finite_or_null("shadow_score"),
        "shadow_is_fraud",
        "shadow_model_version",
    )
    encoded_df = results_df.withColumn(
        "payload",
        _to_json(*fields, _finite_or_null("epoch_seconds").alias("timestamp")),
    )
    routing_cols = F.lit(SHADOW_TOPIC).alias("topic"), partition_for_key(
        "payload", SHADOW_PARTITIONS
    )
    return encoded_df.select(
        *routing_cols, "event_id", "payload", published_at().alias("time")
    )


def _finite_or_null(name: str) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    return F.when(is_finite(name), F.col(name)).alias(name)


def _to_json(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

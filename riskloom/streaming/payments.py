"""Streaming payment jobs: dead-letter routing, deduplication, velocity, enrichment and end-to-end scoring.

Stateful jobs expect their source to deliver rows in arrival order, as a message broker
does. Event times may be out of order.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import HOUR, add_micros, utc_date, utc_hour, utc_weekday
from riskloom.functions.features import (
    PROFILE_FEATURES,
    VELOCITY_FEATURES,
    model_features,
)
from riskloom.models.forest import PRODUCTION, with_decisions
from riskloom.models.registry import load_model
from riskloom.operators.concurrent import side_by_side
from riskloom.operators.rows import latest_per_key, union_by_name
from riskloom.operators.skew import spread
from riskloom.payments.deliveries import DEDUP_WINDOW, drop_redeliveries
from riskloom.payments.messages import (
    MESSAGE_FIELDS,
    accepted_messages,
    dead_letters,
    decode_messages,
)
from riskloom.payments.validation import valid_payments
from riskloom.profiles.enrich import with_served_profiles
from riskloom.sources import kafka
from riskloom.sources.scored import SCORED_DATE, as_decision_log
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.sinks import (
    KEY_BUCKETS,
    append_batch,
    hash_bucket,
    collect_partition_values,
    read_output,
)
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    MERCHANT_STATS,
    RAW_MESSAGES,
)
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.history import HistoryStore
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
    start_file_sink,
)
from riskloom.velocity.arrival import (
    STATE_RETENTION,
    STATE_COLUMNS,
    with_velocity_at_arrival,
)
from riskloom.velocity.measures import IDENTITY

BatchTransform = Callable[[DataFrame, int], DataFrame]


def route_dead_letters(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write invalid raw messages to a dead-letter table with the rejection reason."""
    rejected_df = dead_letters(
        decode_messages(read_stream(spark, RAW_MESSAGES, source, pace))
    )
    start_file_sink(rejected_df, output, checkpoint, pace).awaitTermination()
    return spark.read.schema(rejected_df.schema).parquet(output)


def deduplicate_payments(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Drop deliveries whose event id was already received in the previous 25 hours."""
    history = _create_arrival_history(
        spark, f"{checkpoint}/seen_events", "event_id", DEDUP_WINDOW, pace
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_reliably(batch_df)
        history_df = history.advance(
            batch_id,
            batch_df.dropna(subset=["event_id"]).select("event_id", "received_at"),
        )
        deduped_df = drop_redeliveries(union_by_name(batch_df, history_df)).dropna(
            subset=["record_id"]
        )
        append_batch(deduped_df, output, batch_id)

    run_batches(
        read_stream(spark, CARD_TRANSACTIONS, source, pace),
        process_batch,
        checkpoint,
        pace,
    )
    return read_output(spark, output)


def _create_arrival_history(
    spark: SparkSession,
    history_path: str,
    key: str,
    retention_us: int,
    pace: TriggerConfig,
) -> HistoryStore:
    return HistoryStore(
        spark, history_path, key, "received_at", retention_us, pace.max_lag_hours * HOUR
    )


def _make_velocity_step(
    spark: SparkSession,
    checkpoint: str,
    pace: TriggerConfig,
    delivery_id_col: str,
    keep: Sequence[str] | None = None,
) -> BatchTransform:
    """Build a step that adds velocity features to a materialized batch of valid payments and updates card history."""
    history = _create_arrival_history(
        spark, f"{checkpoint}/card_history", "card_id", STATE_RETENTION, pace
    )

    def add_velocity(payments_df: DataFrame, batch_id: int) -> DataFrame:
        history_df = history.advance(
            batch_id, payments_df.select(delivery_id_col, *STATE_COLUMNS)
        )
        # These cards' history is read several times; checkpoint it so the full history is filtered only once.
        return with_velocity_at_arrival(
            payments_df,
            delivery_id_col,
            checkpoint_reliably(history_df) if batch_id else None,
            keep,
        )

    return add_velocity


def _read_valid_payment_stream(
    spark: SparkSession, source: str, pace: TriggerConfig
) -> DataFrame:
    return valid_payments(read_stream(spark, CARD_TRANSACTIONS, source, pace)).select(
        "record_id", *STATE_COLUMNS
    )


def stream_velocity(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute card velocity features for each valid payment as of its arrival time."""
    add_velocity = _make_velocity_step(spark, checkpoint, pace, "record_id", IDENTITY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            add_velocity(checkpoint_reliably(batch_df), batch_id), output, batch_id
        )

    run_batches(
        _read_valid_payment_stream(spark, source, pace), process_batch, checkpoint, pace
    )
    return read_output(spark, output)


def maintain_velocity_view(
    spark: SparkSession,
    source: str,
    view: str,
    checkpoint: str,
    buckets: int = KEY_BUCKETS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of velocity features for each card's latest payment. Late payments never overwrite newer ones.

    A new table is hash-partitioned by card into `buckets` buckets, and each batch rewrites only the affected ones.
    """
    add_velocity = _make_velocity_step(
        spark, checkpoint, pace, "record_id", [*IDENTITY, "received_at"]
    )
    table = VersionedTable(spark, view, "bucket")
    buckets = table.notes().get("buckets", buckets)
    view_cols = [
        "card_id",
        "record_id",
        "event_time",
        add_micros("received_at", STATE_RETENTION).alias("expires_at"),
    ]

    def get_latest_per_card(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, ["card_id"], ["event_time", "expires_at", "record_id"]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_reliably(batch_df)
        bucket = hash_bucket("card_id", buckets)
        velocity_df = add_velocity(batch_df, batch_id).select(
            *view_cols, *VELOCITY_FEATURES, bucket
        )
        if table.exists():
            velocity_df = union_by_name(
                velocity_df,
                table.read(collect_partition_values(batch_df.select(bucket), "bucket")),
            )
        table.replace(get_latest_per_card(velocity_df), notes={"buckets": buckets})

    run_batches(
        _read_valid_payment_stream(spark, source, pace), process_batch, checkpoint, pace
    )
    return table.read().drop("bucket")


def _make_enrichment_step(
    spark: SparkSession,
    card_stats: str,
    merchant_stats: str,
    output: str,
    checkpoint: str,
    profiles_at: datetime | None,
    pace: TriggerConfig,
) -> BatchTransform:
    """Build a step that quarantines invalid messages and adds velocity and profile features to the rest."""
    add_velocity = _make_velocity_step(spark, checkpoint, pace, "message_id")

    def enrich(messages_df: DataFrame, batch_id: int) -> DataFrame:
        decoded_df = checkpoint_reliably(decode_messages(spread(messages_df)))
        append_batch(dead_letters(decoded_df), f"{output}/quarantine", batch_id)
        return with_served_profiles(
            add_velocity(accepted_messages(decoded_df), batch_id),
            CARD_STATS.read(spark, card_stats),
            MERCHANT_STATS.read(spark, merchant_stats),
            profiles_at or datetime.now(UTC),
        )

    return enrich


def enrich_payments(
    spark: SparkSession,
    source: str,
    card_stats: str,
    merchant_stats: str,
    output: str,
    checkpoint: str,
    profiles_at: datetime | None = None,
    topic: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich raw JSON payments with velocity features and card and merchant profiles.

    Writes `enriched` (JSON), `offline` (Parquet partitioned by event date) and `quarantine` under `output`, and
    optionally publishes the JSON to a Kafka `topic`. Profiles are reloaded for every batch and looked up as of
    `profiles_at`, which defaults to the batch's processing time.
    """
    enrich = _make_enrichment_step(
        spark, card_stats, merchant_stats, output, checkpoint, profiles_at, pace
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = checkpoint_reliably(
            enrich(batch_df, batch_id).withColumn("event_date", utc_date("event_time"))
        )
        side_by_side(
            spark,
            lambda: append_batch(
                enriched_df.drop("timestamp", "wall_clock"),
                f"{output}/offline",
                batch_id,
                "event_date",
            ),
            lambda: append_batch(
                _to_output_schema(enriched_df),
                f"{output}/enriched",
                batch_id,
                file_format="json",
            ),
        )
        if topic:
            kafka.write_topic(_to_output_schema(enriched_df), "card_id", topic)

    run_batches(
        read_stream(spark, RAW_MESSAGES, source, pace), process_batch, checkpoint, pace
    )
    return read_output(spark, f"{output}/offline")


def _to_output_schema(enriched_df: DataFrame) -> DataFrame:
    """Project to the consumer schema. Each row is also a valid scoring request with the local timestamp."""
    return enriched_df.withColumn("event_id", F.col("assigned_id")).select(
        *MESSAGE_FIELDS,
        F.struct(*VELOCITY_FEATURES).alias("velocity"),
        *PROFILE_FEATURES,
        "card_typical_countries",
    )


def score_raw_payments(
    spark: SparkSession,
    source: str,
    card_stats: str,
    merchant_stats: str,
    models: str,
    output: str,
    checkpoint: str,
    profiles_at: datetime | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the end-to-end scoring pipeline on raw JSON, writing `decisions` and `quarantine` under `output`."""
    enrich = _make_enrichment_step(
        spark, card_stats, merchant_stats, output, checkpoint, profiles_at, pace
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = enrich(batch_df, batch_id).select(
            "message_id",
            F.col("assigned_id").alias("event_id"),
            "card_id",
            "event_time",
            "received_at",
            *model_features(utc_hour("wall_clock"), utc_weekday("wall_clock")),
        )
        scored_df = with_decisions(features_df, load_model(spark, models, PRODUCTION))
        decisions_df = as_decision_log(
            scored_df, "message_id", "payment-stream", keep=["event_time"]
        )
        append_batch(decisions_df, f"{output}/decisions", batch_id, SCORED_DATE)

    run_batches(
        read_stream(spark, RAW_MESSAGES, source, pace), process_batch, checkpoint, pace
    )
    return read_output(spark, f"{output}/decisions")

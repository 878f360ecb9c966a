"""Batch jobs for the payment archive and the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import utc_date
from riskloom.operators.concurrent import side_by_side
from riskloom.operators.rows import union_by_name
from riskloom.operators.skew import spread
from riskloom.payments.deliveries import (
    ARCHIVE,
    LIVE,
    to_offline_schema,
    deduplicate_deliveries,
)
from riskloom.payments.messages import (
    PAYMENT_TOPIC,
    TOPIC_PARTITIONS,
    accepted_messages,
    dead_letters,
    decode_messages,
    build_topic_messages,
)
from riskloom.payments.validation import (
    VALID,
    rejected_payments,
    valid_payments,
    validate_payments,
)
from riskloom.sources import files, kafka
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.sinks import (
    insert_missing_rows,
    collect_partition_values,
    read_output,
)
from riskloom.sources.tables import CARD_TRANSACTIONS, RAW_MESSAGES
from riskloom.sources.topics import send_messages
from riskloom.sources.versioned import VersionedTable, save
from riskloom.velocity.arrival import late_corrections
from riskloom.velocity.backfill import with_velocity
from riskloom.velocity.measures import IDENTITY


def validate_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Validate the archive, write the `clean` and `quarantine` tables under `output`, and return their union."""
    validated_df = validate_payments(CARD_TRANSACTIONS.read(spark, archive))
    clean_df, quarantined_df = side_by_side(
        spark,
        lambda: save(
            validated_df.filter(validated_df.status == VALID), f"{output}/clean"
        ),
        lambda: save(
            validated_df.filter(validated_df.status != VALID), f"{output}/quarantine"
        ),
    )
    return clean_df.unionByName(quarantined_df)


def publish_topic(
    spark: SparkSession,
    archive: str,
    destination: str,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish valid archived payments to Kafka or a directory as JSON messages, keyed by card and in offset order."""
    messages_df = build_topic_messages(
        CARD_TRANSACTIONS.read(spark, archive), partitions
    )
    is_kafka = kafka.is_topic(destination)
    run_partition = (
        ""
        if is_kafka
        else f"run={files.next_partition_number(spark, destination, 'run')}"
    )
    send_messages(
        messages_df.withColumn("topic", F.lit(PAYMENT_TOPIC)),
        destination,
        run_partition,
        ["partition_offset"],
    )
    return (
        messages_df
        if is_kafka
        else read_output(spark, f"{destination}/{run_partition}").drop("topic")
    )


def merge_offline_store(
    spark: SparkSession, archive: str, messages: str, table: str, quarantine: str
) -> DataFrame:
    """Merge the live feed into the offline payment table, bootstrapping it from the archive on the first run.

    The table has one row per payment and is partitioned by event date. The merge is idempotent and
    does not depend on how the feed is batched or ordered.
    """
    offline_table = VersionedTable(spark, table, "event_date")
    if not offline_table.exists():
        archive_df = CARD_TRANSACTIONS.read(spark, archive)
        save(rejected_payments(archive_df), f"{quarantine}/{ARCHIVE}")
        offline_table.replace(
            deduplicate_deliveries(
                to_offline_schema(valid_payments(archive_df), ARCHIVE, "record_id")
            )
        )
    decoded_df = checkpoint_reliably(
        decode_messages(spread(RAW_MESSAGES.read(spark, messages)))
    )
    rejected_df = dead_letters(decoded_df).withColumn(
        "received_date", utc_date("received_at")
    )
    insert_missing_rows(
        rejected_df, f"{quarantine}/{LIVE}", "message_id", "received_date"
    )
    live_df = to_offline_schema(accepted_messages(decoded_df), LIVE, "message_id")
    # A redelivery can have a different event date from the row it replaces, so rewrite both partitions.
    matched_df = offline_table.read().join(
        live_df.select("event_id").distinct(), "event_id", "left_semi"
    )
    affected_dates = collect_partition_values(
        union_by_name(live_df, matched_df), "event_date"
    )
    return offline_table.replace(
        deduplicate_deliveries(
            union_by_name(live_df, offline_table.read(affected_dates))
        ),
        also_clear=affected_dates,
    ).read()


def _compute_archive_velocity(spark: SparkSession, archive: str) -> DataFrame:
    return with_velocity(
        valid_payments(CARD_TRANSACTIONS.read(spark, archive)), IDENTITY
    )


def backfill_velocity(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """Backfill event-time velocity features for all valid archived payments, partitioned by event date."""
    features_df = _compute_archive_velocity(spark, archive).withColumn(
        "event_date", utc_date("event_time")
    )
    return VersionedTable(spark, table, "event_date").replace(features_df).read()


def correct_velocity(
    spark: SparkSession, archive: str, streamed: str, table: str
) -> DataFrame:
    """Upsert corrected velocity features into the offline table where the stream missed late or same-timestamp rows.

    `streamed` is the velocity stream's output; any of its rows missing from the table are inserted. Returns all
    corrections, including those already applied by a previous run.
    """
    streamed_df = read_output(spark, streamed)
    corrections_df = checkpoint_reliably(
        late_corrections(streamed_df, _compute_archive_velocity(spark, archive))
    )
    updates_df = union_by_name(
        streamed_df.join(corrections_df, "record_id", "left_anti"),
        corrections_df.drop("missed_rows"),
    )
    offline_table = VersionedTable(spark, table, "event_date")
    if offline_table.exists():
        updates_df = updates_df.join(
            offline_table.read(), ["record_id", "tx_count_24h"], "left_anti"
        ).select(*updates_df.columns)
    offline_table.upsert(
        updates_df.withColumn("event_date", utc_date("event_time")), ["record_id"]
    )
    return corrections_df

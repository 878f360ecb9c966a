"""Join the decision stream with the label and shadow result streams.

Both sides are persisted to a history table, and each micro-batch is joined with the stored rows for its
event ids and time range. No match is lost regardless of which side arrives first, no state accumulates
on the executors, and adaptive query execution handles skewed event ids as in any batch join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import DAY, MILLISECOND, elapsed_micros, format_utc_hour
from riskloom.functions.features import FEATURES, feature_vector
from riskloom.learning.feedback import queue_entry_columns
from riskloom.monitoring.shadow import SHADOW_DEADLINE_MS, published_at
from riskloom.operators.rows import earliest_per_key, union_by_name
from riskloom.operators.timeline import as_of_join
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.sinks import append_batch, collect_partition_values, read_output
from riskloom.sources.tables import FRAUD_OUTCOMES, SCORED_TRANSACTIONS, SHADOW_RESULTS
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.history import HistoryStore
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
)

LABEL_WAIT_DAYS = 7


def make_history_lookup_step(
    spark: SparkSession, history_path: str, tolerance_us: float
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a step that returns a deduplicated micro-batch together with its matching history rows.

    History rows match on `event_id`, within `tolerance_us` of the batch's `time` range.
    `is_new` flags rows not seen in any earlier batch.
    """
    history = HistoryStore(spark, history_path, "event_id", "time", tolerance_us)

    def add_history(batch_df: DataFrame, batch_id: int) -> DataFrame:
        distinct_df = checkpoint_reliably(batch_df.distinct())
        history_df = history.advance(batch_id, distinct_df)
        new_df = distinct_df.withColumn("is_new", F.lit(True))
        if batch_id == 0:
            return new_df
        combined_df = union_by_name(
            new_df, history_df.withColumn("is_new", F.lit(False))
        )
        return checkpoint_reliably(
            combined_df.groupBy(*batch_df.columns).agg(F.min("is_new").alias("is_new"))
        )

    return add_history


def match_delayed_labels(
    spark: SparkSession,
    decisions: str,
    outcomes: str,
    output: str,
    checkpoint: str,
    wait_days: int = LABEL_WAIT_DAYS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write feedback rows joining each decision's features to every label that follows within `wait_days`.

    Each row is also a feedback queue entry, so the online learner can stream the output and train on true labels.
    """
    decision_cols = "decision_id", "event_id", "fraud_score", "is_fraud", *FEATURES
    decisions_df = read_stream(spark, SCORED_TRANSACTIONS, decisions, pace).select(
        *decision_cols, F.col("scored_at").alias("time")
    )
    labels_df = read_stream(spark, FRAUD_OUTCOMES, outcomes, pace).dropna(
        subset=["actual_label"]
    )
    labels_df = labels_df.select(
        "event_id", "actual_label", F.col("labelled_at").alias("time")
    )
    add_history = make_history_lookup_step(
        spark, f"{checkpoint}/events", wait_days * DAY
    )
    delay = elapsed_micros("time", "labelled_at")
    entry_id = F.xxhash64("decision_id", "labelled_at", "actual_label")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = add_history(batch_df, batch_id)
        event_labels_df = events_df.dropna(subset=["actual_label"]).select(
            "event_id",
            "actual_label",
            F.col("time").alias("labelled_at"),
            F.col("is_new").alias("verdict_is_new"),
        )
        joined_df = (
            events_df.dropna(subset=["decision_id"])
            .drop("actual_label")
            .join(event_labels_df, "event_id")
        )
        feedback_df = joined_df.filter(
            delay.between(0, wait_days * DAY)
            & (F.col("is_new") | F.col("verdict_is_new"))
        ).select(
            "decision_id",
            "labelled_at",
            "actual_label",
            "event_id",
            "fraud_score",
            "is_fraud",
            delay.alias("delay_us"),
            *FEATURES,
            *queue_entry_columns(
                entry_id,
                F.col("labelled_at"),
                feature_vector("double"),
                F.col("actual_label"),
            ),
        )
        append_batch(feedback_df, output, batch_id)

    run_batches(union_by_name(decisions_df, labels_df), process_batch, checkpoint, pace)
    return read_output(spark, output)


def match_shadow_results(
    spark: SparkSession,
    decisions: str,
    shadow_results: str,
    output: str,
    checkpoint: str,
    deadline_ms: int = SHADOW_DEADLINE_MS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join each decision to its first shadow result within the deadline, or mark it as timed out.

    A stream-stream outer join would delay the latest decisions until the watermark passes them. Instead, an
    unmatched decision is written immediately as timed out and updated when a result arrives. Writes `pairs`
    and `timeouts` under `output`, both by hour.
    """
    pairs_table = VersionedTable(spark, f"{output}/pairs", "hour")
    timeouts_table = VersionedTable(spark, f"{output}/timeouts")
    decisions_df = read_stream(spark, SCORED_TRANSACTIONS, decisions, pace)
    decisions_df = decisions_df.select(
        "decision_id", "event_id", "fraud_score", F.col("scored_at").alias("time")
    )
    results_df = read_stream(spark, SHADOW_RESULTS, shadow_results, pace)
    results_df = results_df.select(
        "event_id", "shadow_score", "shadow_model_version", published_at().alias("time")
    )
    add_history = make_history_lookup_step(
        spark, f"{checkpoint}/events", deadline_ms * MILLISECOND
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = checkpoint_reliably(
            _asof_join_next_result(
                add_history(batch_df, batch_id), deadline_ms * MILLISECOND
            )
        )
        hours = collect_partition_values(joined_df, "hour")
        candidates_df = (
            union_by_name(joined_df, pairs_table.read(hours))
            if pairs_table.exists()
            else joined_df
        )
        order_cols = ["timed_out", "delay_us", "shadow_score", "shadow_model_version"]
        pairs_table.replace(
            earliest_per_key(candidates_df, ["decision_id"], order_cols)
        )
        count_exprs = F.count("*").alias("decisions"), F.count_if("timed_out").alias(
            "timeouts"
        )
        timeouts_table.upsert(
            pairs_table.read(hours).groupBy("hour").agg(*count_exprs), ["hour"]
        )

    run_batches(
        union_by_name(decisions_df, results_df), process_batch, checkpoint, pace
    )
    return pairs_table.read().drop("hour")


def _asof_join_next_result(events_df: DataFrame, deadline_us: int) -> DataFrame:
    """Match each decision to its next shadow result with an as-of join on negated timestamps.

    This avoids a many-to-many join between an event's decisions and results.
    """
    reversed_df = events_df.withColumn(
        "time", F.timestamp_micros(-F.unix_micros("time"))
    )
    result_cols = ["shadow_score", "shadow_model_version"]
    results_df = reversed_df.filter(F.col("decision_id").isNull()).select(
        "event_id", F.col("time").alias("at"), *result_cols
    )
    decisions_df = reversed_df.dropna(subset=["decision_id"]).drop(*result_cols)
    deduped_results_df = earliest_per_key(results_df, ["event_id", "at"], result_cols)
    delay = elapsed_micros("next.at", "time")
    within_deadline = F.coalesce(delay <= deadline_us, F.lit(False))
    return as_of_join(
        decisions_df,
        deduped_results_df,
        "event_id",
        "time",
        "decision_id",
        ["at"],
        "next",
    ).select(
        "decision_id",
        "event_id",
        "fraud_score",
        *[
            F.when(within_deadline, F.col("next")[name]).alias(name)
            for name in result_cols
        ],
        F.when(within_deadline, delay).alias("delay_us"),
        (~within_deadline).alias("timed_out"),
        format_utc_hour(F.timestamp_micros(-F.unix_micros("time"))).alias("hour"),
    )

"""Online learners that update their state from a stream and persist it across restarts."""

import math
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import floor_div
from riskloom.learning.bandit import infer_played_arms
from riskloom.learning.feedback import BATCH_SIZE, QUEUE_ORDER, parse_valid_entries
from riskloom.learning.linear import LinearModel
from riskloom.learning.store import LearnerStore, load_bandit
from riskloom.operators.ordered import number_rows
from riskloom.operators.rows import small_frame, union_by_name
from riskloom.operators.skew import spread
from riskloom.payments.labels import with_labels
from riskloom.sources.scratch import (
    checkpoint_reliably,
    new_scratch_folder,
    materialize_partitioned,
)
from riskloom.sources.sinks import append_batch, read_output, write_files
from riskloom.sources.tables import FEEDBACK_QUEUE, FRAUD_OUTCOMES, SCORED_TRANSACTIONS
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.joins import make_history_lookup_step
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_batch_marker,
    read_stream,
    run_batches,
)

# Small mini-batches share a partition of about this many entries (roughly 10 MB); one job trains on them sequentially.
_ENTRIES_PER_FOLDER = 50_000
_WEIGHT_COLUMNS = "batch_no long, weights array<double>"


def learn_online(
    spark: SparkSession,
    queue: str,
    state: str,
    output: str,
    checkpoint: str,
    batch_size: int = BATCH_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the linear model from the feedback queue, scoring each entry before training on it.

    Each trigger's entries are split evenly into as many mini-batches of at least `batch_size` as possible.
    If there are too few for one, they are buffered in the state until the next trigger. Small mini-batches
    share a training job; a large one is aggregated across all tasks.
    Writes `scores` and `updates` under `output` and returns the scores.
    """
    store = LearnerStore(spark, state)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.last_batch() == get_batch_marker(batch_df, batch_id):
            return
        model, pending_df = store.load()
        entries_df = checkpoint_reliably(
            union_by_name(
                parse_valid_entries(spread(batch_df)).withColumn("is_new", F.lit(True)),
                pending_df,
            )
        )
        num_updates = entries_df.count() // batch_size
        batch_no = (
            model.updates
            + 1
            + floor_div((F.col("position") - 1) * num_updates, F.col("group_size"))
        )
        entries_df = number_rows(entries_df, [], QUEUE_ORDER).select(
            *entries_df.columns, batch_no.alias("batch_no")
        )
        model, scored_df = _score_and_train_batches(
            model, entries_df, num_updates, max(_ENTRIES_PER_FOLDER // batch_size, 1)
        )
        new_scores_df = scored_df.filter("is_new").select(
            "entry_id", "label", "batch_no", "online_score"
        )
        append_batch(new_scores_df, f"{output}/scores", batch_id)
        if num_updates:
            append_batch(_summarize_updates(scored_df), f"{output}/updates", batch_id)
        store.save(
            model,
            None if num_updates else scored_df,
            get_batch_marker(batch_df, batch_id),
        )

    run_batches(
        read_stream(spark, FEEDBACK_QUEUE, queue, pace), process_batch, checkpoint, pace
    )
    return read_output(spark, f"{output}/scores")


def _score_and_train_batches(
    model: LinearModel,
    entries_df: DataFrame,
    num_updates: int,
    batches_per_partition: int,
) -> tuple[LinearModel, DataFrame]:
    """Return the updated model and the entries, each scored with the weights from before its mini-batch."""
    staged_df = materialize_partitioned(
        entries_df.withColumn(
            "folder", floor_div(F.col("batch_no"), batches_per_partition)
        ),
        "folder",
    )
    spark = entries_df.sparkSession
    first_batch_no = model.updates + 1
    weights_path = new_scratch_folder(spark, "weights")
    for partition, batch_nos in groupby(
        range(first_batch_no, first_batch_no + max(num_updates, 1)),
        lambda n: n // batches_per_partition,
    ):
        partition_df, batch_nos, models = (
            staged_df.filter(F.col("folder") == partition),
            list(batch_nos),
            [model],
        )
        if num_updates and len(batch_nos) == 1:
            models.append(model.after_learning(partition_df))
        elif num_updates:
            scaled_model = (
                model
                if model.updates
                else LinearModel.scaled_to(
                    partition_df.filter(F.col("batch_no") == first_batch_no)
                )
            )
            models += scaled_model.after_each(partition_df)
        model = models[-1]
        weights = [
            (n, prior_model.weights)
            for n, prior_model in zip(batch_nos, models, strict=False)
        ]
        write_files(small_frame(spark, weights, _WEIGHT_COLUMNS), weights_path)
    prior_weights_df = spark.read.schema(_WEIGHT_COLUMNS).parquet(weights_path)
    return model, staged_df.join(prior_weights_df, "batch_no").withColumn(
        "online_score", model.score(F.col("weights"))
    )


def _summarize_updates(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy(F.col("batch_no").alias("update_count")).agg(
        F.count("*").alias("batch_size"),
        F.current_timestamp().alias("updated_at"),
        F.bround(F.avg("label"), 4).alias("fraud_rate"),
    )


def learn_thresholds(
    spark: SparkSession,
    outcomes: str,
    decisions: str,
    state: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the threshold bandit from the label and decision streams.

    For each event in a micro-batch, its previous contribution is retracted and its current one is added. A
    corrected label therefore replaces the earlier one, and a decision counts even if it arrives after its label.
    """
    table = VersionedTable(spark, state)
    add_history = make_history_lookup_step(spark, f"{checkpoint}/events", math.inf)
    decision_cols = (
        "decision_id",
        "event_id",
        "fraud_score",
        "is_fraud",
        "chosen_threshold",
        "merchant_category_encoded",
    )
    decisions_df = read_stream(spark, SCORED_TRANSACTIONS, decisions, pace).select(
        *decision_cols, F.col("scored_at").alias("time")
    )
    labels_df = read_stream(spark, FRAUD_OUTCOMES, outcomes, pace).dropna(
        subset=["actual_label"]
    )
    labels_df = labels_df.select(
        "event_id", "actual_label", F.col("labelled_at").alias("time")
    )

    def compute_contributions(events_df: DataFrame, weight: int) -> DataFrame:
        arms_df = infer_played_arms(
            events_df.dropna(subset=["decision_id"]).withColumnRenamed(
                "time", "scored_at"
            )
        )
        return with_labels(
            arms_df, events_df.withColumnRenamed("time", "labelled_at")
        ).withColumn("times", F.lit(weight))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes().get("last_batch") == get_batch_marker(batch_df, batch_id):
            return
        events_df = add_history(batch_df, batch_id)
        changes_df = union_by_name(
            compute_contributions(events_df, 1),
            compute_contributions(events_df.filter(~F.col("is_new")), -1),
        )
        updated_bandit = load_bandit(spark, state).after_learning(
            changes_df, F.col("times")
        )
        table.replace(
            updated_bandit.to_table(spark),
            notes={"last_batch": get_batch_marker(batch_df, batch_id)},
        )

    run_batches(union_by_name(decisions_df, labels_df), process_batch, checkpoint, pace)
    return load_bandit(spark, state).to_table(spark)

"""Feedback queue of labelled feature vectors consumed by the online learner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import strict_json
from riskloom.functions.clock import SECOND
from riskloom.functions.features import FEATURES
from riskloom.functions.numbers import floor_div, is_finite
from riskloom.functions.sampling import in_sample
from riskloom.operators.ordered import number_rows
from riskloom.operators.rows import with_columns_no_inline
from riskloom.sources.scratch import checkpoint_reliably

BATCH_SIZE = 100
QUEUE_CAPACITY = 10_000
QUEUE_ORDER = ("enqueued_at", "entry_id")


def in_feedback_sample(rate: float) -> Column:
    """Return whether a request is sampled for the feedback queue."""
    return in_sample("request_id", rate=rate, purpose="feedback")


def queue_entry_columns(
    entry_id: Column, enqueued_at: Column, features: Column, label: Column
) -> list[Column]:
    """Build the columns of a queue entry, serializing its payload as JSON."""
    epoch_seconds = F.unix_micros(enqueued_at) / SECOND
    payload = F.to_json(
        F.struct(
            features.alias("features"),
            label.alias("label"),
            epoch_seconds.alias("timestamp"),
        )
    )
    return [
        entry_id.alias("entry_id"),
        enqueued_at.alias("enqueued_at"),
        payload.alias("payload"),
    ]


def parse_valid_entries(queue_df: DataFrame) -> DataFrame:
    """Parse entries and keep those with exactly 21 finite `features` and a `label` of 0 or 1. Supports streaming."""
    parsed_df = strict_json.parse_json_object(
        queue_df, "payload", ["features", "label"], "body"
    )
    payload_cols = {
        "features": strict_json.as_double_array(F.col("body.features")),
        "label": strict_json.as_double(F.col("body.label")),
    }
    entries_df = with_columns_no_inline(parsed_df, payload_cols).select(
        *QUEUE_ORDER, *payload_cols
    )
    is_valid = (
        (F.size("features") == len(FEATURES))
        & F.forall("features", is_finite)
        & F.col("label").isin(0, 1)
    )
    return entries_df.filter(is_valid).withColumn("label", F.col("label").cast("int"))


def compute_batch_metrics(
    entries_df: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute metrics for consecutive batches of valid entries. A partial final batch is marked as not flushed."""
    numbered_df = number_rows(
        checkpoint_reliably(entries_df.select(*QUEUE_ORDER, "label")), [], QUEUE_ORDER
    )
    return numbered_df.groupBy(
        (floor_div(F.col("position") - 1, batch_size) + 1).alias("update_no")
    ).agg(
        F.count("*").cast("int").alias("batch_size"),
        (F.count("*") == batch_size).alias("flushed"),
        F.max("enqueued_at").alias("last_enqueued_at"),
        F.bround(F.avg("label"), 4).alias("fraud_rate"),
    )

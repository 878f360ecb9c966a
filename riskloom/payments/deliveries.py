"""Handling of late, out-of-order and duplicate payment deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import HOUR, elapsed_micros, period_index, utc_date
from riskloom.operators.rows import latest_per_key
from riskloom.operators.timeline import running_max
from riskloom.payments.validation import PAYMENT_FIELDS

ALLOWED_LATENESS = HOUR
DEDUP_WINDOW = 25 * HOUR
ARCHIVE, LIVE = "archive", "live"


def lateness_by_day(
    deliveries: DataFrame, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Compute lateness metrics per arrival date, relative to each card's running maximum event time.

    Shows what a watermark delay of `allowed_lateness` would drop. Deliveries without an event time
    fall back to their arrival time.
    """
    effective_time = F.coalesce("event_time", "received_at")
    timestamped = deliveries.select(
        "record_id",
        "card_id",
        "event_time",
        "received_at",
        effective_time.alias("reached"),
    )
    with_max_time = running_max(
        timestamped, "card_id", ["received_at", "record_id"], "reached"
    )
    lag = F.coalesce(elapsed_micros(effective_time, "reached"), F.lit(0))
    return with_max_time.groupBy(utc_date("received_at").alias("arrival_date")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("event_time").isNull()).alias("untimed"),
        F.count_if(lag > 0).alias("out_of_order"),
        F.count_if(lag > allowed_lateness).alias("beyond_allowance"),
        F.max(lag).alias("max_lag_us"),
    )


def drop_redeliveries(
    deliveries: DataFrame, dedup_window: int = DEDUP_WINDOW
) -> DataFrame:
    """Drop deliveries whose event ID was seen at most `dedup_window` earlier, even on a dropped delivery.

    In each time bucket of length `dedup_window`, only an event's first delivery can be kept. It is kept
    unless the event's last delivery in an earlier bucket falls within the window. Both are aggregates,
    so heavily redelivered events are reduced before the shuffle.
    """
    # Treat each delivery with a null event ID as a distinct event.
    dedup_keys = [
        F.col("event_id"),
        F.when(F.col("event_id").isNull(), F.col("record_id")).alias("_anonymous"),
    ]
    buckets = deliveries.groupBy(
        *dedup_keys, period_index("received_at", dedup_window).alias("_period")
    ).agg(
        F.min_by(
            F.struct(*deliveries.columns), F.struct("received_at", "record_id")
        ).alias("_first"),
        F.max("received_at").alias("_last_arrival"),
    )
    previous_arrival = F.lag("_last_arrival").over(
        Window.partitionBy("event_id", "_anonymous").orderBy("_period")
    )
    with_gaps = buckets.withColumn(
        "_quiet", elapsed_micros(previous_arrival, "_first.received_at")
    )
    return with_gaps.filter(
        F.col("_quiet").isNull() | (F.col("_quiet") > dedup_window)
    ).select("_first.*")


def to_offline_schema(payments: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Project cleaned deliveries to the schema of the offline payment table."""
    return payments.select(
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("source_id"),
        utc_date("event_time").alias("event_date"),
        *PAYMENT_FIELDS,
        "received_at",
    )


def deduplicate_deliveries(stored_payments: DataFrame) -> DataFrame:
    """Keep the latest delivery per event, preferring live over archive on ties. Keep all rows with no event ID."""
    fallback_key = F.when(
        F.col("event_id").isNull(),
        F.concat_ws("/", "origin", F.col("source_id").cast("string")),
    )
    precedence = ["received_at", F.col("origin") == LIVE, "source_id"]
    keyed = stored_payments.withColumn("_anonymous", fallback_key)
    return latest_per_key(keyed, ["event_id", "_anonymous"], precedence).drop(
        "_anonymous"
    )

"""Streaming metrics. Each micro-batch is merged into a state table, so late rows count toward their event-time window."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import SECOND, utc_date
from riskloom.functions.statistics import binary_psi
from riskloom.monitoring.drift import DEFAULT_POLICY, reference_fraud_rate
from riskloom.monitoring.fraud_rate import (
    SMOOTHING,
    round_rate,
    ema_horizon,
    compute_ema_rate,
)
from riskloom.monitoring.service import RATE_WINDOW, is_error
from riskloom.operators.rows import union_by_name
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.sinks import collect_partition_values
from riskloom.sources.tables import REQUEST_LOG, SCORED_TRANSACTIONS, TRAINING_ROWS
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.history import HistoryStore
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_batch_marker,
    read_stream,
    run_batches,
)


def update_state_table(
    stream_df: DataFrame,
    table: VersionedTable,
    update_fn: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    max_lateness: str | None,
    pace: TriggerConfig,
) -> DataFrame:
    """Maintain a keyed state table, using `update_fn` to map each batch's new rows to replacement partitions.

    The stream's first two columns must be its id and event time. Each row is counted exactly once. By default,
    lateness is unbounded and rows are deduplicated against a table of seen ids. Setting `max_lateness` (e.g.
    "2 days") keeps the ids in Spark's state store instead, with a watermark that expires them and drops older rows.
    """
    spark = stream_df.sparkSession
    dedup_keys = stream_df.columns[:2]
    history = HistoryStore(spark, f"{checkpoint}/seen", *dedup_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = (
            checkpoint_reliably(batch_df)
            if max_lateness
            else history.unseen(batch_id, batch_df)
        )
        marker = get_batch_marker(batch_df, batch_id)
        if table.notes().get("last_batch") != marker:
            table.replace(update_fn(new_df), notes={"last_batch": marker})

    input_df = (
        stream_df.withWatermark(dedup_keys[1], max_lateness).dropDuplicates(dedup_keys)
        if max_lateness
        else stream_df
    )
    run_batches(input_df, process_batch, checkpoint, pace)
    return table.read()


def _merge_stored_counts(
    table: VersionedTable,
    df: DataFrame,
    keys: list[str],
    count_exprs: dict[str, Column],
) -> DataFrame:
    """Aggregate `df` and add the stored counts from the same date partitions. The first key must be a timestamp."""
    grouped = df.withColumn(table.partition_by, utc_date(keys[0])).groupBy(
        *keys, table.partition_by
    )
    counts_df = checkpoint_reliably(
        grouped.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    if not table.exists():
        return counts_df
    combined_df = union_by_name(
        counts_df, table.read(collect_partition_values(counts_df, table.partition_by))
    )
    return combined_df.groupBy(*keys, table.partition_by).agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )


def track_request_rates(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_lateness: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the request rate and error ratio per serving path over a five-minute window sliding every minute."""
    stream_df = read_stream(spark, REQUEST_LOG, source, pace).select(
        "log_id", "logged_at", "serving_path", "http_status"
    )
    table = VersionedTable(spark, output, "metric_date")
    window_seconds = RATE_WINDOW // SECOND

    def update_metrics(requests_df: DataFrame) -> DataFrame:
        windowed_df = requests_df.withColumn(
            "window_end",
            F.window("logged_at", f"{window_seconds} seconds", "1 minute")["end"],
        )
        count_exprs = {"requests": F.count("*"), "errors": F.count_if(is_error())}
        return _merge_stored_counts(
            table, windowed_df, ["window_end", "serving_path"], count_exprs
        ).withColumns(
            {
                "requests_per_second": F.col("requests") / window_seconds,
                "error_ratio": F.col("errors") / F.col("requests"),
            }
        )

    return update_state_table(
        stream_df, table, update_metrics, checkpoint, max_lateness, pace
    ).drop("metric_date")


def track_target_drift(
    spark: SparkSession,
    source: str,
    reference: str,
    output: str,
    checkpoint: str,
    psi_limit: float = DEFAULT_POLICY.target_psi_limit,
    max_lateness: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the hourly PSI between the share of flagged payments and the training fraud rate."""
    training_rate = reference_fraud_rate(TRAINING_ROWS.read(spark, reference))
    stream_df = read_stream(spark, SCORED_TRANSACTIONS, source, pace).select(
        "decision_id", "scored_at", "is_fraud"
    )
    table = VersionedTable(spark, output, "metric_date")
    psi = binary_psi(F.col("flagged") / F.col("decisions"), F.lit(training_rate))

    def update_metrics(decisions_df: DataFrame) -> DataFrame:
        windowed_df = decisions_df.withColumn(
            "hour_start", F.window("scored_at", "1 hour")["start"]
        )
        count_exprs = {"decisions": F.count("*"), "flagged": F.count_if("is_fraud")}
        hourly_counts_df = _merge_stored_counts(
            table, windowed_df, ["hour_start"], count_exprs
        )
        return hourly_counts_df.withColumns(
            {"target_psi": psi, "drifted": psi > psi_limit}
        )

    return update_state_table(
        stream_df, table, update_metrics, checkpoint, max_lateness, pace
    ).drop("metric_date")


def track_fraud_rate(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    smoothing: float = SMOOTHING,
    max_lateness: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each replica's decision count, flagged count and exponentially smoothed fraud rate.

    Each replica's row also stores its `recent` decisions within the EMA horizon, so a late
    decision can be inserted in event-time order.
    """
    order_cols = ["scored_at", "decision_id", "is_fraud"]
    stream_df = read_stream(spark, SCORED_TRANSACTIONS, source, pace)
    table = VersionedTable(spark, output)
    recency_rank = F.row_number().over(
        Window.partitionBy("replica_name").orderBy(*map(F.desc, order_cols))
    )

    def update_metrics(decisions_df: DataFrame) -> DataFrame:
        counts_df = decisions_df.select(
            "replica_name", F.lit(1).alias("decisions"), F.col("is_fraud").cast("long")
        )
        counts_df = counts_df.withColumnRenamed("is_fraud", "flagged")
        if table.exists():
            counts_df = union_by_name(
                counts_df, table.read().select(*counts_df.columns)
            )
            decisions_df = union_by_name(
                decisions_df, table.read().select("replica_name", F.inline("recent"))
            )
        ranked_df = _select_recent_decisions(
            decisions_df, ema_horizon(smoothing)
        ).withColumn("age", recency_rank)
        recent_by_replica = ranked_df.filter(
            F.col("age") <= ema_horizon(smoothing)
        ).groupBy("replica_name")
        recent_by_replica = recent_by_replica.agg(
            F.sort_array(F.collect_list(F.struct(*order_cols))).alias("recent")
        )
        totals_df = counts_df.groupBy("replica_name").agg(
            *[F.sum(name).alias(name) for name in ("decisions", "flagged")]
        )
        return totals_df.join(recent_by_replica, "replica_name").withColumns(
            {
                "last_scored_at": F.array_max("recent.scored_at"),
                "fraud_rate": round_rate(
                    compute_ema_rate(F.col("recent.is_fraud"), smoothing)
                ),
            }
        )

    stream_df = stream_df.select("decision_id", "scored_at", "replica_name", "is_fraud")
    return update_state_table(
        stream_df, table, update_metrics, checkpoint, max_lateness, pace
    ).drop("recent")


def _select_recent_decisions(decisions_df: DataFrame, min_rows: int) -> DataFrame:
    """Use cumulative counts to filter to the one-second buckets containing each replica's latest `min_rows` decisions."""
    bucketed_df = decisions_df.withColumn("second", F.unix_seconds("scored_at"))
    recency_window = Window.partitionBy("replica_name").orderBy(F.desc("second"))
    counts_df = (
        bucketed_df.groupBy("replica_name", "second")
        .count()
        .withColumn("since", F.sum("count").over(recency_window))
    )
    recent_buckets_df = counts_df.filter(F.col("since") - F.col("count") < min_rows)
    return bucketed_df.join(recent_buckets_df, ["replica_name", "second"], "left_semi")

"""Audit jobs that backtest two models on the payment archive and report training-serving skew."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import DAY, add_micros, utc_date, utc_hour, utc_weekday
from riskloom.functions.features import (
    FEATURES,
    FRAUD_THRESHOLD,
    feature_vector,
    model_features,
)
from riskloom.models.examples import labelled_deliveries, offline_features
from riskloom.models.forest import (
    PRODUCTION,
    STAGING,
    Forest,
    fraud_probability,
    with_decisions,
)
from riskloom.models.registry import load_model
from riskloom.operators.rows import union_by_name
from riskloom.operators.skew import spread
from riskloom.payments.messages import accepted_messages, decode_messages
from riskloom.payments.validation import (
    PAYMENT_FIELDS,
    rejected_payments,
    valid_payments,
)
from riskloom.profiles.enrich import with_served_profiles
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.sinks import collect_partition_values
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    FRAUD_OUTCOMES,
    MERCHANT_STATS,
    RAW_MESSAGES,
)
from riskloom.sources.versioned import VersionedTable, save
from riskloom.velocity.arrival import with_velocity_at_arrival


def backtest_history(
    spark: SparkSession,
    archive: str,
    card_stats: str,
    merchant_stats: str,
    outcomes: str,
    models: str,
    output: str,
    baseline: str = PRODUCTION,
    challenger: str = STAGING,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Backtest the baseline and challenger models on the archive, and report detected and missed fraud per day.

    Writes `quarantine`, per-payment `scores` and a daily `report` under `output`. A rerun overwrites only
    the date partitions present in the archive.
    """
    aliases = {"baseline": baseline, "challenger": challenger}
    forests = {
        role: load_model(spark, models, alias) for role, alias in aliases.items()
    }
    archive_df = CARD_TRANSACTIONS.read(spark, archive)
    save(rejected_payments(archive_df), f"{output}/quarantine")
    payments_df = checkpoint_reliably(
        valid_payments(archive_df).drop("currency", "mcc")
    )
    labelled_df = labelled_deliveries(
        payments_df, FRAUD_OUTCOMES.read(spark, outcomes), "left"
    )
    to_score_df = union_by_name(
        labelled_df, payments_df.filter(F.col("event_id").isNull()).select("record_id")
    )
    profile_dfs = CARD_STATS.read(spark, card_stats), MERCHANT_STATS.read(
        spark, merchant_stats
    )
    scored_df = offline_features(to_score_df, payments_df, *profile_dfs).select(
        *to_score_df.columns,
        "amount",
        *[
            fraud_probability(forest).alias(f"{role}_score")
            for role, forest in forests.items()
        ],
        utc_date("event_time").alias("event_date"),
    )
    dates = collect_partition_values(
        payments_df.select(utc_date("event_time").alias("event_date")), "event_date"
    )
    saved_scores_df = (
        VersionedTable(spark, f"{output}/scores", "event_date")
        .replace(scored_df, also_clear=dates)
        .read(dates)
    )

    def build_prediction(role: str, other_role: str) -> Column:
        return F.struct(
            F.lit(aliases[role]).alias("model_alias"),
            F.lit(forests[role].version).alias("model_version"),
            (F.col(f"{role}_score") >= threshold).alias("flags"),
            (F.col(f"{other_role}_score") >= threshold).alias("other_flags"),
        )

    report_df = _daily_outcomes(
        saved_scores_df.select(
            "*",
            F.inline(
                F.array(
                    build_prediction(*aliases), build_prediction(*reversed(aliases))
                )
            ),
        )
    )
    return (
        VersionedTable(spark, f"{output}/report", "event_date")
        .replace(report_df, also_clear=dates)
        .read(dates)
    )


def _daily_outcomes(predictions_df: DataFrame) -> DataFrame:
    is_flagged = F.col("flags")
    is_fraud = F.col("actual_label") == 1
    confusion_conditions = {
        "tp": is_flagged & is_fraud,
        "fp": is_flagged & ~is_fraud,
        "fn": ~is_flagged & is_fraud,
        "tn": ~is_flagged & ~is_fraud,
    }
    amount_metrics = {
        "caught_amount": "tp",
        "blocked_amount": "fp",
        "missed_amount": "fn",
    }
    return predictions_df.groupBy("model_alias", "event_date", "model_version").agg(
        F.count("*").alias("payments"),
        F.count_if(is_flagged).alias("flagged"),
        F.count_if(is_flagged & ~F.col("other_flags")).alias("sole_flags"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in confusion_conditions.items()
        ],
        *[
            F.bround(
                F.sum(
                    F.when(confusion_conditions[outcome], F.col("amount")).otherwise(
                        0.0
                    )
                ),
                2,
            ).alias(name)
            for name, outcome in amount_metrics.items()
        ],
    )


def report_serving_skew(
    spark: SparkSession,
    messages: str,
    archive: str,
    card_stats: str,
    merchant_stats: str,
    models: str,
    output: str,
    profiles_at: datetime,
) -> DataFrame:
    """Report training-serving skew in the features, score and fraud flag of each live payment.

    Serving uses payments that arrived earlier, profiles as of `profiles_at` and the local hour. Training uses all
    payments by event time, point-in-time profiles and the UTC hour. Writes all `mismatches` and a daily
    `report` under `output`. A rerun overwrites the partitions for its messages' arrival dates.
    """
    forest = load_model(spark, models, PRODUCTION)
    profile_dfs = CARD_STATS.read(spark, card_stats), MERCHANT_STATS.read(
        spark, merchant_stats
    )
    live_df = accepted_messages(
        decode_messages(spread(RAW_MESSAGES.read(spark, messages)))
    )
    live_df = checkpoint_reliably(
        live_df.withColumn("served_date", utc_date("received_at"))
    )
    served_df = with_served_profiles(
        with_velocity_at_arrival(live_df, "message_id"), *profile_dfs, profiles_at
    ).select(
        "message_id",
        "served_date",
        *model_features(utc_hour("wall_clock"), utc_weekday("wall_clock")),
    )
    offline_df = _recompute_offline_features(
        live_df, valid_payments(CARD_TRANSACTIONS.read(spark, archive)), *profile_dfs
    )
    joined_df = _score_features(served_df, forest, "served_value").join(
        _score_features(offline_df, forest, "offline_value"), "message_id"
    )
    measure_names = F.lit([*FEATURES, "fraud_score", "is_fraud"])
    comparison_df = joined_df.withColumn("measure", measure_names).select(
        "message_id",
        F.inline(F.arrays_zip("measure", "served_value", "offline_value")),
        "served_date",
    )

    dates = collect_partition_values(live_df, "served_date")
    abs_diff = F.abs(F.col("served_value") - F.col("offline_value"))
    mismatches_table = VersionedTable(spark, f"{output}/mismatches", "served_date")
    mismatches_table.replace(
        comparison_df.filter(F.col("served_value") != F.col("offline_value")),
        also_clear=dates,
    )
    mismatch_stats = mismatches_table.read(dates).groupBy("served_date", "measure")
    mismatch_stats = mismatch_stats.agg(
        F.count("*").alias("mismatches"),
        F.avg(abs_diff).alias("mean_gap"),
        F.max(abs_diff).alias("max_gap"),
    )
    daily_counts_df = (
        live_df.groupBy("served_date")
        .agg(F.count("*").alias("messages"))
        .withColumn("measure", F.explode(measure_names))
    )
    report_df = daily_counts_df.join(
        mismatch_stats, ["served_date", "measure"], "left"
    ).fillna(0, ["mismatches"])
    return (
        VersionedTable(spark, f"{output}/report", "served_date")
        .replace(report_df)
        .read(dates)
    )


def _recompute_offline_features(
    live_df: DataFrame,
    archive_df: DataFrame,
    card_stats_df: DataFrame,
    merchant_stats_df: DataFrame,
) -> DataFrame:
    """Compute features for live payments as if they were archived, skipping archive rows before the 24-hour lookback."""

    def to_payment_records(df: DataFrame, id_col: str, is_live: bool) -> DataFrame:
        record_id = F.struct(F.lit(is_live).alias("is_live"), F.col(id_col).alias("id"))
        return df.select(record_id.alias("record_id"), *PAYMENT_FIELDS)

    lookback_start = live_df.agg(
        F.unix_micros(add_micros(F.min("event_time"), -DAY))
    ).first()[0]
    recent_df = archive_df.filter(
        F.col("event_time") >= F.timestamp_micros(F.lit(lookback_start).cast("long"))
    )
    live_records_df = to_payment_records(live_df, "message_id", True)
    payments_df = union_by_name(
        live_records_df, to_payment_records(recent_df, "record_id", False)
    )
    features_df = offline_features(
        live_records_df.select("record_id"),
        payments_df,
        card_stats_df,
        merchant_stats_df,
    )
    return features_df.select(F.col("record_id.id").alias("message_id"), *FEATURES)


def _score_features(
    features_df: DataFrame, forest: Forest, output_col: str
) -> DataFrame:
    """Score each row and replace its feature columns with one array of the model inputs, score and fraud flag."""
    prediction = F.array("fraud_score", F.col("is_fraud").cast("double"))
    values = F.concat(feature_vector().cast("array<double>"), prediction)
    return with_decisions(features_df, forest).select(
        *features_df.drop(*FEATURES).columns, values.alias(output_col)
    )

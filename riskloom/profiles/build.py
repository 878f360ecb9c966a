"""Compute 30-day profiles from valid payments."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import (
    DAY,
    timestamp_literal,
    ceil_period_index,
    period_index,
    period_start,
)
from riskloom.operators.rows import latest_per_key, union_by_name
from riskloom.operators.skew import lookup_join
from riskloom.payments.labels import get_latest_labels
from riskloom.profiles.views import PROFILE_DAYS, PROFILE_LIFE, VERSION_ORDER

TYPICAL_COUNTRIES = 3


def card_profiles(
    payments: DataFrame, card_versions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each active card's average spend and most frequent countries over the 30 days before `as_of`.

    The risk score comes from an external source, so the card's latest known value is carried forward.
    """
    event_time = F.col("event_time")
    recent_payments = payments.filter(
        (event_time >= timestamp_literal(as_of, -PROFILE_LIFE))
        & (event_time < timestamp_literal(as_of))
    )
    avg_spend = recent_payments.groupBy("card_id").agg(
        F.avg("amount").cast("float").alias("avg_spend_30d")
    )
    known_versions = card_versions.filter(
        F.col("event_timestamp") <= timestamp_literal(as_of)
    )
    risk_scores = latest_per_key(
        known_versions.select("card_id", "risk_score", *VERSION_ORDER),
        ["card_id"],
        VERSION_ORDER,
    )
    return (
        avg_spend.join(_typical_countries(recent_payments), "card_id")
        .join(risk_scores, "card_id", "left")
        .select(
            "card_id",
            "risk_score",
            "avg_spend_30d",
            "typical_countries",
            timestamp_literal(as_of).alias("event_timestamp"),
        )
    )


def _typical_countries(payments: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("card_id").orderBy(F.desc("count"), "country_code")
    )
    country_counts = payments.groupBy("card_id", "country_code").count()
    top_countries = country_counts.withColumn("rank", rank).filter(
        F.col("rank") <= TYPICAL_COUNTRIES
    )
    ranked_codes = F.sort_array(F.collect_list(F.struct("rank", "country_code")))[
        "country_code"
    ]
    return top_countries.groupBy("card_id").agg(
        F.array_join(ranked_codes, ",").alias("typical_countries")
    )


def merchant_profiles(
    payments: DataFrame, outcomes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each merchant's trailing 30-day profile at every UTC midnight in the date range.

    Profiles are point-in-time correct: each uses only the labels known at its midnight. Payments and label
    deltas are pre-aggregated by merchant and day, so only the aggregates are exploded across the days they affect.
    """
    start_day = F.unix_date(F.lit(first_day))
    end_day = F.unix_date(F.lit(last_day))
    dated_payments = payments.select(
        "merchant_id",
        "event_id",
        "amount",
        period_index("event_time", DAY).alias("paid_day"),
    )
    dated_payments = dated_payments.filter(
        F.col("paid_day").between(start_day - PROFILE_DAYS, end_day - 1)
    )
    daily_volume = dated_payments.groupBy("merchant_id", "paid_day").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("spend")
    )
    label_deltas = (
        lookup_join(
            dated_payments, _label_count_deltas(outcomes), ["event_id"], "inner"
        )
        .groupBy("merchant_id", "paid_day", "known_day")
        .agg(F.sum("labelled").alias("labelled"), F.sum("frauds").alias("frauds"))
    )
    effective_from = F.greatest(F.col("paid_day") + 1, F.col("known_day"), start_day)
    effective_to = F.least(F.col("paid_day") + PROFILE_DAYS, end_day)
    rolling_totals = (
        union_by_name(daily_volume, label_deltas)
        .repartition("merchant_id")
        .withColumn(
            "day",
            F.explode(
                F.when(
                    effective_from <= effective_to,
                    F.sequence(effective_from, effective_to),
                )
            ),
        )
        .groupBy("merchant_id", "day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("payments", "spend", "labelled", "frauds")
            ]
        )
    )
    return rolling_totals.select(
        "merchant_id",
        period_start(F.col("day"), DAY).alias("event_timestamp"),
        F.try_divide("frauds", "labelled").cast("float").alias("fraud_rate_30d"),
        (F.col("spend") / F.col("payments")).cast("float").alias("avg_amount"),
        F.col("payments").try_cast("int").alias("transaction_count_30d"),
    )


def _label_count_deltas(outcomes: DataFrame) -> DataFrame:
    """Compute day-over-day changes in each event's contribution to the labelled and fraud counts."""
    daily_labels = get_latest_labels(
        outcomes, ceil_period_index("labelled_at", DAY).alias("known_day")
    )
    previous_label = F.lag("actual_label").over(
        Window.partitionBy("event_id").orderBy("known_day")
    )
    deltas = daily_labels.select(
        "event_id",
        "known_day",
        previous_label.isNull().cast("int").alias("labelled"),
        (F.col("actual_label") - F.coalesce(previous_label, F.lit(0))).alias("frauds"),
    )
    return deltas.filter((F.col("labelled") != 0) | (F.col("frauds") != 0))

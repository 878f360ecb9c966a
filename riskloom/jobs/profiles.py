"""Jobs that compute profile versions and materialize them to the online store."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import (
    format_path_timestamp,
    timestamp_literal,
    to_micros,
    utc_date,
)
from riskloom.operators.concurrent import side_by_side
from riskloom.operators.rows import union_by_name
from riskloom.payments.validation import valid_payments
from riskloom.profiles.build import card_profiles, merchant_profiles
from riskloom.profiles.views import (
    CARD_VIEW,
    MERCHANT_VIEW,
    PROFILE_LIFE,
    VERSION_ORDER,
    VIEWS,
    ProfileView,
)
from riskloom.sources.sinks import KEY_BUCKETS, hash_bucket, collect_partition_values
from riskloom.sources.tables import (
    CARD_STATS,
    CARD_TRANSACTIONS,
    FRAUD_OUTCOMES,
    MERCHANT_STATS,
)
from riskloom.sources.versioned import VersionedTable


def build_card_profiles(
    spark: SparkSession, archive: str, card_stats: str, output: str, as_of: datetime
) -> DataFrame:
    """Write a new profile version for every active card. A rerun with the same `as_of` overwrites that partition."""
    payments_df = valid_payments(CARD_TRANSACTIONS.read(spark, archive))
    profiles_df = card_profiles(payments_df, CARD_STATS.read(spark, card_stats), as_of)
    partition_value = format_path_timestamp(as_of)
    versions_df = CARD_STATS.conform(
        profiles_df.withColumn("created", F.current_timestamp()),
        F.lit(partition_value).alias("as_of"),
    )
    table = VersionedTable(spark, output, "as_of").replace(
        versions_df, also_clear=[partition_value]
    )
    return table.read([partition_value]).select(*profiles_df.columns)


def build_merchant_profiles(
    spark: SparkSession,
    archive: str,
    outcomes: str,
    output: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Write merchant profiles as of midnight for each day in a date range. A rerun overwrites only those partitions."""
    payments_df = valid_payments(CARD_TRANSACTIONS.read(spark, archive))
    profiles_df = merchant_profiles(
        payments_df, FRAUD_OUTCOMES.read(spark, outcomes), first_day, last_day
    )
    dates = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    versions_df = MERCHANT_STATS.conform(
        profiles_df.withColumn("created", F.current_timestamp()),
        utc_date("event_timestamp").alias("profile_date"),
    )
    table = VersionedTable(spark, output, "profile_date").replace(
        versions_df, also_clear=dates
    )
    return table.read(dates).select(*profiles_df.columns)


def materialize_profiles(
    spark: SparkSession,
    card_stats: str,
    merchant_stats: str,
    store: str,
    end: datetime,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Incrementally materialize profile versions to the online store, from each view's high-water mark up to `end`.

    The store serves one row per card or merchant with an unexpired profile. A new store is hash-partitioned
    into `buckets` buckets, and each load rewrites only those with new versions. A view's rows and high-water mark
    are committed atomically, so an interrupted load is safe to retry.
    """
    side_by_side(
        spark,
        lambda: _materialize_view(spark, CARD_VIEW, card_stats, store, end, buckets),
        lambda: _materialize_view(
            spark, MERCHANT_VIEW, merchant_stats, store, end, buckets
        ),
    )
    return read_online_store(spark, store)


def _materialize_view(
    spark: SparkSession,
    view: ProfileView,
    source_path: str,
    store: str,
    end: datetime,
    buckets: int,
) -> None:
    table = VersionedTable(spark, f"{store}/{view.name}", "bucket")
    metadata = {"buckets": buckets, **table.notes()}
    versions_df = view.table.read(spark, source_path).select(
        "*", hash_bucket(view.key, metadata["buckets"])
    )
    changed_buckets = []
    if "loaded_until" in metadata:
        if to_micros(end) <= metadata["loaded_until"]:
            return
        event_time = F.col("event_timestamp")
        new_versions_df = versions_df.filter(
            (event_time > F.timestamp_micros(F.lit(metadata["loaded_until"])))
            & (event_time <= timestamp_literal(end))
        )
        changed_buckets = collect_partition_values(new_versions_df, "bucket")
        versions_df = union_by_name(table.read(changed_buckets), new_versions_df)
    table.replace(
        view.served_at(versions_df, end),
        changed_buckets,
        notes={**metadata, "loaded_until": to_micros(end)},
    )


def read_online_store(spark: SparkSession, store: str) -> DataFrame:
    """Read both feature views from the online store into one DataFrame, keyed by `feature_view` and `entity_id`."""
    view_dfs = []
    for view in VIEWS:
        table = VersionedTable(spark, f"{store}/{view.name}")
        ttl_cutoff = F.timestamp_micros(
            F.lit(table.notes()["loaded_until"] - PROFILE_LIFE)
        )
        unexpired_df = (
            table.read().filter(F.col("event_timestamp") >= ttl_cutoff).drop("bucket")
        )
        feature_cols = unexpired_df.drop(view.key, *VERSION_ORDER).columns
        key_cols = F.lit(view.name).alias("feature_view"), F.col(view.key).alias(
            "entity_id"
        )
        view_dfs.append(unexpired_df.select(*key_cols, *VERSION_ORDER, *feature_cols))
    return union_by_name(*view_dfs)

"""Queries for per-card velocity features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.payments import correct_velocity
from riskloom.payments.validation import valid_payments
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import CARD_TRANSACTIONS
from riskloom.streaming.payments import maintain_velocity_view, stream_velocity
from riskloom.velocity.approximate import with_estimated_velocity


def velocity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's velocity features as of its arrival time."""
    scratch_dir = new_scratch_folder(spark, "velocity")
    return stream_velocity(
        spark,
        CARD_TRANSACTIONS.under(data_dir),
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
    )


def velocity_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected features for payments whose streaming velocity missed late or same-timestamp rows."""
    scratch_dir = new_scratch_folder(spark, "corrections")
    archive_path = CARD_TRANSACTIONS.under(data_dir)
    stream_velocity(
        spark, archive_path, f"{scratch_dir}/streamed", f"{scratch_dir}/checkpoint"
    )
    return correct_velocity(
        spark, archive_path, f"{scratch_dir}/streamed", f"{scratch_dir}/features"
    )


def card_velocity_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's latest velocity features from the online table."""
    scratch_dir = new_scratch_folder(spark, "velocity-view")
    return maintain_velocity_view(
        spark,
        CARD_TRANSACTIONS.under(data_dir),
        f"{scratch_dir}/view",
        f"{scratch_dir}/checkpoint",
    )

"""Payment validation rules and the defaults applied to valid payments."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.features import MERCHANT_CATEGORIES
from riskloom.functions.numbers import is_finite, round_to_cents

PAYMENT_FIELDS = (
    "event_id",
    "event_time",
    "card_id",
    "merchant_id",
    "merchant_category",
    "amount",
    "currency",
    "country_code",
    "pos_type",
    "mcc",
)
OPTIONAL_FIELDS = ("event_id", "currency")
DEFAULT_CURRENCY = "USD"
VALID = "valid"


def value_rejection_reason() -> Column:
    """Return the rejection reason for an invalid category or amount, or null. Assumes required fields are present."""
    is_unknown_category = ~F.col("merchant_category").isin(*MERCHANT_CATEGORIES)
    is_invalid_amount = ~(is_finite("amount") & (F.col("amount") > 0))
    return F.when(is_unknown_category, "unknown_category").when(
        is_invalid_amount, "bad_amount"
    )


def cleaned_values() -> dict[str, Column]:
    return {
        "amount": round_to_cents(F.col("amount")),
        "currency": F.coalesce("currency", F.lit(DEFAULT_CURRENCY)),
    }


def assigned_id(id_column: str) -> Column:
    """Return the event ID, falling back to a deterministic UUID for the delivery so that retries are idempotent."""
    hash_inputs = (
        F.lit(id_column),
        F.col(id_column).cast("string"),
        F.unix_micros("received_at").cast("string"),
    )
    digest = F.md5(F.concat_ws("/", *hash_inputs))
    return F.coalesce(
        "event_id",
        F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
    )


def validate_payments(deliveries: DataFrame) -> DataFrame:
    """Add a validation `status` and an `assigned_id` to every archived delivery. Only valid rows are cleaned."""
    validated = deliveries.withColumns(
        {"status": _validation_status(), "assigned_id": assigned_id("record_id")}
    )
    is_valid = F.col("status") == VALID
    cleaned_columns = {
        name: F.when(is_valid, value).otherwise(F.col(name))
        for name, value in cleaned_values().items()
    }
    return validated.withColumns(cleaned_columns).select(
        "record_id", "status", "assigned_id", *PAYMENT_FIELDS, "received_at"
    )


def valid_payments(deliveries: DataFrame) -> DataFrame:
    """Return valid deliveries with cleaned values."""
    return deliveries.filter(_validation_status() == VALID).withColumns(
        cleaned_values()
    )


def rejected_payments(deliveries: DataFrame) -> DataFrame:
    """Return invalid deliveries with their original values and a rejection `reason`."""
    return deliveries.withColumn("reason", _validation_status()).filter(
        F.col("reason") != VALID
    )


def _validation_status() -> Column:
    has_missing_field = reduce(
        or_,
        [
            F.col(name).isNull()
            for name in PAYMENT_FIELDS
            if name not in OPTIONAL_FIELDS
        ],
    )
    return F.when(has_missing_field, "missing_field").otherwise(
        F.coalesce(value_rejection_reason(), F.lit(VALID))
    )

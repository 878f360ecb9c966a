"""Strict decoding of JSON payment messages, and encoding for a topic keyed by card."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import strict_json
from riskloom.functions.clock import (
    parse_iso_offset,
    format_iso_timestamp,
    parse_iso_local_time,
    add_micros,
)
from riskloom.operators.ordered import number_rows
from riskloom.operators.rows import with_columns_no_inline
from riskloom.payments.validation import (
    OPTIONAL_FIELDS,
    PAYMENT_FIELDS,
    assigned_id,
    cleaned_values,
    valid_payments,
    value_rejection_reason,
)
from riskloom.sources.topics import partition_for_key

MESSAGE_FIELDS = tuple(
    "timestamp" if name == "event_time" else name for name in PAYMENT_FIELDS
)
PAYMENT_TOPIC = "transactions-raw"
TOPIC_PARTITIONS = 12

_NUMBER_TYPES = {"amount": "double", "mcc": "int"}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the payment fields from raw messages and add a rejection `reason`, which is null if valid.

    Supports batch and streaming input. `timestamp` is the original string and `wall_clock` is its local time.
    """
    parsed = strict_json.parse_json_object(messages, "payload", MESSAGE_FIELDS, "_body")
    body = F.col("_body")
    field_types = F.struct(
        *[strict_json.variant_type(body[name]).alias(name) for name in MESSAGE_FIELDS]
    )
    field_values = {
        name: body[name].try_cast(_NUMBER_TYPES.get(name, "string"))
        for name in MESSAGE_FIELDS
    }
    typed = parsed.withColumns({"_kinds": field_types, **field_values}).withColumn(
        "wall_clock", parse_iso_local_time(F.col("timestamp"))
    )
    event_time = add_micros("wall_clock", -parse_iso_offset(F.col("timestamp")))
    validated = with_columns_no_inline(
        typed, {"reason": _rejection_reason(F.col("_kinds")), "event_time": event_time}
    )
    return validated.select(
        *messages.columns, "reason", *PAYMENT_FIELDS, "timestamp", "wall_clock"
    )


def _rejection_reason(field_types: Column) -> Column:
    is_absent = {
        name: strict_json.is_absent_or_null(field_types[name])
        for name in MESSAGE_FIELDS
    }
    missing_required = [
        is_absent[name] for name in MESSAGE_FIELDS if name not in OPTIONAL_FIELDS
    ]
    type_mismatches = [
        ~strict_json.is_number(field_types["amount"]),
        ~strict_json.is_integer(field_types["mcc"]) | F.col("mcc").isNull(),
        *[
            ~(is_absent[name] | strict_json.is_string(field_types[name]))
            for name in MESSAGE_FIELDS
            if name not in _NUMBER_TYPES
        ],
    ]
    return (
        F.when(F.col("_body").isNull(), "malformed")
        .when(reduce(or_, missing_required), "missing_field")
        .when(reduce(or_, type_mismatches), "wrong_type")
        .when(F.col("wall_clock").isNull(), "bad_timestamp")
        .otherwise(value_rejection_reason())
    )


def accepted_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages as cleaned payments."""
    cleaned = decoded.filter(F.col("reason").isNull()).withColumns(cleaned_values())
    id_columns = "message_id", assigned_id("message_id").alias("assigned_id")
    return cleaned.select(
        *id_columns, *PAYMENT_FIELDS, "timestamp", "wall_clock", "received_at"
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their original payload and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "message_id", "received_at", "message_key", "payload", "reason"
    )


def build_topic_messages(
    deliveries: DataFrame, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Serialize valid archived payments and assign topic partitions, with offsets in arrival order.

    A card always maps to the same partition, so consumers see its payments in order. An amount that
    rounds to 0 is sent unrounded, since consumers would reject a zero amount.
    """
    payments = valid_payments(deliveries.withColumn("archived_amount", F.col("amount")))
    with_partition = payments.select("*", partition_for_key("card_id", partitions))
    amount = F.when(F.col("amount") == 0, F.col("archived_amount")).otherwise(
        F.col("amount")
    )
    overrides = {
        "event_id": assigned_id("record_id"),
        "timestamp": format_iso_timestamp("event_time"),
        "amount": amount,
    }
    return number_rows(
        with_partition, ["partition_no"], ["received_at", "record_id"]
    ).select(
        "record_id",
        F.col("card_id").alias("message_key"),
        "partition_no",
        (F.col("position") - 1).alias("partition_offset"),
        F.to_json(
            F.struct(
                *[
                    overrides.get(name, F.col(name)).alias(name)
                    for name in MESSAGE_FIELDS
                ]
            )
        ).alias("payload"),
    )

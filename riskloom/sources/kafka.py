"""Read and write Kafka topics addressed as kafka://host:port/topic. Requires Spark's Kafka connector."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.sinks import TEXT_OPTIONS
from riskloom.sources.tables import Table

_PARTITION_BITS = 16


def is_topic(location: str) -> bool:
    return location.startswith("kafka://")


def _parse_topic_url(location: str) -> tuple[str, str]:
    parts = urlsplit(location)
    return parts.netloc, parts.path.strip("/")


def read_topic(
    spark: SparkSession, table: Table, location: str, records_per_batch: int | None
) -> DataFrame:
    """Stream a topic from the earliest offsets and deserialize its records to the table's schema."""
    brokers, topic = _parse_topic_url(location)
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    return deserialize_records(
        spark.readStream.format("kafka").options(**options).load(), table
    )


def deserialize_records(records: DataFrame, table: Table) -> DataFrame:
    """Convert Kafka records to the table's schema by parsing each value as a JSON object.

    Tables with a raw `payload` column keep the value unparsed and get an ID that preserves per-partition offset order.
    """
    value = F.col("value").cast("string")
    id_column, timestamp_column, *other_columns = table.schema.names
    if "payload" not in other_columns:
        return records.select(F.from_json(value, table.schema).alias("row")).select(
            "row.*"
        )
    return table.conform(
        records.select(
            (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
                id_column
            ),
            F.col("timestamp").alias(timestamp_column),
            F.col("key").cast("string").alias("message_key"),
            value.alias("payload"),
        )
    )


def serialize_rows(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        F.col(key).alias("key"), F.to_json(F.struct("*"), TEXT_OPTIONS).alias("value")
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    column_mapping = {
        "message_key": "key",
        "payload": "value",
        "partition_no": "partition",
    }
    return messages.select("topic", *column_mapping).withColumnsRenamed(column_mapping)


def write_records(records: DataFrame, location: str) -> None:
    """Write each record to its `topic`. Delivery is at-least-once, so consumers must deduplicate."""
    records.write.format("kafka").option(
        "kafka.bootstrap.servers", _parse_topic_url(location)[0]
    ).save()


def write_topic(df: DataFrame, key: str, location: str) -> None:
    """Write rows as JSON to the topic at `location`."""
    write_records(
        serialize_rows(df, key).withColumn(
            "topic", F.lit(_parse_topic_url(location)[1])
        ),
        location,
    )

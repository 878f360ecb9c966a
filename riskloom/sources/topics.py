"""Publish messages to a Kafka broker at kafka://host:port, or to a directory that emulates one.

A message is a row with `topic`, `message_key`, `partition_no` and `payload`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources import files, kafka
from riskloom.sources.sinks import SCHEMA_FILE, write_sorted

_TOPIC_PARTITION_COLUMNS = ["topic", "partition_no"]


def partition_for_key(key: Column | str, num_partitions: int) -> Column:
    return (
        F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int").alias("partition_no")
    )


def send_messages(
    messages: DataFrame, destination: str, batch_name: str, order: Sequence[str]
) -> None:
    """Send messages sorted by `order` within each topic partition.

    File output goes under `batch_name`, partitioned by topic and partition number, and repeating a batch
    is a no-op. Kafka delivery is at-least-once, so consumers must deduplicate.
    """
    spark = messages.sparkSession
    folder = f"{destination}/{batch_name}"
    if kafka.is_topic(destination):
        sorted_messages = messages.repartition(
            *_TOPIC_PARTITION_COLUMNS
        ).sortWithinPartitions(*_TOPIC_PARTITION_COLUMNS, *order)
        kafka.write_records(kafka.messages_to_records(sorted_messages), destination)
    elif not files.exists(spark, folder):
        with files.publishing(spark, folder) as staging_dir:
            write_sorted(
                messages, staging_dir, order, _TOPIC_PARTITION_COLUMNS, "parquet"
            )
            files.write_text(
                spark, f"{staging_dir}/{SCHEMA_FILE}", messages.schema.json()
            )

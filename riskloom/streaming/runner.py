"""Helpers for reading streaming sources and running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources import files, kafka
from riskloom.sources.tables import Table
from riskloom.sources.versioned import VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and lag settings for a streaming query.

    With an `interval` such as "10 seconds", the query runs until stopped. Without one, it processes
    all available data and terminates. `batch_limit` caps the files or Kafka records per micro-batch.
    Stateful payment streams tolerate up to `max_lag_hours` of lag between source partitions, and
    fail beyond that rather than produce incorrect results.
    """

    interval: str | None = None
    batch_limit: int | None = None
    max_lag_hours: int = 7 * 24


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    table: Table,
    location: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream a table from the beginning of a Kafka topic, Parquet file or directory (oldest files first)."""
    if kafka.is_topic(location):
        return kafka.read_topic(spark, table, location, pace.batch_limit)
    if not files.exists(spark, location):
        raise FileNotFoundError(f"{table.name} not found at {location}")
    if VersionedTable(spark, location).exists():
        raise ValueError(
            f"{location} is a versioned table; only outputs that are appended to can be streamed"
        )
    if files.is_file(spark, location):
        # The file source only accepts directories and glob patterns.
        parent_dir, separator, filename = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{filename}}}"
    options = {"maxFilesPerTrigger": pace.batch_limit} if pace.batch_limit else {}
    return (
        spark.readStream.schema(table.ddl)
        .options(recursiveFileLookup=True, **options)
        .parquet(location)
    )


def get_batch_marker(batch_df: DataFrame, batch_id: int) -> list:
    """Identify the current micro-batch as [query id, batch id]. The query id is stable for the checkpoint's lifetime."""
    return [
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
        batch_id,
    ]


def start(
    writer: DataStreamWriter, checkpoint: str, pace: TriggerConfig
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: TriggerConfig,
) -> None:
    """Call `process_batch` on each micro-batch. After a failure, the batch is replayed with the same id."""
    start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, pace
    ).awaitTermination()


def start_file_sink(
    stream_df: DataFrame, output_path: str, checkpoint: str, pace: TriggerConfig
) -> StreamingQuery:
    """Append to a Parquet directory using Spark's file sink, whose metadata log ensures exactly-once output."""
    return start(
        stream_df.writeStream.format("parquet").option("path", output_path),
        checkpoint,
        pace,
    )

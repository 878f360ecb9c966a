"""Stage a stored table for replay as a streaming source."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.sinks import write_files
from riskloom.sources.tables import CARD_TRANSACTIONS, FEEDBACK_QUEUE, RAW_MESSAGES

# Sort keys for the tables that must be streamed in arrival order.
ARRIVAL_SORT_KEYS = {
    CARD_TRANSACTIONS: ("received_at", "record_id"),
    RAW_MESSAGES: ("received_at", "message_id"),
    FEEDBACK_QUEUE: ("enqueued_at", "entry_id"),
}


def stage_replay(
    spark: SparkSession, table_name: str, source: str, feed: str, pieces: int
) -> DataFrame:
    """Copy a table to a new directory, range-partitioned so that a stream reads the files in arrival order.

    The source files are unordered, so a stream must read them in a single batch. The staged feed
    can be read a few files per trigger, so stopping the stream loses at most one micro-batch of work.
    """
    tables_by_name = {table.name: table for table in ARRIVAL_SORT_KEYS}
    if table_name not in tables_by_name:
        raise LookupError(
            f"cannot replay {table_name!r}; choose from {', '.join(tables_by_name)}"
        )
    table = tables_by_name[table_name]
    order_cols = ARRIVAL_SORT_KEYS[table]
    with files.publishing(spark, feed) as staging_path:
        write_files(
            table.read(spark, source).repartitionByRange(pieces, *order_cols),
            staging_path,
        )
        files.set_mtimes_by_name(spark, f"{staging_path}/part-*")
    return table.read(spark, feed)

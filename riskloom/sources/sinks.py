"""Append-only sinks that atomically publish plain Parquet, JSON or CSV directories."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources import files
from riskloom.sources.scratch import checkpoint_reliably

BATCH_COLUMN = "batch_id"
TEXT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
SCHEMA_FILE = "_schema.json"
KEY_BUCKETS = 32

_PARAMETER_FILE = "_parameters.json"


def write_files(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Append rows to a directory. Partitioned writes are rebalanced to split large partitions and merge small ones."""
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    writer.mode("append").format(file_format).options(**TEXT_OPTIONS).save(folder)


def write_once(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
    parameters: dict | None = None,
) -> None:
    """Publish the DataFrame to a new directory, skipping the write if it already exists.

    The schema is stored alongside the data because an empty partitioned output has no files to infer it from.
    """
    spark = df.sparkSession
    if not files.exists(spark, folder):
        with files.publishing(spark, folder) as staging_dir:
            write_files(df, staging_dir, partition_by, file_format)
            files.write_text(spark, f"{staging_dir}/{SCHEMA_FILE}", df.schema.json())
            if parameters:
                files.write_text(
                    spark,
                    f"{staging_dir}/{_PARAMETER_FILE}",
                    json.dumps(parameters, sort_keys=True),
                )


def validate_stored_parameters(
    spark: SparkSession, folder: str, parameters: dict
) -> None:
    """Raise ValueError if the stored output was computed with different parameters."""
    stored_json = files.read_text(spark, f"{folder}/{_PARAMETER_FILE}")
    if stored_json != json.dumps(parameters, sort_keys=True):
        raise ValueError(f"{folder} was computed with other parameters: {stored_json}")


def hash_bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).alias("bucket")


def batch_folder(table_path: str, batch_id: int) -> str:
    return f"{table_path}/{BATCH_COLUMN}={batch_id}"


def append_batch(
    df: DataFrame,
    table_path: str,
    batch_id: int,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Append a batch to a table idempotently. Repeating a `batch_id` is a no-op."""
    write_once(df, batch_folder(table_path, batch_id), partition_by, file_format)


def read_output(spark: SparkSession, location: str) -> DataFrame:
    """Read Parquet output from `write_once` or `append_batch` using its stored schema."""
    batch_ids = files.list_partition_numbers(spark, location, BATCH_COLUMN)
    schema_file = f"{batch_folder(location, batch_ids[-1]) if batch_ids else location}/{SCHEMA_FILE}"
    if not files.exists(spark, schema_file):
        raise FileNotFoundError(f"nothing has been written to {location}")
    schema = StructType.fromJson(json.loads(files.read_text(spark, schema_file)))
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognise as empty and prune."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct partition values as strings. Only one value per partition reaches the driver."""
    return [
        row[0]
        for row in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    ]


def insert_missing_rows(
    df: DataFrame, table_path: str, key: str, partition_by: str
) -> None:
    """Append rows whose key is not already in the table. A key must always map to the same partition."""
    spark = df.sparkSession
    batch_id = files.next_partition_number(spark, table_path, BATCH_COLUMN)
    if batch_id > 0:
        df = checkpoint_reliably(df)
        partition_filter = (
            F.col(partition_by)
            .cast("string")
            .isin(collect_partition_values(df, partition_by))
        )
        existing_df = read_output(spark, table_path).filter(partition_filter)
        df = df.join(existing_df, key, "left_anti").select(*df.columns)
    append_batch(df, table_path, batch_id, partition_by)


def write_sorted(
    df: DataFrame,
    folder: str,
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    file_format: str = "csv",
) -> None:
    """Write rows so that each partition is sorted by `order` when its files are read in name order."""
    sort_columns = [*partition_by, *order]
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    writer = (
        sorted_df.write.mode("append")
        .format(file_format)
        .options(header=True, **TEXT_OPTIONS)
    )
    writer.partitionBy(*partition_by).save(folder)


def next_run_folder(spark: SparkSession, report_path: str) -> str:
    """Return the report's next `run=N` path, so earlier runs are not overwritten."""
    return f"{report_path}/run={files.next_partition_number(spark, report_path, 'run')}"


def write_csv_report(
    df: DataFrame,
    report_path: str,
    order: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish sorted CSV files to a new run directory and return the checkpointed DataFrame."""
    df = checkpoint_reliably(df)
    with files.publishing(
        df.sparkSession, next_run_folder(df.sparkSession, report_path)
    ) as staging_dir:
        write_sorted(df, staging_dir, order, partition_by)
    return df

"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import FolderPublisher

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 32 << 20


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlsplit(configured_dir).path.strip("/.") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame, partition_by: str) -> DataFrame:
    """Materialize the DataFrame as partitioned Parquet so that filters on `partition_by` can prune partitions."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, partition_by)
    df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the DataFrame as compressed Parquet in scratch storage so that later reads can prune columns."""
    return _materialize_to_folder(df, new_scratch_folder(df.sparkSession, prefix))


class ScratchTables:
    """Intermediate tables that are deleted when the `with` block exits. Call `materialize` on results before then."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = FolderPublisher(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folders.keep_only([])

    def store(self, df: DataFrame) -> DataFrame:
        return _materialize_to_folder(
            df,
            f"{self._folders.create(get_checkpoint_folder(self._spark), 'step')}/rows",
        )


def _materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, cleaning up shuffle files that are no longer needed."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            folder, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)

"""Versioned, copy-on-write Parquet tables.

Each commit creates a `table_version=N` directory containing the rewritten partitions and a manifest
of all current partition paths. A failed write therefore leaves the table unchanged, and a job can
read the table it is writing to. Only one writer per table is supported at a time.
"""

import json
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources import files
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.sinks import collect_partition_values, empty_frame, write_files

READABLE_VERSIONS = 10

_VERSION_COLUMN = "table_version"
_METADATA_FILE = "_table.json"


class VersionedTable:
    """A table at `location`, optionally partitioned by a column whose values need no path escaping.

    Versions written by this instance are deleted once none of its last ten commits reference
    them. Versions from earlier runs are left to a retention policy.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        self.spark = spark
        self.location = location
        self.partition_by = partition_by
        self._own_folders = files.FolderPublisher(spark)
        self._recently_used: deque[set[str]] = deque(maxlen=READABLE_VERSIONS)

    def exists(self) -> bool:
        return self._next_version() > 0

    def notes(self) -> dict:
        """Return the user metadata committed atomically with the latest version."""
        return self._description()["notes"] if self.exists() else {}

    def current_folders(self) -> dict[str, str]:
        """Return each partition's path relative to `location`. Unreferenced data is superseded and may expire."""
        return self._description()["folders"] if self.exists() else {}

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the current version, optionally limited to `partitions`."""
        metadata = self._description()
        schema = StructType.fromJson(metadata["schema"])
        folders = metadata["folders"]
        selected_partitions = (
            folders.keys()
            if partitions is None
            else folders.keys() & {str(value) for value in partitions}
        )
        if not selected_partitions:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(
            *[
                f"{self.location}/{folders[value]}"
                for value in sorted(selected_partitions)
            ]
        ).select(*schema.names)

    def replace(
        self, df: DataFrame, also_clear: Iterable = (), notes: dict | None = None
    ) -> "VersionedTable":
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        Partitions in `also_clear` are overwritten even if `df` has no rows for them.
        """
        version_dir = f"{_VERSION_COLUMN}={self._next_version()}"
        cleared_partitions = {str(value) for value in also_clear}
        with self._own_folders.publishing(
            f"{self.location}/{version_dir}"
        ) as staging_dir:
            write_files(df, staging_dir, self.partition_by)
            if self.partition_by:
                folders = {
                    value: folder
                    for value, folder in self.current_folders().items()
                    if value not in cleared_partitions
                }
                for value in files.list_partition_values(
                    self.spark, staging_dir, self.partition_by
                ):
                    folders[value] = f"{version_dir}/{self.partition_by}={value}"
            else:
                folders = {"all": version_dir}
            metadata = {
                "schema": df.schema.jsonValue(),
                "folders": folders,
                "notes": notes or {},
            }
            files.write_text(
                self.spark, f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata)
            )
        self._recently_used.append(
            {
                f"{self.location}/{path.split('/')[0]}"
                for path in (version_dir, *folders.values())
            }
        )
        self._own_folders.keep_only(set().union(*self._recently_used))
        return self

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> "VersionedTable":
        """Insert rows, replacing existing rows that match on `keys`. A key must always map to the same partition."""
        if not self.exists():
            return self.replace(df)
        df = checkpoint_reliably(df)
        existing_df = self.read(
            collect_partition_values(df, self.partition_by)
            if self.partition_by
            else None
        )
        return self.replace(
            df.unionByName(existing_df.join(df, list(keys), "left_anti"))
        )

    def _next_version(self) -> int:
        return files.next_partition_number(self.spark, self.location, _VERSION_COLUMN)

    def _description(self) -> dict:
        latest_version = self._next_version() - 1
        if latest_version < 0:
            raise FileNotFoundError(f"no table at {self.location}")
        return json.loads(
            files.read_text(
                self.spark,
                f"{self.location}/{_VERSION_COLUMN}={latest_version}/{_METADATA_FILE}",
            )
        )


def save(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the versioned table at `location` and return the new snapshot."""
    return VersionedTable(df.sparkSession, location).replace(df).read()

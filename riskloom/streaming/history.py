"""Micro-batch history stored in Parquet directories instead of keyed state.

Keyed state confines each key to one task. A table can be joined and aggregated with the same
skew-safe operators as batch data, and a retried batch sees the same history as its first attempt.
Each batch reads only the directories that overlap its time range and the buckets that hold its keys.
"""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import from_micros
from riskloom.operators.rows import union_by_name
from riskloom.operators.skew import lookup_join
from riskloom.sources import files
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.sinks import batch_folder, empty_frame, write_files

MERGE_EVERY = 32
BUCKETS = 1024


class HistoryExpiredError(RuntimeError):
    """Raised when a late batch needs history that has already expired."""


class HistoryStore:
    """Stores past micro-batches for looking up rows with the same `key` and a `time` at most `reach` apart.

    Without `max_lag`, history is retained indefinitely. With it, a batch may lag that far behind the latest
    row, for example when one topic partition falls behind. A batch that needs expired rows raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        time: str,
        reach: float = 0,
        max_lag: float = math.inf,
    ):
        self._spark = spark
        self._folder = folder
        self._own_folders = files.FolderPublisher(spark)
        self._key = key
        self._time = time
        self._reach = reach
        self._max_lag = max_lag

    def advance(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Store a batch and return a superset of the historical rows relevant to it."""
        bucketed_df = batch_df.withColumn(
            "bucket", F.pmod(F.hash(self._key), F.lit(BUCKETS))
        )
        time_micros = F.unix_micros(self._time)
        min_time, max_time, buckets = bucketed_df.agg(
            F.min(time_micros), F.max(time_micros), F.collect_set("bucket")
        ).first()
        segments, complete_since = self._index(batch_id - 1)
        range_start, range_end = (
            (math.inf, -math.inf)
            if min_time is None
            else (min_time - self._reach, max_time + self._reach)
        )
        if range_start < complete_since:
            raise HistoryExpiredError(
                f"{self._folder} has lost rows before {from_micros(complete_since)}; allow a longer lag"
            )
        if not files.exists(self._spark, batch_folder(self._folder, batch_id)):
            self._record(
                batch_id,
                bucketed_df,
                [] if min_time is None else [[batch_id, min_time, max_time]],
                segments,
                complete_since,
            )
        history_df = self._read(
            [
                segment
                for segment in segments
                if segment[2] >= range_start and segment[1] <= range_end
            ],
            bucketed_df,
        )
        bucket_filter = F.expr(f"bucket IN ({','.join(map(str, [-1, *buckets]))})")
        candidates_df = history_df.filter(
            bucket_filter & time_micros.between(range_start, range_end)
        ).drop("bucket")
        return lookup_join(
            candidates_df,
            batch_df.select(self._key).distinct(),
            [self._key],
            "left_semi",
        )

    def unseen(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop keys seen in earlier batches. Rows that share a key must be identical."""
        distinct_df = checkpoint_reliably(batch_df.distinct())
        seen_df = self.advance(batch_id, distinct_df.select(self._key, self._time))
        return distinct_df.join(seen_df, self._key, "left_anti").select(
            *batch_df.columns
        )

    def _record(
        self,
        batch_id: int,
        df: DataFrame,
        new_segments: list,
        prior_segments: list,
        complete_since: float,
    ) -> None:
        """Write a batch and its index. Every 32nd batch compacts recent segments; older ones are never rewritten."""
        retention_cutoff = (
            max(
                (max_time for _, _, max_time in prior_segments + new_segments),
                default=0,
            )
            - self._reach
            - self._max_lag
        )
        complete_since = max(
            [
                complete_since,
                *(
                    max_time + 1
                    for _, _, max_time in prior_segments
                    if max_time < retention_cutoff
                ),
            ]
        )
        segments = [
            segment for segment in prior_segments if segment[2] >= retention_cutoff
        ]
        uncompacted = [
            segment for segment in segments if segment[0] > batch_id - MERGE_EVERY
        ]
        if uncompacted and (batch_id + 1) % MERGE_EVERY == 0:
            df, segments = (
                union_by_name(df, self._read(uncompacted, df)).hint(
                    "rebalance", "bucket"
                ),
                segments[: -len(uncompacted)],
            )
            new_segments = [
                [
                    batch_id,
                    min(segment[1] for segment in uncompacted + new_segments),
                    max(segment[2] for segment in uncompacted + new_segments),
                ]
            ]
        with self._own_folders.publishing(
            batch_folder(self._folder, batch_id)
        ) as staging_dir:
            write_files(df.sortWithinPartitions("bucket"), staging_dir)
            files.write_text(
                self._spark,
                f"{staging_dir}/_index.json",
                json.dumps([segments + new_segments, complete_since]),
            )
        retained_ids = [
            batch_id,
            batch_id - 1,
            *(segment_id for segment_id, _, _ in prior_segments),
        ]
        self._own_folders.keep_only(
            batch_folder(self._folder, segment_id) for segment_id in retained_ids
        )

    def _index(self, batch_id: int) -> list:
        """Return the live segments as of `batch_id` and the timestamp from which history is complete.

        Each segment is `[batch_id, min_time, max_time]`.
        """
        if batch_id < 0:
            return [[], -math.inf]
        return json.loads(
            files.read_text(
                self._spark, f"{batch_folder(self._folder, batch_id)}/_index.json"
            )
        )

    def _read(self, segments: list, template_df: DataFrame) -> DataFrame:
        if not segments:
            return empty_frame(self._spark, template_df.schema)
        return self._spark.read.schema(template_df.schema).parquet(
            *(batch_folder(self._folder, segment[0]) for segment in segments)
        )

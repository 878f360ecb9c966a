"""DataFrame helpers for keying documents, running Arrow batch functions and adding their results as columns."""

import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import run_offsets
from riskloom.operators.rows import union_by_name
from riskloom.operators.skew import MOST_BROADCAST_ROWS

Batches = Iterator[pa.RecordBatch]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ("doc_order", "text_hash")
NULL_ID_ORDER = 2**63 - 1

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Return a two-column key that identifies and orders documents, even with null or duplicate ids."""
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_ORDER))
    return [
        sort_key.alias(DOC_KEY_COLUMNS[0]),
        F.xxhash64(text_or_empty()).alias(DOC_KEY_COLUMNS[1]),
    ]


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. `explode` stops the optimizer from re-evaluating the struct per field."""
    temp_col = temp_column_name()
    exploded = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return exploded.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in exploded.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, derive: Callable[[Column], Column]
) -> DataFrame:
    """Left join `lookup_df` on `key` and add the fields of `derive(match)`, where `match` is the matched row or null."""
    key_col = temp_column_name()
    match_col = temp_column_name()
    packed = lookup_df.select(
        F.col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    return with_struct_fields(joined, derive(F.col(match_col))).drop(key_col, match_col)


def with_document_lookup(
    docs: DataFrame, lookup_df: DataFrame, derive: Callable[[Column], Column]
) -> DataFrame:
    """Apply `with_lookup` on the document key. `lookup_df` must have at most one row per key."""
    keyed = lookup_df.withColumn("key", F.struct(*DOC_KEY_COLUMNS)).drop(
        *DOC_KEY_COLUMNS
    )
    return with_lookup(docs, F.struct(*document_key()), keyed, derive)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has few enough rows; otherwise leave it to a shuffle join.

    This triggers a count and ignores row width, so `df` should be materialized and have narrow rows.
    """
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def make_arrow_udf(
    df: DataFrame, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func`, which takes and returns Arrow arrays, as a UDF for use on `df`."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    _limit_batch_size(df.sparkSession)
    return F.arrow_udf(process_batch, return_type)


def make_arrow_udf_with_setup(
    df: DataFrame, setup: Callable[[], Callable], return_type: str
) -> Callable[[Column], Column]:
    """Like `make_arrow_udf` for a single column, but each task calls `setup` once to create the batch function."""

    def process_partition(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(setup(), arrays)

    _limit_batch_size(df.sparkSession)
    return F.arrow_udf(process_partition, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_small_groups(
    df: DataFrame, key: str, func: Callable[..., Batches], schema: str
) -> DataFrame:
    """Call `func(batch, offsets)` on batches of complete groups. The caller must bound the group size.

    Unlike a grouped map, this has no per-group overhead.
    """

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = _group_offsets(batch, key)[:-1]
            pending = [batch.slice(offsets[-1])]
            if offsets[-1]:
                yield from func(batch.slice(0, offsets[-1]), offsets)
        for batch in pending:
            yield from func(batch, _group_offsets(batch, key))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def probe_shards(
    entries: DataFrame,
    probes: DataFrame,
    build_index: Callable[..., Callable],
    schema: str,
) -> DataFrame:
    """For each `shard`, build an index of its entries and stream its probes through it.

    `build_index(entries)` returns a function that maps a batch of probes to a batch of results. Only one
    shard's entries are held in memory at a time.
    """

    def split_by_shard(batches: Batches) -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            for start, end in pairwise(_group_offsets(batch, "shard")):
                yield batch["shard"][start].as_py(), batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Batches:
        for _, shard_batches in groupby(split_by_shard(batches), itemgetter(0)):
            entry_batches, search = [], None
            for _, batch in shard_batches:
                num_entries = batch["is_probe"].false_count
                if num_entries:
                    entry_batches.append(batch.slice(0, num_entries))
                if entry_batches and num_entries < batch.num_rows:
                    search = search or build_index(pa.concat_batches(entry_batches))
                    yield search(batch.slice(num_entries))

    combined = union_by_name(
        entries.withColumn("is_probe", F.lit(False)),
        probes.withColumn("is_probe", F.lit(True)),
    )
    return map_batches(
        combined.repartition("shard").sortWithinPartitions("shard", "is_probe"),
        process_partition,
        schema,
    )


def _group_offsets(batch: pa.RecordBatch, key: str):
    return run_offsets(batch[key].to_numpy(zero_copy_only=False))


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since intermediate arrays are much larger than the text."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
